"""Reference implementations of the corpus queries in DuckDB SQL."""

_LOWER_CASE_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY content) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH
split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split),
lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM numbered),
spread AS (SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS common FROM lines GROUP BY content),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT common), '') AS text,
        count(*) FILTER (common) AS n_removed_lines
    FROM lines JOIN spread USING (content)
    GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BACKOFF_SCORES = f"""
WITH
worded AS (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS i FROM worded),
grams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY i)),
elsewhere AS (
    SELECT
        doc_id,
        i,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM grams),
scored AS (
    SELECT
        doc_id,
        n1,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER text WHEN n2 > 0 THEN n2 / lag(n1) OVER text
             ELSE (n1 + 1) / (n0 + 1) END AS share,
        least(i, 2) - CASE WHEN n3 > 0 THEN 2 WHEN n2 > 0 THEN 1 ELSE 0 END AS backoffs
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY i))
SELECT
    doc_id,
    count(share) AS n_words,
    count(*) FILTER (n1 = 0) AS n_unknown,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(ln(share) + backoffs * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
