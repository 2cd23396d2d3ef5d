import random
from collections import defaultdict

from cellgauge.llm.line_dedup import remove_boilerplate
from tests.llm.support import make_corpus, make_edge_case_documents, sort_nulls_first
from tests.support import collect_tuples


def expected_line_dedup(documents, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in documents:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")].add(site)
    sites_by_line[""].clear()
    for doc_id, text, _ in documents:
        lines = [
            (line, len(sites_by_line[line.strip(" \t\v\f\r")]) >= min_sites)
            for line in (text or "").split("\n")
        ]
        cleaned_text = "\n".join(
            line for line, is_boilerplate in lines if not is_boilerplate
        )
        yield doc_id, text and cleaned_text, [
            index for index, (_, is_boilerplate) in enumerate(lines) if is_boilerplate
        ]


def assert_matches_reference(spark, documents, min_sites, **options):
    result = remove_boilerplate(
        make_corpus(spark, documents, "source"), min_sites=min_sites, **options
    )
    assert collect_tuples(
        result, "doc_id", "text", "removed_lines"
    ) == sort_nulls_first(expected_line_dedup(documents, min_sites))


def test_counts_distinct_sites_not_occurrences(spark):
    documents = [
        (i, f"own {i}\n\nhouse style\n  legal \r\nend {i}\n", "hot") for i in range(50)
    ]
    documents += [
        (50, "legal", "b"),
        (51, "legal\nkeep\n\n" * 50_000, None),
        (52, "house style\n", None),
    ]
    assert_matches_reference(
        spark,
        documents + [(*row, "c") for row in make_edge_case_documents()],
        min_sites=3,
    )


def test_counts_near_threshold_are_exact_with_coarse_sketch(spark):
    rng = random.Random(3)
    site_lines = defaultdict(list)
    for n_sites in [*range(280, 320), 5, 1500]:
        for site in rng.sample(range(1500), n_sites):
            site_lines[site].append(f"on {n_sites} sites")
    assert_matches_reference(
        spark,
        [(site, "\n".join(lines), str(site)) for site, lines in site_lines.items()],
        min_sites=300,
        sketch_bits=7,
    )


def test_optionally_keeps_one_copy_of_widely_duplicated_text(spark):
    article = "headline\n\nstory\nstory\n"
    documents = [
        (None, article, "a"),
        (7, article, "b"),
        (4, article, "c"),
        (4, article, "c"),
    ]
    documents += [
        (1, "own\nstory", "a"),
        (None, "headline", "b"),
        (2, None, "a"),
        (3, " ", "a"),
    ]

    result = remove_boilerplate(
        make_corpus(spark, documents, "source"), min_sites=3, spare_one_copy=True
    )

    assert collect_tuples(result, "doc_id", "text", "removed_lines") == [
        (None, "\n", [0, 2, 3]),
        (None, "headline", []),
        (1, "own", [1]),
        (2, None, []),
        (3, " ", []),
        (4, article, []),
        (4, article, []),
        (7, "\n", [0, 2, 3]),
    ]


def test_empty_table(spark):
    assert_matches_reference(spark, [], min_sites=2)
    assert_matches_reference(spark, [], min_sites=2, spare_one_copy=True)
