"""All addresses and numbers in these tests are synthetic or are published test numbers."""

import hashlib
import random
import re

from cellgauge.llm import queries
from cellgauge.llm.pii import find_personal_data, mask_personal_data
from tests.llm.support import (
    make_corpus,
    load_documents,
    make_edge_case_documents,
    sort_nulls_first,
)
from tests.support import get_data_dir, collect_tuples


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_base_spans(text):
    candidates = (
        (kind, m)
        for kind, (pattern, _) in BASE_DETECTORS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *m.span()) for kind, m in candidates if BASE_DETECTORS[kind][1](m[0])
    ]


def collect_pii_spans(spark, *texts):
    rows = (
        find_personal_data(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"  ..-+@_(é\U0001f600\n0",
        "a@b.c",
        "255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
    ]
    documents = [
        (i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(600)
    ]
    documents += [
        *make_edge_case_documents(),
        (700, "0000000000000000000001.2.3.4 99999999999999999999.1.1.1 a@b.c_d@e.f"),
    ]
    rows = find_personal_data(make_corpus(spark, documents)).collect()
    actual = [
        (
            row.doc_id,
            [span[:3] for span in row.pii_spans if span.kind in BASE_DETECTORS],
        )
        for row in rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (doc_id, find_base_spans(text)) for doc_id, text in documents
    )
    for row in rows:
        for span in row.pii_spans:
            assert (
                row.text.encode()[span.byte_start : span.byte_end].decode()
                == row.text[span.start : span.end]
            )


def test_iban_and_card_spans_require_valid_checksums(spark):
    texts = (
        "GB82 WEST 1234 5698 7654 32 BIC",
        "GB83WEST12345698765432",
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
    )
    assert collect_pii_spans(spark, *texts) == [
        [("iban", texts[0][:-4], 0.8)],
        [],
        [("card", texts[2], 0.8)],
        [],
    ]


def test_context_words_adjust_score(spark):
    distant_context = "ssn" + " " * 40 + "123-45-6789"
    texts = (
        "SSN: 123-45-6789",
        "123-45-6789",
        distant_context,
        "ssn 666-45-6789",
        "(202) 555-0123 (fax)",
        "version 1.2.3.4",
    )
    expected = [
        [("ssn", "123-45-6789", 0.6)],
        [],
        [],
        [],
        [("local_phone", "(202) 555-0123", 0.6)],
    ]
    assert collect_pii_spans(spark, *texts) == [*expected, [("ip", "1.2.3.4", 0.5)]]


def test_scales_to_long_repetitive_texts_and_many_spans(spark):
    n = 300_000
    texts = [
        "a" * n + " @",
        "7" * n,
        "1 " * n,
        "x@" + "y." * n,
        "+1" + "(" * n,
        "é a@b.cd " * 30_000,
    ]
    docs = make_corpus(spark, list(enumerate(texts)))
    span_counts = find_personal_data(docs).selectExpr("doc_id", "size(pii_spans)")
    assert collect_tuples(span_counts) == list(enumerate([0, 0, 0, 1, 0, 30_000]))
    assert (
        mask_personal_data(docs.where("doc_id = 5")).first().text
        == "é [EMAIL] " * 30_000
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    documents = [
        (1, "\U0001f600 +4222222222222 é 10.0.0.1"),
        (2, "1.2.3.4@example.org!"),
        *make_edge_case_documents(),
    ]
    masked = mask_personal_data(make_corpus(spark, documents))
    expected = [
        (1, "\U0001f600 [PHONE] é [IP]"),
        (2, "[IP]!"),
        *make_edge_case_documents(),
    ]
    assert collect_tuples(masked, "doc_id", "text") == sort_nulls_first(expected)
    assert masked.columns == make_corpus(spark, []).columns


def test_empty_table(spark):
    assert (
        find_personal_data(make_corpus(spark, [])).collect()
        == mask_personal_data(make_corpus(spark, [])).collect()
        == []
    )


def test_query_hashes_base_spans_without_python_udfs_or_shuffle(spark):
    result = queries.personal_data(spark, get_data_dir("sf0.001"))
    expected = []
    for doc_id, text in load_documents():
        spans = find_base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_tuples(result) == sort_nulls_first(expected)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
