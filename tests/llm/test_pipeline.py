"""The email address in these tests is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellgauge.llm.frames import materialize
from tests.llm.support import make_corpus, make_edge_case_documents, make_random_text
from tests.support import get_data_dir, collect_tuples


@pytest.fixture
def labelled_dir(tmp_path):
    labels = {
        "doc_id": [*range(0, 60, 2), 300, None],
        "quality": [1] * 32,
        "toxic": [0, None] * 15 + [0, 1],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


def test_every_stage_takes_effect(spark, labelled_dir):
    rng = random.Random(13)
    texts = {i: make_random_text(rng, 100, vocabulary=40) for i in range(60)}
    rows = [
        (i, f"{text}\nAll rights reserved.", f"site{i % 12}")
        for i, text in texts.items()
    ]
    rows += [
        (100 + i, make_random_text(rng, 100, vocabulary=9).replace("w", "$$$"), "spam")
        for i in range(40)
    ]
    rows += [
        (200, texts[3] + " more", "mirror"),
        (201, "too short", None),
        (5, texts[5], None),
    ]
    rows += [
        (202, make_random_text(rng, 100, vocabulary=40) + " someone@example.org", None)
    ]
    texts[300] = make_random_text(rng, 100, vocabulary=40)
    rows += [(300 + i, texts[300], f"site{i}") for i in range(10)]
    rows += [(*row, None) for row in make_edge_case_documents()[:-1]]
    docs = make_corpus(spark, rows, "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )

    results = run_stages(spark, docs, labelled_dir)
    packed = results.pop("packing")
    assert all(result.dtypes == docs.dtypes for result in results.values())
    final = {row.doc_id: row for row in results["pii"].collect()}
    assert set(final) == {*texts, 202, 9004, 9005, 2**63 - 1, None}
    assert all(final[i].text == text for i, text in texts.items())
    assert final[202].text.endswith(" [EMAIL]")
    assert all(
        row.n_chars == len(row.text) and row.kept == row.removed_lines == "extra"
        for row in final.values()
    )
    assert collect_tuples(packed.where("start = 0"), "doc_id") == collect_tuples(
        results["pii"], "doc_id"
    )


def test_empty_table(spark, labelled_dir):
    assert (
        run_stages(spark, make_corpus(spark, [], "source"), labelled_dir)[
            "packing"
        ].collect()
        == []
    )


def test_run_retains_most_documents_and_packs_efficiently(spark):
    totals = corpus_pipeline.run(spark, get_data_dir("sf0.001")).selectExpr(
        "count(DISTINCT doc_id)", "sum(length) / (4096 * count(DISTINCT sequence_id))"
    )
    n_documents, fill_ratio = totals.first()
    assert 120 < n_documents < 200 and fill_ratio > 0.95
