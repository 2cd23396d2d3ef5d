import hashlib
import os
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cellgauge.llm.exact_dedup import DedupStream, find_exact_duplicates
from tests.llm.support import make_corpus, make_edge_case_documents, sort_nulls_first
from tests.support import collect_tuples


def verdicts(
    documents, digest=lambda content: hashlib.sha256(content.encode()).hexdigest()
):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    rows = (
        (member_id, ids[0], len(ids), i == 0, digest(text))
        for text, ids in ids_by_text.items()
        for i, member_id in enumerate(ids)
    )
    return sort_nulls_first(rows)


def write_documents(path, documents):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(list(zip(*documents)), ["doc_id", "text"]), path)


def test_exact_duplicates_match_brute_force(spark):
    texts = [
        "a b",
        "a\tb",
        "a \n b",
        " a b",
        "a b ",
        "A b",
        "a b",
        "\n",
        *["copy"] * 500,
    ]
    documents = [*zip(range(600, 0, -1), texts), *make_edge_case_documents()]
    assert collect_tuples(
        find_exact_duplicates(make_corpus(spark, documents))
    ) == verdicts(documents)


def test_state_survives_restarts_and_hash_collisions_do_not_merge_documents(
    spark, tmp_path, monkeypatch
):
    def make_stream():
        # Use the text length as the digest so that most of these texts collide.
        folders = str(tmp_path / "in box"), str(tmp_path / "state")
        return DedupStream(
            spark, *folders, digest=lambda content: F.length(content).cast("string")
        )

    first_batch = [(5, "aa"), (6, "bb"), (7, "aa"), (8, "long")]
    second_batch = [(1, "bb"), (2, "cc"), (9, "aa"), (3, "long")]
    write_documents(tmp_path / "in box" / "b.parquet", first_batch)
    assert collect_tuples(make_stream().catch_up()) == verdicts(
        first_batch, lambda content: str(len(content))
    )

    write_documents(tmp_path / "in box" / "a.parquet", second_batch)
    os.utime(tmp_path / "in box" / "a.parquet", (1e9, 1e9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupStream, "_fetch", lambda *_: 1 / 0)
        make_stream().catch_up()
    assert collect_tuples(make_stream().catch_up()) == verdicts(
        first_batch + second_batch, lambda content: str(len(content))
    )
    assert "RocksDB" in (tmp_path / "state/checkpoints/digests/offsets/0").read_text()


def test_empty_table(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
