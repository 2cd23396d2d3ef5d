"""Incremental exact deduplication of a folder of documents, using stateful streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.frames import session_settings, materialize, text_or_empty
from cellgauge.operators.joins import join_null_safe
from cellgauge.sources.files import build_file_stream_reader
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.workspace import create_scratch_folder
from cellgauge.streaming.runner import Run, start_foreach_batch

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise every state partition preallocates megabytes of disk that it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file:string,row:bigint>"
_INGESTED_SCHEMA = {
    "doc_id": "bigint",
    "digest": "string",
    "locator": _LOCATOR_TYPE,
    "delivery": "string",
}
_GROUP_SCHEMA = {
    "digest": "string",
    "keep_id": "bigint",
    "keeper": _LOCATOR_TYPE,
    "group_size": "bigint",
}
_COLLISION_SCHEMA = {"digest": "string", "locator": _LOCATOR_TYPE, "content": "string"}


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return F.sha2(content, 256)


@dataclass
class DedupStream:
    """Groups duplicate texts in the Parquet files at ``source``, persisting state in ``folder``.

    Texts are compared after collapsing each run of whitespace to one space. For every digest seen,
    RocksDB stores the id of the retained row and the file and row index of the first occurrence.
    State never expires and contains no text. A row that matches a known digest is compared in full
    with the first occurrence, so a hash collision never merges different texts. Source files must
    therefore be immutable.

    Duplicates are pre-aggregated in each task before the state update, so large groups do not become hot keys.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        self._arrivals = BatchLog(
            self.spark, f"{self.folder}/arrivals", _INGESTED_SCHEMA
        )
        self._groups = BatchLog(self.spark, f"{self.folder}/groups", _GROUP_SCHEMA)
        self._collisions = BatchLog(
            self.spark, f"{self.folder}/collisions", _COLLISION_SCHEMA
        )

    def catch_up(self) -> DataFrame:
        """Ingest files added since the last call and return deduplication results for all rows so far.

        Each row has ``doc_id``, ``digest``, ``group_size``, ``keep_id`` and a ``kept`` flag.
        Exactly one row per group is kept: the one with the lowest id, with nulls last and ties broken
        by source position. Null text is treated as empty. Other columns are ignored.
        If a call fails, the next one resumes from the checkpoint.
        """
        config = Run(f"{self.folder}/checkpoints", drain=True)
        start_foreach_batch(
            self._read_source(), self._log_arrivals, config.stage("arrivals")
        ).awaitTermination()
        with session_settings(self.spark, _ROCKSDB_STATE_CONF):
            start_foreach_batch(
                self._track_digests(),
                self._settle,
                config.stage("digests"),
                stateful=True,
            ).awaitTermination()
        return self._verdicts()

    def _read_source(self) -> DataFrame:
        reader = build_file_stream_reader(self.spark, self.files_per_batch).schema(
            _DOCUMENT_SCHEMA
        )
        # Use a glob pattern so the source can be either a single file or a folder.
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        docs = reader.parquet(f"{parent}{slash}{{{name}}}")
        return docs.select(
            "doc_id", self.digest(_normalized_text()).alias("digest"), _row_locator()
        )

    def _log_arrivals(self, batch: DataFrame, batch_label: str) -> None:
        self._arrivals.append(
            batch.withColumn("delivery", F.lit(batch_label)), batch_label
        )

    def _track_digests(self) -> DataFrame:
        """Return a stream of ingested rows unioned with the updated state of their digests."""
        ingested = self._arrivals.stream()
        # Batch labels increase monotonically, so a digest's first occurrence (``witness``) never changes.
        first_occurrence = F.min(F.struct("delivery", "locator"))["locator"].alias(
            "witness"
        )
        state = ingested.groupBy("digest").agg(first_occurrence, *_group_aggregates())
        return state.unionByName(
            ingested.select("digest", "locator"), allowMissingColumns=True
        )

    def _settle(self, batch: DataFrame, batch_label: str) -> None:
        updated_groups = batch.where(F.isnotnull("witness"))
        ingested = batch.where(F.isnull("witness")).select("digest", "locator")
        matches = materialize(
            ingested.join(updated_groups.select("digest", "witness"), "digest").where(
                "locator <> witness"
            )
        )

        contents = materialize(
            self._fetch(
                matches.select(
                    F.explode(F.array("locator", "witness")).alias("locator")
                )
            )
        )
        reference_contents = contents.toDF("witness", "known")
        content_pairs = matches.join(contents, "locator", "left").join(
            reference_contents, "witness", "left"
        )
        source_changed_error = F.raise_error(
            F.lit(f"a file of {self.source} changed after it was read")
        )
        self._collisions.append(
            content_pairs.where(
                F.coalesce(F.col("content") != F.col("known"), source_changed_error)
            ),
            batch_label,
        )
        self._groups.append(updated_groups, batch_label)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalized text at each locator, opening only the referenced files."""
        locators = locators.distinct()
        file_paths = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        docs = locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        docs = docs.where(F.col("_metadata.file_path").isin(file_paths)).select(
            _row_locator(), "text"
        )
        # Force a sort-merge join: locators compress so well that Spark could choose an oversized broadcast.
        return docs.join(locators.hint("merge"), "locator", "semi").select(
            "locator", _normalized_text().alias("content")
        )

    def _verdicts(self) -> DataFrame:
        ingested = self._arrivals.read()
        collisions = self._collisions.read()
        # Groups only grow, so the largest version is the latest.
        latest = F.max(F.struct("group_size", "keep_id", "keeper")).alias("latest")
        groups = materialize(
            self._groups.read()
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )
        results = ingested.join(groups, "digest")
        if not collisions.isEmpty():
            results = results.join(collisions, "digest", "anti").unionByName(
                _resolve_hash_collisions(ingested, collisions)
            )
        is_kept = (F.col("locator") == F.col("keeper")).alias("kept")
        return results.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Stage ``docs`` as Parquet in a scratch folder and return the results of ``DedupStream.catch_up``."""
    folder = create_scratch_folder(docs.sparkSession)
    docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).write.parquet(f"{folder}/source")
    return DedupStream(docs.sparkSession, f"{folder}/source", folder, digest).catch_up()


def _normalized_text() -> Column:
    # A single space is already normalized; not matching it saves one replacement per word.
    return F.regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _group_aggregates() -> list[Column]:
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "locator"))
    return [
        canonical["doc_id"].alias("keep_id"),
        canonical["locator"].alias("keeper"),
        F.count("*").alias("group_size"),
    ]


def _resolve_hash_collisions(ingested: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by ``content``, which is null for rows that match the first occurrence."""
    colliding_rows = ingested.join(collisions, "digest", "semi").join(
        collisions, ["digest", "locator"], "left"
    )
    groups = colliding_rows.groupBy("digest", "content").agg(*_group_aggregates())
    return join_null_safe(colliding_rows, groups, ["digest", "content"], "inner").drop(
        "content"
    )
