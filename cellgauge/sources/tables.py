"""Parquet and JDBC tables with a common read/replace interface."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.time import DAY_MS, HOUR_MS, period_start, utc_date
from cellgauge.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    anti_join_null_safe,
)
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import MAX_TEXT_LENGTH, Schema, to_ddl
from cellgauge.sources import files
from cellgauge.sources.workspace import create_scratch_folder

_METADATA_SCHEMA = {"retracted": "boolean", "version": "string", "event_day": "date"}
_MAX_LISTED_HOURS = 200


class Table(Protocol):
    """Interface for the tables that jobs read and write."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""


class _Version(NamedTuple):
    """A subfolder covering writes ``since`` through ``number``; a full snapshot if ``since`` is 0."""

    number: int
    since: int
    label: str

    @property
    def name(self) -> str:
        return f"version={self.number:010d}-{self.since}-{self.label}"


@dataclass
class FolderTable:
    """A versioned, merge-on-read Parquet table under ``path``, with one subfolder per write.

    Writes are committed by rename and never modify existing files, so an interrupted write
    leaves the table unchanged. ``replace`` writes a full snapshot; ``upsert`` writes a delta
    whose rows supersede older rows with the same ``keys``. An optional label acts as an
    idempotency key, which makes retries safe. Only one job may write at a time.
    With ``time_column``, rows are partitioned by day. The table is compacted once its deltas
    exceed both ``compact_from_bytes`` and a quarter of the base snapshot, which bounds read
    cost at a constant amortized cost per changed row. A base larger than ``sift_from_bytes``
    is prefiltered with a Bloom filter before joins, to avoid shuffling unaffected rows.
    Plain Parquet folders written by other programs can also be read.
    """

    spark: SparkSession
    path: str
    schema: Schema | None = None
    keys: Sequence[str] = ()
    time_column: str | None = None
    fold_every: int = 16
    compact_from_bytes: int = 64 << 20
    sift_from_bytes: int = 1 << 20

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows. ``predicate`` prunes the scan and may reference keys and ``event_day``."""
        live_versions = self._live_versions()
        if not live_versions:
            return self._read_plain()
        base_df = self._scan(live_versions[:1], predicate).drop(*_METADATA_SCHEMA)
        deltas = live_versions[1:]
        if not deltas:
            return base_df
        changed_keys_df = self._scan(deltas, predicate).select(*self.keys)
        upserts_df = (
            self._net_changes(deltas, predicate)
            .where(~F.col("retracted"))
            .drop(*_METADATA_SCHEMA)
        )
        if self._is_large():
            return anti_join_null_safe(
                base_df, self._no_later(changed_keys_df, base_df), self.keys
            ).unionByName(upserts_df)
        return join_null_safe(
            base_df, changed_keys_df, self.keys, "left_anti"
        ).unionByName(upserts_df)

    def written(self, label: str) -> DataFrame:
        """Return the rows written under ``label``, ignoring later writes. Only that version is scanned."""
        matching_versions = [
            version for version in self._versions() if version.label == label
        ]
        return self._scan(
            matching_versions[:1], ~F.col("retracted").eqNullSafe(True)
        ).drop(*_METADATA_SCHEMA)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with the table's non-key columns for each key, or null if unmatched.

        Only the hours present in ``rows`` are scanned. Checkpoint ``rows`` first: it is evaluated more than once.
        """
        value_schema = {
            name: dtype for name, dtype in self.schema.items() if name not in self.keys
        }
        if not self.exists():
            return rows.withColumn(
                "stored", F.lit(None).cast(f"struct<{to_ddl(value_schema)}>")
            )
        stored_df = self.read(self._same_hours(rows))
        if self._is_large():
            lookup_keys_df = _cast_to_schema(
                rows, {key: self.schema[key] for key in self.keys}
            )
            stored_df, _ = split_by_bloom_filter(
                stored_df, self._no_later(lookup_keys_df, stored_df), self.keys
            )
        stored_df = stored_df.select(
            *self.keys, F.struct(*value_schema).alias("stored")
        )
        # Use a sort-merge join: these rows compress so well in Parquet that Spark could pick an oversized broadcast.
        return join_null_safe(rows, stored_df.hint("merge"), self.keys, "left")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(
            name[0] not in "_." for name in files.list_names(self.spark, self.path)
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(
            version.label == label for version in self._versions()
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self.schema = self.schema or dict(rows.dtypes)
        if not self.has(label):
            self._write(_cast_to_schema(rows, self.schema), label, since=0)

    def upsert(
        self, rows: DataFrame, label: str = "", retract: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the keys in ``retract``."""
        if not (self.keys and self.schema):
            raise ValueError(f"{self.path} needs keys and a schema for an upsert")
        if self.has(label):
            return
        if not self.exists():
            self.replace(rows, label)
            return
        if not self._versions():
            self.replace(self._read_plain())
        changes_df = _cast_to_schema(rows, self.schema).withColumn(
            "retracted", F.lit(False)
        )
        if retract is not None:
            tombstones_df = retract.select(*self.keys, F.lit(True).alias("retracted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, label)
        self._fold_changes(label)
        base_path, *delta_paths = (
            f"{self.path}/{version.name}" for version in self._live_versions()
        )
        delta_bytes = sum(files.size(self.spark, path) for path in delta_paths)
        if delta_bytes > self.compact_from_bytes and 4 * delta_bytes > files.size(
            self.spark, base_path
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so that reads are plain scans of large files."""
        df = self.read()
        if self.time_column:
            df = df.withColumn("_hour", period_start(self.time_column, HOUR_MS))
            df = df.hint("rebalance", "_hour").drop("_hour")
        self.replace(df)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions. They may be deleted once their labels can no longer be replayed."""
        live_versions = self._live_versions()
        return [
            f"{self.path}/{version.name}"
            for version in self._versions()
            if version not in live_versions
        ]

    def _is_large(self) -> bool:
        base_paths = (
            f"{self.path}/{version.name}" for version in self._live_versions()[:1]
        )
        return any(
            files.size(self.spark, path) > self.sift_from_bytes for path in base_paths
        )

    def _no_later(self, keys_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Drop keys later than the latest stored time, since they cannot match. This covers most new keys."""
        if self.time_column not in self.keys:
            return keys_df
        event_time = F.col(self.time_column)
        return keys_df.where(
            event_time.isNull()
            | (event_time <= F.lit(stored_df.agg(F.max(event_time)).first()[0]))
        )

    def _versions(self) -> list[_Version]:
        names = files.list_names(self.spark, self.path)
        matches = (re.fullmatch(r"version=(\d+)-(\d+)-(.*)", name) for name in names)
        return [
            _Version(int(match[1]), int(match[2]), match[3])
            for match in matches
            if match
        ]

    def _live_versions(self) -> list[_Version]:
        live_versions = []
        for version in reversed(self._versions()):
            if not live_versions or version.number < live_versions[0].since:
                live_versions.insert(0, version)
        return live_versions

    def _fold_changes(self, label: str) -> None:
        """Merge deltas that span the same number of writes (tiered compaction), so that reads scan few folders."""
        while (
            len(latest_deltas := self._live_versions()[1:][-self.fold_every :])
            == self.fold_every
        ):
            if len({version.number - version.since for version in latest_deltas}) > 1:
                return
            self._write(
                self._net_changes(latest_deltas).drop("version", "event_day"),
                label,
                latest_deltas[0].since,
            )

    def _net_changes(
        self, versions: Sequence[_Version], predicate: Column | None = None
    ) -> DataFrame:
        changes_df = self._scan(versions, predicate)
        return (
            get_latest_records(changes_df, self.keys, ["version"])
            if len(versions) > 1
            else changes_df
        )

    def _read_plain(self) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )

    def _scan(
        self, versions: Sequence[_Version], predicate: Column | None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(to_ddl({**self.schema, **_METADATA_SCHEMA}))
        df = reader.parquet(*(f"{self.path}/{version.name}" for version in versions))
        return df if predicate is None else df.where(predicate)

    def _same_hours(self, rows: DataFrame) -> Column | None:
        """Build a predicate that prunes partitions to the days in ``rows``, and row groups to its hours."""
        if self.time_column is None:
            return None
        hours_df = rows.select(period_start(self.time_column, HOUR_MS)).distinct()
        hours = [
            hour for (hour,) in hours_df.take(_MAX_LISTED_HOURS + 1) if hour is not None
        ]
        if len(hours) >= _MAX_LISTED_HOURS:
            # Safe to collect: there is at most one row per calendar day.
            days = rows.select(utc_date(self.time_column)).dropna().distinct().collect()
            return F.col("event_day").isNull() | F.col("event_day").isin(
                [day for (day,) in days]
            )
        starts = sorted(hour for hour in hours if hour - HOUR_MS not in hours)
        ends = sorted(
            hour + HOUR_MS - 1 for hour in hours if hour + HOUR_MS not in hours
        )
        range_predicates = (
            f"{self.time_column} BETWEEN {start} AND {end}"
            for start, end in zip(starts, ends, strict=True)
        )
        days = [
            utc_date(F.lit(day)) for day in {hour - hour % DAY_MS for hour in hours}
        ]
        day_predicate = F.col("event_day").isNull() | F.col("event_day").isin(days)
        return day_predicate & F.expr(
            " OR ".join([f"{self.time_column} IS NULL", *range_predicates])
        )

    def _write(self, rows: DataFrame, label: str, since: int | None = None) -> None:
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '.', '_' and '-'"
            )
        writer = rows.write
        if self.time_column:
            daily_df = rows.withColumn("event_day", utc_date(self.time_column))
            writer = daily_df.sortWithinPartitions(
                "event_day", self.time_column
            ).write.partitionBy("event_day")
        next_number = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        version = _Version(next_number, next_number if since is None else since, label)
        files.publish_folder(self.spark, self.path, version.name, writer.parquet)


@dataclass
class DatabaseTable:
    """A JDBC table. ``options`` holds credentials and any other Spark JDBC options.

    String columns are created as ``VARCHAR(255)``, or as the database's native text type if
    ``limit_text`` is false. Derby needs the latter, because Spark cannot send it a null ``VARCHAR``.
    If ``primary_key`` is set, it is declared when the table is created, and reads are partitioned into
    key ranges of ``rows_per_task`` rows, unless that is 0 or ``options`` already partitions the read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: Schema
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    limit_text: bool = True
    primary_key: str | None = None
    rows_per_task: int = 250_000

    def read(self) -> DataFrame:
        """Read the table with predicate pushdown. Every action queries the database again.

        Each key range is a separate query, so a concurrent update may be visible in only some partitions.
        """
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=self._key_ranges(),
            properties=dict(self.options),
        )
        return _cast_to_schema(df, self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if necessary.

        Executors write to a staging table, whose rows are then copied in a single
        transaction, so an interrupted run leaves the existing rows unchanged.
        """
        rows = _cast_to_schema(rows, self.schema)
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        quote = self._dialect().quoteIdentifier
        if not self._exists(self.name):
            self._write(rows.limit(0), self.name, "error")
            if self.primary_key:
                alter_sql = f"ALTER TABLE {self.name}"
                key = quote(self.primary_key)
                self._commit(
                    f"{alter_sql} ALTER COLUMN {key} SET NOT NULL",
                    f"{alter_sql} ADD PRIMARY KEY ({key})",
                )
        column_mapping = self._spelling()
        rows = rows.toDF(*(column_mapping[name] for name in self.schema))
        columns = ", ".join(map(quote, rows.columns))

        self._write(rows.limit(0), staging_table, "error")
        try:
            self._write(rows, staging_table, "append")
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            self._commit(f"DELETE FROM {self.name}", insert_sql)
        finally:
            self._commit(f"DROP TABLE {staging_table}")

    def _spelling(self) -> dict[str, str]:
        """Map lowercase column names to their exact names in the database."""
        db_columns = self.spark.read.jdbc(
            self.url, self.name, properties=dict(self.options)
        ).columns
        return {name.lower(): name for name in db_columns}

    def _key_ranges(self) -> list[str] | None:
        """Build JDBC partition predicates. Every row matches exactly one, including rows inserted later."""
        if not (self.primary_key and self.rows_per_task) or "partitioncolumn" in map(
            str.lower, self.options
        ):
            return None
        key = self._dialect().quoteIdentifier(
            self._spelling()[self.primary_key.lower()]
        )
        if not (boundaries := self._key_cuts(key)):
            return None
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        return [
            f"({key} < {boundaries[0]} OR {key} IS NULL)",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _key_cuts(self, key: str) -> list[str]:
        """Return partition boundaries as SQL literals, ``rows_per_task`` rows apart in the database's sort order."""
        connection, _ = self._connect(self.name)
        paging_clause = (
            f"ORDER BY {key} OFFSET {self.rows_per_task:d} ROWS FETCH FIRST 1 ROWS ONLY"
        )
        boundaries = []
        try:
            statement = connection.createStatement()
            while True:
                condition = f"> {boundaries[-1]}" if boundaries else "IS NOT NULL"
                result_set = statement.executeQuery(
                    f"SELECT {key} FROM {self.name} WHERE {key} {condition} {paging_clause}"
                )
                if not result_set.next():
                    return boundaries
                boundaries.append(
                    str(self._dialect().compileValue(result_set.getObject(1)))
                )
        finally:
            connection.close()

    def _write(self, rows: DataFrame, table_name: str, mode: str) -> None:
        properties = dict(self.options)
        if self.limit_text:
            column_types = (
                f"{column} VARCHAR({MAX_TEXT_LENGTH})"
                for column, dtype in rows.dtypes
                if dtype == "string"
            )
            properties.setdefault("createTableColumnTypes", ", ".join(column_types))
        rows.write.jdbc(self.url, table_name, mode, properties)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _connect(self, table_name: str):
        """Open a connection with Spark's JDBC connection factory and return it with the table's JDBC options."""
        jvm = self.spark._jvm
        settings = {
            key: str(value)
            for key, value in {
                **self.options,
                "url": self.url,
                "dbtable": table_name,
            }.items()
        }
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(settings))
        return self._dialect().createConnectionFactory(options).apply(-1), options

    def _exists(self, table_name: str) -> bool:
        connection, options = self._connect(table_name)
        try:
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            return jdbc.JdbcUtils.tableExists(connection, options)
        finally:
            connection.close()

    def _commit(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        connection, _ = self._connect(self.name)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def create_scratch_table(
    spark: SparkSession, schema: Schema | None = None
) -> FolderTable:
    """Create a temporary table in the shared folder. It is deleted when the application exits."""
    return FolderTable(spark, create_scratch_folder(spark), schema)


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
