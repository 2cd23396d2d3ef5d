import math

import pytest
from pyspark.sql import functions as F

from cellgauge.functions.time import HOUR_MS
from cellgauge.schemas import COUNTER_FILE_SCHEMA, HISTORY_SCHEMA
from cellgauge.sources.counter_files import land_counter_files, read_counter_files
from cellgauge.sources.hourly import read_hourly, write_hourly
from tests.support import configured, make_df, collect_tuples

HEADER = "neId,neType,counterCode,counterValue,vendorName,granularity,startTime"


def test_parses_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    # Synthetic CSV lines; those in the second list are intentionally malformed.
    valid = [
        ' A ,"x,y",c,-5,v,15,0',
        'B,"say ""hi""",c,,v,,',
        ',"",,"7",,,',
        "#C,back\\slash,c,1,v,1,1",
    ]
    malformed = [
        "A,t,c,1,v",
        "A,t,c,1,v,15,0,extra",
        "A,t,c,NIL,v,15,0",
        "A,t,c,1.5,v,15,0",
        "A,t,c,1,v,15,0,",
    ]
    malformed += [
        f"A,t,c,{2**63},v,15,0",
        f"A,t,c,1,v,{2**31},0",
        "A,t,c, 1,v,15,0",
        HEADER,
    ]
    malformed += [
        "   ",
        "\t",
        '"B",t,c,"NIL",v,15,0',
        "A,t,c,1,v,15,0\r",
        '"never closed,t,c,1,v,15,0',
    ]
    valid += ['D,"lone\rreturn",c,2,v,1,1']
    (tmp_path / "a b+%41.csv").write_text("\r\n".join([HEADER, *valid, "", *malformed]))

    lines_df = read_counter_files(spark, str(tmp_path))

    assert collect_tuples(
        lines_df.where("rejected_line IS NULL"), "ne_id", "ne_type", "counter_value"
    ) == [
        (None, None, 7),
        (" A ", "x,y", -5),
        ("#C", "back\\slash", 1),
        ("B", 'say "hi"', None),
        ("D", "lone\rreturn", 2),
    ]
    rejected_df = lines_df.where("rejected_line IS NOT NULL")
    assert collect_tuples(rejected_df, "file_name", "rejected_line") == [
        ("a b+%41.csv", line) for line in sorted(malformed)
    ]


def test_splits_large_file_across_partitions_and_skips_only_headers(spark, tmp_path):
    line_counts = {
        "large/same.csv": 2000,
        "small/same.csv": 3,
        "other/same.csv": 3,
        "small/bare.csv": 0,
    }
    for name, n_lines in line_counts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            "\r\n".join(["", HEADER, *(f"A,t,c,{i},v,15,0" for i in range(n_lines))])
        )
    small_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "4099",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1000",
    }

    with configured(spark, small_partitions_conf):
        lines_df = read_counter_files(spark, str(tmp_path)).withColumn(
            "task", F.spark_partition_id()
        )
        actual = collect_tuples(
            lines_df, "counter_value", "file_name", "rejected_line", "task"
        )

    assert [row[:3] for row in actual] == sorted(
        (i, "same.csv", None) for n in line_counts.values() for i in range(n)
    )
    assert len({partition_id for *_, partition_id in actual}) >= 8


def test_landing_preserves_special_file_names(spark, tmp_path):
    names = ["plain.csv", "_hidden", ".dot", "../up", "a b+c%2F*{x}:ñ.csv", ""]
    archive_df = make_df(
        spark,
        COUNTER_FILE_SCHEMA,
        [{"file_name": name} for name in names],
        content=f"{HEADER}\nA,,,,,,",
    )

    land_counter_files(archive_df, str(tmp_path))

    assert collect_tuples(read_counter_files(spark, str(tmp_path)), "file_name") == [
        (name,) for name in sorted(names)
    ]


def test_rerun_overwrites_affected_partitions_and_range_read_prunes_partitions(
    spark, tmp_path
):
    def write_run(run_id, *start_times):
        write_hourly(
            make_df(
                spark,
                HISTORY_SCHEMA,
                [{"start_time": t} for t in start_times],
                ne_id=run_id,
            ),
            str(tmp_path),
        )

    write_run("first", None, 0, HOUR_MS, HOUR_MS + 9, 2 * HOUR_MS)
    write_run("second", HOUR_MS + 1, HOUR_MS + 5)

    assert collect_tuples(
        read_hourly(spark, str(tmp_path), HISTORY_SCHEMA), "start_time", "ne_id"
    ) == [
        (None, "first"),
        (0, "first"),
        (HOUR_MS + 1, "second"),
        (HOUR_MS + 5, "second"),
        (2 * HOUR_MS, "first"),
    ]
    range_df = read_hourly(
        spark, str(tmp_path), HISTORY_SCHEMA, HOUR_MS + 2, 2 * HOUR_MS
    )
    assert collect_tuples(range_df, "start_time", "event_hour") == [
        (HOUR_MS + 5, "1970.01.01.01")
    ]
    assert all("event_hour=1970.01.01.01" in file for file in range_df.inputFiles())
    assert read_hourly(spark, str(tmp_path), HISTORY_SCHEMA, 9 * HOUR_MS).isEmpty()
