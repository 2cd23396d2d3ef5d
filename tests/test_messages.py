"""Tests for message serialization and Kafka I/O. All payloads are synthetic, and many are intentionally malformed."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from cellgauge.operators import messages
from cellgauge.schemas import ENRICHED_KPI_SCHEMA, MESSAGE_SCHEMA
from cellgauge.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.support import make_df, collect_tuples


def decode_payloads(spark, decode, payloads, *columns):
    df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [{"msg_id": i, "payload": payload} for i, payload in enumerate(payloads)],
    )
    return [row[1:] for row in collect_tuples(decode(df), "msg_id", *columns)]


def test_payload_must_be_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        "oops",
        "5",
        "null",
        '[{"neId":"A"}]',
        '{"neId":"A"',
        "{'neId':'A'}",
    ]
    malformed += [
        '{"neId":"A"} x',
        '{"neId":"A"}{}',
        '{"neId":"A"},{}',
        '{"neId":"A"}]',
        '{"neId":"A","x":NaN}',
    ]
    malformed += [
        '{"neId":"A","x":[1,',
        '{"neId":"A",}',
        '{"neId":"A","granularity":01}',
        '{"neId":"A"},null]',
    ]
    malformed += [
        '{"neId":"A","counterValue":1x}',
        '{"neId":"A","neType":"\\q"}',
        '{"neId":"A","neType":tru}',
    ]
    malformed += ['{"neId":"A"},{"endOfPayload":1}]']
    valid = ["{}", ' {\n"neId" : "A" } ']

    actual = decode_payloads(
        spark, messages.decode_counters, malformed + valid, "readable", "ne_id"
    )

    assert dict(zip(malformed, actual)) == dict.fromkeys(malformed, (False, None))
    assert actual[len(malformed) :] == [(True, None), (True, "A")]


def test_type_mismatch_nulls_only_affected_field(spark):
    values = [
        '"5"',
        "5.5",
        "5.0",
        "5e0",
        str(2**63),
        "9" * 60,
        "true",
        "[5]",
        '{"a":5}',
        "null",
    ]
    payloads = [f'{{"counterValue":{value},"neId":"A"}}' for value in values]
    payloads += [
        '{"neId":7,"counterValue":-9223372036854775808}',
        '{"NEID":"A","x":{"neId":"B"}}',
    ]

    actual = decode_payloads(
        spark, messages.decode_counters, payloads, "ne_id", "counter_value"
    )

    assert actual == [("A", None)] * len(values) + [(None, -(2**63)), (None, None)]


def test_numbers_and_booleans_must_not_be_quoted(spark):
    payloads = ['{"kpiValue":"1.5","anomaly":"true"}', '{"kpiValue":2,"anomaly":1}']
    payloads += [
        '{"kpiValue":1.5e2,"anomaly":true}',
        '{"kpiValue":1e999}',
        '{"kpiValue":123456789012345678.0005}',
    ]

    assert decode_payloads(
        spark, messages.decode_anomalies, payloads, "kpi_value", "anomaly"
    ) == [
        (None, None),
        (Decimal(2), None),
        (Decimal(150), True),
        (None, None),
        (Decimal("123456789012345678.001"), None),
    ]


def test_kpi_value_can_be_decoded_as_float32(spark):
    actual = decode_payloads(
        spark,
        lambda df: messages.decode_kpis(df, "float"),
        ['{"kpiValue":123456789.123}'],
        "kpi_value",
    )

    assert actual == [(123456792.0,)]


def test_encoding_omits_nulls_and_floors_timestamp_to_seconds(spark):
    df = make_df(
        spark,
        ENRICHED_KPI_SCHEMA,
        [{}, {"start_time": 1999, "kpi_value": Decimal(5), "postal_code": "007"}],
    )

    assert collect_tuples(messages.encode_kpis(df), "payload") == [
        ('{"startTime":1000,"kpiValue":5.000,"postalCode":"007"}',),
        ("{}",),
    ]


def test_encode_decode_round_trip_preserves_strings(spark):
    names = ["", " x ", 'a"b\\c', "line\nbreak\t\x01", "Señal 📶", "ñ", "null"]
    df = make_df(
        spark,
        ENRICHED_KPI_SCHEMA,
        [{"ne_name": name} for name in names],
        latitude=41.42702537,
    )

    decoded_df = messages.decode_kpis(messages.encode_kpis(df).select("payload"))

    assert collect_tuples(decoded_df, *ENRICHED_KPI_SCHEMA) == collect_tuples(df)


def test_converts_between_kafka_records_and_messages(spark):
    sent_at = datetime(2025, 3, 1)
    records_df = spark.createDataFrame(
        [("é".encode(), 0, 5, sent_at), (b"b", 1, 5, sent_at), (None, 0, 6, sent_at)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )

    messages_df = from_kafka_records(records_df)

    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert [
        payload for _, payload in collect_tuples(messages_df, "msg_id", "payload")
    ] == ["é", "b", None]
    assert to_kafka_records(messages_df).dtypes == [
        ("value", "string"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]


def test_topic_repr_omits_credentials(spark):
    # The password is a dummy value.
    assert "hunter2" not in repr(
        KafkaTopic(spark, "broker:9092", "kpis", options={"password": "hunter2"})
    )


def test_oversized_number_is_null_and_digits_in_strings_are_preserved(spark):
    digits = "7" * 1200
    payload = f'{{"neId":"\\"{digits}","counterValue":{digits},"granularity":15}}'

    actual = decode_payloads(
        spark,
        messages.decode_counters,
        [payload],
        "readable",
        "ne_id",
        "counter_value",
        "granularity",
    )

    assert actual == [(True, f'"{digits}', None, 15)]


def test_passes_topic_and_options_to_kafka_connector(spark, monkeypatch):
    # The connector is stubbed, and the broker address is a placeholder.
    records_df = spark.sql(
        "SELECT 0L AS offset, 0 AS partition, now() AS timestamp, binary('{}') AS value"
    )
    captured = {}
    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            io_class, "format", lambda self, name: captured.update(format=name) or self
        )
        monkeypatch.setattr(
            io_class,
            "option",
            lambda self, name, value: captured.update({name: value}) or self,
        )
        monkeypatch.setattr(
            io_class,
            "options",
            lambda self, **options: captured.update(options) or self,
        )
        monkeypatch.setattr(
            io_class,
            "save" if io_class is DataFrameWriter else "load",
            lambda self: records_df,
        )
    topic = KafkaTopic(
        spark, "broker:9092", "metrics", options={"maxOffsetsPerTrigger": "9"}
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "9",
    }

    for operation, operation_options in [
        (topic.subscribe, {"subscribe": "metrics", "startingOffsets": "latest"}),
        (topic.read, {"subscribe": "metrics", "startingOffsets": "earliest"}),
        (
            lambda: topic.publish(from_kafka_records(records_df), "label"),
            {"topic": "metrics"},
        ),
    ]:
        captured.clear()
        operation()
        assert captured == common_options | operation_options
