import json

import pytest

from streamtally.sources.kafka import assign_json, kafka_read_options, kafka_write_options, starting_offsets_json


def test_starting_offsets_name_every_partition():
    js = json.loads(starting_offsets_json({"test": {0: 100, 1: 200}}, {"test": [0, 1, 2]}))
    assert js == {"test": {"0": 100, "1": 200, "2": -2}}


def test_read_options_modes():
    latest = kafka_read_options("b:9092", topics=["test"])
    assert latest["subscribe"] == "test" and latest["startingOffsets"] == "latest"
    capped = kafka_read_options("b:9092", topics=["test"], starting_offsets='{"test":{"0":5}}', max_offsets_per_trigger=50000 * 6)
    assert capped["maxOffsetsPerTrigger"] == "300000"
    one = kafka_read_options("b:9092", assign=assign_json("test", [1]))
    assert json.loads(one["assign"]) == {"test": [1]} and "subscribe" not in one
    with pytest.raises(ValueError):
        kafka_read_options("b:9092")


def test_write_options_ack_all_no_retries():
    w = kafka_write_options("b:9092")
    assert w["kafka.acks"] == "all" and w["kafka.retries"] == "0"


def test_recommended_settings_apply(spark):
    from streamtally.session import RECOMMENDED_SETTINGS, apply_recommended_settings

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_SETTINGS}
    try:
        apply_recommended_settings(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_SETTINGS.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_kafka_columns_map_onto_the_log_schema(spark):
    import datetime as dt

    from streamtally.sources.kafka import kafka_log_columns
    from streamtally.sources.schemas import LOG_SCHEMA

    # A made-up row shaped like Spark's Kafka source output.
    raw = spark.createDataFrame(
        [(b"k", b"v", "test", 0, 5, dt.datetime(2026, 3, 2), 0, [("msg_id", b"7")])],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>",
    )
    out = kafka_log_columns(raw)
    assert [f.name for f in out.schema.fields] == [f.name for f in LOG_SCHEMA.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in LOG_SCHEMA.fields]
