"""What one task holds doesn't grow with the log. All records are made up."""

import pytest
from pyspark.sql import functions as F

from streamtally.operators import records
from streamtally.operators.words import first_seen, interval_counts, record_texts


@pytest.fixture
def log(spark):
    text = F.concat_ws(" ", F.lit("all"), F.col("id") % 7, F.col("id") % 3)
    rows = spark.range(200).select(
        F.lit("test").alias("topic"),
        (F.col("id") % 2).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        text.cast("binary").alias("value"),
        F.timestamp_seconds(F.col("id") % 60).alias("timestamp"),
    )
    return rows.unionByName(rows.where("id % 5 = 0"))


def test_tasks_follow_the_number_of_records(log, monkeypatch):
    monkeypatch.setattr(records, "TEXTS_PER_TASK", 10)
    assert record_texts(log).rdd.getNumPartitions() == 24
