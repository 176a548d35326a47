"""Fixed schemas. Nothing is inferred: streams and tables are read with these."""

from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# The landed log: the columns of Spark's Kafka source, so a Kafka stream, a file stream or a table
# can feed the same operators. (topic, partition, offset) names one record.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

# Append-only commits of consumer positions; until_offset is the next offset to read.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("commit_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Positions as exported from a wide-column store: row `topic:group`, family `offset`,
# qualifier = partition, value = next offset.
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

OUTGOING_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("start_from", T.StringType()),
        T.StructField("max_rate_per_partition", T.IntegerType()),
        T.StructField("interval_s", T.IntegerType()),
    ]
)

# The cleaned log: decoded text, one row per record.
CLEAN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("malformed", T.BooleanType()),
    ]
)
