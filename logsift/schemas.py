"""Column names and schemas of log records."""

from pyspark.sql import types as T

#: Columns that identify one record of a log.
RECORD_KEY = ["topic", "partition", "offset"]

#: The six columns of a record, in output order.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
)

#: A record as read from the log: key and value are bytes.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: A record with key and value read as UTF-8 text.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Everything a stored copy of a log keeps for a record.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
