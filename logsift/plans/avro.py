"""Load a topic of Avro payloads into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift import sinks
from logsift.functions.avro import from_avro_payload
from logsift.operators.records import distinct_records
from logsift.schemas import RECORD_KEY
from logsift.session import fresh_folder
from logsift.sources.tables import read_table, select_topics

#: Columns of a purchase order.
ORDER_FIELDS = ("order_id", "customer_id", "amount_cents", "currency", "note", "lines")


def decode_topic(records: DataFrame, registry: DataFrame, topic: str, fields: tuple[str, ...]) -> DataFrame:
    """Each record of the topic once, its payload resolved to the topic's newest schema.

    ``status`` is ``tombstone`` for a null value, ``ok``, or ``invalid`` for a
    payload that can't be read; only ``ok`` rows have a schema id and fields.
    The driver and every task hold the registry, which has a row per version.
    """
    schemas = registry.select("schema_id", "topic", "version", "schema").collect()
    newest = max((s for s in schemas if s.topic == topic), key=lambda s: s.version, default=None)
    if newest is None:
        raise ValueError(f"the registry has no schema for topic {topic}")
    payload = from_avro_payload(F.col("value"), {s.schema_id: s.schema for s in schemas}, newest.schema)
    rows = distinct_records(select_topics(records, topic)).withColumn("_p", payload)
    status = F.when(F.col("value").isNull(), "tombstone").when(F.col("_p.schema_id").isNotNull(), "ok").otherwise("invalid")
    return rows.select(*RECORD_KEY, "timestamp", F.col("key").cast("string").alias("key"), status.alias("status"),
                       "_p.schema_id", *[F.col(f"_p.`{f}`").alias(f) for f in fields])


def load_avro_topic(spark: SparkSession, data_dir: str, topic: str = "purchase-orders", fields: tuple[str, ...] = ORDER_FIELDS,
                    out_dir: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the decoded topic to one folder, and unreadable records with their bytes to another."""
    records = read_table(spark, data_dir, "avro_records")
    decoded = decode_topic(records, read_table(spark, data_dir, "avro_schemas"), topic, fields)
    table = sinks.read_parquet(spark, sinks.write_parquet(decoded, out_dir or fresh_folder(spark, "avro-table")))
    invalid = records.join(table.where("status = 'invalid'").select(*RECORD_KEY), RECORD_KEY, "left_semi")
    sinks.write_parquet(distinct_records(invalid), quarantine or fresh_folder(spark, "avro-quarantine"))
    return table
