"""Copies of topics that may leave production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift import sinks
from logsift.operators.masking import mask_records
from logsift.schemas import RECORD_KEY
from logsift.session import fresh_folder, materialize, setting
from logsift.sources.tables import read_records, read_table


def masked_test_copy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy all JSON topics for a test environment, with personal data masked.

    ``copy`` under the target holds the records, ``withheld`` the positions of
    those whose payload can't be masked, with the reason and without contents.
    """
    root = out_dir or fresh_folder(spark, "masked-copy")
    topics = read_table(spark, data_dir, "topics").where(F.lower(F.trim("payload_format")) == "json").select("topic").distinct().collect()
    records = read_records(spark, data_dir).where(F.col("topic").isin([r.topic for r in topics]))
    masked = materialize(mask_records(records))
    sinks.write_parquet(masked.where("withheld is not null").select(*RECORD_KEY, F.col("withheld").alias("reason")), f"{root}/withheld")
    with setting(spark, "spark.sql.parquet.compression.codec", "zstd"):  # masks repeat nothing, but have only 16 different signs
        return sinks.read_parquet(spark, sinks.write_parquet(masked.where("withheld is null").drop("withheld"), f"{root}/copy"))
