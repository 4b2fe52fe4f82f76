"""A backup folder compared with the stored slice it came from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsift.plans import backup
from logsift.schemas import RECORD_KEY
from logsift.sources.tables import read_records
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_a_fresh_backup_has_no_differences(spark, tables, scratch):
    folder = os.path.join(data_root(), tables)
    assert backup.verify_backup_contents(spark, folder, out_dir=f"{scratch}/b").count() == 0


def test_tampered_backup_shows_each_problem(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    records = read_records(spark, folder)
    written = backup.write_backup(records, "payments", f"{scratch}/b").cache()
    keys = sorted(tuple(r) for r in written.select(*RECORD_KEY).collect())
    nulls = written.where(F.col("key").isNull() | F.col("value").isNull()).count()
    assert len(keys) > 10 and nulls > 0
    gone, changed, doubled, split = keys[:3], keys[3], keys[4], keys[5]

    def is_key(k):
        return (F.col("topic") == k[0]) & (F.col("partition") == k[1]) & (F.col("offset") == k[2])

    kept = written
    for k in gone:
        kept = kept.where(~is_key(k))
    # Made-up tampering: one edited value, one duplicated row, one duplicate that differs, one foreign row.
    kept = kept.withColumn("value", F.when(is_key(changed), F.lit("edited")).otherwise(F.col("value")))
    kept = kept.unionByName(written.where(is_key(doubled)))
    kept = kept.unionByName(written.where(is_key(split)).withColumn("value", F.lit("other")))
    foreign = written.where(is_key(keys[-1])).withColumn("offset", F.lit(10 ** 12))
    kept = kept.unionByName(foreign)
    got = sorted(tuple(r) for r in backup.compare_backup(records, kept, "payments").collect())
    want = sorted([(*k, "missing") for k in gone] + [(*changed, "changed"), (*doubled, "repeated"),
                                                     (*split, "changed"), (keys[-1][0], keys[-1][1], 10 ** 12, "extra")])
    assert got == want
