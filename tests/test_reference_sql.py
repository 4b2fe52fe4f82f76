"""Each job with a reference SQL file gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from logsift.plans import backup, incremental, relations, reports, search, streams
from tests.conftest import data_root
from tests.helpers import duck_rows, norm_rows

SQL_DIR = os.path.join(os.path.dirname(reports.__file__))
TABLES = ["records", "topics", "partition_offsets", "backup_runs", "search_requests", "restored_records", "consumer_offsets"]
JOB_MODULES = [search, backup, incremental, relations, reports, streams]


def _job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


#: Tables compared: a regular scale, and a small copy with nulls, repeated rows and repeated keys.
DATA_SETS = ["sf0.01", "odd"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request):
    folder = os.path.join(data_root(), request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_set, name):
    folder, duck = data_set
    df = _job(name)(spark, folder)
    cols, expected = duck_rows(duck, open(os.path.join(SQL_DIR, f"{name}.sql")).read())
    assert df.columns == cols
    got = norm_rows(df.collect())
    want = norm_rows(expected)
    assert got == want, f"{name}: {len(got)} vs {len(want)} distinct rows"
