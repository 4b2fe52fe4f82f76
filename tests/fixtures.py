"""Small record tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from logsift.schemas import RAW_SCHEMA, STORED_SCHEMA

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def three_messages(spark):
    """Three keyed JSON messages over two partitions of topic demo."""
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [
        (b"gate-7", b'{"state":"open","lane":2}', "demo", 0, 11, t),
        (b"gate-9", b'{"state":"stuck","lane":1}', "demo", 1, 4, t),
        (b"gate-12", b'{"state":"open","lane":3}', "demo", 0, 15, t),
    ]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def out_of_order_log(spark):
    """One topic: out-of-order times in partition 0, gaps in 1, an idle partition 2."""
    layout = {0: [(0, 10), (1, 20), (2, 15), (3, 30), (4, 25), (5, 40)], 1: [(5, 12), (7, 22), (9, 28)],
              2: [(0, 1), (1, 2)]}
    rows = [("log", p, o, ts(s), b"k", b"v") for p, items in layout.items() for o, s in items]
    return spark.createDataFrame(rows, RAW_SCHEMA)


AWKWARD = [b"a failed b", b"x\nfailed\ny", b"FAILED", None, b"", b"failed\n"]


def awkward_payloads(spark):
    """Values with line breaks, case changes, a null and an empty value, keyed by id."""
    rows = [("odd", 0, i, ts(i), v, v) for i, v in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def stored(spark, rows):
    """Stored records from (topic, partition, offset, seconds, key, value) tuples."""
    full = [(t, p, o, ts(s), 0, k, v, None) for t, p, o, s, k, v in rows]
    return spark.createDataFrame(full, STORED_SCHEMA)
