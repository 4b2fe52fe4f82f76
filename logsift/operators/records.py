"""Decoding and de-duplication of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.schemas import RECORD_KEY

PAYLOAD_FORMATS = ("raw", "json")


def check_format(fmt: str | None) -> str:
    """Normalise a payload format name; ``None`` means ``raw``."""
    name = "raw" if fmt is None else str(fmt).strip().lower()
    if name not in PAYLOAD_FORMATS:
        raise ValueError(f"unknown payload format {fmt!r}; expected raw or json")
    return name


def decode(raw: DataFrame, fmt: str | None = "raw", keep: tuple[str, ...] = ()) -> DataFrame:
    """The six decoded columns: key and value read as UTF-8 text byte for byte.

    The cast neither parses nor validates: null stays null, empty stays
    empty, and bytes that are not UTF-8 are kept as they are. ``raw`` and
    ``json`` give the same rows; JSON payloads stay text. Columns named in
    ``keep`` follow the six.
    """
    check_format(fmt)
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *keep,
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Stored copies of a log repeat whole records where backups overlapped.
    Copies are identical, so any one may stay. The shuffle is hashed on the
    full record key, which spreads even a hot partition or key evenly. Rows
    are dealt out first and sorted only then: few of them are copies, so a
    search for copies in each input split would sort all its payloads for
    nothing.
    """
    return df.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)
