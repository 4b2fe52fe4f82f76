"""ISO-8601 instants as arguments, and time helpers on columns."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: A date, a time to the second or finer, and a zone: Z or an offset.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"


def instant_millis(text: str) -> int:
    """Epoch milliseconds of an ISO-8601 date-time with a zone or offset.

    A date alone or a time without a zone is rejected. Sub-millisecond digits
    are cut off. :func:`instant_column` applies the same rule to a column.
    """
    if not isinstance(text, str) or not re.fullmatch(INSTANT, text, re.ASCII):
        raise ValueError(f"not an ISO-8601 date-time: {text!r}")
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"not an ISO-8601 date-time: {text!r}") from exc
    return (parsed - _EPOCH) // timedelta(milliseconds=1)


def millis_literal(ms: int) -> Column:
    """A timestamp literal for epoch milliseconds."""
    return F.timestamp_millis(F.lit(ms))


def utc_hour(column: Column | str) -> Column:
    """The timestamp cut down to its whole UTC hour, whatever the session zone."""
    col = F.col(column) if isinstance(column, str) else column
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(hour_us)) * F.lit(hour_us))


def is_zoned_instant(column: Column | str) -> Column:
    """Per row: whether the text is an ISO-8601 date-time with a zone or offset."""
    return instant_column(column).isNotNull()


def instant_column(column: Column | str) -> Column:
    """Parse ISO-8601 instant text to a timestamp (null when invalid)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(INSTANT + r"\z"), col.try_cast("timestamp"))
