"""Offset specs: where a read starts or ends in each log partition.

A spec is ``earliest``, ``latest`` or a JSON object such as
``{"demo":{"0":23,"1":-2}}`` naming an offset per partition, where ``-2``
stands for the partition's earliest offset and ``-1`` for its latest (one
past the last record). A bare number is not a spec.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARLIEST = -2
LATEST = -1


@dataclass(frozen=True)
class OffsetSpec:
    """A parsed offset spec."""

    kind: str  # "earliest", "latest" or "json"
    offsets: dict = field(default_factory=dict)  # topic -> {partition: offset}

    def names(self, topic: str, partition: int) -> bool:
        """Whether the spec covers this partition."""
        return self.kind != "json" or partition in self.offsets.get(topic, {})

    def offset_for(self, topic: str, partition: int) -> int:
        if self.kind == "earliest":
            return EARLIEST
        if self.kind == "latest":
            return LATEST
        return self.offsets[topic][partition]


def parse_offset_spec(text: str | None, default: str) -> OffsetSpec:
    """Parse a spec; ``None`` means the default (``earliest`` or ``latest``)."""
    if text is None:
        text = default
    if text in ("earliest", "latest"):
        return OffsetSpec(text)
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"offset spec is neither earliest, latest nor JSON: {text!r}") from exc
    if not isinstance(parsed, dict):
        raise ValueError(f"offset spec must be a JSON object, not {text!r}")
    offsets: dict[str, dict[int, int]] = {}
    for topic, parts in parsed.items():
        if not isinstance(parts, dict):
            raise ValueError(f"offset spec for topic {topic!r} must be an object")
        per_topic = {}
        for part, off in parts.items():
            if not str(part).lstrip("-").isdigit():
                raise ValueError(f"partition {part!r} is not a number")
            if isinstance(off, bool) or not isinstance(off, int):
                raise ValueError(f"offset {off!r} of {topic}/{part} is not an integer")
            if off < EARLIEST:
                raise ValueError(f"offset {off} of {topic}/{part} is invalid")
            per_topic[int(part)] = off
        offsets[topic] = per_topic
    return OffsetSpec("json", offsets)


#: The Spark type of a JSON spec read from a column.
SPEC_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))


def spec_entries(column: Column | str) -> Column:
    """Parse spec text per row into ``map<topic, map<partition, offset>>``.

    Null when the text is not one JSON object of objects of integers.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.from_json(col, SPEC_TYPE, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
