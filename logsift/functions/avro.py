"""Avro payloads behind a schema id, read with the schema they were written in and resolved to another.

Supported are plain types, arrays, unions and records. A payload is a zero
byte, the schema id as four bytes and one binary record.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Takes bytes and a position; returns the value there and the position behind it.
Read = Callable[[bytes, int], tuple[Any, int]]

SPARK_TYPES = {"boolean": "boolean", "int": "int", "long": "bigint", "float": "float", "double": "double", "string": "string", "bytes": "binary"}
#: Types that a reader may ask for where the writer used another.
WIDER = {"int": ("long", "float", "double"), "long": ("float", "double"), "float": ("double",), "string": ("bytes",), "bytes": ("string",)}


def kind_of(schema: Any) -> str:
    return "union" if isinstance(schema, list) else schema if isinstance(schema, str) else kind_of(schema["type"])


def spark_type(schema: Any) -> str:
    """Spark's name for a schema's type; a union may only add null to one type."""
    kind = kind_of(schema)
    if kind == "union":
        (only,) = [x for x in schema if x != "null"]
        return spark_type(only)
    if kind == "array":
        return f"array<{spark_type(schema['items'])}>"
    if kind == "record":
        return "struct<" + ", ".join(f"`{f['name']}`: {spark_type(f['type'])}" for f in schema["fields"]) + ">"
    return SPARK_TYPES[kind]


def read_number(data: bytes, at: int, bits: int = 64) -> tuple[int, int]:
    """A whole number: seven bits a byte, lowest first, the sign in the lowest bit."""
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            break
    if value >> bits:
        raise ValueError("number out of range")
    return (value >> 1) ^ -(value & 1), at


def read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_number(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("text runs past the end")
    return data[at : at + size], at + size


def plain_reader(kind: str, wanted: str) -> Read:
    """Reads a plain type as the wanted one."""
    if kind != wanted and wanted not in WIDER.get(kind, ()):
        raise ValueError(f"{kind} can't be read as {wanted}")

    def read(data: bytes, at: int) -> tuple[Any, int]:
        if kind == "null":
            return None, at
        if kind == "boolean":
            return (False, True)[data[at]], at + 1
        if kind in ("int", "long"):
            value, at = read_number(data, at, 32 if kind == "int" else 64)
            return (float(value) if wanted in ("float", "double") else value), at
        if kind in ("float", "double"):
            form = "<f" if kind == "float" else "<d"
            return struct.unpack_from(form, data, at)[0], at + struct.calcsize(form)
        value, at = read_bytes(data, at)
        return (value.decode("utf-8", "replace") if wanted == "string" else value), at

    return read


def array_reader(items: Read) -> Read:
    """Arrays come in blocks; a negative count is followed by the block's size in bytes."""
    def read(data: bytes, at: int) -> tuple[list, int]:
        out: list = []
        while True:
            count, at = read_number(data, at)
            if count == 0:
                return out, at
            if count < 0:
                _, at = read_number(data, at)
            for _ in range(abs(count)):
                value, at = items(data, at)
                out.append(value)

    return read


def record_reader(writer: dict, reader: dict) -> Read:
    """Fields match by name or alias; those that the writer lacks take their default."""
    if writer["name"].split(".")[-1] not in [x.split(".")[-1] for x in (reader["name"], *reader.get("aliases", ()))]:
        raise ValueError("records of different names")
    written = {f["name"] for f in writer["fields"]}
    source = {f["name"]: next((x for x in (f["name"], *f.get("aliases", ())) if x in written), None) for f in reader["fields"]}
    if any(source[f["name"]] is None and "default" not in f for f in reader["fields"]):
        raise ValueError("a field has neither a value nor a default")
    defaults = {f["name"]: f["default"] for f in reader["fields"] if source[f["name"]] is None}
    wanted = {source[f["name"]]: f for f in reader["fields"] if source[f["name"]]}
    steps = [(wanted[f["name"]]["name"] if f["name"] in wanted else None,
              payload_reader(f["type"], wanted.get(f["name"], f)["type"])) for f in writer["fields"]]

    def read(data: bytes, at: int) -> tuple[dict, int]:
        out = dict(defaults)
        for name, step in steps:
            value, at = step(data, at)
            if name is not None:
                out[name] = value
        return out, at

    return read


def payload_reader(writer: Any, reader: Any) -> Read:
    """Reads what was written in one schema as another; ``ValueError`` if they don't fit."""
    if isinstance(writer, list):
        branches: list[Read | None] = []
        for branch in writer:
            try:
                branches.append(payload_reader(branch, reader))
            except ValueError:
                branches.append(None)  # only values of this branch can't be read

        def read(data: bytes, at: int) -> tuple[Any, int]:
            i, at = read_number(data, at)
            if not 0 <= i < len(branches) or branches[i] is None:
                raise ValueError("no such type in the union")
            return branches[i](data, at)

        return read
    if isinstance(reader, list):
        for branch in sorted(reader, key=lambda x: kind_of(x) != kind_of(writer)):
            try:
                return payload_reader(writer, branch)
            except ValueError:
                continue
        raise ValueError("no type of the union fits")
    kind, wanted = kind_of(writer), kind_of(reader)
    if kind == wanted == "array":
        return array_reader(payload_reader(writer["items"], reader["items"]))
    if kind == wanted == "record":
        return record_reader(writer, reader)
    return plain_reader(kind, wanted)


def read_payload(value: bytes | None, readers: dict[int, Read]) -> dict | None:
    """The record of a payload with its ``schema_id``; None if it can't be read whole."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    schema_id = int.from_bytes(value[1:5], "big")
    if schema_id not in readers:
        return None
    try:
        record, end = readers[schema_id](value, 5)
    except (IndexError, ValueError, struct.error):
        return None
    return {"schema_id": schema_id, **record} if end == len(value) else None


def from_avro_payload(value: Column, schemas: dict[int, str], wanted: str) -> Column:
    """A struct of ``schema_id`` and the fields of the ``wanted`` schema; all are null where a payload can't be read."""
    target = json.loads(wanted)
    names = ["schema_id", *[f["name"] for f in target["fields"]]]

    @F.pandas_udf(spark_type(target).replace("struct<", "struct<schema_id: bigint, ", 1))
    def decode(values: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        readers = {}
        for schema_id, text in schemas.items():
            try:
                readers[schema_id] = payload_reader(json.loads(text), target)
            except ValueError:
                continue  # its payloads can't be resolved and count as unreadable
        for batch in values:
            rows = [read_payload(x, readers) or {} for x in batch]
            yield pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in names})

    return decode(value)
