"""Record filters: key and value patterns, partition, headers, typed JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.payload import is_json_object
from logsift.functions.regex import contains_match, validate_patterns


def record_predicate(key_regex: str | None = None, value_regex: str | None = None,
                     partition: int | None = None) -> Column | None:
    """The AND of whichever filters are set, or ``None`` when none is.

    Unset is not empty: ``""`` is a real pattern that matches every non-null
    text, and partition ``0`` is a real partition.
    """
    parts = []
    if key_regex is not None:
        parts.append(contains_match("key", key_regex))
    if value_regex is not None:
        parts.append(contains_match("value", value_regex))
    if partition is not None:
        parts.append(F.col("partition") == F.lit(int(partition)))
    if not parts:
        return None
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return pred


def filter_records(decoded: DataFrame, key_regex: str | None = None,
                   value_regex: str | None = None, partition: int | None = None) -> DataFrame:
    """Keep decoded records passing every set filter; with none set, keep all.

    Patterns are compiled by the JVM first, so a malformed one raises here
    instead of failing inside tasks.
    """
    validate_patterns(decoded.sparkSession, key_regex, value_regex)
    pred = record_predicate(key_regex, value_regex, partition)
    return decoded if pred is None else decoded.where(pred)


def header_match(header_key: str, value_regex: str) -> tuple[Column, Column]:
    """(has a matching header, first matching header value as text).

    A header matches when its key equals ``header_key`` exactly and its
    non-null value, read as UTF-8, contains a match of the pattern.
    """
    hits = F.filter(
        "headers",
        lambda h: (h["key"] == F.lit(header_key))
        & contains_match(h["value"].cast("string"), value_regex),
    )
    return F.coalesce(F.size(hits) > 0, F.lit(False)), F.get(hits, 0)["value"].cast("string")


def keep_matching_headers(records: DataFrame, header_key: str, value_regex: str) -> DataFrame:
    """Records with a header of that key whose value matches, plus that value."""
    validate_patterns(records.sparkSession, value_regex)
    has, first = header_match(header_key, value_regex)
    return records.where(has).withColumn("header_value", first)


def typed_fields(value_text: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON object payload into a struct of typed fields.

    Anything but one complete JSON object gives a null struct; a field that
    is missing or of another type is null. Names match exactly.
    """
    text = F.col(value_text) if isinstance(value_text, str) else value_text
    # the parser turns any value into text, so text fields are read with their own type first
    is_text = [isinstance(f.dataType, T.StringType) for f in schema.fields]
    parsed = F.from_json(
        text,
        T.StructType([T.StructField(f.name, T.VariantType()) if t else f for f, t in zip(schema.fields, is_text)]),
        {
            "mode": "PERMISSIVE",
            "allowNonNumericNumbers": "false",
            "allowSingleQuotes": "false",
        },
    )

    def field(f: T.StructField, as_text: bool) -> Column:
        value = parsed[f.name]
        if as_text:
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return value.alias(f.name)

    return F.when(is_json_object(text), F.struct(*[field(f, t) for f, t in zip(schema.fields, is_text)]))


def typed_names(schema: T.StructType, taken: Sequence[str]) -> list[str]:
    """Column names of typed fields: a field called like a column in ``taken`` becomes ``payload_<name>``."""
    used = {c.lower() for c in taken}
    return [f"payload_{f.name}" if f.name.lower() in used else f.name for f in schema.fields]


def with_typed_fields(decoded: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Add the payload's typed fields as columns (nulls for non-objects), named by :func:`typed_names`."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = typed_fields("value", schema)
    return decoded.withColumn("_typed", fields).select(
        *decoded.columns, *[F.col("_typed")[f.name].alias(n) for f, n in zip(schema.fields, typed_names(schema, decoded.columns))]
    )
