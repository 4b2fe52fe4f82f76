"""Payload checks that run inside the JVM: UTF-8 validity and JSON shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def as_text(column: Column | str) -> Column:
    """Bytes read as UTF-8 text byte for byte (invalid bytes are kept)."""
    return _col(column).cast("string")


def is_valid_utf8(column: Column | str) -> Column:
    """Whether bytes are well-formed UTF-8 (overlong forms and surrogates fail)."""
    return F.call_function("is_valid_utf8", as_text(column))


def byte_length(column: Column | str) -> Column:
    """Length in bytes; null for null."""
    return F.octet_length(_col(column))


def is_json_object(text: Column | str) -> Column:
    """Whether text is exactly one JSON object (RFC 8259) between white space.

    Names may repeat. The parser is strict about the grammar but stops after
    the first value. Parsed as ``[text]``, any text after the object either
    breaks the array or adds elements, unless it starts by closing the array
    with ``]``. Only text holding a ``]`` can do that, and only such text is
    parsed a second time as ``[text,{}]``, which then lacks the last element.
    """
    t = _col(text)
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

    def elements(end: str) -> Column:  # null elements count, as the text may go on with ",null"
        return F.size(F.from_json(F.concat(F.lit("["), t, F.lit(end)), "array<map<string,string>>", strict))

    valid = F.when(t.rlike("^[ \t\n\r]*[{]") & F.call_function("is_valid_utf8", t) & (elements("]") == 1),
                   F.when(F.instr(t, "]") > 0, elements(",{}]") == 2).otherwise(F.lit(True))).otherwise(F.lit(False))
    return F.coalesce(valid, F.lit(False))
