"""Copies of JSON topics for test environments: personal data becomes stable masks, all else stays as it was."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.payload import is_json_object
from logsift.operators.records import distinct_records
from logsift.schemas import RECORD_KEY

#: Members whose texts are personal, wherever they are in a payload.
PERSONAL = frozenset({"user", "name", "email", "acct", "actor", "ip", "device"})
#: Goes before a text when it is hashed, so that masks differ from plain hashes.
SALT = "test-copy:"
NOT_AN_OBJECT, REPEATED_NAME = "not one JSON object", "repeated member name"
#: Strings and the signs that give a payload its structure; a colon adds nothing, as a name always comes before it.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],]', re.DOTALL)


def mask(text: str) -> str:
    """The same mask for the same text, in keys and payloads of all topics."""
    return sha256(SALT.encode() + text.encode("utf-8", "surrogatepass")).hexdigest()


def mask_object(text: str, personal: frozenset[str] = PERSONAL) -> str | None:
    """A valid JSON object with every string in or below a personal member masked; ``None`` if an object repeats a name."""
    out, end = [], 0
    # for each open object or array: the names seen (None in an array), whether all of it is personal, and its current member
    names: list[set[str] | None] = []
    hidden: list[bool] = []
    inside, at_name = False, False
    for token in _TOKEN.finditer(text):
        sign = token[0]
        if sign in "{[":
            names.append(set() if sign == "{" else None)
            hidden.append(inside)
            at_name = sign == "{"
        elif sign in "}]":
            names.pop()
            inside, at_name = hidden.pop(), False
        elif sign == ",":
            inside, at_name = hidden[-1], names[-1] is not None
        else:
            plain = json.loads(sign, strict=False) if "\\" in sign else sign[1:-1]
            if at_name:
                if plain in names[-1]:
                    return None
                names[-1].add(plain)
                inside, at_name = hidden[-1] or plain in personal, False
            elif inside:
                out += [text[end : token.start()], f'"{mask(plain)}"']
                end = token.end()
    return "".join(out) + text[end:]


def mask_records(records: DataFrame) -> DataFrame:
    """Each record once with masked ``key`` and ``value``; ``withheld`` tells why a value is left out, which is then null.

    Null keys and values stay null.
    """
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: None if text is None else mask_object(text))

    text = F.col("value").cast("string")
    rows = distinct_records(records.select(
        *RECORD_KEY, "timestamp", "key",
        F.when(is_json_object(text), text).alias("_object"), F.col("value").isNull().alias("_null")))
    reason = F.when(F.col("_null") | F.col("value").isNotNull(), F.lit(None)).when(F.col("_object").isNull(), NOT_AN_OBJECT).otherwise(REPEATED_NAME)
    # masks are long and don't compress, so they are made after records are dealt out
    key = F.sha2(F.concat(F.lit(SALT.encode()), F.col("key")), 256)
    return rows.withColumn("value", masked("_object")).select(*RECORD_KEY, "timestamp", key.alias("key"), "value", reason.alias("withheld"))
