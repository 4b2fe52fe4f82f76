"""Fill-in-the-middle samples: texts cut between lines into prefix, middle and suffix, then put in another order.

One match of a repeated group finds all lines of a text. The ends of its
repetitions give their number and both places to cut.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.texts import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line with its line break; the last one may lack it.
LINES = regex.compile(r"((?>[^\n]*+\n|[^\n]++))*+")
MARKERS = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output binary"


def rearrange(text: str, draws: tuple[int, int, int, int], rate: int, spm: int) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, characters of prefix and middle, and the output for one text.

    The first two draws place the cuts, the third decides by ``rate`` in 100
    whether the text is cut at all, the fourth by ``spm`` in 100 whether the
    suffix comes first.
    """
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= rate or MARKERS.search(text):
        return n, "plain", None, None, text
    a, b = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    before, inside, after = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < spm:
        return n, "spm", a, b - a, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{inside}"
    return n, "psm", a, b - a, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{inside}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and, for each row's whole text, its rearranged ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: empty texts, those with a marker in them and those
    that ``rate`` leaves out stay as they are. ``n`` counts the lines;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts. A null text
    is an empty one. Draws depend on ``seed`` and the key alone, so reruns
    agree and rows that repeat are cut alike; a null key draws as an empty one.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("drawn"),
                         F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    names = ["key", *[f.split()[0] for f in FIELDS.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = []
            for name, data in zip(block.column("drawn").to_pylist(), block.column("text").to_pylist()):
                draws = struct.unpack(">4I", sha256(f"{seed}:{name}".encode()).digest()[:16])
                # bytes that aren't UTF-8 pass through unchanged
                *facts, output = rearrange(data.decode("utf-8", "surrogateescape"), draws, rate, spm)
                found.append((*facts, output.encode("utf-8", "surrogateescape")))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([block.column("key"), *[pa.array(c, k) for c, k in zip(zip(*found), kinds)]], names)

    made = source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, {FIELDS}")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("key", key)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, MARKERS.pattern, -1)  # the first part, before the first marker, is empty
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    rebuilt = F.when(form == "plain", output)
    for name, places in order.items():
        rebuilt = rebuilt.when(form == name, F.concat(*[parts[i] for i in places]))
    return rebuilt
