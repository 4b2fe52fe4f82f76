"""Text batches as byte buffers, so that tasks work on whole batches with numpy.

Tasks that read every word of a large corpus keep the texts of an Arrow batch
as one buffer and describe words, lines and tokenizer pieces as positions in
it. Equal words are found with Arrow's dictionary encoding, so that costly work
(tokenizing a word, running a network over it) is done once per distinct word
of a block instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once; it bounds the memory of a task. A longer text is handled alone.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str | int = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut or join batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    waiting: list[pa.RecordBatch] = []
    held = 0

    def joined() -> pa.RecordBatch:
        return waiting[0] if len(waiting) == 1 else pa.concat_batches(waiting)

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + limit - held, "right"))
            if stop == start and not waiting:
                stop = start + 1
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
                held += int(ends[stop - 1] - before)
            if stop < len(batch):
                yield joined()
                waiting, held = [], 0
                pa.default_memory_pool().release_unused()  # executors count what workers hold on to
            start = stop
    if waiting:
        yield joined()


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], dict[str, object]], fields: list[T.StructField],
              keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` with those that ``compute`` derives from blocks of texts.

    ``compute`` takes the texts of a block and returns an array for each of
    ``fields``. A derived column replaces a kept one of the same name. Nothing
    is shuffled, and columns that aren't asked for aren't read.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    others = [c for c in keep if c != text]
    source = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`").cast("string").alias(text))
    schema = T.StructType([*[source.schema[c] for c in keep], *fields])
    places, names = [source.columns.index(c) for c in keep], [*keep, *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, len(others)):
            found = compute(block.column(len(others)))
            yield pa.RecordBatch.from_arrays([*[block.column(i) for i in places], *[pa.array(found[f.name]) for f in fields]], names)

    return source.mapInArrow(run, schema)


def with_rows(docs: DataFrame, text: str = "text") -> DataFrame:
    """The text column beside ``_row``, which holds all columns of ``docs`` but the text.

    New columns can then be added without clashing with those of ``docs``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.struct(*others).alias("_row") if others else F.lit(None).cast("string").alias("_row"), F.col(f"`{text}`").alias(text))


def rows_of(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, from what :func:`with_rows` made of it."""
    return found.select(*[F.col(text) if c == text else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


@dataclass
class Words:
    """Words of a block, joined by single spaces: word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, with one index more

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's code, and the distinct words (with the space behind them) in order of code."""
        return encode(self.data, self.starts)


@dataclass
class Block:
    """Texts as one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, before: str = "", after: str = "") -> Block:
        """``before`` and ``after`` are added to every text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if before or after:
            add = [pa.scalar(x, pa.large_string()) for x in (before, after, "")]
            column = pc.binary_join_element_wise(add[0], column, add[1], add[2])
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        return cls(data[at[0] : at[-1]], at - at[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, space: np.ndarray | None = None) -> Words:
        """Words are runs without separators: ``\\x20`` and ``\\x09`` to ``\\x0D`` unless ``space`` marks others.

        Every text must end in a separator.
        """
        space = is_space(self.data) if space is None else space
        behind = np.zeros_like(space)
        np.greater(space[1:], space[:-1], out=behind[1:])
        keep = behind | ~space
        data = self.data[keep]
        data[behind[keep]] = 0x20
        ends = np.flatnonzero(data == 0x20)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        return Words(data, starts, ends, np.searchsorted(np.flatnonzero(behind), self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of ``[\\x20\\x09-\\x0D]``."""
    return (data == 0x20) | (data - np.uint8(9) < 5)


def encode(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Cut ``data`` at ``starts`` (the first is 0); each piece's code, and the distinct pieces."""
    if not len(starts):
        return np.zeros(0, np.int32), pa.array([], pa.large_binary())
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    found = pieces.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for every ``i``; 0 where that is empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of ``[start, start + length)`` of every item, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    out = np.repeat(starts - (ends - lengths), lengths)
    out += np.arange(total)
    return out
