"""Pack documents into training sequences, neighbours in meaning beside each other.

Each text's hashed three-byte features are projected to a few dimensions. A
Hilbert curve through that space gives one key, so that texts with close keys
are alike. Documents are range-sorted by the key and cut into sequences along
the curve. A sequence is full but for those at the end of a partition, whose
lengths are powers of two, so none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_tokens import byte_tokens
from logsift.llm.texts import Block, map_texts, text_blocks

#: Dimensions of the space that the curve runs through, and bits of each coordinate.
DIMENSIONS, BITS = 4, 15
#: Features are summed in lanes of 16 bits, for up to this many at once.
LANE = 65535
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def project(texts: pa.Array) -> np.ndarray:
    """Coordinates from 0 to ``2**BITS - 1`` of each text: shares of its features on one side of random planes."""
    block = Block.of(texts)
    sides = np.random.default_rng(5).integers(0, 2, (1 << 16, DIMENSIONS), np.uint16).view(np.uint64).ravel()
    data = block.data.astype(np.uint16)
    feature = data * np.uint16(40503)
    feature[:-1] += data[1:] * np.uint16(30011)
    feature[:-2] += data[2:] * np.uint16(9973)
    lanes = sides[feature]
    sizes = np.diff(block.offsets)
    full = np.flatnonzero(sizes)
    totals = np.zeros((len(block), DIMENSIONS))
    if len(full):
        parts = -(-sizes[full] // LANE)
        first = np.cumsum(parts) - parts
        starts = np.repeat(block.offsets[:-1][full] - LANE * first, parts) + LANE * np.arange(parts.sum())
        sums = np.add.reduceat(lanes, starts).view(np.uint16).reshape(-1, DIMENSIONS).astype(np.int64)
        totals[full] = np.add.reduceat(sums, first, axis=0) / sizes[full][:, None]
    return (np.clip(2 * totals - 0.5, 0, 1) * (2**BITS - 1)).astype(np.int64)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point along the Hilbert curve that fills a cube of side ``2**bits``.

    Coordinates are taken bit by bit from the top. Each bit turns the smaller
    cube that it picks, and the turned bits, as a Gray code, number the cubes.
    """
    x = points.T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            flipped = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flipped, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flipped, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> bit & 1
    return key


class Packer:
    """Cuts a stream of documents into sequences of ``length`` tokens, and its end into powers of two."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        #: Parts of documents that wait for their sequence to fill: keys, ids, and start, size and document size of each.
        self.keys: pa.Array | None = None
        self.ids, self.parts = np.zeros(0, np.uint32), np.zeros((3, 0), np.int64)

    def add(self, keys: pa.Array, ids: np.ndarray, sizes: np.ndarray, last: bool = False) -> list[pa.Array]:
        """Columns of the pieces of all sequences that are full now, or of all that is left."""
        self.keys = keys if self.keys is None else pa.concat_arrays([self.keys, keys])
        self.ids = np.concatenate([self.ids, ids])
        self.parts = np.concatenate([self.parts, np.stack([np.zeros_like(sizes), sizes, sizes])], 1)
        start, size, total = self.parts
        begins = np.cumsum(size) - size
        full, rest = divmod(len(self.ids), self.length)
        lengths = [self.length] * full
        if last:
            lengths += [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        sequences = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        done = int(sequences[-1])
        bounds = np.unique(np.concatenate([begins[begins < done], sequences]))
        at = bounds[:-1]
        owner = np.searchsorted(begins, at, "right") - 1
        number = np.searchsorted(sequences, at, "right") - 1
        data = pa.py_buffer(self.ids[:done].astype("<u4"))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(4 * bounds), data]).cast(pa.binary())
        out = [self.keys.take(pa.array(owner)), pa.array(start[owner] + at - begins[owner]), pa.array(np.diff(bounds)), pieces,
               pa.array(total[owner]), pa.array(self.next_id + number), pa.array(at - sequences[number])]
        self.next_id += len(lengths)
        left = begins + size > done
        gone = np.maximum(done - begins[left], 0)
        self.keys, self.ids = self.keys.filter(pa.array(left)), self.ids[done:]
        self.parts = np.stack([start[left] + gone, size[left] - gone, total[left]])
        return out


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents by sequence: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is the ids of its whole text (null: none) and the id ``end``.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers;
    ``start`` is its place in the document and ``offset`` that in the sequence.
    Rows that repeat are packed as often as they occur.
    """
    placed = map_texts(docs, lambda texts: {"_place": hilbert_key(project(texts))}, [T.StructField("_place", T.LongType())], [key, text], text)
    # copies of a text have one place on the curve; the hash lets a range end among them
    order = ["_place", F.xxhash64(key)]
    along = placed.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["key", *[f.split()[0] for f in PIECES.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, tokens, kind = Packer(length, TaskContext.get().partitionId() << 36), byte_tokens(tokenizer_file), None
        for block in text_blocks(batches):
            kind = block.column(0).type
            yield pa.RecordBatch.from_arrays(packer.add(block.column(0), *tokens.ids(block.column(1), end)), names)
        if kind is not None:
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(packer.add(pa.array([], kind), none.astype(np.uint32), none, last=True), names)

    schema = f"key {along.schema['key'].dataType.simpleString()}, {PIECES}"
    return along.mapInArrow(run, schema).withColumnRenamed("key", key)
