"""Find and remove passages that an earlier document already holds, to the byte.

Equal strings of ``length`` bytes are found by sorting suffixes with bucket
pointers: strings start in buckets of equal 5-grams, and a bucket is refined by
sorting its strings on the buckets that start behind what is known to be equal.
Refined buckets are used again by the next step, so few steps reach the length.

Only strings that can have a partner are sorted. Documents lie in blocks. Every
string has an anchor, the lowest hash among its ``GRAM``-grams, so equal strings
share it, and neighbouring strings mostly do too:

1. each block lists its anchors; those found in more than one document are
   shared, and blocks are told which of theirs are;
2. each block refines its strings under shared anchors, removes what repeats
   within it, and sends one copy of the rest to the range of its anchor;
3. each range refines the strings that all blocks sent and reports those of
   which an earlier document holds a copy;
4. each block removes the bytes that reported strings cover.

A block sends a string once, however many of its documents hold it, so a passage
in a third of all documents costs a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.texts import BLOCK_BYTES, Block, encode, mix, ragged, sums, text_blocks
from logsift.session import materialize

#: Bytes hashed for an anchor.
GRAM = 16
#: Bytes of an anchor. Different strings that share one cost time, but change nothing.
ANCHOR_BYTES = 6
#: Strings hashed at once, so that the figures stay in the processor's cache.
AT_ONCE = 1 << 15
#: Blocks of text for each range of anchors.
BLOCKS_PER_RANGE = 4
#: Strings of an anchor in more documents than this are sent by their own hash, so that no range gets them all.
CROWDED = 10_000
#: Bytes of the grams that refinement starts from.
FIRST = 5
#: Bytes refined at once in a range. Up to 2 MB, two buckets and a place fit in a 64-bit number.
REFINED_BYTES = 1 << 20
#: Stands for a null key, which counts as the highest.
NO_KEY = (1 << 63) - 1
PIECES = "range long, block long, anchors binary, keys binary, starts binary, sizes binary, data binary, gone binary, same binary"


def _numbers(value: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(value.as_py(), kind)


def _joined(column: pa.ChunkedArray, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the binary values of a column, and how many each value has."""
    parts = [np.frombuffer(v or b"", kind) for v in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.array([len(p) for p in parts], np.int64)


def _packed(data: np.ndarray) -> bytes:
    return pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""


def _unpacked(value: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, int(size), "zstd", asbytes=True) if size else b"", np.uint8)


def _numbered(keys: np.ndarray, bits: int) -> np.ndarray:
    """A number for each key below ``2 ** bits``; equal keys, and only those, have equal numbers."""
    place = len(keys).bit_length()
    if bits + place > 64:
        return np.unique(keys, return_inverse=True)[1]
    # a key and its place in one number: sorting these is several times faster than finding the order of the keys
    both = keys.astype(np.uint64) << np.uint64(place) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    places = (both & np.uint64((1 << place) - 1)).astype(np.int64)
    both >>= np.uint64(place)
    found = np.zeros(len(keys), np.int64)
    found[places[1:]] = np.cumsum(both[1:] != both[:-1])
    return found


def refine(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each string ``data[a:a + length]``; equal strings, and only those, have equal numbers."""
    padded = np.concatenate([data, np.zeros(FIRST, np.uint8)])
    grams = padded[: len(data)].astype(np.uint64)
    for i in range(1, FIRST):
        grams = grams << np.uint64(8) | padded[i : i + len(data)]
    depth, bucket = FIRST, _numbered(grams, 8 * FIRST)
    while depth < length:
        step = min(depth, length - depth)
        last = depth + step == length
        width = int(bucket.max(initial=0)).bit_length()
        pairs = bucket[at] << width | bucket[at + step] if last else bucket[:-step] << width | bucket[step:]
        refined = _numbered(pairs, 2 * width)
        bucket = refined if last else np.concatenate([refined, np.zeros(step, np.int64)])  # no string reaches beyond the data
        depth += step
    return bucket


class Strings:
    """All strings of ``length`` bytes that start in the documents of a block, with their anchors."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        n = max(len(data) - length + 1, 0)
        self.hashed, self.anchors = np.empty(n + length - GRAM if n else 0, np.uint64), np.empty(n, np.uint64)
        for a in range(0, n, AT_ONCE):
            hashed = self._hashes(data[a : min(a + AT_ONCE, n) + length - 1])
            self.hashed[a : a + len(hashed)] = hashed
            lowest, width, span = hashed, 1, length - GRAM + 1
            while width < span:
                step = min(width, span - width)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                width += step
            self.anchors[a : a + len(lowest)] = lowest
        self.inside = np.ones(n, bool)  # strings must end in their document
        late = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        self.inside[ragged(late, np.maximum(np.minimum(offsets[1:], n) - late, 0))] = False
        change = np.ones(n, bool)
        change[1:] = (self.anchors[1:] != self.anchors[:-1]) | (self.inside[1:] != self.inside[:-1])
        change[offsets[:-1][offsets[:-1] < n]] = True
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], n)
        keep = self.inside[starts] if n else np.zeros(0, bool)
        #: Runs of neighbouring strings in one document with one anchor.
        self.starts, self.ends = starts[keep], ends[keep]
        self.run_anchors = self.anchors[self.starts]

    @staticmethod
    def _hashes(data: np.ndarray) -> np.ndarray:
        """A hash of each ``GRAM``-gram."""
        eight = data.astype(np.uint64)
        for i in (1, 2, 4):
            eight = eight[:-i] | eight[i:] << np.uint64(8 * i)
        first, last = len(data) - GRAM + 1, GRAM - 8
        hashed = eight[:first] * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= (eight[8 : 8 + first] + (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= (eight[last : last + first] + (hashed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return mix(hashed) >> np.uint64(64 - 8 * ANCHOR_BYTES)

    def own_hash(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the whole string."""
        found = self.hashed[at]
        for place in (*range(GRAM, length - GRAM, GRAM), length - GRAM):
            found = mix(found + self.hashed[at + place] * np.uint64(0x9E3779B97F4A7C15))
        return found


def text_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in compressed blocks of about 4 MB, each with a number, written to the checkpoint folder."""
    source = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_KEY)).alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, "text", BLOCK_BYTES):
            block = Block.of(rows.column("text"))
            values = rows.column("key").to_numpy().tobytes(), block.offsets.tobytes(), _packed(block.data)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in values], ["keys", "offsets", "data"])

    return materialize(source.mapInArrow(run, "keys binary, offsets binary, data binary").withColumn("block", F.monotonically_increasing_id()))


def _unpack(keys: pa.Scalar, offsets: pa.Scalar, data: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = _numbers(offsets)
    return _numbers(keys), at, _unpacked(data.as_py(), at[-1])


def _by_range(anchors: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by range, the ranges in it, and where each starts, with one more at the end."""
    to = (anchors % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    found, first = np.unique(to[order], return_index=True)
    return order, found, np.append(first, len(order))


def shared_anchors(blocks: DataFrame, length: int, ranges: int, crowded: int) -> DataFrame:
    """For each block, which of its anchors more than one document has."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *packed in zip(*(batch.column(c) for c in ("block", "keys", "offsets", "data"))):
                _, offsets, data = _unpack(*packed)
                strings = Strings(data, offsets, length)
                doc = np.searchsorted(offsets, strings.starts, "right")
                order = np.lexsort((doc, strings.run_anchors))
                anchor, doc = strings.run_anchors[order], doc[order]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                anchors, documents = np.unique(anchor[new], return_counts=True)
                order, found, first = _by_range(anchors, ranges)
                anchors, documents = anchors[order], np.minimum(documents[order], 65535).astype(np.uint16)
                cut = list(zip(first[:-1].tolist(), first[1:].tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([number.as_py()] * len(found), pa.int64()),
                                                  pa.array([anchors[a:b].view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES].tobytes() for a, b in cut], pa.binary()),
                                                  pa.array([documents[a:b].tobytes() for a, b in cut], pa.binary())],
                                                 ["range", "block", "anchors", "documents"])

    def compare(table: pa.Table) -> pa.Table:
        listed, sizes = _joined(table.column("anchors"), np.uint8)
        anchors, sizes = np.zeros((len(listed) // ANCHOR_BYTES, 8), np.uint8), sizes // ANCHOR_BYTES
        anchors[:, :ANCHOR_BYTES] = listed.reshape(-1, ANCHOR_BYTES)
        anchors = anchors.view(np.uint64).ravel()
        documents = _joined(table.column("documents"), np.uint16)[0].astype(np.int64)
        _, which = np.unique(anchors, return_inverse=True)
        total = np.bincount(which, documents)[which] if len(which) else np.zeros(0)
        first = np.concatenate([[0], np.cumsum(sizes)])
        found = []
        for number, a, b in zip(table.column("block").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
            shared, many = total[a:b] > 1, total[a:b] > crowded
            if shared.any():
                found.append((number, anchors[a:b][shared].tobytes(), anchors[a:b][many].tobytes()))
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["block", "shared", "crowded"])

    return blocks.mapInArrow(listed, "range long, block long, anchors binary, documents binary") \
        .groupBy("range").applyInArrow(compare, "block long, shared binary, crowded binary")


def _earliest(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest key of each string's group, and the place of a string that has it."""
    lowest = np.full(int(groups.max(initial=-1)) + 1, NO_KEY)
    np.minimum.at(lowest, groups, keys)
    lowest = lowest[groups]
    has = np.flatnonzero(keys == lowest)[::-1]
    place = np.zeros(len(groups), np.int64)
    place[groups[has]] = has  # the first one stays
    return lowest, place[groups]


def _spans(at: np.ndarray, other: np.ndarray | None = None) -> np.ndarray:
    """Runs of consecutive numbers as ``start, end``, or ``start, end, start of the other`` where ``other`` rises along with them."""
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) != 1
    if other is not None:
        new[1:] |= np.diff(other) != 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    columns = [at[first], at[last] + 1] + ([] if other is None else [other[first]])
    return np.stack(columns, axis=1).astype(np.int64)


def _cut_block(block: pa.Table, told: pa.Table, length: int, ranges: int) -> pa.Table:
    """What a block sends to the ranges: one copy of each string that other documents may hold, and what repeats within the block."""
    names = [f.split()[0] for f in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 7]
    if not told.num_rows:
        return pa.table([pa.array([], k) for k in kinds], names)
    number = block.column("block")[0].as_py()
    keys, offsets, data = _unpack(*(block.column(c)[0] for c in ("keys", "offsets", "data")))
    strings = Strings(data, offsets, length)
    runs = np.flatnonzero(np.isin(strings.run_anchors, _joined(told.column("shared"), np.uint64)[0]))
    begin, count = strings.starts[runs], strings.ends[runs] - strings.starts[runs]
    at = ragged(begin, count)
    own = np.repeat(keys[np.searchsorted(offsets, begin, "right") - 1], count)
    lowest, first = own.copy(), np.arange(len(at))
    # strings of an anchor that the block has once don't repeat within it
    _, which, times = np.unique(strings.run_anchors[runs], return_inverse=True, return_counts=True)
    again = times[which] > 1
    if again.any():
        near = np.zeros(len(data) + 1, np.int32)
        np.add.at(near, begin[again], 1)
        np.add.at(near, (begin + count)[again] + length - 1, -1)
        near = np.cumsum(near[:-1]) > 0  # only the bytes of these strings are refined
        some = np.flatnonzero(np.repeat(again, count))
        lowest[some], found = _earliest(refine(data[near], (np.cumsum(near) - 1)[at[some]], length), own[some])
        first[some] = some[found]
    gone = own > lowest
    alone = first == np.arange(len(at))
    same = ~gone & ~alone  # the same string again in a document that has the lowest key
    crowded = np.repeat(np.isin(strings.run_anchors[runs], _joined(told.column("crowded"), np.uint64)[0]), count)
    starts, owners = at[alone], own[alone]
    anchor = np.repeat(strings.run_anchors[runs], count)
    anchor[crowded] = strings.own_hash(at[crowded], length)
    anchor = anchor[alone]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (anchor[1:] != anchor[:-1]) | (np.diff(owners) != 0)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(starts))).astype(np.int32)
    order, found, edges = _by_range(anchor[begin], ranges)
    starts, owners, anchor, count = starts[begin[order]], owners[begin[order]], anchor[begin[order]], count[order]
    rows = []
    for to, a, b in zip(found.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        rows.append((to, number, anchor[a:b].tobytes(), owners[a:b].tobytes(), starts[a:b].tobytes(), count[a:b].tobytes(),
                     _packed(data[ragged(starts[a:b], count[a:b].astype(np.int64) + length - 1)]), None, None))
    rows.append((number % ranges, number, *[None] * 5, _spans(at[gone]).tobytes(), _spans(at[same], at[first[same]]).tobytes()))
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _compare_range(table: pa.Table, length: int, at_once: int) -> pa.Table:
    """Strings of a range of which an earlier document has a copy, by block; what blocks found themselves is passed on."""
    own = table.filter(pc.is_valid(table.column("gone"))).select(["block", "gone", "same"])
    sent = table.filter(pc.is_valid(table.column("data")))
    anchors, pieces = _joined(sent.column("anchors"), np.uint64)
    keys, starts = (_joined(sent.column(c))[0] for c in ("keys", "starts"))
    counts = _joined(sent.column("sizes"), np.int32)[0].astype(np.int64)
    sizes = counts + length - 1
    begin = np.cumsum(sizes) - sizes
    data = np.concatenate([np.zeros(0, np.uint8), *map(_unpacked, sent.column("data").to_pylist(), sums(sizes, np.concatenate([[0], np.cumsum(pieces)])))])
    # pieces that are equal as a whole are refined once, and not at all if their anchor has no others
    lowest, first = _earliest(encode(data, begin)[0], keys)
    alone = np.flatnonzero(first == np.arange(len(first)))
    order = alone[np.argsort(anchors[alone], kind="stable")]
    _, which, times = np.unique(anchors[order], return_inverse=True, return_counts=True)
    order = order[times[which] > 1]
    string = np.cumsum(counts) - counts  # a piece's first string
    late = np.zeros(int(counts.sum()), bool)
    ends, names, i = np.cumsum(sizes[order]), anchors[order], 0
    while i < len(order):
        # whole anchors, about as many bytes as are refined at once
        stop = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + at_once)))
        stop = int(np.searchsorted(names, names[stop - 1], "right"))
        some = order[i:stop]
        holders = np.repeat(keys[some], counts[some])
        at = ragged(np.cumsum(sizes[some]) - sizes[some], counts[some])
        late[ragged(string[some], counts[some])] = holders > _earliest(refine(data[ragged(begin[some], sizes[some])], at, length), holders)[0]
        i = stop
    late = late[ragged(string[first], counts)] | np.repeat(keys > lowest, counts)
    where = np.repeat(np.repeat(sent.column("block").to_numpy(), pieces), counts)[late]
    which = ragged(starts, counts)[late]
    order = np.lexsort((which, where))
    numbers, first = np.unique(where[order], return_index=True)
    groups = np.split(which[order], first[1:]) if len(first) else []
    reported = pa.table([pa.array(numbers, pa.int64()), pa.array([_spans(g).tobytes() for g in groups], pa.binary()), pa.nulls(len(numbers), pa.binary())],
                        ["block", "gone", "same"])
    return pa.concat_tables([own.cast(reported.schema), reported])


def _remove(block: pa.Table, reports: pa.Table, length: int) -> pa.Table:
    """The documents of a block without the bytes that reported strings cover."""
    keys, offsets, data = _unpack(*(block.column(c)[0] for c in ("keys", "offsets", "data")))
    gone = np.zeros(len(data), bool)
    spans = _joined(reports.column("gone"))[0].reshape(-1, 2)
    gone[ragged(spans[:, 0], spans[:, 1] - spans[:, 0])] = True
    same = _joined(reports.column("same"))[0].reshape(-1, 3)
    size = same[:, 1] - same[:, 0]
    gone[ragged(same[:, 0], size)] = gone[ragged(same[:, 2], size)]
    total = np.concatenate([np.zeros(length, np.int64), np.cumsum(gone)])
    covered = total[length:] > total[:-length]  # a string that is gone starts here or up to length - 1 bytes before
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = covered[1:] != covered[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = covered[edges[:-1]] if len(data) else np.zeros(0, bool)
    begin, end = edges[:-1][inside], edges[1:][inside]
    doc = np.searchsorted(offsets, begin, "right") - 1
    first = np.searchsorted(doc, np.arange(len(keys) + 1)).astype(np.int32)
    spans = pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays([pa.array(begin - offsets[doc]), pa.array(end - offsets[doc])], ["start", "end"]))
    left = np.concatenate([[0], np.cumsum(~covered)])[offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(left), pa.py_buffer(data[~covered])])
    return pa.table([pa.array(keys), pa.array(np.diff(offsets)), spans, kept.cast(pa.binary())], ["key", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``key``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes of every row's whole text.

    A byte is removed if it lies in a string of ``length`` bytes (``2 * GRAM``
    at least) that also starts in a document with a lower key. Strings don't
    reach across documents and are judged on the input. Texts are UTF-8
    bytes, so a cut may fall inside a character. A null text is an empty one.
    Keys are whole numbers; a null key is the highest. Rows that share a key
    don't remove anything from each other. A text must fit in a task.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings must have {2 * GRAM} bytes at least")
    blocks = text_table(docs, key, text)
    ranges = blocks.count() // BLOCKS_PER_RANGE + 1
    told = shared_anchors(blocks, length, ranges, crowded)
    pieces = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(lambda a, b: _cut_block(a, b, length, ranges), PIECES)
    reports = pieces.groupBy("range").applyInArrow(lambda t: _compare_range(t, length, REFINED_BYTES), "block long, gone binary, same binary")
    kept = blocks.groupBy("block").cogroup(reports.groupBy("block")).applyInArrow(
        lambda a, b: _remove(a, b, length), "key long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    kind = docs.schema[key].dataType if isinstance(docs.schema[key].dataType, T.IntegralType) else T.LongType()
    return kept.withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key")).cast(kind)).withColumnRenamed("key", key)
