"""Find licence texts and notices inside documents.

Texts are read as words without case or signs. Hashes of word triples are
winnowed: of every few neighbours the lowest is a fingerprint, so that a
passage shared with a template shares fingerprints with it too. An index from
fingerprints to their places in the templates gives candidates, and a banded
alignment of the words around each tells how much of the template is there.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from logsift.llm.license_texts import LICENSES, NAMED
from logsift.llm.texts import Block, Words, mix, text_blocks

#: Words in a hashed run, and neighbouring runs of which one is kept. Shared passages of GRAM + WINDOW - 1 words are found.
GRAM, WINDOW = 3, 3
#: Words by which a passage may gain or lose on its template, and the same as a share of a long template.
BAND, BAND_SHARE = 8, 0.01
MATCH, MISMATCH, GAP = 2, -1, -1


def signs(data: np.ndarray) -> np.ndarray:
    """Marks the ASCII bytes that are neither letters nor digits."""
    return ~(((data | 0x20) - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data >= 0x80))


def word_hashes(block: Block) -> tuple[Words, np.ndarray]:
    """Words of a block without case and signs, and the hash of each."""
    capital = block.data - np.uint8(65) < 26
    plain = Block(block.data | (capital * np.uint8(0x20)), block.offsets)
    words = plain.words(signs(plain.data))
    codes, distinct = words.encode()
    return words, np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[codes]


def fingerprints(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the winnowed hashes of word runs; no run crosses from one text to the next."""
    n = len(hashes) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = hashes[:n]
    for k in range(1, GRAM):
        runs = mix(runs) ^ hashes[k : n + k]
    runs = mix(runs)
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        at = first[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    runs = np.where(inside, runs, ~np.uint64(0))
    padded = np.concatenate([np.full(WINDOW - 1, ~np.uint64(0)), runs, np.full(WINDOW - 1, ~np.uint64(0))])
    chosen = np.zeros(n, bool)
    for k in range(WINDOW):  # lowest of the window that starts k before it
        window = [padded[WINDOW - 1 - k + i : WINDOW - 1 - k + i + n] for i in range(WINDOW)]
        chosen |= runs == np.minimum.reduce(window)
    at = np.flatnonzero(chosen & inside)
    return at, runs[at]


def most_equal(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> int:
    """Words of the template that have an equal within the band: no alignment there has more."""
    near = np.zeros(len(template), bool)
    for k in range(shift - band, shift + band + 1):
        a, b = max(0, -k), min(len(template), len(words) - k)
        if a < b:
            near[a:b] |= template[a:b] == words[a + k : b + k]
    return int(near.sum())


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment with ``words`` starting ``shift`` after the template: first word, one past the last, words equal.

    Only places within ``band`` of that shift are compared.
    """
    width = 2 * band + 1
    score, start, equal = np.zeros(width, np.int64), np.full(width, -1), np.zeros(width, np.int64)
    best = (0, 0, 0, 0)
    gaps = GAP * np.arange(width)
    for i, word in enumerate(template.tolist()):
        at = i + shift - band + np.arange(width)  # the word that each place of the band compares with
        valid = (at >= 0) & (at < len(words))
        same = valid & (words[np.clip(at, 0, len(words) - 1)] == np.uint64(word))
        diagonal = score + np.where(same, MATCH, MISMATCH)
        up = np.append(score[1:], -1) + GAP  # a word of the template is missing
        take = up > diagonal
        new = np.where(take, up, diagonal)
        begun = np.where(take, np.append(start[1:], -1), np.where(score > 0, start, at))
        hits = np.where(take, np.append(equal[1:], 0), np.where(score > 0, equal, 0) + same)
        new = np.where(valid & (new > 0), new, 0)
        # words that the template lacks: the best place to the left, less a gap for each step
        reach = np.maximum.accumulate(new - gaps)
        source = np.maximum.accumulate(np.where(new - gaps == reach, np.arange(width), 0))
        score = np.where(valid, reach + gaps, 0)
        start, equal = begun[source], hits[source]
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (int(score[k]), int(start[k]), int(at[k]) + 1, int(equal[k]))
    return best[1:]


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` stand among ``words``, one right behind the other."""
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k : n + k] == word for k, word in enumerate(phrase)]).any())


class LicenseIndex:
    """Templates by their fingerprints; a passage must hold the phrases that ``named`` gives for its template."""

    def __init__(self, templates: dict[str, str], named: dict[str, tuple[str, ...]] | None = None):
        self.names = list(templates)
        block = Block.of(pa.array(templates.values(), pa.string()), after=" ")
        words, hashes = word_hashes(block)
        self.words = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.phrases = [[word_hashes(Block.of(pa.array([x]), after=" "))[1] for x in (named or {}).get(name, ())] for name in self.names]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        at, values = fingerprints(hashes, words.first)
        for i, value in zip(at.tolist(), values.tolist()):
            k = int(np.searchsorted(words.first, i, "right")) - 1
            self.places[value].append((k, i - int(words.first[k])))
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.known & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, texts: pa.Array, least: float) -> list[tuple[int, str, float, int, int, int]]:
        """Row, licence, coverage, words equal and span of characters of each passage that covers ``least`` of a template."""
        block = Block.of(texts, after=" ")
        words, hashes = word_hashes(block)
        at, values = fingerprints(hashes, words.first)
        some = self.maybe[(values & np.uint64(0xFFFF)).astype(np.int64)]
        at, values = at[some], values[some]
        shifts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for i, value in zip(at.tolist(), values.tolist()):
            row = int(np.searchsorted(words.first, i, "right")) - 1
            for k, place in self.places.get(value, ()):
                shifts[row, k].add(i - int(words.first[row]) - place)
        passages: dict[int, list[tuple[int, float, int, int, int]]] = defaultdict(list)
        for (row, k), found in sorted(shifts.items()):
            own, template, done, before = hashes[words.first[row] : words.first[row + 1]], self.words[k], 0, None
            band = max(BAND, int(BAND_SHARE * len(template)))
            for shift in sorted(found):
                if before is not None and shift - before <= band // 2:
                    continue  # the band around the last shift covers it
                before = shift
                waiting = [(max(shift - band, done), min(shift + len(template) + band + 1, len(own)))]
                while waiting:
                    begin, end = waiting.pop()
                    if end - begin < max(least * len(template), 1):
                        continue
                    if most_equal(template, own[begin:end], shift - begin, band) < least * len(template):
                        continue
                    a, b, equal = align(template, own[begin:end], shift - begin, band)
                    if equal < least * len(template):
                        continue
                    # a lesser copy may stand on either side of the best one
                    waiting += [(begin, begin + a), (begin + b, end)]
                    if all(holds(own[begin + a : begin + b], x) for x in self.phrases[k]):
                        done = max(done, begin + b)
                        passages[row].append((equal, equal / len(template), k, begin + a, begin + b))
        out, outside = [], signs(block.data)
        for row, found in passages.items():
            text = slice(block.offsets[row], block.offsets[row + 1])
            edges = np.diff(outside[text].astype(np.int8), prepend=1)
            first, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
            chars = np.cumsum(block.data[text] & 0xC0 != 0x80) - 1
            for equal, coverage, k, a, b in longest(found):
                out.append((row, self.names[k], coverage, equal, int(chars[first[a]]), int(chars[last[b - 1]])))
        return out


def longest(passages: list[tuple[int, float, int, int, int]]) -> list[tuple[int, float, int, int, int]]:
    """Of passages that overlap, the one with most words in common; then that which covers more of its template."""
    taken: list[tuple[int, int]] = []
    out = []
    for passage in sorted(passages, key=lambda x: (-x[0], -x[1], x[2:])):
        a, b = passage[3:]
        i = bisect(taken, (a, b))
        if (i == 0 or taken[i - 1][1] <= a) and (i == len(taken) or taken[i][0] >= b):
            taken.insert(i, (a, b))
            out.append(passage)
    return sorted(out, key=lambda x: x[3])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage that holds at least ``least`` of a template's words in order.

    Columns: ``key``, ``license``, ``coverage`` (share of the template),
    ``matched_words``, and ``start`` and ``end`` of the passage in characters.
    Null and empty texts have none. Where passages overlap, the one with
    most words in common counts. Templates of fewer than ``GRAM`` words aren't found.
    The notices among the default templates also need their licence's name and version word for word.
    """
    wanted, named = templates or LICENSES, None if templates else NAMED
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(wanted, named)
        for block in text_blocks(batches, 1):
            found = index.find(block.column(1), least)
            rows, *others = zip(*found) if found else [[] for _ in range(6)]
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([block.column(0).take(pa.array(rows, pa.int64())), *[pa.array(x, t) for x, t in zip(others, types)]],
                                             ["key", "license", "coverage", "matched_words", "start", "end"])

    schema = f"key {kind}, license string, coverage double, matched_words long, start long, end long"
    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(run, schema).withColumnRenamed("key", key)
