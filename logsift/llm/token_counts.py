"""Count the tokens of texts under a byte-pair piece vocabulary, without producing token ids.

The count of a text is the number of its first symbols (characters) less the
number of merges. Merges follow the vocabulary's order: the adjacent pair of
lowest rank goes first, the leftmost of equals. A heap holds the candidate
pairs and a linked list the symbols that are left, so a long run of text
without a break costs n log n.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logsift.llm.texts import Block, encode, map_texts, sums

#: The vocabulary's own sign for a space.
SPACE_SIGN = "▁"


class PieceCounter:
    """Counts tokens as the vocabulary of a sentencepiece BPE model splits texts.

    The model must leave texts as they are but for a space put before them,
    and split characters that it lacks into bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" a  ﬁ ") != f"{SPACE_SIGN * 2}a{SPACE_SIGN * 2}ﬁ{SPACE_SIGN}" or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{model_file}: only models without text normalisation and with byte pieces are supported")
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = {model.id_to_piece(i).replace(SPACE_SIGN, " "): -model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values())))}
        self.ranks = {piece: order[score] for piece, score in pieces.items()}
        #: [a, b]: some piece holds byte b right behind byte a. No merge crosses any other place.
        self.joins = np.zeros((256, 256), bool)
        for piece in self.ranks:
            data = np.frombuffer(piece.encode(), np.uint8)
            self.joins[data[:-1], data[1:]] = True
        self.count = lru_cache(1 << 17)(self._count)

    def _count(self, text: str) -> int:
        """Tokens of ``text``: its symbols less the merges, with the bytes of symbols that the vocabulary lacks."""
        ranks, n = self.ranks, len(text)
        end = list(range(1, n + 1))  # a symbol spans text[i:end[i]]; 0 once it is merged into the one before
        before = list(range(-1, n))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(text[i : i + 2])
            if rank is not None:
                heap.append((rank, i, i + 1, i + 2))
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, middle, stop = heapq.heappop(heap)
            if end[i] != middle or end[middle] != stop:
                continue  # one side has merged meanwhile
            end[i], end[middle] = stop, 0
            left -= 1
            if stop < n:
                before[stop] = i
                rank = ranks.get(text[i : end[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, stop, end[stop]))
            if i:
                j = before[i]
                rank = ranks.get(text[j:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, j, i, stop))
        if not text.isascii() or text < " ":
            left += sum(len(text[i].encode()) - 1 for i in range(n) if end[i] == i + 1 and text[i] not in ranks)
        return left

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; each distinct piece of text between places that no merge crosses is merged once."""
        if pc.any(pc.match_substring(texts, SPACE_SIGN)).as_py():
            texts = pc.replace_substring(texts, SPACE_SIGN, " ")
        block = Block.of(texts, before=" ")
        data = block.data
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joins.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut &= data & 0xC0 != 0x80
        cut[block.offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        codes, distinct = encode(data, starts)
        each = np.fromiter(map(self.count, distinct.cast(pa.large_string()).to_pylist()), np.int64, len(distinct))
        found = sums(each[codes], np.searchsorted(starts, block.offsets))
        return np.where(np.diff(block.offsets) > 1, found, 0)


@lru_cache(1)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter for a model file, loaded once in each process."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    A null or empty text has no bytes and no tokens. Rows may repeat; each is
    counted. ``model_file`` must be readable at that path on every machine.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        return {"n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), "n_tokens": piece_counter(model_file).counts(texts)}

    return map_texts(docs, compute, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())], keep, text)
