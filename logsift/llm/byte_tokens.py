"""Token ids of many texts at once under a byte-level BPE vocabulary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from logsift.llm.texts import Block, encode, ragged

#: How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, SPACE = range(6)
#: First bytes of two-byte characters that are letters, but for those in NOT_LETTERS.
LETTER_LEADS, NOT_LETTERS = (0xC3, 0xD0, 0xD1), (0x97, 0xB7)


def _kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c in " \t\n\v\f\r" else APOSTROPHE if c == "'" else SIGN
    return kinds


def _breaks() -> np.ndarray:
    """[a, b]: the pattern always splits between bytes of kinds a and b, and splits each side as if it stood alone."""
    out = np.zeros((6, 6), bool)
    for a, follows in {LETTER: (DIGIT, SIGN, APOSTROPHE, SPACE), DIGIT: (LETTER, SIGN, APOSTROPHE, SPACE),
                       SIGN: (LETTER, DIGIT, SPACE), APOSTROPHE: (SPACE,)}.items():
        out[a, list(follows)] = True
    return out


class ByteTokens:
    """The vocabulary of a ``tokenizers`` file. Special tokens written out in a text get their own ids, as there."""

    kinds, breaks = _kinds(), _breaks()

    def __init__(self, tokenizer_file: str):
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # such vocabularies write each byte as a printable character: itself, or one above 255 in order of the bytes
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in self.whole.get_vocab().items() if t not in self.special}
        self.pieces = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.uint8)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def ids(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, with ``end`` behind each text's own, and how many each text has."""
        block = Block.of(texts)
        data, sizes = block.data, np.diff(block.offsets)
        kinds = self.kinds[data]
        for lead in LETTER_LEADS:
            at = np.flatnonzero(data[:-1] == lead) + 1
            at = at[~np.isin(data[at], NOT_LETTERS)] if lead == LETTER_LEADS[0] else at
            kinds[at] = kinds[at - 1] = LETTER
        cut = np.zeros(len(data), bool)
        cut[1:] = self.breaks.ravel()[kinds[:-1] * 6 + kinds[1:]]
        for word in self.special:
            for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, word), False).to_numpy(zero_copy_only=False)).tolist():
                cut[block.offsets[i] : block.offsets[i + 1]] = False
        cut[block.offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(cut)
        codes, distinct = encode(data, starts)
        every, first, lengths = self._pieces(distinct)
        per_piece = lengths[codes]
        ids = every[ragged(first[codes], per_piece)]
        ends = np.concatenate([[0], np.cumsum(per_piece)])[np.searchsorted(starts, block.offsets[1:])]
        return np.insert(ids, ends, end), np.diff(ends, prepend=0) + 1

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array that holds the ids of every piece, and where each piece's begin and how many they are.

        Most pieces are encoded in one call, with a line break behind each. The
        pattern keeps that apart from a piece that neither ends in space nor
        starts with two characters of it.
        """
        lines = Block.of(pieces, after="\n")
        kinds, at = self.kinds[lines.data], lines.offsets[:-1]
        plain = np.isin(kinds[lines.offsets[1:] - 2], (LETTER, DIGIT, SIGN, APOSTROPHE)) & (kinds[at] != OTHER)
        plain &= (kinds[at] != SPACE) | ~np.isin(kinds[at + 1], (SPACE, OTHER))
        for word in self.special:
            plain &= ~pc.match_substring(pieces.cast(pa.large_string()), word).to_numpy(zero_copy_only=False)
        joined = Block.of(pieces.filter(pa.array(plain)), after="\n")
        ids = self.pieces.encode_to_numpy(joined.data.tobytes().decode(), disallowed_special=())
        begins = np.cumsum(self.sizes[ids], dtype=np.int64) - self.sizes[ids]
        breaks = np.searchsorted(begins, joined.offsets[1:] - 1)
        others = [self._piece(x) for x in pieces.filter(pa.array(~plain)).cast(pa.large_string()).to_pylist()]
        first, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        first[plain] = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else 0
        lengths[plain] = breaks - first[plain]
        lengths[~plain] = list(map(len, others))
        first[~plain] = len(ids) + np.cumsum(lengths[~plain]) - lengths[~plain]
        return np.concatenate([ids, np.array([i for x in others for i in x], np.uint32)]), first, lengths

    def _piece(self, text: str) -> list[int]:
        if any(word in text for word in self.special):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.pieces.encode_ordinary(text)


@lru_cache(1)
def byte_tokens(tokenizer_file: str) -> ByteTokens:
    """The vocabulary of a file, loaded once in each process."""
    return ByteTokens(tokenizer_file)
