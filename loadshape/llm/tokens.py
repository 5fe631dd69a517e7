"""Token ids of whole columns, with each distinct word encoded once.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes
each by itself. The split is done here on whole blocks of text at once; the
tokenizer encodes only pre-tokens that the worker has not met, and the ids are
put together from a table. Added tokens of the tokenizer file, such as an end
mark that a text spells out, are pre-tokens of their own. The ids equal those of
encoding each text."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from loadshape.llm.textblocks import span_codes, text_blocks

SIGN, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
SLOT_BITS = 21
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_IDS = 8_000_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(i))[0], SIGN) for i in range(sys.maxunicode + 1)], dtype=np.uint8)
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    classes = _classes()[data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.uint32)
        a, b, c, d = (padded[leads + i] for i in range(4))
        b, c, d = b & 63, c & 63, d & 63
        two, three = (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c
        points = np.where(a < 0xE0, two, np.where(a < 0xF0, three, (a & 7) << 18 | b << 12 | c << 6 | d))
        found = _classes()[points]
        for i in range(4):
            long = np.flatnonzero(a >= (0, 0xC0, 0xE0, 0xF0)[i])
            classes[leads[long] + i] = found[long]
    return classes


def pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin, by the rule of byte-level BPE:

    contractions; letters, numbers or signs with one space before them; white
    space, of which the last character stands alone if a word follows."""
    classes, size = _byte_classes(data), len(data)
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    starts = edge[:-1].copy()
    starts[1:] |= classes[1:] != classes[:-1]
    lead = data & 0xC0 != 0x80
    space = classes == SPACE
    after = np.full(size, size)
    leads = np.flatnonzero(lead)
    after[leads[:-1]] = leads[1:]
    last_space = np.flatnonzero(space & lead)
    ends = after[last_space]
    last_space = last_space[~edge[ends] & ~np.append(space, True)[ends]]
    starts[last_space] = True
    starts[after[last_space[data[last_space] == 0x20]]] = False
    quotes = np.flatnonzero((data == 0x27) & starts)
    if len(quotes):
        text_ends = offsets[np.searchsorted(offsets, quotes, side="right")]
        padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
        for form in CONTRACTIONS:
            match = quotes + len(form) <= text_ends
            for i, byte in enumerate(form):
                match &= padded[quotes + i] == byte
            at = quotes[match]
            starts[at + 1] = False
            ends = at + len(form)
            starts[ends[ends < size]] |= lead[ends[ends < size]] & (classes[ends[ends < size]] == LETTER)
    return np.flatnonzero(starts)


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer file by the bytes they stand for.

    Byte-level files write every byte as a printable character: itself where it
    is one, else the next free character from 256 on. Ids must follow the order
    of the merges, so that they can serve as merge ranks."""
    model = json.loads(tokenizer_json)["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [model["vocab"][m] for m in merges]
    if order != sorted(order):
        raise ValueError("the tokenizer's ids do not follow its merges")
    return {bytes(to_byte[c] for c in token): model["vocab"][token] for token in [*to_byte, *merges]}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """The ids of the tokens that a tokenizer file adds to its model, by their text."""
    tokens = json.loads(tokenizer_json).get("added_tokens") or []
    for token in tokens:
        if any(token.get(option) for option in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"the added token {token['content']!r} does not stand for its text alone")
    return {token["content"]: token["id"] for token in tokens}


class Encoder:
    """Encodes string columns with one tokenizer file, remembering pre-tokens.

    The memory is a table with one slot per hash prefix; a new pre-token takes
    the slot from an older one, and the stored ids start afresh when they reach
    ``MOST_IDS``, so it stays small whatever the texts hold."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN, mergeable_ranks=merge_ranks(tokenizer_json), special_tokens={})
        self.added = added_tokens(tokenizer_json)
        longest_first = sorted((token.encode() for token in self.added), key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.begins, self.lengths = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
        self.ids, self.stored = np.zeros(1 << 16, dtype=np.uint32), 0

    def _learn(self, codes: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pre-tokens; return where their ids begin, and how many each has."""
        encoded = [[self.added[word]] if word in self.added else self.tokenizer.encode_ordinary(word) for word in words]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        begins = self.stored + np.cumsum(lengths) - lengths
        ids = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(lengths.sum()))
        while self.stored + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.stored : self.stored + len(ids)] = ids
        self.stored += len(ids)
        slots = codes >> np.uint64(64 - SLOT_BITS)
        self.codes[slots], self.begins[slots], self.lengths[slots] = codes, begins, lengths
        return begins, lengths

    def _starts(self, data: np.ndarray, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin; the text on either side of an added token is split by itself."""
        if not self.added_pattern.search(raw):
            return pre_token_starts(data, offsets)
        texts = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        spans = [found.span() for first, last in texts for found in self.added_pattern.finditer(raw, first, last)]
        begins, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        starts = pre_token_starts(data, np.unique(np.concatenate([offsets, begins, ends])))
        return starts[np.searchsorted(begins, starts) <= np.searchsorted(ends, starts, side="right")]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, bounds)`` for runs of texts: text ``i`` of a run has the ids ``bounds[i]..bounds[i+1]-1``."""
        for _, _, data, offsets in text_blocks(texts):
            if self.stored > MOST_IDS:
                self._forget()
            raw = data.tobytes()
            starts = self._starts(data, raw, offsets)
            ends = np.append(starts[1:], len(data))
            codes = span_codes(data, starts, ends)
            slots = codes >> np.uint64(64 - SLOT_BITS)
            begins, lengths = self.begins[slots], self.lengths[slots]
            new = np.flatnonzero(self.codes[slots] != codes)
            if len(new):
                distinct, first, which = np.unique(codes[new], return_index=True, return_inverse=True)
                words = [raw[a:b].decode() for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist(), strict=True)]
                new_begins, new_lengths = self._learn(distinct, words)
                begins[new], lengths[new] = new_begins[which], new_lengths[which]
            sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            steps = np.arange(sums[-1]) + np.repeat(begins - sums[:-1], lengths)
            yield self.ids[steps], sums[np.searchsorted(starts, offsets)]
