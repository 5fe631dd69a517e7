"""Token counts under a unigram tokenizer.

The best segmentation of a word maximises the sum of its pieces' scores. Every
task keeps a trie of the distinct words it has met. A node holds the forward
score of its prefix, so words that begin alike share it, however far apart they
stand, and only the letters that leave the trie are computed. The token count at
the node where a word ends serves all its occurrences."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.textblocks import span_codes, text_blocks, word_spans
from loadshape.session import ship_package

WORD_START = "▁"
SLOT_BITS = 21
CHARACTER_BITS = 21
MOST_NODES = 500_000


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities for the pieces of a SentencePiece file.

    A file of merges has ranks in place of probabilities. Pieces are then given
    those of Zipf's law, by which the frequency of a piece falls with its rank."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    ranked = sorted(ids, key=lambda i: -processor.get_score(i))
    whole = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
    return {processor.id_to_piece(i): -math.log(rank) - whole for rank, i in enumerate(ranked, 1)}


class WordTrie:
    """Distinct words with the best segmentation of each of their prefixes.

    A character that no piece covers costs one token for each of its bytes, at
    a score below that of any piece. The trie starts afresh once it has
    ``MOST_NODES``, which costs time but changes no count."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values()) - 10
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: sorted(x) for end, x in lengths.items()}
        self._clear()

    def _clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = array("d", [0.0]), array("q", [0])

    def count(self, word: str) -> int:
        """The token count of ``word``, which joins the trie."""
        if len(self.best) > MOST_NODES:
            self._clear()
        word, path = WORD_START + word, [0]
        for end, character in enumerate(word, 1):
            step = path[-1] << CHARACTER_BITS | ord(character)
            node = self.children.get(step)
            if node is None:
                node = self.children[step] = len(self.best)
                self._add(word, end, path)
            path.append(node)
        return self.tokens[path[-1]]

    def _add(self, word: str, end: int, path: list[int]) -> None:
        """Score the prefix of ``end`` characters; ``path`` has the nodes of all shorter ones."""
        size = len(word[end - 1].encode())
        score, count = self.best[path[-1]] + self.unknown * size, self.tokens[path[-1]] + size
        for known in range(1, min(end, 3) + 1):
            for length in self.lengths.get(word[end - known : end], ()):
                if length > end:
                    break
                piece, before = self.scores.get(word[end - length : end]), path[end - length]
                if piece is not None and self.best[before] + piece > score:
                    score, count = self.best[before] + piece, self.tokens[before] + 1
        self.best.append(score)
        self.tokens.append(count)


def _counted(scores: dict[str, float]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = WordTrie(scores)
        known, stored = np.zeros(1 << SLOT_BITS, dtype=np.uint64), np.zeros(1 << SLOT_BITS, dtype=np.int32)
        for batch in batches:
            words, tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for _, _, data, offsets in text_blocks(batch.column(1)):
                starts, ends, bounds = word_spans(data, offsets)
                codes = span_codes(data, starts, ends)
                slots = codes >> np.uint64(64 - SLOT_BITS)
                each = stored[slots].astype(np.int64)
                new = np.flatnonzero(known[slots] != codes)
                if len(new):
                    distinct, first, which = np.unique(codes[new], return_index=True, return_inverse=True)
                    raw = data.tobytes()
                    spans = zip(starts[new[first]].tolist(), ends[new[first]].tolist(), strict=True)
                    counts = np.array([trie.count(raw[a:b].decode()) for a, b in spans], dtype=np.int64)
                    each[new] = counts[which]
                    slots = distinct >> np.uint64(64 - SLOT_BITS)
                    known[slots], stored[slots] = distinct, counts
                words.append(np.diff(bounds))
                tokens.append(np.diff(np.concatenate([[0], np.cumsum(each)])[bounds]))
            counts = [pa.array(np.concatenate(x), pa.int64()) for x in (words, tokens)]
            yield pa.record_batch([batch.column(0), *counts], ["doc_id", "n_words", "n_tokens"])

    return count


def token_counts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document, under a SentencePiece ``model``.

    Words are runs of characters other than white space. Null and empty texts
    have no tokens."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_counted(piece_scores(model)), "doc_id long, n_words long, n_tokens long")
