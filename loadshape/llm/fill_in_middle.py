"""Rearrange documents so that a model learns to fill in a missing middle.

Each text is cut at two units (words, or single other characters) drawn from a hash of
its id. A learned index finds the cuts: straight lines, each within a fixed error of the
boundaries it stands for, predict where a unit begins, and a stored residual of one byte
corrects the prediction exactly. One index serves all texts of a block."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.textblocks import text_blocks
from loadshape.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
LONGEST_SEGMENT = 4096

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Gives the value at any rank of a sorted array from straight lines and residuals of one byte.

    A line starts at its segment's first value and goes on as long as one slope keeps
    every value within ``ERROR``: each value narrows the slopes that remain."""

    ERROR = 126

    def __init__(self, values: np.ndarray):
        first, firsts, slopes = 0, [], []
        while first < len(values):
            rise = values[first + 1 : first + LONGEST_SEGMENT] - values[first]
            steps = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - self.ERROR) / steps)
            most = np.minimum.accumulate((rise + self.ERROR) / steps)
            size = int(np.count_nonzero(least <= most))
            firsts.append(first)
            slopes.append((least[size - 1] + most[size - 1]) / 2 if size else 0.0)
            first += size + 1
        self.firsts, self.slopes = np.array(firsts, dtype=np.int64), np.array(slopes)
        self.bases = values[self.firsts]
        self.residuals = (values - self.predicted(np.arange(len(values)))).astype(np.int8)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.residuals[ranks]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin in UTF-8 texts that lie end to end: a run of ASCII letters, or any other single character."""
    letter = IS_LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four reproducible 32-bit numbers for a document; a missing id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _rearrange(seed: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    prefix_mark, suffix_mark, middle_mark = marks

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts = unit_starts(data, offsets)
                before = np.searchsorted(starts, offsets)
                units = np.diff(before)
                drawn = np.array([draws(i, seed) for i in ids[first:last]], dtype=np.int64)
                # Units cover every byte, so the end of a text is where the next unit begins.
                index = RankIndex(np.append(starts, len(data)))
                cuts = index[before[:-1, None] + np.sort(drawn[:, :2] % (units[:, None] + 1), axis=1)]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                sizes = np.diff(chars[np.column_stack([offsets[:-1], cuts])], axis=1)
                raw, forms, outputs = data.tobytes(), [], []
                for start, end, (a, b), (_, _, h3, h4) in zip(offsets[:-1].tolist(), offsets[1:].tolist(), cuts.tolist(), drawn.tolist(), strict=True):
                    text = raw[start:end]
                    if not text or h3 % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:end]
                    if h4 % 100 < SUFFIX_FIRST_PERCENT:
                        forms.append("spm")
                        outputs.append(b"".join([suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle]))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join([prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle]))
                plain = np.array(forms) == "plain"
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(units, pa.int64()),
                        pa.array(forms, pa.string()),
                        pa.array(sizes[:, 0], pa.int64(), mask=plain),
                        pa.array(sizes[:, 1], pa.int64(), mask=plain),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rearrange


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``documents`` rearranged for training: ``doc_id``, ``n`` units, ``form``, sizes of prefix and middle, ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (the
    text as it is: a tenth of all, empty or null texts, and those that spell out a mark).
    Every row gives one row; those with equal id and text give equal ones. Other columns
    are not read."""
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rearrange(seed), REARRANGED)


def restored_text(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "<[PSM]>", 4)
    first, second, middle = parts[1], parts[2], parts[3]
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
