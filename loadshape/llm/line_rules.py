"""Quality rules from repetition inside a text and across the documents of a host.

A line that many of a host's documents contain is boilerplate: a menu, a notice,
a footer. A host may have many page templates, each in a small share of its
documents, so one document in a hundred is enough. Such lines are removed, and a document with little else is
rejected. Counts of words, signs, repeated lines and repeated passages of the
text itself give the base rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.mixing import WORD
from loadshape.llm.rowkeys import TEXT_KEY, keyed
from loadshape.llm.textblocks import IS_SPACE, mixed, span_codes, text_blocks, word_spans
from loadshape.session import ship_package

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _twins(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes equal an earlier one, and which equal any other."""
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    earlier, any_other = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return earlier, any_other


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of words found twice or more in that text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    full = np.arange(len(words)) + WINDOW_WORDS <= bounds[1:][text]
    begins = np.flatnonzero(full)
    windows = mixed(text[begins].astype(np.uint64) + np.uint64(1))
    for i in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[begins + i]
    marks = np.zeros(len(words) + WINDOW_WORDS + 1, dtype=np.int64)
    repeated = begins[_twins(windows)[1]]
    marks[repeated] += 1
    marks[repeated + WINDOW_WORDS] -= 1
    return _sums(np.cumsum(marks)[: len(words)] > 0, bounds)


def text_counts(texts: pa.Array) -> pa.Array:
    """The base counts of every text, all zero for null."""
    parts = [np.zeros((len(COUNTS), 0), dtype=np.int64)]
    for _, _, data, offsets in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0 != 0x80) & ~IS_SPACE[data])])[offsets]
        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        line_starts = line_starts[line_starts < len(data)]
        of_text = np.searchsorted(offsets, line_starts, side="right") - 1
        next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
        line_ends = np.minimum(next_break, offsets[of_text + 1])
        with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, of_text = line_starts[with_word], line_ends[with_word], of_text[with_word]
        lines = span_codes(data, line_starts, line_ends) ^ mixed(of_text.astype(np.uint64) + np.uint64(1))
        parts.append(
            np.stack(
                [
                    np.diff(bounds),
                    np.diff(letters),
                    _sums(_IS_SYMBOL[data], offsets),
                    _sums(_twins(lines)[0], np.searchsorted(line_starts, offsets)),
                    _repeated_words(span_codes(data, starts, ends), bounds),
                ]
            )
        )
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], list(COUNTS))


def line_code(line: Column) -> Column:
    """The hash of a line. Letter case, digits and white space make no difference."""
    spaced = F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))
    return F.xxhash64(F.regexp_replace(F.lower(spaced), "[0-9]", "0"))


def host_lines(documents: DataFrame) -> DataFrame:
    """The lines of each host's distinct texts: ``source``, text key, ``line`` (a hash) and its ``words``."""
    return (
        keyed(documents.select("source", "text"))
        .select("source", TEXT_KEY, F.explode(F.split("text", "\n")).alias("_line"))
        .select("source", TEXT_KEY, line_code(F.col("_line")).alias("line"), F.regexp_count("_line", F.lit(WORD)).alias("_words"))
        .where("_words > 0")
        .groupBy("source", TEXT_KEY, "line")
        .agg(F.sum("_words").alias("words"))
    )


def common_lines(lines: DataFrame, most_share: float, most_documents: int) -> DataFrame:
    """Lines in more than ``most_share`` of a host's texts, and in more than ``most_documents`` of them.

    On a host with few texts, more than half of them, and three at least, are
    enough instead of ``most_documents``. A host has at most (lines per text) / ``most_share`` of them, however large
    it is. Copies of a text count once."""
    hosts = lines.groupBy("source", TEXT_KEY).agg(F.lit(1)).groupBy("source").agg(F.count(F.lit(1)).alias("_texts"))
    counted = lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("_in")).where(F.col("_in") > min(2, most_documents))
    hosts = hosts.withColumnRenamed("source", "_host")
    enough = F.greatest(most_share * F.col("_texts"), F.least(F.lit(most_documents), F.col("_texts") / 2))
    return counted.join(hosts, F.col("source").eqNullSafe(F.col("_host"))).where(F.col("_in") > enough).select(
        F.col("source").alias("_host"), F.col("line").alias("_common")
    )


def line_verdicts(
    documents: DataFrame, most_share: float = 0.01, most_documents: int = 20, least_left: float = 0.2
) -> DataFrame:
    """One row per document with its counts, ``n_common_words``, ``base_failed`` and ``kept``.

    ``n_common_words`` are the words in the lines that the host's documents
    share. A document stays if it passes the base rules and at least
    ``least_left`` of its words are its own. Null texts have no words and fail.
    Documents without a source are one host."""
    ship_package(documents.sparkSession)
    lines = host_lines(documents)
    common = common_lines(lines, most_share, most_documents)
    removed = (
        lines.join(common, F.col("source").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_common")))
        .groupBy(F.col("source").alias("_source"), F.col(TEXT_KEY).alias("_key"))
        .agg(F.sum("words").alias("_removed"))
    )
    counts = F.arrow_udf(text_counts, "struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">")
    rows = keyed(documents.select("doc_id", "source", "text")).select("doc_id", "source", TEXT_KEY, counts("text").alias("_counts"))
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (
        rows.join(removed, F.col("source").eqNullSafe(F.col("_source")) & (F.col(TEXT_KEY) == F.col("_key")), "left")
        .select("doc_id", "source", TEXT_KEY, "_counts.*", F.coalesce("_removed", F.lit(0)).alias("n_common_words"))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words")))
    )


def without_common_lines(documents: DataFrame, most_share: float = 0.01, most_documents: int = 20) -> DataFrame:
    """``documents`` with the common lines of each host taken out of the texts."""
    common = common_lines(host_lines(documents), most_share, most_documents)
    hosts = common.groupBy("_host").agg(F.collect_set("_common").alias("_lines"))
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", line_code(x)))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = documents.join(hosts, F.col("source").eqNullSafe(F.col("_host")), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in documents.columns])
