"""Group the spelling variants of words over a whole corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. A word rarer than a near one by a given factor takes that word as its form.

Near words are found by pairs of letters (grams). All grams are ordered by rarity. A word's
prefix holds its three rarest grams, and its pivots are two of these that do not overlap, the
rarest such pair. One edit touches one pivot at most, so the other stands in the near word too:
at the same distance from the start if the edit comes after it, or else from the end. The word
whose prefix ends with the rarer gram looks up its pivots among the prefixes of the others."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.session import materialize, new_work_dir, ship_package

LETTERS = "a-zÀ-ÿ"
CONTEXT = 10
KEYS = "word string, n long, last int, key string"


def word_counts(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, for runs of Latin letters; only A to Z are lower-cased."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """Grams from rare to common. The 90 letters make 8,100 of them at most, however many words there are."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    return {gram: rank for rank, (_, gram) in enumerate(sorted((r["count"], r["gram"]) for r in counted))}


def prefix(ranks: list[int]) -> tuple[list[int], int]:
    """The places of a word's three rarest grams, and the rank of the third. Further copies of the third belong to them."""
    last = sorted(ranks)[2]
    return [place for place, rank in enumerate(ranks) if rank <= last], last


def pivots(ranks: list[int], places: list[int]) -> tuple[int, int]:
    """The two of ``places`` that do not overlap and whose ranks have the least sum.

    From left to right, the best pair so far either stays or ends at the next place, joined
    to the best single gram that ends before it."""
    allowed, pair, singles = set(places), (inf, -1, -1), [(inf, -1)]
    for place, rank in enumerate(ranks):
        if place in allowed and place > 1:
            before, first = singles[place - 1]
            pair = min(pair, (before + rank, first, place))
        singles.append(min(singles[-1], (rank, place)) if place in allowed else singles[-1])
    return pair[1:]


def _place_keys(word: str, place: int, length: int) -> tuple[str, str]:
    """A gram's place from the start and from the end of a word of ``length`` letters, each with the letters on that side."""
    from_start = f"{length}+{place}{word[max(0, place - CONTEXT) : place + 2]}"
    return from_start, f"{length}-{len(word) - place}{word[place : place + 2 + CONTEXT]}"


def _keys(ranks: dict[str, int], looking_up: bool):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                order = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                places, last = prefix(order)
                lengths = [len(word)]
                if looking_up:
                    places, lengths = pivots(order, places), [len(word) - 1, len(word), len(word) + 1]
                rows += [(word, n, last, key) for place in places for length in lengths for key in _place_keys(word, place, length)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.string(), pa.int64(), pa.int32(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n", "last", "key"])

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``) one edit apart, in both directions.

    Words need four letters at least."""
    ship_package(words.sparkSession)
    ranks = gram_ranks(words)
    lookups = words.select("word", "n").mapInArrow(_keys(ranks, looking_up=True), KEYS)
    entries = words.select("word", "n").mapInArrow(_keys(ranks, looking_up=False), KEYS).withColumnsRenamed({"word": "near", "n": "near_n", "last": "near_last"})
    pairs = (
        lookups.join(entries, "key")
        .where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
    )
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct().drop("n")


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, from ``word`` and ``form``.

    Each round doubles the links that a word has followed, and counts grow along a chain, so a few rounds do."""
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.select("word", "root").join(ahead, "root", "left")
        roots = materialize(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots/{turn}")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        turn += 1


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts that is long and frequent enough.

    The form is the most frequent near word (of equally frequent ones the first in code-point
    order) if it is at least ``factor`` times as frequent, else null; the root is the last
    word along the forms. Null and empty texts have no words, and only ``text`` is read."""
    folder = new_work_dir(documents.sparkSession, "spelling")
    words = materialize(word_counts(documents, least_length, least_count), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    linked = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    takes = -F.col("best.order") >= factor * F.col("n")
    formed = materialize(
        words.join(linked, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("best.near")).alias("form"), F.when(takes, -F.col("best.order")).alias("form_n")
        ),
        f"{folder}/forms",
    )
    roots = last_forms(formed.where("form is not null"), folder)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
