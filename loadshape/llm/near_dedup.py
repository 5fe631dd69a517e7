"""Near-duplicate detection by min-max hashing.

A text is the set of its word shingles. Each permutation of the shingles gives
two signature values, the least and the greatest, so a signature needs half the
permutations, and bands of four values find texts that may be alike. Texts that
share a band are candidates, and their similarity is then computed on the full
sets, so every link that counts is exact. This rule is the same in groups of any
size; size only decides how many tasks share the work."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.components import connected_components
from loadshape.llm.rowkeys import TEXT_KEY, keyed, one_row_each
from loadshape.llm.textblocks import LOWER_ASCII, mixed, span_codes, text_blocks, word_spans
from loadshape.session import materialize, new_work_dir, ship_package

BANDS = 24
PERMUTATIONS_PER_BAND = 2
BLOCK_SHINGLES = 4_000_000

_random = np.random.default_rng(4409)
_FACTORS = _random.integers(0, 2**64, (BANDS * PERMUTATIONS_PER_BAND, 1), dtype=np.uint64) | np.uint64(1)
_FLIPS = _random.integers(0, 2**64, (BANDS * PERMUTATIONS_PER_BAND, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The set of shingles of every text, as sorted 64-bit codes.

    Letters A to Z are lower-cased. A text with fewer words than a shingle has
    its whole word sequence as the one shingle; without words the set is empty."""
    for _, _, data, offsets in text_blocks(texts):
        data = LOWER_ASCII[data]
        starts, ends, bounds = word_spans(data, offsets)
        words = span_codes(data, starts, ends)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            own = words[first:last]
            each = min(words_each, len(own))
            codes = np.full(max(len(own) - each + 1, 0) if len(own) else 0, each, dtype=np.uint64)
            for i in range(each):
                codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + own[i : i + len(codes)])
            yield np.unique(codes)


def set_code(shingles: np.ndarray) -> int | None:
    """One code for the whole set: equal sets have equal codes."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def band_codes(shingles: np.ndarray) -> np.ndarray:
    """A code per band from the least and greatest value under each of its permutations."""
    ranks = (shingles ^ _FLIPS) * _FACTORS
    least, greatest = ranks.min(axis=1), ranks.max(axis=1)
    codes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(PERMUTATIONS_PER_BAND):
        for values in (least, greatest):
            codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + values[i::PERMUTATIONS_PER_BAND])
    return codes.view(np.int64)


def linked_sets(sets: list[np.ndarray], bands: np.ndarray, percent: int) -> np.ndarray:
    """For every set the least index it is linked to, directly or through others.

    Two sets are linked if they share one of their ``bands`` (a row for each set)
    and ``100 * intersection >= percent * union``. The search goes from set to
    set; an inverted index of the sets not reached yet counts the shared shingles
    with all of them at once."""
    sizes = np.array([len(x) for x in sets])
    group = np.full(len(sets), -1)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    of_set = np.repeat(np.arange(len(sets)), sizes)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(codes, kind="stable")

    def index(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return of_set[kept], np.searchsorted(codes[kept], np.arange(codes.max() + 2))

    holders, where = index(order)
    indexed = left = len(sets)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], waiting, left = first, [first], left - 1
        while waiting and left:
            if 2 * left < indexed:
                order, indexed = order[group[of_set[order]] < 0], left
                holders, where = index(order)
            at = waiting.pop()
            own = codes[begins[at] : begins[at + 1]]
            counts = where[own + 1] - where[own]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            shared = np.bincount(holders[np.repeat(where[own], counts) + steps], minlength=len(sets))
            found = np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (group < 0))
            found = found[(bands[found] == bands[at]).any(axis=1)]
            group[found] = first
            waiting += found.tolist()
            left -= len(found)
    return group


def _signed(words_each: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words_each))
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    TEXT_KEY: batch.column(2),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "node": pa.array([set_code(x) for x in sets], pa.int64()),
                    "bands": pa.array([band_codes(x) if len(x) else None for x in sets], pa.list_(pa.int64())),
                }
            )

    return sign


def _with_sets(words_each: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words_each))
            nodes = pa.array([set_code(x) for x in sets], pa.int64())
            yield pa.record_batch({"node": nodes, "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

    return add


def _links(percent: int):
    def link(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        order = np.argsort(nodes)
        texts = block["shingles"].combine_chunks()
        sets = [np.frombuffer(texts[int(i)].as_buffer(), dtype=np.uint64) for i in order]
        group = linked_sets(sets, np.stack([band_codes(x) for x in sets]), percent)
        return pa.table({"a": nodes[order], "b": nodes[order][group]})

    return link


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` for all sets that share a band with another."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("_sets")).where("_sets > 1")
    hubs = hubs.select(F.col("band").alias("_band"), "b")
    return connected_components(bands.join(hubs, F.col("band") == F.col("_band")).select(F.col("node").alias("a"), "b"))


def _blocks(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``_node`` and the ``block`` in which it is compared; sets that share a band meet in one.

    A candidate group is one block if it has at most ``BLOCK_SHINGLES`` shingles.
    Larger groups are compared band by band, and bands with the same sets only
    once. Where a single band is too large, its sets are dealt into parts of half
    a block, and each two parts make a block."""
    sets = nodes.select(F.col("node").alias("_node"), "n_shingles", "bands")
    sized = groups.join(sets, F.col("node") == F.col("_node"))
    large = sized.groupBy(F.col("component").alias("_group")).agg(F.sum("n_shingles").alias("_all"))
    # Each of these rows stands for over BLOCK_SHINGLES shingles, so 100 TB of text has at most about four million.
    large = F.broadcast(large.where(F.col("_all") > BLOCK_SHINGLES).select("_group"))
    in_large = F.col("component") == F.col("_group")
    whole = sized.join(large, in_large, "left_anti").select("_node", F.xxhash64("component").alias("block"))
    bands = sized.join(large, in_large, "left_semi").select("_node", "n_shingles", F.explode("bands").alias("band"))
    halves = F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES)
    parts = (
        bands.groupBy(F.col("band").alias("_band"))
        .agg(
            F.bit_xor(F.xxhash64("_node")).alias("_members"),
            F.when(F.sum("n_shingles") > BLOCK_SHINGLES, halves).otherwise(1).alias("_parts"),
            F.count(F.lit(1)).alias("_sets"),
        )
        .where("_sets > 1")
    )
    own, other = F.pmod(F.xxhash64("_node", F.lit(1)), F.col("_parts")), F.col("_other")
    dealt = (
        bands.join(parts, F.col("band") == F.col("_band"))
        .select("_node", "_members", "_parts")
        .distinct()
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .select("_node", F.xxhash64("_members", F.least(own, other), F.greatest(own, other)).alias("block"))
    )
    return whole.unionByName(dealt)


def near_copies(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and that
    document is kept. Texts with equal shingle sets are linked; texts without
    words are linked with nothing. Rows without ``doc_id`` join components but
    never name them, unless no member has an id. The text key, the number of
    ``copies`` of the same row and the ``component`` come along for joining; it
    tells components of the same name apart, and is null for texts without words."""
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "near_copies")
    signed = keyed(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _signed(words_each), f"doc_id long, {TEXT_KEY} long, n_shingles long, node long, bands array<long>"
    )
    signed = materialize(signed, f"{folder}/signed")
    rows = signed.groupBy("doc_id", TEXT_KEY, "n_shingles", "node").agg(F.count(F.lit(1)).alias("copies"))
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    groups = materialize(_candidate_groups(nodes), f"{folder}/groups")
    compared = rows.groupBy("node").agg(F.min(F.struct("doc_id", TEXT_KEY, "copies")).alias("_row"))
    compared = compared.join(groups.select("node"), "node").select("_row.*")
    sets = one_row_each(documents.select("doc_id", "text"), compared).select("text").mapInArrow(
        _with_sets(words_each), "node long, shingles binary"
    )
    links = (
        sets.join(_blocks(nodes, groups), F.col("node") == F.col("_node"))
        .select("block", "node", "shingles")
        .groupBy("block")
        .applyInArrow(_links(percent), "a long, b long")
    )
    found = connected_components(links)
    least = nodes.select(F.col("node").alias("_node"), "least_id").join(found, F.col("_node") == F.col("node"), "left")
    least = least.select("_node", "least_id", F.coalesce("component", "_node").alias("_component"))
    named = least.groupBy(F.col("_component").alias("_name")).agg(F.min("least_id").alias("_first"))
    named = least.join(named, F.col("_component") == F.col("_name")).select("_node", "_first", "_component")
    return (
        rows.join(named, F.col("node") == F.col("_node"), "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("_first")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", "n_shingles", "component_id", "kept", TEXT_KEY, "copies", F.col("_component").alias("component"))
    )


def without_near_copies(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each component.

    Where several rows of a component have its smallest ``doc_id``, or none has
    one, the row with the smallest text key stays."""
    kept = near_copies(documents, words_each, percent).where("kept")
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", TEXT_KEY))
    chosen = kept.groupBy("component", alone.alias("_alone")).agg(F.min(F.struct("doc_id", TEXT_KEY, "copies")).alias("_row"))
    return one_row_each(documents, chosen.select("_row.*"))
