"""Removal of passages that stand elsewhere in the corpus, by a suffix index built column by column.

A passage is any string of ``length`` bytes. To spread the work, every such
string is assigned to its anchor: of all short grams inside it, the one with
the least hash. Neighbouring strings mostly share an anchor and form one
segment, and equal strings have equal anchors at equal distances. So segments
are laid out with their anchors in one column, and the transform is built from
the last column to the first: each round puts one more symbol before every
segment's suffix, re-sorts the suffixes by that symbol, as the
Burrows-Wheeler transform orders them, and updates the length of the prefix
that neighbours have in common. Suffixes that match must have entered in the
same round, so the order inside each round is all that has to be kept. Segments
reach the construction through Spark's sorted shuffle files, read once from
front to back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.rowkeys import TEXT_KEY, chosen_rows, keyed
from loadshape.llm.textblocks import mixed, span_codes, text_blocks, utf8_column
from loadshape.session import materialize, new_work_dir, ship_package

GRAM = 64
PLACE_BITS = 24
CHUNK_SEGMENTS = 30_000
NO_SYMBOL = 0xFF

_GRAM_CODES = np.random.default_rng(511).integers(0, 2**64, 256, dtype=np.uint64)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, start, end, at)`` of each segment of a block of texts.

    ``anchor`` is the code of the anchor gram and ``at`` its distance from the
    segment's start. Of grams with equal hashes the leftmost is the anchor."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty, empty
    codes, width = _GRAM_CODES[data], 1
    while width < GRAM:
        codes = codes[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64)) + codes[width:]
        width *= 2
    codes = mixed(codes)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    best, reach, wanted = codes & ~mask | np.arange(len(codes), dtype=np.uint64) & mask, 1, length - GRAM + 1
    while 2 * reach <= wanted:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < wanted:
        best = np.minimum(best[: reach - wanted], best[wanted - reach :])
    begins = np.arange(len(best))
    anchors = begins + ((best - begins.astype(np.uint64)) & mask).astype(np.int64)
    inside = np.zeros(len(best) + 1, dtype=np.int64)
    long = np.flatnonzero(np.diff(offsets) >= length)
    inside[offsets[long]] += 1
    inside[offsets[long + 1] - length + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    changes = np.ones(len(best), dtype=bool)
    changes[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(best)]
    changes[edges] = True
    starts = np.flatnonzero(changes & inside)
    stops = np.flatnonzero(np.append(changes[1:] | ~inside[1:], True) & inside)
    return codes[anchors[starts]], starts, stops + length, anchors[starts] - starts


def _located(length: int):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                anchor, start, end, at = segments(data, offsets, length)
                text = np.searchsorted(offsets, start, side="right") - 1
                yield pa.record_batch(
                    {
                        "anchor": anchor.view(np.int64),
                        "segment": span_codes(data, start, end).view(np.int64),
                        TEXT_KEY: keys[first:last][text] if len(text) else np.zeros(0, dtype=np.int64),
                        "start": start - offsets[text],
                        "size": (end - start).astype(np.int32),
                        "at": at.astype(np.int32),
                    }
                )

    return locate


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each document row."""
    for batch in batches:
        data, offsets = utf8_column(batch.column(0).field("text"))
        lists = batch.column(1)
        rows = lists.flatten()
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        starts = rows.field("start").to_numpy() + offsets[text]
        raw, sizes = data.tobytes(), rows.field("size").to_numpy()
        cut = [raw[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
        yield pa.record_batch(
            [*(rows.field(c) for c in ("anchor", "segment", "at", "times")), pa.array(cut, pa.binary())],
            ["anchor", "segment", "at", "times", "bytes"],
        )


def repeated_starts(columns: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` symbols occur in two or more rows at the same column.

    ``columns`` has a row per column of the aligned segments, with ``NO_SYMBOL``
    where a segment has ended or not begun. The result has a row for every
    column at which such a string can start."""
    width, count = columns.shape
    order, common = np.arange(count), np.zeros(count + 1, dtype=np.int32)
    repeated = np.zeros((width - length + 1, count), dtype=bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=256))])
        updated = np.zeros(count + 1, dtype=np.int32)
        for symbol in np.flatnonzero(np.diff(bounds) > 1):
            if symbol != NO_SYMBOL:
                first, last = bounds[symbol], bounds[symbol + 1]
                updated[first + 1 : last] = np.minimum.reduceat(common, moved[first:last] + 1)[:-1] + 1
        order, common = order[moved], updated
        if column <= width - length:
            alike = np.flatnonzero(common >= length)
            repeated[column, order[alike]] = True
            repeated[column, order[alike - 1]] = True
    return repeated


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in tables of some size that never split an anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if waiting and sum(map(len, waiting)) >= CHUNK_SEGMENTS:
            last = waiting[-1].column("anchor")[-1].as_py()
            rest = int(np.searchsorted(batch.column("anchor").to_numpy(), last, side="right"))
            waiting.append(batch.slice(0, rest))
            if rest < len(batch):
                yield pa.Table.from_batches(waiting)
                waiting, batch = [], batch.slice(rest)
            else:
                continue
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _indexed(length: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, width = length - GRAM, 2 * length - GRAM
        for table in _chunks(x for x in batches if len(x)):
            at, times = table["at"].to_numpy(), table["times"].to_numpy()
            raw = table["bytes"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
            sizes, data = np.diff(offsets), np.frombuffer(raw.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
            columns = np.full((width, len(at)), NO_SYMBOL, dtype=np.uint8)
            inner = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)
            columns[inner + np.repeat(lead - at, sizes), np.repeat(np.arange(len(at)), sizes)] = data
            repeated = repeated_starts(columns, length).T
            own = np.arange(lead + 1)[None, :]
            repeated |= (times > 1)[:, None] & (own >= (lead - at)[:, None]) & (own <= (lead - at + sizes - length)[:, None])
            marks = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, begin = np.nonzero(marks == 1)
            end = np.nonzero(marks == -1)[1] - 1 + length
            yield pa.record_batch(
                {
                    "_anchor": table["anchor"].to_numpy()[row],
                    "_segment": table["segment"].to_numpy()[row],
                    "begin": begin - (lead - at[row]),
                    "end": end - (lead - at[row]),
                }
            )

    return index


def repeated_ranges(documents: DataFrame, length: int = 200) -> DataFrame:
    """Per distinct text with repeated passages its text key and ``ranges``: the bytes ``begin``..``end`` to remove.

    Ranges may touch or overlap. A byte is in one if it belongs to a string of
    ``length`` bytes that also starts anywhere else in the table."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeated_passages")
    texts = keyed(documents.select("doc_id", "text"))
    located = texts.select("text", TEXT_KEY).mapInArrow(
        _located(length), f"anchor long, segment long, {TEXT_KEY} long, start long, size int, at int"
    )
    shared = located.groupBy(F.col("anchor").alias("_shared")).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    places = located.join(shared.select("_shared"), F.col("anchor") == F.col("_shared")).groupBy(
        "anchor", "segment", TEXT_KEY, "start", "size", "at"
    )
    places = materialize(places.agg(F.count(F.lit(1)).alias("rows")), f"{folder}/places")
    distinct = places.groupBy("anchor", "segment").agg(
        F.sum("rows").alias("times"), F.min(F.struct(TEXT_KEY, "start", "size", "at")).alias("_from")
    )
    wanted = distinct.groupBy(F.col(f"_from.{TEXT_KEY}").alias("_text")).agg(
        F.collect_list(F.struct("anchor", "segment", "_from.start", "_from.size", "_from.at", "times")).alias("_segments")
    )
    rows = texts.groupBy("doc_id", TEXT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.groupBy(TEXT_KEY).agg(F.min(F.struct("doc_id", "copies")).alias("_row"))
    chosen = rows.join(wanted, F.col(TEXT_KEY) == F.col("_text")).select("_row.*", TEXT_KEY, "_segments")
    # Rows stay whole up to the cut, so that unique and repeated ones are read from one shuffle of the texts.
    cut = chosen_rows(documents.select("doc_id", "text"), chosen).select("_row", "_segments")
    ranges = (
        cut.mapInArrow(_cut, "anchor long, segment long, at int, times long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_indexed(length), "_anchor long, _segment long, begin long, end long")
    )
    found = places.join(ranges, (F.col("anchor") == F.col("_anchor")) & (F.col("segment") == F.col("_segment")))
    return found.groupBy(TEXT_KEY).agg(
        F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges")
    )


def _removed(with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                text, kept, end, spans = text.as_py() or b"", [], 0, 0
                for begin, stop in sorted((x["begin"], x["end"]) for x in ranges.as_py() or ()):
                    if begin > end or not spans:
                        spans += 1
                        kept.append(text[end:begin])
                    end = max(end, stop)
                left = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left if with_text else None))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), REMOVED_TYPES, strict=True)] if rows else [pa.array([], t) for t in REMOVED_TYPES]
            yield pa.record_batch([batch.column(0), *columns][: 5 + with_text], ["doc_id", *REMOVED][: 5 + with_text])

    return remove


REMOVED = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes")
REMOVED_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def without_repeated_passages(documents: DataFrame, length: int = 200, with_text: bool = False) -> DataFrame:
    """What is left of every document once repeated passages are gone.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256``; ``with_text`` adds ``kept_bytes``. Every place of
    a repeated passage is removed, the first included. A cut can fall inside a
    character, hence bytes. Null texts are empty; texts shorter than ``length``
    stay whole."""
    ship_package(documents.sparkSession)
    ranges = repeated_ranges(documents, length).withColumnRenamed(TEXT_KEY, "_text")
    texts = keyed(documents.select(F.col("doc_id").cast("long"), "text"))
    joined = texts.join(ranges, F.col(TEXT_KEY) == F.col("_text"), "left").select("doc_id", "text", "ranges")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return joined.mapInArrow(_removed(with_text), schema + (", kept_bytes binary" if with_text else ""))
