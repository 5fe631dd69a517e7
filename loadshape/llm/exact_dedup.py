"""Exact deduplication through an extendible-hash index on shared files.

Texts are compared after lower-casing A to Z. Every owner task holds a range of
the hash space and builds an extendible-hash index of its texts: a directory
that doubles when an overfull bucket cannot split otherwise, buckets that chain
texts with equal hashes, and a comparison of the bytes before two texts count
as equal. The entries are stored as Parquet in the shared work folder, under
their owner and bucket. Each document finds its group there by the digest of its
text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.rowkeys import TEXT_KEY, keyed, one_row_each
from loadshape.session import materialize, new_work_dir, ship_package

OWNER_BYTES = 64 << 20
BUCKET_ENTRIES = 256


class Bucket:
    def __init__(self, depth: int):
        self.depth = depth
        self.chains: dict[int, list[list]] = {}


class ExtendibleIndex:
    """Texts by hash. An entry is ``[text, sha256, largest doc_id, rows]``."""

    def __init__(self, capacity: int = BUCKET_ENTRIES):
        self.capacity, self.depth = capacity, 0
        self.directory = [Bucket(0)]

    def add(self, code: int, text: bytes, digest: str, doc_id: int | None, rows: int) -> None:
        bucket = self.directory[code & ((1 << self.depth) - 1)]
        chain = bucket.chains.setdefault(code, [])
        for entry in chain:
            if entry[0] == text:
                entry[3] += rows
                if doc_id is not None and (entry[2] is None or doc_id > entry[2]):
                    entry[2] = doc_id
                return
        chain.append([text, digest, doc_id, rows])
        while len(bucket.chains) > self.capacity and bucket.depth < 64:
            self._split(bucket)
            bucket = self.directory[code & ((1 << self.depth) - 1)]

    def _split(self, bucket: Bucket) -> None:
        if bucket.depth == self.depth:
            self.directory += self.directory
            self.depth += 1
        bit = 1 << bucket.depth
        low, high = Bucket(bucket.depth + 1), Bucket(bucket.depth + 1)
        for code, chain in bucket.chains.items():
            (high if code & bit else low).chains[code] = chain
        first = next(iter(bucket.chains)) & (bit - 1)
        for place in range(first, len(self.directory), bit):
            self.directory[place] = high if place & bit else low

    def buckets(self) -> Iterator[tuple[int, Bucket]]:
        """Each bucket once, under the hash bits that lead to it."""
        for place, bucket in enumerate(self.directory):
            if place < 1 << bucket.depth:
                yield place, bucket


def _folded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalise and hash; equal texts of a batch become one row, so a mass of copies shrinks before the shuffle."""
    for batch in batches:
        groups: dict[bytes, list] = {}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            text = (text.as_py() or b"").lower()
            group = groups.setdefault(text, [None, 0])
            group[1] += 1
            if doc_id is not None and (group[0] is None or doc_id > group[0]):
                group[0] = doc_id
        digests = [hashlib.sha256(text).digest() for text in groups]
        yield pa.record_batch(
            {
                "code": pa.array([int.from_bytes(x[:8], "little", signed=True) for x in digests], pa.int64()),
                "text": pa.array(list(groups), pa.binary()),
                "digest": pa.array([x.hex() for x in digests], pa.string()),
                "doc_id": pa.array([x[0] for x in groups.values()], pa.int64()),
                "rows": pa.array([x[1] for x in groups.values()], pa.int64()),
            }
        )


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, owner = ExtendibleIndex(), TaskContext.get().partitionId()
    for batch in batches:
        for code, text, digest, doc_id, rows in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            index.add(code & (2**64 - 1), text, digest, doc_id, rows)
    for place, bucket in index.buckets():
        entries = [entry for chain in bucket.chains.values() for entry in chain]
        yield pa.record_batch(
            {
                "owner": pa.array([owner] * len(entries), pa.int32()),
                "bucket": pa.array([place] * len(entries), pa.int64()),
                "depth": pa.array([bucket.depth] * len(entries), pa.int32()),
                "text_sha256": pa.array([x[1] for x in entries], pa.string()),
                "keep_id": pa.array([x[2] for x in entries], pa.int64()),
                "group_size": pa.array([x[3] for x in entries], pa.int64()),
            }
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(x.as_py() or b"").lower() for x in batch.column(1).cast(pa.binary())]
        digests = pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())
        sizes = pa.array([len(text) for text in texts], pa.int64())
        yield pa.record_batch([batch.column(0), digests, batch.column(2), sizes], ["doc_id", "text_sha256", TEXT_KEY, "n_bytes"])


def build_index(documents: DataFrame, volume: int | None = None) -> DataFrame:
    """One row per distinct text: ``owner``, ``bucket``, ``depth``, ``text_sha256``, ``keep_id``, ``group_size``.

    Owners follow each other in the order of their hash ranges. A bucket holds
    the owner's hashes that end in the ``depth`` bits of its number. The number of owners follows from the bytes of all texts
    (``volume``, counted here if not given), so one owner's share fits a task at any size. Hashes spread evenly, so the
    ranges are equal parts of the hash space and no text is read to find their bounds."""
    spark = documents.sparkSession
    ship_package(spark)
    if volume is None:
        volume = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = max(1, -(-volume // OWNER_BYTES))
    folded = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _folded_texts, "code long, text binary, digest string, doc_id long, rows long"
    )
    owner = F.least(F.floor((F.col("code") / 2.0**64 + 0.5) * owners), F.lit(owners - 1)).cast("int")
    entries = folded.repartitionById(owners, owner).mapInArrow(
        _index_entries, "owner int, bucket long, depth int, text_sha256 string, keep_id long, group_size long"
    )
    return materialize(entries, new_work_dir(spark, "exact_index"))


def equal_texts(documents: DataFrame) -> DataFrame:
    """The group of every document row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; of several such
    rows, one. Null text is empty text. A null ``doc_id`` stays only if its
    group has no other. The text key and the number of ``copies`` of the same
    row (id and text) come along for joining.

    Texts are read twice, once for their digests and once for the index."""
    spark = documents.sparkSession
    ship_package(spark)
    digests = keyed(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _digests, f"doc_id long, text_sha256 string, {TEXT_KEY} long, n_bytes long"
    )
    digests = materialize(digests, new_work_dir(spark, "text_digests"))
    volume = digests.agg(F.sum("n_bytes")).first()[0] or 0
    index = build_index(documents, volume).select(F.col("text_sha256").alias("_sha"), "keep_id", "group_size")
    rows = digests.groupBy("doc_id", "text_sha256").agg(F.min(TEXT_KEY).alias(TEXT_KEY), F.count(F.lit(1)).alias("copies"))
    return (
        rows.join(index, F.col("text_sha256") == F.col("_sha"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", TEXT_KEY, "copies")
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text."""
    return one_row_each(documents, equal_texts(documents).where("kept").select("doc_id", TEXT_KEY, "copies"))
