"""Pack tokenized documents into sequences of fixed length.

Documents become token ids with an end mark. Only documents longer than a
sequence are cut. Each task then packs its share of the pieces with a bounded
number of open sequences: a piece goes where it leaves the least room, and when
too many sequences are open the fullest one closes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.tokens import Encoder
from loadshape.session import ship_package

OPEN_SEQUENCES = 4096
RUN_PIECES = 10_000
TASK_RUNS = 10

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer_json: str, end_id: int, size: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            first = 0
            for ids, bounds in encoder.encode(batch.column(1)):
                rows: list[tuple] = []
                for place, doc_id in enumerate(batch.column(0)[first : first + len(bounds) - 1].to_pylist()):
                    own = np.append(ids[bounds[place] : bounds[place + 1]], np.uint32(end_id)).astype("<u4")
                    start, end = 0, (len(own) - 1) % size + 1
                    for piece in range(-(-len(own) // size)):
                        part = own[start:end]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
                        start, end = end, end + size
                first += len(bounds) - 1
                names = [*(x.split()[0] for x in PIECE.split(", ")), "ids"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch(columns[: 5 + with_ids], names[: 5 + with_ids])

    return cut


def token_pieces(
    documents: DataFrame, tokenizer_json: str, end_id: int, size: int = 1024, with_ids: bool = False
) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    ``with_ids`` adds the token ids themselves. Pieces of a long document have
    ``size`` tokens, except for the first. Null and empty texts are the end
    mark alone."""
    ship_package(documents.sparkSession)
    schema = PIECE + (", ids array<int>" if with_ids else "")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_pieces(tokenizer_json, end_id, size, with_ids), schema)


class OpenSequences:
    """Sequences that still take pieces, found by their free space.

    Bit ``f`` of ``spaces`` is set if a sequence with ``f`` free places is open,
    so the best fit is the lowest set bit from the piece's length on."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.spaces, self.open, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence


def _packed(size: int, most_open: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [sequences.place(length) for length in batch.column("length").to_pylist()]
            yield batch.append_column("sequence_id", pa.array([task + x for x, _ in places], pa.int64())).append_column(
                "offset", pa.array([x for _, x in places], pa.int64())
            )

    return pack


def pack_pieces(pieces: DataFrame, size: int = 1024, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (any columns, ``length`` among them) with ``sequence_id`` and ``offset``.

    Pieces come in random runs of about ``RUN_PIECES``, each from long to short:
    the long ones open sequences and the short ones fill them. A task packs
    ``TASK_RUNS`` runs, so what its last open sequences leave free hardly
    counts. ``pieces`` is counted once; it should be a stored table."""
    runs = max(1, -(-pieces.count() // RUN_PIECES))
    key = F.pmod(F.xxhash64(*[c for c, kind in pieces.dtypes if not kind.startswith("array")]), F.lit(runs))
    ordered = (
        pieces.withColumn("_run", key)
        .repartition(max(1, -(-runs // TASK_RUNS)), "_run")
        .sortWithinPartitions("_run", F.desc("length"), "doc_id", "piece")
        .drop("_run")
    )
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ordered.mapInArrow(_packed(size, most_open), f"{schema}, sequence_id long, offset long")
