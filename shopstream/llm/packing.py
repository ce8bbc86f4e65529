"""Best-fit packing of tokenised documents into training sequences.

Documents are packed in bulk rounds: all pieces of one length are matched with
the smallest gaps that hold them, ties between pieces go by rank, the gaps
shrink, and the next round follows. Pieces of one length are alike, as are gaps of
one size, so a round works on runs of equal lengths: at most one run per length,
however many documents there are. Ranks come from a distributed range sort,
and each piece finds its sequence from its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents, tokens
from shopstream.operators.ordering import ordered_scan
from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = PIECES + ", sequence_id bigint, offset bigint"


def _cut(path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(path)
        for part in documents.slices(batches):
            rows = []
            found = encoder.documents(part.column("text").to_pylist(), end_id)
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), found, strict=True):
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[start:stop].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True),
                    (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` ids: all pieces
    are full but the first, which holds what is left over.

    A null or empty text is one piece that holds the end id. Rows without an id
    are left out; repeated ids give repeated pieces.
    """
    return documents.texts(docs).mapInArrow(_cut(tokenizer, end_id, capacity), PIECES)


def best_fit(lengths: list[int], counts: list[int], capacity: int) -> np.ndarray:
    """Match runs of equal pieces, the longest first, with the smallest gaps that hold them.

    Pieces are ranked from 1 by ascending length. Returns rows ``(first rank,
    first sequence, offset)``: from that rank on, each piece goes to the next
    sequence, at that offset, until the next row's first rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def put(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    plan, opened, end = [], 0, 1 + sum(counts)
    for length, count in sorted(zip(lengths, counts, strict=True), reverse=True):
        rank = end = end - count
        while count:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-count // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            matched = min(n, count)
            plan.append((rank, first, capacity - size))
            put(size, first + matched, n - matched)
            put(size - length, first, matched)
            rank, count = rank + matched, count - matched
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 3)


def _place(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            first, sequence, offset = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1].T
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(sequence + rank - first),
                 pa.array(offset)], names=[*names, "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece of ``token_pieces`` a ``sequence_id`` and its ``offset`` there.

    No sequence exceeds ``capacity`` and none has a gap between its pieces.
    The driver sees one count per length, ``capacity`` rows at most.
    """
    spark = pieces.sparkSession
    pieces = save_table(pieces, new_work_dir(spark, "pieces"))
    runs = pieces.groupBy("length").count().toPandas()
    plan = best_fit(runs["length"].tolist(), runs["count"].tolist(), capacity)
    ranked = ordered_scan(pieces, ["length", "doc_id", "piece"], position="rank")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (ranked.select(*columns, F.col("rank").cast("bigint").alias("rank"))
            .mapInArrow(_place(plan), _PLACED))
