"""Binary token files: the ids of a corpus, Huffman-coded in independent blocks.

A *token store* is a folder of Parquet files with one row per block. A block
holds whole documents in ascending id order: their ids and token counts, the
coded bits and the bit offset of every 128th token, from which a reader can start.
The code book (the length of each id's canonical code, from counts over the whole
corpus) lies beside the blocks, so the folder can be read on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm import documents, tokens
from shopstream.llm.huffman import Code
from shopstream.session import new_work_dir, remove_own_folder
from shopstream.sources.stores import save_table

BLOCK_TOKENS = 1 << 20

# The first row of each slice also counts the slice's ids.
_TOKENISED = ("shard int, start bigint, doc_id bigint, n_tokens int, ids binary, "
              "counted array<struct<id:bigint,n:bigint>>")
_COUNTED = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))
_BLOCKS = ("shard int, start bigint, doc_ids array<bigint>, n_tokens array<int>, "
           "checkpoints array<bigint>, bits binary")
_DECODED = "shard int, shard_start bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"


def _tokenise(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = tokens.encoder(path), TaskContext.get().partitionId(), 0
        narrow = encoder.tokenizer.get_vocab_size() <= 1 << 16
        for part in documents.slices(batches):
            found = encoder.documents(part.column("text").to_pylist(), end_id)
            sizes = np.array([len(ids) for ids in found])
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            counts = np.bincount(np.concatenate(found))
            seen = np.flatnonzero(counts)
            counted = pa.StructArray.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])
            bounds = pa.array([0] + [len(seen)] * len(found), pa.int32())
            packed = [(ids.astype("<u2") if narrow else ids).tobytes() for ids in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), shard, np.int32)), pa.array(starts),
                 part.column("doc_id"), pa.array(sizes.astype(np.int32)),
                 pa.array(packed, pa.binary()),
                 pa.ListArray.from_arrays(bounds, counted).cast(_COUNTED)],
                names=["shard", "start", "doc_id", "n_tokens", "ids", "counted"])
    return run


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a run of tokenised documents; 2 or 4 bytes each, as their sizes tell."""
    data = documents.joined_bytes(batch.column("ids"))
    total = int(batch.column("n_tokens").to_numpy().sum())
    return data.view("<u2" if len(data) == 2 * total else "<u4")


def _encode(code: Code):
    def block(rows: pa.RecordBatch) -> pa.RecordBatch:
        bits, checkpoints = code.encode(_ids(rows))
        return pa.RecordBatch.from_arrays(
            [rows.column("shard")[:1], rows.column("start")[:1],
             pa.array([rows.column("doc_id").to_numpy()], pa.list_(pa.int64())),
             pa.array([rows.column("n_tokens").to_numpy()], pa.list_(pa.int32())),
             pa.array([checkpoints], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
            names=["shard", "start", "doc_ids", "n_tokens", "checkpoints", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code.prepared()
        for part in documents.slices(batches, 2 * BLOCK_TOKENS, "ids"):
            cuts = np.flatnonzero(np.diff(part.column("shard").to_numpy())) + 1
            for start, stop in zip([0, *cuts], [*cuts, part.num_rows], strict=True):
                yield block(part.slice(start, stop - start))
    return run


def _decode(code: Code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code.prepared()
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, doc_ids, sizes, checkpoints, bits = (
                    column[row] for column in batch.columns)
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                found = code.decode(bits.as_py(), checkpoints.values.to_numpy(), int(ends[-1]))
                sums = [zlib.crc32(found[end - size:end].astype("<u4"))
                        for end, size in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard.as_py(), np.int32)),
                     pa.array(start.as_py() + ends - sizes), doc_ids.values, pa.array(sizes),
                     pa.array(sums, pa.int64())],
                    names=["shard", "shard_start", "doc_id", "n_tokens", "ids_crc32"])
    return run


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise every whole text and write the ids, ``end_id`` after each document,
    to a new folder ``path`` in ascending document order.

    Null texts are empty (one end id); rows without an id are left out; repeated
    ids stay beside each other. The corpus is tokenised once, into a table that
    is removed when the blocks are written. Only the counts per id, at most one
    row for each id of the vocabulary, reach the driver.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "tokenised")
    ordered = (documents.texts(docs).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    found = save_table(ordered.mapInArrow(_tokenise(tokenizer, end_id), _TOKENISED), work)
    counts = (found.select(F.inline("counted")).groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    if len(counts):
        code = Code.of_counts(counts["id"].to_numpy(), counts["n"].to_numpy())
    else:
        code = Code(np.array([end_id]), np.array([1]))
    book = pa.table({"id": code.ids, "length": code.lengths}).to_pandas()
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{path}/codes")
    found.drop("counted").mapInArrow(_encode(code), _BLOCKS).write.parquet(f"{path}/blocks")
    remove_own_folder(spark, work)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store: per document its place ``start`` in the whole id
    stream, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit words)."""
    book = spark.read.parquet(f"{path}/codes").toPandas().sort_values(["length", "id"])
    code = Code(book["id"].to_numpy(), book["length"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard: as many as the writing tasks, whatever the data.
    totals = (blocks.groupBy("shard")
              .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x))
                   .alias("n")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (blocks.mapInArrow(_decode(code), _DECODED).join(F.broadcast(firsts), "shard")
            .select("doc_id", (F.col("first") + F.col("shard_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
