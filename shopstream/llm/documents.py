"""Reading the documents table, and the row rules that every operator here shares.

A document is a row with an id. Rows whose id is null cannot be named in a
result and are left out; a null text counts as an empty one; any further columns
are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=4)
def ship_package(application_id: str) -> None:
    """Send this package to the application's Python workers, once, so that it need
    not be installed on the executors."""
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the folder, read by Spark (so any storage it knows will do)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id bigint, text string``: rows with an id, null texts as empty ones."""
    ship_package(docs.sparkSession.sparkContext.applicationId)
    return (docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("bigint").alias("doc_id"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text")))


def one_per_id(rows: DataFrame) -> DataFrame:
    """``texts`` without repeated ids: of rows that share one, the least text counts."""
    if rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"))


def fold(modulus: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("bigint").cast("string")) % modulus


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``size``
    bytes, so that work on a run needs bounded memory (one row at the least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = offsets(batch.column(column))[1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, base + size, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def offsets(strings: pa.Array) -> np.ndarray:
    """Byte offsets of the values of a string or binary array, starting from 0; a
    null spans no bytes."""
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(strings.type)
    found = np.frombuffer(strings.buffers()[1], dtype=np.int64 if wide else np.int32)
    found = found[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return found - found[0]


def joined_bytes(strings: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all values of a string or binary array, one after another."""
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(strings.type)
    ends = np.frombuffer(strings.buffers()[1], dtype=np.int64 if wide else np.int32)
    first, last = int(ends[strings.offset]), int(ends[strings.offset + len(strings)])
    if first == last:
        return np.zeros(0, dtype=np.uint8)
    return np.frombuffer(strings.buffers()[2], dtype=np.uint8)[first:last]


def padded(strings: pa.Array, before: str, after: str) -> pa.Array:
    """Each text between two fixed strings."""
    wide = pa.large_string()
    return pc.binary_join_element_wise(pa.scalar(before, wide), strings.cast(wide),
                                       pa.scalar(after, wide), pa.scalar("", wide))
