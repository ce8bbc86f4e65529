"""Stores: append-only collections and result tables.

Results are written to fresh folders and read back, which also cuts the
lineage of long plans. Streaming stores are idempotent per micro-batch: each
batch overwrites only its own (query, batch) partition, so a retried batch
replaces what it wrote before instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root, new_work_dir, shuffles_removed

FILE_FORMATS = ("parquet", "orc", "json", "csv")


def append_collection(df: DataFrame, store: str, name: str, fmt: str = "parquet",
                      options: dict | None = None) -> None:
    """Append rows to a collection, with no upsert and no uniqueness check."""
    writer = df.write.mode("append").options(**(options or {}))
    if fmt == "parquet":
        writer.parquet(f"{store.rstrip('/')}/{name}")
    else:
        writer.format(fmt).option("collection", name).save()


def save_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a result table to a new folder and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def computed_once(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result that a plan uses several times, so that what it comes
    from is read once."""
    return save_table(df, new_work_dir(df.sparkSession, label))


def run_database(spark: SparkSession, label: str) -> str:
    """A fresh catalog database under the checkpoint folder, for one run's tables."""
    name = f"shop_{label}_{uuid.uuid4().hex[:12]}"
    location = f"{checkpoint_root(spark)}/shopstream/warehouse/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def replace_table_contents(spark: SparkSession, table: str, df: DataFrame,
                           staging: str) -> DataFrame:
    """Replace a catalog table's rows with ``df``, which may read that same table.

    The new rows are first written to ``staging`` (cutting the lineage to the
    old files), then overwrite the table through the catalog.
    """
    df.write.mode("errorifexists").parquet(staging)
    fresh = spark.read.parquet(staging)
    fresh.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def checkpoint_tag(checkpoint: str) -> str:
    """A stable name for one checkpoint: a restart keeps it, a new checkpoint gets another."""
    return uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:16]


def write_batch(rows: DataFrame, path: str, partition_by: tuple, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Write rows to a store, in file formats in place of the partitions they belong to.

    A ``fmt`` other than a file format names a connector: rows are then appended to the
    collection ``path``, and ``options`` must say how a row written again replaces the first.
    """
    if fmt in FILE_FORMATS:
        (rows.write.format(fmt).mode("overwrite").options(**(options or {}))
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(path))
    else:
        (rows.write.format(fmt).mode("append").options(**(options or {}))
         .option("collection", path).save())


def batch_writer(store: str, rejects: str | None = None, transform=None, split=None,
                 tag: str = "query", fmt: str = "parquet", options: dict | None = None,
                 after=None):
    """A ``foreachBatch`` function that stores each micro-batch idempotently.

    ``transform(batch_df, batch_id)`` prepares the rows; ``split`` returns
    ``(kept, rejected)`` when rejects go to their own table beside the store.
    Rows are partitioned by the checkpoint's ``tag`` and the batch id, and a
    batch overwrites only its own partition, so replaying it adds nothing.

    Connectors (see ``write_batch``) replace rows by ``query_id``, ``batch_id`` and their
    position. ``after(rows, batch_id)`` is called with the prepared rows once they are stored.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        rows = transform(batch_df, batch_id) if transform else batch_df
        rows = rows.withColumn("query_id", F.lit(tag)).withColumn("batch_id", F.lit(batch_id))
        reused = split is not None or after is not None
        if reused:
            rows = rows.persist()
        outputs = [(rows, store)]
        if split is not None:
            kept, rejected = split(rows)
            outputs = [(kept, store)] + ([(rejected, rejects)] if rejects else [])
        try:
            for frame, path in outputs:
                write_batch(frame, path, ("query_id", "batch_id"), fmt, options)
            if after is not None:
                after(rows, batch_id)
        finally:
            if reused:
                rows.unpersist()

    return write


def stream_to_collection(sdf: DataFrame, store: str, checkpoint: str, rejects: str | None = None,
                         transform=None, split=None, trigger: dict | None = None,
                         query_name: str | None = None, fmt: str = "parquet",
                         options: dict | None = None, after=None):
    """Start a stream that appends each micro-batch to ``store`` idempotently.

    Returns the started ``StreamingQuery``; progress resumes from
    ``checkpoint`` after a restart.
    """
    writer = (sdf.writeStream.outputMode("append")
              .foreachBatch(batch_writer(store, rejects, transform, split,
                                         tag=checkpoint_tag(checkpoint), fmt=fmt,
                                         options=options, after=after))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_store(spark: SparkSession, store: str, columns=None) -> DataFrame:
    """Read a streaming store back as a batch DataFrame."""
    df = spark.read.parquet(store)
    return df.select(*columns) if columns else df
