"""Event stores arranged by event day: a report on a period reads only that period's files.

Rows lie in one folder per UTC day. New rows, late ones included, are taken up by writing
the days they belong to anew; all other days stay as they are. Ingested rows keep
their topic position, so rows that the store has already are not taken up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table, write_batch

POSITION = ["source_partition", "source_offset"]


def _placed(rows: DataFrame, time: str) -> DataFrame:
    """Rows by event day. A busy day is split over several tasks and files."""
    return rows.withColumn("event_day", F.to_date(time)).hint("rebalance", "event_day")


def create(rows: DataFrame, path: str, time: str) -> None:
    """Write a new arranged store of rows without a topic position."""
    save_table(_placed(rows.withColumn("source_partition", F.lit(None).cast("int"))
                       .withColumn("source_offset", F.lit(None).cast("bigint")), time),
               path, ["event_day"])


def period(spark: SparkSession, path: str, first, last) -> DataFrame:
    """The rows of some days; the files of other days are not read."""
    return spark.read.parquet(path).where(F.col("event_day").between(F.lit(first), F.lit(last)))


def take_up(spark: SparkSession, path: str, rows: DataFrame, time: str) -> DataFrame:
    """Add the ``rows`` that the store doesn't hold yet, and return the days written anew as
    ``day, added``.

    The new state of those days is first written beside the store, since Spark can't replace
    files while it reads them; it stays there until the checkpoint folder is cleared.
    """
    store = spark.read.parquet(path)
    work = new_work_dir(spark, "taken_up")
    arrived = save_table(rows.withColumn("event_day", F.to_date(time)), f"{work}/arrived")
    # One value per day, not per row.
    days = [row[0] for row in arrived.select("event_day").distinct().collect()]
    old = store.where(F.col("event_day").isin(days))
    new = save_table(arrived.join(old.select(*POSITION), POSITION, "left_anti"), f"{work}/new")
    added = new.groupBy(F.col("event_day").alias("day")).agg(F.count("*").alias("added"))
    touched = [row["day"] for row in added.select("day").collect()]
    if touched:
        merged = old.where(F.col("event_day").isin(touched)).unionByName(new, allowMissingColumns=True)
        staged = save_table(merged.select(*store.columns), f"{work}/days")
        write_batch(staged.hint("rebalance", "event_day"), path, ("event_day",))
    return added


def rows_per_day(spark: SparkSession, path: str) -> DataFrame:
    """``day, rows``: how many rows each day holds."""
    return spark.read.parquet(path).groupBy(F.col("event_day").alias("day")).agg(F.count("*").alias("rows"))
