"""Operators that depend on a total order of rows: top rows, high-water
marks, gapless numbering, running maxima and top-k per group.

A global order is never forced into one task. Rows are range-partitioned on
the order, each range is numbered locally, and a table with one row per
range (its size is the number of shuffle partitions, a setting, not the
data) supplies each range's offset. The ranged rows are written once to a
table under the cluster's checkpoint folder, which cuts the lineage: both
passes read the same ranges, and a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import new_work_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def latest_records(df: DataFrame, id_col: str, n: int = 1,
                   tie_break: str | None = None) -> DataFrame:
    """The ``n`` rows with the greatest ``id_col`` (then greatest ``tie_break``)."""
    order = [F.col(id_col).desc()] + ([F.col(tie_break).desc()] if tie_break else [])
    return df.orderBy(*order).limit(n)


def high_water_mark(df: DataFrame, id_col: str) -> DataFrame:
    """One row: ``row_count`` of the table and ``last_id``, its greatest id or 0."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.max(F.col(id_col).cast("bigint")), F.lit(0).cast("bigint"))
                  .alias("last_id"))


def _ranged(df: DataFrame, order_cols, partitions: int | None, distinct: bool,
            path: str | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    mid = F.monotonically_increasing_id()
    path = path or new_work_dir(spark, "ordered")
    ranged = df.repartitionByRange(n, *order_cols)
    if distinct:
        # Rows equal in the order key sit in one range already: no exchange of its own.
        ranged = ranged.dropDuplicates(list(order_cols))
    (ranged.sortWithinPartitions(*order_cols)
     .withColumn("_range", F.shiftright(mid, _LOCAL_BITS))
     .withColumn("_local", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
     .write.parquet(path))
    return spark.read.parquet(path)


def ordered_scan(df: DataFrame, order_cols, position: str | None = "position",
                 max_before: tuple | None = None, partitions: int | None = None,
                 distinct: bool = False, path: str | None = None) -> DataFrame:
    """Attach order-dependent values to every row.

    ``position`` numbers rows 1..N in the order of ``order_cols`` (which must
    be a total order). ``max_before=(value_col, name)`` adds the greatest
    ``value_col`` over all rows strictly before each row (null for the first).
    With ``distinct``, rows equal in ``order_cols`` (column names) are copies
    of one row and count once. ``path`` is a new folder for the ranged rows
    (a fresh one under the checkpoint folder by default).
    """
    ranged = _ranged(df, order_cols, partitions, distinct, path)
    aggs = [F.count(F.lit(1)).alias("_size")]
    if max_before:
        aggs.append(F.max(max_before[0]).alias("_rmax"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(*aggs)
    per_range = per_range.withColumn(
        "_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    if max_before:
        per_range = per_range.withColumn("_prior", F.max("_rmax").over(earlier))
    # One row per range: bounded by the partition count, safe to broadcast.
    out = ranged.join(F.broadcast(per_range.drop("_size", "_rmax")), "_range")
    if position:
        out = out.withColumn(position, F.col("_start") + F.col("_local") + 1)
    if max_before:
        within = Window.partitionBy("_range").orderBy("_local") \
            .rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(max_before[1], F.greatest(F.col("_prior"),
                                                       F.max(max_before[0]).over(within)))
    return out.drop("_range", "_local", "_start", "_prior")


def assign_ids(df: DataFrame, id_col: str, order_by, start, distinct: bool = False) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` without gaps, following ``order_by``.

    ``start`` is an int or a scalar Column (such as a high-water mark). The ids
    depend only on the order, not on how the input is partitioned. With
    ``distinct``, rows equal in ``order_by`` are copies and get one id.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered_scan(df, order_by, position="_pos", distinct=distinct)
    return numbered.withColumn(id_col, (start_col + F.col("_pos")).cast("bigint")).drop("_pos")


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank: str = "rank",
                    salt_cols=None, salts: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, ranked 1..k.

    Two passes keep a hot group from landing in one task: first the top ``k``
    within (group, salt) sub-groups, then the top ``k`` of those candidates.
    ``order_cols`` must be a total order within a group.
    """
    salt_src = salt_cols or df.columns
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_src]), F.lit(salts))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_salt", "_r"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (candidates.withColumn(rank, F.row_number().over(final))
            .where(F.col(rank) <= k))


def with_neighbour(df: DataFrame, group_cols: list, order_col: str, value: str | Column, name: str,
                   chunk: Column, following: bool = False) -> DataFrame:
    """Add the ``value`` of the row just before (or ``following``) within each group.

    ``chunk`` cuts a group's order into pieces, such as hours, so that a group with very
    many rows is spread over tasks: pieces see each other only through their outer rows.
    Values must not be null; rows at the ends of a group get null.
    """
    keys = [*group_cols, "_chunk"]
    rows = df.withColumn("_chunk", chunk).withColumn("_value", F.col(value) if isinstance(value, str) else value)

    def order(column):
        return F.desc(column) if following else F.asc(column)

    outer = (F.min_by if following else F.max_by)("_value", order_col)
    pieces = rows.groupBy(*keys).agg(outer.alias("_outer")).withColumn(
        "_near", F.lag("_outer").over(Window.partitionBy(*group_cols).orderBy(order("_chunk")))) \
        .drop("_outer")
    inner = F.lag("_value").over(Window.partitionBy(*keys).orderBy(order(order_col)))
    return (rows.withColumn("_inner", inner).join(pieces, keys)
            .withColumn(name, F.coalesce("_inner", "_near"))
            .select(*df.columns, name))


def _assign_purchase_ids_sql() -> str:
    from shopstream.operators.parse import STORED_PURCHASES_SQL
    return "WITH" + STORED_PURCHASES_SQL + """,
mark AS (SELECT COALESCE(MAX(transaction_id), 0) AS last_id FROM purchase_history)
SELECT source_partition, source_offset, transaction_id AS sent_id,
       last_id + ROW_NUMBER() OVER (ORDER BY broker_time, source_partition, source_offset)
       AS new_id
FROM parsed, mark WHERE reason IS NULL
"""


# Reference SQL (DuckDB dialect) for renumbering ingested purchases.
ASSIGN_PURCHASE_IDS_SQL = _assign_purchase_ids_sql()
