"""Audit of the live flow: ids that producers gave out but that no store holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.ordering import with_neighbour
from shopstream.operators.parse import parsed_records_sql
from shopstream.schemas import PRODUCT_VIEWS, PURCHASES
from shopstream.sources.stores import computed_once

# Ids are ordered in pieces of 2^20, so that no task orders a whole feed.
_PIECE_BITS = 20


def _with_both_neighbours(known: DataFrame) -> DataFrame:
    """Add the ids ``before`` and ``after`` each one in its feed, as structs with ``refused``.
    Pieces see each other only through their outer ids."""
    point, keys = F.struct("id", "refused"), ["feed", "piece"]
    rows = known.withColumn("piece", F.shiftright("id", _PIECE_BITS))
    pieces, within = Window.partitionBy("feed").orderBy("piece"), Window.partitionBy(*keys).orderBy("id")
    outer = (rows.groupBy(*keys).agg(F.min(point).alias("least"), F.max(point).alias("greatest"))
             .select(*keys, F.lag("greatest").over(pieces).alias("earlier"),
                     F.lead("least").over(pieces).alias("later")))
    return (rows.withColumn("previous", F.lag(point).over(within)).withColumn("next", F.lead(point).over(within))
            .join(outer, keys)
            .select("feed", "id", "refused", F.coalesce("previous", "earlier").alias("before"),
                    F.coalesce("next", "later").alias("after")))


def missing_ids(events: DataFrame) -> DataFrame:
    """Runs of ids between a feed's least and greatest stored id that are not stored.

    ``events`` are ``feed``, ``id`` and whether the record was ``refused``, and are read once.
    Ids of refused records are ``rejected``, all others ``lost``. Only the ends of a run are
    ever rows, so it may be of any length.
    """
    known = computed_once(events.where("id is not null").groupBy("feed", "id")
                          .agg(F.min("refused").alias("refused")), "event_ids")
    ends = (known.where("not refused").groupBy("feed")
            .agg(F.min("id").alias("least"), F.max("id").alias("greatest")))
    known = known.join(F.broadcast(ends), "feed").where("id between least and greatest") \
        .drop("least", "greatest")
    both = computed_once(_with_both_neighbours(known), "event_id_neighbours")
    piece = F.shiftright("id", _PIECE_BITS)
    lost = (both.where("after.id > id + 1")
            .select("feed", (F.col("id") + 1).alias("first_id"), (F.col("after.id") - 1).alias("last_id"),
                    F.lit("lost").alias("cause")))
    first = ~(F.col("before.refused") & (F.col("before.id") == F.col("id") - 1))
    last = ~(F.col("after.refused") & (F.col("after.id") == F.col("id") + 1))
    edges = both.where("refused").select("feed", "id", first.alias("first"), last.alias("last")) \
        .where("first or last")
    runs = with_neighbour(edges, ["feed"], "id", "id", "next_edge", piece, following=True).where("first")
    rejected = runs.select("feed", F.col("id").alias("first_id"),
                           F.when(F.col("last"), F.col("id")).otherwise(F.col("next_edge")).alias("last_id"),
                           F.lit("rejected").alias("cause"))
    return lost.unionByName(rejected).select(
        "feed", "first_id", "last_id", (F.col("last_id") - F.col("first_id") + 1).alias("ids"), "cause")


# Reference SQL (DuckDB dialect).
LOST_EVENTS_SQL = ("WITH" + parsed_records_sql("purchase_messages", PURCHASES, "bought") + ","
                   + parsed_records_sql("view_messages", PRODUCT_VIEWS, "viewed") + """,
stored AS (
  SELECT 'transactions' AS feed, transaction_id AS id FROM purchase_history
  UNION SELECT 'transactions', transaction_id FROM bought WHERE reason IS NULL
  UNION SELECT 'product_views', view_id FROM view_history
  UNION SELECT 'product_views', view_id FROM viewed WHERE reason IS NULL),
refused AS (
  SELECT 'transactions' AS feed, transaction_id AS id FROM bought WHERE reason IS NOT NULL
  UNION SELECT 'product_views', view_id FROM viewed WHERE reason IS NOT NULL),
ends AS (SELECT feed, MIN(id) AS least, MAX(id) AS greatest FROM stored GROUP BY feed),
points AS (
  SELECT feed, id, FALSE AS refused FROM stored
  UNION ALL SELECT feed, id, TRUE FROM refused ANTI JOIN stored USING (feed, id) JOIN ends USING (feed)
            WHERE id BETWEEN least AND greatest),
gaps AS (SELECT feed, id + 1 AS first_id, LEAD(id) OVER (PARTITION BY feed ORDER BY id) - 1 AS last_id
         FROM points),
islands AS (SELECT feed, id, id - ROW_NUMBER() OVER (PARTITION BY feed ORDER BY id) AS island
            FROM points WHERE refused)
SELECT feed, first_id, last_id, last_id - first_id + 1 AS ids, 'lost' AS cause FROM gaps
WHERE last_id >= first_id
UNION ALL
SELECT feed, MIN(id), MAX(id), COUNT(*), 'rejected' FROM islands GROUP BY feed, island
""")
