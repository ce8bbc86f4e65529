"""Live KPIs over the stored event streams.

Two forms of each windowed KPI:

* ``start_*`` functions run Structured Streaming queries: an event-time
  watermark, tumbling or sliding windows, append of finished windows to a
  KPI table, all resumable from a checkpoint. Spark advances the watermark
  once per micro-batch.
* ``*_replay`` functions compute the same KPI over a stored stream as a
  batch, with the lateness rule applied per record in arrival order (broker
  time, partition, offset): a record is late when its event time is more
  than the allowance behind the greatest event time that arrived before it.
  This is what a per-record watermark keeps, independent of how the stream
  was cut into micro-batches, and it is how the live tables are rebuilt or
  audited. The running maximum is a distributed ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions import line_revenue, revenue_total
from shopstream.operators.ordering import ordered_scan
from shopstream.session import new_work_dir, path_exists, remove_own_folder
from shopstream.sources.stores import batch_writer, checkpoint_tag

ARRIVAL_ORDER = ["broker_time", "source_partition", "source_offset"]


def _interval(text: str):
    return F.expr(f"INTERVAL {text}")


def with_lateness(rows: DataFrame, ts: str, allowance: str = "1 hour",
                  copies: bool = False) -> DataFrame:
    """Mark each stored row with ``high_water`` (greatest event time that
    arrived before it) and ``late``. With ``copies``, rows may still hold
    copies of a record at one position; they are collapsed during the scan."""
    scanned = ordered_scan(rows, ARRIVAL_ORDER, position=None, max_before=(ts, "high_water"),
                           distinct=copies)
    late = F.coalesce(F.col(ts) < F.col("high_water") - _interval(allowance), F.lit(False))
    return scanned.withColumn("late", late)


def late_events(rows: DataFrame, ts: str, allowance: str = "1 hour",
                copies: bool = False) -> DataFrame:
    """Rows that arrive later than the allowance, with their lateness in seconds."""
    marked = with_lateness(rows, ts, allowance, copies).where(F.col("late"))
    seconds = F.floor((F.unix_micros("high_water") - F.unix_micros(ts)) / F.lit(1_000_000))
    return marked.withColumn("lateness_seconds", seconds.cast("bigint"))


SALES_MEASURES = {
    "sales": lambda: F.count(F.lit(1)),
    "units": lambda: F.sum("quantity").cast("bigint"),
    "revenue": lambda: revenue_total(line_revenue()),
}

VIEW_MEASURES = {
    "views": lambda: F.count(F.lit(1)),
    "mean_duration": lambda: F.avg("view_duration"),
}


def windowed_kpis(rows: DataFrame, ts: str, measures: dict, window: str = "1 hour",
                  by=("category",)) -> DataFrame:
    """Measures per tumbling event-time window and group, without lateness rules."""
    return _windowed(rows, ts, measures, window, list(by))


def _windowed(rows: DataFrame, ts: str, measures: dict, window: str, by) -> DataFrame:
    return (rows.groupBy(F.window(ts, window).alias("w"), *by)
            .agg(*[make().alias(name) for name, make in measures.items()])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *by, *measures.keys()))


def live_kpis_replay(rows: DataFrame, ts: str, measures: dict, keep=None,
                     window: str = "1 hour", allowance: str = "1 hour", by=("category",),
                     copies: bool = False) -> DataFrame:
    """Finished windows of a stored stream, with late records dropped.

    ``keep`` filters the records that count (after lateness is judged on all
    records). A window is finished when it ends at or before the greatest
    event time minus the allowance.
    """
    scanned = with_lateness(rows, ts, allowance, copies)
    # The scan reads a written table, so the closing bound costs no second parse.
    closed = scanned.agg(F.max(ts)).scalar() - _interval(allowance)
    marked = scanned.where(~F.col("late"))
    if keep is not None:
        marked = marked.where(keep)
    return _windowed(marked, ts, measures, window, list(by)).where(F.col("window_end") <= closed)


def live_sales_replay(purchases: DataFrame, copies: bool = False) -> DataFrame:
    """Finished hourly sales windows per category, late purchases dropped."""
    return live_kpis_replay(purchases, "date_time", SALES_MEASURES,
                            keep=F.col("status") == "completed", copies=copies)


def live_views_replay(views: DataFrame, copies: bool = False) -> DataFrame:
    """Finished hourly view windows per category, late views dropped."""
    return live_kpis_replay(views, "event_time", VIEW_MEASURES, copies=copies)


def start_live_kpis(stream: DataFrame, ts: str, measures: dict, kpi_path: str, checkpoint: str,
                    keep=None, window: str = "1 hour", delay: str = "1 hour", by=("category",),
                    trigger: dict | None = None):
    """Stream finished windows of a KPI into a Parquet table (append mode).

    Rows older than the watermark are dropped by Spark; a window is written
    once, after the watermark passes its end.
    """
    watermarked = stream.withWatermark(ts, delay)
    if keep is not None:
        watermarked = watermarked.where(keep)
    kpis = _windowed(watermarked, ts, measures, window, list(by))
    return (kpis.writeStream.outputMode("append").format("parquet")
            .option("path", kpi_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# Mergeable partial aggregates per window, and the KPI columns made from them.
SALES_PARTIALS = {
    "sales": lambda: F.count(F.lit(1)),
    "units": lambda: F.sum("quantity").cast("bigint"),
    "revenue": lambda: F.sum(line_revenue()).cast("decimal(22,2)"),
}
SALES_FINALS = {"sales": lambda: F.col("sales"), "units": lambda: F.col("units"),
                "revenue": lambda: F.col("revenue")}

VIEW_PARTIALS = {
    "views": lambda: F.count(F.lit(1)),
    "_duration_sum": lambda: F.sum("view_duration").cast("bigint"),
    "_duration_n": lambda: F.count("view_duration"),
}
VIEW_FINALS = {"views": lambda: F.col("views"),
               "mean_duration": lambda: F.when(F.col("_duration_n") > 0,
                                               F.col("_duration_sum") / F.col("_duration_n"))}


def _previous(spark: SparkSession, path: str, batch_id: int, schema=None):
    """The state that the previous micro-batch left at ``path``, or None before the first.

    Only that batch's folder is read. Without ``schema``, a missing folder is an
    error: state that was lost must not pass for a fresh start. With it, the folder
    may be absent, for a batch that left no rows.
    """
    if batch_id == 0:
        return None
    folder = f"{path}/batch_id={batch_id - 1}"
    if schema is None or path_exists(spark, folder):
        return spark.read.parquet(folder)
    return spark.createDataFrame([], schema)


def start_exact_live_kpis(stream: DataFrame, ts: str, partials: dict, kpi_path: str,
                          state_path: str, checkpoint: str, keep=None, window: str = "1 hour",
                          allowance: str = "1 hour", by=("category",),
                          trigger: dict | None = None):
    """Stream finished windows into ``kpi_path`` with per-record lateness.

    Each micro-batch judges lateness in arrival order, starting from the
    high-water mark the previous batches left, so the result does not depend
    on how the stream is cut into batches (given batches arrive in order).
    Open windows are kept as mergeable partial aggregates; a window is
    appended once it ends at or before the high-water mark minus the
    allowance. State is versioned by batch id under ``state_path``, so a
    replayed batch rewrites exactly what it wrote before.
    """
    spark = stream.sparkSession
    tag = checkpoint_tag(checkpoint)
    written: list[int] = []  # batches whose state this run wrote
    groups = ["window_start", "window_end", *by]

    def process(batch: DataFrame, batch_id: int) -> None:
        prior_high = _previous(spark, f"{state_path}/high/query_id={tag}", batch_id)
        prior = (prior_high.select("high").scalar() if prior_high is not None
                 else F.lit(None).cast("timestamp"))
        # The ranged rows live in a folder of this attempt, removed once the batch is done.
        scan_dir = new_work_dir(spark, "live_kpis_scan")
        scanned = ordered_scan(batch, ARRIVAL_ORDER, position=None, max_before=(ts, "_h"),
                               path=scan_dir)
        high_before = F.greatest(F.col("_h"), prior)
        on_time = scanned.where(~F.coalesce(F.col(ts) < high_before - _interval(allowance),
                                            F.lit(False)))
        if keep is not None:
            on_time = on_time.where(keep)
        fresh = (on_time.groupBy(F.window(ts, window).alias("w"), *by)
                 .agg(*[make().alias(name) for name, make in partials.items()])
                 .select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), *by, *partials))
        still_open = _previous(spark, f"{state_path}/open/query_id={tag}", batch_id, fresh.schema)
        merged = fresh if still_open is None else fresh.unionByName(still_open)
        # Sums are cast back so every batch's state has the same column types.
        types = {f.name: f.dataType for f in fresh.schema.fields}
        merged = merged.groupBy(*groups).agg(*[F.sum(c).cast(types[c]).alias(c)
                                               for c in partials])
        high = scanned.agg(F.greatest(F.max(ts), prior).alias("high"))
        write_high = batch_writer(f"{state_path}/high", tag=tag)
        write_high(high, batch_id)
        own = f"query_id={tag}/batch_id={batch_id}"
        closed = (spark.read.parquet(f"{state_path}/high/{own}").select("high").scalar() - _interval(allowance))
        flagged = merged.withColumn("_closed", F.coalesce(F.col("window_end") <= closed,
                                                          F.lit(False)))
        batch_writer(f"{state_path}/windows", tag=tag)(flagged, batch_id)
        windows = _previous(spark, f"{state_path}/windows/query_id={tag}", batch_id + 1,
                            flagged.schema)
        batch_writer(f"{state_path}/open", tag=tag)(
            windows.where(~F.col("_closed")).drop("_closed"), batch_id)
        batch_writer(kpi_path, tag=tag)(windows.where(F.col("_closed")).drop("_closed"), batch_id)
        remove_own_folder(spark, scan_dir)
        # A retry needs the state of the batch before; what this run wrote earlier can go.
        for old in [b for b in written if b < batch_id - 1]:
            written.remove(old)
            for name in ("high", "open", "windows"):
                remove_own_folder(spark, f"{state_path}/{name}/query_id={tag}/batch_id={old}")
        written.append(batch_id)

    return (stream.writeStream.outputMode("append").foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def finished_windows(spark: SparkSession, kpi_path: str, finals: dict, by=("category",)):
    """The KPI table appended by ``start_exact_live_kpis``, as KPI columns."""
    rows = spark.read.parquet(kpi_path)
    return rows.select("window_start", "window_end", *by,
                       *[make().alias(name) for name, make in finals.items()])


def start_running_totals(stream: DataFrame, table: str, checkpoint: str, by=("region", "status"),
                         trigger: dict | None = None):
    """Running totals per group over a purchase stream; the whole result table
    is restated into its own batch partition after every micro-batch."""
    amount = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                    F.col("price") * F.col("quantity"))
    totals = (stream.groupBy(*by)
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("quantity").cast("bigint").alias("units"),
                   F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("amount")))
    return _restate(totals, table, checkpoint, trigger)


def _restate(result: DataFrame, table: str, checkpoint: str, trigger):
    return (result.writeStream.outputMode("complete")
            .foreachBatch(batch_writer(table, tag=checkpoint_tag(checkpoint)))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_restatement(spark: SparkSession, table: str) -> DataFrame:
    """The result table as restated by the last micro-batch."""
    written = spark.read.parquet(table)
    last = written.agg(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == last).drop("query_id", "batch_id")


def _write_changes(result: DataFrame, table: str, checkpoint: str, trigger):
    """Write the windows that each micro-batch changed; ``latest_windows`` reads them."""
    return (result.writeStream.outputMode("update")
            .foreachBatch(batch_writer(table, tag=checkpoint_tag(checkpoint)))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_windows(spark: SparkSession, table: str, window: list[str]) -> DataFrame:
    """Each window as the last micro-batch that changed it left it."""
    written = spark.read.parquet(table)
    values = [c for c in written.columns if c not in (*window, "query_id", "batch_id")]
    return (written.groupBy(*window).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
            .select(*window, "_last.*"))


def start_active_customers(stream: DataFrame, table: str, checkpoint: str, window: str = "1 hour",
                           rsd: float = 0.01, trigger: dict | None = None):
    """Approximate distinct customers and exact views per event-time window."""
    result = (stream.groupBy(F.window("event_time", window).alias("w"))
              .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                   F.count(F.lit(1)).alias("views"))
              .select(F.col("w.start").alias("window_start"), "active_customers", "views"))
    return _write_changes(result, table, checkpoint, trigger)


def start_processing_time_counts(stream: DataFrame, table: str, checkpoint: str,
                                 window: str = "1 minute", delay: str = "2 hours",
                                 trigger: dict | None = None):
    """Views per window of the arrival time that the ingest stored, watermarked on it,
    so that the state of past windows is dropped."""
    result = (stream.withWatermark("processing_time", delay)
              .groupBy(F.window("processing_time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("views"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "views"))
    return _write_changes(result, table, checkpoint, trigger)


def start_dedupe(stream: DataFrame, table: str, checkpoint: str, key: str = "transaction_id",
                 trigger: dict | None = None):
    """Stream each key's first arrival (broker time, partition, offset) into ``table``.

    A streaming aggregation keyed by ``key`` keeps the earliest row of every
    key in the state store (so it survives restarts through the checkpoint),
    and each batch costs work in proportion to the batch, not to the history.
    In update mode a batch reports every key it touched; a key is new when the
    first batch that saw it is this one (its first and last batch times are
    equal), and only those rows are appended.
    """
    columns = [c for c in stream.columns if c != key]
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    firsts = (stream.withColumn("_seen", F.current_timestamp())
              .groupBy(key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), arrival).alias("_first"),
                   F.min("_seen").alias("_since"), F.max("_seen").alias("_last")))
    write = batch_writer(table, tag=checkpoint_tag(checkpoint))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        write(batch.where(F.col("_since") == F.col("_last")).select(key, "_first.*"), batch_id)

    return (firsts.writeStream.outputMode("update").foreachBatch(append_new)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# Reference SQL (DuckDB dialect): the same results stated over the raw topic
# tables, with the parsing rules as a CTE and the arrival order as a window.
def _arrivals_sql(cte: str, ts: str) -> str:
    return cte + f""",
arrivals AS (
  SELECT *, MAX({ts}) OVER (ORDER BY broker_time, source_partition, source_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM parsed WHERE reason IS NULL)"""


def _live_kpis_sql(cte: str, ts: str, measures: str, keep: str) -> str:
    return "WITH" + _arrivals_sql(cte, ts) + f""",
closing AS (SELECT MAX({ts}) - INTERVAL 1 HOUR AS closed FROM arrivals),
windows AS (
  SELECT date_trunc('hour', {ts}) AS window_start,
         date_trunc('hour', {ts}) + INTERVAL 1 HOUR AS window_end, category, {measures}
  FROM arrivals
  WHERE NOT COALESCE({ts} < high_water - INTERVAL 1 HOUR, FALSE) AND {keep}
  GROUP BY 1, 2, 3)
SELECT windows.* FROM windows, closing WHERE window_end <= closed
"""


def _reference_sql():
    from shopstream.operators.parse import STORED_PURCHASES_SQL, STORED_VIEWS_SQL
    sales = ("COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units, "
             "CAST(SUM(price * quantity) AS DECIMAL(22,2)) AS revenue")
    views = "COUNT(*) AS views, AVG(view_duration) AS mean_duration"
    late = "WITH" + _arrivals_sql(STORED_PURCHASES_SQL, "date_time") + """
SELECT source_partition, source_offset, transaction_id, date_time, broker_time,
       CAST(floor((epoch_us(high_water) - epoch_us(date_time)) / 1000000) AS BIGINT)
       AS lateness_seconds
FROM arrivals WHERE date_time < high_water - INTERVAL 1 HOUR
"""
    dedupe = "WITH" + STORED_PURCHASES_SQL + """
SELECT transaction_id, customer_id, product_id, price, quantity, date_time, status,
       source_partition, source_offset
FROM parsed WHERE reason IS NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id
                           ORDER BY broker_time, source_partition, source_offset) = 1
"""
    return (_live_kpis_sql(STORED_PURCHASES_SQL, "date_time", sales, "status = 'completed'"),
            _live_kpis_sql(STORED_VIEWS_SQL, "event_time", views, "TRUE"), late, dedupe)


LIVE_SALES_KPIS_SQL, LIVE_VIEW_KPIS_SQL, LATE_PURCHASE_REPORT_SQL, DEDUPE_PURCHASE_STREAM_SQL = \
    _reference_sql()


def _region_totals_sql() -> str:
    from shopstream.operators.parse import STORED_PURCHASES_SQL
    return "WITH" + STORED_PURCHASES_SQL + """
SELECT region, status, COUNT(*) AS transactions, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price * quantity), 0) AS DECIMAL(22,2)) AS amount
FROM parsed WHERE reason IS NULL GROUP BY region, status
"""


LIVE_REGION_TOTALS_SQL = _region_totals_sql()
