"""Decode, parse, type and validate topic records.

A record is located by (topic, partition, offset); rows at the same position
are copies of one record (a replayed stretch of a partition), so they collapse
to one. A payload is parseable when it is a JSON object in which at least one
of the feed's known fields is non-null; every field is null otherwise. Fields
are typed leniently: a value that fails to type becomes null, and a required
field that is null makes the record a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopstream.functions import (
    iso_timestamp,
    json_alone,
    json_field,
    json_int,
    json_long,
    json_money,
    json_number,
    json_payload,
)
from shopstream.schemas import PRODUCT_VIEWS, PURCHASES, SIDE_FEEDS, Feed

_TYPERS = {
    "long": json_long,
    "int": json_int,
    "money": json_money,
    "time": iso_timestamp,
    "text": lambda c: c,
}
NUMBERS = ("long", "int", "money")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record position; copies at one position carry the same record."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def wire_schema(feed: Feed) -> StructType:
    """The feed's payload fields, all read as text."""
    return StructType([StructField(n, StringType()) for n in feed.names])


def parse_records(messages: DataFrame, feed: Feed, value: str = "value") -> DataFrame:
    """Type each record's payload into the feed's columns.

    Adds the typed fields, ``raw`` (the payload as text), ``parseable`` and the
    record's location ``source_partition``, ``source_offset`` and
    ``broker_time``. Input rows are kept one for one.

    The payload is parsed once per row and its fields are read once, each inside a
    generator: filters on typed fields cannot be pushed beneath one, so neither
    step is repeated for the many expressions above. A payload
    that is not a JSON object (malformed, empty, an array or a scalar) yields
    nulls for every field.
    """
    wire = [f"_w_{n}" for n in feed.names]
    passthrough = [c for c in messages.columns if c not in ("partition", "offset", "timestamp")]
    located = ["raw", "source_partition", "source_offset", "broker_time"]
    df = (messages.select(*passthrough, F.col(value).cast("string").alias("raw"),
                          F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"),
                          F.col("timestamp").alias("broker_time"),
                          F.explode_outer(F.array(json_payload(value))).alias("_payload"))
          .select(*passthrough, *located, F.inline_outer(F.array(F.struct(
              json_alone("_payload", "raw").alias("_alone"),
              *((json_number if kind in NUMBERS else json_field)("_payload", n).alias(w)
                for (n, kind), w in zip(feed.fields, wire, strict=True)))))))
    any_known = F.greatest(*[F.col(w).isNotNull() for w in wire]) if len(wire) > 1 \
        else F.col(wire[0]).isNotNull()
    parseable = F.coalesce(any_known & F.col("_alone"), F.lit(False))
    typed = [F.when(parseable, _TYPERS[kind](F.col(w))).alias(feed.column(name))
             for (name, kind), w in zip(feed.fields, wire)]
    return df.select(*passthrough, "raw", *typed, parseable.alias("parseable"),
                     "source_partition", "source_offset", "broker_time")


def reject_reason(feed: Feed) -> Column:
    """First failing rule for a parsed record, null when it is valid."""
    expr = F.when(~F.col("parseable"), F.lit("unparseable"))
    for name in feed.required:
        expr = expr.when(F.col(feed.column(name)).isNull(), F.lit(f"missing_{name}"))
    return expr


def drop_incomplete(df: DataFrame, required=None):
    """Split rows into those with every required column non-null and the rest.

    Returns ``(kept, rejected)``; by default every column is required.
    """
    cols = list(required) if required else df.columns
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the given schema, turning values that do not fit into null."""
    out = df
    for field in schema.fields:
        if field.name in df.columns:
            out = out.withColumn(field.name, F.col(field.name).try_cast(field.dataType))
    return out


# Copies at one position also share their broker time. Parsed rows are
# de-duplicated on these keys after parsing, so an exchange carries only the
# typed columns a job uses (the optimizer prunes the rest), not the payload.
POSITION = ["source_partition", "source_offset", "broker_time"]


def distinct_parsed(parsed: DataFrame) -> DataFrame:
    """One parsed row per record position."""
    return parsed.dropDuplicates(POSITION)


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Purchases of topic ``transactions``, one row per record position."""
    return parse_records(raw.where(F.col("topic") == PURCHASES.topic), PURCHASES) \
        .transform(distinct_parsed)


def parse_product_views(raw: DataFrame) -> DataFrame:
    """Product views of topic ``product_views``, one row per record position."""
    return parse_records(raw.where(F.col("topic") == PRODUCT_VIEWS.topic), PRODUCT_VIEWS) \
        .transform(distinct_parsed)


def parse_side_feed(raw: DataFrame, kind: str) -> DataFrame:
    """Records of one side topic (``ecommerce_*``), typed by that topic's fields."""
    feed = {f.topic: f for f in SIDE_FEEDS}[kind]
    return parse_records(raw.where(F.col("topic") == kind), feed).transform(distinct_parsed)


def _validated(messages: DataFrame, feed: Feed) -> DataFrame:
    own = messages.where(F.col("topic") == feed.topic)
    return parse_records(own, feed).withColumn("reason", reject_reason(feed))


def valid_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Valid records, typed, with their location; copies at a position are kept
    (for jobs that collapse them during a later exchange on the position)."""
    return (_validated(messages, feed).where(F.col("reason").isNull())
            .select(*feed.columns, *POSITION))


def stored_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Rows an ingest run stores: valid records, typed, one per position."""
    return distinct_parsed(valid_records(messages, feed))


def rejected_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Records an ingest run refuses, with the first failing rule and the raw text."""
    refused = _validated(messages, feed).where(F.col("reason").isNotNull())
    return (distinct_parsed(refused)
            .select("source_partition", "source_offset", "broker_time", "reason", "raw"))


def refused_purchases(messages: DataFrame) -> DataFrame:
    """Purchase records an ingest run refuses, with the fields that could be typed."""
    refused = _validated(messages, PURCHASES).where(F.col("reason").isNotNull())
    return distinct_parsed(refused).select(*PURCHASES.columns, *POSITION, "reason", "raw")


def stored_purchases(messages: DataFrame) -> DataFrame:
    """Purchase rows an ingest run stores from topic ``transactions``."""
    return stored_records(messages, PURCHASES)


def stored_views(messages: DataFrame) -> DataFrame:
    """View rows an ingest run stores from topic ``product_views``."""
    return stored_records(messages, PRODUCT_VIEWS)


# Reference SQL (DuckDB dialect) for the parsing rules: the records of a feed's
# table typed as the ingest types them, one row per position, with a reason
# (null when valid). Other reference queries build on these as a CTE.
_SQL_TYPERS = {
    "long": "CASE WHEN regexp_full_match({w}, '-?\\d+') THEN TRY_CAST({w} AS BIGINT) END",
    "int": "CASE WHEN regexp_full_match({w}, '-?\\d+') THEN TRY_CAST({w} AS INTEGER) END",
    "money": "CASE WHEN regexp_full_match({w}, '-?\\d+(\\.\\d+)?') "
             "THEN TRY_CAST({w} AS DECIMAL(12,2)) END",
    "time": "CASE WHEN regexp_full_match({w}, "
            "'\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?') "
            "THEN TRY_CAST(replace(rtrim({w}, 'Z'), 'T', ' ') AS TIMESTAMP) END",
    "text": "{w}",
}


def parsed_records_sql(table: str, feed: Feed, name: str = "parsed") -> str:
    """SQL CTEs ending in ``name``: the typed records of ``table`` (one per
    position) with ``reason`` (null when the record is valid)."""
    extract = ", ".join(f"json_extract_string(j, '$.{n}') AS w_{n}" for n in feed.names)
    typed = ", ".join(_SQL_TYPERS[k].format(w=f"w_{n}") + f" AS {feed.column(n)}"
                      for n, k in feed.fields)
    known = " OR ".join(f"w_{n} IS NOT NULL" for n in feed.names)
    reason = " ".join(f"WHEN {feed.column(n)} IS NULL THEN 'missing_{n}'" for n in feed.required)
    return f"""
{name}_positions AS (
  SELECT DISTINCT ON (partition, "offset") partition AS source_partition,
         "offset" AS source_offset, timestamp AS broker_time, value
  FROM {table} WHERE topic = '{feed.topic}'),
{name}_objects AS (
  SELECT *, TRY(decode(value)) AS raw,
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS j
  FROM {name}_positions),
{name}_fields AS (SELECT *, {extract} FROM {name}_objects),
{name}_typed AS (SELECT source_partition, source_offset, broker_time, raw,
                 COALESCE({known}, FALSE) AS parseable, {typed} FROM {name}_fields),
{name} AS (
  SELECT *, CASE WHEN NOT parseable THEN 'unparseable' {reason} END AS reason
  FROM {name}_typed)"""


STORED_PURCHASES_SQL = parsed_records_sql("purchase_messages", PURCHASES)
STORED_VIEWS_SQL = parsed_records_sql("view_messages", PRODUCT_VIEWS)

PURCHASE_REJECTS_SQL = "WITH" + STORED_PURCHASES_SQL + """
SELECT source_partition, source_offset, broker_time, reason, raw FROM parsed
WHERE reason IS NOT NULL
"""

VIEW_REJECTS_SQL = "WITH" + STORED_VIEWS_SQL + """
SELECT source_partition, source_offset, broker_time, reason, raw FROM parsed
WHERE reason IS NOT NULL
"""
