"""Scalar column functions: region rule, e-mail rule, rounding, JSON typing.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sales regions of the shop, by exact (case-sensitive) country name.
REGIONS = {
    "Asia": ("India", "Russia", "China"),
    "Europe": ("Germany", "France", "England"),
    "North_America": ("USA", "Mexico", "Canada"),
}

# Countries a purchase producer may report, in the producer's order.
COUNTRIES = ("India", "England", "Russia", "France", "Mexico", "USA", "Canada", "China", "Germany")

# ISO-8601 date-time text: 'T' or a space, optional fraction, optional trailing Z.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_TEXT = r"^-?\d+$"
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"

# Zone-less ISO text with microseconds, as the producers write event times.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_of(country, default: str = "") -> Column:
    """Sales region of a country name; ``default`` for any other text or null."""
    c = _col(country)
    expr = None
    for region, names in REGIONS.items():
        cond = c.isin(*names)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(default))


def email_prefix(name) -> Column:
    """First two pieces of the name split on single spaces, joined as they are."""
    parts = F.split(_col(name), " ", -1)
    first = F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit(""))
    second = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    return F.when(_col(name).isNotNull(), F.concat(first, second))


def derive_email(name, suffix, domain: str = "example.com") -> Column:
    """Address built from the first two name tokens, a numeric suffix and a domain."""
    return F.concat(email_prefix(name), _col(suffix).cast("string"), F.lit("@" + domain))


def title_case(name) -> Column:
    """Upper-case the first character of each space-separated run, lower-case the rest."""
    return F.initcap(_col(name))


def money(price) -> Column:
    """A price taken to 2 places (half away from zero) as decimal(12,2)."""
    return _col(price).try_cast("decimal(12,2)")


def round_measures(products: DataFrame, price: str = "price", rating: str = "rating") -> DataFrame:
    """Round price to 2 places and rating to 1 place, as decimals."""
    return (products
            .withColumn(price, money(price))
            .withColumn(rating, _col(rating).try_cast("decimal(2,1)")))


def line_revenue(price="price", quantity="quantity") -> Column:
    """Revenue of one purchase line: price at 2 places times quantity (null if either is)."""
    return money(price) * _col(quantity)


def revenue_total(expr: Column, zero_if_empty: bool = False) -> Column:
    """Sum of line revenues as decimal(22,2)."""
    total = F.sum(expr).cast("decimal(22,2)")
    if zero_if_empty:
        total = F.coalesce(total, F.lit(0).cast("decimal(22,2)"))
    return total


def month_start(ts) -> Column:
    """First day of the (session-zone, i.e. UTC) calendar month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def iso_format(ts) -> Column:
    """Zone-less ISO-8601 text with microseconds."""
    return F.date_format(_col(ts), ISO_MICROS)


def iso_timestamp(text) -> Column:
    """Parse ISO date-time text as a UTC instant; null for anything else.

    Accepts 'T' or a space between date and time, an optional fraction and an
    optional trailing 'Z'. The zone is pinned to UTC, whatever the session zone.
    """
    t = _col(text)
    utc_text = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(ISO_DATETIME), utc_text.try_cast("timestamp"))


def iso_date(text) -> Column:
    """A valid ``YYYY-MM-DD`` text as a date, null otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def json_long(text) -> Column:
    """A JSON number or digit string as bigint; null for other text."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def json_int(text) -> Column:
    """A JSON number or digit string as int; null for other text or overflow."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def json_money(text) -> Column:
    """A JSON number or numeric string, fraction allowed, as decimal(12,2)."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(12,2)"))


def encode_json(*cols) -> Column:
    """Serialise columns to one UTF-8 JSON object per row, writing nulls as null and
    times as zone-less ISO text with microseconds."""
    options = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}
    return F.encode(F.to_json(F.struct(*cols), options), "UTF-8")


def json_payload(value) -> Column:
    """A payload's JSON text, parsed as the first element of an array; null for null, empty,
    badly encoded and most malformed text.

    The array ends with the text's checksum. A parser stops at the end of the first whole
    value, so only ``json_alone`` tells that the payload was one value and nothing else.
    """
    text = F.try_validate_utf8(_col(value).cast("string"))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.crc32(text), F.lit("]")))


def json_alone(payload, value) -> Column:
    """Whether the ``json_payload`` of ``value`` is one JSON value with nothing behind it: the
    checksum then comes second."""
    return F.try_variant_get(_col(payload), "$[1]", "bigint") == F.crc32(_col(value))


def json_field(payload, name: str) -> Column:
    """One field of a ``json_payload`` as text, numbers in plain notation."""
    return F.try_variant_get(_col(payload), f"$[0].{name}", "string")


def json_number(payload, name: str) -> Column:
    """One numeric field of a ``json_payload`` as text. JSON numbers lose their exponent and
    an empty fraction (``1e1`` is ``10``); strings stay as they were sent."""
    text = json_field(payload, name)
    kind = F.schema_of_variant(F.try_variant_get(_col(payload), f"$[0].{name}", "variant"))
    exact = F.try_variant_get(_col(payload), f"$[0].{name}", "decimal(38,9)").cast("string")
    return F.when((text.contains("E") | text.endswith(".0")) & (kind != "STRING"),
                  F.regexp_replace(exact, r"\.?0+$", "")).otherwise(text)


def stamp_processing_time(df: DataFrame, at=None, name: str = "processing_time") -> DataFrame:
    """Add the processing time; in a stream this is the start of the micro-batch.

    ``at`` fixes the clock (a timestamp literal or column), for reproducible runs.
    """
    stamp = F.current_timestamp() if at is None else (
        F.lit(at).cast("timestamp") if not isinstance(at, Column) else at)
    return df.withColumn(name, stamp)


def review_details(interaction_type="interaction_type", details="details") -> Column:
    """Keep the details text only on review interactions."""
    return F.when(_col(interaction_type) == F.lit("review"), _col(details))
