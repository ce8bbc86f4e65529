"""Column expressions shared by the jobs (all JVM-side built-ins, no UDFs)."""

from shopstream.functions.scalars import (
    COUNTRIES,
    REGIONS,
    derive_email,
    email_prefix,
    encode_json,
    iso_date,
    iso_format,
    iso_timestamp,
    json_alone,
    json_field,
    json_int,
    json_long,
    json_money,
    json_number,
    json_payload,
    line_revenue,
    money,
    month_start,
    region_of,
    review_details,
    revenue_total,
    round_measures,
    stamp_processing_time,
    title_case,
)
