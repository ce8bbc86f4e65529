"""Wire formats of the shop's topics and the columns of its stores.

A feed lists its payload fields in producer order with the kind each is typed
as. Payloads are first read with every field as text (a JSON number fits a
text field, a quoted number does not fit a numeric one), then typed by the
rules in ``shopstream.functions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


@dataclass(frozen=True)
class Feed:
    """One topic's payload: ``fields`` are (name, kind) with kind in
    long, int, money, time, text; ``required`` fields must type to non-null
    for a record to be stored, checked in this order; ``time_field`` is the
    event-time field and ``time_name`` the column it is stored as."""

    topic: str
    fields: tuple
    required: tuple
    time_field: str
    time_name: str

    @property
    def names(self) -> list:
        return [n for n, _ in self.fields]

    def column(self, field: str) -> str:
        return self.time_name if field == self.time_field else field

    @property
    def columns(self) -> list:
        return [self.column(n) for n in self.names]


PURCHASES = Feed(
    topic="transactions",
    fields=(("transaction_id", "long"), ("customer_id", "long"), ("product_id", "long"),
            ("pname", "text"), ("category", "text"), ("price", "money"), ("supplier", "text"),
            ("quantity", "int"), ("date_time", "time"), ("status", "text"),
            ("payment_method", "text"), ("country", "text"), ("region", "text")),
    required=("transaction_id", "customer_id", "product_id", "date_time", "pname"),
    time_field="date_time", time_name="date_time")

PRODUCT_VIEWS = Feed(
    topic="product_views",
    fields=(("view_id", "long"), ("customer_id", "long"), ("product_id", "long"),
            ("cname", "text"), ("pname", "text"), ("category", "text"), ("price", "money"),
            ("supplier", "text"), ("timestamp", "time"), ("view_duration", "int")),
    required=("view_id", "customer_id", "product_id", "timestamp"),
    time_field="timestamp", time_name="event_time")

# Side topics of the six-topic router: bare events and operational feeds.
BARE_PURCHASES = Feed(
    topic="ecommerce_transactions",
    fields=(("transaction_id", "long"), ("customer_id", "long"), ("product_id", "long"),
            ("quantity", "int"), ("date_time", "time"), ("status", "text"),
            ("payment_method", "text")),
    required=("transaction_id",), time_field="date_time", time_name="date_time")

BARE_VIEWS = Feed(
    topic="ecommerce_product_views",
    fields=(("view_id", "text"), ("customer_id", "long"), ("product_id", "long"),
            ("timestamp", "time"), ("view_duration", "int")),
    required=("view_id",), time_field="timestamp", time_name="event_time")

INTERACTIONS = Feed(
    topic="ecommerce_user_interactions",
    fields=(("interaction_id", "text"), ("customer_id", "long"), ("product_id", "long"),
            ("timestamp", "time"), ("interaction_type", "text"), ("details", "text")),
    required=("interaction_id",), time_field="timestamp", time_name="event_time")

SYSTEM_LOGS = Feed(
    topic="ecommerce_system_logs",
    fields=(("log_id", "text"), ("timestamp", "time"), ("level", "text"), ("message", "text")),
    required=("log_id",), time_field="timestamp", time_name="event_time")

SIDE_FEEDS = (BARE_PURCHASES, BARE_VIEWS, INTERACTIONS, SYSTEM_LOGS)

# Envelope of a raw topic record, as a Kafka source or its file stand-in gives it.
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("value", BinaryType()),
])

# Columns a stored record keeps to locate its source.
SOURCE_COLUMNS = ["source_partition", "source_offset"]

PURCHASE_STORE_COLUMNS = PURCHASES.columns + ["processing_time"] + SOURCE_COLUMNS
VIEW_STORE_COLUMNS = PRODUCT_VIEWS.columns + ["processing_time"] + SOURCE_COLUMNS

# Stored purchase history as earlier ingest runs wrote it.
PURCHASE_HISTORY_COLUMNS = ["doc_id", "transaction_id", "customer_id", "product_id", "pname",
                            "category", "price", "supplier", "quantity", "date_time", "status",
                            "payment_method", "country", "region", "processing_time"]
VIEW_HISTORY_COLUMNS = ["doc_id", "view_id", "customer_id", "product_id", "cname", "pname",
                        "category", "price", "supplier", "timestamp", "view_duration",
                        "processing_time"]
