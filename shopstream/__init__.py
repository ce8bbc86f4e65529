"""Spark analytics for an online shop's event streams.

The package reads purchase and product-view feeds, types and validates them,
enriches them from the customer and product dimensions, stores them safely
across restarts and computes sales, customer and product KPIs. Every job is a
DataFrame plan, so the same operators serve batch backfills and Structured
Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
