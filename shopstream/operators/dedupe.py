"""Collapse rows a retried micro-batch stored twice.

A retried batch re-stores the same content under new document ids, so two
stored rows are the same event when they are equal in every column except
``doc_id``. Distinct uses partial (map-side) aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_columns(df: DataFrame, ignore=("doc_id",)) -> list:
    """Every column except the ignored ones (the document id by default)."""
    return [c for c in df.columns if c not in ignore]


def distinct_content(df: DataFrame, ignore=("doc_id",)) -> DataFrame:
    """One row per distinct content, ``doc_id`` dropped."""
    return df.select(*content_columns(df, ignore)).distinct()


def compact(df: DataFrame, ignore=("doc_id",)) -> DataFrame:
    """One row per distinct content, keeping the smallest doc_id and every column."""
    cols = content_columns(df, ignore)
    return (df.groupBy(*cols).agg(F.min("doc_id").alias("doc_id"))
            .select(*df.columns))
