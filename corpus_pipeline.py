"""Prepare a documents table for training: filter, de-duplicate, decontaminate, pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
it kept. All but the last return documents with the columns they came with. Rows without
an id can't be named in a result and go in the first stage that needs to, a null text
counts as an empty one, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import (
    contamination,
    documents,
    language,
    near_duplicates,
    packing,
    repeated_spans,
    tokens,
)
from shopstream.session import new_work_dir, remove_own_folder
from shopstream.sources.stores import save_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a language learned from the labelled ones. Repeated
    rows are judged alike."""
    return language.identified(docs, language.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Rows that
    repeat an id are one document and stay together."""
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else goes. Repeated
    rows are no copies of each other: each stays, cut alike."""
    return repeated_spans.cut_repeats(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table."""
    return contamination.without_leaks(docs, documents.read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokens.default_file()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-passage removal", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are written out."""
    docs, done = documents.read(spark, tables_dir), None
    for _, stage in STAGES[:-1]:
        folder = new_work_dir(spark, "corpus")
        docs = save_table(stage(spark, docs, tables_dir), folder)
        if done:
            remove_own_folder(spark, done)
        done = folder
    return STAGES[-1][1](spark, docs, tables_dir)
