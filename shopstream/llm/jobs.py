"""The corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame
over the whole documents table of that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
    common_lines,
    contamination,
    documents,
    fingerprints,
    language,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    token_files,
    tokens,
)
from shopstream.session import new_work_dir

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2
QUALITY_BAR = 0.3


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Learn languages from the documents outside the held-out fold."""
    return language.train(docs.where(documents.fold(LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, from a model of the documents outside one fold."""
    docs = documents.read(spark, tables_dir)
    found = language.identify(docs, train_language_model(docs))
    held_out = documents.fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def coded_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files and read each document back."""
    path = new_work_dir(spark, "token_store")
    token_files.write_token_store(documents.read(spark, tables_dir), path, tokens.default_file())
    return token_files.read_token_store(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokenised corpus into sequences of 2,048 tokens."""
    docs = documents.read(spark, tables_dir)
    return packing.pack(packing.token_pieces(docs, tokens.default_file()))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without 100-byte strings that occur earlier."""
    return repeated_spans.without_repeats(documents.read(spark, tables_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates; the smallest id of a group is kept."""
    found = near_duplicates.near_duplicates(documents.read(spark, tables_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or in reordered parts."""
    return contamination.find_leaks(documents.read(spark, tables_dir),
                                    documents.read(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive fingerprints of each document and of a copy with its end replaced."""
    return fingerprints.edited_fingerprints(documents.read(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.find_licenses(documents.read(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels outside one fold."""
    docs = documents.read(spark, tables_dir)
    held_out = documents.fold(QUALITY_FOLDS) == QUALITY_HELD_OUT
    machine = quality.train(docs, documents.read(spark, tables_dir, "labels").where(~held_out))
    return quality.score(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of each text, by a model of the documents outside one fold."""
    docs = documents.read(spark, tables_dir)
    held_out = documents.fold(MODEL_FOLDS) == MODEL_HELD_OUT
    model = language_model.train(documents.texts(docs).where(~held_out))
    found = language_model.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document, and whether enough of it is left without the lines
    that its host repeats."""
    return common_lines.judge(documents.read(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_frame_words")
