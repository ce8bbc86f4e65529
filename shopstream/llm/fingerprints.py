"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

A paragraph hashes to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo powers of two. So the order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its
vector. Four wide lanes tell equal documents from others. The narrow lanes count, for
each bit of a hash, the runs of four words that set it; the angle between
two documents' counts estimates how many runs they share. A run starts at every word and
ends with its line at the latest, so an inserted word changes only the runs around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.operators.ordering import ordered_scan
from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table

WIDE_LANES, WIDE = 4, (1 << 62) - 1
LANE_BITS = 30  # two lanes in one integer; no text has so many words that one overflows
LOWEST = 1 | 1 << LANE_BITS
WORD_RUN = r"(?=(\S+(?:[ \t]+\S+){0,3}))\S+"  # takes one word, and captures its run


def _sum(values: Column, term, modulus: int) -> Column:
    """Sum ``term`` over an array modulo a power of two; no step overflows."""
    return F.aggregate(values, F.lit(0).cast("bigint"),
                       lambda total, value: (total + term(value)).bitwiseAND(F.lit(modulus)))


def _count(values: Column, bit: int) -> Column:
    """Count per lane the hashes that have its bit set."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, value: (
        total + F.shiftright(value, bit).bitwiseAND(F.lit(LOWEST))))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: ``struct<runs, wide array<bigint>, lanes
    array<bigint>>``.

    Equal texts, and texts with the same paragraphs in any order, have equal ones.
    A null text counts as an empty one.
    """
    whole, wide, lanes = F.coalesce(F.col(text), F.lit("")), [], []
    # The hashes are columns of their own, so that the sums do not compute them anew.
    rows = rows.withColumn("_paragraphs", F.split(whole, "\n")).withColumn(
        "_runs", F.transform(F.regexp_extract_all(whole, F.lit(WORD_RUN), F.lit(1)),
                             lambda run: F.xxhash64(run)))
    for seed in range(WIDE_LANES):
        def paragraph(value: Column, seed=F.lit(seed)) -> Column:
            return F.xxhash64(value, seed).bitwiseAND(F.lit(WIDE))
        wide.append(_sum(F.col("_paragraphs"), paragraph, WIDE))
    for bit in range(LANE_BITS):
        lanes.append(_count(F.col("_runs"), bit))
    return rows.withColumn(name, F.struct(
        F.size("_runs").alias("runs"), F.array(*wide).alias("wide"),
        F.array(*lanes).alias("lanes"))).drop("_paragraphs", "_runs")


def _merged(mark: Column, other: Column, sign: int) -> Column:
    def lanes(name: str, modulus: int | None = None) -> Column:
        def lane(x: Column, y: Column) -> Column:
            total = x + y * sign
            return total if modulus is None else total.bitwiseAND(F.lit(modulus))
        return F.zip_with(mark[name], other[name], lane).alias(name)
    return F.struct((mark["runs"] + other["runs"] * sign).alias("runs"), lanes("wide", WIDE),
                    lanes("lanes"))


def with_paragraphs(mark: Column, added: Column) -> Column:
    """The fingerprint of a document once the paragraphs that ``added`` stands for are put in,
    wherever they go. Neither text is read again."""
    return _merged(mark, added, 1)


def without_paragraphs(mark: Column, removed: Column) -> Column:
    """The fingerprint of a document once those paragraphs, which it must have, are taken out."""
    return _merged(mark, removed, -1)


def _balance(mark: Column) -> Column:
    """Per lane, how many more runs set its bit than not."""
    def lane(i: int):
        return F.transform(mark["lanes"], lambda v: (
            F.shiftright(v, i * LANE_BITS).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) * 2
            - mark["runs"]).cast("double"))
    return F.concat(*(lane(i) for i in range(2)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    x, y = _balance(a), _balance(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, dot(x, y) / size).otherwise(F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(cosine, F.lit(1.0))))


def as_text(mark: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(F.concat(mark["wide"], mark["lanes"]), F.hex), ":")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness.

    The edit replaces the last quarter of the text's characters by the first
    characters of the next document in id order (after the last one, the first).
    Rows that share an id count once, with the least text.
    """
    spark = docs.sparkSession
    texts = documents.one_per_id(documents.texts(docs))
    # Written out, so that comparing fingerprints does not sum them anew.
    marks = save_table(with_fingerprint(texts, "text", "mark").select("doc_id", "mark"),
                       new_work_dir(spark, "fingerprints"))
    order = ordered_scan(texts.select("doc_id", F.length("text").cast("bigint").alias("n_chars")),
                         ["doc_id"])
    total = order.agg(F.count("*").alias("total"))  # one row
    order = order.join(F.broadcast(total)).withColumn(
        "before", F.when(F.col("position") == 1, F.col("total")).otherwise(F.col("position") - 1))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    # Each document learns how much of its start the one before it takes.
    takers = order.select(F.col("doc_id").alias("taker"), F.col("position").alias("before"),
                          quarter.alias("taken"))
    placed = texts.join(order.join(takers, "before").select("doc_id", "taker", "taken"), "doc_id")
    # Only these starts move; the texts stay where the join above has put them.
    put = placed.select(F.col("taker").alias("doc_id"), F.col("doc_id").alias("next_id"),
                        F.left("text", F.col("taken")).alias("put"))
    n_chars = F.length("text")
    edited = placed.join(put, "doc_id").select(
        "doc_id", "next_id", n_chars.cast("bigint").alias("n_chars"), F.concat(
            F.left("text", n_chars - F.floor(n_chars / 4).cast("int")), F.col("put"))
        .alias("edited"))
    edited = save_table(
        with_fingerprint(edited, "edited", "edited_mark")
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited"),
        new_work_dir(spark, "fingerprints"))
    following = marks.select(F.col("doc_id").alias("next_id"), F.col("mark").alias("next_mark"))
    return (edited.join(marks, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next")))
