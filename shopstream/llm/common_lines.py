"""Quality rules: text measures of each document, and lines that a host repeats.

A line that many different documents of one host hold is a menu, a notice or another
part of the page's frame, not of its text. Such lines are removed, and a document that
loses most of its words with them is rejected, as is one that the plain measures fail.

Lines are compared without regard to case, digits and spacing. Exact copies of a text
count once for a line, so a copied document is not mistaken for a frame.

Rows without a ``doc_id`` are left out, a null text counts as an empty one, which fails
for its length, and a null ``source`` is a host of its own. Repeated rows each get their
row. Very long texts are measured whole, in about 80 times their size of memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.documents import ship_package, slices
from shopstream.llm.exact_words import repeated_windows, span_hashes, word_spans
from shopstream.llm.words import mix
from shopstream.sources.stores import computed_once

LEAST_WORDS = 50
# A text fails when more than this share of its words lies in repeated windows.
MOST_REPEATED_PERCENT = 50
WINDOW = 3

# A line is part of a frame when more than this many different documents of its host hold
# it, and more than this share of them.
FRAME_DOCUMENTS = 10
FRAME_SHARE = 0.001
# A document is depleted when less than this share of its words remains.
LEAST_LEFT = 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
# Letter case and digits do not tell lines apart.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[48:58] = 48

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = ("doc_id bigint, digest bigint, host string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
             + ", lines array<bigint>, line_words array<bigint>")


def _line_hashes(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of the words of each line, in their order."""
    place = np.arange(len(words)) - np.repeat(first, counts)
    weights = mix(np.arange(1, place.max(initial=0) + 2, dtype=np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(words * weights[place], first)) if len(first) else words


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """Per text: the counts, and the hash and number of words of each different line."""
    data, starts, ends, text_ends = word_spans(texts)
    n = len(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[text_ends], prepend=0)

    word_bytes = np.zeros(len(data) + 1, dtype=np.int8)
    word_bytes[starts] = 1
    word_bytes[ends] -= 1
    in_word = np.cumsum(word_bytes[:-1]) > 0
    text = np.searchsorted(text_ends, starts, side="right")
    repeated = repeated_windows(span_hashes(data, starts, ends), text, WINDOW)

    line_ends = np.flatnonzero(data == 10)
    words_before = np.searchsorted(starts, line_ends)
    line_words = np.diff(words_before, prepend=0)
    worded = line_words > 0
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    line_text = np.searchsorted(text_ends, line_ends[worded], side="right")
    # As written, for repeats within a text.
    written = span_hashes(data, line_starts[worded], line_ends[worded])
    different = np.unique(written ^ mix(line_text.astype(np.uint64) + np.uint64(1)),
                          return_index=True)[1]
    # Folded, for repeats across documents.
    counts = line_words[worded]
    folded = _line_hashes(span_hashes(_FOLDED[data], starts, ends), np.cumsum(counts) - counts,
                          counts)
    order = np.lexsort((folded, line_text))
    ranked, owner = folded[order], line_text[order]
    fresh = np.ones(len(ranked), dtype=bool)
    fresh[1:] = (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(fresh)
    weights = np.add.reduceat(counts[order], heads) if len(heads) else counts
    bounds = pa.array(np.searchsorted(owner[heads], np.arange(n + 1)), pa.int32())
    lines = np.bincount(line_text, minlength=n)
    return {
        "n_words": pa.array(np.bincount(text, minlength=n)),
        "word_chars": pa.array(per_text(in_word & ((data & 0xC0) != 0x80))),
        "n_symbols": pa.array(per_text(_SYMBOLS[data])),
        "n_dup_lines": pa.array(lines - np.bincount(line_text[different], minlength=n)),
        "n_repeat_words": pa.array(np.bincount(text[repeated], minlength=n)),
        "lines": pa.ListArray.from_arrays(bounds, pa.array(ranked[heads].view(np.int64))),
        "line_words": pa.ListArray.from_arrays(bounds, pa.array(weights.astype(np.int64))),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, size=1 << 20):
        found = {name: rows.column(name) for name in ("doc_id", "digest", "host")}
        found |= measure(rows.column("text"))
        yield pa.RecordBatch.from_pydict(
            {name: pc.cast(array, pa.int64()) if name in _COUNTS else array
             for name, array in found.items()})


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``n_frame_words`` in lines to remove, those
    ``frame_lines`` as hashes, ``base_failed``, and ``kept``."""
    ship_package(docs.sparkSession.sparkContext.applicationId)
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("digest"),
        F.col("source").cast("string").alias("host"), text.alias("text"))
    measured = computed_once(
        narrow.mapInArrow(_measured, _MEASURES)
        .withColumn("row", F.monotonically_increasing_id()), "line_measures")

    # Each text of a host counts once, however many copies it has.
    held = (measured.select("host", "digest", F.explode("lines").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("documents"))
            .where(F.col("documents") > FRAME_DOCUMENTS))
    hosts = (measured.select("host", "digest").distinct()
             .groupBy("host").agg(F.count("*").alias("of")))
    frames = computed_once(
        held.join(hosts, held["host"].eqNullSafe(hosts["host"]))
        .where(F.col("documents") > FRAME_SHARE * F.col("of"))
        .select(held["host"].alias("frame_host"), F.col("line").alias("frame_line")), "frame_lines")

    lines = measured.select(
        "row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("line")) \
        .select("row", "host", "line.lines", "line.line_words")
    removed = (lines.join(frames, (F.col("lines") == F.col("frame_line"))
                          & F.col("host").eqNullSafe(F.col("frame_host")))
               .groupBy("row").agg(F.sum("line_words").alias("n_frame_words"),
                                   F.collect_list("lines").alias("frame_lines")))
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.col("n_frame_words")
    return (measured.join(removed, "row", "left")
            .withColumn("n_frame_words", F.coalesce("n_frame_words", F.lit(0)))
            .select("doc_id", "digest", "host", *_COUNTS, "n_frame_words", "frame_lines",
                    base_failed.alias("base_failed"),
                    (~base_failed & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept")))


def _without_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, size=1 << 20):
        texts = [(_cut(text, frames) if frames.is_valid else text).as_py()
                 for text, frames in zip(rows.column("text"), rows.column("frame_lines"), strict=True)]
        document = rows.column("document")
        fields = dict(zip([field.name for field in document.type], document.flatten(), strict=True))
        fields["text"] = pa.array(texts, fields["text"].type)
        yield pa.RecordBatch.from_pydict(fields)


def _cut(text: pa.Scalar, frames: pa.Scalar) -> pa.Scalar:
    """One text without the lines whose folded hashes are given."""
    gone = set(frames.as_py())
    written = text.as_py().split("\n")
    data, starts, ends, _ = word_spans(pa.array(written, pa.string()))
    line_ends = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    worded = np.flatnonzero(counts)
    hashes = _line_hashes(span_hashes(_FOLDED[data], starts, ends),
                          np.cumsum(counts[worded]) - counts[worded], counts[worded])
    drop = {int(line) for line, found in zip(worded, hashes.view(np.int64).tolist(), strict=True)
            if found in gone}
    return pa.scalar("\n".join(line for i, line in enumerate(written) if i not in drop))


def without_frames(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without the lines their host repeats."""
    text = F.coalesce(F.col("text"), F.lit(""))
    named = docs.select(F.struct(*docs.columns).alias("document"), text.alias("text"))
    key = ["doc_id", "digest", "host"]
    verdicts = judge(docs).where("kept").dropDuplicates(key)
    same = ((F.col("document.doc_id") == F.col("doc_id"))
            & F.col("document.source").eqNullSafe(F.col("host"))
            & (F.xxhash64("text") == F.col("digest")))
    return (named.join(verdicts.select(*key, "frame_lines"), same)
            .select("document", "text", "frame_lines").mapInArrow(_without_frames, docs.schema))
