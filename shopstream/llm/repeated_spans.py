"""Removal of long byte strings that repeat anywhere in a corpus.

Every string of ``LENGTH`` bytes contains a content-defined anchor: the 20-byte gram
with the least hash among its grams, with two more grams on its longer side, so that a
common phrase makes no common anchor. Equal strings have equal anchors, so
only strings whose anchors occur more than once can repeat. The strings that share an
anchor's place are its surroundings, so each string is compared once. Equal surroundings
of an anchor are settled by grouping. Where surroundings differ, the distinct ones
meet in a shard, whose suffix array tells which ``LENGTH``-byte strings are equal.
The surroundings of a very common anchor are dealt over several shards, and the
earliest occurrence of each of their strings is then found among all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.words import mix
from shopstream.session import new_work_dir, remove_own_folder, shuffles_removed
from shopstream.sources.stores import save_table

LENGTH, GRAM = 100, 20
REACH = LENGTH - GRAM
PERIOD = 13  # the longest that a gram shows well
SIEVE_BITS = 27  # repeated anchors pass a sieve of fixed size; others seldom do
BLOCK = 1 << 20  # bytes of text that a task works on at once, in about 120 times as much memory
SHARD_CONTEXTS = 4096  # differing surroundings of one anchor that share a shard

_ANCHORS = "anchor bigint, around bigint, doc_id bigint, start int, length int"
_SPANS = "doc_id bigint, start bigint, stop bigint"
_CONTEXTS = "anchor bigint, shards int, doc_id bigint, start bigint, bytes binary"
_CLASSES = _SPANS + ", string_a bigint, string_b bigint"
_KEPT = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
         "kept_sha256 string, text string")


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer (zeros after the end)."""
    out = data.astype(np.uint64)
    for width in (1, 2, 4):
        out[:-width] |= out[width:] << np.uint64(8 * width)
    return out


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:])


def _periodic(data: np.ndarray) -> np.ndarray:
    """Which grams repeat themselves after at most ``PERIOD`` bytes."""
    found = np.zeros(len(data) - GRAM + 1, dtype=bool)
    for period in range(1, PERIOD + 1):
        found |= _slide(data[period:] == data[:-period], GRAM - period, np.logical_and)
    return found


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings of ``LENGTH`` bytes of texts that lie one after another in ``data``, in
    runs that share an anchor: ``(text number, start, bytes from the first string's start to
    the last one's end, anchor hash, hash of those bytes)``. Each string is in one run."""
    none = np.zeros(0, dtype=np.int64)
    long = np.diff(ends) >= LENGTH
    if not long.any():
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    eight = _words_at(np.concatenate([data, np.zeros(GRAM, np.uint8)]))
    n = len(data) - GRAM + 1
    grams = mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15)
                ^ mix(eight[8:n + 8] + (eight[12:n + 12] >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)))
    # Of equal grams the first is the anchor. Periodic ones come last: else each place near
    # either end of a long repetition would be one more surrounding of the same anchor.
    rank = _periodic(data).astype(np.uint64) << np.uint64(63)
    rank |= grams >> np.uint64(33) << np.uint64(32)
    rank |= np.arange(n, dtype=np.uint64)
    least = _slide(rank, REACH + 1, np.minimum)  # one for each string of LENGTH bytes
    inside = np.zeros(len(least) + 1, dtype=np.int32)
    np.add.at(inside, ends[:-1][long], 1)
    np.add.at(inside, ends[1:][long] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(inside[:-1]))  # those that don't span two texts
    places = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    late = places - strings >= REACH // 2
    new = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (late[1:] != late[:-1])])
    start, stop = strings[new], strings[np.r_[new[1:], len(strings)] - 1] + LENGTH
    # All strings of a run hold the two grams before the anchor's, or else the two after it.
    places = places[new]
    first = places - np.where(late[new], 2 * GRAM, 0)
    anchor = mix(mix(grams[first] * np.uint64(3) + grams[first + GRAM]) * np.uint64(3)
                 + grams[first + 2 * GRAM])
    text = np.searchsorted(ends, start, side="right") - 1
    around = mix((places - start).astype(np.uint64) << np.uint64(8) | (stop - start).astype(np.uint64))
    for step in range(0, LENGTH + REACH, GRAM):
        around = mix(around * np.uint64(3) + grams[np.minimum(start + step, stop - GRAM)])
    return text, start - ends[text], stop - start, anchor, around


def _find_anchors(sieve: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in documents.slices(batches, BLOCK):
            texts = part.column("text")
            text, start, length, anchor, around = anchors(documents.joined_bytes(texts),
                                                          documents.offsets(texts))
            if sieve is None:
                found, n = np.unique(anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n)], names=["anchor", "n"])
                continue
            bit = anchor >> np.uint64(64 - SIEVE_BITS)
            keep = (sieve[(bit >> np.uint64(3)).astype(np.int64)]
                    >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[keep].view(np.int64)), pa.array(around[keep].view(np.int64)),
                 part.column("doc_id").take(pa.array(text[keep])),
                 pa.array(start[keep].astype(np.int32)), pa.array(length[keep].astype(np.int32))],
                names=["anchor", "around", "doc_id", "start", "length"])
    return run


def _sieve(counted: DataFrame) -> np.ndarray:
    """A bit for each hash range that holds a repeated anchor: 16 MB, whatever the data. Tasks
    set the bits; the driver only puts the pieces together."""
    with shuffles_removed(counted.sparkSession):
        pieces = (counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
                  .select((F.shiftrightunsigned("anchor", 64 - SIEVE_BITS) + 1).alias("bit"))
                  .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    sieve = np.zeros((1 << (SIEVE_BITS - 15), 1 << 12), dtype=np.uint8)
    for piece in pieces:
        sieve[piece["piece"] - 1] = np.frombuffer(piece["bits"], np.uint8)
    return sieve.ravel()


def equal_strings(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A rank for the ``LENGTH`` bytes from each of ``places`` on: equal strings, and
    only they, have equal ranks, in the strings' order.

    The suffix array is refined as Larsson and Sadakane do: suffixes ranked by
    their first ``h`` bytes are ranked by ``2h`` through the rank of the suffix ``h``
    bytes on, and only groups that are still tied are sorted again.
    """
    data = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    first = _words_at(data).byteswap()
    order = np.argsort(first, kind="stable")
    new = np.r_[True, first[order][1:] != first[order][:-1]]
    rank = np.empty(len(data), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    tied = order[~(new & np.r_[new[1:], True])]
    for step in (8, 16, 32):
        rank, tied = _refine(rank, tied, step)
    rank, _ = _refine(rank, tied, LENGTH - 64)
    return rank[places]


def _refine(rank: np.ndarray, tied: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort tied groups by the rank ``step`` bytes on. A rank is the number of smaller suffixes."""
    if not len(tied):
        return rank, tied
    old, then = rank[tied], rank[np.minimum(tied + step, len(rank) - 1)]
    order = np.argsort(old * len(rank) + then, kind="stable")
    old, then, tied = old[order], then[order], tied[order]
    place = np.arange(len(tied))
    group = np.r_[True, old[1:] != old[:-1]]
    new = group | np.r_[True, then[1:] != then[:-1]]
    begin = np.maximum.accumulate(np.where(group, place, 0))
    rank = rank.copy()
    rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - begin
    return rank, tied[~(new & np.r_[new[1:], True])]


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in documents.slices(batches, BLOCK):
        data, ends = (f(part.column("text")) for f in (documents.joined_bytes, documents.offsets))
        wanted = part.column("wanted")
        row = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
        start, length, anchor, shards = (f.to_numpy() for f in wanted.flatten().flatten())
        cut = [data[a:a + n].tobytes() for a, n in zip(ends[row] + start, length, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(shards), part.column("doc_id").take(pa.array(row)),
             pa.array(start.astype(np.int64)), pa.array(cut, pa.binary())],
            names=["anchor", "shards", "doc_id", "start", "bytes"])


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping strings of a document into spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)])
    last = np.r_[new[1:], len(doc)] - 1
    return doc[new], start[new], start[last] + LENGTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies within a shard as spans; of anchors with several shards also the
    first copy of each string, with the string's hash."""
    for rows in _whole_anchors(batches):
        data, ends = (f(rows.column("bytes")) for f in (documents.joined_bytes, documents.offsets))
        n = np.maximum(np.diff(ends) - LENGTH + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        places = ends[row] + offset
        if not len(places):
            continue
        doc = rows.column("doc_id").to_numpy()[row]
        start = rows.column("start").to_numpy()[row] + offset
        string = equal_strings(data, places)
        order = np.lexsort((start, doc, string))
        same = string[order][1:] == string[order][:-1]
        first = np.r_[True, ~same]
        head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        later = (doc[order] != doc[order][head]) | (start[order] != start[order][head])
        found = order[later]
        spans = _runs(doc[found], start[found]) if len(found) else (doc[:0], start[:0], start[:0])
        firsts = order[first]
        firsts = firsts[rows.column("shards").to_numpy()[row[firsts]] > 1]
        eight = _words_at(np.concatenate([data, np.zeros(8, np.uint8)]))
        a = np.zeros(len(firsts), dtype=np.uint64)
        b = np.ones(len(firsts), dtype=np.uint64)
        for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            value = eight[places[firsts] + step]
            a, b = mix(a * np.uint64(3) + value), mix(b * np.uint64(5) ^ value)
        none = pa.nulls(len(spans[0]), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[spans[0], doc[firsts]]), pa.array(np.r_[spans[1], start[firsts]]),
             pa.array(np.r_[spans[2], start[firsts] + LENGTH]),
             pa.concat_arrays([none, pa.array(a.view(np.int64))]),
             pa.concat_arrays([none, pa.array(b.view(np.int64))])],
            names=["doc_id", "start", "stop", "string_a", "string_b"])


def _whole_anchors(batches: Iterator[pa.RecordBatch], size: int = BLOCK):
    """Sorted contexts in runs of about ``size`` bytes that never part one anchor's shard."""
    held: list[pa.RecordBatch] = []
    total = 0
    for part in documents.slices(batches, BLOCK // 4, "bytes"):
        if total >= size:
            key = part.column("shard_key").to_numpy()
            cut = int(np.searchsorted(key != held[-1].column("shard_key")[-1].as_py(), True))
            held.append(part.slice(0, cut))
            if cut < part.num_rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, total, part = [], 0, part.slice(cut)
            else:
                continue
        held.append(part)
        total += part.column("bytes").nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` of bytes that belong to a string of 100 bytes which
    also starts earlier, in a smaller document or before it in its own.

    Spans may overlap. Texts under 100 bytes, null and empty ones among them, have
    none. A repeated row is no copy of itself: the rows of an id count as one document.
    """
    spark = docs.sparkSession
    texts = documents.texts(docs)
    sieve = spark.sparkContext.broadcast(_sieve(
        texts.mapInArrow(_find_anchors(None), "anchor bigint, n bigint")))

    def sifted(batches):
        return _find_anchors(sieve.value)(batches)

    work, spans = new_work_dir(spark, "repeated_spans"), new_work_dir(spark, "spans")
    found = save_table(texts.mapInArrow(sifted, _ANCHORS), f"{work}/anchors")
    earliest = save_table(
        found.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", "start", "length")).alias("first"),
                                              F.count("*").alias("n")),
        f"{work}/surroundings")
    save_table(found.join(earliest.where("n > 1"), ["anchor", "around"])
               .where("struct(doc_id, start, length) != first")
               .select("doc_id", F.col("start").cast("bigint").alias("start"),
                       (F.col("start") + F.col("length")).cast("bigint").alias("stop")),
               f"{spans}/copies")
    remove_own_folder(spark, f"{work}/anchors")
    differing = (earliest.groupBy("anchor").agg(F.count("*").alias("contexts"))
                 .where("contexts > 1")
                 .select("anchor", F.ceil(F.col("contexts") / SHARD_CONTEXTS).cast("int")
                         .alias("shards")))
    wanted = (earliest.join(differing, "anchor").groupBy("first.doc_id")
              .agg(F.collect_list(F.struct("first.start", "first.length", "anchor", "shards")).alias("wanted")))
    contexts = texts.join(wanted, "doc_id").mapInArrow(_cut_contexts, _CONTEXTS)
    key = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), F.col("shards")))
    compared = save_table(
        contexts.withColumn("shard_key", key).repartition("shard_key")
        .sortWithinPartitions("shard_key").mapInArrow(_compare, _CLASSES),
        f"{work}/strings")
    strings = compared.where("string_a is not null")
    firsts = strings.groupBy("string_a", "string_b").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    across = (strings.join(firsts.where("n > 1"), ["string_a", "string_b"])
              .where("struct(doc_id, start) != first").select("doc_id", "start", "stop"))
    within = compared.where("string_a is null").select("doc_id", "start", "stop")
    save_table(within.unionByName(across), f"{spans}/strings")
    remove_own_folder(spark, work)
    return spark.read.parquet(f"{spans}/copies", f"{spans}/strings")


def _kept(text: pa.Scalar, spans: pa.Scalar) -> tuple[int, np.ndarray, bytes]:
    """A text's length in bytes, a mark for each removed one, and the remaining bytes."""
    data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
    change = np.zeros(len(data) + 1, dtype=np.int32)
    if spans.is_valid:
        start, stop = (f.to_numpy() for f in spans.values.flatten())
        np.add.at(change, np.minimum(start, len(data)), 1)
        np.add.at(change, np.minimum(stop, len(data)), -1)
    gone = np.cumsum(change[:-1]) > 0
    return len(data), gone, data[~gone].tobytes()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in documents.slices(batches):
        rows = []
        for text, spans in zip(part.column("text"), part.column("spans"), strict=True):
            size, gone, kept = _kept(text, spans)
            rows.append((size, int(gone.sum()),
                         int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        sizes, removed, spans, digests, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
             pa.array(digests, pa.string()), pa.array(kept, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def _spans_by_document(docs: DataFrame) -> DataFrame:
    return repeated_spans(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without its repeated bytes: ``n_bytes`` before, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes, and
    the remaining ``text`` (without characters that a cut has split)."""
    return documents.texts(docs).join(_spans_by_document(docs), "doc_id", "left") \
        .mapInArrow(_remove, _KEPT)


def _cut_documents(columns: list[str]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in documents.slices(batches):
            others, texts = part.column("others"), part.column("text")
            kept = pa.array([_kept(text, spans)[2].decode("utf-8", "ignore")
                             for text, spans in zip(texts, part.column("spans"), strict=True)],
                            texts.type)
            fields = dict(zip([field.name for field in others.type], others.flatten(), strict=True))
            fields["text"] = kept
            if "n_chars" in fields:
                fields["n_chars"] = pc.cast(pc.utf8_length(kept), fields["n_chars"].type)
            filled = pc.greater(pc.utf8_length(pc.utf8_trim_whitespace(kept)), 0)
            yield pa.RecordBatch.from_pydict({name: fields[name] for name in columns}) \
                .filter(pc.or_(pc.equal(texts, kept), filled))
    return work


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns with them, without their repeated bytes and with ``n_chars``
    brought up to date. One of which nothing but blanks remains is left out."""
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    named = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        others)
    return named.join(_spans_by_document(docs), "doc_id", "left") \
        .mapInArrow(_cut_documents(docs.columns), docs.schema)
