"""Near-duplicate documents: MinHash banding, exact confirmation and components.

Texts with the same set of five-word shingles are one class from the start, so
thousands of copies cost one member. Classes that agree in a band of their
signatures become candidates, first with the smallest member of their bucket.
What a bucket still holds in different components is then compared signature by
signature, in cells of bounded size, so a very common bucket is split over tasks and
no link is left out. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.components import connected_components
from shopstream.llm.words import mix, shingle_hashes, sums, word_hashes
from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table

BANDS, ROWS = 32, 4  # a pair at 0.75 shares a band but once in 190,000 times
PERCENT = 75
LEAST_AGREEMENT = 72  # of 128 minima; five deviations below 0.75
SKETCH = 512  # least shingle hashes that tell a text's similarity to others closely
CELL = 1000  # members of a bucket that one task compares with as many others

_SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, minima binary"
_RANDOM = np.random.default_rng(20240607)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their number."""
    hashes, counts = shingle_hashes(*word_hashes(texts))
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[end - n:end]) for end, n in zip(ends, counts, strict=True)]
    return np.concatenate([hashes[:0], *sets]), np.array([len(s) for s in sets], dtype=np.int64)


def signatures(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Minima of universal hashes over each non-empty set: one row per set."""
    starts = np.cumsum(counts) - counts
    short = (sets >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * a + b, starts)
                     for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in documents.slices(batches, 2 << 20):
        sets, counts = shingle_sets(part.column("text"))
        full = counts > 0
        minima = [None] * len(counts)
        totals = np.zeros((2, len(counts)), dtype=np.uint64)
        if full.any():
            starts = (np.cumsum(counts) - counts)[full]
            totals[0, full] = np.add.reduceat(mix(sets), starts)
            totals[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
            for i, row in zip(np.flatnonzero(full), signatures(sets, counts[full]), strict=True):
                minima[i] = row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), pa.array(totals[0].view(np.int64)),
             pa.array(totals[1].view(np.int64)), pa.array(minima, pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "minima"])


def _minima(column: pa.Array) -> np.ndarray:
    return documents.joined_bytes(column).view(np.uint32).reshape(-1, BANDS * ROWS)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """The bucket of each signature in each band: one row per signature."""
    rows = minima.astype(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys.view(np.int64)


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_band_keys(_minima(batch.column("minima"))).ravel()),
                 pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS))],
                names=["bucket", "id"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = np.zeros(batch.num_rows, dtype=bool)
        for i in range(0, batch.num_rows, 4096):
            a, b = (_minima(batch.column(c)[i:i + 4096]) for c in ("minima_u", "minima_v"))
            same[i:i + 4096] = (a == b).sum(axis=1) >= LEAST_AGREEMENT
        yield batch.select(["u", "v"]).filter(pa.array(same))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in documents.slices(batches, 2 << 20):
        sets, counts = shingle_sets(part.column("text"))
        short = np.split((sets >> np.uint64(32)).astype(np.uint32), np.cumsum(counts)[:-1])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([s[:SKETCH].tobytes() for s in short], pa.binary())],
            names=["doc_id", "sketch"])


def possible_links(sketch: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sketches may belong to sets similar enough to this one's.

    A sketch holds the ``SKETCH`` least hashes of a set, in order. Both sets are known up
    to the lower end of their sketches: exactly, if they are small, and else as a sample
    of their union, which is given five deviations.
    """
    if not len(sketch):
        return np.zeros(len(others), dtype=bool)
    whole = np.iinfo(np.uint32).max
    ends = np.array([s[-1] if len(s) == SKETCH else whole for s in others], dtype=np.uint32)
    if len(sketch) == SKETCH:
        ends = np.minimum(ends, sketch[-1])
    counts = np.array([len(s) for s in others])
    values = np.concatenate(others)
    known = values <= np.repeat(ends, counts)
    at = np.minimum(np.searchsorted(sketch, values), len(sketch) - 1)
    shared = sums((known & (sketch[at] == values)).astype(np.int64), counts)
    union = (sums(known.astype(np.int64), counts)
             + np.searchsorted(sketch, ends, side="right") - shared)
    slack = np.where(ends < whole, 5 * np.sqrt(percent * (100 - percent) / np.maximum(union, 1)), 0)
    return 100 * shared >= (percent - slack) * union


def _best_across(ids, parts, blocks, minima, low: int, high: int):
    """The most alike pair of each component of a cell with another one, as two arrays
    of ids, if their signatures agree."""
    a, b, agreed = _agreeing(parts, blocks, minima, low, high)
    if len(a):
        part = np.concatenate([parts[a], parts[b]])
        order = np.lexsort((-np.tile(agreed, 2), part))
        best = np.unique(order[np.r_[True, np.diff(part[order]) != 0]] % len(a))
        a, b = a[best], b[best]
    return np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])


def _all_across(ids, parts, blocks, minima, sketches, bucket: int, low: int, high: int,
                percent: int):
    """All pairs of a cell that may link two components, as two arrays of ids. A pair
    counts in the first bucket that it shares."""
    a, b, _ = _agreeing(parts, blocks, minima, low, high)
    keys = _band_keys(minima)
    first = np.zeros(len(a), dtype=bool)
    for i in range(0, len(a), 1 << 16):
        same = keys[a[i:i + (1 << 16)]] == keys[b[i:i + (1 << 16)]]
        first[i:i + (1 << 16)] = keys[a[i:i + (1 << 16)], same.argmax(axis=1)] == bucket
    a, b = a[first], b[first]
    keep = np.zeros(len(a), dtype=bool)
    cuts = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
    for start, stop in zip(cuts, cuts[1:], strict=False):
        keep[start:stop] = possible_links(sketches[a[start]],
                                          [sketches[j] for j in b[start:stop]], percent)
    a, b = a[keep], b[keep]
    return np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])


def _agreeing(parts, blocks, minima, low: int, high: int) -> np.ndarray:
    """Rows of a cell whose components differ and whose signatures agree, with the number
    of equal minima."""
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    rows = [np.zeros((3, 0), dtype=np.int64)]
    for i in left:
        others = right[(parts[right] != parts[i]) & ((low != high) | (right > i))]
        if len(others):
            agreed = (minima[others] == minima[i]).sum(axis=1)
            others, agreed = others[agreed >= LEAST_AGREEMENT], agreed[agreed >= LEAST_AGREEMENT]
            rows.append(np.stack([np.full(len(others), i), others, agreed]))
    return np.concatenate(rows, axis=1)


def _compare_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by cell; a cell may go on in the next batch. Without sketches,
    only the most alike pairs count."""
    held = None
    for batch in _with_end(batches):
        table = batch if held is None else pa.Table.from_batches(
            [held] + ([batch] if batch is not None else [])).combine_chunks().to_batches()[0]
        if table is None or not table.num_rows:
            continue
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1)]
        ends = [*cuts[1:], table.num_rows]
        held = None
        if batch is not None:
            held = table.slice(cuts.pop())
            ends.pop()
        found = []
        for start, stop in zip(cuts, ends, strict=True):
            rows = table.slice(start, stop - start)
            cell = (rows.column("id").to_numpy(), rows.column("component").to_numpy(),
                    rows.column("block").to_numpy(), _minima(rows.column("minima")))
            if "sketch" in rows.schema.names:
                sketches = [np.frombuffer(s, np.uint32) for s in rows.column("sketch").to_pylist()]
                found.append(_all_across(*cell, sketches, *keys[start], percent))
            else:
                found.append(_best_across(*cell, *keys[start][1:]))
        if found:
            u, v = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in documents.slices(batches, 2 << 20, "text_u"):
            sides = []
            for column in ("text_u", "text_v"):
                sets, counts = shingle_sets(part.column(column))
                sides.append(np.split(sets, np.cumsum(counts)[:-1]))
            keep = []
            for a, b in zip(*sides, strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared > 0 and
                            100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, written out."""
    joined = pairs
    for side in ("u", "v"):
        joined = joined.join(texts.select(F.col("doc_id").alias(side),
                                          F.col("text").alias(f"text_{side}")), side)
    return save_table(joined.mapInArrow(_confirm(percent), "u bigint, v bigint"),
                      new_work_dir(pairs.sparkSession, "links"))


def _mixed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The members of the buckets that hold several components, written out."""
    placed = shared.select("bucket", "id", "n").join(
        found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("a"),
                                          F.max("component").alias("b")).where("a != b"))
    return save_table(placed.join(mixed.select("bucket"), "bucket"),
                      new_work_dir(shared.sparkSession, "mixed"))


def _cells(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Deal the members of buckets into sorted cells, with the columns of ``signed``:
    each block of a bucket meets each other block, and itself, in one cell."""
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    return (members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("bucket", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "block", "id", "component")
            .join(signed.withColumnRenamed("doc_id", "id"), "id")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .select("bucket", "low", "high", "block", "id", "component", *signed.columns[1:]))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links of at least ``percent`` Jaccard similarity reach.

    Texts without words (null and empty ones too) link with nothing. Rows that
    repeat an id are taken as one document in the links, and all returned. The bands
    and the least agreement find links from ``PERCENT`` on, so a lower ``percent`` is refused.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be {PERCENT} or more: {percent}")
    spark = docs.sparkSession
    texts = documents.texts(docs)
    signed = save_table(texts.mapInArrow(_sign, _SIGNED), new_work_dir(spark, "signatures"))
    same = ["set_a", "set_b", "n_shingles"]
    classes = (signed.where("n_shingles > 0").groupBy(*same)
               .agg(F.min("doc_id").alias("class_id")))
    members = save_table(signed.where("n_shingles > 0").select("doc_id", *same)
                         .join(classes, same).select("doc_id", "class_id"),
                         new_work_dir(spark, "classes"))
    leaders = (signed.join(members.where("doc_id = class_id").select("doc_id").distinct(),
                           "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]).select("doc_id", "minima"))
    leaders = save_table(leaders, new_work_dir(spark, "leaders"))
    banded = leaders.mapInArrow(_band, "bucket bigint, id bigint")
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("u"), F.count("*").alias("n"))
    shared = save_table(banded.join(buckets.where("n > 1"), "bucket"),
                        new_work_dir(spark, "buckets"))
    tested = save_table(shared.where("u != id").select("u", F.col("id").alias("v")).distinct(),
                        new_work_dir(spark, "pairs"))
    near = tested
    for side in ("u", "v"):
        near = near.join(leaders.select(F.col("doc_id").alias(side),
                                        F.col("minima").alias(f"minima_{side}")), side)
    texts = documents.one_per_id(texts)
    links = _links(near.mapInArrow(_alike, "u bigint, v bigint"), texts, percent)
    found = connected_components(links)

    # First the most alike pair of each component, which joins most that belong
    # together; then every pair that is still between components.
    for best_only in (True, False):
        mixed, signs = _mixed(shared, found), leaders
        if not best_only:
            needed = mixed.select(F.col("id").alias("doc_id")).distinct()
            signs = leaders.join(texts.join(needed, "doc_id", "left_semi").mapInArrow(
                _sketch, "doc_id bigint, sketch binary"), "doc_id")
        more = _cells(mixed, signs).mapInArrow(
            lambda batches: _compare_cells(batches, percent), "u bigint, v bigint").distinct()
        more = save_table(more.join(tested, ["u", "v"], "left_anti"), new_work_dir(spark, "pairs"))
        if not more.isEmpty():
            links = links.unionByName(_links(more, texts, percent))
            tested = tested.unionByName(more)
            found = connected_components(links)
    classes = members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id")).distinct()
    return signed.select("doc_id", "n_shingles").join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

