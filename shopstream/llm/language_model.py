"""An n-gram language model of a corpus, kept as shards of an Elias-Fano trie.

Every word and every n-gram of the training texts counts, however seldom it is. An
n-gram belongs to the shard of its context. A shard is built in one task and numbers its
contexts and words; its n-grams are ascending keys, (number of the context, number of
the word), with their counts. Texts are scored in slices: a slice asks each shard for the
n-grams it holds, once each, and takes the answers back. So neither the driver nor any one
task needs the whole model. Shards are built in passes and texts scored in parts, so that
only a part of all n-grams is on its way between tasks at a time.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.elias_fano import EliasFano
from shopstream.llm.words import block_hashes, mix, sums
from shopstream.session import new_work_dir
from shopstream.sources.stores import save_table

END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text among word hashes
DISCOUNT = 0.75
SLICE = 4 << 20  # bytes of text in a slice, and of training text for a shard
PASSES = 2  # in which shards are built, each over all texts
PARTS = 6  # in which texts are scored, each with all shards
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_GRAMS = ("length int, shard int, slice bigint, contexts binary, followers binary, "
          "many_followers binary, words binary")
_COUNTED = f"{_GRAMS}, counts binary, many_counts binary"
_ANSWERS = ("length int, shard int, slice bigint, totals binary, many_totals binary, followers binary, "
            "many_followers binary, counts binary, many_counts binary")
_SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass
class Model:
    """The shards, a table under the checkpoint folder, and the size of the training texts."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_words: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the tokens per text."""
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [block_hashes(part.column("text")) for part in documents.slices([rows], 1 << 20)]
    words = np.concatenate([np.zeros(0, np.uint64), *(part[0] for part in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in parts)])
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _contexts(tokens: np.ndarray, sizes: np.ndarray,
              length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens that have ``length`` tokens before them, and a hash of
    those. Before a text stands an end, as after the text before it."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place >= length - 1)
    hashes = tokens[at - length]
    for back in range(length - 1, 0, -1):
        hashes = mix(hashes * _SPREAD + tokens[at - back])
    return at, hashes


def _order(values: np.ndarray) -> np.ndarray:
    """The places of unsigned values in ascending order. The places are sorted as the low bits
    of the values, which takes a quarter of the time of ``argsort``."""
    if not len(values):
        return np.zeros(0, np.int64)
    lift = np.uint64(64 - int(values.max()).bit_length())
    low = np.uint64((1 << len(values).bit_length()) - 1)
    packed = ((values << lift) & ~low) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & low).view(np.int64)
    ranked = values[order]
    if (ranked[1:] < ranked[:-1]).any():  # some values differ in their low bits alone
        return np.argsort(values, kind="stable")
    return order


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the number of each given one among them."""
    order = _order(values)
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    number = np.empty_like(order)
    number[order] = np.cumsum(new) - 1
    return values[new], number


@dataclass
class _Grams:
    """Distinct n-grams by ascending context and word: the distinct ``contexts``, how many
    n-grams each has, and for each n-gram its word and count. ``slot`` gives the place of
    each counted n-gram among them."""

    contexts: np.ndarray
    followers: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, above: np.ndarray, words: np.ndarray,
           last: np.ndarray) -> _Grams:
        """Count n-grams, given by the numbers of their contexts and of their last words."""
        bits = len(words).bit_length()
        keys, slot = _numbered((above << bits | last).view(np.uint64))
        keys = keys.view(np.int64)
        followers = np.bincount(keys >> bits, minlength=len(contexts))
        return cls(contexts[followers > 0], followers[followers > 0],
                   words[keys & ((1 << bits) - 1)], np.bincount(slot, minlength=len(keys)), slot)


def _shard(contexts: np.ndarray, n_shards: int) -> np.ndarray:
    """Shards are ranges of context hashes."""
    return ((contexts >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)


def _ngrams(tokens: np.ndarray, sizes: np.ndarray, order: int, n_shards: int, turn: int = 0,
            turns: int = 1) -> Iterator[tuple[int, np.ndarray, _Grams]]:
    """For each length of context the places of tokens with such a one, and the n-grams that
    end there. Of several ``turns`` each has its own shards."""
    words, last = _numbered(tokens)
    for length in range(1, order):
        at, hashes = _contexts(tokens, sizes, length)
        if turns > 1:
            now = np.flatnonzero(_shard(hashes, n_shards) % np.uint64(turns) == turn)
            at, hashes = at[now], hashes[now]
        # A single word has its number already.
        contexts, above = (words, last[at - 1]) if length == 1 else _numbered(hashes)
        yield length, at, _Grams.of(contexts, above, words, last[at])


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between each two cuts."""
    ends = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _cut_hashes(hashes: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """As ``_cut``, with the upper six bytes of each hash."""
    upper = np.ascontiguousarray(hashes.view("<u2").reshape(-1, 4)[:, 1:])
    return _cut(upper.view("V6").ravel(), cuts)


def _cut_counts(counts: np.ndarray, cuts: np.ndarray) -> list[pa.Array]:
    """As ``_cut``, with a byte for each count, and apart from them the few that need more."""
    many = counts >= 255
    return [_cut(np.minimum(counts, 255).astype(np.uint8), cuts),
            _cut(counts[many], np.r_[0, np.cumsum(many)][cuts])]


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(documents.joined_bytes(chunk).view(kind)
                                                for chunk in column.chunks)])


def _joined_hashes(column: pa.ChunkedArray) -> np.ndarray:
    upper = _joined(column, "<u2").reshape(-1, 3)
    hashes = np.zeros((len(upper), 4), "<u2")
    hashes[:, 1:] = upper
    return hashes.view(np.uint64).ravel()


def _joined_counts(table: pa.Table, name: str) -> np.ndarray:
    counts = _joined(table[name], np.uint8).astype(np.int64)
    counts[counts == 255] = _joined(table[f"many_{name}"], np.int64)
    return counts


def _named(columns: list, schema: str) -> pa.Table:
    return pa.table(columns, names=[field.split()[0] for field in schema.split(", ")])


def _by_shard(tokens: np.ndarray, sizes: np.ndarray, order: int, n_shards: int,
              number: int, turn: int = 0, turns: int = 1) -> pa.Table:
    """The distinct n-grams of a slice: one row for each length of context and shard.

    Six bytes of a hash are sent. A context's are first spread over the range of its shard,
    so they tell contexts apart the better the more shards there are.
    """
    tables = []
    for length, _, grams in _ngrams(tokens, sizes, order, n_shards, turn, turns):
        # The shards ascend, as the contexts do.
        shards, first = np.unique(_shard(grams.contexts, n_shards), return_index=True)
        cuts = np.r_[first, len(grams.contexts)]
        gram_cuts = np.r_[0, np.cumsum(grams.followers)][cuts]
        tables.append(_named([
            pa.array(np.full(len(shards), length, np.int32)), pa.array(shards.astype(np.int32)),
            pa.array(np.full(len(shards), number, np.int64)),
            _cut_hashes(grams.contexts * np.uint64(n_shards), cuts),
            *_cut_counts(grams.followers, cuts), _cut_hashes(grams.words, gram_cuts),
            *_cut_counts(grams.counts, gram_cuts)], _COUNTED))
    return pa.concat_tables(tables)


def _packed(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Ascending hashes as an Elias-Fano sequence of some 34 bits each. Lower bits go, so one
    hash in about four billion passes for another."""
    first, last = hashes[0], hashes[-1]
    drop = max(0, (int(last - first) // len(hashes)).bit_length() - 32)
    kept = EliasFano.of(((hashes - first) >> np.uint64(drop)).astype(np.int64))
    return {"low": kept.low, "high": kept.high, "shift": kept.shift, "first": first,
            "last": last, "drop": drop}


def _find(packed: dict[str, np.ndarray], asked: np.ndarray) -> np.ndarray:
    """The place of each asked hash among packed ones, or -1."""
    inside = (asked >= packed["first"]) & (asked <= packed["last"])
    values = np.where(inside, asked - packed["first"], np.uint64(0)) >> np.uint64(packed["drop"])
    kept = EliasFano(packed["low"], packed["high"], int(packed["shift"]))
    return np.where(inside, kept.find(values.astype(np.int64)), -1)


def _small(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a compressed byte each, and the few that need more."""
    few = zlib.compress(np.minimum(counts, 255).astype(np.uint8), 1)
    return {"few": np.frombuffer(few, np.uint8), "many": counts[counts >= 255]}


def _whole(small: dict[str, np.ndarray]) -> np.ndarray:
    counts = np.frombuffer(zlib.decompress(small["few"]), np.uint8).astype(np.int64)
    counts[counts == 255] = small["many"]
    return counts


def _build(table: pa.Table) -> pa.Table:
    """One shard from the n-grams that all slices have for it."""
    contexts, above = _numbered(_joined_hashes(table["contexts"]))
    words, last = _numbered(_joined_hashes(table["words"]))
    above = np.repeat(above, _joined_counts(table, "followers"))
    keys, slot = _numbered((above * len(words) + last).view(np.uint64))
    keys = keys.view(np.int64)
    counts = np.bincount(slot, _joined_counts(table, "counts")).astype(np.int64)
    trie, file = EliasFano.of(keys), io.BytesIO()
    parts = {"contexts": _packed(contexts), "words": _packed(words), "counts": _small(counts),
             "followers": _small(np.bincount(keys // len(words))),
             "keys": {"low": trie.low, "high": trie.high, "shift": trie.shift, "base": len(words)}}
    np.savez(file, **{f"{part}.{name}": values for part, fields in parts.items()
                      for name, values in fields.items()})
    return pa.table({"length": table["length"][:1], "shard": table["shard"][:1],
                     "n_contexts": [len(contexts)], "n": [int(counts.sum())],
                     "trie": pa.array([file.getvalue()], pa.binary())})


def _answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """How often each context asked of a shard occurs and how many words follow it, and how
    often each n-gram occurs."""
    contexts, words = (_joined_hashes(asked[c]) for c in ("contexts", "words"))
    total, kinds = np.zeros((2, len(contexts)), np.int64)
    count = np.zeros(len(words), np.int64)
    if shard.num_rows and len(words):
        held: dict[str, dict[str, np.ndarray]] = {}
        for name, values in np.load(io.BytesIO(shard["trie"][0].as_buffer())).items():
            part, field = name.split(".")
            held.setdefault(part, {})[field] = values
        keys, counts, followers = held["keys"], _whole(held["counts"]), _whole(held["followers"])
        totals = np.add.reduceat(counts, np.cumsum(followers) - followers)
        above = _find(held["contexts"], contexts)
        known = above >= 0
        total[known], kinds[known] = totals[above[known]], followers[above[known]]
        above = np.repeat(above, _joined_counts(asked, "followers"))
        known = np.flatnonzero(above >= 0)
        last = _find(held["words"], words[known])
        place = EliasFano(keys["low"], keys["high"], int(keys["shift"])).find(
            np.where(last >= 0, above[known] * keys["base"] + last, -1))
        count[known[place >= 0]] = counts[place[place >= 0]]
    cuts, gram_cuts = (np.r_[0, np.cumsum(pc.binary_length(asked[c]).to_numpy() // 6)].astype(np.int64)
                       for c in ("contexts", "words"))
    return _named([*(asked[c] for c in ("length", "shard", "slice")), *_cut_counts(total, cuts),
                   *_cut_counts(kinds, cuts), *_cut_counts(count, gram_cuts)], _ANSWERS)


def _pieces(texts: DataFrame) -> int:
    """How many slices the texts make."""
    size = texts.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    return size // SLICE + 1


def train(texts: DataFrame, order: int = 3) -> Model:
    """Learn from all of ``texts``: every n-gram of up to ``order`` words."""
    spark, n_shards = texts.sparkSession, _pieces(texts)
    folder, turns = new_work_dir(spark, "language_model"), min(PASSES, n_shards)

    def ngrams(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in documents.slices(batches, SLICE):
                yield from _by_shard(*_tokens(part.column("text")), order, n_shards, 0, turn,
                                     turns).to_batches()
        return run

    for turn in range(turns):
        save_table(texts.mapInArrow(ngrams(turn), _COUNTED).groupBy("length", "shard").applyInArrow(
            _build, "length int, shard int, n_contexts bigint, n bigint, trie binary"),
            f"{folder}/{turn}")
    shards = spark.read.parquet(*(f"{folder}/{turn}" for turn in range(turns)))
    # Each token, the ends too, is the context of one other.
    size = shards.where("length = 1").agg(F.sum("n").alias("n"),
                                          F.sum("n_contexts").alias("v")).first()
    return Model(shards, n_shards, order, size.n or 0, size.v or 0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: ``doc_id, n_tokens, n_known, train_tokens, base_score`` (add-one
    unigrams) and ``score``, the model's log10 probability of the text.

    The model discounts each count by a constant; what the n-grams of a context leave
    over goes to the shorter context, and at last to the unigrams.

    The words of a text are followed by an end, which counts as a token, so null and
    empty texts have one token. Rows that share an id count once, with the least text.
    """
    order, n_shards, n_all = model.order, model.n_shards, model.n_tokens + model.n_words + 1
    all_texts = documents.one_per_id(documents.texts(docs))
    n_slices = _pieces(all_texts)
    all_texts = all_texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)))

    def ask(table: pa.Table) -> pa.Table:
        return _by_shard(*_tokens(table["text"].combine_chunks()), order, n_shards,
                         table["slice"][0].as_py()).drop_columns(["counts", "many_counts"])

    def combine(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        tokens, sizes = _tokens(table["text"].combine_chunks())
        answers = answers.sort_by([("length", "ascending"), ("shard", "ascending")])
        for length, at, grams in _ngrams(tokens, sizes, order, n_shards):
            rows = answers.filter(pc.equal(answers["length"], length))
            totals, followers, counts = (_joined_counts(rows, c)
                                         for c in ("totals", "followers", "counts"))
            # What a context leaves over for shorter ones, and each n-gram's share of it.
            left = np.where(totals > 0, DISCOUNT * followers / np.maximum(totals, 1), 1).astype(np.float32)
            totals, left = (np.repeat(values, grams.followers) for values in (totals, left))
            shares = (np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)).astype(np.float32)
            if length == 1:
                # A token is the context of the next one, and the last end that of the first.
                seen = np.roll(totals[grams.slot], -1)
                chance = (seen + 1) / n_all
                base = np.log10(chance)
            chance[at] = shares[grams.slot] + left[grams.slot] * chance[at]
        known = sums((seen > 0).astype(np.int64), sizes)
        return pa.table([table["doc_id"], pa.array(sizes), pa.array(known),
                         pa.array(sums(base, sizes)), pa.array(sums(np.log10(chance), sizes))],
                        names=names)

    names = [field.split()[0] for field in _SCORED.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "text_scores")
    shards = model.shards.select("length", "shard", "trie").groupBy("length", "shard")
    parts = min(PARTS, n_slices)
    for part in range(parts):
        texts = all_texts.where(F.col("slice") % parts == part)
        # Both uses of the texts have the same columns, so Spark shuffles them once.
        answers = (texts.groupBy("slice").applyInArrow(ask, _GRAMS)
                   .groupBy("length", "shard").cogroup(shards)
                   .applyInArrow(_answer, _ANSWERS))
        save_table(texts.groupBy("slice").cogroup(answers.groupBy("slice"))
                   .applyInArrow(combine, _SCORED), f"{folder}/{part}")
    return spark.read.parquet(*(f"{folder}/{part}" for part in range(parts))).select(
        "doc_id", "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
