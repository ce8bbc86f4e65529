"""Language identification of texts that may mix languages.

Every language has a smoothed distribution over hashed four-byte grams. A text is
a mixture of languages that each produce whole words: expectation-maximisation
estimates their shares, and a language joins the text's set only if the
likelihood gained outweighs a penalty for the further share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.words import sums

BUCKETS = 1 << 16
UNDETERMINED = "und"
_BLANK = np.full(256, 32, dtype=np.uint8)
_BLANK[97:123] = np.arange(97, 123)
_BLANK[128:] = np.arange(128, 256)
_FOUND = "doc_id bigint, lang_pred string, score double, languages array<string>"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, hashed grams, byte offsets)`` of lower-cased texts; all that is
    not a letter is blank, and blanks part the texts."""
    spaced = documents.padded(pc.utf8_lower(texts), " ", "    ")
    data = _BLANK[documents.joined_bytes(spaced)]
    wide = np.concatenate([data, np.full(3, 32, np.uint8)]).astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return data, (grams * np.uint32(2654435761)) >> np.uint32(16), documents.offsets(spaced)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part in documents.slices(batches):
        _, grams, ends = _grams(part.column("text"))
        langs = part.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        place = np.repeat(langs.indices.to_numpy().astype(np.int64) * BUCKETS, np.diff(ends))
        found = np.bincount(place + grams, minlength=len(names) * BUCKETS)
        for name, row in zip(names, found.reshape(-1, BUCKETS), strict=True):
            counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])],
            names=["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """``names`` of the languages and their log likelihoods per hashed gram."""

    names: list[str]
    tables: np.ndarray

    def fit_shares(self, likelihood: np.ndarray, counts: np.ndarray, allowed: np.ndarray,
                   rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation for many texts at once.

        ``likelihood`` has a row per language and a column per word; ``allowed``
        marks the languages each text may use. Returns the shares (languages x
        texts) and the log likelihood of each text.
        """
        shares = allowed / allowed.sum(axis=0)
        text = np.repeat(np.arange(len(counts)), counts)
        for step in range(rounds + 1):
            joint = likelihood * shares[:, text]
            total = joint.sum(axis=0)
            if step == rounds:
                return shares, sums(np.log(np.maximum(total, 1e-300)), counts)
            joint /= np.maximum(total, 1e-300)
            shares = np.stack([sums(row, counts) for row in joint]) / counts

    def predict(self, texts: pa.Array, rounds: int = 6, penalty: float = 3.0):
        """Per text: shares of the selected languages (languages x texts; all 0
        where the text has no letters)."""
        data, grams, ends = _grams(texts)
        letter = data != 32
        starts = np.flatnonzero(letter[1:] & ~letter[:-1])  # the blank before each word
        counts = np.diff(np.searchsorted(starts, ends))
        chosen = np.zeros((len(self.names), len(texts)))
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        use = (counts > 0) & lettered
        if not use.any() or not self.names:
            return chosen
        logs = np.stack([np.add.reduceat(table[grams], starts) for table in self.tables])
        peak = logs.max(axis=0)
        kept = np.repeat(use, counts)
        likelihood, counts = np.exp(logs - peak)[:, kept], counts[use]
        logs = (logs - peak)[:, kept]
        everything = np.ones((len(self.names), len(counts)), dtype=bool)
        shares, _ = self.fit_shares(likelihood, counts, everything, rounds)
        alone = np.stack([sums(row, counts) for row in logs])
        best = alone.argmax(axis=0)
        picked = np.zeros_like(shares)
        picked[best, np.arange(len(counts))] = 1.0
        reached = alone.max(axis=0)
        order = np.argsort(-(shares + picked), axis=0, kind="stable")
        texts_left = np.arange(len(counts))
        for size in range(2, len(self.names) + 1):
            # A share of less than one word cannot pay for itself.
            texts_left = texts_left[shares[order[size - 1, texts_left], texts_left]
                                    * counts[texts_left] >= 1]
            if not len(texts_left):
                break
            allowed = np.zeros((len(self.names), len(texts_left)), dtype=bool)
            allowed[order[:size, texts_left], np.arange(len(texts_left))] = True
            words = np.repeat(np.isin(np.arange(len(counts)), texts_left), counts)
            fitted, reach = self.fit_shares(likelihood[:, words], counts[texts_left], allowed,
                                            rounds)
            better = reach > reached[texts_left] + penalty * np.log1p(counts[texts_left])
            texts_left = texts_left[better]
            picked[:, texts_left] = fitted[:, better]
            reached[texts_left] = reach[better]
        chosen[:, use] = picked
        return chosen


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``) that have both.

    The driver receives one count per language and gram: at most 65,536 rows
    for each language.
    """
    documents.ship_package(labelled.sparkSession.sparkContext.applicationId)
    rows = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
            .select("text", F.col("lang").cast("string").alias("lang")))
    found = (rows.mapInArrow(_count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    counts[found["lang"].map({name: i for i, name in enumerate(names)}).to_numpy(dtype=int),
           found["gram"].to_numpy()] = found["n"].to_numpy()
    counts[:, _grams(pa.array([""]))[1][0]] = 0  # blanks say nothing
    totals = counts.sum(axis=1, keepdims=True)
    tables = np.log((counts + smoothing) / (totals + smoothing * BUCKETS))
    tables[:, _grams(pa.array([""]))[1][0]] = 0
    return LanguageModel(names, tables)


def _identify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, UNDETERMINED], dtype=object)
        for part in documents.slices(batches, 1 << 20):
            shares = model.predict(part.column("text"))
            shares = np.concatenate([shares, np.full((1, part.num_rows), 1e-9)])
            best = shares.argmax(axis=0)
            score = np.where(best < len(model.names), shares.max(axis=0), 0.0)
            used = [names[:-1][column > 0].tolist() for column in shares[:-1].T]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.minimum(score, 1.0)), pa.array(used, pa.list_(pa.string()))],
                names=["doc_id", "lang_pred", "score", "languages"])
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``lang_pred`` with the largest share, that share as ``score``,
    and the set of ``languages`` found.

    Texts without letters (null and empty ones too), and all texts if nothing
    was learned, are ``und`` with score 0 and no languages.
    """
    return documents.texts(docs).mapInArrow(_identify(model), _FOUND)


def identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """The documents, all columns as they are, of which one language has at least
    ``least_share``; texts without letters go."""
    documents.ship_package(docs.sparkSession.sparkContext.applicationId)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in documents.slices(batches, 1 << 20):
            shares = model.predict(part.column("text").fill_null(""))
            yield part.filter(pa.array(shares.max(axis=0, initial=0.0) >= least_share))

    return docs.mapInArrow(run, docs.schema)
