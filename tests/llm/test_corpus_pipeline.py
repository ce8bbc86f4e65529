"""The stages that prepare documents for training, on made-up rows with odd ones among them."""

import corpus_pipeline
import pytest
from test_corpus_operators import SCHEMA, words

COLUMNS = [part.split()[0] for part in SCHEMA.split(",")]


def rows_of(texts):
    return [(i, text, "en", "s", len(text or ""), "x", "y", "z") for i, text in texts]


@pytest.fixture(scope="module")
def docs(spark):
    shared = " ".join(words(3, 60))
    texts = [(i, " ".join(words(10 + i, 80))) for i in range(6)]
    texts += [(7, texts[0][1])] * 3 + [(8, f"{texts[1][1]} {shared}")] * 3 + [(9, shared)]
    texts += [(10, None), (11, ""), (None, "no id"), (12, f"{shared} {texts[2][1][:50]}")]
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_repeated_rows_are_not_multiplied(spark, docs, stage):
    out = stage(spark, docs, None)
    assert out.columns == COLUMNS
    kept = [row["doc_id"] for row in out.collect()]
    assert kept.count(8) == 3 and len(set(kept) - {8}) == len([i for i in kept if i != 8])


def test_passages_are_cut_and_counted_anew(spark, docs):
    rows = {row["doc_id"]: row for row in
            corpus_pipeline.remove_repeated_passages(spark, docs, None).collect()}
    assert 7 not in rows and 9 not in rows and {10, 11} <= set(rows) and None not in rows
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())
    assert rows[0]["text"] == " ".join(words(10, 80)) and len(rows[8]["text"]) < 700


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:3]])
def test_an_empty_table_stays_empty(spark, docs, stage):
    out = stage(spark, docs.limit(0), None)
    assert out.columns == COLUMNS and out.count() == 0
