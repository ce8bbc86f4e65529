"""The corpus operators against plain versions, on made-up texts with odd rows among them."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import (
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
from shopstream.llm.elias_fano import EliasFano
from shopstream.llm.words import block_hashes
from shopstream.session import new_work_dir, path_exists
from shopstream.sources.stores import save_table

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "spans string, rank string, mark string")  # the last three clash with working names


def words(seed, n, kinds=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds):x}q" for _ in range(n)]


def frame(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), "s", len(t or ""), "x", "y", "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a line that many share, and odd texts."""
    base, line = words(1, 120), " ".join(words(2, 40))
    out = [None, "", " \n", "?!", "ab", "same few words", "Same FEW words", "é" * 150, "xy " * 900]
    out += [" ".join(base)] * 3
    for i in range(12):
        near = list(base)
        for k in range(i):
            near[7 * k + 3] = f"edit{i}x{k}"
        out.append(" ".join(near))
        out.append(" ".join(words(50 + i, 30)) + "\n" + line + "\n" + " ".join(words(90 + i, 30)))
    return [*out, " ".join(words(5, 20000))]


@pytest.mark.parametrize("contexts", [4096, 2])
def test_repeated_strings_are_cut_as_a_plain_scan_cuts_them(spark, texts, monkeypatch, contexts):
    monkeypatch.setattr(repeated_spans, "SHARD_CONTEXTS", contexts)
    found = {r.doc_id: r for r in repeated_spans.without_repeats(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert len(found) == len(texts)


@pytest.mark.parametrize("cell", [1000, 2])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, cell):
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_token_files_and_sequences_hold_the_library_ids(spark, texts):
    texts = [*texts, "a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b"]
    docs, path = frame(spark, texts), new_work_dir(spark, "token_test")
    plain = Tokenizer.from_file(tokens.default_file())
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    token_files.write_token_store(docs, path, tokens.default_file())
    start = 0
    for row in token_files.read_token_store(spark, path).orderBy("doc_id").collect():
        own = ids[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own))
        start += len(own)
    pieces = packing.pack(packing.token_pieces(docs, tokens.default_file())).collect()
    assert start == sum(p.length for p in pieces) == sum(map(len, ids))
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length]) == p.ids_crc32
    assert max(end.values()) <= 2048 and len(end) <= math.ceil(start / 2048) + 1


def test_languages_of_plain_and_mixed_texts(spark):
    speech = {"aa": ["thing", "other", "weather", "that"], "bb": ["queso", "llama", "quinto", "pollo"]}
    rng, rows, langs = random.Random(3), [], {}
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        rows.append(" ".join(rng.choices(speech[lang], k=30)))
        langs[i] = lang if i < 40 else None
    both = " ".join(rng.choices(speech["aa"], k=40) + rng.choices(speech["bb"], k=25))
    docs = frame(spark, [*rows, both, None, "", "123 !?"], langs)
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] and found[i].languages == [("aa", "bb")[i % 2]]
               for i in range(60))
    assert found[60].lang_pred == "aa" and set(found[60].languages) == {"aa", "bb"}
    assert 0.5 < found[60].score < 0.75
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (61, 62, 63))


def test_quality_is_learned_for_documents_without_labels(spark):
    rows = [" ".join(words(i, 40)) + (" $$$ ###" * 8 if i % 3 == 0 else ".") for i in range(150)]
    docs = frame(spark, [*rows, None])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(100)] + [(None, 1), (101, None)],
                                   "doc_id bigint, quality int")
    found = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    held_out = range(100, 150)
    assert min(found[i] for i in held_out if i % 3) > max(found[i] for i in held_out if not i % 3)
    assert 0 <= found[150] <= 1


def test_fingerprints_add_up_over_paragraphs(spark):
    a, b = "\n".join(" ".join(words(i, 12)) for i in range(8)), " ".join(words(99, 90))
    turned = "\n".join(reversed(a.split("\n")))
    docs = frame(spark, [a, turned, a, b, None, ""])
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    assert rows[4].fingerprint == rows[5].fingerprint and rows[0].near_next == 1
    assert rows[0].near_edited > 0.5 > rows[2].near_next
    edited = b[:len(b) - len(b) // 4]
    assert rows[3].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_paragraphs_are_put_in_and_taken_out_of_fingerprints(spark):
    rows = spark.createDataFrame([("one two three four five\n\nsix", "seven eight",
                                   "one two three four five\nseven eight\n\nsix")],
                                 "text string, part string, whole string")
    for name in rows.columns:
        rows = fingerprints.with_fingerprint(rows, name, f"{name}_mark")
    text, part, whole = (F.col(f"{name}_mark") for name in ("text", "part", "whole"))
    assert rows.select(fingerprints.with_paragraphs(text, part) == whole,
                       fingerprints.without_paragraphs(whole, part) == text,
                       fingerprints.without_paragraphs(whole, text) == part).first() == (
        True, True, True)


@pytest.mark.parametrize("n", [1, 2, 40])
def test_edited_texts_take_the_start_of_the_next_document(spark, n):
    rows = [None if i == 7 else " ".join(words(i, i * 5 % 60)) for i in range(n)]
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(frame(spark, rows)).collect()}
    texts = [row or "" for row in rows]
    assert len(found) == n
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + texts[(i + 1) % n][:quarter]
        assert (found[i].n_chars, found[i].edited_sha256) == (
            len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_fingerprints_stay_alike_when_a_word_is_put_in(spark):
    text = " ".join(words(98, 400))
    docs = frame(spark, [text, f"first {text}"])
    assert all(r.near_next > 0.9 for r in fingerprints.edited_fingerprints(docs).collect())


def test_license_notices_are_found_within_texts(spark):
    filler = " ".join(words(4, 60))
    docs = frame(spark, [f"{filler}\n{text}\n{filler}" for _, text in licenses.TEMPLATES]
                 + [filler, None, "", "Released under the"])
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found >= {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)}
    assert max(i for i, _ in found) < len(licenses.TEMPLATES)


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of "
           "the GNU {}General Public License as published by the Free Software Foundation; either "
           "version {} of the License, or (at your option) any later version.")
    bsd = licenses._BSD + licenses._BSD_CLAUSES
    rows = [(gnu.format("", 2), {"GPL-2.0"}), (gnu.format("", 3), {"GPL-3.0"}),
            (gnu.format("Lesser ", 3), {"LGPL-3.0"}), (gnu.format("Lesser ", "2.1"), {"LGPL-2.1"}),
            (gnu.format("Affero ", 3), {"AGPL-3.0"}),
            (gnu.format("", 2) + "\n" + gnu.format("Lesser ", 3), {"GPL-2.0", "LGPL-3.0"}),
            (bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHORS", {"BSD-2-Clause"}),
            (bsd + "3. Neither the name of the holder may be used", {"BSD-3-Clause"}),
            ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
             "License.", {"CC-BY-SA-4.0"}),
            ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported "
             "License.", {"CC-BY-NC-3.0"}),
            ("The figures are available under CC BY 4.0.", {"CC-BY-4.0"}),
            (licenses._ISC + ", provided that the above copyright notice and this permission notice "
             "appear in all copies.", {"ISC"}),
            ("Licensed under CC0 1.0.", {"CC0-1.0"})]
    found = licenses.find_licenses(frame(spark, [text for text, _ in rows])).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(rows))] == [x for _, x in rows]


def test_reordered_benchmark_passages_are_leaks(spark):
    item, filler = words(7, 40), words(8, 200)
    turned = filler[:50] + item[20:] + filler[50:90] + item[:20] + filler[90:]
    docs = frame(spark, [" ".join(x) for x in (filler, turned, filler + item, filler + item[:8])] + [None])
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (None, "x"), (7, "")],
                                      "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, r.coverage, r.tiles)
             for r in contamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: (5, 1.0, 2), 2: (5, 1.0, 1)}
    left = contamination.without_leaks(docs.where("doc_id is not null"), benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 3, 4}


def test_tiles_are_those_of_a_plain_greedy_search():
    rng = random.Random(4)
    for kinds in (1, 2, 3, 8) * 8:
        item, text = ([rng.randrange(kinds) for _ in range(rng.randrange(5, 40))] for _ in "ab")
        used, expected = (set(), set()), []
        while True:
            best = (-4, 0, 0)
            for i in range(len(item)):
                for t in range(len(text)):
                    n = 0
                    while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                           and i + n not in used[0] and t + n not in used[1]):
                        n += 1
                    best = min(best, (-n, i, t))
            if best[0] == -4:
                break
            expected.append((best[1], best[2], -best[0]))
            for taken, start in zip(used, best[1:], strict=True):
                taken.update(range(start, start - best[0]))
        hashes = (np.array(x, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7)
                  for x in (item, text))
        assert contamination.tile(*hashes) == expected


def test_words_repeated_over_and_over_need_little_memory():
    items = contamination.Items.of([3], ["la " * 2000])
    tracemalloc.start()
    assert items.leaks(pa.array(["la " * 8000, "la la"]), 0.5) == [(0, 3, 1.0, 1, 2000)]
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_anchors_go_before_texts_are_compared(spark, monkeypatch):
    left = []

    def save(rows, path):
        if path.endswith("/strings"):
            left.append(path_exists(spark, path.removesuffix("strings") + "anchors"))
        return save_table(rows, path)

    monkeypatch.setattr(repeated_spans, "save_table", save)
    passage = " ".join(words(5, 40))
    found = repeated_spans.repeated_spans(frame(spark, [passage, "x " + passage]))
    assert {r.doc_id for r in found.collect()} == {1} and left and not any(left)


@pytest.fixture
def compared(monkeypatch):
    """How many strings went on to be matched between shards, for each run."""
    found = []

    def save(rows, path):
        out = save_table(rows, path)
        if "string_a" in out.columns:
            found.append(out.where("string_a is not null").count())
        return out

    monkeypatch.setattr(repeated_spans, "save_table", save)
    return found


def test_long_repetitions_dont_crowd_one_anchor(spark, monkeypatch, compared):
    monkeypatch.setattr(repeated_spans, "SHARD_CONTEXTS", 50)
    # Made-up texts: each repeats a word of its own and then one that all of them repeat.
    docs = frame(spark, [f"{word} " * 20 + "the " * 60 for word in words(6, 40)])
    found = repeated_spans.without_repeats(docs).collect()
    assert compared == [0]
    assert all(r.n_removed >= 140 for r in found)


def test_a_common_phrase_doesnt_crowd_one_anchor(spark, monkeypatch, compared):
    monkeypatch.setattr(repeated_spans, "SHARD_CONTEXTS", 10)
    phrase = " ".join(words(7, 9))  # under 60 bytes, so no string of 100 bytes repeats
    docs = frame(spark, [" ".join([*words(100 + i, 30), phrase, *words(200 + i, 30)])
                         for i in range(40)])
    found = repeated_spans.without_repeats(docs).collect()
    assert compared == [0]
    assert all(r.n_removed == 0 for r in found)


def test_many_repeated_anchors_take_little_memory_of_the_driver(spark):
    counted = spark.range(900_000).select(F.xxhash64("id").alias("anchor"),
                                          (1 + F.col("id") % 3 % 2).alias("n"))
    tracemalloc.start()
    sieve = repeated_spans._sieve(counted)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20
    anchors = np.array([r.anchor for r in counted.where("n > 1").collect()]).view(np.uint64)
    bits = np.unique(anchors >> np.uint64(64 - repeated_spans.SIEVE_BITS)).astype(np.int64)
    assert np.array_equal(np.flatnonzero(np.unpackbits(sieve, bitorder="little")), bits)


def test_language_model_counts_exactly_and_beats_single_words(spark):
    rng = random.Random(9)
    rows = [" ".join(x for _ in range(30) for x in rng.choice(["A b c", "d e f", "g h i"]).split())
            for _ in range(60)] + [None, "never seen"]
    docs = frame(spark, rows)
    model = language_model.train(documents.texts(docs).where("doc_id < 50"))
    found = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    texts = [(t or "").lower().split() + [None] for t in rows]
    seen = Counter(w for t in texts[:50] for w in t)
    total = sum(seen.values())
    for i, text in enumerate(texts):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(text), sum(seen[w] > 0 for w in text), total)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score <= 0
    assert all(found[i].score > found[i].base_score + 10 for i in range(50, 60))


def test_language_model_keeps_every_ngram(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE", 2000)  # several slices and shards
    rng = random.Random(3)
    rows = [" ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(40)) for _ in range(80)]
    docs = frame(spark, rows)
    model = language_model.train(documents.texts(docs).where("doc_id < 60"))
    assert model.n_shards > 3
    found = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    texts = [[None, *row.split(), None] for row in rows]
    counts, followers = Counter(), Counter()
    for text in texts[:60]:
        counts.update((w,) for w in text[1:])
        for n in (2, 3):
            counts.update(tuple(text[i:i + n]) for i in range(len(text) - n + 1))
    followers.update(gram[:-1] for gram in counts)
    total, kinds = sum(n for g, n in counts.items() if len(g) == 1), followers[()]

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + kinds + 1)
        above, lower = counts[gram[:-1]], chance(gram[1:])
        return lower if not above else (max(counts[gram] - 0.75, 0)
                                        + 0.75 * followers[gram[:-1]] * lower) / above

    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(text[max(0, j - 2):j + 1])))
                                             for j in range(1, len(text))), rel=1e-5)


def test_a_language_model_takes_few_bytes_an_ngram():
    kinds = np.random.default_rng(5).zipf(1.3, 200_000).astype(np.uint64) % np.uint64(20_000)
    rows = language_model._by_shard(language_model.mix(kinds + np.uint64(1)), np.array([len(kinds)]), 3, 1, 0)
    for i in range(rows.num_rows):
        asked = rows.slice(i, 1)
        trie = language_model._build(asked)["trie"][0].as_py()
        assert len(trie) < len(asked["words"][0].as_py())  # six bytes for each n-gram


def test_ngrams_take_few_bytes_between_tasks():
    tokens = language_model.mix(np.random.default_rng(5).zipf(1.3, 50_000).astype(np.uint64))
    rows = language_model._by_shard(tokens, np.array([len(tokens)]), 3, 9, 0)
    n = len({*zip(np.roll(tokens, 1).tolist(), tokens.tolist(), strict=True)})
    n += len({*zip(np.roll(tokens, 2)[1:].tolist(), np.roll(tokens, 1)[1:].tolist(),
                   tokens[1:].tolist(), strict=True)})
    assert sum(column.nbytes for column in rows.columns) < 15 * n


def test_places_are_ordered_by_all_bits():
    rng = np.random.default_rng(2)
    for values in (rng.integers(0, 1 << 64, 5000, dtype=np.uint64), rng.integers(0, 9, 5000, dtype=np.uint64),
                   np.uint64(1 << 63) + rng.integers(0, 99, 5000, dtype=np.uint64), np.zeros(0, np.uint64)):
        assert (language_model._order(values) == np.argsort(values, kind="stable")).all()


def test_block_hashes_tell_words_apart():
    texts = ["a", "A b", "", "abcdefgh abcdefghi", "abcdefgh\0 x" + "y" * 40, "x" + "y" * 39 + " b\tabcdefghi"]
    hashes, counts = block_hashes(pa.array(texts))
    written = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(hashes.tolist())) == len(set(written))
    assert len(set(zip(written, hashes.tolist(), strict=True))) == len(set(written))


def test_elias_fano_finds_values_that_crowd_together():
    values = np.r_[np.arange(0, 4000, 2), np.arange(1, 50) << 30]
    asked = np.r_[values, values + 1, -1]
    assert (EliasFano.of(values).find(asked)
            == np.r_[np.arange(len(values)), np.full(len(values) + 1, -1)]).all()


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(1)
    for top in (10, 5000, 1 << 45):
        values = np.unique(rng.integers(0, top, 3000))
        asked = np.concatenate([values, values + 1, [0, top * 2]])
        place = np.searchsorted(values, asked)
        hit = (place < len(values)) & (values[np.minimum(place, len(values) - 1)] == asked)
        assert (EliasFano.of(values).find(asked) == np.where(hit, place, -1)).all()
    assert (EliasFano.of(values[:0]).find(asked) == -1).all()


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, []).where("doc_id is not null")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    model = language_model.train(documents.texts(docs))
    path = new_work_dir(spark, "token_test")
    token_files.write_token_store(docs, path, tokens.default_file())
    for result in (repeated_spans.without_repeats(docs), language.identify(docs, language.train(docs)),
                   quality.score(docs, quality.train(docs, labels)),
                   fingerprints.edited_fingerprints(docs), near_duplicates.near_duplicates(docs),
                   token_files.read_token_store(spark, path), licenses.find_licenses(docs),
                   language_model.score(docs, model), contamination.find_leaks(docs, benchmark),
                   packing.pack(packing.token_pieces(docs, tokens.default_file()))):
        assert result.count() == 0


def test_sketches_never_rule_out_a_link():
    random = np.random.default_rng(3)
    size = near_duplicates.SKETCH
    for n in (5, 100, size, 20 * size):
        pool = np.unique(random.integers(0, 1 << 32, 2 * n, dtype=np.uint32))
        base = np.sort(random.choice(pool, n, replace=False))
        others = []
        for kept in np.linspace(0.3, 1, 30):
            mine = random.choice(base, max(int(kept * n), 1), replace=False)
            others.append(np.union1d(mine, random.choice(pool, n // 20)))
        shared = np.array([len(np.intersect1d(base, o)) for o in others])
        linked = 100 * shared >= 75 * np.array([len(np.union1d(base, o)) for o in others])
        found = near_duplicates.possible_links(base[:size], [o[:size] for o in others], 75)
        assert not (linked & ~found).any()
        if n < size // 2:
            assert (linked == found).all()


def test_links_inside_a_mixed_bucket_are_all_found(spark):
    """A chain of texts, each like the next only, and one that resembles none enough."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 12:i * 12 + 200]) for i in range(8)]
    texts.append(" ".join(words[:110] + [f"x{i}" for i in range(90)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**dict.fromkeys(range(8), 0), 8: 8}


def test_similarities_below_the_bands_are_refused(spark):
    with pytest.raises(ValueError, match="75"):
        near_duplicates.near_duplicates(frame(spark, ["a b c"]), percent=50)
