"""Text measures and page frames, periodic runs, and whitening, against plain versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstream.llm import common_lines, periodic_runs, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id bigint, text string, lang string, source string, host string, runs string, "
          "frame_lines string, document string")  # the last ones clash with working names


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, source, "x", "y", "z", "d")
                                  for i, text, source in rows], SCHEMA)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k:x}é" for k in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def pages():
    """Pages whose host frames them, copies, and odd rows."""
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n\t", None), (3, "one two", "b"),
            (4, "a b c " * 40, "b"), (5, "x\n x\nx\n\nx \n" * 20, None), (None, "no id", "a")]
    menu = "HOME | News 12 | About us " + prose(1, 50)
    for i in range(10, 30):
        rows.append((i, f"{menu.replace('12', str(i))}\n{prose(i, 80)}\n{'#' * (i % 3)}", "a"))
        rows.append((i + 100, f"{menu}\n{prose(i, 10)}", "a"))
        rows.append((i + 200, f"{menu}\n{prose(i + 200, 20)} {i}", "b" if i < 20 else None))
        rows.append((i + 300, prose(7, 90), "a"))  # copies of one page
    return [*rows, rows[-1], rows[10], (900, prose(9, 60000), "b")]


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = set()
    for i, gram in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if grams[gram] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def folded(line):
    return tuple(WORD.findall(re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), line))))


def plain_frames(rows):
    held, hosts = defaultdict(set), defaultdict(set)
    for i, text, source in rows:
        if i is not None:
            hosts[source].add(text or "")
            for line in (text or "").split("\n"):
                if folded(line):
                    held[source, folded(line)].add(text)
    return {key for key, found in held.items() if len(found) > common_lines.FRAME_DOCUMENTS
            and len(found) > common_lines.FRAME_SHARE * len(hosts[key[0]])}


def test_measures_and_frames_equal_a_plain_version(spark, pages):
    frames = plain_frames(pages)
    assert frames
    expected = []
    for i, text, source in pages:
        if i is None:
            continue
        found = plain_measures(text)
        framed = sum(len(folded(line)) for line in (text or "").split("\n")
                     if (source, folded(line)) in frames)
        failed = found[0] < 50 or 100 * found[4] > 50 * found[0]
        expected.append((i, *found, framed, failed, not failed and found[0] - framed >= found[0] / 2))
    got = common_lines.judge(table(spark, pages)).drop("digest", "host", "frame_lines").collect()
    assert sorted(tuple(row) for row in got) == sorted(expected)
    assert {row[-1] for row in expected if not row[-2]} == {True, False}


def test_frames_are_cut_from_the_documents_that_stay(spark, pages):
    frames = plain_frames(pages)
    docs = table(spark, pages)
    verdict = {row["doc_id"]: row["kept"] for row in common_lines.judge(docs).collect()}
    expected = sorted((i, "\n".join(line for line in text.split("\n")
                                    if (source, folded(line)) not in frames))
                      for i, text, source in pages if verdict.get(i))
    out = common_lines.without_frames(docs)
    assert out.columns == docs.columns
    assert sorted((row["doc_id"], row["text"]) for row in out.collect()) == expected


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    n, out = len(words), []
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(24, 3 * period):
                part = words[i:i + length]
                if not any(part[k:] == part[:-k] for k in range(1, period)):
                    out.append((i, length, period))
            i = max(j, i + 1) if j == i else j + 1
    return sorted(out)


def test_runs_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    rows = [(0, None, "s"), (1, "", "s"), (2, "a " * 23, "s"), (3, "a\n" * 24, "s"),
            (4, prose(1, 40000), "s"), (None, "b " * 90, "s"), (5, "é b\t" * 3000, "s")]
    for i in range(10, 90):
        words = []
        for _ in range(rng.integers(1, 6)):
            block = [f"w{k}" for k in rng.integers(0, 4, rng.integers(1, 14))]
            words += (block * 12)[:rng.integers(1, 90)]
        rows.append((i, "  ".join(words), "s"))
    rows += [rows[20], rows[20]]
    found = periodic_runs.find_runs(table(spark, rows)).collect()
    assert len(found) == len(rows) - 1
    texts = {i: text for i, text, _ in rows}
    for row in found:
        words = WORD.findall(texts[row["doc_id"]] or "")
        runs = [tuple(run) for run in row["runs"]]
        if len(words) < 4000:
            assert runs == plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert sum(len(row["runs"]) for row in found) > 50


def test_summary_names_the_run_with_most_periods(spark):
    # 24 words with period 8, then 26 with period 8 (more periods), then an equal one.
    a, b = [f"a{k}" for k in range(8)], [f"b{k}" for k in range(8)]
    text = " ".join([*a * 3, "x", *(b * 4)[:26], "y", *(a * 4)[:26]])
    row = periodic_runs.summary(periodic_runs.find_runs(table(spark, [(1, text, "s")]))).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) \
        == (3, 25, 26, 8, 3250)


VECTORS = "vec_id bigint, embedding array<bigint>, component string"


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(400, 6)) * [900, 500, 300, 120, 60, 9]).astype(int) @ \
        rng.integers(-3, 4, (6, 6)) + 100000
    x[50:200] = x[0]
    rows = [(i, [int(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1, None, 3, 4, 5, 6], ""), (902, [], ""), (903, [1, 2], ""),
           (None, rows[0][1], "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(40), 4).toPandas()
    got = got.sort_values(["component", "vec_id"])
    values, axes = np.linalg.eigh(np.cov((x - 100000.0).T, bias=True))
    sums = x.sum(axis=0)
    assert len(got) == 1600 and set(got["n"]) == {400} and got["identity_error"].max() < 1e-9
    for k, rows in got.groupby("component"):
        plain = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(plain @ rows["whitened"])
        assert np.allclose(rows["whitened"], sign * plain, atol=1e-7)
        assert np.allclose(rows["explained"], values[-k] / values.sum(), rtol=1e-9)
        assert (rows["deviation"].to_numpy() == ((400 * x - sums) ** 2).sum(axis=1)).all()


def test_whitening_leaves_out_flat_axes_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [1.0 * i, 2.0 * i, 7.0], "") for i in range(9)],
                                 VECTORS.replace("<bigint>", "<double>"))
    assert [row["component"] for row in whitening.whiten(flat).collect()] == [1] * 9
    for rows in ([], [(1, None, "")], [(1, [4, 5], ""), (2, [4, 5], "")]):
        out = whitening.whiten(spark.createDataFrame(rows, VECTORS))
        assert out.columns == whitening.whiten(flat).columns and out.count() == 0


def test_rank_one_updates_keep_the_spectrum_exact():
    rng = np.random.default_rng(8)
    found = whitening.Spectrum.empty(12, np.int64)
    other = whitening.Spectrum.empty(12, np.int64)
    x = rng.integers(-50, 50, (300, 12)) * rng.integers(0, 2, 12)
    for k, vector in enumerate(x):
        (found if k % 3 else other).add(vector)
    found.merge(other)
    more = rng.integers(-9, 9, (500, 12))
    found.add_all(more)
    x = np.concatenate([x, more])
    scatter = np.cov(x.T, bias=True) * 800
    assert found.n == 800 and (found.sums == x.sum(axis=0)).all()
    assert np.allclose(found.basis * found.scatter @ found.basis.T, scatter, atol=1e-7)
    assert np.allclose(found.basis.T @ found.basis, np.eye(12), atol=1e-10)
