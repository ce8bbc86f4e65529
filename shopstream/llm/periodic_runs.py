"""Find stretches of text that repeat with a period, such as "a b c a b c a b c".

A run is a stretch of words in which words one period apart are equal, at least three
periods and 24 words long, that no neighbouring word extends.

The words of a text go into a suffix automaton. Its states form a tree in which the path
from a prefix to the root holds all strings that end there, and every part of the path
remembers where its strings ended last. Each word in turn claims its whole path (the
``access`` of a link-cut tree, so the parts are found in logarithmic time on average): a
string whose last end lies exactly its own length back is a square, and squares
of one length at successive words are a run.

Only stretches whose every word lies in a repeated window of 16 words go that way, since
two thirds of a run's words repeat one period on: a run lies whole inside one such stretch.

Rows without a ``doc_id`` are left out, and a null text counts as an empty one, which has
no run. Repeated rows each get their row. A text is searched whole; one that repeats
throughout needs about 600 bytes of memory a word, any other about 80 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.documents import slices, texts
from shopstream.llm.exact_words import repeated_windows, span_hashes, word_spans

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A run of n words and period q has n - q of them repeated: 16 at the least.
_WINDOW = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS

_FOUND = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a word sequence: each state's suffix link and greatest
    string length, and the state of each prefix."""
    following: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for word in words:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(following)
                following.append(following[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
        last = state
        prefixes.append(state)
    return link, length, prefixes


class _LastEnds:
    """The automaton's tree as a link-cut tree whose paths know where they ended last.

    Each preferred path is a splay tree ordered by depth. All strings of a path
    have the same last end, kept at the root of its splay tree. The automaton's root, which holds no string, is
    left out.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.up = [above if above > 0 else -1 for above in link]
        self.length = length
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        above = up[node]
        top = up[above]
        if left[above] == node:
            moved = left[above] = right[node]
            right[node] = above
        else:
            moved = right[above] = left[node]
            left[node] = above
        if moved >= 0:
            up[moved] = above
        up[above] = node
        up[node] = top
        if top >= 0:
            if left[top] == above:
                left[top] = node
            elif right[top] == above:
                right[top] = node

    def _splay(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        top = node
        while True:
            above = up[node]
            if above < 0 or (left[above] != node and right[above] != node):
                break
            top = above
            higher = up[above]
            if higher >= 0 and (left[higher] == above or right[higher] == above):
                top = higher
                self._rotate(above if (left[higher] == above) == (left[above] == node) else node)
            self._rotate(node)
        self.end[node] = self.end[top]

    def claim(self, node: int, position: int) -> list[int]:
        """Let all strings on the path from ``node`` up end at ``position``; returns the
        distances to their last ends that equal a string's own length."""
        up, right, end, length = self.up, self.right, self.end, self.length
        squares, below = [], -1
        while node >= 0:
            self._splay(node)
            deeper, above, before = right[node], up[node], end[node]
            if deeper >= 0:
                end[deeper] = before
            right[node] = below
            if before >= 0:
                distance = position - before
                if (length[above] if above >= 0 else 0) < distance <= length[node]:
                    squares.append(distance)
            below, node = node, above
        end[below] = position
        return squares


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of a word sequence, in that order."""
    link, length, prefixes = _automaton(words)
    tree = _LastEnds(link, length)
    found = []
    ends: dict[int, list[int]] = {}  # per period, the first and last end of its latest squares

    def close(period: int, first: int, last: int) -> None:
        total = last - first + 2 * period
        if total >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.append((first - 2 * period + 1, total, period))

    for position, state in enumerate(prefixes):
        for period in tree.claim(state, position):
            latest = ends.get(period)
            if latest and latest[1] == position - 1:
                latest[1] = position
                continue
            if latest:
                close(period, *latest)
            ends[period] = [position, position]
    for period, latest in ends.items():
        close(period, *latest)
    return sorted((start, total, period) for start, total, period in found)


def _stretches(repeated: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ends of the longest stretches of marked words in one text."""
    marks = np.where(repeated, text + 1, 0)
    edges = np.flatnonzero(np.diff(marks, prepend=0, append=0))
    for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if marks[start] and stop - start >= LEAST_WORDS:
            yield start, stop


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, size=1 << 20):
        data, starts, ends, text_ends = word_spans(rows.column("text"))
        text = np.searchsorted(text_ends, starts, side="right")
        words = span_hashes(data, starts, ends)
        first = np.searchsorted(text, np.arange(rows.num_rows))
        runs: list[list] = [[] for _ in range(rows.num_rows)]
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, stop in _stretches(repeated_windows(words, text, _WINDOW), text):
            numbers = np.unique(words[start:stop], return_inverse=True)[1].tolist()
            for begin, length, period in runs_of(numbers):
                runs[text[start]].append((start + begin - int(first[text[start]]), length, period))
                dropped[start + begin + period] += 1
                dropped[start + begin + length] -= 1
        kept = np.cumsum(dropped[:-1]) == 0
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(runs, pa.list_(_RUN)),
             _joined(data, starts[kept], ends[kept], text[kept], rows.num_rows)],
            ["doc_id", "runs", "collapsed"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray,
            n: int) -> pa.Array:
    """The words of each text with one space between them."""
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    marks[starts] += 1
    marks[np.minimum(ends + 1, len(data))] -= 1  # one blank behind each word goes with it
    taken = np.cumsum(marks[:-1]) > 0
    out = data.copy()
    out[ends] = 32
    last = np.ones(len(starts), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    taken[ends[last]] = False
    sizes = np.bincount(text, weights=ends - starts + ~last, minlength=n).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(bounds), pa.py_buffer(out[taken])) \
        .cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and ``collapsed``: the words that are
    left when of each run only the first period stays, joined by single spaces."""
    return texts(docs).mapInArrow(_search, _FOUND)


def _stronger(a: Column, b: Column) -> Column:
    """Order two runs: more periods first, compared exactly, then earlier and shorter ones."""
    ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
    return (F.when(ours != theirs, F.signum(theirs - ours))
            .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
            .otherwise(F.signum(a["period"] - b["period"])).cast("int"))


def summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and SHA-256 digests of
    all runs (as ``start,length,period`` lines) and of the collapsed text."""
    best = F.try_element_at(F.array_sort("runs", _stronger), F.lit(1))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
