"""Finding words that repeat periodically within a text.

A run is a stretch of words that equals itself moved by its period, at least
twice as long as the period, and that no neighbouring word extends. Every run
holds a Lyndon word as long as its period, the longest one that starts at its
place under one of two opposite orders of the words. So there are two candidates
for each word. How far a candidate's period reaches to the right is the longest
common prefix of two suffixes: the depth of their lowest common ancestor in the
suffix tree, which a table of minima over the tree's Euler tour finds at once.
The tree of the reversed words gives the reach to the left.

Most texts hold no run. Trees are built only where a sequence of words returns
within twice its own length, which every run does all along.

Words are runs of characters other than ASCII white space, compared unchanged.
Null and empty texts have no words. Every row is a document of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cardlens.llm.tokens import BYTE_VALUES, Sums, chunks, rows_of, words

SHORTEST = 12


def repeating_stretches(values: np.ndarray, firsts: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of stretches of words that together hold every run, none longer than one text.

    A run with period q matches itself over m = length - q >= q words, and m is at least half of ``shortest``. Some
    power of two g fits m at least once and less than twice, so sequences of g words return less than 2g words later.
    """
    sums, row, steps = Sums(values), rows_of(firsts), np.zeros(len(values) + 1, np.int64)
    ends = np.repeat(firsts[1:], np.diff(firsts))
    at, g = np.arange(len(values)), 1 << (max(2, shortest // 2).bit_length() - 1)
    while len(at := at[at + g <= ends[at]]):
        key = sums.of(at, at + g)
        order = np.argsort(key, kind="stable")
        here, later = at[order[:-1]], at[order[1:]]
        # Longer sequences return only where these do.
        again = (key[order[:-1]] == key[order[1:]]) & (row[here] == row[later])
        here, later = here[again], later[again]
        close = later - here < 2 * g
        np.add.at(steps, here[close], 1)
        np.add.at(steps, later[close] + g, -1)
        at, g = np.union1d(here, later), 2 * g
    inside = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
    joint = np.append(row[1:] == row[:-1], False)
    start = np.flatnonzero(inside[1:-1] & ~(inside[:-2] & np.insert(joint[:-1], 0, False))) if len(values) else at
    end = np.flatnonzero(inside[1:-1] & ~(inside[2:] & joint)) + 1 if len(values) else at
    return start[end - start >= shortest], end[end - start >= shortest]


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1, and the common prefixes of its suffixes."""

    def __init__(self, codes: np.ndarray):
        self.codes = [*codes.tolist(), 0]
        self.kinds = int(codes.max(initial=0)) + 1
        self._build()
        self._tour()

    def _build(self) -> None:
        s, kinds, n = self.codes, self.kinds, len(self.codes)
        begin, stop, link, to = [0], [0], [0], {}
        node = edge = depth = pending = 0
        for i, c in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not depth:
                    edge = i
                key = node * kinds + s[edge]
                child = to.get(key)
                if child is None:
                    to[key] = len(begin)
                    link[unlinked] = node if unlinked else 0
                    unlinked = 0
                else:
                    first = begin[child]
                    size = stop[child] - first
                    if depth >= size:
                        node, edge, depth = child, edge + size, depth - size
                        continue
                    if s[first + depth] == c:
                        depth += 1
                        link[unlinked] = node if unlinked else 0
                        break
                    middle = len(begin)
                    begin.append(first)
                    stop.append(first + depth)
                    link.append(0)
                    begin[child] = first + depth
                    to[key], to[middle * kinds + s[first + depth]], to[middle * kinds + c] = middle, child, middle + 1
                    link[unlinked] = middle if unlinked else 0
                    unlinked = middle
                begin.append(i)
                stop.append(n)
                link.append(0)
                pending -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = i - pending + 1
        self.begin, self.stop, self.to = begin, stop, to

    def _tour(self) -> None:
        """Visit the leaves in order; keep the depth at which the tour turns between one leaf and the next."""
        n, begin, stop = len(self.codes), self.begin, self.stop
        keys = np.fromiter(self.to, np.int64, len(self.to))
        order = np.argsort(keys)
        child = np.fromiter(self.to.values(), np.int64, len(self.to))[order].tolist()
        cuts = np.searchsorted(keys[order], np.arange(len(begin) + 1) * self.kinds).tolist()
        leaves, turns, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            depth += stop[node] - begin[node]
            a, b = cuts[node], cuts[node + 1]
            if a == b:
                leaves.append(n - depth)
                turns.append(turn)
                continue
            for i in range(b - 1, a, -1):
                stack.append((child[i], depth, depth))
            stack.append((child[a], depth, turn))
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.least = [np.array(turns, np.int32)]
        while len(self.least[-1]) > (half := 1 << (len(self.least) - 1)):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        del self.to, self.begin, self.stop

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and ``b``, which differ."""
        left, right = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((right - left).astype(np.float64))[1] - 1
        found = np.empty(len(left), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][left[at]], self.least[k][right[at] - (1 << k)])
        return found


def next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the length."""
    found, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and period of every run of ``shortest`` or more, sorted by start and period."""
    n = len(codes)
    codes = np.unique(codes, return_inverse=True)[1] + 1
    tree = SuffixTree(codes)
    # The longest Lyndon word at a place ends where the next smaller suffix starts.
    starts = np.tile(np.arange(n), 2)
    ends = np.array([*next_smaller(tree.rank[:n].tolist()), *next_smaller((-tree.rank[:n]).tolist())])
    starts, ends = starts[ends < n], ends[ends < n]
    right = tree.common(starts, ends)
    back = SuffixTree(codes[::-1])
    left = back.common(n - starts, n - ends)
    period = ends - starts
    length = period + left + right
    whole = length >= np.maximum(2 * period, shortest)
    found = np.unique(np.stack([starts - left, period, length], axis=1)[whole], axis=0)
    return found[:, [0, 2, 1]]


def runs_of_texts(column: pa.Array, shortest: int = SHORTEST):
    """Runs of each text: first text, runs (start, length, period), where each text's begin, words that repeat, where each text's words begin."""
    for first, _, data, offsets in chunks(column):
        start, end, firsts = words(data, offsets)
        values = Sums(BYTE_VALUES[data]).of(start, end)
        found = [np.zeros((0, 3), np.int64)]
        for a, b in zip(*repeating_stretches(values, firsts, shortest), strict=True):
            found.append(find_runs(values[a:b], shortest) + [a, 0, 0])
        runs = np.concatenate(found)
        steps = np.zeros(len(values) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        at = np.searchsorted(runs[:, 0], firsts)
        runs[:, 0] -= np.repeat(firsts[:-1], np.diff(at))
        yield first, runs, at, np.cumsum(steps[:-1]) > 0, firsts


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and ``collapsed``.

    ``collapsed`` holds the words, joined by single spaces, without those that only repeat a run's first period.
    """
    run = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
    schema = StructType([docs.schema[id_col], StructField("runs", ArrayType(run)), StructField("collapsed", StringType())])

    def find(batches):
        for batch in batches:
            for first, runs, at, repeats, firsts in runs_of_texts(batch.column("text"), shortest):
                kept = []
                for i in range(len(at) - 1):
                    said = batch.column("text")[first + i].as_buffer().to_pybytes().split()
                    if at[i] < at[i + 1]:
                        said = [w for w, r in zip(said, repeats[firsts[i] : firsts[i + 1]].tolist(), strict=True) if not r]
                    kept.append(b" ".join(said))
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=run.names))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(kept)), lists, pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(find, schema)


def run_digests(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_runs``, the longest run (of equal ones the first, then that of the shortest period) and digests.

    ``exponent_milli`` is how often the longest run holds its period, in thousandths. ``runs_sha256`` is taken over a
    line ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs, shortest, id_col, text).withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
