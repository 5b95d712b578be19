"""Quality classifier: ordinal cumulative-link regression on graded ratings.

One weight per hashed text feature is shared by all grades, and ordered
thresholds t1 < t2 < ... separate them: P(grade >= k) = sigmoid(w.x - tk). From
these follow the expected grade and the probability of reaching a grade, by
which documents are selected.

Features say whether a text has a word, a word beginning, or a mark between
words, and how large its shares of repeated and capital words are. The model
is fitted on a bounded sample of rated documents (``max_rated``) and then
scores every whole text.

A null or empty text has no features and gets the scores of the thresholds
alone. Without ratings every document gets the top grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from cardlens.llm.tokens import BYTE_VALUES, LOWER, Sums, chunks, rows_of, words

BUCKETS = 1 << 20
START_BYTES = 5
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
LEVELS = (0.05, 0.2, 0.5)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of all texts one after another, and how many each text has."""
    out, counts = [], []
    for _, _, data, offsets in chunks(column):
        n = len(offsets) - 1
        start, end, firsts = words(data, offsets, NOT_LETTERS)
        row = rows_of(firsts)
        sums = Sums(BYTE_VALUES[LOWER[data]])
        whole = sums.of(start, end)
        gap_end = np.append(start[1:], len(data))
        gap_end = np.minimum(gap_end, offsets[row + 1])
        found = [whole, sums.of(start, np.minimum(end, start + START_BYTES)) ^ np.uint64(1), sums.of(end, gap_end) ^ np.uint64(2)]
        keys = [(row.astype(np.int64) << 32) | (f % np.uint64(BUCKETS - 8)).astype(np.int64) for f in found]
        again = np.zeros(len(start), bool)
        again[1:] = (whole[1:] == whole[:-1]) & (row[1:] == row[:-1])
        capital = (data[start] < 91) & (data[np.minimum(start + 1, len(data) - 1)] < 91) & (end - start > 1)
        for i, marked in enumerate((again, capital)):
            share = np.bincount(row[marked], minlength=n) / np.maximum(1, np.diff(firsts))
            for j, level in enumerate(LEVELS):
                keys.append((np.flatnonzero(share > level) << 32) | (BUCKETS - 8 + 3 * i + j))
        keys = np.unique(np.concatenate(keys))
        out.append((keys & 0xFFFFFFFF).astype(np.int32))
        counts.append(np.bincount(keys >> 32, minlength=n))
    return np.concatenate([np.zeros(0, np.int32), *out]), np.concatenate([np.zeros(0, np.int64), *counts])


@dataclass
class Model:
    weights: np.ndarray  # one per feature number
    thresholds: np.ndarray  # one less than there are grades
    grades: np.ndarray

    def tails(self, feats: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """P(grade >= k) of each text for all grades but the lowest."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[feats], dtype=np.float64)])
        ends = np.cumsum(counts)
        score = total[ends] - total[ends - counts]
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit(feats: np.ndarray, counts: np.ndarray, grades: np.ndarray, steps: int = 200, rate: float = 0.1, penalty: float = 1e-4, least_texts: int = 4, deviation: float = 4.0, most_share: float = 0.1) -> Model:
    """Maximum likelihood by full-batch Adam steps, over the features that tell grades apart.

    A feature is used when the mean grade of its texts is ``deviation`` standard errors from that of all texts; the
    many others would only let the model learn chance. Features in under ``least_texts`` texts are left out, and so are
    those in over ``most_share`` of them, which would make a very short text, which lacks them, look bad.
    """
    levels, y = np.unique(grades, return_inverse=True)
    weights = np.zeros(BUCKETS, np.float32)
    if len(levels) < 2:
        return Model(weights, np.zeros(0), levels)
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    apart = (y - y.mean()) / y.std()
    texts, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for i in range(0, len(feats), 1 << 20):
        part = slice(i, i + (1 << 20))
        texts += np.bincount(feats[part], minlength=BUCKETS)
        total += np.bincount(feats[part], apart[row[part]], minlength=BUCKETS)
    telling = (texts >= least_texts) & (texts <= most_share * len(grades)) & (np.abs(total) >= deviation * np.sqrt(texts))
    kept = telling[feats]
    row = row[kept]
    used, col = np.unique(feats[kept], return_inverse=True)
    above = y[:, None] > np.arange(len(levels) - 1)[None, :]
    share = above.mean(axis=0)
    # The thresholds are the first one and positive gaps, kept as logarithms, which keeps them in order.
    t = -np.log(share / (1 - share))
    params = np.concatenate([np.zeros(len(used)), t[:1], np.log(np.maximum(np.diff(t), 1e-3))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    k = len(levels) - 1
    for step in range(1, steps + 1):
        w, gaps = params[: len(used)], np.exp(params[len(used) + 1 :])
        t = params[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, w[col], minlength=len(y))
        tail = 1 / (1 + np.exp(np.clip(t[None, :] - score[:, None], -50, 50)))
        # P(grade) is the difference of two neighbouring tails; this is the gradient of its logarithm.
        full = np.concatenate([np.ones((len(y), 1)), tail, np.zeros((len(y), 1))], axis=1)
        slope = full * (1 - full)
        at = np.arange(len(y))
        p = np.maximum(full[at, y] - full[at, y + 1], 1e-9)
        by_score = (slope[at, y] - slope[at, y + 1]) / p
        by_t = np.zeros(k + 2)
        np.add.at(by_t, y, -slope[at, y] / p)
        np.add.at(by_t, y + 1, slope[at, y + 1] / p)
        by_t = by_t[1:-1]
        up = np.concatenate([np.bincount(col, by_score[row], minlength=len(used)), [by_t.sum()], np.cumsum(by_t[::-1])[::-1][1:] * gaps]) / len(y)
        up[: len(used)] -= penalty * w
        m, v = 0.9 * m + 0.1 * up, 0.999 * v + 0.001 * up**2
        params = params + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[used] = params[: len(used)]
    return Model(weights, params[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(params[len(used) + 1 :]))]), levels)


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text: str = "text", max_rated: int = 10_000) -> Model:
    """Fit on at most ``max_rated`` documents of ``ratings`` (id, ``grade``), chosen by a hash of the id."""
    rated = ratings.where(F.col("grade").isNotNull()).select(F.col(id_col).alias("_id"), "grade").orderBy(F.xxhash64(id_col), "grade").limit(max_rated)
    found = docs.select(id_col, text).join(F.broadcast(rated), F.col(id_col) == F.col("_id")).select("grade", text)
    schema = StructType([StructField("grade", IntegerType()), StructField("features", ArrayType(IntegerType()))])

    def run(batches):
        for batch in batches:
            feats, counts = features(batch.column(text))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("grade").cast(pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(feats))], names=schema.names)

    got = found.mapInArrow(run, schema).toArrow().combine_chunks()
    if not len(got):
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(0), np.zeros(1, np.int64))
    lists = got.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    grades = got.column("grade").to_numpy()
    return fit(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), grades)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``p_top``, the probability of the highest grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in ("expected_grade", "p_top")]
    schema = StructType([*kept, StructField("expected_grade", DoubleType()), StructField("p_top", DoubleType())])

    def run(batches):
        for batch in batches:
            m = shared.value
            tails = m.tails(*features(batch.column(text)))
            expected = m.grades[0] + tails @ np.diff(m.grades)
            top = tails[:, -1] if tails.shape[1] else np.ones(len(tails))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(expected.astype(float)), pa.array(top)], names=schema.names)

    return docs.mapInArrow(run, schema)
