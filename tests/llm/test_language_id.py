"""Scoring of languages against a plain sum, also for long texts and many languages."""

import tracemalloc

import numpy as np
import pytest

from cardlens.llm import language_id


@pytest.mark.parametrize("cells", [1, 7, 64, 1 << 22])
def test_likelihoods_equal_a_plain_sum(monkeypatch, cells):
    monkeypatch.setattr(language_id, "CHUNK_CELLS", cells)
    matrix = np.random.default_rng(1).random((language_id.BUCKETS, 3)).astype(np.float32)
    texts = ["one", "", None, "a much longer text, with signs", "é", "one"]
    for _, starts, _, found in language_id.ngrams(texts):
        want = [sum(matrix[b[start:end]].astype(float).sum(axis=0) for b in found) for start, end in zip(starts, starts[1:])]
        assert np.allclose(language_id.log_likelihoods(starts, found, matrix), want)


def test_memory_follows_neither_length_nor_languages():
    matrix = np.zeros((language_id.BUCKETS, 100), np.float32)
    text = "word " * 800_000
    language_id.letters()
    tracemalloc.start()
    for _, starts, _, found in language_id.ngrams([text]):
        language_id.log_likelihoods(starts, found, matrix)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000


def test_repeated_rows_and_clashing_columns(spark):
    # The texts are made up for this test.
    rows = [("the cat and the dog", "en", 1.5), ("le chat et le chien", "fr", None), ("12", None, 0.0), ("the cat and the dog", "en", 1.5)]
    docs = spark.createDataFrame(rows, "text string, lang string, score double").repartition(2)
    got = language_id.predict(docs, language_id.train(docs)).collect()
    assert sorted((r.text, r.lang_pred) for r in got) == sorted((t, lang or "und") for t, lang, _ in rows)
    assert all(0 <= r.score <= 1 for r in got)
