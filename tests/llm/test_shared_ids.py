"""Every text counts, also where documents share an id or have none. All texts are made up for the tests."""

import random

import pytest

from cardlens.llm import decontamination, jaccard_join, repeated_bytes, repeated_passages


def passage(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdef") for _ in range(5)) for _ in range(n))


A, B = passage(1, 80), passage(2, 60)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, A), (1, B), (None, A), (None, A), (2, A), (2, A), (3, None), (3, "")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_order(*expected):
    return sorted(expected, key=repr)


def test_repeats(docs):
    size = len(A)
    found = repeated_bytes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed")
    assert rows(found) == in_order((None, size, 0), (None, size, size), (1, size, size), (1, len(B), 0), (2, size, size), (3, 0, 0))
    found = repeated_passages.remove_passages(docs).select("doc_id", "n_words", "n_removed")
    assert rows(found) == in_order((None, 80, 0), (None, 80, 80), (1, 80, 80), (1, 60, 0), (2, 80, 80), (3, 0, 0))


def test_similar_groups(docs):
    assert rows(jaccard_join.similar_groups(docs)) == in_order((None, 76, 1), (None, 76, 1), (1, 76, 1), (1, 56, 1), (2, 76, 1), (3, 0, 3))


def test_benchmark_hits(spark, docs):
    items = spark.createDataFrame([(7, " ".join(B.split()[10:22]))], "item_id long, text string")
    found = decontamination.benchmark_hits(docs, items).selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',')")
    assert rows(found) == in_order((None, 80, 0, ""), (None, 80, 0, ""), (1, 80, 0, ""), (1, 60, 12, "7"), (2, 80, 0, ""), (3, 0, 0, ""))
