"""Weighted drawing against a plain version of the same rules. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cardlens.llm import importance

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    said = WORDS.findall((text or "").encode().lower())
    return said, [zlib.crc32(f) % 10_000 for f in [*said, *(b" ".join(p) for p in zip(said, said[1:]))]]


def drawn_by_hand(docs, target, percent, min_words):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n_source, n_target = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        said, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_source / ((source[b] + 1) * n_target))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([len(said) >= min_words, doc_id, len(found), weight, score])
    able = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1] is not None, r[1]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return [(*r[1:], ranks.get(id(r))) for r in rows]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocabulary = [*"abcdefghij", "Über", "straße", "数据", "l" * 70, "it's", "x-1"]
    texts = [" ".join(r.choices(vocabulary, k=r.choice([3, 19, 20, 60]))) for _ in range(300)]
    return [*enumerate([*texts, None, "", "... !", "word " * 50_000, "数据" * 40_000]), (None, "a b " * 20), (7, texts[0]), (7, texts[0])]


def ordered(found):
    return sorted(found, key=lambda r: [(v is not None, v) for v in r])


def test_draw_equals_plain_version(spark, rows):
    target = ["a b c Über", "Straße 数据 a b", None]
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id long, text string, rank int, key string").repartition(5)
    got = importance.draw(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert ordered(map(tuple, got.collect())) == ordered(drawn_by_hand(rows, target, 40, 20))


def test_equal_rows_take_different_ranks(spark):
    docs = spark.createDataFrame([(1, "a " * 30)] * 100, "doc_id long, text string")
    ranks = [r["rank"] for r in importance.draw(docs, docs.select("text"), percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 51)) and ranks.count(None) == 50


def test_empty_tables_draw_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = docs.where("false")
    assert importance.draw(none, docs).count() == 0
    assert importance.draw(docs, none).where("rank is not null").count() > 0
    assert importance.draw(docs, docs, min_words=10**6).where("rank is not null").count() == 0
