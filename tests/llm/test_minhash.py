"""Near copies by MinHash against all pairs of full sets. All texts are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from cardlens.llm import minhash

A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = (text or "").translate(A_Z).encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_hand(rows, width, percent):
    """Set size and smallest linked id of each (id, text); a null id comes last."""
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0]))
    sets, group = [shingles(t, width) for _, t in rows], list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    return [(r[0], len(s), rows[g][0], g == i) for i, (r, s, g) in enumerate(zip(rows, sets, group, strict=True))]


def edited(r, words, changes):
    words = list(words)
    for _ in range(changes):
        words[r.randrange(len(words))] = r.choice("xyz") * r.randint(1, 9)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Families of near copies with more and more edits, short texts, equal texts in other case, and odd ones."""
    r = random.Random(11)
    made = []
    for _ in range(25):
        words = ["".join(r.choices("abcdeé", k=r.randint(2, 7))) for _ in range(r.choice([6, 30, 150, 600]))]
        made += [edited(r, words, r.randint(0, 1 + len(words) // 25)) for _ in range(r.randint(1, 12))]
        made.append("\n".join(words).upper())
    r.shuffle(made)
    return [*made, "", None, " \t", "one", "One", "one two", "one  two", "two one", "É", "é", "word " * 30_000, "word " * 29_000]


def ordered(found):
    return sorted(found, key=lambda r: [(v is None, v) for v in r])


@pytest.mark.parametrize(("width", "percent"), [(4, 80), (5, 80), (3, 90)])
def test_groups_equal_all_pairs(spark, texts, width, percent):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*x, 1, "clash") for x in rows], "doc_id long, text string, id int, key string").repartition(4)
    got = minhash.near_copies(docs, width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert ordered(map(tuple, got.collect())) == ordered(groups_by_hand(rows, width, percent))


def test_shared_and_missing_ids(spark, texts):
    rows = [*enumerate(texts[:40]), (3, texts[50]), (3, texts[3]), (None, texts[5]), (None, texts[60])]
    got = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert ordered(map(tuple, got.collect())) == ordered(groups_by_hand(rows, 4, 80))


def test_large_bands_and_regions_give_the_same(spark, texts, monkeypatch):
    rows = list(enumerate(texts))
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 3)
    monkeypatch.setattr(minhash, "REGION_DOCS", 4)
    got = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert ordered(map(tuple, got.collect())) == ordered(groups_by_hand(rows, 4, 80))


def test_blocks_bring_every_two_groups_together(spark):
    r = random.Random(2)
    rows = [(k, i, r.choice([1, 1, 1, 2, 3, 4, 5])) for k in (1, 2) for i in range(60)] + [(3, i, i) for i in range(9)]
    tasks = {}
    for t in minhash.in_blocks(spark.createDataFrame(rows, "key long, id long, group long"), 10).collect():
        tasks.setdefault(t["task"], []).append((t["id"], t["group"]))
    assert max(map(len, tasks.values())) < 50
    met = {p for rows in tasks.values() for p in itertools.permutations(rows, 2)}
    for (ka, a, ga), (kb, b, gb) in itertools.combinations(rows, 2):
        assert ka != kb or ga == gb or ((a, ga), (b, gb)) in met


def test_few_links_are_missed(spark):
    assert max(sum(minhash.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(m)) for n, m in minhash.agreements_needed(80)) < 1e-5
    assert (1 - 0.8**minhash.ROWS) ** minhash.BANDS < 1e-5
    values = np.random.default_rng(1).integers(0, 2**63, 9000).astype(np.uint64)
    a, b = minhash.signatures(np.concatenate([np.sort(values[:8000]), np.sort(values[1000:])]), np.array([0, 8000, 16000]))
    assert abs((a == b).mean() - 7 / 9) < 0.15


def test_empty_table(spark, texts):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert minhash.near_copies(docs.where("false")).count() == 0
    assert ordered(map(tuple, minhash.near_copies(docs).collect())) == [(1, 1, 1, True), (2, 0, 2, True)]
