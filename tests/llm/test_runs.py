"""Periodic runs against brute force over all periods. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from cardlens.llm import runs


def runs_by_hand(words, shortest):
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smaller = any(part[p:] == part[:-p] for p in range(1, q))
            if len(part) >= max(2 * q, shortest) and not smaller:
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    made = ["", None, " \t\n", "one", "a b " * 6, "a b " * 5, "É é\n" * 9 + "É", "x " * 13, "\N{NO-BREAK SPACE}a " * 12]
    for _ in range(120):
        words = r.choices("abc"[: r.randint(1, 3)] if r.random() < 0.5 else [str(i) for i in range(40)], k=r.randint(5, 80))
        at, q = r.randrange(len(words)), r.randint(1, 15)
        for i in range(at + q, min(len(words), at + r.randint(2, 5) * q)):
            words[i] = words[i - q]
        made.append("  ".join(words))
    return made


def expected(text, shortest=12):
    words = (text or "").encode().split()
    found = runs_by_hand(words, shortest)
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_runs_equal_brute_force(spark, texts):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (4, texts[4], None, 0), (None, texts[5], "", 1)], "doc_id long, text string, id string, runs int").repartition(3)
    got = runs.collapse_runs(docs).collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"]) for r in got) == sorted((i is not None, i) for i in [*range(len(texts)), 4, None])
    assert sum(len(r["runs"]) for r in got) > 50
    for r in got:
        text = texts[5] if r["doc_id"] is None else texts[r["doc_id"]]
        assert ([tuple(x) for x in r["runs"]], r["collapsed"]) == expected(text), text


def test_digests(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in runs.run_digests(docs).collect():
        found, collapsed = expected(texts[r["doc_id"]])
        longest = min(found, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in found)
        exponent = 1000 * longest[1] // longest[2] if found else None
        assert tuple(r)[1:] == (len(found), *longest, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert runs.run_digests(docs.where("false")).count() == 0


def test_long_periodic_text():
    words = np.tile(np.random.default_rng(1).integers(0, 1000, 30_000), 3)
    found = runs.find_runs(np.concatenate([[2000], words, [2001]]))
    assert [1, 90_000, 30_000] in found.tolist()


def test_shorter_runs_on_request():
    assert runs.find_runs(np.array([3, 1, 2, 1, 2, 4]), shortest=4).tolist() == [[1, 4, 2]]
