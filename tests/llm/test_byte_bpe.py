"""Encoding of white space and digests of round trips, against the library itself. Texts are made up for the tests."""

import hashlib
import random

import pytest

from cardlens.llm import byte_bpe


@pytest.fixture(scope="module")
def codec():
    with open(byte_bpe.rank_file(), "rb") as f:
        return byte_bpe.codec(f.read())


def test_long_blanks_equal_the_library(codec):
    r = random.Random(4)
    for _ in range(200):
        parts = [r.choice([" ", "\t", "\n", "\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", " \n"]) * r.choice([1, 2, 999, 1000, 3000]) + r.choice(["", "a", "é1", "...", "\x1c", "'s"]) for _ in range(4)]
        text = "".join(parts)
        assert codec.encode(text) == codec.bpe.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\t", "\n"])
@pytest.mark.parametrize("after", ["", "end", " \tend"])
def test_endless_blanks(codec, blank, after):
    text = "start" + blank * 2_000_000 + after
    assert codec.decode(codec.encode(text)) == text.encode()


def test_round_trip_digests(spark, codec):
    texts = ["Some words, 12 numbers.", "", None, "é数据\N{GRINNING FACE}", "<|endoftext|>", "a" + " " * 1_200_000, "tab\tand more " * 9000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3])]
    docs = spark.createDataFrame([(*x, 5) for x in rows], "doc_id long, text string, n_tokens int")
    expected = []
    for doc_id, text in rows:
        ids = codec.encode(text)
        expected.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = byte_bpe.round_trip_digests(docs, byte_bpe.rank_file())
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert byte_bpe.round_trip_digests(docs.where("false"), byte_bpe.rank_file()).count() == 0
