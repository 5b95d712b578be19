"""Groups of equal texts where ids repeat or are missing. All texts are made up for the tests."""

import pytest

from cardlens.llm import exact_dedup


@pytest.mark.parametrize("hash_unique", [True, False])
def test_every_text_counts(spark, hash_unique):
    rows = [(8, "one"), (8, "two"), (8, "two"), (None, "ONE"), (None, "two"), (3, None), (2, ""), (None, "three"), (9, "é"), (1, "É")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, group_size int")
    got = {(*tuple(r)[:4],) for r in exact_dedup.duplicate_groups(docs, hash_unique=hash_unique).collect()}
    assert got == {(8, 8, 2, True), (None, 8, 2, False), (3, 3, 2, True), (2, 3, 2, False), (None, None, 1, True), (9, 9, 1, True), (1, 1, 1, True)}
    assert exact_dedup.duplicate_groups(docs, hash_unique=hash_unique).count() == 9
    assert {(r["doc_id"], r["text"]) for r in exact_dedup.drop_duplicates(docs).collect()} == {(8, "one"), (8, "two"), (3, None), (None, "three"), (9, "é"), (1, "É")}
