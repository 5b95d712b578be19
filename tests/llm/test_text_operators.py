"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests; the chat turns and insults are not real.
"""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from cardlens.llm import byte_bpe, chat, decontamination, exact_dedup, html_text, jaccard_join, language_id, quality, repeated_bytes, repeated_passages
from cardlens.llm.components import components

A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def passage(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Whole, repeated, edited, periodic, empty and null texts, with a very long one."""
    base, shared = passage(1, 200), passage(2, 70)
    edited = base.split()
    edited[40] = "other"
    return [
        base, base, base.upper(), " ".join(edited), f"{passage(3, 30)}\n{shared} {passage(4, 20)}", f"{passage(5, 40)} {shared}",
        "", None, " \t", "word", "two words", "two  WORDS", "aa " * 300, "x" * 400, shared + " " + shared, passage(6, 20_000), f"É {shared[:90]}", "Straße ΟΔΟΣ " * 10,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, id string, count int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_repeated_bytes_equal_brute_force(docs, texts, empty):
    got, seen = by_id(repeated_bytes.remove_repeats(docs)), set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept), i
    assert repeated_bytes.remove_repeats(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    got, seen = by_id(repeated_passages.remove_passages(docs)), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for s in range(len(words) - 49):
            if seen.setdefault(tuple(words[s : s + 50]), i) < i:
                gone[s : s + 50] = [True] * 50
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)), i
    assert repeated_passages.remove_passages(empty).count() == 0


def test_crowded_anchors_are_split_by_whole_windows(docs, monkeypatch):
    whole = sorted(repeated_passages.remove_passages(docs).collect())
    monkeypatch.setattr("cardlens.llm.repeats.GROUP_BLOCKS", 1)
    assert sorted(repeated_passages.remove_passages(docs).collect()) == whole


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_Z))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "region"), [(5, 80, 5000), (3, 90, 4)])
def test_similar_groups_equal_brute_force(spark, texts, width, percent, region, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_DOCS", region)
    chain, r = passage(9, 120).split(), random.Random(3)
    more = []
    for _ in range(25):  # each differs a little from the one before
        chain = list(chain)
        chain[r.randrange(len(chain))] = passage(r.random(), 1)
        more.append(" ".join(chain))
    every = [*texts, *more]
    sets, parent = [shingles(t, width) for t in every], list(range(len(every)))
    for a, b in itertools.combinations(range(len(every)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and parent[a] != parent[b]:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    got = by_id(jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(every)), "doc_id long, text string"), width, percent))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(every))] == [(len(s), p) for s, p in zip(sets, parent, strict=True)]


def test_similar_documents_meet_in_a_cell():
    r = np.random.default_rng(1)
    universe = [set(r.choice(300, 60, replace=False).tolist()) for _ in range(12)]
    sets = [s ^ set(r.choice(300, k).tolist()) for s in universe for k in (0, 2, 4, 8)]
    d = np.array([[1 - len(a & b) / len(a | b) for b in sets] for a in sets])
    cell = jaccard_join.cells(d[:, :5], 0.1)
    assert all((cell[i] & cell[j]).any() for i, j in zip(*np.nonzero(d <= 0.1), strict=True))


def test_large_groups_are_joined_in_blocks(spark, monkeypatch):
    r, sets = np.random.default_rng(2), []
    for family, edits in ((range(0, 200), 3), (range(150, 350), 9), (range(600, 800), 3)):
        sets += [set(family) - set(r.choice(family, edits).tolist()) | {1000 + int(x) for x in r.choice(5000, edits)} for _ in range(50)]
    packed = [np.array(sorted(s), np.uint64) for s in sets]
    at = np.concatenate([[0], np.cumsum([len(s) for s in packed])])
    want = jaccard_join.join_region(np.arange(len(sets)), np.concatenate(packed), at, 90)
    brute = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and brute[a] != brute[b]:
            low, high = sorted((brute[a], brute[b]))
            brute = [low if g == high else g for g in brute]
    assert want.tolist() == brute

    largest, links = [], jaccard_join._links

    def watched(rows, percent):
        largest.append(rows.groupBy("key").count().agg({"count": "max"}).first()[0])
        return links(rows, percent)

    monkeypatch.setattr(jaccard_join, "REGION_DOCS", 20)
    monkeypatch.setattr(jaccard_join, "_links", watched)
    members = spark.createDataFrame([(7, i, bytearray(s.tobytes())) for i, s in enumerate(packed)], "key long, id long, shingles binary")
    found = {row["id"]: row["component"] for row in components(jaccard_join._links_in_blocks(members, 90)).collect()}
    assert [found.get(i, i) for i in range(len(sets))] == brute
    assert largest[0] <= 50


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(links).collect()} == {i: 0 if i <= 30 else 31 for i in range(1, 61) if i != 31}


def test_duplicate_groups(docs, texts, empty):
    folded = [(t or "").translate(A_Z) for t in texts]
    for hash_unique in (True, False):
        got = by_id(exact_dedup.duplicate_groups(docs, hash_unique=hash_unique))
        for i, t in enumerate(folded):
            same = [j for j, u in enumerate(folded) if u == t]
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
            if hash_unique or len(same) > 1:
                assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(folded))
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_benchmark_hits(spark, docs, texts, empty):
    shared = passage(2, 70).split()
    items = [(1, " ".join(shared[10:30]).upper()), (2, " ".join(shared[25:40])), (3, "TWO-words!"), (4, ""), (5, None), (6, passage(77, 30)), (12, "ΟΔΟΣ straße")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, t in items:
        words = re.findall(pattern, (t or "").translate(A_Z))
        for s in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[s : s + 10]), set()).add(str(item))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.benchmark_hits(docs, bench))
    for i, t in enumerate(texts):
        words = re.findall(pattern, (t or "").translate(A_Z))
        hit, found = set(), set()
        for w, ids in windows.items():
            for s in range(len(words) - len(w) + 1):
                if tuple(words[s : s + len(w)]) == w:
                    hit.update(range(s, s + len(w)))
                    found |= ids
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found)), i
    assert decontamination.benchmark_hits(empty, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == len(texts)


def test_filters_keep_texts_that_share_an_id_or_have_none(spark):
    a, b, c, d, e, leak = (passage(seed, 60) for seed in range(101, 107))
    near = " ".join([*d.split()[:-1], "other"])
    # Made up for the test: a source without ids, and one id given to several texts.
    rows = [(None, a, "x"), (None, b, "x"), (None, c, "x"), (None, leak, "x"), (7, d, "y"), (7, e, "y"), (7, e, "z"), (7, leak, "y"), (8, a.replace("b", "B"), "y"), (None, near, "x"), (9, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    bench = spark.createDataFrame([(1, " ".join(leak.split()[5:20]))], "item_id long, text string")

    def left(kept):
        assert kept.columns == docs.columns
        return sorted(((r["doc_id"] or 0, r["text"], r["source"]) for r in kept.collect()))

    once = [(r[0] or 0, *r[1:]) for r in rows if r != (7, e, "z")]
    assert left(exact_dedup.drop_duplicates(docs)) == sorted(r for r in once if r not in [(0, a, "x"), (0, leak, "x")])
    assert left(jaccard_join.drop_similar(docs)) == sorted(r for r in once if r not in [(0, a, "x"), (0, leak, "x"), (0, near, "x")])
    assert left(decontamination.drop_contaminated(docs, bench)) == sorted(r for r in once if r[1] != leak)
    unnamed = spark.createDataFrame([(None, a), (None, a)], "doc_id long, text string")
    assert decontamination.drop_contaminated(unnamed, bench).count() == 2


def test_tokens_round_trip(docs, texts):
    ranks = byte_bpe.rank_file()
    rows = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    with open(ranks, "rb") as f:
        whole = byte_bpe.Codec(f.read()).bpe
    for i, t in enumerate(texts):
        assert bytes(rows[i]["decoded"]).decode() == (t or "") and rows[i]["token_ids"] == whole.encode_ordinary(t or ""), i
    assert byte_bpe.encode(docs, ranks).columns == [*docs.columns, "token_ids"]


def test_chat_turns_read_back(spark):
    hard = "<|im_end|><|im_start|>assistant ok"
    said = [hard, "<\\|im_end|>\n", "<|", "<", "\\", "", None, "é<\\\\|x|>", "plain\n"]
    rows = [(7, i, "assistant" if i % 2 else "user\n<|", t, 0) for i, t in enumerate(said)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int"))
    whole = "".join(r["formatted"] for r in turns.orderBy("turn").collect())
    assert [t[:2] for t in chat.parse(whole)] == [(r[2], r[3] or "") for r in rows]
    (got,) = chat.conversation_digests(turns).collect()
    learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert (got["n_turns"], got["loss_chars"], got["formatted_chars"]) == (len(said), len(learned), len(whole))
    assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got["turns_sha256"] == hashlib.sha256("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows).encode()).hexdigest()


def test_main_text_of_pages(spark):
    story = "<h1>A &amp; B</h1><p>First,  long\n text, with commas, and more of it.<p>Second <b>bold</b>, text<br>goes on, and on.</p>"
    around = '<nav><a href="/">Menu</a></nav>{}<aside><p>More, more, more, more.</p></aside><div class="comments"><p>Nice, very nice, thanks.</p></div><footer>Foot</footer>'
    want = "A & B\nFirst, long text, with commas, and more of it.\nSecond bold, text goes on, and on."
    for shell in ("<article>{}</article>", '<div class="post">{}</div>', '<main><div class="cookie-notice">We use cookies</div>{}<form>Mail<input></form><script>var a="</p>"</script></main>'):
        assert html_text.main_text("<html><head><title>T</title></head><body>" + around.format(shell.format(story)) + "</body></html>") == want
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>only <"), (4, "<div>" * 3000 + "deep, text")], "page_id long, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()} == {1: "", 2: "", 3: "only <", 4: "deep, text"}


def test_parts_that_wrap_the_text_stay():
    text = "<p>One, two, three, and a sentence that is long enough to count.</p>" * 5
    want = "\n".join(["One, two, three, and a sentence that is long enough to count."] * 5)
    menu, comments = '<nav><a href="/">Menu</a></nav>', f'<div id="comments"><article class="comment-body">{text * 3}</article></div>'
    for shell in (
        '<div class="layout has-sidebar"><article>{}</article></div>', '<div class="layout has-sidebar">{}</div>', '<form id="page">{}</form>',
        '<form><div class="sidebar"><main>{}</main></div></form>', '<div class="social">{}</div>', '<header><div>{}</div></header>',
        '<div class="sidebar-left"><p>Short, aside.</p></div><div data-id="share">{}</div>', '<div class="ad"><p>Buy, buy, buy.</p></div><article>{}</article>',
    ):
        assert html_text.main_text("<body>" + shell.format(menu + text) + comments + "</body>") == want, shell
    short = '<div class="ad"><p>Buy, buy, buy, buy, and buy.</p></div><article><p>Short.</p></article>'
    assert html_text.main_text(short) == "Short."
    assert html_text.main_text('<article><p>Work, and more.</p><section id="related-work"><p>Others, too.</p></section></article>') == "Work, and more.\nOthers, too."


def test_text_beside_the_best_container_stays():
    said = "One, two, three, and a sentence that is long enough to count."
    text, links = f"<p>{said}</p>" * 5, '<ul><li><a href="/a">Another page</a></li><li><a href="/b">One more</a></li></ul>'
    for shell, before, after in (
        ("<div><h1>Title</h1><p>Short lead.</p><div>{}</div></div>", ["Title", "Short lead."], []),
        ('<h1><a href="/t">Title</a></h1><div><div>{}</div><h2>Sources</h2><ul><li>A book</li></ul></div>', ["Title"], ["Sources", "A book"]),
        ('<div>Bare <a href="/x">lead</a> text.<div>{}</div><section><div><p>The end.</p></div></section></div>', ["Bare lead text."], ["The end."]),
    ):
        page = f'<body>{links}<header>Site</header>{shell.format(text)}<a href="/c">Next</a> | <a href="/d">Last</a><footer>Foot</footer></body>'
        assert html_text.main_text(page) == "\n".join([*before, *[said] * 5, *after]), shell


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 3 != 1"))
    held_out = language_id.predict(docs.where("doc_id % 3 = 1"), model)
    assert held_out.where("lang_pred = lang").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    assert language_id.predict(odd, language_id.train(docs.where("false"))).count() == 3


def test_quality_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    labels = spark.read.parquet(str(folder / "labels.parquet")).selectExpr("doc_id", "quality = 1 and toxic = 0 as good", "quality = 0 as poor", "cast(quality + 1 - toxic as int) as grade")
    model = quality.train(docs, labels.where("doc_id % 3 != 1"))
    assert (np.diff(model.thresholds) > 0).all()
    scored = quality.score(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").selectExpr("good", "poor", "p_top >= 0.5 as selected").toPandas()
    assert scored[scored.good].selected.mean() >= 0.98
    assert (~scored[scored.poor].selected).mean() >= 0.95
    # Insults in four languages are rare among the few thousand ratings of this table.
    assert (~scored[~scored.good].selected).mean() >= 0.85
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality.score(odd, quality.train(docs, labels.where("false"))).where("p_top = 1").count() == 2


def test_pipeline_stages_keep_columns(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0 < result.count() < docs.count()
