"""The training-data operators on small rows made up for the tests, against plain Python versions."""

import itertools
import os
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F
from scorewatch.llm import bpe, embeddings, html, jaccard, langid, lines, mixing, passages, quality, urls
from scorewatch.llm.stored import split_by_keys

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, source string, rate double, component string"


def invented(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioustrnl") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = invented(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    rows = [base, base, near, invented(2, 80), "", None, "one two", "One TWO", "x " * 5000, invented(3, 60) + "\n" + base]
    rows += [f"{invented(i, 30)}\nshared footer line\n{invented(i + 50, 30)}" for i in range(20, 34)]
    table = [(i, t, f"s{i}", 0.5, "other") for i, t in enumerate(rows)]
    return spark.createDataFrame([*table, table[3]], DOCS).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_counts(docs, empty):
    found = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for doc, text in docs.select("doc_id", "text").collect():
        words = WORD.findall(text or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        again = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert quality.quality_rules(empty).count() == 0


def test_bpe_equals_the_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_vocabulary()
    theirs = tokenizers.Tokenizer.from_file(path)
    odd = ["", "ΣΑΣ İ ½x_y", "a\x1cb \u0085 c", "don't <|endoftext|>!?", "日本語 é 👍🏽"]
    with open(path, encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read())
    for text in odd:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids and ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)
    for r in bpe.encode(docs, "doc_id", "text", path).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.ids == theirs.encode(r.text or "", add_special_tokens=False).ids
    assert bpe.token_digests(empty, "doc_id", "text", path).count() == 0


def test_bpe_keeps_nothing_of_the_texts_it_has_seen():
    """Texts of ever new words, made up for the test, leave the encoder as small as before."""
    with open(bpe.default_vocabulary(), encoding="utf-8") as f:
        ours = bpe.WordBpe(f.read())
    ours.encode(invented(1, 2000))
    tracemalloc.start()
    for seed in range(2, 12):
        ours.encode(invented(seed, 2000))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 200_000


def _groups(keys, linked):
    group = {k: k for k in keys}
    for _ in keys:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _jaccard_brute_force(docs):
    """Shingle sets by key and the smallest key that links reach, from all pairs."""
    sets = {}
    for doc, text in docs.select("doc_id", "text").collect():
        w = WORD.findall((text or "").lower())
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, _groups(sets, linked)


def test_jaccard_groups(docs, empty):
    sets, group = _jaccard_brute_force(docs)
    found = jaccard.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in found)
    assert jaccard.near_duplicates(empty).count() == 0


def test_rows_are_split_by_a_list_of_keys(spark):
    rows = spark.createDataFrame([(i,) for i in [*range(-500, 500), None, None]], "k long")
    listed = spark.createDataFrame([(i,) for i in [*range(-900, 900, 3), None]], "k long")
    out, some = ([r.k for r in x.collect()] for x in split_by_keys(rows, listed, "k"))
    assert len(out) + len(some) == 1002 and out.count(None) == 2
    assert set(range(-498, 500, 3)) <= set(some) and len(some) < 340


def test_comparing_a_few_texts_shuffles_no_text(spark):
    rows = spark.createDataFrame([(i, invented(i // 2, 40)) for i in range(400)], "doc long, text string")
    pairs = spark.createDataFrame([(1, 0), (2, 0), (399, 398)], "a long, b long")
    found = jaccard.similar(rows, pairs)
    assert sorted(map(tuple, found.collect())) == [(1, 0), (399, 398)]
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_jaccard_groups_of_texts_around_the_threshold(spark, monkeypatch):
    """Many variants of one text, some similar enough and most not quite, crowd its tokens with groups."""
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", 4000)
    r = random.Random(9)
    base = invented(70, 150).split()
    rows = []
    for i in range(150):
        words = list(base)
        for k in r.sample(range(150), r.randint(1, 9)):
            words[k] = f"changed{i}x{k}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _, group = _jaccard_brute_force(docs)
    assert len(set(group.values())) > jaccard.CROWDED
    assert {x.doc_id: x.component_id for x in jaccard.near_duplicates(docs).collect()} == group


def test_repeated_passages(docs, empty):
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 9}
    assert all(r.n_words >= passages.MIN_WORDS and r.similarity >= 0.75 for r in found)
    assert passages.repeated_passages(empty).count() == 0


def _passages_of(spark, texts):
    """Rows of the repeated passages by the text's place in ``texts``."""
    found = {i: [] for i in range(len(texts))}
    for r in passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].append(r)
    return found


def test_all_passages_of_a_pair(spark):
    """A short passage some way behind a long one is listed too."""
    long, short = invented(300, 300), invented(301, 80)
    texts = [" ".join([long, invented(302 + i, 100), short]) for i in range(2)]
    for rows in _passages_of(spark, texts).values():
        assert sorted((r.start_word, r.n_words) for r in rows) == [(0, 300), (400, 80)]


def test_passage_held_several_times(spark):
    """Every occurrence is listed, in the text that repeats it as in the one that has it once."""
    short = invented(310, 60)
    often = " ".join(f"{invented(311 + i, 90)} {short}" for i in range(4))
    found = _passages_of(spark, [often, f"{invented(320, 70)} {short} {invented(321, 70)}"])
    assert sorted((r.start_word, r.n_words) for r in found[0]) == [(90 + 150 * i, 60) for i in range(4)]
    assert [(r.start_word, r.n_words) for r in found[1]] == [(70, 60)]


def test_edited_passages(spark):
    """Passages of 50 words just above the threshold, each in two texts that have nothing else in common."""
    texts = []
    for i in range(1000):
        words = invented(1000 + i, 50).split()
        edited = [f"first{i}", *words[1:24], f"changed{i}", *words[25:]]
        texts += [" ".join([invented(2000 + 4 * i + k, 60), *w, invented(2002 + 4 * i + k, 60)]) for k, w in enumerate((words, edited))]
    found = _passages_of(spark, texts)
    missed = [i for i in range(0, 2000, 2) if i + 1 not in {r.other_id for r in found[i]}]
    assert len(missed) <= 3


@pytest.mark.parametrize("crowded", [2, 100])
def test_passages_of_a_drifting_family(spark, monkeypatch, crowded):
    """Each text is an edited copy of the one before, so the first and the last are unlike those between."""
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "BLOCK", 5)
    words, texts = invented(400, 56).split(), []
    order = random.Random(3).sample(range(56), 56)
    for i in range(28):
        texts.append(" ".join(words))
        words[order[i]] = f"changed{i}"
    found = _passages_of(spark, texts)
    assert all(found.values())
    assert all({r.other_id for r in rows} & {i - 1, i + 1} for i, rows in found.items())


@pytest.mark.parametrize("crowded", [2, 100])
def test_passages_link_all_different_texts(spark, monkeypatch, crowded):
    """Edited copies of a passage are paired with each other, exact ones at least with one that stands for them."""
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "BLOCK", 5)
    words, kept = invented(500, 120).split(), []
    for i in range(12):
        # The first six hold the passage unchanged, each of the others with a word of its own.
        kept.append([f"changed{i}" if i >= 6 and k == 10 * i - 5 else w for k, w in enumerate(words)])
    texts = [" ".join([invented(510 + 2 * i, 60), *w, invented(511 + 2 * i, 60)]) for i, w in enumerate(kept)]
    others = {i: {r.other_id for r in rows} for i, rows in _passages_of(spark, texts).items()}
    assert all(others[i] >= set(range(6, 12)) - {i} for i in range(6, 12))
    assert all(others[0] >= {i} and others[i] >= {0} for i in range(1, 12))


def test_boilerplate_lines(docs, empty):
    text = {r.doc_id: r for r in lines.drop_boilerplate(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert [k for k, r in text.items() if r.n_lines_removed] == [k for k in sorted(text) if k > 10]
    assert text[10].text == before[10] and text[5].text is None
    assert text[12].text == before[12].replace("shared footer line\n", "")
    assert lines.drop_boilerplate(empty).count() == 0


def test_embeddings(spark):
    r = random.Random(5)
    base = [[r.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i, i % 2, v) for i, v in enumerate(base)]
    rows += [(100 + i, i % 2, [x * 2 + r.gauss(0, 0.1) for x in v]) for i, v in enumerate(base)]
    rows += [(200, 0, base[0]), (201, None, base[0]), (202, 0, [0.0] * 16), (203, 0, None), (204, 0, [None, 1.0]), (205, 1, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    good = {i: (k, v) for i, k, v in rows if i < 201}
    linked = [(a, b) for a, b in itertools.combinations(good, 2) if good[a][0] == good[b][0] and cosine(good[a][1], good[b][1]) >= 0.93]
    group = _groups([x[0] for x in rows], linked)
    for x in embeddings.near_duplicates(table).collect():
        assert (x.n_links, x.component_id) == (sum(x.vec_id in p for p in linked), group[x.vec_id])
        assert x.kept == (x.vec_id == x.component_id)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_languages_and_mixing(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    model = langid.fit(docs.where(~langid.held_out("doc_id")), "text", "lang", "doc_id")
    held = langid.predict(docs.where(langid.held_out("doc_id")), model, "text")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "Q")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in langid.predict(odd, model, "text").collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] in model.languages

    mixed = mixing.mix(docs, mixing.fit_classifier(docs, "text", "lang", "doc_id"))
    shares = [F.sum(F.col("n_tokens") * F.col("rate") * F.get("membership", F.lit(k))) for k in range(4)]
    before = [F.sum(F.col("n_tokens") * F.get("membership", F.lit(k))) for k in range(4)]
    row = mixed.agg(*shares, *before, F.min("copies")).first()
    wanted = [(x / sum(row[4:8])) ** mixing.TEMPER for x in row[4:8]]
    for got, want in zip(row[:4], wanted):
        assert got / sum(row[:4]) == pytest.approx(want / sum(wanted), rel=1e-3)
    assert row[8] >= 1


def test_rare_languages_are_learned(spark, monkeypatch):
    """Two texts of a language among thousands of another are enough to know it and to mix by it."""
    monkeypatch.setattr(langid, "LANGUAGE_ROWS", 50)
    rare = lambda seed: invented(seed, 120).translate(str.maketrans("aeioustrnl", "bcdfghkmpw"))
    rows = [(i, invented(600 + i, 40), "common") for i in range(3000)] + [(5000 + i, rare(9000 + i), "rare") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit(docs, "text", "lang", "doc_id")
    new = spark.createDataFrame([(1, invented(1, 60)), (2, rare(2))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in langid.predict(new, model, "text").collect()} == {1: "common", 2: "rare"}
    assert mixing.fit_classifier(docs, "text", "lang", "doc_id")[0] == ["common", "rare"]


def test_more_than_64_languages(spark):
    """Seventy made-up languages, each with an alphabet order of its own."""
    letters = "abcdefghijklmnopqrstuvwxyz"

    def text(language: int, seed: int) -> str:
        own = "".join(random.Random(language).sample(letters, 10))
        return invented(seed, 60).translate(str.maketrans("aeioustrnl", own))

    rows = [(100 * k + i, text(k, 100 * k + i), f"l{k:02}", 0.5) for k in range(70) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double")
    model = langid.fit(docs.where("doc_id % 100 < 5"), "text", "lang", "doc_id")
    found = langid.predict(docs.where("doc_id % 100 = 5"), model, "text")
    assert len(model.languages) == 70 and found.where("lang = lang_pred").count() == 70


def test_urls(spark):
    bad, good = ["casino-win", "free-casino", "casino"], ["garden", "school-news", "library"]
    seen = [(f"http://{h}{i}.example.org/a", int(h in bad)) for h in bad + good for i in range(5)]
    model = urls.fit(spark.createDataFrame(seen, "url string, blocked int"))
    rules = (urls.Rule("com", "/", "allow"), urls.Rule("example.com", "/en/", "block"))
    pages = ["HTTP://WWW.Example.com/en/x?q#f", "http://acom/en/", "http://a.com", "nothing", None, "http://casino-best.example.org/b"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(rows, "page_id", "url", rules, model).collect()}
    assert found[0][1:4] == ("www.example.com", "/en/x", "example.com/en/") and found[0].verdict == "block"
    assert [found[i].rule for i in (1, 2, 3, 4)] == [None] * 4 and (found[4].host, found[3].path) == ("", "")
    assert found[5].verdict == "block"


def test_urls_without_labels(spark):
    """The rules hold without a model, also on an empty table."""
    none = urls.fit(spark.createDataFrame([("http://a.org/", 0), (None, 1)], "url string, blocked int"))
    rows = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.org/"), (3, None)], "page_id long, url string")
    rules = (urls.Rule("com", "/", "block"),)
    assert none is None
    assert [r.verdict for r in urls.judge(rows, "page_id", "url", rules, none).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert urls.judge(rows.limit(0), "page_id", "url", rules, none).count() == 0


def test_mixing_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    for table in (docs, docs.limit(0)):
        mixed = mixing.mix(table, mixing.fit_classifier(table, "text", "lang", "doc_id"))
        assert [r.copies for r in mixed.collect()] == [1] * table.count()


def test_wrappers_are_not_beside_the_article():
    """Names of classes, forms around a page, and parts of a sentence don't take the article away."""
    body = "".join(f"<p>{invented(800 + i, 60)}</p>" for i in range(4))
    text = "\n\n".join(invented(800 + i, 60) for i in range(4))
    beside = "<div class='sidebar'><p>Also read this</p></div><form><p>Search here</p></form>"
    for page in (
        f"<div class='layout has-sidebar'>{body}{beside}</div>",
        f"<form id='main-form'>{body}{beside}</form>",
        f"<div class='widget'><div>{body}</div>{beside}</div>",
    ):
        assert html.main_text(f"<body>{page}<footer>F</footer></body>") == text
    page = f"<article><div class='article-header'><h1>Title</h1></div>{body}<p>You can <span class='share'>share</span> it.</p></article>"
    assert html.main_text(page) == f"Title\n\n{text}\n\nYou can share it."


def test_deep_pages_take_little():
    """A made-up page of many elements that are never closed is read in time and space that grow with its length."""
    tracemalloc.start()
    html.main_text("<div>a <span>" * 20000 + "</i>" * 20000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article>"
        "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text that is long enough.<p>Second text, also of some length.</p>"
        "<script>var t='</p>';</script></article><div id='comments'><p>A reader says</p></div><footer>F</footer>"
    )
    assert html.main_text(page) == "Title & more\n\nFirst bold text that is long enough.\n\nSecond text, also of some length."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p>") == ""


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Title</h1><p>Lead</p><div>{0}</div></article>",
        "<main><h1>Title</h1><section>{0}</section><section><p>Lead</p></section></main>",
        "<div><h1>Title</h1><section>{0}</section><section><ul><li>Lead</li></ul></section></div>",
        "<div><h1>Title</h1><p>Lead</p><div>{0}</div></div>",
    ],
)
def test_main_text_of_nested_layouts(layout):
    paragraphs = [invented(500 + i, 80) for i in range(4)]
    body = layout.format("".join(f"<p>{p}</p>" for p in paragraphs))
    found = html.main_text(f"<body><nav><a>Menu</a></nav>{body}<footer>F</footer></body>").split("\n\n")
    assert sorted(found) == sorted(["Title", "Lead", *paragraphs])
