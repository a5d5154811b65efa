"""The corpus operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import json
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tarmac.llm import bpe, contamination, graph, html, licenses, lines, near, passages, private, quality, rules, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, row string, `n.words` int, key string"


def prose(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def edited(words, *places):
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def texts():
    base, other, notice = prose(1, 200), prose(2, 90), "All rights reserved by nobody at all"
    rows = [
        None, "", " \n\t ", "one two", "Ünïcode É é 😀 " * 20,
        " ".join(base), " ".join(base), " ".join(edited(base, 30)).upper(), " ".join(edited(base, 30, 90)), " ".join(edited(base, *range(0, 200, 9))),
        " ".join(prose(3, 60) + other[10:60] + prose(4, 60)), " ".join(other), "x" * 20_000, " ".join(["again"] * 120),
        *[f"{' '.join(prose(i, 12))}\n  {notice if i % 2 else notice.upper()}\n{notice}" for i in range(20, 25)],
        " ".join(prose(9, 3000)),
    ]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "r", 1, "k") for k, t in texts.items()], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(near.near_duplicates(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), group[k]) for k in texts}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in graph.components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages(docs, texts):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = by_id(passages.drop_repeated_passages(docs))
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert (got[3].row, got[3]["n.words"], got[3].key) == ("r", 1, "k")


def test_repeated_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    split, holders = {k: (t or "").split("\n") for k, t in texts.items()}, defaultdict(set)
    for k, some in split.items():
        for line in some:
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    got = by_id(lines.drop_repeated_lines(docs))
    for k, some in split.items():
        kept = [x for x in some if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == k]
        assert (got[k].text, got[k].n_lines, got[k].n_dropped, got[k].row) == ("\n".join(kept), len(some), len(some) - len(kept), "r")


def test_quality_rules(docs, texts):
    got = by_id(rules.judged(docs, sample=1.0))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        count = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if count[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words, got[k].base_failed) == (len(words), sum(map(len, words)), len(again), failed)
    assert got[5].kept and got[12].base_failed


def test_repeated_words_are_exact(spark, docs, texts, monkeypatch):
    # The hashes of these two windows share their upper 40 bits.
    rows = [(0, "w1482728 x y w2761922 x y w1482728 x y")]
    assert rules.measured(spark.createDataFrame(rows, "doc_id long, text string")).first().n_repeat_words == 6
    counts = lambda: {r.doc_id: r.n_repeat_words for r in rules.measured(docs).select("row.doc_id", "n_repeat_words").collect()}
    usual = counts()
    for bits in (4, 58):  # too few for the places of most texts; so many that most windows share the rest of the hash
        monkeypatch.setattr(rules, "PLACE_BITS", bits)
        assert counts() == usual


def test_quality_rules_name_what_rejects(spark):
    words = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(100)]
    rows = [" ".join(words), " ".join(words).upper(), " | ".join(words)]
    got = by_id(rules.judged(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), sample=1.0))
    assert [got[i].rejected_by for i in range(2)] == [None, "mostly capitals"]
    assert got[2].rejected_by in ("symbols for words", "unlikely word length")  # both hold; the measured order decides


def test_rules_are_timed_without_the_job(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 2000))) for i in range(64)], "doc_id long, text string")
    slow = "regexp_count(text, '(w[0-9]*5[0-9]* ?)+|[^ ]+') > 5"
    measures = rules.costs(rules.measured(docs).drop("row"), {"slow": slow, "free": "n_words > 5", "never": "n_words < 0"})
    assert [measures[name][0] for name in ("slow", "free", "never")] == [64, 64, 0]
    assert measures["slow"][1] > 2 * measures["free"][1] and rules.cheapest_first(measures) == ["free", "slow", "never"]
    assert rules.cheapest_first({"a": (0, 0.2), "b": (0, 0.1), "c": (1, 9.0)}) == ["c", "b", "a"]


def test_personal_data(spark):
    rows = ["mail a.b@c.example.org, x@y.z_q@w.example.com", "+1 (504) 555-2652 or 1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111, 4111 1111 1111 1112", None, "1 " * 9000, 'token = "9a8b99b6f89edc9746a2ef7e89e21f68bcb4543d"']
    got = by_id(private.personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    sure = {k: [(private.KINDS[s.kind], rows[k][s.start : s.end]) for s in r.spans if s.sure] for k, r in got.items()}
    assert sure[0] == [("email", "a.b@c.example.org"), ("email", "x@y.z"), ("email", "_q@w.example.com")]
    assert sure[1] == [("phone", "+1 (504) 555-2652"), ("ip", "1.2.3.4")]
    assert sure[2] == [("card", "4111 1111 1111 1111")] and sure[3] == sure[4] == []
    likely = private.vote_probabilities({"+++": 50, "++-": 10, "---": 200, "--+": 20})
    assert likely["+++"] > 0.9 > 0.1 > likely["---"]


def test_bpe_agrees_with_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    got = by_id(bpe.encoded(docs, spec))
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[k].token_ids, got[k].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    own = bpe.WordBpe(json.loads(spec))
    for text in ("It's 12<|endoftext|>ΟΔΟΣ", "a\x1cb c", "''s Å"):
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_contained_items_in_any_order(spark):
    item, pad = prose(5, 40), prose(6, 100)
    rows = [pad + item, item[20:] + pad + item[:20], pad + item[:12], pad, []]
    found = contamination.contained_items(
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)] + [(9, None)], "doc_id long, text string"),
        spark.createDataFrame([(1, ", ".join(item).upper()), (2, "too short"), (3, None)], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found.collect()) == [(0, 1, 1, 1.0), (1, 1, 2, 1.0)]


def test_contained_items_that_are_short_or_equal(spark):
    item, pad = " ".join(prose(5, 12)), " ".join(prose(6, 30))
    rows = [f"{pad} {item}", f"{pad} Blue, whale {pad} blue whale", "今日は天気がいいから散歩しましょう。", "blue", "ภาษาไทยง่ายมาก"]
    items = [(1, item), (2, item), (3, "blue whale"), (4, "天気がいいから"), (5, "散歩"), (6, "ไทย"), (7, "whale blue"), (8, "")]
    found = contamination.contained_items(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.item_id, r.n_words, r.coverage) for r in found.collect())
    assert got == [(0, 1, 12, 1.0), (0, 2, 12, 1.0), (1, 3, 2, 1.0), (2, 4, 7, 1.0), (2, 5, 2, 1.0), (4, 6, 3, 1.0)]


def test_tiling_marks_the_longest_match_first():
    # Places 0-9 match 0-9, and places 5-9 also match 20-24: the shorter match finds its words taken.
    first, second = np.r_[np.arange(6), 5], np.r_[np.arange(6), 20]
    assert contamination.tiles(first, second, 5) == [(0, 0, 10)]


def test_license_phrases_and_notices(spark):
    notice = next(iter(licenses.NOTICES)).replace("free of charge", "gratis")
    rows = ["Under the MIT License, under the MIT license.", "CC BY-NC by nc", notice, "", None]
    got = by_id(licenses.license_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [(s.start, s.end, s.label) for s in got[0].spans] == [(0, 4, "mit"), (4, 8, "mit")]
    assert [s.label for s in got[1].spans] == ["cc-by-nc"] and [s.label for s in got[2].spans] == ["mit"]
    assert got[3].spans == got[4].spans == [] and got[4].n_words == 0


def test_gpl_with_and_without_version(spark):
    rows = ["Licensed under the GNU General Public License.", "GNU General Public License v3.0", "GNU General Public License, version 2; GNU General Public License", "the GNU General Public License, v2"]
    got = by_id(licenses.license_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [[s.label for s in got[i].spans] for i in range(4)] == [["gpl"], ["gpl-3"], ["gpl-2", "gpl"], ["gpl-2"]]


def test_license_texts_are_verified(spark):
    whole = WORD.findall(licenses.TEXTS["zlib"])
    reworded = [w if i % 12 else "indeed" for i, w in enumerate(whole)]
    rows = [" ".join(prose(1, 50) + whole), " ".join(reworded), " ".join(whole[: len(whole) // 3]), "redistribution and use in source " * 40, " ".join(whole + prose(1, 9) + whole)]
    got = by_id(licenses.license_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    found = {k: [(s.start, s.phrase) for s in r.spans] for k, r in got.items()}
    assert found == {0: [(50, "text of zlib")], 1: [(1, "text of zlib")], 2: [], 3: [], 4: [(0, "text of zlib"), (got[4].n_words - got[0].n_words + 50, "text of zlib")]}
    assert got[0].spans[0].score == 1 > got[1].spans[0].score > licenses.ENOUGH


def test_main_text():
    page = """<html><head><title>T</title><script>var x="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>A  title</h1><p>Fish &amp; chips<br>daily<p>Short.<div class="comments"><p>I like it</p></div></article><footer>&copy; me</footer>"""
    assert html.main_text(page) == "A title\nFish & chips daily\nShort."
    text = "This is the text of a page that is about some of the things we have."
    assert html.main_text(f"<div><h2>Title</h2><p>{text}</p><p>Short.</p></div><ul><li><a href=x>Buy this now</a></ul>") == f"Title\n{text}\nShort."
    assert html.main_text("") == html.main_text("<p") == ""


PROSE = "This is the text of a page that is about some of the things we have."


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single-post no-sidebar'><article><p>{}</p></article></body>",
        "<html class=cookies><body id=menu><div><p>{}</p></div></body></html>",
        "<div class='sidebar layout'><main><p>{}</p></main><div class=sidebar>More</div></div>",
        "<div class=widget><article class='post share'><p>{}</p></article></div>",
        "<form id=page><nav><a href=/>Home</a></nav><article><p>{}</p></article></form>",
        "<form id=page><div><p>{}</p></div><div class=menu>Home</div></form>",
        "<div class='sidebar wrapper'><div><p>{}</p></div><div class=sidebar>More</div></div>",
        "<article><div class='body share'><p>{}</p></div><div class=share>Post it</div></article>",
        "<nav><a href=/>Home</a><main><p>{}</p></main>",
        "<article><p>{}</p></article><section class=related><article>Next</article></section>",
        "<article><p>{0}</p></article><div id=comments><article class=comment>{0} {0}</article></div>",
        "<article><p>{}</p></article><form>Your name</form><aside><article>Next</article></aside>",
    ],
)
def test_main_text_in_named_wrappers(page):
    assert html.main_text(page.format(PROSE)) == PROSE


def test_main_text_keeps_sections_named_by_topic():
    page = f"""<article><p>{PROSE}</p><h2 id="related-work">Related work</h2><section id="related-work"><p>Others.</p></section>
    <section id="cookies"><h2 class="banner">Cookies</h2></section><div id="sharing" class="section level2">Sharing</div><section id="comments">I like it</section></article>"""
    assert html.main_text(page) == f"{PROSE}\nRelated work\nOthers.\nCookies\nSharing"


def test_main_text_after_empty_drawings():
    page = "<article><p>One <svg class='icon'/>two <math/>three <svg><text>no</text></svg>four</p><script src=x />no</script></article>"
    assert html.main_text(page) == "One two three four"


def test_quality_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality.fit(np.zeros((0, 3)), np.zeros(0)).scores(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_every_text(spark, docs):
    labels = spark.createDataFrame([(k, int(k != 13)) for k in range(5, 20)] + [(3, None)], "doc_id long, quality int")
    got = by_id(quality.scored(docs, quality.fitted(docs, labels)))
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())


def test_sketch_never_undercounts(spark):
    keys = np.random.default_rng(3).integers(0, 1 << 60, 5000, np.uint64)
    df = spark.createDataFrame([(int(k),) for k in [*keys, *keys[:100]]], "k long")
    made = sketch.count_keys(df, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), 1 << 20, 2)
    assert (made.level(keys[:100]) >= sketch.FEW).all() and (made.level(keys) >= sketch.ONCE).all()
    assert (made.level(keys[100:]) == sketch.ONCE).mean() > 0.99


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near.near_duplicates(none), passages.drop_repeated_passages(none), lines.drop_repeated_lines(none), rules.judged(none), private.personal_data(none), licenses.license_spans(none), contamination.contained_items(docs, items), html.extracted(none, "text")]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_null_in_another_column_makes_another_document(spark):
    text = " ".join(prose(5, 60))
    rows = [(text, None), (None, text), (None, " ".join(prose(6, 60))), (f"{text} {text}", "x")]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "title string, text string"))
    assert sorted(r.n_removed for r in got.where("text <> 'x'").collect()) == [0, 0, 0]


def test_a_common_opening_starts_few_comparisons(spark):
    opening = "which of the following is the best answer to this question".split()
    items = [(i, " ".join(opening + prose(1000 + i, 20))) for i in range(300)]
    docs = [(i, " ".join(prose(3000 + i, 30) + opening + (prose(1000 + i, 20) if i % 10 == 0 else prose(5000 + i, 20)))) for i in range(300)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contained_items(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(0, 300, 10)]
    grams = contamination.template_grams(items.selectExpr("item_id as template", "text"), 5)
    counts = grams.groupBy("gram").count()
    chosen = {(r.gram, r.template) for r in contamination.seeds(grams, counts, 5, 0.5).collect()}
    common = {r.gram for r in counts.where("count > 5").collect()}
    assert chosen and common and not any(gram in common for gram, _ in chosen)


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_contained_items_equal_tiling_every_pair(spark, share):
    random = np.random.default_rng(int(share * 10))
    text = lambda n: [f"v{x}" for x in random.integers(0, 12, n)]
    items = [text(int(n)) for n in random.integers(5, 30, 25)]
    docs = [sum([items[i][a : a + 9] for i, a in random.integers(0, 20, (4, 2))], text(10)) for _ in range(40)]
    want = {}
    for (d, doc), (i, item) in ((x, y) for x in enumerate(docs) for y in enumerate(items)):
        same = np.array([(a, b) for a in range(len(doc) - 4) for b in range(len(item) - 4) if doc[a : a + 5] == item[b : b + 5]]).reshape(-1, 2)
        covered = sum(n for _, _, n in contamination.tiles(same[:, 0], same[:, 1], 5)) if len(same) else 0
        if covered >= share * len(item):
            want[d, i] = covered
    rows = lambda texts: [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = contamination.contained_items(spark.createDataFrame(rows(docs), "doc_id long, text string"), spark.createDataFrame(rows(items), "item_id long, text string"), share=share)
    assert {(r.doc_id, r.item_id): r.n_covered for r in found.collect()} == want and want


def test_deep_markup_with_unmatched_closing_tags():
    page = "<div>" * 30_000 + "</li>" * 30_000 + "<article><p>The text of this page is here.</p></article>"
    assert html.main_text(page) == "The text of this page is here."
