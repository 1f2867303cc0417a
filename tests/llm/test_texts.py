"""Text operators over rows made up for these tests, personal data included."""

import random

import numpy as np

from sensorlake.llm.decontamination import find_leaks
from sensorlake.llm.language_id import predict_language
from sensorlake.llm.pages import extract_main_text, main_text
from sensorlake.llm.pseudonyms import Permutation, Pseudonyms, pseudonymize
from sensorlake.llm.toxicity import Restorer, character_model, score_toxicity
from sensorlake.llm.vector_search import top_products


def sentence(rnd, syllables, n=30):
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(n))


def test_permutation_is_one_to_one():
    p = Permutation(b"key")
    for size in (1, 2, 10, 97, 1000):
        images = [p.apply(i, size, "t") for i in range(size)]
        assert sorted(images) == list(range(size))
        assert [p.apply(i, size, "t", back=True) for i in images] == list(range(size))


def test_pseudonyms(spark):
    # Invented values in the formats of real ones.
    texts = ["card 4785380592391139 and 4785-3805-9239-1138", "mail ann.19@example.com, +1 (743) 555-3824",
             'TOKEN = "24be64439e3e49cf46b2d7c90f36"', "DE89 3704 0044 0532 0130 00 on 2024-02-29",
             "at 10.0.0.255, 31.12.1999", "123-45-6789"]
    there, back = Pseudonyms(b"k"), Pseudonyms(b"k", back=True)
    for text in texts:
        new, n = there.replace(text)
        assert n and new != text and len(back.replace(new)[0]) == len(text) and back.replace(new)[0] == text
    for text in ("plain text 12", "999.1.1.1", "31.02.2001", "1234567890123", "", None):
        assert there.replace(text) == (text, 0)
    rows = spark.createDataFrame([(1, texts[0], 5), (2, texts[0], 5), (3, None, 5)],
                                 "doc_id long, text string, n_replaced long")
    out = {r.doc_id: r for r in pseudonymize(rows, b"k").collect()}
    assert out[1].text == out[2].text == there.replace(texts[0])[0] and out[1].n_replaced == 1
    assert out[3].text is None and out[3].n_replaced == 0


def test_account_numbers_before_words_and_secrets_without_digits():
    there, back = Pseudonyms(b"k"), Pseudonyms(b"k", back=True)
    # Invented values in the formats of real ones.
    for value in ("ES91 2100 0418 4502 0005 1332", "BE68539007547034", "NO93 8601 1117 947"):
        for after in (" for rent", " with mail a1b@example.com", ""):
            new, n = there.replace(value + after)
            assert n == 1 + ("@" in after) and value not in new
            assert back.replace(new)[0] == value + after
    new, n = there.replace("password=correcthorsebattery")
    assert n == 1 and new.startswith("password=") and "correcthorse" not in new


def test_leaks(spark):
    rnd = random.Random(3)
    parts = ["ka", "lo", "mi", "ru", "te", "so"]
    items = [(i, sentence(rnd, parts) + ". " + sentence(rnd, parts, 8) + ".", i) for i in range(90)]
    items += [(98, None, 0), (99, "", 0), items[0]]
    noise = [sentence(rnd, parts, 300) for _ in range(20)]
    docs = [(i, t, "a") for i, t in enumerate(noise)]
    docs += [(100 + i, f"{noise[i]} {items[i * 7][1].upper()} {noise[i + 1]}", "a") for i in range(10)]
    docs += [(200, items[3][1], "a"), (201, None, "a"), (202, "", "a")]
    docs += [(203, noise[0] + " " + " ".join(items[5][1].split()[:10]), "a")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item string")
    items = spark.createDataFrame(items, "item_id long, text string, id long")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert set(found) == {(100 + i, i * 7) for i in range(10)} | {(200, 3)}
    split = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items, index_items=20).collect()}
    assert set(split) == set(found)
    assert all(abs(split[pair].score - row.score) < 1e-9 for pair, row in found.items())
    assert not find_leaks(docs, items.limit(0)).collect() and not find_leaks(docs.limit(0), items).collect()


def test_language(spark):
    rnd = random.Random(4)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ch"], "cc": ["é", "ou", "eau"]}
    rows = [(i, sentence(rnd, s), k, "x") for i, (k, s) in enumerate(list(kinds.items()) * 12)]
    rows += [(900, None, "aa", "x"), (901, "12 !?", "aa", "x"), (902, sentence(rnd, kinds["bb"]), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trigram string")
    got = {r.doc_id: r for r in predict_language(docs, docs.where("doc_id < 18 or doc_id >= 900")).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[:36])
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in predict_language(docs, docs.limit(0)).collect()} == {"und"}


def test_toxicity(spark):
    rnd = random.Random(6)
    parts = ["ka", "lo", "mi", "do", "ti", "ri"]
    rows = [(i, sentence(rnd, parts) + (" idiot loser" if i % 4 == 0 else "") + " end") for i in range(400)]
    hidden = ["such an 1d10t and l0ser here", "you i d i o t and l.o.s.e.r", "an idiooooot, a looooser",
              "such a i d i o t but a l o s e r here", "a !diot and a !d!ot",
              " ".join("kalomi" * 8 + "suchanidiotandaloser")]
    rows += [(1000 + i, t) for i, t in enumerate([*hidden, None, "", sentence(rnd, parts[:3])])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert all(got[1000 + i] >= 0.3 for i in range(6)) and all(got[1006 + i] < 0.3 for i in range(3))
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    restorer = Restorer(character_model(docs.withColumnRenamed("doc_id", "id")))
    assert restorer.restore("1d10t") == "idiot"


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <header><h1>Site</h1></header><div class="menu"><ul><li>Home</li></ul></div>
      <div id='cookie-notice'>We use <b>cookies</b></div>
      <div class="content"><h1>News &amp; more</h1><p>First  <a href="x">para</a>.<div class="ad">Buy!</div>
      <p>b &lt; c<br>d</p></div><div class=sidebar><p>Other</p></div><form><input name=q>Go</form>
      <div id="comments"><p>Great!</p><div>reply</div></div><footer>(c)"""
    want = "News & more First para. b < c d"
    assert main_text(page) == want
    assert main_text(page.replace('<div class="content">', "<article>")) == want
    rows = spark.createDataFrame([(1, page, "old"), (1, page, "old"), (2, None, ""), (3, "", ""), (4, "x", "")],
                                 "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_main_text(rows).collect()) == [
        (1, want), (1, want), (2, ""), (3, ""), (4, "x")]


def test_wrappers_named_like_other_parts_keep_their_article():
    body = "<p>The whole story of the day.</p>"
    for name in ("layout has-sidebar", "sidebar-layout", "site-search"):
        assert main_text(f'<div class="{name}"><article>{body}</article></div>') == "The whole story of the day."
        assert main_text(f'<div class="{name}"><div>{body}</div></div>') == "The whole story of the day."
    teaser = '<div class="related"><article><p>More</p></article></div>'
    assert main_text(f"<div>{body}</div>{teaser}") == "The whole story of the day."
    assert main_text(f'<nav>{"Menu " * 90}</nav><div>{body}</div>') == "The whole story of the day."


def test_short_text_after_left_out_parts():
    long, other = "word " * 60 + "end.", '<div class="ad">Buy!</div><form>Go</form>'
    assert main_text(f"<div><p>{long}</p>{other}<p>Bye.</p></div>") == f"{long} Bye."
    gap = "<div><div><div>"
    assert main_text(f"<p>{long}</p>{gap}<p>Short.</p>{gap}<p>{long}</p>") == f"{long} Short. {long}"
    assert main_text(f"<div><p>{long}</p></div><div>{other}<p>Imprint</p></div>") == long


def test_top_products(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(1500, 6)) * rng.choice([1, 30, 300], (1500, 1))).astype(int)
    vectors[100:140] = vectors[100]
    vectors[200:230] = 0
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    extra = [(5000, None, 0), (5001, [], 0), (5002, [1, 2], 0)]
    frame = spark.createDataFrame(rows + extra, "vec_id long, vector array<long>, score long")
    found = top_products(frame.where("vec_id % 50 = 0"), frame)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        assert got[query] == [(i, scores[i]) for i in order]
    assert top_products(frame.limit(0), frame).isEmpty()


def test_numerals_are_no_letters(spark):
    texts = spark.createDataFrame([(1, "½ ② Ⅷ 7"), (2, "½ cup")], "doc_id long, text string")
    known = spark.createDataFrame([("en", "a cup of tea")], "lang string, text string")
    assert {r.doc_id: r.lang_pred for r in predict_language(texts, known).collect()} == {1: "und", 2: "en"}


def test_words_in_marked_inline_elements_and_after_odd_tags_stay():
    body = ("<p>We <a class='nav-link'>read the report</a> and <span class='search-hit'>found</span> it.</p>"
            "<svg/><p>Second part.</p><svg-icon></svg-icon><title-card></title-card><p>Third part.</p>"
            "<svg viewBox='0 0 9 9'><text>drawn</text></svg><p>Last part.</p>")
    assert main_text(f"<html><body>{body}</body></html>") == (
        "We read the report and found it. Second part. Third part. Last part.")
