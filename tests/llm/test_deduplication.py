"""Passage removal and the n-gram join against brute force over small made-up texts."""

import random
import re
from collections import Counter

from corpus_pipeline import drop_near_duplicates
from sensorlake.llm.ngram_join import near_duplicate_classes
from sensorlake.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, node long, block string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_rows():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcé", k=rnd.randint(1, 4)))
    texts = [" ".join(word() for _ in range(n)) for n in (0, 1, 3, 34, 35, 36, 60, 200, 400)]
    passage = texts[6]
    texts += [passage + " tail", "head\t" + passage, texts[7][:300], texts[3] + "\n" + texts[3]]
    for edits in range(8):  # near copies of one text
        copy = texts[7].split()
        for _ in range(edits):
            copy[rnd.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [None, "", " \n ", "A b C d", "a B c D", "\x1c\xa0 x", texts[8], texts[8]]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return rows + rows[-1:]


def test_cover_gives_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(spark):
    rows = made_up_rows()
    seen = Counter(tuple(words(r[1])[i:i + 35]) for r in rows for i in range(len(words(r[1])) - 34))
    want = []
    for doc, text, *_ in rows:
        found = words(text)
        gone = {k for i in range(len(found) - 34) if seen[tuple(found[i:i + 35])] > 1
                for k in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        want.append((doc, len(found), len(gone), kept))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_near_duplicate_classes(spark):
    rows = made_up_rows()
    sets = []
    for _, text, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets.append({tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min(r[0] for r, y in zip(rows, label) if y == x) for x in label}
    want = sorted((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label))
    assert sorted(map(tuple, near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect())) == want


def test_rows_without_an_id_hide_no_links(spark):
    text = [f"w{i}" for i in range(200)]
    a, b, c = (" ".join(text[:200 - n] + ["x"] * n) for n in (0, 10, 20))
    rows = [(None, a), (7, a), (8, b), (None, c), (9, "alone"), (9, "other text")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 7), (0, 7), (7, 7), (8, 7), (9, 9), (9, 9)]


def test_stage_drops_copies_that_share_four_fifths(spark):
    text = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:90] + ["x"] * 10)), (3, " ".join(text[:80] + ["y"] * 20))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).isEmpty()
    assert near_duplicate_classes(empty).isEmpty()


def test_long_texts_with_unequal_numbers_of_hash_ranges(spark):
    words = [f"w{i}" for i in range(5000)]
    rows = [(1, words[:1010]), (2, words[:1050]), (3, words[:1300]), (4, words[1000:3000]), (5, words[990:1990])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
