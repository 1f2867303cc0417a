"""Token ids against the tokenizer library. All texts are made up for the tests."""

import os
import random

import numpy as np
import tiktoken

from sensorlake.llm.byte_pairs import (PATTERN, RankQueue, WordIds, decode_ids, encode_texts,
                                       parse_ranks)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "it's <|endoftext|> we'll\t x\r\n\n  y", "ß 1234 \xa0\x1c 中文 é ½" * 60,
         "abab" * 40000, "word " * 400_000, "word " * 400_000, " \n" * 600_000 + "z", "a$$$!!�\x00"]


def library(pattern=PATTERN):
    with open(PATH, "rb") as file:
        ranks = parse_ranks(file.read())
    return ranks, tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark):
    _, encoding = library()
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids binary")
    decoded = decode_ids(encode_texts(docs, PATH), PATH).collect()
    assert len(decoded) == len(TEXTS)
    for row in decoded:
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.decoded == text.encode() and row.n_tokens == len(ids)
        if not text.startswith(" \n"):  # too long a run of white space for the library's pattern
            assert ids == encoding.encode_ordinary(text)
    assert encode_texts(docs.limit(0), PATH).isEmpty()


def test_random_words():
    ranks, encoding = library(r"[\s\S]+")
    rng, parts = random.Random(5), ["the", "in", "a", "b", "er", "é", "中", "tion", "'", "\x7f"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    packed = WordIds(ranks).encode([[w] for w in words])
    assert all(np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(w)
               for w, ids in zip(words, packed))


def test_merges_that_make_a_lower_rank():
    single = {bytes([b]): 300 + b for b in range(256)}
    # "bc" is joined first and then makes "abc", of a lower rank than the second "bc".
    ranks = single | {b"bc": 20, b"abc": 1, b"abcb": 0, b"cb": 30}
    ids = np.frombuffer(WordIds(ranks).encode([["abcbc"]])[0], "<u4").tolist()
    assert ids == [ranks[b"abcb"], ranks[b"c"]]


def test_queue_gives_the_lowest_rank():
    queue, rng = RankQueue(300_000), random.Random(3)
    ranks = [rng.randrange(300_000) for _ in range(2000)]
    for place, rank in enumerate(ranks):
        queue.add(rank, [place])
    taken = []
    while queue.places:
        rank = queue.lowest()
        taken += [(rank, place) for place in queue.take(rank)]
    assert taken == sorted((rank, place) for place, rank in enumerate(ranks))
