"""Packing and token counts against the tokenizer library and a plain greedy match."""

import json
import os
import struct

from tokenizers import Tokenizer

from sensorlake.llm.packing import Encoder, best_cuts, byte_characters, load_encoding, pack_sequences
from sensorlake.llm.token_counts import WordCounts, build_automaton, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["A b. C d? \n\n  e  ", None, "", "don't <|endoftext|> we'll\t x", "ß 1234 \xa0\x1c 中文 é" * 60,
         " ", "word " * 3000, "a\n\nb   c", "word " * 3000]


def frame(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length long")


def test_packed_ids_round_trip(spark):
    tokenizer = Tokenizer.from_file(PATH)
    pieces = pack_sequences(frame(spark), PATH).collect()
    for doc, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = [i for p in own for i in struct.unpack(f"<{p.length}I", p.ids)]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
    assert pack_sequences(frame(spark).limit(0), PATH).isEmpty()


def test_cuts_cost_least():
    places, prices, length = [3, 7, 8, 12, 15, 19, 20], [1, 4, 0, 4, 1, 4, 0], 8
    cost = {0: 0}
    for at, price in zip(places, prices):
        cost[at] = min(c + length - (at - i) + price for i, c in cost.items() if 0 < at - i <= length)
    cuts = best_cuts(places, prices, length)
    total = sum(length - (b - a) + prices[places.index(b)] for a, b in zip([0, *cuts], cuts))
    assert total == cost[20] and cuts[-1] == 20


def greedy(word, tokens):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in tokens), None)
        if size is None:
            return 1
        word, n = word[size:], n + 1
    return n


def test_counts_equal_greedy_match(spark):
    back = byte_characters()
    with open(PATH, encoding="utf-8") as file:
        tokens = {bytes(back[c] for c in t) for t in json.load(file)["model"]["vocab"]
                  if all(c in back for c in t)}
    want = [(i, len((t or "").encode().split()),
             sum(greedy(b" " + w, tokens) for w in (t or "").encode().split()))
            for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, count_tokens(frame(spark), PATH).collect())) == want


def test_words_that_no_tokens_spell():
    tokens = {b" ", b" a", b"ab", b"abcd", b"b", b"c"}
    counts = WordCounts(build_automaton(tokens))
    for word in (b"ab", b"abc", b"abcb", b"bcabcd", b"abcx", b"d", b"cab"):
        assert counts[word] == greedy(b" " + word, tokens)


def test_long_white_space_has_the_tokens_of_one_piece():
    with open(PATH, encoding="utf-8") as file:
        encoder = Encoder(load_encoding(file.read()))
    for text in (" " * 150_000 + "end", "start" + " " * 150_000, "a" + "\n" * 150_000 + " b　" + " " * 120_000 + "."):
        assert encoder.encode(text.encode()).tolist() == encoder.encoding.encode(text, allowed_special="all")
    assert len(encoder.encode(b" " * 2_000_000 + b"end")) > 1
