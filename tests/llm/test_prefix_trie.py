"""The trie of conversations against one made of dictionaries. All turns are made up for the tests."""

import hashlib

from sensorlake.llm.jobs import shared_beginnings
from sensorlake.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], set()).add(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return (sum(n for n, _ in below) or 1, own + sum(s for _, s in below))

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     len(children.get(node, [])), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_long_short_and_empty_conversations(spark):
    long = tuple(("user" if i % 2 else "assistant", f"line {i // 3} é") for i in range(150))
    conversations = {1: long, 2: long[:16], 3: long[:17] + (("user", "other"),), 4: long[:100] + long[:50],
                     5: (), 70000: long, 6: (("user", "hi"),), 7: (("", "hi"),), 8: long[:33], 9: ()}
    rows = [(conv, i, role or None, text, "x") for conv, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    found = shared_beginnings(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_trie(conversations)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 5, "", "", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes, ends = build_trie(turns)
    found = sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in nodes.collect())
    assert found == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1), (1, 3, 1, 1)]
    assert ends.count() == 2
    nodes, ends = build_trie(turns.limit(0))
    assert nodes.isEmpty() and ends.isEmpty()
