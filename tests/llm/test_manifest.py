"""Witnesses against a tree that is built level by level. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.jobs import audited_rows
from sensorlake.llm.manifest import BLOCK, folded_root, row_digest, with_witnesses


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes, run=8):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + run]) for i in range(0, len(nodes), run)]
    return nodes[0]


def described(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "b": 9, "ä": 64, "a": 65, "": 1}, {"a": BLOCK + 1, "b": BLOCK}])
def test_every_leaf_leads_to_the_root(spark, sizes):
    rows = [(i * 7 % 1009, lang, f"{lang} {i}") for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "key long, lang string, witness_text string").withColumn(
        "leaf", row_digest("key", "lang", "witness_text"))
    found = with_witnesses(leaves, "lang", "key").withColumn("again", folded_root("leaf", "witness")).collect()
    groups = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: tree_root([described(r) for r in sorted(r for r in rows if r[1] == lang)])
                for lang in groups}
    root = tree_root([subroots[lang] for lang in groups])
    assert len(found) == len(rows)
    for row in found:
        assert row.leaf == described([row.key, row.lang, row.witness_text])
        assert (row.subroot, row.root, row.again) == (subroots[row.lang], root, root)


def test_changed_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string, root string, copy string"
    rows = [(1, None, None, None, None, "x", None), (2, "s", "en", 1, "A", "x", "a"),
            (3, "s", "en", 1, "", "x", ""), (3, "s", "en", 1, "", "x", ""), (None, "s", "en", 0, "é" * 99999, None, "é")]
    docs = spark.createDataFrame(rows, schema)
    found = audited_rows(docs, "copy").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [
        (0, False), (1, True), (2, False), (3, True), (3, True)]
    assert all((r.folded_root == r.root) == r.verified for r in found)
    assert audited_rows(docs.where(F.lit(False)), "copy").isEmpty()
