"""The text jobs over whole tables, against plain computations of the same."""

import zlib
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from sensorlake.llm import jobs
from sensorlake.llm.decontamination import find_leaks
from sensorlake.llm.ngram_join import near_duplicate_classes
from sensorlake.llm.storage import stored, table


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in table(spark, folder, "documents").collect()}


def test_packed_pieces_hold_every_token_once(spark, sf0001):
    tokenizer, pieces = Tokenizer.from_file(jobs.default_tokenizer()), {}
    sequences = {}
    for row in jobs.packed_sequences(spark, sf0001).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    given = texts(spark, sf0001)
    assert set(pieces) == set(given)
    for doc_id, text in given.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        place = 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            part = ids[place:place + row.length]
            assert (row.start, row.doc_tokens, row.ids_crc32) == (place, len(ids), zlib.crc32(part.tobytes()))
            place += row.length
        assert place == len(ids)
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 1024


def test_held_out_documents(spark, sf0001):
    given = texts(spark, sf0001)
    scores = jobs.toxicity_scores(spark, sf0001).collect()
    assert sorted(r.doc_id for r in scores) == sorted(given)
    for r in scores:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.predicted == int(r.score >= 0.3)
    found = jobs.document_languages(spark, sf0001).collect()
    assert sorted(r.doc_id for r in found) == sorted(given)
    langs = {r.doc_id: r.lang for r in table(spark, sf0001, "documents").collect()}
    judged = [r.lang_pred == langs[r.doc_id] for r in found
              if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) for r in found)
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_nearest_vectors(spark, sf0001):
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)))
            for r in table(spark, sf0001, "embeddings").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    want = {}
    for query, vector in rows:
        if query % 50 == 0:
            best = sorted((-int(vector @ other), i) for i, other in rows if i != query)[:5]
            want |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in jobs.nearest_vectors(spark, sf0001).collect()}
    assert got == want


def test_encoded_documents_decode_to_their_texts(spark, sf0001):
    got = {r.doc_id: r.decoded_sha256 for r in jobs.encoded_documents(spark, sf0001).collect()}
    assert got == {i: sha256(text.encode()).hexdigest() for i, text in texts(spark, sf0001).items()}


def test_pipeline_stages(spark, sf0001):
    docs, left = table(spark, sf0001, "documents"), {}
    for name, stage in STAGES[:-1]:
        kept = stored(stage(spark, docs, sf0001), name)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        left[name], docs = kept, kept
    clean = {r.doc_id for r in table(spark, sf0001, "labels").where("toxic = 0").collect()}
    given = {r.doc_id for r in table(spark, sf0001, "documents").select("doc_id").collect()}
    after = {r.doc_id for r in left["toxicity"].select("doc_id").collect()}
    assert len(clean & after) >= 0.98 * len(clean & given)
    assert near_duplicate_classes(left["near_duplicates"], words=5, percent=80).where(
        "doc_id <> component_id").isEmpty()
    assert find_leaks(left["decontamination"], table(spark, sf0001, "benchmark")).isEmpty()
    assert left["private_data"].count() == left["decontamination"].count()
    pieces = STAGES[-1][1](spark, docs, sf0001)
    assert pieces.select("doc_id").distinct().count() == docs.count()
