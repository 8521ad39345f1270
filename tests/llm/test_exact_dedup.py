from __future__ import annotations

import hashlib

from starloom.llm.exact_dedup import drop_duplicates, exact_duplicates

TEXTS = ["Hello", "hello", "HELLO ", None, "", "Ä", "ä", "a" * 100_000, "A" * 100_000, "x"]


def rows(spark):
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, keep_id string")


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_match_brute_force(spark):
    groups = {}
    for i, text in enumerate(TEXTS * 3):
        groups.setdefault(normal(text), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(rows(spark)).collect()} == want


def test_survivors_keep_their_columns(spark):
    docs = rows(spark)
    left = drop_duplicates(docs.unionAll(docs))
    assert left.columns == docs.columns
    ids = sorted(r.doc_id for r in left.collect())
    assert len(ids) == len(set(ids)) == len({normal(t) for t in TEXTS})


def test_empty_table(spark):
    assert exact_duplicates(rows(spark).limit(0)).count() == 0


def test_a_document_without_id_stays_unless_it_is_a_copy(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == {(None, None, True), (1, 1, True)}
    assert drop_duplicates(docs).count() == 2
    copy = spark.createDataFrame([(1, "A")], "doc_id long, text string")
    assert {r.doc_id for r in drop_duplicates(docs.unionAll(copy).where("text <> 'b'")).collect()} == {1}


def test_different_texts_stay_under_one_null_or_repeated_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c d"), (None, None), (5, "e f"), (5, "g h"), (9, "e f"), (5, "g h")], "doc_id long, text string")
    assert sorted(str(tuple(r)) for r in drop_duplicates(docs).collect()) == [
        "(5, 'g h')", "(9, 'e f')", "(None, 'a b')", "(None, 'c d')", "(None, None)"]
