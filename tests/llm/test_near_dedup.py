from __future__ import annotations

import random
import re

import pytest

from starloom.llm import near_dedup
from starloom.llm.components import connected_components
from starloom.llm.near_dedup import drop_near_duplicates, near_duplicates


def texts():
    """Made-up texts: copies with a few words changed, chains of them, and texts that share a passage."""
    rng = random.Random(4)

    def prose(n):
        return [rng.choice("abcdefghijkl") + str(rng.randrange(50)) for _ in range(n)]

    found = [None, "", " \n", "one", "One", "two words", "TWO\twords ", "é É"]
    passage = prose(30)
    for size in (6, 40, 120, 3000):
        words = prose(size)
        for _ in range(8):
            found.append(" ".join(words))
            words = list(words)
            words[rng.randrange(size)] = "changed" + str(rng.random())
        found.append(" ".join(passage + prose(30)))
    return found * 2


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return {(key, len(sets[key]), group[key], group[key] == key) for key in sets}


@pytest.mark.parametrize("tile_rows", [20_000, 3])
def test_groups_match_brute_force_also_when_cut_into_tiles(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile_rows * 400)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, class_id string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_one_document_of_each_group_stays_and_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "x y z"), (5, "p q")], "doc_id long, text string")
    assert drop_near_duplicates(nameless).count() == 2


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {7: 7}


def test_different_texts_stay_under_one_null_or_repeated_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c d"), (None, None), (5, "e f"), (5, "g h"), (9, "e f"), (5, "g h")], "doc_id long, text string")
    assert sorted(str(tuple(r)) for r in drop_near_duplicates(docs).collect()) == [
        "(5, 'e f')", "(5, 'g h')", "(None, 'a b')", "(None, 'c d')", "(None, None)"]


def test_every_pair_just_above_the_threshold_is_found(spark):
    """Pairs of made-up texts with a similarity of 0.75 to 0.85, each text resembling one other only."""
    rng, rows = random.Random(9), []
    for pair in range(600):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 300))]
        end = round(len(words) * rng.uniform(0.78, 0.85))
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:end]))]
    similar = [(len(b.split()) - 4) / (len(a.split()) - 4) for (_, a), (_, b) in zip(rows[::2], rows[1::2])]
    assert min(similar) >= 0.75 and max(similar) < 0.86
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in rows}
