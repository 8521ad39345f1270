"""Token alignment, word encoding and phrases against plain versions, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import alignment, collocations as phrases
from starloom.llm.alignment import align_tokens, load_vocabularies, pair_counts
from starloom.llm.collocations import collocations
from starloom.llm.word_bpe import decode_words, encode_words, load_words

FOLDER = os.environ["TOKENIZER_DIR"]
SCRAPS = ["the", "The", "ing", "é", "é", "漢字", "\U0001F600", " ", "  ", "\n", "\t", " \n ", "▁", "'s", "12", "3", "-", "...",
          "<|endoftext|>", "<unk>", "<0x41>", "</s>", "Σ", "\u0085", "​", "\x1c", "zzzz", " the", " of the", "ſ"]


def made_up(seed, rows):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(SCRAPS) for _ in range(rng.randrange(25))) for _ in range(rows)]
    return [None, "", " ", "a", "a" * 30_000, "x y " * 20_000, *texts, *texts[:20]]


def table(spark, texts):
    rows = [(None if i == 7 else i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)


def plainly_aligned(texts, vocabularies):
    """Groups of every text, from both libraries' ids of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(vocabularies.first), sentencepiece.SentencePieceProcessor(model_proto=vocabularies.second)
    first.encode_special_tokens = True
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        sides = vocabularies.first_bytes, vocabularies.second_bytes
        if any(b"".join(side[i] for i in found) != f" {text}".encode() for side, found in zip(sides, ids)):
            yield []
            continue
        ends = [np.cumsum([len(side[i]) for i in found]).tolist() for side, found in zip(sides, ids)]
        cuts = np.array(sorted(set(ends[0]) & set(ends[1])))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                groups[np.searchsorted(cuts, end)][side].append(i)
        yield groups


def test_alignment_matches_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20_000)
    vocabularies = load_vocabularies(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    texts = made_up(5, 400)
    aligned = list(plainly_aligned(texts, vocabularies))
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in aligned]
    documents = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    want = Counter()
    for i, (groups, found) in enumerate(zip(aligned, links)):
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        want[None if i == 7 else i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()),
             sum(n for pair, n in found.items() if documents[pair] == highest[pair[0]]),
             sum(n * documents[pair] for pair, n in found.items()), text] += 1
    docs = table(spark, texts)
    assert Counter(map(tuple, align_tokens(docs, vocabularies).collect())) == want
    assert {tuple(r) for r in pair_counts(docs, vocabularies).collect()} == {
        (a, b, n, n == highest[a]) for (a, b), n in documents.items()}
    assert align_tokens(docs.limit(0), vocabularies).count() == 0
    blank = align_tokens(docs.where("doc_id < 2"), vocabularies).collect()
    assert sorted(map(tuple, blank)) == [(0, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]


def test_word_ids_match_the_library_and_decode(spark):
    from tokenizers import Tokenizer

    model = load_words(f"{FOLDER}/word_bpe_49k.json")
    library, texts = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json"), made_up(6, 1500)
    texts += ["͸ ꟢", "İΣ ΑΣ", "it's THE'LL", "<|startoftext|>a<|endoftext|> b"]
    want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    found = table(spark, texts).withColumn("nth", F.coalesce("doc_id", F.lit(7))) \
        .select("nth", encode_words(F.col("text"), model).alias("words")).select("nth", "words.*")
    rows = found.select("*", decode_words(F.col("ids"), model).alias("again")).orderBy("nth").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.decoded for r in rows] == [r.again for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]
    assert found.limit(0).count() == 0


def plain_collocations(rows, least, most):
    import re

    counts, totals = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 4):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + size])] += 1
    found = []
    for lang, grams in counts.items():
        for phrase, a in grams.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(longer) > len(phrase) and phrase in (longer[:2], longer[1:]) and n >= least and 100 * n >= 50 * a
                   for longer, n in grams.items()):
                continue
            cuts = [(10 ** 6 * a * a // (grams[phrase[:k]] * grams[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(phrase).encode(), grams[phrase[:k]], grams[phrase[k:]]))
    for lang, best in groupby(sorted(found), key=lambda row: row[0]):
        for rank, (_, score, a, phrase, left, right) in enumerate(list(best)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("block_words", [50, 10 ** 6])
def test_collocations_match_plain_counts(spark, monkeypatch, block_words):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "PART_BYTES", 4000)
    monkeypatch.setattr(phrases, "SPAN_BYTES", 100)
    rng = random.Random(8)
    words = ["a", "B", "of", "the", "The", "New", "york", "É", "é", "x y", "\t", "", ".", "\n", "ice cream", "of the", "in spite of"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choice(words) for _ in range(rng.randrange(60))), i) for i in range(300)]
    rows += [("en", None, 1), (None, "", 2), ("xx", "rare words", 3), ("en", "of the " * 500, 4)]
    docs = spark.createDataFrame(rows, "lang string, text string, n long").repartition(4)
    for most in (30, 2000):
        want = list(plain_collocations([row[:2] for row in rows], 10, most))
        assert sorted(map(tuple, collocations(docs, most=most).collect())) == sorted(want)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_of_very_many_words_are_counted_alike():
    rng = np.random.default_rng(1)
    first, second, third = rng.integers(0, 4, (3, 500))
    few = phrases.counted_runs(first, second, third)
    many = phrases.counted_runs(first * 10 ** 7, second * 10 ** 7, third * 10 ** 7, np.ones(500, np.int64))
    assert all(np.array_equal(x * scale, y) for x, y, scale in zip(few, many, (10 ** 7, 10 ** 7, 10 ** 7, 1)))
