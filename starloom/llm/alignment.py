"""Alignment of two tokenizers: which tokens of one stand where tokens of the other do.

Where a token of either tokenizer ends at the same byte, both texts can be cut; the tokens
between two cuts form a group, and every token of one side in it is linked to every one of
the other. A pair of ids counts once per document that holds it linked.

Counting is external. A block of documents sorts its different pairs and splits them by the
first side's id (radix) into compressed runs. Each part's runs are merged with a heap, which
brings equal pairs together and all pairs of one first-side id in a row: their counts and
the highest one among them are known as soon as that id has passed, and go back to the
blocks, which keep their documents' own links. So an id that stands in every document costs
a part one entry per block and pair, not one per document.
"""

from __future__ import annotations

import json
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import merge
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import durable
from starloom.llm.spaced import spaced_parts
from starloom.llm.word_bpe import byte_letters
from starloom.llm.words import distinct

BLOCK_BYTES = 8 << 20  # text per block
PART_BYTES = 1 << 30  # text per part of the ids; its runs are a small share of that
ENCODED_AT_ONCE = 2048
LINKS_AT_ONCE = 1 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Vocabularies(NamedTuple):
    """Both tokenizers' files, and the bytes that each id stands for."""

    first: str
    second: bytes
    first_bytes: list[bytes]
    second_bytes: list[bytes]


def load_vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    """Read a byte-level BPE file (JSON) and a SentencePiece merge model.

    No token of theirs may hold a space after a visible character, as texts are encoded word
    by word; other vocabularies raise an error.
    """
    import sentencepiece

    with open(byte_level_file, encoding="utf-8") as file:
        first = file.read()
    with open(piece_file, "rb") as file:
        second = file.read()
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    tokens = {i: bytes(byte_of[letter] for letter in text) for text, i in json.loads(first)["model"]["vocab"].items()}
    model = sentencepiece.SentencePieceProcessor(model_proto=second)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    found = Vocabularies(first, second, [tokens.get(i, b"") for i in range(max(tokens) + 1)], pieces)
    if any(re.search(r"\S ", token.decode("utf-8", "replace")) for token in found.first_bytes + found.second_bytes):
        raise ValueError("a token holds a space after a visible character")
    return found


def squeezed(value: object) -> bytes:
    data = pickle.dumps(value, protocol=5)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueezed(data: bytes) -> object:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))


def offsets_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of ``values``, empty ones included."""
    return np.diff(offsets_of(values)[offsets])


def runs_at(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - offsets_of(counts)[:-1], counts)


class Links(NamedTuple):
    """What is known of each different part of a block's texts.

    groups holds the ids as text, counts the tokens of both sides, groups and links; links
    of part i are pairs[offsets[i]:offsets[i + 1]], each standing there times times.
    """

    groups: list[str]
    counts: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Linker:
    """Links the tokens of texts' parts."""

    def __init__(self, vocabularies: Vocabularies):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(vocabularies.first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.second)
        self.sides = vocabularies.first_bytes, vocabularies.second_bytes
        self.lengths = [np.array([len(token) for token in side]) for side in self.sides]
        self.width = len(self.sides[1])
        most = max(map(len, self.sides))
        self.inner, self.last_first, self.last_second = (
            np.array([f"{i}{mark}" for i in range(most)], object) for mark in ",|;")

    def link(self, parts: list[str]) -> Links:
        """Links of all parts. Those whose tokens do not spell them have none."""
        found = [links for at in range(0, len(parts), ENCODED_AT_ONCE) for links in self._link(parts[at:at + ENCODED_AT_ONCE])]
        counts = np.concatenate([links.counts for links in found])
        return Links([text for links in found for text in links.groups], counts,
                     offsets_of(np.concatenate([np.diff(links.offsets) for links in found])),
                     np.concatenate([links.pairs for links in found]), np.concatenate([links.times for links in found]))

    def _link(self, parts: list[str]) -> Iterator[Links]:
        """Encode parts as one text, or in halves where its tokens do not keep them apart."""
        text = " ".join(["", *parts])
        ids = [self.first.encode(text, add_special_tokens=False).ids, self.second.encode(text[1:], num_threads=1)]
        data = text.encode()
        if all(b"".join([side[i] for i in found]) == data for side, found in zip(self.sides, ids)):
            a, b = (np.array(found, np.int64) for found in ids)
            ends = [np.cumsum(lengths[found]) for lengths, found in zip(self.lengths, (a, b))]
            cuts = np.intersect1d(*ends, assume_unique=True)
            borders = np.cumsum([len(part.encode()) + 1 for part in parts])
            if np.isin(borders, cuts).all():
                yield self._linked(a, b, *(np.searchsorted(cuts, end) for end in ends), np.searchsorted(borders, cuts), len(parts))
                return
        if len(parts) == 1:
            yield Links([""], np.zeros((1, 4), np.int64), np.zeros(2, np.int64), *np.zeros((2, 0), np.int64))
            return
        half = len(parts) // 2
        yield from self._link(parts[:half])
        yield from self._link(parts[half:])

    def _linked(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, part: np.ndarray, parts: int) -> Links:
        """Links of tokens whose groups, and the groups' parts, are known."""
        groups = len(part)
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        starts = offsets_of(in_a + in_b)
        texts = np.empty(len(a) + len(b), object)
        ends_a, ends_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
        texts[np.arange(len(a)) + offsets_of(in_b)[group_a]] = np.where(ends_a, self.last_first[a], self.inner[a])
        texts[np.arange(len(b)) + offsets_of(in_a)[group_b + 1]] = np.where(ends_b, self.last_second[b], self.inner[b])
        per_part = [np.bincount(part, weights, parts).astype(np.int64) for weights in (in_a, in_b, None, in_a * in_b)]
        sizes = offsets_of(per_part[0] + per_part[1])
        # An id may stand in a group several times: pair the different ones and multiply.
        keys_a, times_a = np.unique(group_a * len(self.sides[0]) + a, return_counts=True)
        keys_b, times_b = np.unique(group_b * self.width + b, return_counts=True)
        owner, different_b = keys_a // len(self.sides[0]), np.bincount(keys_b // self.width, minlength=groups)
        partners = different_b[owner]
        right = runs_at(offsets_of(different_b)[owner], partners)
        pairs = np.repeat(keys_a % len(self.sides[0]) * self.width, partners) + keys_b[right] % self.width
        counted = np.bincount(np.repeat(part[owner], partners), minlength=parts)
        listed = texts.tolist()
        return Links(["".join(listed[x:y]) for x, y in zip(sizes[:-1], sizes[1:])], np.stack(per_part, axis=1),
                     offsets_of(counted), pairs, np.repeat(times_a, partners) * times_b[right])


class Block:
    """Documents of one block as numbers of their different parts."""

    def __init__(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids: list[int | None] = []
        self.parts: list[np.ndarray] = []
        self.bytes = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        parts = spaced_parts(text) if text else []
        self.ids.append(doc_id)
        self.parts.append(np.array([self.number[part] for part in parts], np.int32))
        self.bytes += len(text or "")

    def row(self, linker: Linker, radix: int) -> dict:
        """The block's links, and its different pairs with their numbers of documents, in a run per part of the ids."""
        links = linker.link(list(self.number) or [""])
        spelled = links.counts[:, 0] > 0
        parts = [p if spelled[p].all() else p[:0] for p in self.parts]
        sizes = np.array([len(p) for p in parts])
        different, links_pair = np.unique(links.pairs, return_inverse=True)
        documents = np.zeros(len(different), np.int64)
        links_of = np.diff(links.offsets)
        # A slice of documents at a time, so that memory does not depend on the block.
        slices = np.flatnonzero(np.diff(np.cumsum(sizes) // LINKS_AT_ONCE, prepend=-1))
        for x, y in zip(slices, [*slices[1:], len(parts)]):
            held = distinct(np.repeat(np.arange(y - x), sizes[x:y]) * len(links_of) + np.concatenate(parts[x:y]))
            doc, part = np.divmod(held, len(links_of))
            pair = links_pair[runs_at(links.offsets[part], links_of[part])]
            once = distinct(np.repeat(doc, links_of[part]) * max(1, len(different)) + pair)
            documents += np.bincount(once % max(1, len(different)), minlength=len(different))
        part_of = different // linker.width % radix
        runs = [{"part": int(part), "run": squeezed((different[part_of == part], documents[part_of == part]))}
                for part in np.unique(part_of)]
        kept = links._replace(pairs=links_pair.astype(np.int32), times=links.times.astype(np.int32))
        return {"links": squeezed((self.ids, sizes, np.concatenate(parts) if parts else [], tuple(kept), part_of.astype(np.int32))),
                "runs": runs}


def counted_runs(runs: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Merge sorted runs of pairs: the different pairs, their documents, which are their first id's best, and each run's places among them."""
    def entries(nth: int) -> Iterator[tuple[int, int, int]]:
        pairs, documents = runs[nth]
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at:at + 4096].tolist(), repeat(nth), documents[at:at + 4096].tolist())

    places: list[list[int]] = [[] for _ in runs]
    pairs, totals, last = [], [], None
    for pair, nth, documents in merge(*map(entries, range(len(runs)))):
        if pair != last:
            pairs.append(pair)
            totals.append(0)
            last = pair
        totals[-1] += documents
        places[nth].append(len(totals) - 1)
    pairs, totals = np.array(pairs, np.int64), np.array(totals, np.int64)
    # The pairs of one first id stand in a row.
    starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
    highest = np.maximum.reduceat(totals, starts) if len(pairs) else totals
    best = totals == np.repeat(highest, np.diff(np.append(starts, len(pairs))))
    return pairs, totals, best, [np.array(p, np.int64) for p in places]


def _blocks(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Linked blocks of documents: block, links, runs (part, run)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    radix = min(len(vocabularies.first_bytes), 8 + size // PART_BYTES)
    schema = pa.schema([("links", pa.binary()), ("runs", pa.list_(pa.struct([("part", pa.int32()), ("run", pa.binary())])))])

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker, block = Linker(vocabularies), Block()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py())
                if block.bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([block.row(linker, radix)], schema)
                    block = Block()
        if block.ids:
            yield pa.RecordBatch.from_pylist([block.row(linker, radix)], schema)

    linked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        link_blocks, "links binary, runs array<struct<part int, run binary>>")
    return durable(linked.withColumn("block", F.monotonically_increasing_id()))


def _runs(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.inline("runs"))


def pair_counts(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """The map between both vocabularies: a, b, documents (how many hold the pair linked) and best (no b of this a has more)."""
    width = len(vocabularies.second_bytes)

    def tally(table: pa.Table) -> pa.Table:
        pairs, totals, best, _ = counted_runs([unsqueezed(run.as_py()) for run in table["run"]], width)
        return pa.table({"a": pairs // width, "b": pairs % width, "documents": totals, "best": best})

    return _runs(_blocks(docs, vocabularies)).groupBy("part").applyInArrow(tally, "a long, b long, documents long, best boolean")


def align_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How both tokenizers cut every text, and how usual its links are in all of ``docs``.

    Returns per row: doc_id; n_a and n_b, its tokens; n_groups; n_links, pairs of token
    occurrences that share a group; n_best, those whose pair of ids is the most frequent one
    of its first id (ties included); count_sum, the sum of the pairs' document counts over
    all links; and groups, the ids as text, for example ``11,12|7;13|8,9``.

    Both tokenizers see a space before the text, and special tokens' names as plain text.
    Null and empty texts, and those whose tokens do not spell them out again, have no
    tokens: zeros and an empty string. Rows that repeat a doc_id count each. Other columns
    of ``docs`` are not read. An empty table gives an empty result.
    """
    width = len(vocabularies.second_bytes)

    def tally(table: pa.Table) -> pa.Table:
        _, totals, best, places = counted_runs([unsqueezed(run.as_py()) for run in table["run"]], width)
        return pa.table({"block": table["block"], "part": table["part"],
                         "found": pa.array([squeezed((totals[at], best[at])) for at in places], pa.binary())})

    def contribute(block: pa.Table, tallied: pa.Table) -> pa.Table:
        ids, sizes, parts, links, part_of = unsqueezed(block["links"][0].as_py())
        links = Links(*links)
        totals, best = np.zeros(len(part_of), np.int64), np.zeros(len(part_of), bool)
        for part, found in zip(tallied["part"].to_pylist(), tallied["found"]):
            totals[part_of == part], best[part_of == part] = unsqueezed(found.as_py())
        per_part = [*links.counts.T, sums_between(links.times * best[links.pairs], links.offsets),
                    sums_between(links.times * totals[links.pairs], links.offsets)]
        ends = offsets_of(sizes)
        parts = np.asarray(parts, np.int64)
        texts = ["".join([links.groups[p] for p in parts[x:y].tolist()])[:-1] for x, y in zip(ends[:-1], ends[1:])]
        return pa.table({"doc_id": pa.array(ids, pa.int64())} | {name: sums_between(values[parts], ends) for name, values in zip(COUNTS, per_part)}
                        | {"groups": pa.array(texts, pa.string())})

    blocks = _blocks(docs, vocabularies)
    tallied = _runs(blocks).groupBy("part").applyInArrow(tally, "block long, part int, found binary")
    return blocks.select("block", "links").groupBy("block").cogroup(tallied.groupBy("block")).applyInArrow(
        contribute, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", groups string")
