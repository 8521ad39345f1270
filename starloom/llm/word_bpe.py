"""Byte-pair encoding of words with word ends, and decoding.

A word is a doubly linked list of symbols. A priority queue holds the merges that its
neighbours allow, by rank and then by place; an entry whose symbols have been merged
otherwise in the meantime is stale and skipped. Decoding puts the vocabulary's strings
together again.

No word spans white space, so texts are cut at spaces and line ends first, and a worker
remembers the ids of a bounded number of such parts and of words, as most of them repeat.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REMEMBERED_PARTS = 1 << 19
REMEMBERED_WORDS = 1 << 18
SLICE_ROWS = 256


def load_words(tokenizer_file: str) -> dict:
    """Read a tokenizer file (JSON) with byte-pair merges."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return json.load(file)


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it is visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(visible))
    letters = {b: chr(b) for b in visible} | {b: chr(0x100 + nth) for nth, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int], merges: list[tuple[str, str]]) -> list[str]:
    """Merge neighbours in order of rank, the leftmost first among equals, until no merge applies.

    ``merges`` lists the pairs by rank, and ``ranks`` is its inverse. A queue entry is one
    number, rank times the word's length plus place, as numbers compare faster than tuples.
    """
    end = len(symbols)
    found = map(ranks.get, zip(symbols, symbols[1:]))
    queue = [rank * end + at for at, rank in enumerate(found) if rank is not None]
    heapify(queue)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    while queue:
        rank, at = divmod(heappop(queue), end)
        left, right = merges[rank]
        gone = after[at]
        if symbols[at] != left or gone == end or symbols[gone] != right:
            continue  # stale
        merged = left + right
        symbols[at], symbols[gone] = merged, ""
        following, previous = after[gone], before[at]
        after[at] = following
        if following < end:
            before[following] = at
            rank = ranks.get((merged, symbols[following]))
            if rank is not None:
                heappush(queue, rank * end + at)
        if previous >= 0:
            rank = ranks.get((symbols[previous], merged))
            if rank is not None:
                heappush(queue, rank * end + previous)
    return [symbol for symbol in symbols if symbol]


def word_encoder(model: dict) -> Callable[[str], list[int]]:
    """A function from a text to its ids, without special tokens around it; their names inside the text count as they are."""
    import regex
    from tokenizers import Tokenizer

    bpe = model["model"]
    # The library is asked for white space and letter classes only, for which it needs no vocabulary.
    library = Tokenizer.from_str(json.dumps(model | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
    vocabulary, word_end = bpe["vocab"], bpe["end_of_word_suffix"] or ""
    merges = [tuple(pair) for pair in bpe["merges"]]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    names = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
    pattern = next(step["pattern"]["Regex"] for step in model["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
    words = regex.compile(pattern)
    lowers = [step["type"] for step in model["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
    letters = byte_letters()

    @lru_cache(REMEMBERED_WORDS)
    def encode_word(word: str) -> tuple[int, ...]:
        symbols = [*word[:-1], word[-1] + word_end]
        return tuple(vocabulary[symbol] for symbol in merge_symbols(symbols, ranks, merges) if symbol in vocabulary)

    def words_of(text: str) -> list[str]:
        if lowers and text.isprintable():
            text = normalize("NFC", text)
            # Letter by letter where lower() would look at the neighbours.
            text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
            return [word if word.isascii() else "".join([letters[b] for b in word.encode()]) for word in words.findall(text)]
        # White space, and characters that some versions of Unicode do not know yet: as the tokenizer's own library has it.
        return [word for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]

    @lru_cache(REMEMBERED_PARTS)
    def encode_part(part: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in names.split(part) if names else [part]:
            if piece in special:
                ids.append(special[piece])
            else:
                for word in words_of(piece):
                    ids += encode_word(word)
        return tuple(ids)

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        for part in text.replace("\n", " ").split(" "):
            ids += encode_part(part)
        return ids

    return encode


def word_decoder(model: dict) -> Callable[[list[int]], str]:
    """A function from ids to their strings in the vocabulary, put together with spaces; special tokens stay."""
    strings = {i: text for text, i in model["model"]["vocab"].items()}
    strings |= {token["id"]: token["content"] for token in model["added_tokens"]}
    return lambda ids: " ".join([strings[i] for i in ids])


def encode_words(text: Column, model: dict) -> Column:
    """A text's ids and what they decode to, as struct<ids binary, decoded string>.

    The ids are packed as little-endian 4-byte numbers, the form that training reads from
    disk. A null text counts as empty and has no ids.
    """
    @F.arrow_udf("ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = word_encoder(model), word_decoder(model)
        for batch in batches:
            slices = []
            for at in range(0, max(1, len(batch)), SLICE_ROWS):
                found = [encode(text or "") for text in batch.slice(at, SLICE_ROWS).to_pylist()]
                slices.append(pa.StructArray.from_arrays(
                    [pa.array([np.array(ids, "<u4").tobytes() for ids in found], pa.binary()),
                     pa.array([decode(ids) for ids in found], pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(slices)

    return encode_and_decode.asNondeterministic()(text)


def decode_words(ids: Column, model: dict) -> Column:
    """The strings of packed ids, as ``encode_words`` gives them. Null stays null."""
    @F.arrow_udf("string")
    def decode_packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = word_decoder(model)
        for batch in batches:
            yield pa.array([None if packed is None else decode(np.frombuffer(packed, "<u4").tolist())
                            for packed in batch.to_pylist()], pa.string())

    return decode_packed(ids)
