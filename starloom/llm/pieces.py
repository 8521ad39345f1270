"""SentencePiece encoding and decoding of whole texts.

One pass over a text drives an Aho-Corasick automaton of all pieces. At each position the
automaton's output links name every piece that ends there, the longest first, and each
relaxes the best path to that position. What makes a path best depends on the model:

* unigram model: the largest sum of scores;
* merge model (BPE): the path that merging the best-scored neighbours again and again
  ends in. A path is that one exactly if no two neighbours in it would merge differently,
  so a piece is taken if it can stand next to the last piece before it.

Characters that no piece holds are written as their UTF-8 bytes where the model has byte
pieces. Words repeat, so a worker remembers the pieces of a bounded number of them.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_WORDS = 1 << 18
LONGEST_REMEMBERED = 64
SLICE_ROWS = 256
NEVER = float("-inf")


class Pieces(NamedTuple):
    """A model's vocabulary: text, score and kind of each id.

    Kinds are text, byte, unknown, control and never: a text that merges never end in. For
    merge models, halves names the two pieces that each longer piece is merged from.
    """

    texts: list[str]
    scores: list[float]
    kinds: list[str]
    halves: dict[str, tuple[str, str]]


def load_pieces(model_file: str) -> Pieces:
    """Read a .model file. Models whose scores are all whole numbers hold merge ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    kinds = ["byte" if model.is_byte(i) else "unknown" if model.is_unknown(i) else "control" if model.is_control(i)
             else "text" for i in ids]
    texts, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
    halves = {}
    if all(s.is_integer() for s in scores):
        ranks = {text: score for text, score, kind in zip(texts, scores, kinds) if kind == "text"}
        halves = {text: tuple(merged(text, ranks, text)) for text in ranks}
        kinds = ["never" if kind == "text" and len(halves[text]) > 2 else kind for text, kind in zip(texts, kinds)]
    return Pieces(texts, scores, kinds, halves)


def merged(text: str, scores: dict[str, float], but: str = "") -> list[str]:
    """Merge the best-scored pair of neighbours, the leftmost among equals, until none makes a piece other than ``but``."""
    parts = list(text)
    while len(parts) > 1:
        pairs = [scores.get(a + b, NEVER) if a + b != but else NEVER for a, b in zip(parts, parts[1:])]
        best = max(range(len(pairs)), key=pairs.__getitem__)
        if pairs[best] == NEVER:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


def encoder(pieces: Pieces) -> Callable[[str], list[int]]:
    """A function from a text to its piece ids."""
    import ahocorasick

    ids = {text: i for i, text in enumerate(pieces.texts) if pieces.kinds[i] in ("text", "never")}
    scores = {text: pieces.scores[i] for text, i in ids.items()}
    automaton = ahocorasick.Automaton()
    for text, i in ids.items():
        if pieces.kinds[i] == "text":
            automaton.add_word(text, (text, len(text)))
    automaton.make_automaton()
    unknown = pieces.kinds.index("unknown") if "unknown" in pieces.kinds else 0
    first_byte = pieces.kinds.index("byte") if "byte" in pieces.kinds else None
    worst = min(scores.values()) - 10

    def edge(piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is being merged, each with the score of the next merge."""
        steps, following = [], NEVER
        while True:
            steps.append((piece, following))
            if len(pieces.halves[piece]) != 2:
                return steps[::-1]
            following, piece = scores[piece], pieces.halves[piece][side]

    right_edge = lru_cache(None)(lambda piece: edge(piece, 1))
    left_edge = lru_cache(None)(lambda piece: edge(piece, 0))

    @lru_cache(1 << 18)
    def adjoin(left: str, right: str) -> bool:
        """Whether no merge across the border comes before those that make up both pieces."""
        lefts, rights = right_edge(left), left_edge(right)
        i = j = 0
        while True:
            (a, next_a), (b, next_b) = lefts[i], rights[j]
            across = scores.get(a + b, NEVER)
            if across > next_a and across >= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1

    def by_merges(word: str) -> list[str]:
        # The last piece of the path to each position; "" behind a character of no piece, which never merges.
        last = [""] * (len(word) + 1)
        for end, (piece, size) in automaton.iter(word):
            if not last[end + 1]:
                before = last[end + 1 - size]
                if not before or adjoin(before, piece):
                    last[end + 1] = piece
        return last

    def by_scores(word: str) -> list[str]:
        last, best, done = [""] * (len(word) + 1), [0.0] + [float("-inf")] * len(word), 0
        for end, (piece, size) in [*automaton.iter(word), (len(word), ("", 0))]:
            for at in range(done + 1, end + 1):  # no further piece ends there: the character may stand alone
                if best[at - 1] + worst > best[at]:
                    best[at], last[at] = best[at - 1] + worst, ""
            done = max(done, end)
            if size and best[end + 1 - size] + scores[piece] > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - size] + scores[piece], piece
        return last

    relaxed = by_merges if pieces.halves else by_scores

    def best_path(word: str) -> tuple[int, ...]:
        last, path, end = relaxed(word), [], len(word)
        while end:
            piece = last[end]
            if piece:
                path.append(ids[piece])
            elif first_byte is None:
                path.append(unknown)
            else:
                path += [first_byte + b for b in reversed(word[end - 1].encode())]
            end -= len(piece) or 1
        path.reverse()
        return tuple(path)  # the garbage collector passes over tuples of numbers

    remembered = lru_cache(REMEMBERED_WORDS)(best_path)
    # Where no piece spans a border between words or lines, each can be encoded on its own.
    inner = any(SPACE in text.lstrip(SPACE) for text in ids)
    line = "" if any("\n" in text for text in ids) else "\n"
    chunks = re.compile(r"(?s).+" if inner else f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + ("|\n" if line else ""))

    def encode(text: str) -> list[int]:
        found: list[int] = []
        if text:
            for chunk in chunks.findall(SPACE + text.replace(" ", SPACE)):
                found += remembered(chunk) if len(chunk) <= LONGEST_REMEMBERED else best_path(chunk)
        if first_byte is None and unknown in found:  # a run of unknown characters has one id
            found = [i for i, before in zip(found, [None, *found]) if i != unknown or before != unknown]
        return found

    return encode


def decoder(pieces: Pieces) -> Callable[[list[int]], str]:
    """A function from piece ids back to the text."""
    stand_for = {"text": lambda text: text.replace(SPACE, " ").encode(), "byte": lambda text: bytes([int(text[3:5], 16)]),
                 "unknown": lambda text: " ⁇ ".encode(), "control": lambda text: b""}
    stand_for["never"] = stand_for["text"]
    parts = [stand_for[kind](text) for text, kind in zip(pieces.texts, pieces.kinds)]

    def decode(ids: list[int]) -> str:
        return b"".join([parts[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")

    return decode


def encoded_batches(batches: Iterator[pa.Array], pieces: Pieces,
                    convert: Callable[[list[str | None], list[list[int] | None]], pa.Array]) -> Iterator[pa.Array]:
    """Encode batches of texts, and convert texts and ids to Arrow a few rows at a time."""
    run = encoder(pieces)
    gc.disable()  # nothing here makes reference cycles, and the remembered words are slow to search for them
    try:
        for batch in batches:
            parts = (batch.slice(at, SLICE_ROWS).to_pylist() for at in range(0, max(1, len(batch)), SLICE_ROWS))
            yield pa.concat_arrays([convert(texts, [None if t is None else run(t) for t in texts]) for texts in parts])
    finally:
        run = None
        gc.enable()
        gc.collect()


def encode_pieces(text: Column, pieces: Pieces) -> Column:
    """The piece ids of a text, as array<int>. Null stays null; an empty text has no pieces.

    A space is put before the text, as the models expect. Nothing else is normalised, so
    this suits models with identity normalisation, and decoding returns the text itself
    unless it holds U+2581, the sign that stands for a space in pieces.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded_batches(batches, pieces, lambda texts, ids: pa.array(ids, pa.list_(pa.int32())))

    # Spark would run a deterministic function again for every column made from its result.
    return encode.asNondeterministic()(text)


def round_trip(text: Column, pieces: Pieces) -> Column:
    """The piece ids of a text, as encode_pieces gives them, and whether decoding them restores the text.

    Both happen in one worker, so that a task needs no second one and the ids travel once.
    A null text has null ids and counts as restored.
    """
    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = decoder(pieces)

        def convert(texts: list[str | None], ids: list[list[int] | None]) -> pa.Array:
            restored = [t is None or decode(found) == t for t, found in zip(texts, ids)]
            return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())],
                                              ["piece_ids", "restored"])

        return encoded_batches(batches, pieces, convert)

    return encode_and_decode.asNondeterministic()(text)


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text that an array of piece ids stands for. Null stays null; control ids are left out."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = decoder(pieces)
        for batch in batches:
            ends, flat = batch.offsets.to_pylist(), batch.values.to_numpy(zero_copy_only=False)
            yield pa.array((run(flat[a:b].tolist()) if known else None for a, b, known in
                            zip(ends[:-1], ends[1:], batch.is_valid().to_pylist())), pa.string())

    return decode(ids)
