"""Personal data in texts: exact rules, and what boosted trees find beyond them.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers. Generators with
high recall then propose every span that looks at all like one, and boosted trees rate each by
its format and its surroundings. The trees learn from the rules' own finds, and from those that
stand behind a word like "phone", or have an area code in brackets, also without the marks that
the rules look for: a phone number without its plus or country code, a mail address without its
domain's ending. So they know what such data look like where the rules pass them over. For each
kind, a threshold is set on held-out documents so that nearly all selected spans are right
there; selected spans that the rules missed are reported as "contact" (with an @) or "number".

All work on texts is done by Spark's own functions. Only counts of each combination of
features come to the driver, where the trees are grown; the number of combinations is fixed.
Trees go back as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import durable

RULES = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# A match can only start where a run of its first characters starts, or right behind the last
# match; saying so keeps the search linear in runs of any length.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "contact": r"(?:(?<![^\s@<>\"',;:])|\G)[^\s@<>\"',;:]++@[^\s@<>\"',;:]++",
    "number": r"(?:(?<![0-9+(])|\G)\+?\(?[0-9](?:[ ().-]{0,2}[0-9])++",
}
PART = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
CUES = r"(?i)\b(?:tel|phone|telephone|mobile|fax|call|e?mail|contact|card|visa|ip|host|address)\W*$"
# Number of values of each feature of a proposed span.
FEATURES = {"at": 2, "digits": 21, "groups": 6, "dots": 5, "plus": 2, "brackets": 2, "before": 4, "after": 4, "cue": 2}
BLOCK = 256
TREES, DEPTH, RATE = 30, 3, 0.3
FORMAT = ["at", "digits", "groups", "dots", "plus", "brackets"]
CONFIRMED = 0.98  # least share of right ones among the spans selected on held-out documents


def totals_before(sizes: Column) -> Column:
    """For each of an array's numbers, the sum of those before it.

    An array grows by being copied, so totals are made in blocks first; a text with very many
    matches thus takes time in proportion to them.
    """
    def sums(numbers: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.expr("cast(array() as array<int>)").alias("before"))
        return F.aggregate(numbers, start, lambda done, size: F.struct(
            (done["total"] + size).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                         lambda nth: sums(F.slice(sizes, nth * BLOCK + 1, F.lit(BLOCK))))
    firsts = sums(F.transform(blocks, lambda block: block["total"]))["before"]
    return F.flatten(F.zip_with(blocks, firsts, lambda block, first: F.transform(block["before"], lambda total: total + first)))


def found_spans(found: Column, gaps: Column) -> Column:
    """Matches with start, end (code points), text and the characters around them.

    ``found`` holds a pattern's matches and ``gaps`` the texts between them.
    """
    behind = F.slice(gaps, F.lit(1), F.size(found))
    sizes = F.zip_with(found, behind, lambda match, gap: F.length(match) + F.length(gap))
    # As the entry of an array, the sizes are worked out once and not once per block.
    before = F.get(F.transform(F.array(sizes), totals_before), F.lit(0))
    zipped = F.arrays_zip(found.alias("match"), behind.alias("gap"), F.slice(gaps, F.lit(2), F.size(found)).alias("next"),
                          before.alias("at"))
    return F.transform(zipped, lambda one: F.struct(
        (one["at"] + F.length(one["gap"])).alias("start"),
        (one["at"] + F.length(one["gap"]) + F.length(one["match"])).alias("end"), one["match"].alias("text"),
        F.right(one["gap"], F.lit(16)).alias("before"), F.left(one["next"], F.lit(1)).alias("after")))


def holds(kind: str, text: Column) -> Column:
    """Whether a match of a rule's pattern passes the rule's check."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.rlike(PART))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def features(span: Column) -> dict[str, Column]:
    """Format and surroundings of a proposed span, as small whole numbers."""
    text = span["text"]

    def count(pattern: str, most: int) -> Column:
        return F.least(F.regexp_count(text, F.lit(pattern)), F.lit(most))

    def kind(character: Column) -> Column:
        return F.when(character == "", 0).when(character.rlike(r"\s"), 1).when(character.rlike(r"[\p{L}\p{N}]"), 2).otherwise(3)

    return {"at": F.contains(text, F.lit("@")).cast("int"), "digits": count("[0-9]", 20), "groups": count("[0-9]+", 5),
            "dots": count(r"\.", 4), "plus": F.startswith(text, F.lit("+")).cast("int"),
            "brackets": F.contains(text, F.lit("(")).cast("int"), "before": kind(F.right(span["before"], F.lit(1))),
            "after": kind(span["after"]), "cue": span["before"].rlike(CUES).cast("int")}


def unmarked(text: Column) -> Column:
    """The forms that a phone number or mail address takes without the marks its rule looks for."""
    no_ending = F.regexp_replace(text, r"(@[^.]*)\..*", "$1")
    no_plus = F.substring(text, F.lit(2), F.length(text))
    no_country = F.regexp_replace(text, r"^\+(?:[0-9]{1,3}[ .-]+(?=[(0-9])|[0-9]{2})", "")
    return F.when(F.contains(text, F.lit("@")), F.array(no_ending)).when(F.startswith(text, F.lit("+")), F.array(no_plus, no_country)) \
        .otherwise(F.expr("cast(array() as array<string>)"))


def scan(docs: DataFrame) -> DataFrame:
    """What a text holds, per doc_id.

    ``rules`` has the spans found by rule (start, nth rule, end), ``proposed`` all proposed
    spans with their features and whether a rule confirms them, and ``bare`` the features
    that confirmed ones behind a telling word or with brackets have without their marks.
    """
    text = F.coalesce("text", F.lit(""))
    digit, at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    needs = {"email": at, "contact": at, "phone": digit & F.contains(text, F.lit("+")), "ip": digit, "card": digit, "number": digit}
    patterns = PATTERNS | PROPOSALS
    texts = docs.select("doc_id", *[F.when(needs[k], text).otherwise("").alias(k) for k in patterns])
    cut = texts.select("doc_id", *[c for k, p in patterns.items() for c in (
        F.regexp_extract_all(k, F.lit(p), F.lit(0)).alias(f"{k}_found"), F.split(k, p, -1).alias(f"{k}_gaps"))])
    spans = cut.select("doc_id", *[found_spans(F.col(f"{k}_found"), F.col(f"{k}_gaps")).alias(k) for k in patterns])

    def ruled(nth: int, kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: holds(kind, s["text"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(nth).alias("rule"), s["end"].alias("end")))

    spans = spans.select("doc_id", F.array_sort(F.concat(*[ruled(i, k) for i, k in enumerate(RULES)])).alias("rules"),
                         F.concat(*PROPOSALS).alias("near"))

    def confirmed(s: Column) -> Column:
        return F.exists("rules", lambda r: (r["start"] == s["start"]) & (r["end"] == s["end"]))

    def featured(s: Column) -> list[Column]:
        return [c.alias(n) for n, c in features(s).items()]

    told = F.filter("near", lambda s: (s["before"].rlike(CUES) | F.contains(s["text"], F.lit("("))) & confirmed(s))
    bare = F.flatten(F.transform(told, lambda s: F.transform(unmarked(s["text"]), lambda text: F.struct(
        text.alias("text"), s["before"].alias("before"), s["after"].alias("after")))))
    return spans.select("doc_id", "rules", F.transform(bare, lambda s: F.struct(*featured(s))).alias("bare"), F.transform("near", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), *featured(s), confirmed(s).alias("confirmed"),
        F.exists("rules", lambda r: (r["start"] < s["end"]) & (r["end"] > s["start"])).alias("known"))).alias("proposed"))


def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
    """A regression tree as nested (feature, largest value on the left, left, right), with numbers as leaves."""
    total, mass = gradient.sum(), weight.sum() + 1
    best, cut = 1e-3, None
    for feature, size in enumerate(FEATURES.values()) if depth else ():
        g = np.bincount(rows[:, feature], gradient, size).cumsum()[:-1]
        w = np.bincount(rows[:, feature], weight, size).cumsum()[:-1]
        gain = g ** 2 / (w + 1) + (total - g) ** 2 / (mass - w) - total ** 2 / mass
        if gain.max() > best:
            best, cut = gain.max(), (feature, int(gain.argmax()))
    if cut is None:
        return RATE * total / mass
    left = rows[:, cut[0]] <= cut[1]
    return *cut, *(grow(rows[side], gradient[side], weight[side], depth - 1) for side in (left, ~left))


def values(tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, most, left, right = tree
    return np.where(rows[:, feature] <= most, values(left, rows), values(right, rows))


def train(counts: list[tuple]) -> tuple[list, list[float]]:
    """Trees, and the score to select from for numbers and for contacts.

    ``counts`` has, per combination of features and held_out, the spans that no rule
    confirms, those that one does, and the confirmed ones without their marks. What stands
    behind a telling word or has brackets, in the format of the last kind, is left out of the first: whether
    it is personal is the question.
    """
    table = np.array(counts, dtype=np.int64).reshape(-1, len(FEATURES) + 4)
    rows, held, other, good = table[:, :-4], table[:, -4] == 1, table[:, -3].astype(float), table[:, -2:].sum(axis=1).astype(float)
    formats = {tuple(row) for row in rows[table[:, -1] > 0][:, :len(FORMAT)].tolist()}
    brackets = FORMAT.index("brackets")
    open_question = [(row[-1] or row[brackets]) and tuple(row[:len(FORMAT)]) in formats for row in rows.tolist()]
    other[np.array(open_question, dtype=bool)] = 0
    n = good + other
    rows, held, good, n = (column[n > 0] for column in (rows, held, good, n))
    trees, score = [], np.zeros(len(rows))
    for _ in range(TREES if (~held).any() else 0):
        chance = 1 / (1 + np.exp(-score))
        trees.append(grow(rows[~held], (good - n * chance)[~held], (n * chance * (1 - chance))[~held], DEPTH))
        score += values(trees[-1], rows)

    def limit(mine: np.ndarray) -> float:
        order = np.argsort(-score[mine], kind="stable")
        ranked = score[mine][order]
        share = good[mine][order].cumsum() / n[mine][order].cumsum()
        last = np.append(ranked[1:] != ranked[:-1], True)[:len(ranked)]
        passed = ranked[last & (share >= CONFIRMED)]
        return float(passed.min()) if len(passed) else float("inf")

    return trees, [limit(held & (rows[:, 0] == at)) for at in (0, 1)]


def tree_score(tree, span: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, most, left, right = tree
    return F.when(span[list(FEATURES)[feature]] <= most, tree_score(left, span)).otherwise(tree_score(right, span))


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in each text: doc_id and spans (kind, start, end, by_rule), by start.

    Starts and ends count code points, ends are exclusive. Spans of different rules may
    overlap; added ones overlap no rule's span. Null and empty texts have no spans. Rows
    that repeat a doc_id are searched each. An empty table gives an empty result.
    """
    scanned = durable(scan(docs))
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).cast("int").alias("held_out")

    def labelled(spans: str, label: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[n].alias(n) for n in FEATURES], label(s).alias("label")))

    examples = F.concat(labelled("proposed", lambda s: s["confirmed"].cast("int")), labelled("bare", lambda s: F.lit(2)))
    counts = scanned.select(held, F.explode(examples).alias("s")).groupBy(*[f"s.{n}" for n in FEATURES], "held_out") \
        .agg(*[F.count_if(F.col("s.label") == label) for label in range(3)]).collect()
    trees, (number_limit, contact_limit) = train([tuple(r) for r in sorted(counts)])

    def selected(span: Column) -> Column:
        score = reduce(lambda a, b: a + b, [tree_score(t, span) for t in trees], F.lit(0.0))
        return ~span["known"] & (score >= F.when(span["at"] == 1, contact_limit).otherwise(number_limit))

    kinds = F.array(*map(F.lit, RULES))
    ruled = F.transform("rules", lambda r: F.struct(r["start"].alias("start"), r["rule"].alias("nth"), F.get(kinds, r["rule"]).alias("kind"),
                                                    r["end"].alias("end"), F.lit(True).alias("by_rule")))
    added = F.transform(F.filter("proposed", selected), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(RULES)).alias("nth"), F.when(s["at"] == 1, "contact").otherwise("number").alias("kind"),
        s["end"].alias("end"), F.lit(False).alias("by_rule")))
    return scanned.select("doc_id", F.transform(F.array_sort(F.concat(ruled, added)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["by_rule"].alias("by_rule"))).alias("spans"))
