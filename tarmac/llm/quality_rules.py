"""Heuristic quality rules run as a short-circuit cascade."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Share of a clean text's different words that begin like an abusive one, where it wasn't measured.
ABUSE_CHANCE = 1e-4
#: A text is abusive if under one in so many clean texts of its length would hold as many abusive words.
CLEAN_TEXTS = 1000
PUNCTUATION = ".,;:!?#*$%&'\"()[]<>|"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _WordCodes(dict):
    """Stable 64-bit codes of words; forgotten when too many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


_codes = _WordCodes()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word, the same in every process."""
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


class Measured:
    """A text whose measures are each worked out once, when first asked for."""

    def __init__(self, text: str | None, abuse: frozenset[str] = frozenset(), abuse_chance: float = ABUSE_CHANCE):
        self.text = text or ""
        self.abuse = abuse
        self.abuse_chance = abuse_chance

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a 3-word window found twice or more in the text."""
        if self.n_words < 4:
            return 0
        codes = word_codes(self.words)
        windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]
        windows = windows * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
        in_order = np.sort(windows)
        repeated = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(repeated):
            return 0
        starts = np.isin(windows, repeated)
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift:shift + len(starts)] |= starts
        return int(inside.sum())

    @cached_property
    def different_words(self) -> set[str]:
        return {word.strip(PUNCTUATION) for word in self.text.lower().split()}

    @cached_property
    def n_abusive(self) -> int:
        """Different words that begin like an abusive one; a longer form of another, such as its plural, isn't counted."""
        found = {word for size in set(map(len, self.abuse)) for word in self.different_words if word[:size] in self.abuse}
        return sum(not any(word[:end] in found for end in range(4, len(word))) for word in found)

    @cached_property
    def is_abusive(self) -> bool:
        """Whether two or more words are abusive, and more than a clean text of as many different words holds by chance."""
        n, expected = self.n_abusive, self.abuse_chance * len(self.different_words)
        if n < 2 or n <= expected:
            return False
        if not expected:
            return True
        # Poisson chance of n words or more, bounded by a geometric series from its first term.
        chance = n * math.log(expected) - expected - math.lgamma(n + 1) - math.log1p(-expected / (n + 1))
        return chance < -math.log(CLEAN_TEXTS)


class Rule(NamedTuple):
    """A reason to reject a text; ``cost`` is what a word of it takes, in nanoseconds on one core.

    The costs were timed once. Timing them anew would give another order, and
    so other reasons, from run to run.
    """

    name: str
    rejects: Callable[[Measured], bool]
    cost: int


RULES = (
    Rule("few_words", lambda m: m.n_words < 50, 180),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words, 1000),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words, 140),
    Rule("repeated_lines", lambda m: 5 * m.n_dup_lines > 2 * len(m.lines), 35),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 12 * m.n_words, 200),
    Rule("abusive", lambda m: m.is_abusive, 1700),
)


def learn_abuse(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "toxic", texts_each: int = 3000) -> frozenset[str]:
    """Beginnings of 4 to 6 letters of the words that set abusive texts apart, in any language.

    Learns from at most ``texts_each`` whole texts labelled 1 and as many
    labelled 0, drawn by hash; of copies, which share the word of least hash, one
    is used. A beginning counts if it is in at least 5 texts and a fiftieth
    of the abusive ones, and 50 times rarer in the others; or if this holds for
    texts in which two or more words share it. Rows without id or label are left
    out; without abusive texts the set is empty.
    """
    def drawn(label: int) -> DataFrame:
        ids = labels.where(F.col(label_column) == label).select(F.col(id_column).alias("id")).dropna().distinct()
        return ids.orderBy(F.xxhash64("id"), "id").limit(texts_each).withColumn("abusive", F.lit(label == 1))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    starts = F.flatten(F.transform(words, lambda word: F.transform(F.array(*map(F.lit, (4, 5, 6))), lambda size: F.when(
        F.length(word) >= size, F.substring(word, F.lit(1), size)))))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
             .join(drawn(1).union(drawn(0)), "id")
             .groupBy("abusive", F.array_min(F.transform(words, lambda word: F.xxhash64(word))).alias("least word"))
             .agg(F.min_by("text", F.struct("id", F.xxhash64("text"))).alias("text")))
    sizes = {row.abusive: row.n for row in texts.groupBy("abusive").agg(F.count("*").alias("n")).collect()}
    abusive, others = sizes.get(True, 0), sizes.get(False, 0)

    def telling(least: int) -> Column:
        """Whether texts with so many words of this beginning are abusive as a rule."""
        n, rest = (F.count_if((F.col("abusive") == side) & (F.col("words") >= least)) for side in (True, False))
        return (n >= max(5, abusive / 50)) & (50 * rest * abusive <= n * others)

    found = (texts.select("abusive", "least word", F.explode(starts).alias("start")).where("start is not null")
             .groupBy("abusive", "least word", "start").agg(F.count("*").alias("words"))
             .groupBy("start").agg((telling(1) | telling(2)).alias("telling")).where("telling"))
    marks = {row.start for row in found.collect()}
    return frozenset(mark for mark in marks if not any(mark[:size] in marks for size in range(4, len(mark))))


def measure_abuse_chance(docs: DataFrame, labels: DataFrame, abuse: frozenset[str], *, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "toxic", texts: int = 3000) -> float:
    """Share of the different words of clean texts that begin like one of ``abuse``.

    Measured on at most ``texts`` whole texts labelled 0, drawn by hash; equal
    texts count once. One more such word is added, so that the share is never 0.
    Without labelled texts it is ``ABUSE_CHANCE``.
    """
    @F.arrow_udf("struct<abusive: bigint, words: bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        measured = [Measured(text.as_py(), abuse) for text in texts]
        return pa.array([{"abusive": m.n_abusive, "words": len(m.different_words)} for m in measured],
                        pa.struct([("abusive", pa.int64()), ("words", pa.int64())]))

    ids = labels.where(F.col(label_column) == 0).select(F.col(id_column).alias("id")).dropna().distinct()
    drawn = ids.orderBy(F.xxhash64("id"), "id").limit(texts)
    text = F.col(text_column).cast("string")
    found = (docs.select(F.col(id_column).alias("id"), text.alias("text")).join(drawn, "id")
             .select(F.xxhash64("text").alias("hash"), counts("text").alias("n")).distinct()
             .agg(F.sum("n.abusive").alias("abusive"), F.sum("n.words").alias("words")).first())
    return min(1.0, (found.abusive + 1) / found.words) if found.words else ABUSE_CHANCE


def draw_sample(texts: DataFrame, n: int) -> list[str | None]:
    """``n`` different texts from all over a one-column table, by hash: equal tables give equal samples."""
    column, = texts.columns
    coded = texts.withColumn("code", F.xxhash64(column))
    last = coded.select("code").distinct().orderBy("code").limit(n).agg(F.max("code")).first()[0]
    return coded.where(F.col("code") <= F.lit(last).cast("bigint")).dropDuplicates(["code"]).orderBy("code").toArrow().column(0).to_pylist()


def cascade_order(sample: list[str | None], rules: tuple[Rule, ...], abuse: frozenset[str] = frozenset(),
                  abuse_chance: float = ABUSE_CHANCE) -> tuple[Rule, ...]:
    """Rules by falling rejections per cost on the sample; ties keep their order.

    Each rule is judged on what the rules before it let through, as it will run.
    """
    left = [Measured(text, abuse, abuse_chance) for text in sample]
    ordered: list[Rule] = []
    while len(ordered) < len(rules):
        cost = 1 + sum(measured.n_words for measured in left)
        best = max((rule for rule in rules if rule not in ordered), key=lambda rule: sum(map(rule.rejects, left)) / (rule.cost * cost))
        ordered.append(best)
        left = [measured for measured in left if not best.rejects(measured)]
    return tuple(ordered)


def judge(docs: DataFrame, *, text_column: str = "text", name: str = "quality", rules: tuple[Rule, ...] = RULES,
          abuse: frozenset[str] = frozenset(), abuse_chance: float = ABUSE_CHANCE, report: tuple[str, ...] = (),
          sample_rows: int = 200) -> DataFrame:
    """Add a struct called ``name`` to every row: ``kept``, ``rejected_by`` and the measures in ``report``.

    A document is kept if no rule rejects it. Rules run in the order of
    rejections per cost, estimated on ``sample_rows`` different texts from all over
    the table, and stop at the first that rejects; the order changes the time and
    ``rejected_by``, never ``kept``. Measures a document was rejected without are not worked
    out, save those in ``report`` (names of ``MEASURES``). ``abuse`` holds the
    beginnings of abusive words, such as :func:`learn_abuse` finds, and
    ``abuse_chance`` how often clean texts hold them, which
    :func:`measure_abuse_chance` tells.

    A null text has no words. Every row is judged alone, so repeated rows get
    equal verdicts; an empty table gives none. A column called ``name`` is
    replaced.
    """
    text = F.col(text_column).cast("string")
    ordered = cascade_order(draw_sample(docs.select(text.alias("text")), sample_rows), rules, abuse, abuse_chance)
    kind = pa.struct([("kept", pa.bool_()), ("rejected_by", pa.string()), *((name, pa.int64()) for name in report)])

    @F.arrow_udf("struct<kept: boolean, rejected_by: string" + "".join(f", {name}: bigint" for name in report) + ">")
    def verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for value in texts:
                measured = Measured(value.as_py(), abuse, abuse_chance)
                row = {name: getattr(measured, name) for name in report}
                by = next((rule.name for rule in ordered if rule.rejects(measured)), None)
                out.append(row | {"kept": by is None, "rejected_by": by})
            yield pa.array(out, kind)

    return docs.withColumn(name, verdicts(text))
