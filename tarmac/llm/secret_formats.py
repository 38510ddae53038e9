"""Find credentials by known patterns, and by formats learned from the credentials found so."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.tables import merge_best

VALUE = "A-Za-z0-9+/_.=-"
#: Kind, pattern, group that holds the credential, and its least length.
PATTERNS = (
    ("assign", re.compile(rf"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{VALUE}]+)"""), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
RUN = re.compile(rf"[{VALUE}]+")
#: Characters that may join a credential to its name or to another one, and may also lie within it.
PART = re.compile(r"[A-Za-z0-9]+")
#: Letters and digits that take turns at least twice.
MIXED = re.compile(r"[0-9][^0-9A-Za-z]*+[A-Za-z][^0-9]*+[0-9]|[A-Za-z][^0-9A-Za-z]*+[0-9][^A-Za-z]*+[A-Za-z]")
#: Runs of this length are scored whole whatever lengths the learned credentials have.
LONG_RUN = 16
#: A text without a match of this holds no pattern.
WORTH_A_LOOK = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}""")
REDACTED = "[REDACTED]"

#: Characters of one class are taken to be equally likely, which keeps the automata small.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/_.=-")
CLASS_OF = {char: i for i, chars in enumerate(CLASSES) for char in chars}
END = len(CLASSES)
#: About how often names, file names and addresses use each class; a format has to explain a credential better.
ORDINARY = (0.03, 0.28, 0.62, 0.01, 0.03, 0.03)
ORDINARY_BITS = {char: math.log2(ORDINARY[i] / len(CLASSES[i])) for char, i in CLASS_OF.items()}


class Automaton:
    """A probabilistic automaton merged from the prefix tree of example strings.

    The tree's states are taken from the most visited on. Each joins the state
    whose continuations are most like its own, or stays apart if all others
    differ from it. Compared are the classes at every distance ahead, the end
    among them, so lengths and the places of separators are learned: two
    states differ if two distributions are ``APART`` times as likely as one at
    any distance. Rare states join by likeness as well, not for want of proof
    against it.
    """

    APART = 20

    def __init__(self, examples: list[str]):
        self.next: list[dict[int, int]] = [{}]
        tails = [np.array([*map(CLASS_OF.__getitem__, example), END]) for example in examples]
        # How often each class lies at each distance ahead of a state.
        ahead = np.zeros((1, max(map(len, tails), default=1), END + 1), np.int64)
        log_gamma = np.array([math.lgamma(n + 0.5) for n in range(sum(map(len, tails)) + END + 1)])
        waiting: dict[tuple[int, int], list[np.ndarray]] = defaultdict(list)

        def evidence(counts: np.ndarray) -> np.ndarray:
            """Log probability of the counts if all distributions are equally likely beforehand (Jeffreys' prior)."""
            # The classes and the end are seven, so half a count for each adds 3.5 to their sum.
            each = log_gamma[counts].sum(axis=-1) - (END + 1) * log_gamma[0]
            return each - log_gamma[counts.sum(axis=-1) + END // 2] + log_gamma[END // 2]

        def lead(tail: np.ndarray, state: int) -> None:
            """Count the rest of an example at all states that it passes, up to a step not taken before."""
            while True:
                ahead[state, np.arange(len(tail)), tail] += 1
                symbol, tail = int(tail[0]), tail[1:]
                if symbol == END:
                    return
                if symbol not in self.next[state]:
                    waiting[state, symbol].append(tail)
                    return
                state = self.next[state][symbol]

        for tail in tails:
            lead(tail, 0)
        while waiting:
            step = max(waiting, key=lambda step: (len(waiting[step]), -step[0], -step[1]))
            tails = waiting.pop(step)
            own = np.zeros((max(map(len, tails)), END + 1), np.int64)
            for tail in tails:
                own[np.arange(len(tail)), tail] += 1
            others = ahead[:, :len(own)]
            gain = evidence(others + own) - evidence(others) - evidence(own)
            alike = np.where(gain.min(axis=1) > -math.log(self.APART), gain.sum(axis=1), -np.inf)
            same = int(alike.argmax())
            if alike[same] <= 0:
                same = len(self.next)
                self.next.append({})
                ahead = np.concatenate([ahead, np.zeros_like(ahead[:1])])
            self.next[step[0]][step[1]] = same
            for tail in tails:
                lead(tail, same)

        flow = ahead[:, 0]
        share = (flow + 0.5) / (flow.sum(axis=1, keepdims=True) + (END + 1) / 2)
        self._bits = np.log2(share / [*map(len, CLASSES), 1]).tolist()
        # A class new to a state goes the way of the most frequent one.
        self._usual = [ways.get(int(counts[:END].argmax()), state) for state, (ways, counts) in enumerate(zip(self.next, flow))]

    def likelihood(self, text: str) -> float:
        """Mean log2 probability per character, the end counted as one."""
        total, state = 0.0, 0
        for symbol in map(CLASS_OF.__getitem__, text):
            total += self._bits[state][symbol]
            state = self.next[state].get(symbol, self._usual[state])
        return (total + self._bits[state][END]) / (len(text) + 1)


class Format(NamedTuple):
    """What credentials of a kind look like: their automaton, the least likelihood and the lengths of the examples."""

    automaton: Automaton
    least: float
    shortest: int
    longest: int


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every match of the known patterns."""
    return [(kind, match.start(), match.end(), match[group]) for kind, pattern, group, least in PATTERNS
            for match in pattern.finditer(text) if len(match[group]) >= least]


def _explained(value: str, formats: list[Format]) -> bool:
    """Whether a format explains ``value``, and better than ordinary writing does.

    A word beside a number, such as python313, is no credential by its format alone.
    """
    if not formats or not MIXED.search(value):
        return False
    ordinary = sum(map(ORDINARY_BITS.__getitem__, value)) / (len(value) + 1)
    return any(f.automaton.likelihood(value) >= max(f.least, ordinary) for f in formats)


def _free_runs(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of all runs of credential characters outside the sorted spans ``taken``."""
    at = 0
    for start, end in [*taken, (len(text), len(text))]:
        if start > at:
            yield from (match.span() for match in RUN.finditer(text, at, start))
        at = max(at, end)


def _format_spans(text: str, start: int, end: int, formats: list[Format]) -> Iterator[tuple[int, int]]:
    """The run itself if a format explains it, or else the longest explained stretches of its parts, from the left."""
    value = text[start:end].rstrip(".=-")
    if _explained(value, [f for f in formats if len(value) >= min(LONG_RUN, f.shortest)]):
        yield start, start + len(value)
        return
    parts = [match.span() for match in PART.finditer(text, start, end)]
    # A credential may begin with a separator of its own, but not with the sign after its name.
    begins = [a if i == 0 or "=" not in text[parts[i - 1][1]:a] else text.rindex("=", 0, a) + 1 for i, (a, _) in enumerate(parts)]
    longest, at = max(f.longest for f in formats), start
    for i, (plain, _) in enumerate(parts):
        if plain < at:
            continue
        ends = [b for _, b in itertools.takewhile(lambda part: part[1] - plain <= longest, parts[i:i + longest])]
        found = next(((a, b) for b in reversed(ends) for a in dict.fromkeys((begins[i], plain)) if _explained(
            text[a:b], [f for f in formats if f.shortest <= b - a <= f.longest])), None)
        if found:
            yield found
            at = found[1]


def secret_spans(text: str, formats: list[Format]) -> list[tuple[str, int, int]]:
    """All spans in order of start, then kind; ``format`` marks those that only a learned format explains."""
    spans = [span[:3] for span in fixed_spans(text)]
    if formats:
        least = _least_length(formats)
        spans += [("format", *span) for start, end in _free_runs(text, sorted(span[1:] for span in spans))
                  if end - start >= least for span in _format_spans(text, start, end, formats)]
    return sorted(spans, key=lambda span: (span[1], (*KINDS, "format").index(span[0])))


def _least_length(formats: list[Format]) -> int:
    return min([LONG_RUN, *(f.shortest for f in formats)])


def worth_a_look(formats: list[Format]) -> str:
    """A text without a match of this holds neither a pattern nor anything that the formats may explain."""
    side = _least_length(formats) // 2
    return rf"{WORTH_A_LOOK}|[0-9][{VALUE}]{{{side}}}|[{VALUE}]{{{side}}}[0-9]"


def learn_format(examples: list[str]) -> Format:
    """The format of credentials of one kind, in random order.

    Every other example builds the automaton. The rest set the least likelihood
    that passes, which all but a hundredth of them reach.
    """
    automaton = Automaton(examples[::2])
    scores = sorted(map(automaton.likelihood, examples[1::2] or examples))
    lengths = list(map(len, examples))
    return Format(automaton, scores[len(scores) // 100], min(lengths), max(lengths))


def learn_formats(docs: DataFrame, *, text_column: str = "text", max_examples: int = 600, max_length: int = 200) -> list[Format]:
    """One format for each kind of credential that the known patterns find in ``docs``.

    All texts are searched. Each kind learns from at most ``max_examples``
    distinct credentials of up to ``max_length`` characters, drawn by hash.
    """
    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        found = [[{"kind": kind, "value": value} for kind, _, _, value in fixed_spans(text.as_py())
                  if len(value) <= max_length] if look else []
                 for text, look in zip(texts, pc.match_substring_regex(texts, WORTH_A_LOOK).to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    found = (docs.select(F.explode(labelled(F.col(text_column).cast("string"))).alias("found"))
             .select("found.*").distinct())
    drawn = merge_best(found, "kind", [F.xxhash64("value"), F.col("value")], max_examples).orderBy("kind", "rank").collect()
    return [learn_format([row.value for row in rows]) for _, rows in itertools.groupby(drawn, lambda row: row.kind)]


def find_secrets(docs: DataFrame, *, text_column: str = "text", formats: list[Format] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every credential in the text.

    Spans of the known kinds are the leftmost matches of their pattern, not
    overlapping within a kind. ``format`` spans lie outside these. Formats are
    learned from ``docs`` unless given. Null and empty texts have an empty
    list; each row is searched alone, whole; an empty table gives no rows. A
    column named ``secrets`` is replaced.
    """
    formats = learn_formats(docs, text_column=text_column) if formats is None else formats
    look_for = worth_a_look(formats)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py(), formats)]
                         if look else [] for text, look in
                         zip(texts, pc.match_substring_regex(texts, look_for).to_pylist())], kind)

    return docs.withColumn("secrets", spans(F.col(text_column).cast("string")))


def redact(docs: DataFrame, *, text_column: str = "text", formats: list[Format] | None = None) -> DataFrame:
    """The documents with every credential's span replaced by ``REDACTED``; overlapping spans count as one.

    Other columns and texts without credentials, null ones included, stay as
    they were.
    """
    formats = learn_formats(docs, text_column=text_column) if formats is None else formats
    look_for = worth_a_look(formats)

    def clean(text: str) -> str:
        parts, at = [], 0
        for _, start, end in secret_spans(text, formats):
            if start >= at:
                parts += [text[at:start], REDACTED]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(text.as_py()) if look else text.as_py() for text, look in
                         zip(texts, pc.match_substring_regex(texts, look_for).to_pylist())], pa.string())

    return docs.withColumn(text_column, cleaned(F.col(text_column).cast("string")))
