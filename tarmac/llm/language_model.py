"""Score documents with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.tables import written

#: Classes of words: the most frequent words have one each, others share one by their last two bytes.
CLASSES = 128
OWN_CLASS = 88
#: Units within the classes: frequent words, each with vectors of its own, and for each class all its other words.
OWN_UNIT = 1024
UNITS = OWN_UNIT + CLASSES
SMOOTHING = 0.1
#: A word with at least this part of all tokens is kept at hand in every task; there can't be more such words.
COMMON = 1 << 17
END = b""

SCORED = ("row bigint, doc_id bigint, learned boolean, n_tokens bigint, class_score double, common_score double, "
          "common_known bigint, rare array<struct<word: binary, n: int>>")


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end of the text as a last, empty one."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


class Vocabulary(NamedTuple):
    """Classes and units of words, and the counts of those common enough to be kept in every task."""

    common: dict[bytes, int]
    common_class: np.ndarray
    common_log: np.ndarray
    common_known: np.ndarray
    endings: dict[bytes, int]
    unit_class: np.ndarray
    rest_log: np.ndarray  # of each class, the smoothed count of its words without a unit of their own

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's place among the common ones (-1: none), its class and its unit."""
        place = np.fromiter(map(self.common.get, words, repeat(-1)), np.int64, len(words))
        classes = self.common_class[place]
        rare = np.flatnonzero(place < 0)
        classes[rare] = np.fromiter((self.endings.get(words[i][-2:], CLASSES - 1) for i in rare.tolist()), np.int64, len(rare))
        own = (place >= 0) & (place < OWN_UNIT) & self.common_known[place]
        return place, classes, np.where(own, place, OWN_UNIT + classes)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in all rows (n) and in those to learn from (learned)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows() -> Iterator[pa.RecordBatch]:
            for learned, counter in seen.items():
                n = np.fromiter(counter.values(), np.int64, len(counter))
                yield pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.binary()), pa.array(n),
                                                  pa.array(n * learned)], names=["word", "n", "learned"])
                counter.clear()

        for batch in batches:
            for text, learned in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[learned].update(words_of(text.as_py()))
                if len(seen[learned]) > 1_000_000:
                    yield from rows()
        yield from rows()

    return (docs.select("text", "learned").mapInArrow(count, "word binary, n bigint, learned bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))


def make_vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    """Classes, units and common words; what reaches Spark's driver is bounded by COMMON and by the pairs of bytes."""
    is_end = F.col("word") == F.lit(END)
    common = counts.where((F.col("n") * COMMON >= total) | is_end).orderBy(is_end.desc(), F.desc("learned"), "word").toArrow()
    # The end comes first. Without any text it is there all the same.
    words, learned = common["word"].to_pylist() or [END], np.array(common["learned"].to_pylist() or [0])
    mass = {row.ending: row.mass for row in counts.where("learned > 0").groupBy(
        F.substring("word", -2, 2).alias("ending")).agg(F.sum(F.col("learned") + SMOOTHING).alias("mass")).collect()}
    mass = {bytes(ending): total for ending, total in mass.items()}
    own = int(min(OWN_CLASS, (learned > 0).sum()))
    for word, n in zip(words[:own], learned[:own]):
        mass[word[-2:]] -= n + SMOOTHING
    largest = sorted(mass, key=lambda ending: (-mass[ending], ending))[:CLASSES - 1 - own]
    endings = {ending: own + i for i, ending in enumerate(largest)}
    classes = np.array([i if i < own else endings.get(word[-2:], CLASSES - 1) for i, word in enumerate(words)])
    rest = np.full(CLASSES, SMOOTHING)  # the part of words never learned
    for ending, part in mass.items():
        rest[endings.get(ending, CLASSES - 1)] += max(part, 0.0)
    units = np.flatnonzero((np.arange(len(words)) < OWN_UNIT) & (learned > 0))
    others = units[own:]
    np.subtract.at(rest, classes[others], learned[others] + SMOOTHING)
    rest[:own] = 0.0
    unit_class = np.full(UNITS, -1)  # none for units that no word has
    unit_class[units] = classes[units]
    unit_class[OWN_UNIT + own:] = np.arange(own, CLASSES)
    return Vocabulary({word: i for i, word in enumerate(words)}, np.append(classes, 0), np.log10(np.append(learned, 0) + SMOOTHING),
                      np.append(learned > 0, False), endings, unit_class, np.log10(np.maximum(rest, SMOOTHING / 2)))


def _before(values: np.ndarray, end: int, steps: int) -> np.ndarray:
    """What stands ``steps`` before each place; a text starts as after ends."""
    return np.concatenate([np.full(steps, end), values])[:len(values)]


def _contexts(classes: np.ndarray, end: int) -> np.ndarray:
    """Number of each word's context, the classes of the two words before it."""
    return _before(classes, end, 2) * CLASSES + _before(classes, end, 1)


def count_runs(docs: DataFrame, vocabulary) -> DataFrame:
    """Occurrences of every run of three classes and, numbered on from there, of every pair of units in the rows to learn from.

    There are at most CLASSES cubed and UNITS squared of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        _, (end,), (end_unit,) = known.find([END])
        seen = np.zeros(CLASSES ** 3 + UNITS ** 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _, classes, units = known.find(words_of(text.as_py()))
                np.add.at(seen, _contexts(classes, end) * CLASSES + classes, 1)
                np.add.at(seen, CLASSES ** 3 + _before(units, end_unit, 1) * UNITS + units, 1)
        runs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(seen[runs])], names=["run", "n"])

    return (docs.where("learned").select("text").mapInArrow(count, "run bigint, n bigint")
            .groupBy("run").agg(F.sum("n").alias("n")))


def _row_sums(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each of ``n`` places."""
    width = rows.shape[1]
    return np.bincount((places[:, None] * width + np.arange(width)).ravel(), rows.ravel(), n * width).reshape(n, width)


def train(contexts: list[np.ndarray], following: np.ndarray, counts: np.ndarray, n: int, *, size: int = 32, noise: int = 64,
          batch: int = 2048, least_steps: int = 1500, passes: int = 4, rate: float = 0.1) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Vectors of a log-bilinear model: for each place of the context, for what follows, and the latter's bias.

    The vectors of a context are summed and multiplied with that of what follows,
    one of ``n``. Training tells what followed, drawn by count, from what is drawn by
    frequency alone. It takes ``passes`` times as many draws as there are
    different runs, so a larger corpus is trained on for longer.
    """
    random = np.random.default_rng(5)
    *before, after = random.normal(0, 0.1, (len(contexts) + 1, n, size))
    frequency = (np.bincount(following, counts, n) + SMOOTHING) / (counts.sum() + SMOOTHING * n)
    bias = np.log(frequency)
    log_noise = np.log(noise * frequency)
    values = [*before, after, bias]
    squares = [np.full_like(value, 1e-6) for value in values]
    ends = np.cumsum(counts) / max(1, counts.sum())
    for _ in range(max(least_steps, passes * len(counts) // batch) if len(counts) else 0):
        drawn = np.minimum(np.searchsorted(ends, random.random(batch)), len(counts) - 1)
        places, true, false = [context[drawn] for context in contexts], following[drawn], random.choice(n, noise, p=frequency)
        context = sum(vectors[place] for vectors, place in zip(before, places))
        true_miss = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, after[true]) + bias[true] - log_noise[true]))
        false_miss = -1 / (1 + np.exp(-(context @ after[false].T + bias[false] - log_noise[false])))
        to_context = true_miss[:, None] * after[true] + false_miss @ after[false]
        slopes = [_row_sums(place, to_context, n) for place in places]
        slopes.append(_row_sums(true, true_miss[:, None] * context, n) + _row_sums(false, false_miss.T @ context, n))
        slopes.append(np.bincount(true, true_miss, n) + np.bincount(false, false_miss.sum(axis=0), n))
        for value, slope, square in zip(values, slopes, squares):
            slope /= batch
            square += slope ** 2
            value += rate * slope / np.sqrt(square)
    return before, after, bias


class Model(NamedTuple):
    """Log10 probability of each class after each two classes, and of each unit within its class after each unit."""

    classes: np.ndarray
    units: np.ndarray


def fit_model(runs: np.ndarray, counts: np.ndarray, unit_class: np.ndarray) -> Model:
    """Train both models on the counts of :func:`count_runs` and normalise them exactly, by products of whole matrices."""
    by_class = runs < CLASSES ** 3
    run, pair = runs[by_class], runs[~by_class] - CLASSES ** 3
    (first, second), after, bias = train([run // CLASSES ** 2, run // CLASSES % CLASSES], run % CLASSES, counts[by_class], CLASSES)
    score = (first[:, None] + second[None]).reshape(-1, first.shape[1]) @ after.T + bias
    score -= score.max(axis=1, keepdims=True)
    classes = score - np.log(np.exp(score).sum(axis=1, keepdims=True))
    (before,), after, bias = train([pair // UNITS], pair % UNITS, counts[~by_class], UNITS)
    score = before @ after.T + bias
    members = (unit_class[:, None] == np.arange(CLASSES)).astype(float)
    highest = np.stack([score[:, held > 0].max(axis=1, initial=-np.inf) for held in members.T], axis=1)[:, unit_class]
    units = score - highest
    units -= np.log((np.exp(np.minimum(units, 0)) @ members)[:, unit_class])
    return Model(*((table / np.log(10)).astype(np.float32) for table in (classes, units)))


def score_documents(docs: DataFrame, learn_from: Column, *, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``learn_from`` is true.

    A word's probability is that of its class after the two classes before it,
    times its own within the class after the word before it. Words without
    vectors of their own share the latter by their smoothed counts. A text ends
    with a token of its own. The probabilities of all words, and of one unseen
    word in each class of rare words, sum to 1 after every context. All word and run counts cover
    the whole table. Words too rare to be kept in every task meet their counts
    in a join; each of them has few occurrences, so no key is hot.

    Returns one row per input row: doc_id, learned, n_tokens, n_known (tokens
    that occur in the learned rows), train_tokens, base_score (the same texts
    under smoothed word frequencies alone) and score. A null text is empty,
    a null ``learn_from`` is false, repeated rows are scored once each, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learned"))
    counts = written(count_words(docs), "word_counts")
    total, train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0)),
                                               F.count_if(F.col("learned") > 0)).first()
    vocabulary = spark.sparkContext.broadcast(make_vocabulary(counts, total))
    runs = count_runs(docs, vocabulary).orderBy("run").toArrow()
    model = spark.sparkContext.broadcast(fit_model(runs["run"].to_numpy(), runs["n"].to_numpy(), vocabulary.value.unit_class))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, after = vocabulary.value, model.value
        _, (end,), (end_unit,) = known.find([END])
        row = TaskContext.get().partitionId() << 40
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                out = []
                piece = batch.slice(part, 1000)
                for text in piece.column(1):
                    words = words_of(text.as_py())
                    place, classes, units = known.find(words)
                    common = place[place >= 0]
                    # Words with a unit of their own don't share its probability, so their counts are taken out again.
                    own = units < OWN_UNIT
                    rare = Counter(words[i] for i in np.flatnonzero(place < 0).tolist())
                    out.append((row, len(words),
                                float(after.classes[_contexts(classes, end), classes].sum(dtype=np.float64)
                                      + after.units[_before(units, end_unit, 1), units].sum(dtype=np.float64)
                                      - known.common_log[place[own]].sum() - known.rest_log[classes[~own]].sum()),
                                float(known.common_log[common].sum()), int(known.common_known[common].sum()),
                                [{"word": word, "n": n} for word, n in rare.items()]))
                    row += 1
                rows, sizes, by_class, by_word, seen, rare = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), piece.column(0), piece.column(2), pa.array(sizes, pa.int64()),
                     pa.array(by_class), pa.array(by_word), pa.array(seen, pa.int64()), pa.array(rare, kind)],
                    names=["row", "doc_id", "learned", "n_tokens", "class_score", "common_score", "common_known", "rare"])

    scored = written(docs.select("doc_id", "text", "learned").mapInArrow(score, SCORED), "scored")
    seen = F.coalesce("learned", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
            .join(counts.select("word", "learned"), "word", "left")
            .groupBy("row").agg(F.sum(F.col("n") * F.log10(seen + SMOOTHING)).alias("rare_score"),
                                F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    by_word = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    whole = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), (by_word - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("class_score") + by_word).alias("score"))
