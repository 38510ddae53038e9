"""Label the language of every word with a linear-chain conditional random field."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F, Window

BUCKETS = 1 << 16
UNKNOWN = "und"
START, END = 2, 3
MIX = np.uint64(0x9E3779B97F4A7C15)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all ``words`` and the number of the word each belongs to.

    A word's features are the word itself, its affixes of 1 to 3 letters and
    its inner runs of 2 to 4 letters, other characters left out. A word
    without a letter has none.
    """
    marked = "".join(f"\x02{word}\x03" for word in words).lower()
    points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds, places = np.unique(points, return_inverse=True)
    used = np.array([point in (START, END) or chr(point).isalpha() for point in kinds.tolist()], bool)[places]
    points = points[used].astype(np.uint64)
    starts = np.flatnonzero(points == START)
    sizes = np.diff(np.append(starts, len(points)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), MIX))
    whole = np.add.reduceat(points * powers[np.arange(len(points)) - starts[owner]], starts) if len(starts) else points
    codes, owners = [whole[sizes > 2]], [np.flatnonzero(sizes > 2)]
    run = points
    for size in (2, 3, 4):  # runs that hold a mark are the affixes
        run = run[:-1] * MIX + points[size - 1:]
        inside = (owner[:len(run)] == owner[size - 1:]) & (sizes[owner[:len(run)]] > 2)
        codes.append(run[inside])
        owners.append(owner[:len(run)][inside])
    return ((np.concatenate(codes) * MIX) >> np.uint64(48)).astype(np.int64), np.concatenate(owners)


def add_up(values: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share a place, (n, columns)."""
    return np.stack([np.bincount(places, column, n) for column in values.T], axis=1)


class Tagger(NamedTuple):
    """A fitted field: scores of features and of neighbouring labels."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def marginals(emit: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of falling length, side by side.

    ``emit`` holds exponentiated scores, (step, chain, label). Returns each
    word's label probabilities and the expected label pairs, summed.
    """
    steps, chains, labels = emit.shape
    ahead, behind = np.zeros_like(emit), np.ones_like(emit)
    pairs = np.zeros((labels, labels))
    alive = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps + 1)]  # chains longer than t
    for t in range(steps):
        n = alive[t]
        ahead[t, :n] = emit[t, :n] * (ahead[t - 1, :n] @ moves if t else 1.0)
        ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        n = alive[t]
        after = emit[t, :n] * behind[t, :n]
        joint = after @ moves.T
        scale = (ahead[t - 1, :n] * joint).sum(axis=1, keepdims=True)
        pairs += (ahead[t - 1, :n] / scale).T @ after * moves
        behind[t - 1, :n] = joint / joint.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / np.maximum(both.sum(axis=2, keepdims=True), 1e-30), pairs


def switched_runs(texts: list[tuple[list[str], int]], random: np.random.Generator, steps: int,
                  chains: int) -> tuple[list[str], np.ndarray]:
    """Words and labels of chains that switch language about every 16 words, cut from ``texts``, chain by chain."""
    by_language = [[words for words, label in texts if label == k] for k in range(1 + max(k for _, k in texts))]
    cut: list[str] = []
    labels: list[int] = []
    while len(cut) < steps * chains:
        label = int(random.integers(len(by_language)))
        words = by_language[label][random.integers(len(by_language[label]))]
        start = int(random.integers(len(words)))
        run = words[start:start + 1 + int(random.geometric(1 / 16))]
        cut += run
        labels += [label] * len(run)
    return cut[:steps * chains], np.array(labels[:steps * chains]).reshape(chains, steps).T


def draw_texts(labelled: DataFrame, *, text_column: str, language_column: str, id_column: str, texts_each: int,
               chars_each: int) -> list[Row]:
    """Whole texts of each language (``label``, ``text``), drawn by hash: ``texts_each`` at most, and none once ``chars_each`` is reached.

    Only ids and lengths are ranked; the texts drawn are then read by id.
    """
    text = F.col(text_column).cast("string")
    known = labelled.where(F.col(language_column).isNotNull() & F.col(id_column).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(language_column).cast("string").alias("label"), F.col(id_column).alias("id"), text.alias("text"))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    drawn = (known.select("label", "id", F.length("text").alias("chars")).withColumn("place", F.row_number().over(by_hash))
             .where(F.col("place") <= texts_each)
             .withColumn("before", F.sum("chars").over(by_hash) - F.col("chars")).where(F.col("before") < chars_each))
    return known.join(drawn.select("label", "id"), ["label", "id"], "left_semi").dropDuplicates(["label", "id"]).orderBy("label", "id").collect()


def fit_tagger(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang",
               id_column: str = "doc_id", texts_each: int = 400, chars_each: int = 4_000_000, rounds: int = 200) -> Tagger:
    """Fit the field to some whole labelled texts of each language, up to the bounds of :func:`draw_texts`.

    Training chains are made of runs from texts in different languages, so
    the field also learns how often languages switch. Rows without id, text or
    language are left out; without any, the tagger knows no language.
    """
    rows = draw_texts(labelled, text_column=text_column, language_column=language_column, id_column=id_column,
                      texts_each=texts_each, chars_each=chars_each)
    languages = sorted({row.label for row in rows})
    texts = [(row.text.split(), languages.index(row.label)) for row in rows]
    size = len(languages)
    weights, moves = np.zeros((BUCKETS, size)), np.zeros((size, size))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    random = np.random.default_rng(11)
    for _ in range(rounds if size > 1 else 0):
        words, labels = switched_runs(texts, random, steps := 48, chains := 32)
        codes, owners = features(words)
        score = add_up(weights[codes], owners, len(words)).reshape(chains, steps, size).transpose(1, 0, 2)
        found, pairs = marginals(np.exp(score - score.max(axis=2, keepdims=True)), np.full(chains, steps), np.exp(moves))
        miss = np.eye(size)[labels] - found
        slope = add_up(miss.transpose(1, 0, 2).reshape(-1, size)[owners], codes, BUCKETS)
        seen = np.eye(size)[labels[:-1].ravel()].T @ np.eye(size)[labels[1:].ravel()]
        for value, change, total in ((weights, slope, squares), (moves, seen - pairs, move_squares)):
            total += change ** 2
            value += 0.2 * change / np.sqrt(total)
    return Tagger(languages, weights.astype(np.float32), np.exp(moves))


def word_languages(texts: list[str], tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, whether it has a letter, and label probabilities of every word; each line of a text is a chain."""
    lines = [(i, words) for i, text in enumerate(texts) for line in text.split("\n") if (words := line.split())]
    lines.sort(key=lambda line: -len(line[1]))
    lengths = np.array([len(words) for _, words in lines], np.int64)
    of_text = np.repeat(np.array([i for i, _ in lines], np.int64), lengths)
    distinct: dict[str, int] = {}
    rows = np.fromiter((distinct.setdefault(word, len(distinct)) for _, words in lines for word in words),
                       np.int64, int(lengths.sum()))
    codes, owners = features(list(distinct))
    score = add_up(tagger.weights[codes], owners, len(distinct))
    score = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))
    known = np.bincount(owners, minlength=len(distinct))[rows] > 0
    found = np.empty((len(rows), len(tagger.languages)))
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lines):  # chains of similar length go together, about 500,000 words at most
        stop = start + max(1, 500_000 // int(lengths[start]))
        own = lengths[start:stop]
        chain = np.repeat(np.arange(len(own)), own)
        first = ends[start] - lengths[start]
        step = np.arange(first, first + own.sum()) - np.repeat(ends[start:stop] - own, own)
        emit = np.ones((int(own[0]), len(own), found.shape[1]))
        emit[step, chain] = score[rows[first:first + own.sum()]]
        found[first:first + own.sum()] = marginals(emit, own, tagger.moves)[0][step, chain]
        start = stop
    return of_text, known, found


def add_language(docs: DataFrame, tagger: Tagger, *, text_column: str = "text") -> DataFrame:
    """Add ``language``: the label and score of each text's main language, from all of its words.

    Every word with a letter gets its probability of each language; the one
    with the largest mean is the text's, and that mean the score. A text that
    is null or has no letter is ``und`` with score 0. Rows are independent; an
    empty table gives no rows, and a column named ``language`` is replaced.
    """
    kind = pa.struct([("label", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<label: string, score: double>")
    def labelled(batch: pa.Array) -> pa.Array:
        out = []
        texts = [text.as_py() or "" for text in batch]
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size < 8_000_000):
                size += len(texts[stop])
                stop += 1
            part = texts[start:stop]
            share = np.zeros((len(part), 1))
            if tagger.languages:
                of_text, known, found = word_languages(part, tagger)
                share = add_up(found[known], of_text[known], len(part))
            total = share.sum(axis=1)
            best = share.argmax(axis=1)
            out += [{"label": tagger.languages[k], "score": min(1.0, float(row[k] / n))} if n else
                    {"label": UNKNOWN, "score": 0.0} for k, row, n in zip(best.tolist(), share, total.tolist())]
            start = stop
        return pa.array(out, kind)

    return docs.withColumn("language", labelled(F.col(text_column).cast("string")))
