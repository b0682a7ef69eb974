"""Toxic texts by a string-kernel support vector machine that tolerates spelling tricks.

Two words are alike if they share subsequences of three characters, gaps allowed but weighing less. So
``id-iot`` and ``idio.t`` stay close to ``idiot``, and inflected forms to their stem. A few hundred landmark
words stand for the kernel's space (the Nyström method), and a linear machine is fitted there.

Labels mark whole texts, of which one word may be the reason. So each labelled text is a bag of words that
scores as its worst word. Training alternates between choosing that word in each toxic text and fitting the
machine to the chosen words against the words of clean texts.

The fitted machine is a sum over landmarks, each a sum over its own subsequences. Swapping the sums gives one
weight per subsequence, so scoring a word takes a few dozen look-ups, whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table

#: Letters that a subsequence may skip in all weigh GAP each; longer words are read in stretches of LONGEST.
SPAN, GAP, LONGEST = 5, 0.5, 24
LETTERS = 64
EDGES = ".,;:!?\"'()[]{}<>|#*$%&-_"
#: Labelled texts to learn from, at most, of either kind.
TOXIC_TEXTS, CLEAN_TEXTS = 1000, 2500
LANDMARKS = 400
CLEAN_WORDS = 16_000
#: Weight of a training error against the size of the machine's weights.
COST = 1.0

_LETTER = r"[^\W_]"  # an underscore only parts letters, so that a run of them can be read in one way
_SPACED = re.compile(rf"(?<!\S)(?:{_LETTER}[\s.*_-]++){{3,}}{_LETTER}(?!\S)")
_PATTERNS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_CODES = np.array([c - 96 if 97 <= c <= 122 else 27 + c % 37 for c in range(1 << 16)], dtype=np.int32)


def text_words(text: str | None) -> set[str]:
    """The lower-cased words of a text without punctuation around them; also without any inside; letters spelled out singly form a word."""
    text = (text or "").lower()
    words = {word.strip(EDGES) for word in text.split()}
    words.update(["".join(filter(str.isalnum, word)) for word in words if not word.isalnum()])
    words.update("".join(re.findall(_LETTER, run[0])) for run in _SPACED.finditer(text))
    if any(len(word) > LONGEST for word in words):
        words = {word[at : at + LONGEST] for word in words for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)}
    return {word for word in words if len(word) > 2}


def subsequences(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some words of one length at a time: places in ``words``, subsequence numbers (a row per word) and their weights, of length 1 together."""
    lengths = np.fromiter(map(len, words), dtype=int, count=len(words))
    groups = (np.flatnonzero(lengths == length) for length in np.unique(lengths))
    for places in (group[first : first + 4096] for group in groups for first in range(0, len(group), 4096)):
        length = len(words[places[0]])
        text = "".join(words[k] for k in places)
        codes = _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 65535)].reshape(-1, length)
        # The word's ends count as letters.
        codes = np.pad(codes, ((0, 0), (1, 1)))
        numbers, weights = [], []
        for j, k in _PATTERNS:
            n = codes.shape[1] - k
            if n > 0:
                numbers.append((codes[:, :n] * LETTERS + codes[:, j : j + n]) * LETTERS + codes[:, k : k + n])
                weights += [GAP ** (k - 2)] * n
        size = np.array(weights)
        yield places, np.concatenate(numbers, axis=1), size / np.sqrt((size**2).sum())


class ToxicityModel(NamedTuple):
    """Weight per subsequence, and the line from the worst word's margin to log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for places, numbers, sizes in subsequences(words):
            out[places] = self.weights[numbers] @ sizes
        return out

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """From 0 to 1 for each text; one without words scores as the least toxic word would."""
        bags = [list(text_words(text)) for text in texts]
        words = list(set().union(*bags)) if bags else []
        known = dict(zip(words, self.margins(words).tolist(), strict=True))
        worst = np.array([max(map(known.__getitem__, bag), default=-3.0) for bag in bags])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


class Landmarks:
    """The kernel between words and landmark words, over the subsequences that the landmarks have."""

    def __init__(self, words: list[str]):
        made = list(subsequences(words))
        self.numbers = np.unique(np.concatenate([numbers.ravel() for _, numbers, _ in made]))
        self.place = np.zeros(LETTERS**3, dtype=np.int32)
        self.place[self.numbers] = np.arange(1, len(self.numbers) + 1)
        self.table = np.zeros((len(self.numbers) + 1, len(words)), dtype=np.float32)
        for places, numbers, sizes in made:
            np.add.at(self.table, (self.place[numbers], places[:, None]), sizes.astype(np.float32))

    def kernel(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.table.shape[1]), dtype=np.float32)
        for places, numbers, sizes in subsequences(words):
            found = self.place[numbers]
            for column, size in zip(found.T, sizes, strict=True):
                some = column > 0
                out[places[some]] += self.table[column[some]] * np.float32(size)
        return out

    def weights(self, by_landmark: np.ndarray) -> np.ndarray:
        """The weight of every subsequence, for a weight per landmark."""
        out = np.zeros(LETTERS**3)
        out[self.numbers] = self.table[1:] @ by_landmark
        return out


def _squared_hinge(rows: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """A linear machine, its last weight the constant, by Newton's method on the squared hinge loss."""
    rows = np.column_stack([rows, np.ones(len(rows), dtype=rows.dtype)])
    ridge, weights = np.eye(rows.shape[1]), np.zeros(rows.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = signs * (rows @ weights) < 1
        square, target = ridge.copy(), np.zeros(len(ridge))
        for places in np.array_split(np.flatnonzero(inside), 1 + len(rows) // 2048):
            own = rows[places].astype(float)
            square += own.T @ (own * costs[places, None])
            target += own.T @ (costs * signs)[places]
        after = np.linalg.solve(square, target)
        if np.abs(after - weights).max() < 1e-5:
            break
        weights = after
    return weights


def fit_toxicity(word_bags: Iterable[Iterable[str]], toxic: list[int], rounds: int = 4) -> ToxicityModel:
    """A model from the ``text_words`` of labelled texts. With one kind of label only, every text scores like it."""
    numbers: dict[str, int] = {}
    bags = [np.array([numbers.setdefault(word, len(numbers)) for word in sorted(bag)], dtype=np.int32) for bag in word_bags]
    words, labels = list(numbers), np.array(toxic)
    marked = [bag for bag, y in zip(bags, toxic, strict=True) if y and len(bag)]
    clean = [bag for bag, y in zip(bags, toxic, strict=True) if not y and len(bag)]
    if not marked or not clean:
        return ToxicityModel(np.zeros(LETTERS**3, dtype="float32"), 0.0, 3.0 if marked else -3.0)

    # First guess: the word whose stem, or the word itself, is most typical of toxic texts.
    stems = lambda bag: {words[k][:size] for k in bag for size in (4, 5, LONGEST)}
    seen = [Counter(stem for bag in marked for stem in stems(bag)), Counter()]
    for bag in clean:
        seen[1].update(stems(bag) & seen[0].keys())
    odds = lambda stem: np.log((seen[0][stem] + 0.1) / len(marked)) - np.log((seen[1][stem] + 0.5) / len(clean))
    chosen = [max(bag.tolist(), key=lambda k: (max(odds(words[k][:size]) for size in (4, 5, LONGEST)), words[k])) for bag in marked]
    del seen

    # Clean words: the commonest, and an even choice of the rest.
    counts = np.bincount(np.concatenate(clean), minlength=len(words))
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rest = order[CLEAN_WORDS // 2 :]
    others = [words[k] for k in np.concatenate([order[: CLEAN_WORDS // 2], rest[:: max(1, 2 * len(rest) // CLEAN_WORDS)]])]
    landmarks = [words[k] for k, _ in Counter(chosen).most_common(LANDMARKS // 2)]
    landmarks += [word for word in others[: LANDMARKS - len(landmarks)] if word not in landmarks]
    space = Landmarks(landmarks)
    values, vectors = np.linalg.eigh(space.kernel(landmarks).astype(float))
    keep = values > 1e-4 * values.max()
    root = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    against = space.kernel(others) @ root

    for _ in range(rounds):
        rows = np.concatenate([space.kernel([words[k] for k in chosen]) @ root, against])
        signs = np.repeat([1.0, -1.0], [len(chosen), len(others)])
        fitted = _squared_hinge(rows, signs, np.where(signs > 0, COST * len(others) / len(chosen), COST))
        # The constant becomes part of the shift below.
        model = ToxicityModel(space.weights(root @ fitted[:-1]), 1.0, 0.0)
        margins = model.margins(words)
        again = [int(bag[margins[bag].argmax()]) for bag in marked]
        if again == chosen:
            break
        chosen = again

    worst = np.array([margins[bag].max() if len(bag) else -3.0 for bag in bags])
    # The cut with the fewest wrong labels, in the middle of its gap.
    order = np.argsort(worst)
    wrong = np.concatenate([[0], np.cumsum(labels[order])]) + np.concatenate([np.cumsum((1 - labels[order])[::-1])[::-1], [0]])
    at = int(np.clip(wrong.argmin(), 1, len(worst) - 1))
    return ToxicityModel(model.weights, 6.0, -3.0 * (worst[order[at - 1]] + worst[order[at]]))


def is_held_out(doc_id: str) -> Column:
    """True for the fifth of the ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the model of all rows of ``doc_id, words, toxic``."""
    rows = [row for batch in batches for row in zip(batch["doc_id"], map(list, batch["words"]), batch["toxic"], strict=True)]
    rows.sort(key=lambda row: row[:2])
    model = fit_toxicity([words for _, words, _ in rows], [int(toxic) for _, _, toxic in rows])
    yield pd.DataFrame([{"weights": model.weights.astype("<f4").tobytes(), "slope": model.slope, "shift": model.shift}])


def learn_toxicity(documents: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS) -> ToxicityModel:
    """A model from labelled documents that aren't held out: at most so many of either kind, drawn by a hash.

    The texts are split into words where they lie, and one task fits the model. Only its weights, a megabyte,
    reach the driver.
    """

    @F.pandas_udf("array<string>")
    def sorted_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(text_words(text)))

    known = labels.where("toxic is not null and doc_id is not null").where(~is_held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in ((1, toxic_texts), (0, clean_texts))]
    # At most toxic_texts + clean_texts rows.
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    words = rows.select("doc_id", sorted_words("text").alias("words"), "toxic")
    made = words.repartition(1).mapInPandas(_fitted, "weights binary, slope double, shift double").first()
    return ToxicityModel(np.frombuffer(made["weights"], dtype="<f4"), made["slope"], made["shift"]) if made else fit_toxicity([], [])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1 for every row; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.scores(texts.iloc[k : k + 256]) for k in range(0, len(texts), 256)] or [[]]))

    return documents.withColumn("toxicity", scored("text"))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row."""
    scored = score_documents(documents.select("doc_id", "text"), learn_toxicity(documents, labels))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score 0.5 or more."""
    model = learn_toxicity(documents, labels)
    rows = score_documents(documents.select(F.struct("*").alias("row"), "text"), model)
    return rows.where("toxicity < 0.5").select("row.*")


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
