"""Packing documents into training sequences by patterns of a few lengths.

Lengths are put into classes. All ways to fill a sequence with up to four length classes are enumerated, and
non-negative least squares find how often to repeat each pattern so that together they use up the corpus'
histogram of lengths. Rounded counts are then carried out with the real pieces, the last one of a sequence
chosen to fit its gap best; what is left goes, longest first, into the tightest gap or a new sequence.

The histogram and the fit are small whatever the corpus. The pieces are dealt at random into parts of bounded
size that are packed on their own, which costs about one open sequence a part.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, written
from crashlens.llm.tokens import default_tokenizer, word_encoder

CLASSES, MOST_PIECES = 64, 4
END_OF_TEXT = 1
#: Pieces packed by one task at a time.
PART = 50_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The documents' ids with the end mark, cut into pieces of at most ``capacity``; NULL texts are empty."""
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part, rows = batch.iloc[first : first + 256], []
                for doc_id, ids in zip(part["doc_id"], encoder.encode([text or "" for text in part["text"]]), strict=True):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield made.assign(doc_id=made["doc_id"].astype("Int64"))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, _PIECE)


@lru_cache(maxsize=4)
def length_patterns(classes: int = CLASSES, most: int = MOST_PIECES) -> tuple[tuple[int, ...], ...]:
    """All descending choices of up to ``most`` length classes that add up to ``classes``."""

    def split(rest: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for part in range(min(rest, largest), 0, -1):
                if part * left < rest:
                    break
                yield from ((part, *more) for more in split(rest - part, part, left - 1))

    return tuple(split(classes, classes, most))


def non_negative_fit(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative x with the least squares of ``matrix @ x - target``, by the active-set method."""
    used, x = np.zeros(matrix.shape[1], dtype=bool), np.zeros(matrix.shape[1])
    for _ in range(3 * matrix.shape[1]):
        gain = matrix.T @ (target - matrix @ x)
        gain[used] = -np.inf
        if gain.max() <= 1e-7 * max(1.0, np.abs(target).max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            low = used & (best <= 1e-12)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


def fit_patterns(histogram: dict[int, int], classes: int = CLASSES) -> list[tuple[tuple[int, ...], float]]:
    """Patterns to use and how often each, for a histogram of length classes."""
    patterns = length_patterns(classes)
    matrix = np.zeros((classes, len(patterns)))
    for k, pattern in enumerate(patterns):
        for part in pattern:
            matrix[part - 1, k] += 1
    repeats = non_negative_fit(matrix, np.array([histogram.get(k + 1, 0) for k in range(classes)], dtype=float))
    return [(patterns[k], float(repeats[k])) for k in np.argsort(-repeats) if repeats[k] > 0]


def pack(lengths: Sequence[int], capacity: int, patterns: Sequence[tuple[tuple[int, ...], float]], classes: int = CLASSES) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``, none longer than ``capacity`` together."""
    step = -(-capacity // classes)
    left: dict[int, list[int]] = {}
    for k, length in enumerate(lengths):
        left.setdefault(int(length), []).append(k)
    sizes = sorted(left)  # lengths still to be had

    def take(most: int, above: int = 0) -> int | None:
        """The longest piece of at most ``most`` and over ``above`` tokens."""
        at = bisect_left(sizes, most + 1) - 1
        if at < 0 or (size := sizes[at]) <= above:
            return None
        piece = left[size].pop()
        if not left[size]:
            sizes.pop(at)
        return piece

    made: list[tuple[int, list[int]]] = []
    for pattern, repeats in patterns:
        for _ in range(round(repeats)):
            gap, own = capacity, []
            for part in pattern[:-1]:
                if (piece := take(min(part * step, gap), (part - 1) * step)) is not None:
                    own.append(piece)
                    gap -= lengths[piece]
            if len(own) < len(pattern) - 1:  # the classes that it needs have run out
                for piece in own:
                    if lengths[piece] not in left or not left[lengths[piece]]:
                        insort(sizes, int(lengths[piece]))
                    left.setdefault(int(lengths[piece]), []).append(piece)
                break
            while (piece := take(gap)) is not None:
                own.append(piece)
                gap -= lengths[piece]
            if own:
                made.append((gap, own))

    gaps: dict[int, list[list[int]]] = {}
    for gap, own in made:
        gaps.setdefault(int(gap), []).append(own)
    open_gaps, sequences = sorted(gaps), [own for _, own in made]
    while (piece := take(capacity)) is not None:
        at = bisect_left(open_gaps, lengths[piece])
        if at < len(open_gaps):
            gap = open_gaps[at]
            own = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
        else:
            gap, own = capacity, []
            sequences.append(own)
        own.append(piece)
        rest = int(gap - lengths[piece])
        if rest:
            if not gaps.get(rest):
                insort(open_gaps, rest)
            gaps.setdefault(rest, []).append(own)
    return sequences


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, part: int = PART) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: every token of every row, packed.

    Repeated rows are packed as often as they stand there. Only documents longer than ``capacity`` are cut.
    """
    pieces = written(token_pieces(documents, tokenizer, capacity), "token_pieces")
    step = -(-capacity // CLASSES)
    # One row per length class.
    histogram = {row["class"]: row["count"] for row in pieces.groupBy(F.ceil(F.col("length") / step).alias("class")).count().collect()}
    n_parts = -(-sum(histogram.values()) // part) or 1
    patterns = [(pattern, repeats / n_parts) for pattern, repeats in fit_patterns(histogram)]

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        order, sequence, offset = [], [], []
        for k, own in enumerate(pack(lengths, capacity, patterns)):
            at = 0
            for place in own:
                order.append(place)
                sequence.append((int(group["_part"].iat[0]) << 32) + k)
                offset.append(at)
                at += lengths[place]
        return group.iloc[order].drop(columns="_part").assign(sequence_id=sequence, offset=offset)

    # The files are read in the same splits whenever a task is repeated, so a row keeps its part.
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_parts)))
    return dealt.groupBy("_part").applyInPandas(packed, f"{_PIECE}, sequence_id long, offset long")


def run_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())
