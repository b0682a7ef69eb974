"""Phrases whose words stand together more often than their parts do, found with a partitioned suffix tree.

All suffixes of the texts, cut off after the longest phrase asked for, make one tree: a phrase is a node, and its
count is the total of the leaves below it. The tree is never built whole. Its first levels are split into parts by
word prefixes:

1. One pass counts the first words. A prefix with more suffixes than a part should hold is extended by a word and
   counted again, until all prefixes are small or as long as a phrase.
2. Texts are cut at words too rare for a phrase. A bitmap of fixed size tells most of them; what it misses costs
   time but changes nothing.
3. Prefixes are dealt to parts that hold about ``PART_SUFFIXES`` suffixes each.
4. Each part's subtree is built on its own, by sorting its suffixes. Equal suffixes were combined before, so a
   passage repeated all over the corpus is one leaf.

Only nodes above a split prefix get leaves from several parts; their totals are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crashlens.llm.tables import read_table, written

#: Suffixes that one task holds as a subtree: about 100 MB with all that sorting needs.
PART_SUFFIXES = 2_000_000
#: Suffixes combined at a time while reading texts, and the words remembered for it.
READ_SUFFIXES, READ_WORDS = 1_000_000, 500_000
#: Bytes of a text split into words at a time.
SLICE = 1 << 20
#: Bits that tell words which may be frequent, by their hash: 4 MB.
FREQUENT_BITS = 1 << 25

_BREAK = b"\xff"  # stands in no UTF-8 text
_FOLD = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_STIR = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers words from 1 on as they come; 0 is the end of a piece of text."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_numbers(text: bytes, numbers: WordNumbers) -> Iterator[np.ndarray]:
    """The text's words as numbers, A-Z lower-cased, with a 0 wherever a piece ends."""
    start = 0
    while start < len(text):
        blank = text.find(b" ", start + SLICE)
        end = blank if blank >= 0 else len(text)
        words = text[start:end].translate(_FOLD).replace(b"\n", b" \xff ").split()
        yield np.fromiter(map(numbers.__getitem__, words), dtype="int32", count=len(words))
        start = end
    yield np.zeros(1, dtype="int32")


def _combined(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``rows`` in ascending order, and how often each stands there."""
    order = np.lexsort(rows[::-1])
    rows = rows[:, order]
    first = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
    if counts is None:
        return rows[:, first], np.diff(np.r_[first, rows.shape[1]])
    return rows[:, first], np.add.reduceat(counts[order], first)


def _word_hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed = xxh3_64_intdigest(lang.encode())
    return np.array([xxh3_64_intdigest(word, seed) for word in words], dtype="uint64")


def _prefix_hashes(hashes: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of each column's first word, first two words, and so on, from the hashes of the words."""
    mixed = np.zeros(rows.shape[1], dtype="uint64")
    for row in rows:
        mixed = (mixed ^ hashes[row]) * _STIR
        mixed ^= mixed >> np.uint64(29)
        yield mixed


def counted_suffixes(
    batches: Iterator[pd.DataFrame], depth: int, frequent: np.ndarray | None = None
) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: the words by number and their hashes, distinct suffixes of ``depth`` word numbers as columns, and their counts.

    A suffix that ends sooner, also at a word that isn't in the bitmap ``frequent``, is filled up with zeros. What is
    held is bounded, so a language comes several times.
    """
    numbers: dict[str, WordNumbers] = {}
    read: dict[str, list[np.ndarray]] = {}
    held = 0

    def combined() -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
        for lang, parts in read.items():
            ids, words = np.concatenate([*parts, np.zeros(depth, dtype="int32")]), list(numbers[lang])
            hashes = _word_hashes(lang, words)
            if frequent is not None:
                (own,) = _prefix_hashes(hashes, np.arange(len(words))[None])
                bits = own % np.uint64(FREQUENT_BITS)
                known = frequent[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)
                ids *= known.astype("int32")[ids]
            rows = np.stack([ids[k : len(ids) - depth + k] for k in range(depth)])
            rows = rows[:, rows[0] > 0]
            for k in range(1, depth):
                rows[k] *= rows[k - 1] > 0
            if rows.shape[1]:
                yield lang, words, hashes, *_combined(rows)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if not text:
                continue
            own = read.setdefault(lang, [])
            for ids in word_numbers(text, numbers.setdefault(lang, WordNumbers())):
                own.append(ids)
                held += len(ids)
            if held > READ_SUFFIXES or sum(map(len, numbers.values())) > READ_WORDS:
                yield from combined()
                numbers, read, held = {}, {}, 0
    yield from combined()


def packed_parts(places: np.ndarray, lang: str, words: list[bytes], rows: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The suffixes in the columns of ``rows`` with their counts, packed into one row for each part in ``places``.

    A part takes along only its own words, and only they are looked at, as there are more parts the larger the corpus is.
    """
    made, order = [], np.argsort(places, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(places[order])) + 1):
        used, some = np.unique(np.r_[0, rows[:, chosen].ravel()], return_inverse=True)
        leaves = np.vstack([some[1:].reshape(len(rows), -1), counts[chosen]])
        kind = "<u2" if leaves.max() < 1 << 16 else "<i4"
        named = b" ".join(words[k] for k in used[1:])
        raw = named + leaves.astype(kind).tobytes()
        made.append((places[chosen[0]], lang, len(named), kind, len(raw), pa.compress(raw, codec="zstd", asbytes=True)))
    return pd.DataFrame(made, columns=["part", "lang", "named", "kind", "size", "packed"])


def _prefix_counts(texts: DataFrame, length: int, split: np.ndarray | None = None, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, prefix, n``: suffixes below each prefix of ``length`` words that extends one in ``split``, by its hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, _, hashes, rows, counts in counted_suffixes(batches, length, frequent):
            *shorter, own = _prefix_hashes(hashes, rows)
            if shorter:
                extends = np.isin(shorter[-1], split) & (rows[-1] > 0)
                own, counts = own[extends], counts[extends]
            yield pd.DataFrame({"lang": lang, "prefix": own.view("int64"), "n": counts})

    return texts.mapInPandas(count, "lang string, prefix long, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))


def _bitmap(words: DataFrame) -> np.ndarray:
    """One bit for each word's hash, in an array of fixed size however many words there are."""
    made = np.zeros(FREQUENT_BITS // 64, dtype="int64")
    parts = words.selectExpr(f"prefix & {FREQUENT_BITS - 1} AS bit").groupBy(F.expr("bit DIV 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")).toPandas()
    made[parts["at"].to_numpy("int64")] = parts["bits"].to_numpy("int64")
    return made.view("uint64")


def phrase_counts(documents: DataFrame, longest: int = 4, least: int = 30, part: int = PART_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur at least ``least`` times, and the number of words per language.

    The first table has ``lang, phrase, words, f``: the phrase with single blanks between its words, its length and
    its occurrences, overlapping ones included. The second has ``lang, n``. Texts are lower-cased (A-Z only) and
    phrases don't cross ``.,;:!?`` or line breaks. NULL and empty texts add nothing; a NULL language is ``und``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))

    firsts = written(_prefix_counts(texts, 1), "first_words")
    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * total // part)
    # At most total / most prefixes of each length are split, so few hashes go to the tasks.
    most, split, counted = max(total // (2 * parts), 1), np.empty(0, "uint64"), firsts
    frequent = _bitmap(firsts.where(F.col("n") >= least))
    for length in range(2, longest + 1):
        large = np.array([row.prefix for row in counted.where(F.col("n") > most).select("prefix").collect()], dtype="int64").view("uint64")
        split = np.union1d(split, large)
        if length == longest or not len(large):
            break
        counted = _prefix_counts(texts, length, large, frequent)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, hashes, rows, counts in counted_suffixes(batches, longest, frequent):
            own, extend = np.zeros(rows.shape[1], dtype="uint64"), np.ones(rows.shape[1], dtype=bool)
            for prefix in _prefix_hashes(hashes, rows):
                own[extend] = prefix[extend]
                extend &= np.isin(prefix, split)
            places = (own % np.uint64(parts)).astype("int64")
            yield packed_parts(places, lang, words, rows, counts)

    def subtrees(group: pd.DataFrame) -> pd.DataFrame:
        made = []
        for lang, own in group.groupby("lang"):
            numbers, columns = WordNumbers(), []
            for named, kind, size, packed in own[["named", "kind", "size", "packed"]].itertuples(index=False):
                raw = pa.decompress(packed, size, codec="zstd", asbytes=True)
                to = np.array([0, *(numbers[word] for word in raw[:named].split(b" "))])
                read = np.frombuffer(raw[named:], dtype=kind).reshape(longest + 1, -1)
                columns.append(np.vstack([to[read[:-1]], read[-1:]]))
            held = np.hstack(columns)
            rows, counts = _combined(held[:-1].astype("int32"), held[-1])
            words, starts = [word.decode("utf-8", "replace") for word in numbers], np.zeros(rows.shape[1], dtype=bool)
            starts[0], whole = True, np.zeros(rows.shape[1], dtype=bool)
            for k, prefix in enumerate(_prefix_hashes(_word_hashes(lang, numbers), rows)):
                starts[1:] |= rows[k, 1:] != rows[k, :-1]
                nodes = np.flatnonzero(starts)
                totals = np.add.reduceat(counts, nodes)
                # Below a split prefix, the suffixes with one more word may lie in other parts.
                whole = ~np.isin(prefix[nodes], split)
                kept = (rows[k, nodes] > 0) & ((totals >= least) | ~whole)
                phrases = [" ".join([words[n] for n in column]) for column in rows[: k + 1, nodes[kept]].T]
                made.append(pd.DataFrame({"lang": lang, "phrase": phrases, "words": k + 1, "f": totals[kept], "whole": whole[kept]}))
        return pd.concat(made)

    dealt = texts.mapInPandas(deal, "part long, lang string, named int, kind string, size int, packed binary")
    nodes = written(dealt.groupBy("part").applyInPandas(subtrees, "lang string, phrase string, words int, f long, whole boolean"), "phrase_nodes")
    above = nodes.where(~F.col("whole")).groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return nodes.where("whole").drop("whole").unionByName(above), firsts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, part: int = PART_SUFFIXES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by how firmly they hold together.

    A phrase with ``a`` occurrences is cut in two where that gives the lowest ``2,000,000 * a / (l + r)``, rounded
    down; ``l`` and ``r`` are the occurrences of the two parts. So 1,000,000 says that neither part ever stands alone.
    Phrases that mostly occur inside a longer one (at least 80 %) are left out. Ties go to the more frequent phrase,
    then to the first in byte order. See ``phrase_counts`` for odd input; without phrases the result is empty.
    """
    counts, sizes = phrase_counts(documents, longest, least, part)
    counts = written(counts, "phrase_counts")
    phrases = counts.where("words > 1")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"),
        "right": F.expr("substring_index(phrase, ' ', k - words)"),
    })
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn(
        # Decimals, as the product may pass 64 bits.
        "score", F.expr("CAST(f AS DECIMAL(31, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("f", "l", "r", "score"), F.struct("score", "k")).alias("cut"))

    # Each candidate names the phrases inside it; the most frequent one around a phrase decides.
    inside = phrases.where("words > 2").select("lang", F.col("f").alias("around"), F.explode(F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size),
            start -> array_join(slice(split(phrase, ' '), start + 1, size), ' '))))""")).alias("phrase"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = weakest.join(covered, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | F.expr("CAST(around AS DECIMAL(20, 0)) * 100 < CAST(cut.f AS DECIMAL(20, 0)) * 80")
    )

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", F.col("cut.f").alias("a"), "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read_table(spark, root, "documents"))
