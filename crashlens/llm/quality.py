"""Quality rules for documents: counts of bad signs, then likeness to trusted text.

The method compares two multinomials over hashed n-grams: that of trusted documents and that of the raw
corpus. A document's score is the mean log-likelihood ratio of its n-grams, so long and short documents
compare. It is kept from a fixed threshold on: clean text scores near 0, tables, symbols and the like below -0.4.

Corpus counts cover every document. Trusted text comes from a bounded sample of labelled rows. The model is
one number per hash bucket, so its size doesn't grow with the corpus. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import BLANKS, WORD, read_table

SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, or of other visible characters.
PIECE = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
BUCKETS = 1 << 14
#: Least mean log-likelihood ratio of a document to keep.
THRESHOLD = -0.3


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` refers to it for each element of an array.

    A column computed in an earlier step would not do: a filter on the result moves below that step and then
    spells the column out inside the loop.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many of ``words`` stand in a 3-word window found twice or more, its first time included.

    Each window becomes one long: its hash cut to a multiple of the number of words, plus its place. Sorting
    brings equal windows together; each of those covers three words, or fewer where the next one starts earlier.
    """

    def coded(own: Column, windows: Column) -> Column:
        size = F.size(own).cast("long")
        return F.sort_array(F.transform(windows, lambda window, i: window - window % size + i))

    def covered(own: Column, codes: Column) -> Column:
        size = F.size(own).cast("long")
        # Equal windows lie less than ``size`` apart, which rules out nearly all others at once.
        alike = lambda low, high: F.coalesce((high - low < size) & (high - high % size == low - low % size), F.lit(False))
        repeated = F.filter(codes, lambda code, i: alike(code, F.get(codes, i + 1)) | alike(F.get(codes, i - 1), code))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda code: code % size)),
            F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).cast("long").alias("last")),
            lambda seen, at: F.struct((seen["covered"] + F.least(F.lit(3), at - seen["last"])).alias("covered"), at.alias("last")),
            lambda seen: seen["covered"],
        )

    def counted(own: Column) -> Column:
        places = F.when(F.size(own) >= 3, F.sequence(F.lit(0), F.size(own) - 3)).otherwise(F.array().cast("array<int>"))
        hashed = F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)), 2))
        # Most texts repeat no window and need no sorting.
        some = lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), given(coded(own, windows), lambda codes: covered(own, codes)))
        return F.coalesce(given(hashed, some), F.lit(0).cast("long"))

    return given(words, counted)


def text_signs(text: Column) -> dict[str, Column]:
    """``word_chars, n_symbols, n_dup_lines`` of a text: characters in words, listed symbols, lines seen before."""
    text = F.coalesce(text, F.lit(""))
    visible = F.translate(text, BLANKS, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "word_chars": F.length(visible).cast("long"),
        "n_symbols": (F.length(visible) - F.length(F.translate(visible, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def hashed_ngrams(text: Column) -> Column:
    """The hash buckets of the text's single pieces and of its pairs of neighbours."""
    pieces = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PIECE), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    pair = lambda own: lambda piece, i: bucket(piece, F.coalesce(F.get(own, i + 1), F.lit("")))
    return given(pieces, lambda own: F.concat(F.transform(own, lambda piece: bucket(piece)), F.transform(own, pair(own))))


def trusted_ids(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Ids of documents labelled good: at most ``most``, drawn by a hash, the same in every run."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def likeness_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log-likelihood ratio of trusted text to all text, one count added everywhere.

    ``trusted`` holds a bounded number of ids (``trusted_ids``), hence the broadcast. Without trusted
    documents or without text, all ratios are 0.
    """
    flagged = documents.select("doc_id", "text").join(F.broadcast(trusted.withColumn("_good", F.lit(1))), "doc_id", "left")
    # A plain explode would compute the array once more, to filter on its size.
    grams = flagged.select("_good", F.explode_outer(hashed_ngrams(F.col("text"))).alias("bucket"))
    counts = grams.where("bucket is not null").groupBy("bucket").agg(F.count("_good").alias("good"), F.count(F.lit(1)).alias("raw")).collect()  # a row per bucket
    good, raw = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        good[row["bucket"]] += row["good"]
        raw[row["bucket"]] += row["raw"]
    if sum(good) == BUCKETS:
        return [0.0] * BUCKETS
    shift = log(sum(raw) / sum(good))
    return [log(g / r) + shift for g, r in zip(good, raw, strict=True)]


def judge_quality(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, likeness`` for every row.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. Others are kept if their
    mean ratio, ``likeness``, reaches ``threshold``. NULL texts count as empty and fail.
    """
    table = F.split(F.lit(",".join(f"{ratio:.6g}" for ratio in ratios)), ",").cast("array<double>")
    mean = lambda grams: F.try_divide(F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(table, gram)), F.size(grams))
    words = documents.select("doc_id", "text", words_of(F.col("text")).alias("_words"))
    scored = words.select(
        "doc_id",
        "text",
        F.size("_words").cast("long").alias("n_words"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.coalesce(given(hashed_ngrams(F.col("text")), mean), F.lit(0.0)).alias("likeness"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    signs = [sign.alias(name) for name, sign in text_signs(F.col("text")).items()]
    return scored.select("doc_id", "n_words", *signs, "n_repeat_words", failed.alias("base_failed"), (~failed & (F.col("likeness") >= threshold)).alias("kept"), "likeness")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    ratios = likeness_ratios(documents, trusted_ids(read_table(spark, root, "labels")))
    return judge_quality(documents, ratios)
