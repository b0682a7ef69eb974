"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target of words to take: a share of the total by weight, but at most a few times what
the source holds. Golden-ratio points, mapped through the cumulative targets, then assign each slot of the
schedule to a source, so that every stretch of the schedule, long or short, holds the sources in nearly
their target shares. The n-th slot of a source takes the n-th of its equal blocks of words. The blocks lie
on one line per source: its documents in a seeded shuffled order, over again for each further pass.

All rankings are made in two steps, sums of chunks first and then positions inside a chunk, so a source
that holds most of the corpus is spread over many tasks. What the driver holds is a few numbers per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import WORD, literal_table, read_table, written

#: Slots per chunk in the two-step rankings, the least number of chunks of a source (as a power of two), and the words
#: that a chunk of a larger source holds, about 100 MB of text.
SLOT_CHUNK = 1 << 16
CHUNK_BITS = 10
CHUNK_WORDS = 1 << 24
_SPLIT = 1 << 20

_PLAN = "source_no int, source string, size long, target double, words long"


class SourceShare(NamedTuple):
    source_no: int
    source: str | None
    size: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, least: float = 0.0, most: float = 2.0) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total``, each from ``least`` to ``most`` times its size.

    What a source can't take, or takes more than its share, the others make up for by weight. A total out
    of reach gives every source its nearest bound.
    """
    low, high = [least * size for size in sizes], [most * size for size in sizes]
    at = lambda level: [min(max(level * w, lo), hi) for w, lo, hi in zip(weights, low, high, strict=True)]
    steps = sorted({0.0, *(x / w for w, lo, hi in zip(weights, low, high, strict=True) for x in (lo, hi))})
    first, last = 0, len(steps) - 1
    if sum(at(steps[last])) <= total:
        return high
    while last - first > 1:  # the level lies between two neighbouring steps, where the sum is a straight line
        middle = (first + last) // 2
        first, last = (middle, last) if sum(at(steps[middle])) <= total else (first, middle)
    inside = (steps[first] + steps[last]) / 2
    free = [lo < inside * w < hi for w, lo, hi in zip(weights, low, high, strict=True)]
    fixed = sum(x for x, is_free in zip(at(inside), free, strict=True) if not is_free)
    share = sum(w for w, is_free in zip(weights, free, strict=True) if is_free)
    level = (total - fixed) / share if share else inside
    return [level * w if is_free else x for x, w, is_free in zip(at(inside), weights, free, strict=True)]


def share_sources(sized: DataFrame, weights: Sequence[float], total_share: float, least: float = 0.0, most: float = 2.0) -> list[SourceShare]:
    """A row per source of ``sized`` (source, size), sources by code point and NULL last; ``weights`` repeat in that order."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()  # a row per source
    rows.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode("utf-8")))
    sizes = [row["size"] for row in rows]
    targets = fill_targets(sizes, [weights[k % len(weights)] for k in range(len(rows))], total_share * sum(sizes), least, most) if rows else []
    return [SourceShare(k, row["source"], row["size"], target) for k, (row, target) in enumerate(zip(rows, targets, strict=True))]


def _plan_table(spark: SparkSession, plan: Sequence[SourceShare]) -> DataFrame:
    return literal_table(spark, [{**share._asdict(), "words": share.words} for share in plan], _PLAN)


def golden_point(number: Column) -> Column:
    """The fraction of ``number`` times the golden ratio, to about nine digits for any long below 2**53."""
    with localcontext() as context:
        context.prec = 50
        ratio = (Decimal(5).sqrt() - 1) / 2
        low, high = float(ratio), float(ratio * _SPLIT % 1)
    return (F.pmod(F.floor(number / _SPLIT) * high, F.lit(1.0)) + F.pmod(F.pmod(number, F.lit(_SPLIT)) * low, F.lit(1.0))) % 1.0


def source_slots(spark: SparkSession, plan: Sequence[SourceShare], block_words: int) -> DataFrame:
    """The schedule: ``slot, source_no, nth`` (the source's slots before this one).

    There is a slot for about every ``block_words`` words of the targets. A source too small for the points
    to hit gets one slot at the end.
    """
    total = sum(share.words for share in plan)
    ends, reached = [], 0
    for share in plan:
        reached += share.words
        ends.append(reached / max(total, 1))
    slots = spark.range(-(-total // block_words)).withColumnRenamed("id", "slot")
    below = F.size(F.filter(F.array(*map(F.lit, ends[:-1])).cast("array<double>"), lambda end: end <= golden_point(F.col("slot"))))
    slots = slots.select("slot", below.alias("source_no"), F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk"))

    counts = written(slots.groupBy("source_no", "chunk").count(), "source_slots")
    hit = {row["source_no"] for row in counts.select("source_no").distinct().collect()}  # a number per source
    before = F.sum("count").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("count")
    starts = counts.select("source_no", "chunk", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = slots.withColumn("within", within).join(starts, ["source_no", "chunk"])
    missed = [{"slot": -(-total // block_words) + k, "source_no": share.source_no, "nth": 0} for k, share in enumerate(plan) if share.words and share.source_no not in hit]
    return ranked.select("slot", "source_no", (F.col("before") + F.col("within")).alias("nth")).unionByName(literal_table(spark, missed, "slot long, source_no int, nth long"))


def on_source_line(rows: DataFrame, plan: Sequence[SourceShare], key: str, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``rows`` (with source and size) with ``_no``, ``_size``, ``_target``, ``_words`` of their source and
    ``_at``, the words before them in its shuffled order; and the chunks of that order, with the same of these columns.

    Both have ``_chunk``. Equal keys go by size. Rows equal in both are interchangeable, so reruns agree.
    """
    share = _plan_table(rows.sparkSession, plan).select(
        F.col("source").alias("_source"), F.col("source_no").alias("_no"), F.col("size").alias("_size"), F.col("target").alias("_target"), F.col("words").alias("_words")
    )
    drawn = F.xxhash64(F.lit(seed), F.col(key))
    bits = max([CHUNK_BITS, *((share.size // CHUNK_WORDS).bit_length() for share in plan)])
    # The plan has a row for each source and came from the driver.
    placed = rows.join(F.broadcast(share), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("_drawn", drawn).withColumn("_chunk", F.shiftrightunsigned("_drawn", 64 - bits))
    sums = placed.groupBy("_no", "_chunk").agg(F.sum("size").alias("size"), F.first("_size").alias("_size"), F.first("_words").alias("_words"))
    chunks = written(sums.withColumn("_at", F.sum("size").over(Window.partitionBy("_no").orderBy("_chunk")) - F.col("size")), "source_chunks")
    inside = Window.partitionBy("_no", "_chunk").orderBy("_drawn", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    line = (
        placed.withColumn("_within", F.sum("size").over(inside) - F.col("size"))
        .join(chunks.select("_no", "_chunk", F.col("_at").alias("_start")), ["_no", "_chunk"])
        .withColumn("_at", F.col("_start") + F.col("_within"))
        .drop("_drawn", "_start", "_within")
    )
    return line, chunks


def _in_blocks(placed: DataFrame, blocks: DataFrame, most: float) -> DataFrame:
    """``placed`` for each pass and each of the source's blocks that it reaches into: the ``nth``, of ``block`` words, from ``_low`` to ``_high``."""
    passes = placed.where("size > 0").withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(-int(-most // 1) - 1))))
    low = F.col("_pass") * F.col("_size") + F.col("_at")
    cut = passes.withColumn("_low", low).withColumn("_high", F.least(F.col("_low") + F.col("size"), F.col("_words"))).where("_high > _low")
    return cut.join(F.broadcast(blocks), "_no").withColumn("nth", F.explode(F.expr("sequence(_low div block, (_high - 1) div block)")))


def mixed_blocks(placed: DataFrame, chunks: DataFrame, slots: DataFrame, plan: Sequence[SourceShare], key: str, most: float = 2.0) -> DataFrame:
    """The mix: ``slot, _no, _at, key, from_word, words``, a row for each stretch of a document in a slot's block.

    ``placed`` and ``chunks`` come from ``on_source_line``. Each chunk gets its slots, so documents stay with their chunk.
    """
    n_slots = {row["source_no"]: row["count"] for row in slots.groupBy("source_no").count().collect()}  # a number per source
    lengths = [{"_no": share.source_no, "block": -(-share.words // n_slots[share.source_no])} for share in plan if share.words]
    blocks = literal_table(placed.sparkSession, lengths, "_no int, block long")

    own = _in_blocks(chunks, blocks, most).select("_no", "_chunk", "nth").join(slots.withColumnRenamed("source_no", "_no"), ["_no", "nth"])
    # Passes may meet in a block.
    by_chunk = own.groupBy("_no", "_chunk").agg(F.map_from_entries(F.collect_set(F.struct("nth", "slot"))).alias("_slots"))
    start = F.greatest("_low", F.col("nth") * F.col("block"))
    end = F.least("_high", (F.col("nth") + 1) * F.col("block"))
    pieces = _in_blocks(placed, blocks, most).select("_no", "_chunk", "nth", "_at", key, (start - F.col("_low")).alias("from_word"), (end - start).alias("words"))
    return pieces.join(by_chunk, ["_no", "_chunk"]).select(F.element_at("_slots", F.col("nth")).alias("slot"), "_no", "_at", key, "from_word", "words")


def taken_words(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0, block_words: int = 4096, seed: int = 0
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row: the words that the mix takes of it, repeats counted.

    NULL and empty texts have size 0 and are never taken. An empty table gives an empty result.
    """
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    plan = share_sources(sized, weights, total_share, most=most)
    line, chunks = on_source_line(sized, plan, "doc_id", seed)
    placed = written(line, "source_lines")
    slots = written(source_slots(documents.sparkSession, plan, block_words), "source_schedule")
    mix = mixed_blocks(placed, chunks, slots, plan, "doc_id", most)
    # Documents with words start at different places of their source's line.
    taken = mix.groupBy("_no", "_at").agg(F.sum("words").alias("_taken")).withColumn("_filled", F.lit(True))
    return placed.withColumn("_filled", F.col("size") > 0).join(taken, ["_no", "_at", "_filled"], "left").select(
        "doc_id", "size", F.col("_size").alias("source_size"), F.col("_target").alias("target"), F.coalesce("_taken", F.lit(0)).cast("long").alias("taken")
    )


def repeated_documents(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most: int = 2, block_words: int = 4096, seed: int = 0
) -> DataFrame:
    """``documents`` in the order of the schedule, whole rows repeated so that sources near their targets.

    Each pass over a document puts one copy into the slot that takes its first word, so every stretch of the
    result holds the sources in nearly their target shares. Every row stays at least once; those without words
    come last.
    """
    sized = documents.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = share_sources(sized.select("source", "size"), weights, total_share, least=1.0, most=most)
    slots = written(source_slots(documents.sparkSession, plan, block_words), "source_schedule")
    mix = mixed_blocks(*on_source_line(sized, plan, "doc_id", seed), slots, plan, "row", most).where("from_word = 0")
    ordered = mix.repartitionByRange("slot", "_at").sortWithinPartitions("slot", "_at")
    return ordered.select("row.*").unionByName(sized.where("size = 0").select("row.*"))


def run_taken_words(spark: SparkSession, root: str) -> DataFrame:
    return taken_words(read_table(spark, root, "documents"))
