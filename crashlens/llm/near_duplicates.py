"""Groups of near-duplicate documents by the similarity of their five-word shingles.

1. Every text becomes its set of hashed shingles and a MinHash signature cut into bands. Documents with equal
   sets are one from here on, however many there are.
2. Documents that share a band are candidates. They get an odd sketch as well: each MinHash sample toggles one
   bit of a small bitmap, so only samples that differ leave a trace when two bitmaps are combined by XOR. The
   number of bits set then estimates high similarities closely, and far pairs need no look at their sets.
3. Remaining pairs are confirmed on their full sets, except where the two are connected already: only links
   that join something new are needed. So a group of thousands of near copies doesn't cost all its pairs.
4. Connected components of the confirmed links are the groups.

A bucket too large for one task is cut into blocks. Each block is linked on its own, together with two documents
that visit every block and so tie a group of near copies together. Only buckets that then still hold several groups
are looked at again: documents outside the largest group meet all others. So work grows with the size of a group of
near copies, not with its square, and no link that would join two groups is lost.

Bands are as short as the similarity asks for: 20 bands of 5 samples for 0.85, 25 of 4 for 0.8. So a pair of
just that similarity is missed at most once in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crashlens.llm.tables import read_table, written
from crashlens.operators.components import connected_components
from crashlens.operators.skew import join_one_per_key

SHINGLE_WORDS = 5
#: MinHash samples of a text, and the most that a band holds.
SAMPLES, ROWS = 100, 5
#: How often a pair of just the similarity asked for may share no band.
MISSED = 1e-5
SKETCH_BITS = 512
#: Shingles of a bucket that meet in one task, a document counting as at least ROW_COST.
BLOCK, ROW_COST = 2_000_000, 500

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_random = np.random.default_rng(5)
_PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STIR = np.uint64(0x9E3779B97F4A7C15)


def _stirred(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STIR
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle, one without words or NULL has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < SHINGLE_WORDS:
        return _stirred((hashes * _PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    last = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:last] * _PLACES[0]
    for k in range(1, SHINGLE_WORDS):
        mixed += hashes[k : k + last] * _PLACES[k]
    return np.unique(_stirred(mixed))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the sample functions."""
    low, least = (shingles >> np.uint64(16)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for first in range(0, len(low), 1024):
        least = np.minimum(least, ((low[first : first + 1024, None] ^ _MASKS) * _FACTORS).min(axis=0))
    return least


def band_rows(similarity: float) -> int:
    """Samples per band: the most with which pairs of that similarity are missed no more often than ``MISSED``."""
    return next((rows for rows in range(ROWS, 1, -1) if (1 - similarity**rows) ** (SAMPLES // rows) <= MISSED), 1)


def band_keys(samples: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A key for each band of ``rows`` samples."""
    stirred = _stirred(samples.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * _STIR)
    bands = stirred[: SAMPLES // rows * rows].reshape(-1, rows)
    return _stirred((bands * _PLACES[:rows]).sum(axis=1)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap in which each sample toggles one bit, as 64-bit words."""
    bits = _stirred(samples.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.uint64)


def odd_bits(similarity: float) -> float:
    """Bits set between two sketches at a similarity, on average."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def confirmed_links(ids: list[int], sets: list[np.ndarray], sketches: list[np.ndarray], groups: list[int], similarity: float) -> list[tuple[int, int]]:
    """Pairs of ids at least that similar, as many as it takes to connect all that such pairs connect.

    Members of the same one of ``groups`` are connected already. Pairs whose odd sketches put them five standard
    deviations below the similarity are left out.
    """
    percent = round(100 * similarity)
    sizes, bits = np.array([len(own) for own in sets]), np.stack(sketches)
    most = odd_bits(similarity - 5 * (similarity * (1 - similarity) / SAMPLES) ** 0.5)
    group, links = np.unique(groups, return_inverse=True)[1], []
    for k in range(1, len(ids)):
        near = (group[:k] != group[k]) & (100 * np.minimum(sizes[:k], sizes[k]) >= percent * np.maximum(sizes[:k], sizes[k]))
        places = np.flatnonzero(near)
        if len(places):
            differing = np.bitwise_count(bits[places] ^ bits[k]).sum(axis=1)
            places = places[np.argsort(differing, kind="stable")][: np.count_nonzero(differing <= most)]
        for j in places.tolist():
            if group[j] != group[k]:
                common = np.intersect1d(sets[j], sets[k], assume_unique=True).size
                if 100 * common >= percent * (sizes[j] + sizes[k] - common):
                    links.append((ids[j], ids[k]))
                    group[group == group[j]] = group[k]
    return links


def _signed(batches: Iterator[pd.DataFrame], band: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            own = shingle_set(text)
            rows.append((len(own), blake2b(own.tobytes(), digest_size=16).digest(), band_keys(minhash(own), band)) if len(own) else (0, None, None))
        made = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])
        yield made.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_shingles", "set_key", "bands"]]


def _candidate_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        # An id may stand at several texts; the bands are those of one of them.
        own = [blake2b(values.tobytes(), digest_size=16).digest() == bytes(key) for values, key in zip(sets, batch["set_key"], strict=True)]
        sketches = [odd_sketch(minhash(values)).tobytes() if same else None for values, same in zip(sets, own, strict=True)]
        yield batch[["id", "group", "places"]].assign(sketch=sketches, shingles=[values.tobytes() for values in sets])[own]


def bucket_members(sets: DataFrame) -> DataFrame:
    """``id, set_key, cost, band``: a row for each band of each of ``sets``."""
    return sets.select("id", "set_key", F.greatest("n_shingles", F.lit(ROW_COST)).alias("cost"), F.explode("bands").alias("band"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """``band, blocks, low, high`` of each bucket of several documents: its number of blocks, its least and greatest id.

    Near copies share many bands; of those with the same documents one is enough.
    """
    same = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"same_{k}") for k in range(2)]
    blocks = F.ceil(F.sum("cost") / BLOCK).cast("int").alias("blocks")
    full = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), blocks, F.min("id").alias("low"), F.max("id").alias("high"), *same)
    return full.where("n > 1").groupBy("n", "blocks", "low", "high", "same_0", "same_1").agg(F.min("band").alias("band")).select("band", "blocks", "low", "high")


def _part(seed: int, parts: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "id"), F.col(parts)).cast("long")


def block_places(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """``id, set_key, group, band, task``: each document in one block of its buckets, two of each bucket in all blocks."""
    tasks = F.when(F.col("id").isin(F.col("low"), F.col("high")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long")))
    placed = members.join(buckets, "band")
    return placed.select("id", "set_key", F.col("id").alias("group"), "band", F.explode(F.coalesce(tasks, F.array(_part(0, "blocks")))).alias("task"))


def open_places(members: DataFrame, buckets: DataFrame, reached: DataFrame) -> DataFrame:
    """Places, as in ``block_places``, in the buckets whose documents ``reached`` (node, component) doesn't join to one group.

    Those outside a bucket's largest group meet all its documents. They are cut into parts, as are all documents, and
    there is a task for every two of these parts.
    """
    grouped = members.join(buckets.select("band"), "band").join(reached.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.select("id", "set_key", "cost", "band", F.coalesce("component", "id").alias("group"))
    sizes = grouped.groupBy("band", "group").agg(F.sum("cost").alias("cost"))
    still = sizes.groupBy("band").agg(F.max(F.struct("cost", "group")).alias("main"), F.sum("cost").alias("whole")).where("whole > main.cost")
    parts = still.select(
        "band", F.col("main.group").alias("main"), F.ceil(F.col("whole") / BLOCK).alias("parts"), F.ceil((F.col("whole") - F.col("main.cost")) / BLOCK).alias("others")
    )
    cut = grouped.join(parts, "band").withColumns({"one": _part(1, "others"), "two": _part(2, "parts")})
    met = F.expr("transform(sequence(0L, others - 1), k -> k * parts + two)")
    meets = F.when(F.col("group") != F.col("main"), F.expr("transform(sequence(0L, parts - 1), k -> one * parts + k)"))
    tasks = F.array_union(met, F.coalesce(meets, F.array().cast("array<bigint>")))
    return cut.select("id", "set_key", "group", "band", F.explode(tasks).alias("task"))


def _links_at(documents: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Confirmed links ``a, b`` between documents that share a band's task."""
    visits = places.groupBy("id", "set_key", "group").agg(F.collect_list(F.struct("band", "task")).alias("places"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(visits, "id")
    shingled = texts.mapInPandas(_candidate_sets, "id long, group long, places array<struct<band: long, task: long>>, sketch binary, shingles binary")
    spread = shingled.select("id", "group", "sketch", "shingles", F.inline("places"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, some in groupby(rows, key=lambda row: (row.band, row.task)):
            own = [(row.id, np.frombuffer(row.shingles, dtype=np.uint64), np.frombuffer(row.sketch, dtype=np.uint64), row.group) for row in some]
            if len(own) > 1:
                yield pd.DataFrame(confirmed_links(*map(list, zip(*own, strict=True)), similarity), columns=["a", "b"], dtype="int64")

    return spread.repartition("band", "task").sortWithinPartitions("band", "task", "id").mapInPandas(linked, "a long, b long").distinct()


def near_duplicate_links(documents: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Confirmed links ``a, b`` between the ids of ``sets`` (id, set_key, n_shingles, bands)."""
    members = bucket_members(sets)
    buckets = written(shared_buckets(members), "near_duplicate_buckets")
    links = written(_links_at(documents, block_places(members, buckets), similarity), "near_duplicate_links")
    cut = buckets.where("blocks > 1")
    if cut.isEmpty():
        return links
    places = open_places(members, cut, connected_components(links, "a", "b"))
    return links.unionByName(written(_links_at(documents, places, similarity), "near_duplicate_links_across"))


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id that links lead to, its own included; ``kept`` marks the document of
    that id. Texts without words, and rows without an id, are in no group and are kept.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(ids.mapInPandas(partial(_signed, band=band_rows(similarity)), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "document_signatures")
    some = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
    sets = written(some.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "shingle_sets")
    reached = connected_components(near_duplicate_links(documents, sets, similarity), "a", "b").withColumnRenamed("node", "id")
    by_set = sets.select("set_key", "id").join(reached, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    placed = join_one_per_key(signed.select("doc_id", "n_shingles", "set_key"), by_set, "set_key", how="left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def distinct_documents(documents: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates; repeated rows count as duplicates.

    Rows without an id stay.
    """
    kept = near_duplicate_groups(documents, similarity).where("kept and doc_id is not null").select("doc_id").distinct()
    known = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.unionByName(documents.where("doc_id is null"))


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, root, "documents"))
