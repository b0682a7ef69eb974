"""Exact search: for each query vector the rows with the highest inner products, out of all rows.

Rows are packed into blocks of a few thousand. A tile is one block of queries times one block of rows: one matrix
product and the best few of each query. A task runs through the tiles of its share of the rows and keeps one short
list per query; these lists are merged in a tree, a few dozen at a time.

Every row of blocks goes to one task and every query block to all of them, so what is sent is small next to the
products, and a task holds one tile whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, written
from crashlens.llm.vectors import matrix, whole_vectors

#: Queries and rows of a tile.
QUERIES, ROWS = 1024, 4096
#: Lists of a query merged at a time.
FAN_IN = 32

_BLOCK = "ids binary, width int, kind string, x binary"
_LISTS = "block long, ids binary, best_ids binary, best binary"
_NONE = np.iinfo("int64").min


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` rows, ascending by id, in the narrowest integers that hold them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, x = part.column("id").to_numpy(), matrix(part.column("x"))
                order = np.argsort(ids, kind="stable")
                kind = next(k for k in ("<i2", "<i4", "<i8") if np.iinfo(k).min <= x.min(initial=0) and x.max(initial=0) <= np.iinfo(k).max)
                block = {"ids": ids[order].astype("<i8").tobytes(), "width": x.shape[1], "kind": kind, "x": x[order].astype(kind).tobytes()}
                yield pa.RecordBatch.from_pylist([block], schema=schema)

    schema = pa.schema([("ids", pa.binary()), ("width", pa.int32()), ("kind", pa.string()), ("x", pa.binary())])
    return vectors.mapInArrow(pack, _BLOCK)


def _unpacked(ids: bytes, width: int, kind: str, x: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(x, kind).reshape(len(numbers), width)


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best rows, its own left out; ``ids`` ascend, so ties go to the smaller.

    Where fewer rows are left, the lowest number stands in for a score.
    """
    width = min(queries.shape[1], rows.shape[1])
    # No partial sum exceeds the product of the lengths, so floating-point numbers of enough bits stay exact.
    length = [float(np.sqrt((x.astype("float64") ** 2).sum(axis=1).max(initial=0))) for x in (queries, rows)]
    kind, least = next(((kind, -np.inf) for kind, bits in (("float32", 24), ("float64", 53)) if length[0] * length[1] < 2 ** (bits - 1)), ("int64", _NONE))
    scores = queries[:, :width].astype(kind) @ rows[:, :width].astype(kind).T
    own = np.flatnonzero(np.isin(ids, query_ids))
    scores[:, own] = np.where(query_ids[:, None] == ids[own], least, scores[:, own])
    best_ids, best = np.zeros((len(query_ids), k), "int64"), np.full((len(query_ids), k), _NONE)
    every = np.arange(len(query_ids))
    for n in range(min(k, len(ids))):
        at = scores.argmax(axis=1)  # the first of equal ones
        found, value = scores[every, at] > least, scores[every, at]
        best_ids[found, n], best[found, n] = ids[at[found]], value[found].astype("int64")
        scores[every, at] = least
    return best_ids, best


def merged_best(lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of several lists per query, ties to the smaller id."""
    ids, scores = np.hstack([a for a, _ in lists]), np.hstack([b for _, b in lists])
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int = 5, query_size: int = QUERIES, row_size: int = ROWS, fan_in: int = FAN_IN) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product with each query, exactly.

    Both tables are ``id, x`` as ``vectors.whole_vectors`` gives them. A row with the query's own id doesn't count.
    Ties go to the smaller id. A query gets fewer than ``k`` rows where there are no more, so none in a table of its
    own. A query id that stands in several rows gets a list for each. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = written(packed(rows, row_size), "vector_shards").select(F.pmod(F.xxhash64("ids"), F.lit(shares)).alias("share"), *(F.col(c).alias(f"row_{c}") for c in ("ids", "width", "kind", "x")))
    full = queries.repartition(-(-queries.count() // query_size) or 1)
    blocks = written(packed(full, query_size), "query_blocks").withColumn("block", F.monotonically_increasing_id())
    # A merge join hands over all shards of a share for one query block before it turns to the next.
    tiles = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).hint("merge").join(shards, "share")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, kept, query_ids, x = None, [], None, None

        def row() -> pd.DataFrame:
            return pd.DataFrame({"block": [block], "ids": [query_ids.tobytes()], "best_ids": [kept[0][0].tobytes()], "best": [kept[0][1].tobytes()]})

        for batch in batches:
            for tile in batch.itertuples(index=False):
                if tile.block != block:
                    if kept:
                        yield row()
                    block, kept = tile.block, []
                    query_ids, x = _unpacked(tile.ids, tile.width, tile.kind, tile.x)
                found = tile_best(query_ids, x, *_unpacked(tile.row_ids, tile.row_width, tile.row_kind, tile.row_x), k)
                kept = [merged_best([*kept, found], k)]
        if kept:
            yield row()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        lists = [tuple(np.frombuffer(part, "<i8").reshape(-1, k) for part in pair) for pair in zip(group["best_ids"], group["best"], strict=True)]
        best_ids, best = merged_best(lists, k)
        return group[:1].assign(best_ids=[best_ids.tobytes()], best=[best.tobytes()])[["block", "ids", "best_ids", "best"]]

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in batch.itertuples(index=False):
                best_ids, best = (np.frombuffer(part, "<i8") for part in (one.best_ids, one.best))
                query_ids = np.frombuffer(one.ids, "<i8")
                made = pd.DataFrame({"query_id": query_ids.repeat(k), "rank": np.tile(np.arange(1, k + 1), len(query_ids)), "vec_id": best_ids, "score": best})
                yield made[made["score"] > _NONE]

    lists, left = tiles.select("block", "ids", "width", "kind", "x", "row_ids", "row_width", "row_kind", "row_x").mapInPandas(search, _LISTS), shares
    while left > 1:
        left = -(-left // fan_in)
        # Lists of a query meet in groups; which ones doesn't matter.
        dealt = lists.withColumn("branch", F.pmod(F.xxhash64("best_ids", "best"), F.lit(left)))
        lists = dealt.groupBy("block", "branch").applyInPandas(merge, _LISTS)
    return lists.mapInPandas(ranked, "query_id long, rank int, vec_id long, score long")


def run_nearest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all other rows for every fiftieth embedding."""
    rows = whole_vectors(read_table(spark, root, "embeddings"))
    return nearest_rows(rows.where("id % 50 = 0"), rows)
