"""A current-version table kept as the batches that were merged into it.

Each merge writes only its own batch, as folder ``v=<n>``, so it costs what the batch costs however large the
table is. Reading picks the latest row of each key over all batches. ``compact`` now and then writes that
result once as ``base=<n>``; readers then start from it and skip the batches that it covers.

A folder counts only when Spark has committed it. A job stopped half way leaves an uncommitted folder that
readers ignore and the next attempt overwrites, so a restart neither loses nor doubles rows. Because the
latest load wins, replaying a batch that was already merged changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.operators.versions import latest_row, latest_rows, split_repeats
from crashlens.schema import LOAD_TS
from crashlens.sinks.files import is_complete, subfolders


def _committed(spark: SparkSession, path: str, kind: str) -> list[int]:
    numbers = [name.removeprefix(f"{kind}=") for name in subfolders(spark, path) if name.startswith(f"{kind}=")]
    return sorted(int(n) for n in numbers if n.isdigit() and is_complete(spark, _folder(path, kind, int(n))))


def _folder(path: str, kind: str, number: int) -> str:
    return f"{path}/{kind}={number:08d}"


def _latest(rows: DataFrame, key: Sequence[str], all_ties: bool, order: str) -> DataFrame:
    return latest_rows(rows, key, order) if all_ties else latest_row(rows, key, order)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the merged batches under ``path`` whose write finished, in ascending order."""
    return _committed(spark, path, "v")


def next_version(spark: SparkSession, path: str) -> int:
    """The number that the next batch under ``path`` gets."""
    return max([0, *_committed(spark, path, "v"), *_committed(spark, path, "base")]) + 1


def merge_batch(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    all_ties: bool = False,
    version: int | None = None,
    order: str = LOAD_TS,
    settled: bool = False,
) -> int:
    """Merge ``batch`` into the table at ``path`` by ``key``, the latest ``order`` winning; returns its number.

    ``version`` defaults to one past the newest batch. Passing the same ``version`` again replaces that
    batch, which is how a replayed stream batch stays exactly-once.

    ``settled`` tells that all rows of ``batch`` are to be kept, as each record's were computed together. They are
    then computed once and written as they are.
    """
    if version is None:
        version = next_version(spark, path)
    if not settled:
        # Most records come once in a batch; only the others need shuffling.
        single, repeated = split_repeats(batch, *key)
        batch = single.unionByName(_latest(repeated, key, all_ties, order))
    batch.write.mode("overwrite").parquet(_folder(path, "v", version))
    return version


def read_latest(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    key: Sequence[str],
    all_ties: bool = False,
    order: str = LOAD_TS,
) -> DataFrame:
    """The current rows of the table at ``path``, or an empty table of ``schema`` when nothing was merged.

    Pass the ``key``, ``all_ties`` and ``order`` that the batches were merged with.
    """
    base = _committed(spark, path, "base")[-1:]
    later = [v for v in _committed(spark, path, "v") if not base or v > base[0]]
    folders = [_folder(path, "base", b) for b in base] + [_folder(path, "v", v) for v in later]
    if not folders:
        # The limit shows the optimizer that there is nothing to join or merge with.
        return spark.createDataFrame([], schema).limit(0)
    rows = spark.read.schema(schema).parquet(*folders)
    if len(folders) == 1:
        return rows
    # Most records are in one batch only; the others need shuffling.
    single, repeated = split_repeats(rows, *key)
    return single.unionByName(_latest(repeated, key, all_ties, order))


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    key: Sequence[str],
    all_ties: bool = False,
    order: str = LOAD_TS,
) -> list[str]:
    """Write the current rows once, for faster reads.

    Returns the folders that readers no longer need. They can be deleted once no running query reads them.
    """
    versions, bases = _committed(spark, path, "v"), _committed(spark, path, "base")
    if versions and versions[-1] > max([0, *bases]):
        current = read_latest(spark, path, schema, key, all_ties, order)
        current.write.mode("overwrite").parquet(_folder(path, "base", versions[-1]))
        bases.append(versions[-1])
    covered = [_folder(path, "v", v) for v in versions if bases and v <= bases[-1]]
    return [_folder(path, "base", b) for b in bases[:-1]] + covered
