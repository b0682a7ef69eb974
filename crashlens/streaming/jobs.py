"""Streaming versions of the crash analyses, kept current as extract files arrive.

Every job checkpoints its progress (and its state) under ``<output>/_checkpoint``; restarting it
with the same output resumes after the last committed batch, so input is neither lost nor counted
twice. Per-crash state is built with Spark's streaming aggregation, which combines rows map-side
before the shuffle, so the pile-up crash costs one row per task per batch. Results written from
``foreachBatch`` go to a folder named by the batch id (or replace one result folder), so a replayed
batch rewrites the same files instead of appending again. Distinct rows are added to one folder, and only
those that it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators import ranking as R
from crashlens.operators.versions import row_hash, split_repeats
from crashlens.sinks.files import subfolders, write_result
from crashlens.sinks.versioned import merge_batch, read_latest
from crashlens.streaming.feeds import start

RESULT = "result"
CHECKPOINT = "_checkpoint"


def _publish(df: DataFrame, output: str) -> None:
    """Put ``df`` in the place of the published result once it is written, so that a failed write changes nothing.

    Earlier results stay beside it as hidden folders; see ``sinks.files``.
    """
    write_result(df, f"{output}/{RESULT}", "parquet")


# --- Top makes by killed, undeployed-airbag persons of the same crash -------------------------------


def fatal_no_airbag_state(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per-crash counts of qualifying vehicles (by make) and persons, as one streaming aggregate."""
    vehicles = units.where(F.col("VEH_MAKE_ID") != "NA").select(
        "CRASH_ID", F.lit("u").alias("side"), "VEH_MAKE_ID"
    )
    people = persons.where(P.is_killed() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")).select(
        "CRASH_ID", F.lit("p").alias("side"), F.lit(None).cast("string").alias("VEH_MAKE_ID")
    )
    return vehicles.unionByName(people).groupBy("CRASH_ID", "side", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_makes_from_state(state: DataFrame, k: int = 5) -> DataFrame:
    """The ranking from per-crash counts: sum over crashes of vehicles(make) x persons."""
    u = state.where(F.col("side") == "u").select("CRASH_ID", "VEH_MAKE_ID", F.col("n").alias("nu"))
    p = state.where(F.col("side") == "p").select("CRASH_ID", F.col("n").alias("np"))
    counts = u.join(p, on="CRASH_ID").groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("nu") * F.col("np")).cast("long").alias("count")
    )
    return R.top_k(counts, k, "count", "VEH_MAKE_ID")


def stream_fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Keep ``<output>/result`` equal to the top five makes over all rows received so far.

    The per-crash counts live in the streaming state; after each batch the ranking is recomputed from
    them, so late rows of either table count whenever they arrive.
    """

    def publish(state: DataFrame, batch_id: int) -> None:
        _publish(top_makes_from_state(state), output)

    writer = fatal_no_airbag_state(units, persons).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, f"{output}/{CHECKPOINT}", once)


# --- Licensed hit-and-run crashes, each emitted once ------------------------------------------------


def hit_and_run_state(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash: whether a hit-and-run vehicle and a licensed person have been seen so far."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", F.lit(True).alias("hnr"), F.lit(False).alias("licensed"))
    lic = persons.where(P.is_licensed()).select("CRASH_ID", F.lit(False).alias("hnr"), F.lit(True).alias("licensed"))
    rows = hnr.unionByName(lic).where(F.col("CRASH_ID").isNotNull())
    return rows.groupBy("CRASH_ID").agg(F.max("hnr").alias("hnr"), F.max("licensed").alias("licensed"))


def stream_licensed_hit_and_run_crashes(
    units: DataFrame, persons: DataFrame, output: str, once: bool = True
) -> StreamingQuery:
    """Append each crash id to ``<output>/result/batch=<id>`` in the batch where it first has both
    a hit-and-run vehicle and a licensed person.

    Ids that earlier batches have written are left out, so neither a replayed batch nor a clock that
    steps back emits a crash twice.
    """

    def emit(updated: DataFrame, batch_id: int) -> None:
        spark, result = updated.sparkSession, f"{output}/{RESULT}"
        newly = updated.where("hnr and licensed").select("CRASH_ID")
        earlier = [name for name in subfolders(spark, result) if name.startswith("batch=") and int(name[6:]) < batch_id]
        if earlier:
            written = spark.read.schema(newly.schema).parquet(*(f"{result}/{name}" for name in earlier))
            newly = newly.join(written, on="CRASH_ID", how="left_anti")
        newly.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    writer = hit_and_run_state(units, persons).writeStream.outputMode("update").foreachBatch(emit)
    return start(writer, f"{output}/{CHECKPOINT}", once)


# --- Person feed without re-sent rows -------------------------------------------------------------


def stream_person_dedup(persons: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Forward each distinct person row once to the Parquet folder ``<output>/result``.

    Rows are the same when all columns are equal (NULL equal to NULL). The result itself tells which rows came
    before, however long ago, so no memory is needed for them, and a replayed batch adds only what is missing.
    """
    spark, result = persons.sparkSession, f"{output}/{RESULT}"
    if "_spark_metadata" in subfolders(spark, result):
        raise ValueError(f"{result} was begun by Spark's file sink, whose readers overlook rows added otherwise; use a new output folder")
    load = (*schema.PERSON_KEY, schema.LOAD_TS)

    def forward(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_new", F.lit(True))
        earlier = batch.sparkSession.read.schema(persons.schema).parquet(result)
        if not earlier.isEmpty():
            sent = batch.select(row_hash(batch, *load).alias("_load")).distinct()
            again = earlier.withColumn("_load", row_hash(earlier, *load)).join(sent, "_load", "left_semi").drop("_load")
            rows = rows.unionByName(again.withColumn("_new", F.lit(False)))
        # Most rows are the only one of their record and load time; only the others are shuffled and compared.
        single, others = split_repeats(rows, *load)
        compared = others.groupBy(*persons.columns).agg(F.every("_new").alias("_new"))
        single.unionByName(compared).where("_new").drop("_new").write.mode("append").parquet(result)

    spark.createDataFrame([], persons.schema).write.mode("ignore").parquet(result)
    return start(persons.writeStream.foreachBatch(forward), f"{output}/{CHECKPOINT}", once)


# --- Daily unit casualties -----------------------------------------------------------------------


def daily_unit_casualties(units: DataFrame) -> DataFrame:
    """Per UTC crash day: unit rows, injuries and deaths (NULLs add nothing)."""
    return (
        units.where(F.col("CRASH_TS").isNotNull())
        .groupBy(P.utc_day("CRASH_TS").alias("crash_day"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("long").alias("injuries"),
            F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("long").alias("deaths"),
        )
    )


def stream_daily_unit_casualties(units: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Keep ``<output>/result`` equal to the daily casualties over all rows received.

    There is no watermark: a day's state is one small row, so rows of any lateness (the extract
    sends some up to 500 days after the crash) still update their day.
    """

    def publish(days: DataFrame, batch_id: int) -> None:
        _publish(days, output)

    writer = daily_unit_casualties(units).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, f"{output}/{CHECKPOINT}", once)


# --- Hourly speeding charges --------------------------------------------------------------------


def hourly_speeding_charges(charges: DataFrame) -> DataFrame:
    """Speeding charge rows (any case) per tumbling UTC hour of ``LOAD_TS``."""
    speeding = charges.where(P.contains_any_case("CHARGE", "SPEED"))
    return speeding.groupBy(F.window("LOAD_TS", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("speeding_charges")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "speeding_charges"
    )


def stream_hourly_speeding_charges(charges: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Keep ``<output>/result`` equal to the hourly speeding counts over all rows received.

    Every hour stays open (one row of state per hour), so a re-sent or late file still counts.
    """

    def publish(hours: DataFrame, batch_id: int) -> None:
        _publish(hours, output)

    writer = hourly_speeding_charges(charges).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, f"{output}/{CHECKPOINT}", once)


# --- Current-version vehicle table --------------------------------------------------------------


def stream_units_current_version(units: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Merge each batch of unit rows into the table ``<output>/result`` (see ``sinks.versioned``).

    A merge writes only the batch's rows. A replayed batch replaces its own folder, and the latest load
    wins whatever the arrival order.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, f"{output}/{RESULT}", batch, schema.UNIT_KEY, version=batch_id + 1)

    writer = units.writeStream.foreachBatch(upsert)
    return start(writer, f"{output}/{CHECKPOINT}", once)


def read_current_units(spark: SparkSession, output: str) -> DataFrame:
    """The current rows of the streamed unit table."""
    return read_latest(spark, f"{output}/{RESULT}", schema.UNITS, schema.UNIT_KEY)


# --- Late unit alerts ---------------------------------------------------------------------------


def late_unit_alerts(units: DataFrame) -> DataFrame:
    """Unit rows loaded more than sixty days after their crash, with the delay in whole days."""
    late = units.where(F.col("CRASH_TS").isNotNull() & P.loaded_late("LOAD_TS", "CRASH_TS"))
    return late.withColumn("lag_days", P.whole_days_between("LOAD_TS", "CRASH_TS"))


def stream_late_unit_alerts(units: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Append an alert row per late unit row to the Parquet folder ``<output>/result``."""
    writer = late_unit_alerts(units).writeStream.outputMode("append").format("parquet").option(
        "path", f"{output}/{RESULT}"
    )
    return start(writer, f"{output}/{CHECKPOINT}", once)


def late_unit_alerts_schema() -> T.StructType:
    """Columns of the late-unit alert rows: the unit columns plus ``lag_days``."""
    return T.StructType(schema.UNITS.fields + [T.StructField("lag_days", T.LongType())])
