"""The batch report: ten result folders and one answer table.

Question q writes the rows of its analysis to ``<output>/<q>`` and contributes answer rows
``(question, position, value)``: a row count for the list-of-crashes questions, the ranked keys for
the top-k questions, the first state of the state ranking, and ``style | ethnicity`` per body style.

Each result is computed once: a list result is written and counted from its files; a ranked result
is cached, written, reduced to its answer rows and released. A rerun with ``resume=True`` skips
questions whose result and answer folders were both finished from the same input files and in the same
format, so a job stopped half way finishes the missing questions and leaves the finished ones as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema
from crashlens.operators import ranking as R
from crashlens.plans import analyses as A
from crashlens.plans.common import load, run_folder
from crashlens.sinks.files import FORMATS, files_digest, is_complete, read_result, write_result

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("question", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Question:
    """One report question: how to compute its full result, what to write and how to answer."""

    number: int
    name: str
    compute: Callable[[Mapping[str, DataFrame]], DataFrame]
    written: tuple[str, ...] | None  # columns written; None means all
    answer: str  # "rows", "ranked", "first" or "pairs"
    measure: str | None = None
    key: str | None = None


def _casualty_full(t: Mapping[str, DataFrame]) -> DataFrame:
    return A.casualty_makes_with_totals(t["units"])


def _alcohol_full(t: Mapping[str, DataFrame]) -> DataFrame:
    return R.top_k(A.alcohol_zip_counts(t["units"], t["primary_person"]), 5, "count", "DRVR_ZIP")


QUESTIONS: tuple[Question, ...] = (
    Question(1, "male_fatality_records", lambda t: A.male_fatality_records(t["primary_person"]), None, "rows"),
    Question(2, "motorcycle_crashes", lambda t: A.motorcycle_crashes(t["units"]), None, "rows"),
    Question(
        3, "fatal_no_airbag_makes", lambda t: A.fatal_no_airbag_makes(t["units"], t["primary_person"]),
        None, "ranked", "count", "VEH_MAKE_ID",
    ),
    Question(4, "licensed_hit_and_runs", lambda t: A.licensed_hit_and_runs(t["units"], t["primary_person"]), None, "rows"),
    Question(
        5, "non_female_state_ranking", lambda t: A.non_female_counts(t["primary_person"]),
        None, "first", "count", "DRVR_LIC_STATE_ID",
    ),
    Question(6, "casualty_makes_3_to_5", _casualty_full, ("VEH_MAKE_ID",), "ranked", "TOT_INJURIES", "VEH_MAKE_ID"),
    Question(
        7, "body_style_top_ethnicity", lambda t: A.body_style_top_ethnicity(t["units"], t["primary_person"]),
        None, "pairs",
    ),
    Question(8, "alcohol_top_zips", _alcohol_full, ("DRVR_ZIP",), "ranked", "count", "DRVR_ZIP"),
    Question(
        9, "insured_severe_no_property",
        lambda t: A.insured_severe_no_property(t["damages"], t["units"], t["charges"]), None, "rows",
    ),
    Question(
        10, "speeding_top_makes",
        lambda t: A.speeding_top_makes(t["charges"], t["primary_person"], t["units"]),
        None, "ranked", "count", "VEH_MAKE_ID",
    ),
)


def answer_rows(q: Question, full: DataFrame) -> DataFrame:
    """The answer rows of one question from its full result."""
    number = F.lit(q.number).cast("int").alias("question")
    if q.answer == "rows":
        return full.agg(
            number, F.lit(1).cast("int").alias("position"), F.count(F.lit(1)).cast("string").alias("value")
        )
    if q.answer in ("ranked", "first"):
        ranked = R.with_position(full, q.measure, q.key)
        if q.answer == "first":
            ranked = ranked.where(F.col("position") == 1)
        first_col = q.written[0] if q.written else full.columns[0]
        return ranked.select(number, F.col("position").cast("int"), F.col(first_col).cast("string").alias("value"))
    # "pairs": one row per body style, positions by style ascending.
    ordered = R.with_position(full.withColumn("_one", F.lit(1)), "_one", "VEH_BODY_STYL_ID")
    value = F.concat(F.col("VEH_BODY_STYL_ID"), F.lit(" | "), F.col("PRSN_ETHNICITY_ID"))
    return ordered.select(number, F.col("position").cast("int"), value.alias("value"))


def ranked_file_rows(q: Question, full: DataFrame) -> DataFrame:
    """The written columns of a ranked result, in one partition sorted in rank order.

    Ranked results are small by construction (a top-k or one row per group), so one task writes
    them as a single ordered file.
    """
    cols = list(q.written) if q.written else full.columns
    if q.measure:
        order = R.rank_order(q.measure, q.key)
    else:
        order = [F.col("VEH_BODY_STYL_ID").asc_nulls_last()]
    return full.repartition(1).sortWithinPartitions(*order).select(*cols)


def answer_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The answer table computed straight from the tables, without writing any result."""
    parts = [answer_rows(q, q.compute(tables)) for q in QUESTIONS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_question(
    spark: SparkSession,
    q: Question,
    tables: Mapping[str, DataFrame],
    output: str,
    fmt: str,
    resume: bool,
    result_path: str | None = None,
    source: str | None = None,
) -> None:
    """Compute one question once, write its result and its answer rows.

    With ``resume``, a question whose folders are both complete and marked with ``source`` is skipped;
    without a ``source`` nothing is.

    A list result (persons or crashes, which can be large) is written in parallel and its answer is
    the row count of the written files. A ranked result is small: it is cached, written as one
    ordered file and reduced to its answer rows from the cache.
    """
    result_path = result_path or f"{output}/{q.number}"
    answer_path = f"{output}/_answers/question={q.number}"
    if resume and source and all(is_complete(spark, path, source) for path in (result_path, answer_path)):
        return
    full = q.compute(tables)
    if q.answer == "rows":
        write_result(full, result_path, fmt, source=source)
        written = read_result(spark, result_path, full.schema, fmt)
        write_result(answer_rows(q, written).drop("question"), answer_path, "parquet", source=source)
        return
    full = full.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_result(ranked_file_rows(q, full), result_path, fmt, source=source)
        write_result(answer_rows(q, full).drop("question"), answer_path, "parquet", source=source)
    finally:
        full.unpersist()


def run_batch_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    fmt: str = "csv",
    resume: bool = False,
    parallelism: int = 4,
    folders: Mapping[int, str] | None = None,
) -> DataFrame:
    """Write the ten result folders under ``output`` and return the answer table.

    ``folders`` may name the result folder of any question (by number) elsewhere, as a job
    configuration does; the others go to ``<output>/<question>``.

    Results are written in ``fmt`` (CSV with a header by default); ranked results are written as a
    single file in rank order. Answers are kept as Parquet under ``<output>/_answers``. Up to
    ``parallelism`` questions run at once as independent Spark jobs, so small questions do not
    leave the cluster idle while a large one finishes.
    """
    digest = files_digest([tables[name] for name in sorted(tables)])
    source = digest and f"{fmt}-{digest}"
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        chosen = folders or {}
        futures = [
            pool.submit(write_question, spark, q, tables, output, fmt, resume, chosen.get(q.number), source)
            for q in QUESTIONS
        ]
        for future in futures:
            future.result()
    answers = spark.read.schema(
        T.StructType([ANSWER_SCHEMA["position"], ANSWER_SCHEMA["value"], ANSWER_SCHEMA["question"]])
    ).parquet(f"{output}/_answers")
    return answers.select("question", "position", "value")


def run_crash_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run the report over the extract under ``root`` into a new folder in the work folder."""
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    return run_batch_report(spark, tables, run_folder(spark, "crash_report"))


def run_answer_summary(spark: SparkSession, root: str) -> DataFrame:
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    return answer_summary(tables)


# --- Single-file and format exports -------------------------------------------------------------


RANKING_SCHEMA = T.StructType(
    [T.StructField("DRVR_LIC_STATE_ID", T.StringType()), T.StructField("count", T.LongType())]
)
MAKES_SCHEMA = T.StructType(
    [T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("count", T.LongType())]
)


def export_single_csv(result: DataFrame, path: str, order: list) -> None:
    """Write a ranked result as exactly one CSV file with a header, rows in rank order."""
    write_result(result, path, "csv", single_file=True, order=order)


def run_result_single_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the licence-state ranking as one CSV file and return it read back."""
    (persons,) = load(spark, root, "primary_person")
    target = path or f"{run_folder(spark, 'single_csv')}/ranking"
    ranking = A.non_female_counts(persons)
    export_single_csv(ranking, target, R.rank_order("count", "DRVR_LIC_STATE_ID"))
    return read_result(spark, target, RANKING_SCHEMA, "csv")


def run_result_format_export(
    spark: SparkSession, root: str, fmt: str = "csv", path: str | None = None
) -> DataFrame:
    """Write the fatal no-airbag make ranking in ``fmt`` and return it read back in that format."""
    units, persons = load(spark, root, "units", "primary_person")
    target = path or f"{run_folder(spark, 'format_export')}/{fmt}"
    write_result(A.fatal_no_airbag_makes(units, persons), target, fmt, single_file=True)
    return read_result(spark, target, MAKES_SCHEMA, fmt)


def run_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the make casualty totals as one ranked CSV file and return it read back."""
    (units,) = load(spark, root, "units")
    target = f"{run_folder(spark, 'csv_sink')}/casualty_totals"
    export_single_csv(A.casualty_totals(units), target, R.rank_order("TOT_INJURIES", "VEH_MAKE_ID"))
    totals = T.StructType([T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("TOT_INJURIES", T.LongType())])
    return read_result(spark, target, totals, "csv")


def run_format_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the fatal no-airbag ranking in every supported format and read each back."""
    units, persons = load(spark, root, "units", "primary_person")
    result = A.fatal_no_airbag_makes(units, persons)
    folder = run_folder(spark, "format_sink")
    parts = []
    for fmt in FORMATS:
        write_result(result, f"{folder}/{fmt}", fmt, single_file=True)
        parts.append(read_result(spark, f"{folder}/{fmt}", MAKES_SCHEMA, fmt).select(F.lit(fmt).alias("format"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_batch_report_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The batch report with Parquet result folders."""
    tables = dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))
    return run_batch_report(spark, tables, run_folder(spark, "batch_report"), fmt="parquet")


def _position(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)"


ANSWER_SUMMARY_SQL = f"""
SELECT 1 AS question, 1 AS position, CAST(count(*) AS VARCHAR) AS value FROM ({A.MALE_FATALITY_RECORDS_SQL}) q1
UNION ALL SELECT 2, 1, CAST(count(*) AS VARCHAR) FROM ({A.MOTORCYCLE_CRASHES_SQL}) q2
UNION ALL SELECT 3, {_position('count DESC, VEH_MAKE_ID ASC NULLS LAST')}, VEH_MAKE_ID FROM ({A.FATAL_NO_AIRBAG_MAKES_SQL}) q3
UNION ALL SELECT 4, 1, CAST(count(*) AS VARCHAR) FROM ({A.LICENSED_HIT_AND_RUNS_SQL}) q4
UNION ALL SELECT * FROM (
  SELECT 5, 1, DRVR_LIC_STATE_ID FROM ({A.NON_FEMALE_STATE_RANKING_SQL}) r
  ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1) q5
UNION ALL SELECT 6, {_position('TOT_INJURIES DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST')}, VEH_MAKE_ID
  FROM ({A.CASUALTY_MAKES_WITH_TOTALS_SQL}) q6
UNION ALL SELECT 7, {_position('VEH_BODY_STYL_ID ASC NULLS LAST')}, VEH_BODY_STYL_ID || ' | ' || PRSN_ETHNICITY_ID
  FROM ({A.BODY_STYLE_TOP_ETHNICITY_SQL}) q7
UNION ALL SELECT 8, {_position('count DESC, DRVR_ZIP ASC NULLS LAST')}, DRVR_ZIP FROM ({A.ALCOHOL_TOP_ZIPS_WITH_COUNTS_SQL}) q8
UNION ALL SELECT 9, 1, CAST(count(*) AS VARCHAR) FROM ({A.INSURED_SEVERE_NO_PROPERTY_SQL}) q9
UNION ALL SELECT 10, {_position('count DESC, VEH_MAKE_ID ASC NULLS LAST')}, VEH_MAKE_ID FROM ({A.SPEEDING_TOP_MAKES_SQL}) q10
"""

CRASH_REPORT_BATCH_SQL = ANSWER_SUMMARY_SQL
BATCH_REPORT_PARQUET_SQL = ANSWER_SUMMARY_SQL
RESULT_SINGLE_CSV_EXPORT_SQL = A.NON_FEMALE_STATE_RANKING_SQL
RESULT_FORMAT_EXPORT_SQL = A.FATAL_NO_AIRBAG_MAKES_SQL
CSV_SINK_SQL = A.CASUALTY_TOTALS_SQL
FORMAT_SINK_SQL = " UNION ALL ".join(
    f"SELECT '{fmt}' AS format, * FROM ({A.FATAL_NO_AIRBAG_MAKES_SQL}) {fmt}" for fmt in FORMATS
)
