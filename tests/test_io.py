"""File sinks and sources: round trips, single files, overwrite, typed loading and the batch report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema
from crashlens.operators import ranking as R
from crashlens.plans import analyses as A
from crashlens.plans import report
from crashlens.plans.maintenance import column_figures, load_csv_extract
from crashlens.sinks.files import FORMATS, data_files, is_complete, read_result, write_result
from crashlens.sources.ingest import ingest_table, read_ingested
from crashlens.sources.tables import cast_by_name, csv_scan, load_tables, load_tables_from
from crashlens.sources.views import register_views, view_row_counts
from tests.builders import tables

RANKING = T.StructType([T.StructField("DRVR_LIC_STATE_ID", T.StringType()), T.StructField("count", T.LongType())])


def odd_ranking(spark):
    # Made-up states covering NULL, the empty string, outer spaces, quotes and commas.
    values = [(None, 5), ("", 4), ("Texas ", 3), (" texas", 3), ('Quo"ted, state', 2), ("NA", 1)]
    return spark.createDataFrame(values, RANKING)


def test_csv_round_trip_keeps_null_empty_and_spaces(spark, scratch):
    df = odd_ranking(spark)
    path = f"{scratch}/ranking"
    write_result(df, path, "csv", single_file=True, order=R.rank_order("count", "DRVR_LIC_STATE_ID"))
    back = read_result(spark, path, RANKING, "csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    files = data_files(spark, path)
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "DRVR_LIC_STATE_ID,count"
    assert lines[1] == ",5" and lines[2] == '"",4'


def test_single_file_is_in_rank_order_and_overwrites(spark, scratch):
    path = f"{scratch}/ranked"
    write_result(spark.range(100).withColumn("x", F.lit("old")), path, "csv")
    df = odd_ranking(spark)
    write_result(df, path, "csv", single_file=True, order=R.rank_order("count", "DRVR_LIC_STATE_ID"))
    assert len(data_files(spark, path)) == 1 and is_complete(spark, path)
    with open(os.path.join(path, data_files(spark, path)[0])) as fh:
        counts = [line.rsplit(",", 1)[1] for line in fh.read().splitlines()[1:]]
    assert counts == ["5", "4", "3", "3", "2", "1"]


def test_empty_result_writes_only_the_header(spark, scratch):
    path = f"{scratch}/empty"
    write_result(spark.createDataFrame([], RANKING), path, "csv", single_file=True)
    files = data_files(spark, path)
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.read().splitlines() == ["DRVR_LIC_STATE_ID,count"]
    assert read_result(spark, path, RANKING, "csv").count() == 0


@pytest.mark.parametrize("fmt", FORMATS)
def test_every_format_round_trips(spark, scratch, fmt):
    df = odd_ranking(spark)
    write_result(df, f"{scratch}/{fmt}", fmt)
    back = read_result(spark, f"{scratch}/{fmt}", RANKING, fmt)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_cast_by_name_ignores_order_and_case_and_keeps_extras(spark):
    raw = spark.createDataFrame([("x", "007", "12")], "extra string, drvr_zip string, crash_id string")
    typed = cast_by_name(raw, "primary_person")
    assert typed.columns == ["extra", "DRVR_ZIP", "CRASH_ID"]
    assert typed.collect()[0] == ("x", "007", 12)
    assert dict(typed.dtypes)["CRASH_ID"] == "bigint"


def test_csv_tables_load_as_text_then_typed(spark, scratch, sf0001):
    units = load_tables(spark, sf0001, ["units"])["units"].limit(50)
    folder = f"{scratch}/csv"
    write_result(units, f"{folder}/units.csv", "csv")
    back = load_tables(spark, folder, ["units"], fmt="csv")["units"]
    assert dict(back.dtypes)["CRASH_ID"] == "bigint" and dict(back.dtypes)["VEH_MOD_YEAR"] == "int"
    assert back.count() == 50
    inferred = csv_scan(spark, f"{folder}/units.csv")
    assert inferred.count() == 50


def test_ingest_quarantines_malformed_rows_with_reasons(spark):
    # Made-up raw text rows: a missing crash id, a negative and a non-numeric count.
    raw = spark.createDataFrame(
        [("1", "1", "0", "0"), (None, "1", "0", "0"), ("2", "1", "-1", "0"), ("3", "1", "0", "two"), ("4", "1", None, "NA")],
        "CRASH_ID string, UNIT_NBR string, TOT_INJRY_CNT string, DEATH_CNT string",
    )
    good, bad = ingest_table(raw, "units")
    assert [r.CRASH_ID for r in good.collect()] == [1]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["CRASH_ID is NULL", "DEATH_CNT is not an integer", "DEATH_CNT is not an integer", "TOT_INJRY_CNT is negative"]


def test_views_resolve_columns_without_case(spark):
    t = tables(spark, primary_person=[{"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE"}, {"CRASH_ID": 1}])
    views = register_views(t)
    assert sorted(views) == sorted(schema.VIEW_NAMES.values())
    counts = dict(view_row_counts(spark, views).collect())
    assert counts["pp"] == 2 and counts["units"] == 0
    assert spark.sql("SELECT count(*) FROM pp WHERE crash_id = 1 AND prsn_gndr_id = 'MALE'").collect()[0][0] == 1


def test_batch_report_writes_ten_folders_and_resumes(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    out = f"{scratch}/report"
    answers = report.run_batch_report(spark, t, out).collect()
    got = {(r.question, r.position): r.value for r in answers}
    assert sorted({q for q, _ in got}) == list(range(1, 11))
    assert got[(1, 1)] == str(A.male_fatality_records(t["primary_person"]).count())
    top3 = [r.VEH_MAKE_ID for r in A.fatal_no_airbag_makes(t["units"], t["primary_person"]).collect()]
    assert [got[(3, i + 1)] for i in range(len(top3))] == top3
    for q in range(1, 11):
        assert is_complete(spark, f"{out}/{q}")
    with open(os.path.join(f"{out}/3", data_files(spark, f"{out}/3")[0])) as fh:
        assert fh.readline().strip() == "VEH_MAKE_ID,count"
    # A stopped run: question 4's result folder lost its commit marker; resuming redoes only it.
    os.remove(f"{out}/4/_SUCCESS")
    before = os.path.getmtime(f"{out}/3/_SUCCESS")
    again = report.run_batch_report(spark, t, out, resume=True)
    assert sorted(again.collect()) == sorted(answers)
    assert os.path.getmtime(f"{out}/3/_SUCCESS") == before
    assert is_complete(spark, f"{out}/4")


def test_resuming_with_other_input_or_format_computes_again(spark, scratch, sf0001, odd):
    out = f"{scratch}/report"
    report.run_batch_report(spark, load_tables(spark, sf0001), out)
    other = load_tables(spark, odd)
    again = report.run_batch_report(spark, other, out, resume=True)
    assert sorted(again.collect()) == sorted(report.answer_summary(other).collect())
    report.run_batch_report(spark, other, out, fmt="parquet", resume=True)
    assert all(name.endswith(".parquet") for q in range(1, 11) for name in data_files(spark, f"{out}/{q}"))


def test_failed_write_leaves_the_earlier_result(spark, scratch):
    path = f"{scratch}/result"
    write_result(spark.range(3), path, "parquet")
    with pytest.raises(Exception, match="made to fail"):
        write_result(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path, "parquet")
    assert spark.read.parquet(path).count() == 3


def test_answer_summary_matches_report(spark, sf0001, scratch):
    t = load_tables(spark, sf0001)
    direct = sorted(report.answer_summary(t).collect())
    written = sorted(report.run_batch_report(spark, t, f"{scratch}/r", fmt="parquet").collect())
    assert direct == written


def test_tables_load_from_a_path_map(spark, sf0001):
    paths = {"units": f"{sf0001}/units.parquet", "charges": f"{sf0001}/charges.parquet"}
    loaded = load_tables_from(spark, paths)
    assert sorted(loaded) == ["charges", "units"]
    assert loaded["units"].columns == schema.UNITS.fieldNames()
    with pytest.raises(ValueError):
        load_tables_from(spark, {"vehicles": f"{sf0001}/units.parquet"})


def test_ingest_rerun_replaces_outputs_and_balances(spark, scratch, sf0001):
    from crashlens.sources.ingest import ingest_tables, read_ingested

    out = f"{scratch}/typed"
    first = {r["table"]: tuple(r)[1:] for r in ingest_tables(spark, sf0001, out).collect()}
    second = {r["table"]: tuple(r)[1:] for r in ingest_tables(spark, sf0001, out).collect()}
    assert first == second and sorted(first) == sorted(schema.TABLES)
    for name, (read, loaded, quarantined) in second.items():
        assert read == loaded + quarantined
        assert read_ingested(spark, out, name).count() == loaded


def test_ingest_of_csv_text_quarantines_bad_counts(spark, scratch, sf0001):
    from crashlens.sources.ingest import ingest_tables

    folder = f"{scratch}/raw"
    units = load_tables(spark, sf0001, ["units"])["units"].limit(20).select(
        *[F.col(c).cast("string").alias(c) for c in schema.UNITS.fieldNames()]
    )
    # Made-up corrupted rows: a text death count and a missing crash id.
    bad = spark.createDataFrame(
        [("1", "1", "2", "x"), (None, "1", "0", "0")], "CRASH_ID string, UNIT_NBR string, TOT_INJRY_CNT string, DEATH_CNT string"
    )
    raw = units.unionByName(bad, allowMissingColumns=True)
    write_result(raw, f"{folder}/units.csv", "csv")
    for name in schema.TABLES[1:]:
        write_result(load_tables(spark, sf0001, [name])[name].limit(5), f"{folder}/{name}.csv", "csv")
    stats = {r["table"]: tuple(r)[1:] for r in ingest_tables(spark, folder, f"{scratch}/typed", fmt="csv").collect()}
    assert stats["units"] == (22, 20, 2)
    quarantine = spark.read.parquet(f"{scratch}/typed/quarantine").where("table = 'units'")
    assert sorted(r.reason for r in quarantine.collect()) == ["CRASH_ID is NULL", "DEATH_CNT is not an integer"]


@pytest.mark.parametrize(("malformed", "reads"), [(0, 1), (3, 2)])
def test_only_a_table_with_malformed_rows_is_read_again(spark, scratch, malformed, reads):
    from crashlens.sources.ingest import ingest_tables

    for name, df in tables(spark, damages=[{"CRASH_ID": n} for n in range(20)]).items():
        write_result(df, f"{scratch}/raw/{name}.csv", "csv")
    checked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reason(crash):
        checked.add(1)
        return "made up" if int(crash) < malformed else None

    stats = ingest_tables(spark, f"{scratch}/raw", f"{scratch}/typed", "csv", lambda raw, name: reason("CRASH_ID"))
    assert checked.value == 20 * reads
    assert {r["table"]: tuple(r)[1:] for r in stats.collect()}["damages"] == (20, 20 - malformed, malformed)
    assert spark.read.parquet(f"{scratch}/typed/quarantine/table=damages").columns == ["reason", "record"]


def test_report_in_json_with_a_named_folder(spark, scratch, sf0001):
    t = load_tables(spark, sf0001)
    out = f"{scratch}/report"
    elsewhere = f"{scratch}/makes_q3"
    report.run_batch_report(spark, t, out, fmt="json", folders={3: elsewhere}).collect()
    assert is_complete(spark, elsewhere) and not os.path.exists(f"{out}/3")
    back = read_result(spark, elsewhere, report.MAKES_SCHEMA, "json")
    expected = A.fatal_no_airbag_makes(t["units"], t["primary_person"])
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)


# Made-up texts that CSV files often lose or change.
ODD_TEXTS = [None, "", " ", "NA", "007", 'a "b" c', 'a ""b"" c', '"', "\\", '\\"', "a\\,b", "x\ry", "x\r\ny", "\n", ",", "#c", "\x00", "\t a ", "null", " é", "日本"]


def test_csv_extract_loads_every_value_unchanged(spark, scratch):
    t = tables(spark, charges=[{"CRASH_ID": k, "CHARGE": text, "CITATION_NBR": text} for k, text in enumerate(ODD_TEXTS * 2)])
    for name, df in t.items():
        write_result(df, f"{scratch}/csv/{name}.csv", "csv")
    figures = load_csv_extract(spark, f"{scratch}/csv", f"{scratch}/typed")
    assert sorted(map(tuple, figures.collect()), key=str) == sorted(map(tuple, column_figures(t).collect()), key=str)
    for loaded in (read_ingested(spark, f"{scratch}/typed", "charges"), load_tables(spark, f"{scratch}/csv", ["charges"], fmt="csv")["charges"]):
        assert sorted(loaded.collect(), key=str) == sorted(t["charges"].collect(), key=str)


def test_delivered_csv_keeps_quotes_and_quarantines_what_does_not_convert(spark, scratch):
    t = tables(spark)
    for name in schema.TABLES[1:]:
        write_result(t[name], f"{scratch}/csv/{name}.csv", "csv")
    # A made-up delivery with columns in another order and three corrupted values.
    lines = ["UNIT_NBR,VIN,CRASH_ID,VEH_MOD_YEAR,LOAD_TS", '1,"a ""b"", c",5,1999,2024-01-02 03:04:05.000006', "x7,v,6,1999,", "1,v,7,19x9,", '1,"",8,,not a time', "1,,-9,,"]
    os.makedirs(f"{scratch}/csv/units.csv")
    with open(f"{scratch}/csv/units.csv/part.csv", "w", newline="") as out:
        out.write("\r\n".join(lines))
    load_csv_extract(spark, f"{scratch}/csv", f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed/tables/units").orderBy("CRASH_ID").collect()
    assert [(r.CRASH_ID, r.UNIT_NBR, r.VIN, r.VEH_MOD_YEAR) for r in typed] == [(-9, 1, None, None), (5, 1, 'a "b", c', 1999)]
    bad = spark.read.parquet(f"{scratch}/typed/quarantine").collect()
    assert sorted(r.reason for r in bad) == ["LOAD_TS is not a timestamp", "UNIT_NBR is not an integer", "VEH_MOD_YEAR is not an integer"]
    with pytest.raises(Exception, match="units.UNIT_NBR holds no integer: x7"):
        load_tables(spark, f"{scratch}/csv", ["units"], fmt="csv")["units"].collect()
