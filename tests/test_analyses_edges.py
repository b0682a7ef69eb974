"""Edge cases of the ten analyses and their variants on small hand-built crashes."""

from __future__ import annotations

from crashlens.plans import analyses as A
from tests.builders import table, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatalities_do_not_sum_per_crash(spark):
    persons = table(
        spark,
        "primary_person",
        [{"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1}] * 3
        + [{"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 3}] * 2
        + [{"CRASH_ID": 3, "PRSN_GNDR_ID": None, "DEATH_CNT": 5}, {"CRASH_ID": 4, "PRSN_GNDR_ID": "MALE"}],
    )
    got = A.male_fatality_records(persons).select("CRASH_ID").collect()
    assert [r.CRASH_ID for r in got] == [2, 2]
    assert rows(A.male_fatality_crash_count(persons)) == [(1,)]


def test_motorcycle_match_is_case_sensitive_and_any_case_variant(spark):
    units = table(
        spark,
        "units",
        [
            {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
            {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
            {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "Motorcycle"},
            {"CRASH_ID": 3, "VEH_BODY_STYL_ID": None},
        ],
    )
    assert rows(A.motorcycle_crashes(units)) == [(1,)]
    assert rows(A.motorcycle_count_any_case(units)) == [(2,)]


def test_fatal_no_airbag_pairs_any_person_of_the_crash(spark):
    units = table(
        spark,
        "units",
        [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": m} for i, m in enumerate(["FORD", "FORD", "NA", None])],
    )
    killed = {"CRASH_ID": 1, "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"}
    persons = table(
        spark,
        "primary_person",
        [{**killed, "PRSN_TYPE_ID": "DRIVER"}, {**killed, "PRSN_TYPE_ID": "PASSENGER"},
         {"CRASH_ID": 1, "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": None}],
    )
    assert rows(A.fatal_no_airbag_makes(units, persons)) == [("FORD", 4)]
    assert rows(A.fatal_no_airbag_makes(units, persons, drivers_only=True)) == [("FORD", 2)]


def test_fatal_no_airbag_ties_break_by_make(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": m} for i, m in enumerate("FEDCBAG")])
    persons = table(spark, "primary_person", [{"CRASH_ID": 1, "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"}])
    assert [r.VEH_MAKE_ID for r in A.fatal_no_airbag_makes(units, persons).collect()] == list("ABCDE")


def test_hit_and_run_needs_some_licensed_person(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "VEH_HNR_FL": "Y"}, {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_HNR_FL": "Y"},
                                   {"CRASH_ID": 2, "VEH_HNR_FL": "Y"}])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
        {"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "UNLICENSED"},
        {"CRASH_ID": 2, "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC"},
    ])
    assert rows(A.licensed_hit_and_runs(units, persons)) == [(1,)]


def test_non_female_ranking_keeps_null_and_sentinel_groups(spark):
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": None, "DRVR_LIC_STATE_ID": "Texas"},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "NA", "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 1, "PRSN_GNDR_ID": "NA", "DRVR_LIC_STATE_ID": None},
    ])
    assert rows(A.non_female_state_ranking(persons)) == [(None, 2), ("Texas", 1)]
    assert rows(A.non_female_top_known_states(persons)) == [("Texas", 1)]


def test_casualty_slices_and_dense_ranks(spark):
    totals = {"A": 9, "B": 9, "C": 8, "D": 7, "E": 7, "F": 6, "G": 5}
    data = [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": m, "TOT_INJRY_CNT": t, "DEATH_CNT": 0}
            for i, (m, t) in enumerate(totals.items())]
    data.append({"CRASH_ID": 2, "VEH_MAKE_ID": "H", "TOT_INJRY_CNT": 99, "DEATH_CNT": None})
    data.append({"CRASH_ID": 3, "VEH_MAKE_ID": "NA", "TOT_INJRY_CNT": 50, "DEATH_CNT": 50})
    units = table(spark, "units", data)
    assert [r[0] for r in rows(A.casualty_makes_3_to_5(units))] == ["C", "D", "E"]
    assert rows(A.casualty_makes_with_totals(units)) == [("C", 8), ("D", 7), ("E", 7)]
    assert sorted(r[0] for r in rows(A.casualty_makes_dense_rank(units))) == ["D", "E", "F", "G"]


def test_body_style_ethnicity_one_row_and_ties(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "VEH_BODY_STYL_ID": "VAN"}, {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "NA"}])
    persons = table(spark, "primary_person", [{"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "GROUP B"},
                                             {"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "GROUP A"}])
    assert rows(A.body_style_top_ethnicity(units, persons)) == [("VAN", "GROUP A")]
    assert len(rows(A.body_style_top_ethnicity_ties(units, persons))) == 4


def test_alcohol_zips_one_factor_suffices(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "CONTRIB_FACTR_1_ID": None, "CONTRIB_FACTR_2_ID": "UNDER INFLUENCE - ALCOHOL"}])
    persons = table(spark, "primary_person", [{"CRASH_ID": 1, "DRVR_ZIP": z} for z in ["01234", "UNK", None]])
    assert [r[0] for r in rows(A.alcohol_top_zips(units, persons))] == ["01234", "UNK"]
    assert rows(A.alcohol_top_known_zips(units, persons)) == [("01234", 1)]


def _insured(crash, scale_1="DAMAGED 5", fin="PROOF OF LIABILITY INSURANCE"):
    return {"CRASH_ID": crash, "FIN_RESP_TYPE_ID": fin, "VEH_DMAG_SCL_1_ID": scale_1, "VEH_DMAG_SCL_2_ID": None}


def test_insured_severe_charge_condition_is_not_an_anti_join(spark):
    t = tables(
        spark,
        damages=[{"CRASH_ID": c, "DAMAGED_PROPERTY": "NONE"} for c in (1, 2, 3, 4)],
        units=[_insured(c) for c in (1, 2, 3, 4)],
        charges=[{"CRASH_ID": 2, "CHARGE": "NO INSURANCE"}, {"CRASH_ID": 3, "CHARGE": "NO INSURANCE"},
                 {"CRASH_ID": 3, "CHARGE": "SPEEDING"}, {"CRASH_ID": 4, "CHARGE": None}],
    )
    assert rows(A.insured_severe_no_property(t["damages"], t["units"], t["charges"])) == [(3,)]


def test_insured_severe_compares_damage_as_text(spark):
    scales = {1: "DAMAGED 4", 2: "DAMAGED 5", 3: "DAMAGED 10", 4: "NA", 5: "UNKNOWN"}
    t = tables(
        spark,
        damages=[{"CRASH_ID": c, "DAMAGED_PROPERTY": "NONE"} for c in scales],
        units=[_insured(c, s) for c, s in scales.items()],
        charges=[{"CRASH_ID": c, "CHARGE": "SPEEDING"} for c in scales],
    )
    got = sorted(rows(A.insured_severe_no_property(t["damages"], t["units"], t["charges"])))
    assert got == [(2,), (5,)]


def test_insured_and_severe_must_be_one_vehicle(spark):
    t = tables(
        spark,
        damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}],
        units=[_insured(1, "DAMAGED 6", fin="NA"), {**_insured(1, "DAMAGED 1 MINIMUM"), "UNIT_NBR": 2}],
        charges=[{"CRASH_ID": 1, "CHARGE": "SPEEDING"}],
    )
    assert rows(A.insured_severe_no_property(t["damages"], t["units"], t["charges"])) == []


def test_no_damage_text_variant(spark):
    t = tables(
        spark,
        damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "POLE, NO DAMAGE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "no damage"},
                 {"CRASH_ID": 3, "DAMAGED_PROPERTY": "NONE"}],
        units=[_insured(c) for c in (1, 2, 3)],
        charges=[{"CRASH_ID": c, "CHARGE": "SPEEDING"} for c in (1, 2, 3)],
    )
    assert rows(A.insured_severe_no_damage_text(t["damages"], t["units"], t["charges"])) == [(1,)]


def test_speeding_triples_keep_na_make_and_drop_null_state(spark):
    t = tables(
        spark,
        charges=[{"CRASH_ID": 1, "CHARGE": "SPEEDING"}, {"CRASH_ID": 1, "CHARGE": "FAIL TO CONTROL SPEED"}],
        primary_person=[{"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}] * 3,
        units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "NA", "VEH_LIC_STATE_ID": "TX", "VEH_COLOR_ID": "WHI"},
               {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "FORD", "VEH_LIC_STATE_ID": "98", "VEH_COLOR_ID": "WHI"},
               {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "KIA", "VEH_LIC_STATE_ID": None, "VEH_COLOR_ID": "WHI"}],
    )
    assert rows(A.speeding_top_makes(t["charges"], t["primary_person"], t["units"])) == [("NA", 6)]


def test_null_state_takes_a_place_in_the_top_25(spark):
    vehicles = [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": "FORD", "VEH_LIC_STATE_ID": None, "VEH_COLOR_ID": "WHI"} for i in (1, 2)]
    vehicles += [{"CRASH_ID": 1, "UNIT_NBR": 10 + i, "VEH_MAKE_ID": "FORD", "VEH_LIC_STATE_ID": f"S{i:02d}", "VEH_COLOR_ID": "WHI"}
                 for i in range(1, 26)]
    t = tables(
        spark,
        charges=[{"CRASH_ID": 1, "CHARGE": "SPEEDING"}],
        primary_person=[{"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}],
        units=vehicles,
    )
    assert rows(A.speeding_top_makes(t["charges"], t["primary_person"], t["units"])) == [("FORD", 24)]
    states = A.speeding_reference_lists(t["units"]).where("list = 'state'").orderBy("position").collect()
    assert states[0].value is None and states[0].vehicles == 2 and len(states) == 25


def test_empty_tables_give_empty_results_and_zero_counts(spark):
    t = tables(spark)
    u, p, c, d = t["units"], t["primary_person"], t["charges"], t["damages"]
    empty = [
        A.male_fatality_records(p), A.motorcycle_crashes(u), A.fatal_no_airbag_makes(u, p),
        A.licensed_hit_and_runs(u, p), A.non_female_state_ranking(p), A.casualty_makes_3_to_5(u),
        A.body_style_top_ethnicity(u, p), A.alcohol_top_zips(u, p), A.insured_severe_no_property(d, u, c),
        A.speeding_top_makes(c, p, u),
    ]
    assert all(df.count() == 0 for df in empty)
    assert rows(A.male_fatality_crash_count(p)) == [(0,)]
    assert rows(A.motorcycle_count_any_case(u)) == [(0,)]


def test_lenient_int_reading_of_plate_states(spark):
    from crashlens.functions.predicates import lenient_int

    df = spark.createDataFrame([(v,) for v in [" 98 ", "+5", "9.5", "00", "99999999999", "1e3", "TX", None]], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [98, 5, None, 0, None, None, None, None]
