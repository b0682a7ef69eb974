"""Edge cases of the own-vehicle readings, the profiles and the shared column functions."""

from __future__ import annotations

import datetime as dt

from crashlens.functions import predicates as P
from crashlens.plans import profiles, worded
from tests.builders import T0, table, tables

UTC = dt.timezone.utc
T0_LOCAL = T0.replace(tzinfo=None)  # Spark returns naive datetimes in the UTC test session


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_own_unit_join_ignores_null_unit_numbers(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"}])
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED"},
        {"CRASH_ID": 1, "UNIT_NBR": None, "PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_TYPE_ID": "PASSENGER", "PRSN_INJRY_SEV_ID": None},
    ])
    assert rows(worded.driver_severity_by_body_style(units, persons)) == [("VAN", "KILLED", 1)]
    pivot = rows(profiles.make_severity_pivot(units, persons))
    assert pivot == [(None, 1, 0, 0, 1)]


def test_killed_driver_airbag_counts_vehicles_not_people(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "KIA"},
                                   {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "KIA"},
                                   {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_MAKE_ID": "NA"}])
    fatal = {"PRSN_TYPE_ID": "DRIVER", "PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED"}
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, **fatal},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, **fatal},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, **fatal, "PRSN_TYPE_ID": "DRIVER OF MOTORCYCLE TYPE VEHICLE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, **fatal},
    ])
    assert rows(worded.driver_killed_no_airbag_makes(units, persons)) == [("KIA", 1)]


def test_female_free_states_count_each_crash_once_per_driver_state(spark):
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_STATE_ID": "Texas", "PRSN_GNDR_ID": "MALE"},
        {"CRASH_ID": 1, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_STATE_ID": "Texas", "PRSN_GNDR_ID": None},
        {"CRASH_ID": 1, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_STATE_ID": "TEXAS", "PRSN_GNDR_ID": "MALE"},
        {"CRASH_ID": 1, "PRSN_TYPE_ID": "PASSENGER", "DRVR_LIC_STATE_ID": "Oklahoma", "PRSN_GNDR_ID": "female"},
        {"CRASH_ID": 2, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_STATE_ID": "Texas", "PRSN_GNDR_ID": "MALE"},
        {"CRASH_ID": 2, "PRSN_TYPE_ID": "PASSENGER", "DRVR_LIC_STATE_ID": None, "PRSN_GNDR_ID": "FEMALE"},
        {"CRASH_ID": 3, "PRSN_TYPE_ID": "DRIVER", "DRVR_LIC_STATE_ID": None, "PRSN_GNDR_ID": "MALE"},
    ])
    assert rows(worded.female_free_crash_states(persons)) == [("TEXAS", 1), ("Texas", 1)]


def test_crash_summary_covers_every_table_and_zero_counts(spark):
    later = T0 + dt.timedelta(days=1)
    t = tables(
        spark,
        units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "CRASH_TS": T0, "LOAD_TS": T0},
               {"CRASH_ID": 1, "UNIT_NBR": 1, "CRASH_TS": T0, "LOAD_TS": later}],
        primary_person=[{"CRASH_ID": 1, "PRSN_INJRY_SEV_ID": "KILLED"}, {"CRASH_ID": 2}],
        charges=[{"CRASH_ID": 3, "CHARGE": "SPEEDING"}, {"CRASH_ID": 3, "CHARGE": "SPEEDING"}],
        damages=[{"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE"}],
    )
    got = rows(worded.crash_summary(t["units"], t["primary_person"], t["charges"], t["damages"]))
    assert got == sorted([
        (1, 1, 1, 1, 0, 0, T0_LOCAL), (2, 0, 1, 0, 0, 0, None), (3, 0, 0, 0, 1, 0, None), (4, 0, 0, 0, 0, 1, None),
    ], key=str)


def test_load_lag_counts_only_more_than_sixty_days(spark):
    exactly = T0 + dt.timedelta(days=60)
    just_over = exactly + dt.timedelta(seconds=1)
    t = tables(
        spark,
        units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "CRASH_TS": T0, "LOAD_TS": exactly},
               {"CRASH_ID": 1, "UNIT_NBR": 2, "CRASH_TS": None, "LOAD_TS": just_over}],
        charges=[{"CRASH_ID": 1, "LOAD_TS": just_over}, {"CRASH_ID": 9, "LOAD_TS": just_over}],
    )
    got = {r["table"]: (r["rows"], r["late_rows"], r["max_lag_days"]) for r in profiles.load_lag_profile(t).collect()}
    assert got["units"] == (2, 1, 60)
    assert got["charges"] == (1, 1, 60)
    assert got["damages"] == (0, 0, None)


def test_orphans_are_crash_ids_without_units(spark):
    t = tables(spark, units=[{"CRASH_ID": 1}], charges=[{"CRASH_ID": 1}, {"CRASH_ID": 7}, {"CRASH_ID": 7}],
               damages=[{"CRASH_ID": 8}])
    assert rows(profiles.crash_orphan_report(t)) == sorted([("charges", 7, 2), ("damages", 8, 1)], key=str)


def test_damage_levels_and_charge_categories(spark):
    df = spark.createDataFrame(
        [("DAMAGED 7 HIGHEST",), ("DAMAGED 10",), ("DAMAGED 4",), ("DAMAGED",), ("DAMAGED 3X",), ("NO DAMAGE",), (None,)],
        "s string",
    )
    assert [r[0] for r in df.select(P.damage_level("s")).collect()] == [7, 10, 4, None, None, None, None]
    # Made-up charge texts with padding, a non-breaking space and mixed case.
    charges = spark.createDataFrame(
        [("  speeding ",), ("No Insurance",), ("FAIL TO MAINTAIN FINANCIAL RESPONSIBILITY",), ("DWI",),
         ("NO DRIVER LICENSE",), ("RAN RED LIGHT",), (None,), ("SPEED AND NO INSURANCE",)],
        "CHARGE string",
    )
    got = [r[0] for r in charges.select(P.charge_category("CHARGE")).collect()]
    assert got == ["speed", "insurance", "insurance", "alcohol", "licence", "other", "missing", "speed"]


def test_text_normalisation_handles_unicode_space(spark):
    df = spark.createDataFrame([("  fail  to\tcontrol speed  ",)], "s string")
    assert df.select(P.normalise_text("s")).collect()[0][0] == "FAIL TO CONTROL SPEED"


def test_utc_day_and_month_ignore_the_session_time_zone(spark):
    late_evening = dt.datetime(2022, 12, 31, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(late_evening,)], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            day, month = df.select(P.utc_day("ts"), P.utc_month("ts")).collect()[0]
            assert (day, month) == (dt.date(2022, 12, 31), "2022-12")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_age_bands_and_shares(spark):
    persons = table(spark, "primary_person", [
        {"CRASH_ID": 1, "PRSN_AGE": a, "PRSN_INJRY_SEV_ID": s}
        for a, s in [(15, "KILLED"), (16, "KILLED"), (16, None), (999, "KILLED"), (-1, None), (None, None), (65, "KILLED")]
    ])
    got = {(r.age_band, r.PRSN_INJRY_SEV_ID): (r.persons, r.share) for r in profiles.age_band_severity(persons).collect()}
    assert got[("0-15", "KILLED")] == (1, 1.0)
    assert got[("16-24", "KILLED")] == (1, 0.5) and got[("16-24", None)] == (1, 0.5)
    assert got[("invalid", None)] == (2, 2 / 3) and got[("invalid", "KILLED")] == (1, 1 / 3)
    assert got[("65+", "KILLED")] == (1, 1.0)


def test_insurance_share_trims_and_ignores_case(spark):
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "TX", "FIN_RESP_TYPE_ID": " proof of liability insurance "},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "TX", "FIN_RESP_TYPE_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_LIC_STATE_ID": None, "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY"},
    ])
    assert rows(profiles.insurance_rate_by_plate_state(units)) == sorted([("TX", 2, 1, 0.5), (None, 1, 1, 1.0)], key=str)


def test_contrib_factors_count_cells_and_units(spark):
    units = table(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "SPEED", "CONTRIB_FACTR_2_ID": "SPEED", "CONTRIB_FACTR_P1_ID": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "CONTRIB_FACTR_1_ID": "NA"},
    ])
    assert rows(profiles.contrib_factor_ranking(units)) == sorted([("SPEED", 2, 1), ("NA", 2, 2)], key=str)


def test_monthly_trend_running_total(spark):
    summary = spark.createDataFrame(
        [(1, 1, dt.datetime(2021, 1, 5, tzinfo=UTC)), (2, 0, dt.datetime(2021, 1, 9, tzinfo=UTC)),
         (3, 2, dt.datetime(2021, 3, 1, tzinfo=UTC)), (4, 5, None)],
        "CRASH_ID long, killed long, crash_ts timestamp",
    )
    got = rows(profiles.monthly_fatality_trend(summary))
    assert got == [("2021-01", 2, 1, 1, 1), ("2021-03", 1, 1, 2, 3)]


def test_repeat_vehicles_need_two_crashes_and_a_valid_vin(spark):
    # Made-up 17-character VINs.
    vin = "1HGCM82633A004352"
    units = table(spark, "units", [
        {"CRASH_ID": 1, "VIN": vin, "CRASH_TS": T0}, {"CRASH_ID": 1, "UNIT_NBR": 2, "VIN": vin, "CRASH_TS": None},
        {"CRASH_ID": 2, "VIN": vin, "CRASH_TS": None}, {"CRASH_ID": 3, "VIN": "UNKNOWN"}, {"CRASH_ID": 4, "VIN": "UNKNOWN"},
        {"CRASH_ID": 5, "VIN": "5YJSA1E26HF000001"},
    ])
    assert rows(profiles.repeat_vehicle_crashes(units)) == [(vin, 2, T0_LOCAL, T0_LOCAL)]


def test_own_make_speeding_uses_distinct_charge_rows(spark):
    units = table(spark, "units", [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": None}])
    charges = table(spark, "charges", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "speeding"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "speeding"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "CHARGE": "UNSAFE SPEED"},
        {"CRASH_ID": 1, "UNIT_NBR": 9, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
    ])
    assert rows(worded.speeding_charges_by_own_make(units, charges)) == [(None, 2)]
