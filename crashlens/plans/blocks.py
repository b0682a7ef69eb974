"""Small queries that each exercise one relational building block on the crash tables.

They document, and let tests pin down, the exact semantics the analyses rely on: SQL NULL rules in
filters, many-to-many joins, grouping with NULL groups, the three ranking functions, top-k and rank
slices, distinct set difference and the scalar functions. Joins that would multiply rows of a crash
are counted per crash first, as in the analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators import ranking as R
from crashlens.operators.pairs import Side, combination_counts
from crashlens.plans.common import load
from crashlens.sources.tables import table_sizes


def _count():
    return F.count(F.lit(1))


def _cases(df: DataFrame, cases: list[tuple[str, object]], name: str = "rows") -> DataFrame:
    """One row per named predicate with the number of rows a filter on it keeps."""
    return df.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(f"c{i}") for i, (_, cond) in enumerate(cases)]
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias("predicate"), F.col(f"c{i}").alias(name))
                    for i, (label, _) in enumerate(cases)
                ]
            )
        ).alias("c")
    ).select("c.*")


# --- Projections and filters ------------------------------------------------------------------


def project_columns(units: DataFrame) -> DataFrame:
    """Keep some columns, then drop one of them."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID").drop("VEH_BODY_STYL_ID")


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units"


def derive_and_rename(units: DataFrame) -> DataFrame:
    """Add a derived column and rename another."""
    return (
        units.withColumn("casualties", F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT"))
        .withColumnRenamed("VEH_MAKE_ID", "make")
        .select("CRASH_ID", "UNIT_NBR", "make", "casualties")
    )


DERIVE_AND_RENAME_SQL = (
    "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID AS make, TOT_INJRY_CNT + DEATH_CNT AS casualties FROM units"
)


def filter_equality(persons: DataFrame) -> DataFrame:
    """Rows kept by an equality and an inequality test; NULL passes neither."""
    g = F.col("PRSN_GNDR_ID")
    return _cases(persons, [("gender = MALE", g == "MALE"), ("gender <> FEMALE", g != "FEMALE")])


FILTER_EQUALITY_SQL = """
SELECT 'gender = MALE' AS predicate, count(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE') AS rows FROM primary_person
UNION ALL
SELECT 'gender <> FEMALE', count(*) FILTER (WHERE PRSN_GNDR_ID <> 'FEMALE') FROM primary_person
"""


def filter_numeric_range(persons: DataFrame) -> DataFrame:
    """Rows above a threshold and within an inclusive range."""
    return _cases(
        persons,
        [
            ("DEATH_CNT > 2", F.col("DEATH_CNT") > 2),
            ("TOT_INJRY_CNT between 1 and 3", F.col("TOT_INJRY_CNT").between(1, 3)),
        ],
    )


FILTER_NUMERIC_RANGE_SQL = """
SELECT 'DEATH_CNT > 2' AS predicate, count(*) FILTER (WHERE DEATH_CNT > 2) AS rows FROM primary_person
UNION ALL
SELECT 'TOT_INJRY_CNT between 1 and 3', count(*) FILTER (WHERE TOT_INJRY_CNT BETWEEN 1 AND 3) FROM primary_person
"""


def filter_text_order(units: DataFrame) -> DataFrame:
    """Damage-scale values sorting above ``DAMAGED 4`` in binary text order, with their units."""
    rows = units.where(F.col("VEH_DMAG_SCL_1_ID") > F.lit(schema.SEVERE_DAMAGE_FLOOR))
    return R.value_counts(rows, "VEH_DMAG_SCL_1_ID", "units")


FILTER_TEXT_ORDER_SQL = """
SELECT VEH_DMAG_SCL_1_ID, count(*) AS units FROM units WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4' GROUP BY 1
"""


def filter_in_list(persons: DataFrame) -> DataFrame:
    """Persons per licence type, for the licensed types only."""
    return R.value_counts(persons.where(P.is_licensed()), "DRVR_LIC_TYPE_ID", "persons")


FILTER_IN_LIST_SQL = """
SELECT DRVR_LIC_TYPE_ID, count(*) AS persons FROM primary_person
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') GROUP BY 1
"""


def filter_not_in_list(units: DataFrame) -> DataFrame:
    """Units per body style once sentinel styles, and NULL with them, are dropped."""
    rows = units.where(~F.col("VEH_BODY_STYL_ID").isin(*schema.BODY_STYLE_SENTINELS))
    return R.value_counts(rows, "VEH_BODY_STYL_ID", "units")


FILTER_NOT_IN_LIST_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS units FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)') GROUP BY 1
"""


def filter_boolean_logic(units: DataFrame) -> DataFrame:
    """Units with alcohol in factor 1 or 2 that are not marked hit and run (three-valued logic)."""
    alcohol = P.contains("CONTRIB_FACTR_1_ID", "ALCOHOL") | P.contains("CONTRIB_FACTR_2_ID", "ALCOHOL")
    return units.where(alcohol & ~(F.col("VEH_HNR_FL") == "Y")).select("CRASH_ID", "UNIT_NBR")


FILTER_BOOLEAN_LOGIC_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM units
WHERE (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')) AND NOT (VEH_HNR_FL = 'Y')
"""


def filter_nulls(persons: DataFrame) -> DataFrame:
    """Rows with and without a driver ZIP (``dropna`` on one column keeps the latter)."""
    kept = persons.dropna(subset=["DRVR_ZIP"])
    return _cases(persons, [("DRVR_ZIP is NULL", F.col("DRVR_ZIP").isNull())]).unionByName(
        kept.agg(_count().alias("rows")).select(F.lit("dropna(DRVR_ZIP)").alias("predicate"), "rows")
    )


FILTER_NULLS_SQL = """
SELECT 'DRVR_ZIP is NULL' AS predicate, count(*) FILTER (WHERE DRVR_ZIP IS NULL) AS rows FROM primary_person
UNION ALL
SELECT 'dropna(DRVR_ZIP)', count(*) FILTER (WHERE DRVR_ZIP IS NOT NULL) FROM primary_person
"""


# --- Joins ----------------------------------------------------------------------------------------


def join_inner(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Rows of the many-to-many inner join units x persons on the crash, per person type."""
    return combination_counts([Side(units), Side(persons, ["PRSN_TYPE_ID"])], name="pairs")


JOIN_INNER_SQL = """
SELECT p.PRSN_TYPE_ID, count(*) AS pairs FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID GROUP BY 1
"""


def join_left(damages: DataFrame, charges: DataFrame) -> DataFrame:
    """Rows of damages left-joined to charges on the crash, split by whether a charge matched.

    A damage row without charges gives one row with NULL charge columns; with n charges, n rows.
    """
    left = damages.groupBy("CRASH_ID").agg(_count().alias("nd"))
    right = charges.groupBy("CRASH_ID").agg(_count().alias("nc"))
    joined = left.join(right, on="CRASH_ID", how="left")
    return joined.groupBy(F.col("nc").isNotNull().alias("matched")).agg(
        F.sum(F.col("nd") * F.coalesce(F.col("nc"), F.lit(1))).cast("long").alias("rows")
    )


JOIN_LEFT_SQL = """
SELECT c.CRASH_ID IS NOT NULL AS matched, count(*) AS rows
FROM damages d LEFT JOIN charges c ON d.CRASH_ID = c.CRASH_ID GROUP BY 1
"""


def join_three_way(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Rows of charges x persons x units joined on the crash, per charge category."""
    categorised = charges.withColumn("category", P.charge_category("CHARGE"))
    return combination_counts([Side(categorised, ["category"]), Side(persons), Side(units)], name="triples")


JOIN_THREE_WAY_SQL = """
SELECT CASE WHEN c.CHARGE IS NULL THEN 'missing'
            WHEN contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'SPEED') THEN 'speed'
            WHEN contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'INSURANCE')
              OR contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'FINANCIAL RESPONSIBILITY') THEN 'insurance'
            WHEN contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'INTOXICATED')
              OR contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'DWI') THEN 'alcohol'
            WHEN contains(upper(regexp_replace(c.CHARGE, '^[\\s\\x0B\\x85\\p{Z}]+|[\\s\\x0B\\x85\\p{Z}]+$', '', 'g')), 'LICENSE') THEN 'licence'
            ELSE 'other' END AS category,
       count(*) AS triples
FROM charges c JOIN primary_person p ON p.CRASH_ID = c.CRASH_ID JOIN units u ON u.CRASH_ID = c.CRASH_ID
GROUP BY 1
"""


def join_top_n_members(units: DataFrame, k: int = 10) -> DataFrame:
    """Units whose colour is among the ``k`` commonest (a broadcast semi join), per colour."""
    kept = R.keep_members(units, "VEH_COLOR_ID", R.top_values(units, "VEH_COLOR_ID", k))
    return R.value_counts(kept, "VEH_COLOR_ID", "units")


JOIN_TOP_N_MEMBERS_SQL = """
WITH top AS (SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY 1 ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
SELECT VEH_COLOR_ID, count(*) AS units FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top) GROUP BY 1
"""


# --- Aggregations ---------------------------------------------------------------------------------


def group_count(persons: DataFrame) -> DataFrame:
    """Persons per (type, gender); NULL is a group."""
    return persons.groupBy("PRSN_TYPE_ID", "PRSN_GNDR_ID").agg(_count().alias("persons"))


GROUP_COUNT_SQL = "SELECT PRSN_TYPE_ID, PRSN_GNDR_ID, count(*) AS persons FROM primary_person GROUP BY 1, 2"


def group_sum(units: DataFrame) -> DataFrame:
    """Injuries per make; a make whose counts are all NULL sums to NULL."""
    return units.groupBy("VEH_MAKE_ID").agg(F.sum("TOT_INJRY_CNT").cast("long").alias("injuries"))


GROUP_SUM_SQL = "SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries FROM units GROUP BY 1"


def distinct_keys(charges: DataFrame) -> DataFrame:
    """Distinct crash ids of the charges table."""
    return charges.select("CRASH_ID").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM charges"


def row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table."""
    return table_sizes(tables)


ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in schema.TABLES)


def count_distinct(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct crash ids per table."""
    parts = [
        df.agg(F.count_distinct("CRASH_ID").alias("crashes")).select(F.lit(name).alias("table"), "crashes")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


COUNT_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(DISTINCT CRASH_ID) AS crashes FROM {t}" for t in schema.TABLES
)


# --- Windows --------------------------------------------------------------------------------------


def window_row_number(persons: DataFrame) -> DataFrame:
    """The commonest injury severity per person type: exactly one row per type."""
    counts = persons.groupBy("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID").agg(_count().alias("persons"))
    return R.top_per_group(counts, ["PRSN_TYPE_ID"], 1, "persons", "PRSN_INJRY_SEV_ID")


WINDOW_ROW_NUMBER_SQL = """
SELECT PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, persons FROM (
  SELECT *, row_number() OVER (PARTITION BY PRSN_TYPE_ID ORDER BY persons DESC, PRSN_INJRY_SEV_ID ASC NULLS LAST) AS rn
  FROM (SELECT PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, count(*) AS persons FROM primary_person GROUP BY 1, 2) c
) r WHERE rn = 1
"""


def window_rank(units: DataFrame) -> DataFrame:
    """Every colour tied for the most units of each body style."""
    counts = units.groupBy("VEH_BODY_STYL_ID", "VEH_COLOR_ID").agg(_count().alias("units"))
    return R.ties_per_group(counts, ["VEH_BODY_STYL_ID"], "units")


WINDOW_RANK_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, units FROM (
  SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY units DESC) AS rk
  FROM (SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*) AS units FROM units GROUP BY 1, 2) c
) r WHERE rk = 1
"""


def window_dense_rank(units: DataFrame) -> DataFrame:
    """Makes whose unit count has one of the three highest distinct values."""
    return R.dense_rank_between(R.value_counts(units, "VEH_MAKE_ID", "units"), 1, 3, "units")


WINDOW_DENSE_RANK_SQL = """
SELECT VEH_MAKE_ID, units FROM (
  SELECT *, dense_rank() OVER (ORDER BY units DESC) AS r FROM (SELECT VEH_MAKE_ID, count(*) AS units FROM units GROUP BY 1) c
) d WHERE r <= 3
"""


# --- Sorts and limits ----------------------------------------------------------------------------


def sort_descending(persons: DataFrame) -> DataFrame:
    """Licence states by persons, largest first (ties by state)."""
    return R.sort_ranked(R.value_counts(persons, "DRVR_LIC_STATE_ID", "persons"), "persons", "DRVR_LIC_STATE_ID")


SORT_DESCENDING_SQL = "SELECT DRVR_LIC_STATE_ID, count(*) AS persons FROM primary_person GROUP BY 1"


def top_k(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest colours."""
    return R.top_values(units, "VEH_COLOR_ID", k, "units")


TOP_K_SQL = """
SELECT VEH_COLOR_ID, count(*) AS units FROM units GROUP BY 1 ORDER BY units DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


def top_one(units: DataFrame) -> DataFrame:
    """The make with most units."""
    return R.top_values(units, "VEH_MAKE_ID", 1, "units")


TOP_ONE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS units FROM units GROUP BY 1 ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 1
"""


def rank_slice(units: DataFrame, first: int = 2, last: int = 4) -> DataFrame:
    """Body styles at positions ``first`` to ``last`` by units."""
    return R.rank_slice(R.value_counts(units, "VEH_BODY_STYL_ID", "units"), first, last, "units", "VEH_BODY_STYL_ID")


RANK_SLICE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS units FROM units GROUP BY 1
ORDER BY units DESC, VEH_BODY_STYL_ID ASC NULLS LAST LIMIT 3 OFFSET 1
"""


# --- Set operations -------------------------------------------------------------------------------


def except_distinct(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crash ids with person rows but no unit row (SQL ``EXCEPT``)."""
    return persons.select("CRASH_ID").subtract(units.select("CRASH_ID"))


EXCEPT_DISTINCT_SQL = "SELECT CRASH_ID FROM primary_person EXCEPT SELECT CRASH_ID FROM units"


# --- Scalar functions ------------------------------------------------------------------------------


def text_contains(charges: DataFrame) -> DataFrame:
    """Charges containing ``SPEED`` and not containing it (case-sensitive; NULL in neither)."""
    return _cases(
        charges,
        [("contains SPEED", P.contains("CHARGE", "SPEED")), ("not contains SPEED", ~P.contains("CHARGE", "SPEED"))],
    )


TEXT_CONTAINS_SQL = """
SELECT 'contains SPEED' AS predicate, count(*) FILTER (WHERE contains(CHARGE, 'SPEED')) AS rows FROM charges
UNION ALL
SELECT 'not contains SPEED', count(*) FILTER (WHERE NOT contains(CHARGE, 'SPEED')) FROM charges
"""


def text_like(charges: DataFrame) -> DataFrame:
    """Charge texts matching ``%INSURANCE%``, with their rows."""
    return R.value_counts(charges.where(F.col("CHARGE").like("%INSURANCE%")), "CHARGE", "rows")


TEXT_LIKE_SQL = "SELECT CHARGE, count(*) AS rows FROM charges WHERE CHARGE LIKE '%INSURANCE%' GROUP BY 1"


def text_upper(charges: DataFrame) -> DataFrame:
    """Charge rows per upper-cased text."""
    return R.value_counts(charges.select(F.upper("CHARGE").alias("charge_upper")), "charge_upper", "rows")


TEXT_UPPER_SQL = "SELECT upper(CHARGE) AS charge_upper, count(*) AS rows FROM charges GROUP BY 1"


def lenient_int_cast(units: DataFrame) -> DataFrame:
    """Each distinct plate-state value with its integer reading, NULL when it is not an integer."""
    values = units.select("VEH_LIC_STATE_ID").distinct()
    return values.withColumn("state_code", P.lenient_int("VEH_LIC_STATE_ID"))


LENIENT_INT_CAST_SQL = """
SELECT VEH_LIC_STATE_ID,
       CASE WHEN regexp_full_match(trim(VEH_LIC_STATE_ID), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(VEH_LIC_STATE_ID) AS INTEGER) END AS state_code
FROM (SELECT DISTINCT VEH_LIC_STATE_ID FROM units) v
"""


def add_columns(units: DataFrame) -> DataFrame:
    """Per make, the sum of per-row ``a + b`` (NULL drops the row) beside ``sum(a) + sum(b)``."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("long").alias("row_sums"),
        (F.sum("TOT_INJRY_CNT") + F.sum("DEATH_CNT")).cast("long").alias("column_sums"),
    )


ADD_COLUMNS_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS row_sums,
       CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS column_sums
FROM units GROUP BY 1
"""


# --- Runners ------------------------------------------------------------------------------------


def _one(spark, root, table, fn):
    (df,) = load(spark, root, table)
    return fn(df)


def _all(spark, root) -> dict[str, DataFrame]:
    return dict(zip(schema.TABLES, load(spark, root, *schema.TABLES)))


def run_project_columns(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", project_columns)


def run_derive_and_rename(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", derive_and_rename)


def run_filter_equality(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", filter_equality)


def run_filter_numeric_range(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", filter_numeric_range)


def run_filter_text_order(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", filter_text_order)


def run_filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", filter_in_list)


def run_filter_not_in_list(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", filter_not_in_list)


def run_filter_boolean_logic(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", filter_boolean_logic)


def run_filter_nulls(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", filter_nulls)


def run_join_inner(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return join_inner(units, persons)


def run_join_left(spark: SparkSession, root: str) -> DataFrame:
    damages, charges = load(spark, root, "damages", "charges")
    return join_left(damages, charges)


def run_join_three_way(spark: SparkSession, root: str) -> DataFrame:
    charges, persons, units = load(spark, root, "charges", "primary_person", "units")
    return join_three_way(charges, persons, units)


def run_join_top_n_members(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", join_top_n_members)


def run_group_count(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", group_count)


def run_group_sum(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", group_sum)


def run_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "charges", distinct_keys)


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(_all(spark, root))


def run_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return count_distinct(_all(spark, root))


def run_window_row_number(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", window_row_number)


def run_window_rank(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", window_rank)


def run_window_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", window_dense_rank)


def run_sort_descending(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "primary_person", sort_descending)


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", top_k)


def run_top_one(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", top_one)


def run_rank_slice(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", rank_slice)


def run_except_distinct(spark: SparkSession, root: str) -> DataFrame:
    persons, units = load(spark, root, "primary_person", "units")
    return except_distinct(persons, units)


def run_text_contains(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "charges", text_contains)


def run_text_like(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "charges", text_like)


def run_text_upper(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "charges", text_upper)


def run_lenient_int_cast(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", lenient_int_cast)


def run_add_columns(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "units", add_columns)
