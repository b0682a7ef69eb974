"""Column layout of the crash extract and the literal codes the analyses compare against.

The extract's codes are text labels. Sentinel text such as ``NA`` or ``UNKNOWN`` is a value in its
own right and is never turned into NULL: several analyses count or match it on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

CRASH_ID = "CRASH_ID"
UNIT_NBR = "UNIT_NBR"
PRSN_NBR = "PRSN_NBR"
LOAD_TS = "LOAD_TS"

# Table names of the extract, in the order the batch job loads them.
TABLES = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")

# Names under which the SQL namespace exposes each table (the scratch-query spelling).
VIEW_NAMES = {
    "charges": "charges",
    "damages": "damages",
    "endorsements": "endorse",
    "primary_person": "pp",
    "units": "units",
    "restrictions": "restrict",
}

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


UNITS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _L), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_BODY_STYL_ID", _S), ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S), ("VEH_DMAG_SCL_2_ID", _S), ("CONTRIB_FACTR_1_ID", _S),
    ("CONTRIB_FACTR_2_ID", _S), ("CONTRIB_FACTR_P1_ID", _S), ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I), ("CRASH_TS", _TS), ("LOAD_TS", _TS),
)

PRIMARY_PERSON = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _L), ("PRSN_NBR", _L), ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I), ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S),
    ("PRSN_AIRBAG_ID", _S), ("PRSN_ALC_RSLT_ID", _S), ("PRSN_DRG_RSLT_ID", _S),
    ("PRSN_OCCPNT_POS_ID", _S), ("PRSN_REST_ID", _S), ("PRSN_EJCT_ID", _S), ("PRSN_SOL_FL", _S),
    ("PRSN_HELMET_ID", _S), ("INCAP_INJRY_CNT", _I), ("NONINCAP_INJRY_CNT", _I),
    ("POSS_INJRY_CNT", _I), ("NON_INJRY_CNT", _I), ("UNKN_INJRY_CNT", _I), ("PRSN_DEATH_TS", _TS),
    ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I), ("DRVR_LIC_TYPE_ID", _S), ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_LIC_CLS_ID", _S), ("DRVR_ZIP", _S), ("LOAD_TS", _TS),
)

CHARGES = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _L), ("PRSN_NBR", _L), ("CHARGE", _S), ("CITATION_NBR", _S),
    ("LOAD_TS", _TS),
)

DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S), ("LOAD_TS", _TS))

ENDORSEMENTS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _L), ("DRVR_LIC_ENDORS_ID", _S), ("LOAD_TS", _TS),
)

RESTRICTIONS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _L), ("DRVR_LIC_RESTRIC_ID", _S), ("LOAD_TS", _TS),
)

# Place and conditions of a crash. Delivered apart from the six tables above.
CRASHES = _struct(
    ("CRASH_ID", _L), ("CNTY_ID", _S), ("ROAD_TYPE_ID", _S), ("ROAD_NAME", _S), ("ROAD_MARKER", _I),
    ("WTHR_COND_ID", _S), ("LIGHT_COND_ID", _S), ("SURF_COND_ID", _S), ("SPEED_LIMIT", _I), ("LOAD_TS", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "units": UNITS,
    "primary_person": PRIMARY_PERSON,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
    "crashes": CRASHES,
}

# Record keys used when merging re-sent and amended rows.
CRASH_KEY = ("CRASH_ID",)
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Licence types that count as a valid licence (note the dot after LIC).
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Body styles left out of the body-style/ethnicity ranking; the last has two spaces before "(".
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicities left out of the body-style/ethnicity ranking.
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")

# Damage-scale values that never count as severe damage, whatever their text order.
DAMAGE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")

# Damage scale threshold: a value must sort above this text to count as severe.
SEVERE_DAMAGE_FLOOR = "DAMAGED 4"

# Financial responsibility value meaning the vehicle was insured.
INSURED = "PROOF OF LIABILITY INSURANCE"

# Values that count as insured when comparing trimmed, upper-cased text.
INSURED_ANY_CASE = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")

# Licence-state sentinels dropped by the "known states" ranking (exact case).
STATE_SENTINELS = ("NA", "Unknown")

# ZIP sentinels dropped by the "known ZIPs" ranking (the last one is the empty string).
ZIP_SENTINELS = ("UNK", "UNKNOWN", "")

# Contributing-factor columns of a unit.
FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")

# Sentinel texts the extract uses for missing values, profiled beside real NULLs (the last is the empty string).
SENTINELS = ("NA", "UNKNOWN", "Unknown", "UNK", "")

# Late-load threshold: sixty days in seconds.
LATE_LOAD_SECONDS = 60 * 86400
