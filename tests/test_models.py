"""Models train, score every driver and separate a planted signal on held-out crashes."""

from __future__ import annotations

import random

from crashlens.plans import models as M
from tests.builders import table


def planted(spark, n=3000, seed=3):
    # Made-up drivers: those ejected, unbelted, with alcohol are far more likely to be killed.
    rng = random.Random(seed)
    units, persons = [], []
    for i in range(n):
        risky = rng.random() < 0.3
        killed = rng.random() < (0.5 if risky else 0.03)
        units.append({"CRASH_ID": i, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": rng.choice(["PICKUP", "VAN", "SEDAN"]),
                      "VEH_MOD_YEAR": rng.randint(1995, 2022)})
        persons.append({"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                        "PRSN_EJCT_ID": "TOTALLY EJECTED" if risky else "NOT EJECTED",
                        "PRSN_REST_ID": "NONE" if risky else "SHOULDER & LAP BELT",
                        "PRSN_AGE": rng.randint(16, 90),
                        "PRSN_INJRY_SEV_ID": "KILLED" if killed else "NOT INJURED"})
    return table(spark, "units", units), table(spark, "primary_person", persons)


def test_risk_model_scores_every_driver_and_generalises(spark):
    units, persons = planted(spark)
    scores = M.fatality_risk_model(units, persons)
    assert scores.count() == 3000
    assert scores.where("p_killed < 0 OR p_killed > 1").count() == 0
    assert M.held_out_auc(scores) > 0.75


def test_clusters_assign_every_crash(spark, sf0001):
    from crashlens.plans.common import load

    units, persons, charges, damages = load(spark, sf0001, "units", "primary_person", "charges", "damages")
    clusters = M.crash_profile_clusters(units, persons, charges, damages, k=4)
    summary_ids = M.crash_summary(units, persons, charges, damages).select("CRASH_ID")
    assert clusters.count() == summary_ids.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
