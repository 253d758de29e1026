"""Health scores, tiered scores, alerts and flags on hand-made readings, limits included."""

from pyspark.sql import functions as F

from fleetscope.functions import scoring as S

# speed, rpm, engine_load -> health_score, tiered_health_score, alerts
CASES = [
    (60.0, 2000.0, 40.0, 100, 100, []),
    (100.0, 4000.0, 75.0, 100, 100, []),
    (101.0, 4001.0, 76.0, 100, 65, []),
    (120.0, 5000.0, 90.0, 100, 65, []),
    (121.0, 2000.0, 40.0, 80, 80, ["SPEEDING"]),
    (60.0, 5001.0, 40.0, 70, 70, ["HIGH_RPM"]),
    (60.0, 2000.0, 91.0, 70, 80, ["HIGH_ENGINE_LOAD"]),
    (121.0, 5001.0, 91.0, 20, 30, ["SPEEDING", "HIGH_RPM", "HIGH_ENGINE_LOAD"]),
    (0.0, 700.0, 10.0, 100, 100, []),
    (0.0, 701.0, 10.0, 90, 100, []),
    (0.0, 5001.0, 91.0, 30, 50, ["HIGH_RPM", "HIGH_ENGINE_LOAD"]),
    (None, 2000.0, 40.0, 100, 100, []),
    (None, None, None, 100, 100, []),
]


def test_scores_and_alerts(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "speed double, rpm double, engine_load double")
    out = df.select(
        S.health_score().alias("h"), S.tiered_health_score().alias("t"), S.alert_names().alias("a")
    ).collect()
    assert [(r.h, r.t, r.a) for r in out] == [(c[3], c[4], c[5]) for c in CASES]


def test_flags_are_never_null(spark):
    df = spark.createDataFrame([(None, None, None), (0.0, 5000.0, 90.0), (0.1, 5000.1, 90.1)],
                               "speed double, rpm double, engine_load double")
    out = df.select(S.is_active().alias("a"), S.is_high_rpm().alias("r"), S.is_high_load().alias("l")).collect()
    assert [tuple(r) for r in out] == [(False, False, False), (False, False, False), (True, True, True)]


def test_scores_stay_native(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "speed double, rpm double, engine_load double")
    plan = df.select(S.health_score(), S.tiered_health_score(), F.explode(S.alert_names()))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PythonUDF" not in text and "EvalPython" not in text
