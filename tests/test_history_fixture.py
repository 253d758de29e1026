"""The history job on a small CSV export with the original header, extra and reordered columns."""

from fleetscope.operators import history as H
from fleetscope.operators import leaderboards as L
from fleetscope.sources.history import read_history

CSV = """Trip,VehId,Extra,Latitude[deg],Longitude[deg],Vehicle Speed[km/h],MAF[g/sec],Engine RPM[RPM],Absolute Load[%]
1,8,x,42.25,-83.75,0,2.5,800,20
1,8,x,42.25,-83.75,120,30,5000,90
2,8,x,42.5,-83.5,130,40,5200,95
7,10,x,42.0,-83.0,60,,2000,
7,10,x,42.0,-83.0,61,12,2100,
3,11,x,41.5,-84.0,,9,1500,40
9,,x,41.0,-84.5,150,45,6000,55
"""


def ranks(df):
    return [r.vehicle_id for r in df.orderBy("rank").collect()]


def _readings(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w") as handle:
        handle.write(CSV)
    return read_history(spark, path, fmt="csv")


def test_counts_and_summary(spark, scratch):
    readings = _readings(spark, scratch)
    assert H.record_count(readings).head()[0] == 7
    assert H.distinct_vehicles(readings).head()[0] == 4
    assert H.vehicle_count(readings).head()[0] == 3
    summary = H.fleet_summary(readings).head().asDict()
    assert summary == {
        "total_records": 7,
        "total_vehicles": 3,
        "avg_speed": 86.83,
        "avg_rpm": 3228.57,
        "avg_engine_load": 60.0,
        "max_speed": 150.0,
        "min_speed": 0.0,
        "max_rpm": 6000.0,
    }


def test_top_k_breaks_ties_by_id(spark):
    table = spark.createDataFrame(
        [("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "vehicle_id string, avg_speed double"
    )
    assert [tuple(r) for r in L.top_k(table, "avg_speed", 3).collect()] == [(1, "d", 2.0), (2, "a", 1.0), (3, "b", 1.0)]
