"""The grid radius join and neighbour cap against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from dockweather.operators.spatial import CELL_MARGIN, CELLS_PER_RADIUS, cap_neighbours, radius_join, squared_radius

# Coordinates on a 1/64-degree lattice: exact in binary, so many pairs sit
# exactly on the radius and the boundary rule is exercised.
coord = st.integers(min_value=-64, max_value=64).map(lambda k: k / 64.0)
points = st.lists(st.tuples(coord, coord), min_size=0, max_size=25)


def brute(docks, stations, radius, cap):
    limit = squared_radius(radius)
    pairs = []
    for d, (dl, do) in enumerate(docks):
        for s, (sl, so) in enumerate(stations):
            d2 = (dl - sl) * (dl - sl) + (do - so) * (do - so)
            if d2 <= limit:
                pairs.append((d, f"S{s:03d}", d2))
    capped = []
    for d in {p[0] for p in pairs}:
        mine = sorted((p for p in pairs if p[0] == d), key=lambda p: (p[2], p[1]))[:cap]
        capped += [(d, p[1], i + 1) for i, p in enumerate(mine)]
    return sorted(pairs), sorted(capped)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docks=points, stations=points, radius=st.sampled_from([0.25, 0.5, 0.2]), cap=st.integers(1, 4))
def test_grid_join_equals_brute_force(spark, docks, stations, radius, cap):
    d = spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(docks)], "ride_station_id long, start_latitude double, start_longitude double"
    )
    s = spark.createDataFrame(
        [(f"S{i:03d}", la, lo) for i, (la, lo) in enumerate(stations)], "station_id string, latitude double, longitude double"
    )
    pairs = radius_join(d, s, radius)
    want_pairs, want_capped = brute(docks, stations, radius, cap)
    assert sorted((r[0], r[1], r[2]) for r in pairs.collect()) == want_pairs
    assert sorted((r[0], r[1], r[2]) for r in cap_neighbours(pairs, cap).collect()) == want_capped


def test_null_and_nan_coordinates_never_match(spark):
    d = spark.createDataFrame(
        [(1, None, 0.0), (2, float("nan"), 0.0), (3, 0.0, 0.0)], "ride_station_id long, start_latitude double, start_longitude double"
    )
    s = spark.createDataFrame(
        [("A", 0.0, 0.0), ("B", None, 0.0), ("C", float("nan"), 0.0)], "station_id string, latitude double, longitude double"
    )
    assert [(r[0], r[1]) for r in radius_join(d, s, 0.2).collect()] == [(3, "A")]


def test_radius_join_plan_has_no_nested_loop(spark):
    d = spark.createDataFrame([(1, 0.0, 0.0)], "ride_station_id long, start_latitude double, start_longitude double")
    s = spark.createDataFrame([("A", 0.0, 0.0)], "station_id string, latitude double, longitude double")
    plan = radius_join(d, s, 0.2)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_a_dense_cluster_spreads_over_many_join_keys(spark):
    d = spark.createDataFrame([(1, 0.1, 0.1)], "ride_station_id long, start_latitude double, start_longitude double")
    s = spark.range(10_000).selectExpr("string(id) AS station_id", "id % 100 / 500 AS latitude", "int(id / 100) / 500 AS longitude")
    size = 0.2 * CELL_MARGIN / CELLS_PER_RADIUS
    largest = s.groupBy(F.floor(F.col("latitude") / size), F.floor(F.col("longitude") / size)).count().agg(F.max("count")).first()[0]
    assert largest < 1_000
    assert radius_join(d, s, 0.2).count() == 10_000


# Clustered points: many stations packed near a few centres, some duplicated.
cluster = st.tuples(st.sampled_from([(0.0, 0.0), (0.1, -0.05), (3.0, 3.0)]), st.integers(-40, 40), st.integers(-40, 40)).map(
    lambda t: (t[0][0] + t[1] / 512.0, t[0][1] + t[2] / 512.0)
)
clustered = st.lists(cluster, min_size=0, max_size=60)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docks=st.lists(cluster, min_size=0, max_size=8), stations=clustered, radius=st.sampled_from([0.25, 0.2, 0.05]), cap=st.integers(1, 6))
def test_nearest_within_radius_equals_capped_join(spark, docks, stations, radius, cap):
    from dockweather.operators.spatial import nearest_within_radius

    d = spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(docks)], "ride_station_id long, start_latitude double, start_longitude double"
    )
    s = spark.createDataFrame(
        [(f"S{i:03d}", la, lo) for i, (la, lo) in enumerate(stations)], "station_id string, latitude double, longitude double"
    )
    _, want = brute(docks, stations, radius, cap)
    got = nearest_within_radius(d, s, radius, cap, levels=10)
    assert sorted((r.ride_station_id, r.weather_station_id, r.rank) for r in got.collect()) == want


def brute_by_position(docks, stations, radius, cap):
    limit = squared_radius(radius)
    out = []
    for d, (dl, do) in enumerate(docks):
        mine = [
            (pos, f"S{pos:03d}")
            for pos, (sl, so) in enumerate(stations)
            if (dl - sl) * (dl - sl) + (do - so) * (do - so) <= limit
        ]
        out += [(d, sid, i + 1) for i, (_, sid) in enumerate(sorted(mine)[:cap])]
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docks=st.lists(cluster, min_size=0, max_size=6), stations=clustered, radius=st.sampled_from([0.25, 0.05]), cap=st.integers(1, 5))
def test_first_within_radius_equals_position_cap(spark, docks, stations, radius, cap):
    from dockweather.operators.spatial import first_within_radius

    d = spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(docks)], "ride_station_id long, start_latitude double, start_longitude double"
    )
    s = spark.createDataFrame(
        [(f"S{i:03d}", la, lo, i) for i, (la, lo) in enumerate(stations)],
        "station_id string, latitude double, longitude double, position long",
    )
    got = first_within_radius(d, s, radius, cap, first_batch=2, growth=4)
    assert sorted((r.ride_station_id, r.weather_station_id, r.rank) for r in got.collect()) == brute_by_position(docks, stations, radius, cap)
