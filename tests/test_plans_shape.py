"""Plan shape and partition independence of the main jobs."""

from pyspark.sql import functions as F

from dockweather import jobs
from dockweather.operators import quality
from dockweather.operators.rides import with_ride_times
from dockweather.sources import tables
from dockweather.sources.records import read_station_list
from tests.helpers import assert_same_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.weather_demand_table(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = jobs.weather_demand_table(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(one, many)


def test_neighbour_mean_lies_between_inputs(spark, sf001):
    attached = jobs.attach_daily_weather(spark, sf001)
    bounds = attached.groupBy("date", "ride_station_id").agg(
        *[F.min(m).alias(f"lo_{m}") for m in ("prcp", "tmin", "tmax")],
        *[F.max(m).alias(f"hi_{m}") for m in ("prcp", "tmin", "tmax")],
    )
    avg = jobs.average_neighbour_weather(spark, sf001)
    joined = avg.join(bounds, ["date", "ride_station_id"])
    for m in ("prcp", "tmin", "tmax"):
        bad = joined.where(F.col(m).isNotNull() & ((F.col(m) < F.col(f"lo_{m}") - 1e-9) | (F.col(m) > F.col(f"hi_{m}") + 1e-9)))
        assert bad.count() == 0


def test_enrichment_keeps_every_line(spark, sf001):
    assert jobs.enrich_trips(spark, sf001).count() == tables.read_trips(spark, sf001).count()


def test_profiles_scan_their_table_once(spark, sf001):
    plan = _plan(quality.ride_quality(tables.read_trips(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    plan = _plan(quality.missing_ratios(tables.read_trips(spark, sf001)))
    assert plan.count("FileScan parquet") == 1


def test_no_python_in_batch_plans(spark, sf001):
    for df in (jobs.weather_demand_table(spark, sf001), jobs.enrich_trips(spark, sf001), jobs.quality_report(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_trip_times_are_read_without_a_date_format(spark, sf001):
    plan = _plan(with_ride_times(tables.read_trips(spark, sf001)))
    assert "starttime_ts" in plan and "gettimestamp" not in plan.lower()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.station_day_demand(spark, sf001))
    assert "ReadSchema: struct<starttime:string,start_station_id:bigint,gender:int>" in plan


def test_station_list_csv(spark, scratch):
    with open(f"{scratch}/stations_roi.csv", "w") as fh:
        fh.write("station_id,latitude,longitude,elevation,name\nW1,40.5,-74.25,-999.9,PLACE ONE\nW2,bad,-74,,PLACE TWO\n")
    rows = sorted(map(tuple, read_station_list(spark, f"{scratch}/stations_roi.csv", "station_id").collect()))
    assert rows[0][:4] == ("W1", 40.5, -74.25, -999.9)
    assert rows[1][1] is None and rows[1][5] == "PLACE TWO"


def test_band_studies_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    sorted(map(tuple, jobs.demand_by_temperature_bin(spark, sf001).collect()), key=str),
                    sorted(map(tuple, jobs.demand_by_precipitation_band(spark, sf001).collect()), key=str),
                    sorted(map(tuple, jobs.flag_precipitation(spark, sf001).collect()), key=str),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_neighbour_searches_use_equi_joins_only(spark, sf001):
    from dockweather.operators.spatial import first_within_radius, nearest_within_radius, with_storage_position
    from dockweather.operators.rides import distinct_ride_stations
    from dockweather.operators.weather import filter_region

    docks = distinct_ride_stations(tables.read_trips(spark, sf001))
    stations = filter_region(tables.read_weather_stations(spark, sf001, with_position=True))
    for df in (
        nearest_within_radius(docks, stations),
        first_within_radius(docks, with_storage_position(stations)),
    ):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_enrichment_broadcasts_a_small_lookup(spark, sf001):
    df = jobs.enrich_trips(spark, sf001)
    df.collect()
    final, _, _ = _plan(df).partition("== Initial Plan ==")  # the join chosen from measured sizes
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_repeated_lines_are_dealt_out_before_they_are_held(spark, sf001):
    """No aggregate below the shuffle gathers the whole rows of a file split."""
    plan = _plan(jobs.dedupe_trips(spark, sf001))
    assert "Exchange" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
