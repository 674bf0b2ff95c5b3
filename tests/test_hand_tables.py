"""Operators on the hand-sized tables, with exact expected values."""

import datetime as dt

from pyspark.sql import functions as F

from dockweather.operators import enrich, model, quality, rides, spatial, weather
from dockweather.plans.demand import demand_frames, weather_demand
from dockweather.plans.regional import regional_weather
from tests import hand_tables as H

D5, D6, D7 = dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)


def test_region_and_pivot(spark):
    regional = weather.filter_region(H.stations(spark), H.PARAMS.region)
    assert sorted(r.station_id for r in regional.collect()) == ["W1", "W2", "W3", "W4"]
    daily = regional_weather(H.stations(spark), H.obs(spark), H.PARAMS.region)
    assert weather.pivot_daily_weather(weather.filter_unflagged_obs(H.obs(spark))).count() == 7
    got = {(r.station_id, r.obs_date): (r.prcp, r.tmin, r.tmax) for r in daily.collect()}
    assert len(got) == 6
    assert got[("W2", D5)] == (4.0, -1.0, 5.0)
    assert got[("W3", D6)] == (None, None, None)
    assert got[("W3", D5)] == (0.0, None, None)


def test_radius_join_and_caps(spark):
    f = demand_frames(H.trips(spark), H.stations(spark), H.obs(spark), H.PARAMS)
    pairs = sorted((r.ride_station_id, r.weather_station_id, r.dist2) for r in f.pairs.collect())
    assert pairs == [(1, "W1", 0.0625), (1, "W2", 0.015625), (1, "W3", 0.015625)]
    assert sorted((r.ride_station_id, r.weather_station_id, r.rank) for r in f.bridge.collect()) == [(1, "W2", 1), (1, "W3", 2)]
    positioned = spark.createDataFrame([(s, la, lo, i) for i, (s, la, lo) in enumerate(H.STATIONS)], "station_id string, latitude double, longitude double, pos int")
    by_pos = spatial.cap_neighbours(
        spatial.radius_join(f.docks, positioned, 0.25, station_cols=("pos",)), 2, order_by=[F.col("pos")]
    )
    assert sorted(r.weather_station_id for r in by_pos.collect()) == ["W1", "W2"]
    daily = {(r.station_id, r.obs_date): r.prcp for r in f.daily.collect()}
    assert (daily[("W1", D5)] + daily[("W2", D5)]) / 2 == 7.0


def test_scaffold_and_average(spark):
    t = H.trips(spark)
    f = demand_frames(t, H.stations(spark), H.obs(spark), H.PARAMS)
    scaffold = enrich.cross_join_dates(f.bridge, rides.distinct_ride_dates(t))
    assert scaffold.count() == 6
    avg = enrich.average_neighbour_weather(enrich.attach_daily_weather(scaffold, f.daily))
    got = {(r.date, r.ride_station_id): (r.prcp, r.tmin, r.tmax) for r in avg.collect()}
    assert got == {(D5, 1): (2.0, -1.0, 5.0), (D6, 1): (0.0, None, None), (D7, 1): (None, None, None)}


def test_station_day_and_flags(spark):
    sd = weather_demand(H.trips(spark), H.stations(spark), H.obs(spark), H.PARAMS)
    got = {(r.date, r.ride_station_id): (r.n_rides, r.prcp, r.tmin, r.tmax) for r in sd.collect()}
    assert got == {
        (D5, 1): (2, 2.0, -1.0, 5.0),
        (D5, 2): (1, None, None, None),
        (D6, 1): (1, 0.0, None, None),
        (D7, 1): (1, None, None, None),
    }
    rows = {(r.date, r.ride_station_id): (r.is_weekday, r.precipitation) for r in model.training_rows(sd).collect()}
    assert rows == {(D5, 1): (1, 1), (D5, 2): (1, 1), (D6, 1): (0, 0), (D7, 1): (0, 1)}


def test_quality_rules(spark):
    daily = regional_weather(H.stations(spark), H.obs(spark), H.PARAMS.region)
    wq = {r.metric: r.value for r in quality.weather_quality(daily).collect()}
    assert wq["prcp_missing_values"] == 1 / 6
    assert wq["tmin_missing_values"] == 4 / 6
    assert wq["tmax_missing_values"] == 4 / 6
    assert wq["neg_prec"] == 1 / 6
    assert wq["tmax<tmin"] == 1 / 6
    rq = {r.metric: r.value for r in quality.ride_quality(H.trips(spark)).collect()}
    assert rq["Inconsistent tripduration"] == 1 / 6


def test_averaged_profile_equals_rules_on_scaffold(spark):
    t = H.trips(spark)
    f = demand_frames(t, H.stations(spark), H.obs(spark), H.PARAMS)
    dates = rides.distinct_ride_dates(t)
    direct = quality.weather_quality(
        enrich.average_neighbour_weather(enrich.attach_daily_weather(enrich.cross_join_dates(f.bridge, dates), f.daily)),
        date_col="date",
    )
    shortcut = quality.averaged_weather_quality(f.bridge, dates, f.daily)
    assert {r.metric: r.value for r in direct.collect()} == {r.metric: r.value for r in shortcut.collect()}


def test_empty_tables_give_null_ratios(spark):
    empty = H.trips(spark).where(F.lit(False))
    assert all(r.value is None for r in quality.ride_quality(empty).collect())
    assert all(r.value is None for r in quality.missing_ratios(empty).collect())


def test_single_scan_summary_equals_separate_aggregates(spark, odd):
    from dockweather.operators.rides import dock_positions, split_trip_summary, station_day_counts, trip_summary
    from dockweather.sources import tables
    from tests.helpers import assert_same_rows

    trips = tables.read_trips(spark, odd)
    counts, positions = split_trip_summary(trip_summary(trips))
    assert_same_rows(counts.collect(), station_day_counts(trips).collect())
    def flat(df):
        return [(r.ride_station_id, None if r.k is None else tuple(r.k)) for r in df.collect()]

    assert sorted(flat(positions), key=str) == sorted(flat(dock_positions(trips)), key=str)


def test_ride_profile_from_summary_equals_direct_profile(spark, odd):
    from dockweather.operators import quality
    from dockweather.operators.rides import summary_rule_counts, trip_summary
    from dockweather.sources import tables

    rules = quality.ride_rules()
    for trips in (tables.read_trips(spark, odd), H.trips(spark), H.trips(spark).where(F.lit(False))):
        summary = trip_summary(trips, "gender", rules)
        got = {r.metric: r.value for r in quality.ride_quality_from_counts(summary_rule_counts(summary, len(rules))).collect()}
        want = {r.metric: r.value for r in quality.ride_quality(trips).collect()}
        assert got == want
