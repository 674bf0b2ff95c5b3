"""Table-level jobs: each reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds
``trips.parquet``, ``weather_stations.parquet`` and ``weather_obs.parquet``,
and uses the study's default parameters. Jobs that save results write under
a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.operators import balance, effects, enrich, model, quality, rain, rides, spatial, studies, weather
from dockweather.params import DemandParams, RegionParams
from dockweather.plans import analysis, exports, reuse
from dockweather.plans import regional as regional_plans
from dockweather.plans.demand import demand_frames, run_weather_demand, weather_demand, weather_demand_from
from dockweather.plans.end_to_end import end_to_end
from dockweather.plans.quarantine import quarantine_trips as save_quarantined
from dockweather.plans.regional import regional_weather, save_regional_weather
from dockweather.session import saved_dir, work_dir
from dockweather.sinks.quality_json import write_quality_json as write_quality_json_sink
from dockweather.sources import records, tables

DEFAULT = DemandParams()
SAMPLE_SEED = 7
BACKTEST_CUTOFF = "2014-02-01"
INNER_CITY_2013 = DemandParams(region=RegionParams(half_width=0.15, years=(2013,)), radius=0.1, cap=5)


def _inputs(spark: SparkSession, folder: str):
    return (
        tables.read_trips(spark, folder),
        tables.read_weather_stations(spark, folder),
        tables.read_weather_obs(spark, folder),
    )


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return weather_demand(*_inputs(spark, folder), DEFAULT)


# --- weather side -----------------------------------------------------------


def scan_station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole weather-station catalogue, all columns, typed coordinates."""
    return tables.read_station_catalog(spark, folder)


def filter_region(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue stations strictly inside the square region around the city."""
    return weather.filter_region(tables.read_weather_stations(spark, folder), DEFAULT.region)


def load_observation_years(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of 2014 only, all columns."""
    return tables.read_observation_years(spark, folder, [2014])


def filter_unflagged_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Observations without a quality flag."""
    return weather.filter_unflagged_obs(tables.read_weather_obs(spark, folder))


def semi_join_region_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of regional stations only."""
    regional = weather.filter_region(tables.read_weather_stations(spark, folder), DEFAULT.region)
    return weather.semi_join_region_obs(tables.read_weather_obs(spark, folder), regional)


def decode_elements(spark: SparkSession, folder: str) -> DataFrame:
    """PRCP, TMIN and TMAX readings routed to their columns in natural units."""
    return weather.decode_elements(tables.read_weather_obs(spark, folder))


def flag_weather_type(spark: SparkSession, folder: str) -> DataFrame:
    """Observations marked when they are weather-type codes."""
    return weather.flag_weather_type(tables.read_weather_obs(spark, folder))


def pivot_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Unflagged observations of every station and year, one row per station-day."""
    return weather.pivot_daily_weather(weather.filter_unflagged_obs(tables.read_weather_obs(spark, folder)))


def regional_weather_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation and temperatures of the region's stations."""
    _, stations, obs = _inputs(spark, folder)
    return regional_weather(stations, obs, DEFAULT.region)


def sort_weather_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Regional daily weather in date order, ties by station id."""
    return weather.sort_weather_by_date(regional_weather_table(spark, folder))


def weather_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of the regional daily weather."""
    return quality.weather_quality(regional_weather_table(spark, folder))


def negative_prcp_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of regional station-days with negative precipitation."""
    return quality.negative_prcp_ratio(regional_weather_table(spark, folder))


def inverted_temp_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of regional station-days whose minimum temperature lies above their maximum."""
    return quality.inverted_temp_ratio(regional_weather_table(spark, folder))


# --- trip side --------------------------------------------------------------


def parse_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Trip start and stop text as epoch seconds."""
    return rides.parse_ride_times(tables.read_trips(spark, folder))


def derive_ride_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar day each trip line started."""
    return rides.derive_ride_date(tables.read_trips(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trip columns the demand work needs under canonical names."""
    return rides.project_columns(tables.read_trips(spark, folder))


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip id: repeated deliveries removed."""
    return rides.dedupe_trips(tables.read_trips(spark, folder))


def sample_trips(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of trip lines."""
    return rides.sample_trips(tables.read_trips(spark, folder), 0.1, SAMPLE_SEED)


def distinct_ride_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each start dock once, with the position of its earliest valid line."""
    return rides.distinct_ride_stations(tables.read_trips(spark, folder))


def distinct_ride_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which any trip started."""
    return rides.distinct_ride_dates(tables.read_trips(spark, folder))


def station_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trip lines and rides with known gender per start dock and day."""
    return rides.station_day_counts(tables.read_trips(spark, folder), "gender")


def missing_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values in every trip column."""
    return quality.missing_ratios(tables.read_trips(spark, folder))


def invalid_month_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trip lines whose start text names a month above 12."""
    return quality.ride_metric(tables.read_trips(spark, folder), "invalid_month", "invalid_month")


def invalid_day_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trip lines whose start text names a day above 31."""
    return quality.ride_metric(tables.read_trips(spark, folder), "invalid_days", "invalid_days")


def unparseable_date_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trip lines whose start text is present but not a valid time."""
    return quality.ride_metric(tables.read_trips(spark, folder), "unparseable_date", "unparseable_date")


def duration_mismatch_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trip lines whose duration differs from stop minus start."""
    return quality.ride_metric(
        tables.read_trips(spark, folder), "Inconsistent tripduration", "inconsistent_tripduration"
    )


def ride_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All trip-line quality rules in one pass."""
    return quality.ride_quality(tables.read_trips(spark, folder))


# --- neighbours and enrichment ------------------------------------------------


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (dock, regional station) pair within 0.2 planar degrees."""
    docks = rides.distinct_ride_stations(tables.read_trips(spark, folder))
    regional = weather.filter_region(tables.read_weather_stations(spark, folder), DEFAULT.region)
    return spatial.radius_join(docks, regional, DEFAULT.radius)


def cap_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The dock-to-station bridge: up to 20 nearest stations per dock within the radius."""
    return demand_frames(*_inputs(spark, folder), DEFAULT).bridge


def cap_neighbours_catalog_order(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 matched stations per dock in catalogue row order."""
    trips = tables.read_trips(spark, folder)
    stations = spatial.with_storage_position(tables.read_weather_stations(spark, folder, with_position=True))
    regional = weather.filter_region(stations, DEFAULT.region)
    docks = rides.distinct_ride_stations(trips)
    return spatial.first_within_radius(docks, regional, DEFAULT.radius, DEFAULT.cap)


def unmatched_ride_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Start docks with no regional station near, with their line counts."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    return spatial.unmatched_docks(f.docks, f.bridge, counts=f.counts)


def cross_join_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every bridge pair on every ride date."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    return enrich.cross_join_dates(f.bridge, f.counts.select("date").distinct())


def attach_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The dock-station-day scaffold with each station's daily readings."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    return enrich.attach_daily_weather(enrich.cross_join_dates(f.bridge, f.counts.select("date").distinct()), f.daily)


def average_neighbour_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour-averaged readings per dock and ride date."""
    return enrich.average_neighbour_weather(attach_daily_weather(spark, folder))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip line with parsed times, ride date and its dock-day weather."""
    trips, stations, obs = _inputs(spark, folder)
    demand = weather_demand(trips, stations, obs, DEFAULT).checkpoint(eager=True)
    return enrich.enrich_trips(trips, demand)


def weather_demand_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per dock and day with the mean weather of the nearest stations."""
    return _demand(spark, folder)


def weather_demand_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """The dock-day demand job over a seeded 10% sample of trip lines."""
    trips, stations, obs = _inputs(spark, folder)
    return weather_demand(rides.sample_trips(trips, 0.1, SAMPLE_SEED), stations, obs, DEFAULT)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten dock-day rows by date, then dock, NULLs first."""
    return _demand(spark, folder).orderBy(
        F.col("date").asc_nulls_first(), F.col("ride_station_id").asc_nulls_first()
    ).limit(10)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the inputs and of the station tables."""
    trips, stations, obs = _inputs(spark, folder)
    return quality.table_row_counts(
        {
            "trips": trips,
            "weather_stations": stations,
            "weather_obs": obs,
            "regional_stations": weather.filter_region(stations, DEFAULT.region),
            "regional_weather": regional_weather(stations, obs, DEFAULT.region),
            "ride_stations": trips.where(F.col("start_station_id").isNotNull()).select("start_station_id").distinct(),
        }
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of raw daily weather, trips and averaged dock-day weather."""
    trips, stations, obs = _inputs(spark, folder)
    f = demand_frames(trips, stations, obs, DEFAULT, with_profile=True)
    return quality.full_report(trips, f.daily, f.docks, f.bridge, f.counts.select("date").distinct(), f.ride_profile)


# --- analysis -----------------------------------------------------------------


def daily_demand_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total rides with mean tmax and mean prcp over active docks."""
    return studies.daily_demand_series(_demand(spark, folder))


def daily_rides_vs_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total rides against mean maximum temperature."""
    return daily_demand_series(spark, folder).select("date", "n_rides", "tmax")


def daily_rides_vs_prcp(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total rides against mean precipitation."""
    return daily_demand_series(spark, folder).select("date", "n_rides", "prcp")


def flag_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Dock-days marked Monday to Friday."""
    from dockweather.functions import is_weekday

    return _demand(spark, folder).select("date", "ride_station_id", is_weekday("date").alias("is_weekday"))


def flag_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Dock-days marked when precipitation is not exactly zero."""
    from dockweather.functions import is_precipitation

    return _demand(spark, folder).select("date", "ride_station_id", is_precipitation("prcp").alias("precipitation"))


def one_hot_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each dock numbered for its indicator column, in code point order."""
    return model.one_hot_stations(_demand(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of the sparse design matrix."""
    return model.assemble_features(_demand(spark, folder))


def poisson_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised Poisson fit of dock-day rides: one row per feature."""
    return analysis.fit_weather_effects(_demand(spark, folder))


def poisson_fit_many_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The same fit by the distributed Newton solver, for any number of docks."""
    return model.fit_poisson(model.training_rows(_demand(spark, folder)))


def weather_effects_by_usertype(spark: SparkSession, folder: str) -> DataFrame:
    """Rate ratios of the weekday and rain flags, fitted for subscribers and for customers."""
    trips = tables.read_trips(spark, folder)
    return analysis.weather_effects_by_usertype(trips, _demand(spark, folder).checkpoint(), ["Subscriber", "Customer"])


def temperature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Rate ratios of the weekday and rain flags and of 5-degree temperature bands, fitted together."""
    return effects.temperature_effects(_demand(spark, folder))


def weather_effect_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors and 95% limits of the weekday and rain effects, clustered by date."""
    return effects.effect_confidence(_demand(spark, folder))


def demand_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The last month's dock-days, predicted from earlier ones without and with temperature."""
    return effects.demand_backtest(_demand(spark, folder), BACKTEST_CUTOFF)


def dock_day_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Dock-days with their weather, idle ones between a dock's first and last ride included."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    return enrich.dock_day_panel(f.counts, f.bridge_plan, f.daily_plan)


def unexplained_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's rides against what weekday, rain, temperature and docks lead one to expect."""
    return effects.unexplained_days(_demand(spark, folder))


def matched_rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each dock's rainy days against its own dry days of the same weekday in nearby weeks."""
    return rain.matched_rain_effect(dock_day_panel(spark, folder))


def routes_in_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per day and median duration of every route on dry and on rainy days."""
    return rain.routes_in_rain(tables.read_trips(spark, folder), dock_day_panel(spark, folder).checkpoint())


def dock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycles and free places each dock needs per day to serve its rides without restocking."""
    return balance.dock_balance(tables.read_trips(spark, folder))


def weather_station_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Each regional weather station's readings against the mean of its neighbours."""
    _, stations, obs = _inputs(spark, folder)
    regional = weather.filter_region(stations, DEFAULT.region)
    return studies.weather_station_crosscheck(regional, regional_weather(stations, obs, DEFAULT.region).checkpoint())


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trip lines by start hour, weekday or weekend, and user type."""
    return studies.hourly_demand_profile(tables.read_trips(spark, folder))


def rate_ratio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation and weekday weights with their rounded rate ratios."""
    return model.rate_ratio_report(poisson_regression(spark, folder))


def demand_by_temperature_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Dock-day rides by 5-degree band of maximum temperature."""
    return studies.demand_by_temperature_bin(_demand(spark, folder), 5.0)


def demand_by_precipitation_band(spark: SparkSession, folder: str) -> DataFrame:
    """Dock-day rides by daily precipitation band."""
    return studies.demand_by_precipitation_band(_demand(spark, folder))


def neighbour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per dock, how often its nearest station and the neighbour average report each measure."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    return studies.neighbour_coverage(weather_demand_from(f), f.bridge, f.daily)


def dock_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Docks delivered at more than one position, with each position's dates."""
    return studies.dock_moves(tables.read_trips(spark, folder))


def trip_duration_vs_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily line counts, mean trip duration and trip-weighted weather."""
    return studies.trip_duration_vs_weather(enrich_trips(spark, folder))


# --- jobs that save results ----------------------------------------------------


def regional_weather_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Write regional stations and daily weather per year; return the saved weather."""
    _, stations, obs = _inputs(spark, folder)
    return save_regional_weather(spark, stations, obs, work_dir(spark, "regional_weather"), DEFAULT.region)


def refresh_weather_years(spark: SparkSession, folder: str) -> DataFrame:
    """Save daily regional weather for the years not yet saved; return them."""
    _, stations, obs = _inputs(spark, folder)
    return regional_plans.refresh_weather_years(spark, stations, obs, saved_dir(spark, "weather_years", folder), DEFAULT.region)


def weather_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the demand job (bridge, station-day, enriched trips, report); return station-day."""
    trips, stations, obs = _inputs(spark, folder)
    return run_weather_demand(spark, trips, stations, obs, work_dir(spark, "weather_demand"), DEFAULT).station_day


def materialize_or_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Station-day saved once with its parameters and reused on later runs."""
    trips, stations, obs = _inputs(spark, folder)
    station_day, _, _ = reuse.materialize_or_reuse(spark, trips, stations, obs, saved_dir(spark, "engineered", folder), DEFAULT)
    return station_day


def demand_with_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The dock-day demand job for other settings than the study's: weather of 2013 from the 5 nearest inner-city stations."""
    out = saved_dir(spark, "demand_with_settings", folder)
    return reuse.materialize_or_reuse(spark, *_inputs(spark, folder), out, INNER_CITY_2013)[0]


def write_quality_json(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report written as one nested JSON object; returned as text."""
    report = quality_report(spark, folder)
    out = work_dir(spark, "quality_json")
    write_quality_json_sink(report, out)
    return spark.read.text(out).withColumnRenamed("value", "report")


def export_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export stations, daily weather, bridge, station-day and coefficients as CSV."""
    f = demand_frames(*_inputs(spark, folder), DEFAULT)
    sd = weather_demand_from(f).checkpoint(eager=True)
    coefficients = model.rate_ratio_report(analysis.fit_weather_effects(sd))
    return exports.export_csv_tables(
        spark, work_dir(spark, "exports"), f.regional_stations, f.daily, f.bridge, sd, coefficients
    )


def export_enriched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 5% sample of enriched trip lines written as CSV and read back."""
    lookup = _demand(spark, folder).drop("n_rides")
    return exports.export_enriched_sample(
        spark, tables.read_trips(spark, folder), lookup, work_dir(spark, "enriched_sample"), 0.05, SAMPLE_SEED
    )


def demand_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series and the weekday and precipitation rate ratios, saved as CSV."""
    return analysis.demand_analysis(spark, _demand(spark, folder), work_dir(spark, "analysis"))


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study from raw tables to coefficients in one restartable run."""
    trips, stations, obs = _inputs(spark, folder)
    return end_to_end(spark, trips, stations, obs, saved_dir(spark, "end_to_end", folder), DEFAULT, 0.05, SAMPLE_SEED)


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Save clean trips and those that fail a quality check apart; return the failed checks."""
    return save_quarantined(tables.read_trips(spark, folder), work_dir(spark, "quarantine"))


def ingest_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Save the trips of all delivered files as a typed table, faulty records and files apart; return the trips."""
    files = spark.read.parquet(f"{folder}/delivered_files.parquet")
    return records.save_delivered_trips(files, work_dir(spark, "delivered_trips"))
