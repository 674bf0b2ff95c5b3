"""Every table-level job against its SQL definition run in DuckDB."""

import pytest

from dockweather import jobs
from dockweather import sql_definitions as q
from tests.helpers import assert_same_rows, sql_rows

CASES = {
    "scan_station_catalog": (jobs.scan_station_catalog, q.SCAN_STATION_CATALOG),
    "filter_region": (jobs.filter_region, q.FILTER_REGION),
    "load_observation_years": (jobs.load_observation_years, q.LOAD_OBSERVATION_YEARS),
    "filter_unflagged_obs": (jobs.filter_unflagged_obs, q.FILTER_UNFLAGGED_OBS),
    "semi_join_region_obs": (jobs.semi_join_region_obs, q.SEMI_JOIN_REGION_OBS),
    "decode_elements": (jobs.decode_elements, q.DECODE_ELEMENTS),
    "flag_weather_type": (jobs.flag_weather_type, q.FLAG_WEATHER_TYPE),
    "pivot_daily_weather": (jobs.pivot_daily_weather, q.PIVOT_DAILY_WEATHER),
    "regional_weather": (jobs.regional_weather_table, q.REGIONAL_WEATHER),
    "sort_weather_by_date": (jobs.sort_weather_by_date, q.SORT_WEATHER_BY_DATE),
    "weather_quality": (jobs.weather_quality, q.WEATHER_QUALITY),
    "negative_prcp_ratio": (jobs.negative_prcp_ratio, q.NEGATIVE_PRCP_RATIO),
    "parse_ride_times": (jobs.parse_ride_times, q.PARSE_RIDE_TIMES),
    "derive_ride_date": (jobs.derive_ride_date, q.DERIVE_RIDE_DATE),
    "project_columns": (jobs.project_columns, q.PROJECT_COLUMNS),
    "dedupe_trips": (jobs.dedupe_trips, q.DEDUPE_TRIPS),
    "inverted_temp_ratio": (jobs.inverted_temp_ratio, q.INVERTED_TEMP_RATIO),
    "hourly_demand_profile": (jobs.hourly_demand_profile, q.HOURLY_DEMAND_PROFILE),
    "distinct_ride_stations": (jobs.distinct_ride_stations, q.DISTINCT_RIDE_STATIONS),
    "distinct_ride_dates": (jobs.distinct_ride_dates, q.DISTINCT_RIDE_DATES),
    "station_day_demand": (jobs.station_day_demand, q.STATION_DAY_DEMAND),
    "missing_ratios": (jobs.missing_ratios, q.MISSING_RATIOS),
    "invalid_month_ratio": (jobs.invalid_month_ratio, q.INVALID_MONTH_RATIO),
    "invalid_day_ratio": (jobs.invalid_day_ratio, q.INVALID_DAY_RATIO),
    "unparseable_date_ratio": (jobs.unparseable_date_ratio, q.UNPARSEABLE_DATE_RATIO),
    "duration_mismatch_ratio": (jobs.duration_mismatch_ratio, q.DURATION_MISMATCH_RATIO),
    "ride_quality": (jobs.ride_quality, q.RIDE_QUALITY),
    "radius_join": (jobs.radius_join, q.RADIUS_JOIN),
    "cap_neighbours": (jobs.cap_neighbours, q.CAP_NEIGHBOURS),
    "cap_neighbours_catalog_order": (jobs.cap_neighbours_catalog_order, q.CAP_NEIGHBOURS_CATALOG_ORDER),
    "unmatched_ride_stations": (jobs.unmatched_ride_stations, q.UNMATCHED_RIDE_STATIONS),
    "cross_join_dates": (jobs.cross_join_dates, q.CROSS_JOIN_DATES),
    "attach_daily_weather": (jobs.attach_daily_weather, q.ATTACH_DAILY_WEATHER),
    "average_neighbour_weather": (jobs.average_neighbour_weather, q.AVERAGE_NEIGHBOUR_WEATHER),
    "weather_demand": (jobs.weather_demand_table, q.WEATHER_DEMAND),
    "enrich_trips": (jobs.enrich_trips, q.ENRICH_TRIPS),
    "preview_rows": (jobs.preview_rows, q.PREVIEW_ROWS),
    "table_row_counts": (jobs.table_row_counts, q.TABLE_ROW_COUNTS),
    "quality_report": (jobs.quality_report, q.QUALITY_REPORT),
    "daily_demand_series": (jobs.daily_demand_series, q.DAILY_DEMAND_SERIES),
    "daily_rides_vs_tmax": (jobs.daily_rides_vs_tmax, q.DAILY_RIDES_VS_TMAX),
    "daily_rides_vs_prcp": (jobs.daily_rides_vs_prcp, q.DAILY_RIDES_VS_PRCP),
    "flag_weekday": (jobs.flag_weekday, q.FLAG_WEEKDAY),
    "flag_precipitation": (jobs.flag_precipitation, q.FLAG_PRECIPITATION),
    "one_hot_stations": (jobs.one_hot_stations, q.ONE_HOT_STATIONS),
    "assemble_features": (jobs.assemble_features, q.ASSEMBLE_FEATURES),
    "demand_by_temperature_bin": (jobs.demand_by_temperature_bin, q.DEMAND_BY_TEMPERATURE_BIN),
    "trip_duration_vs_weather": (jobs.trip_duration_vs_weather, q.TRIP_DURATION_VS_WEATHER),
    "demand_by_precipitation_band": (jobs.demand_by_precipitation_band, q.DEMAND_BY_PRECIPITATION_BAND),
    "neighbour_coverage": (jobs.neighbour_coverage, q.NEIGHBOUR_COVERAGE),
    "dock_moves": (jobs.dock_moves, q.DOCK_MOVES),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), sql_rows(folder, sql))


def test_sorted_weather_keeps_order(spark, sf001):
    got = [(r.obs_date, r.station_id) for r in jobs.sort_weather_by_date(spark, sf001).collect()]
    assert got == sorted(got)
