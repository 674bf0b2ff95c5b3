"""Regional station filter and the long-to-wide daily weather pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockweather.functions import decode_element, is_weather_type
from dockweather.params import RegionParams

# Observation elements routed to their own measure columns.
ELEMENT_CODES = {"prcp": "PRCP", "tmin": "TMIN", "tmax": "TMAX"}


def filter_region(stations: DataFrame, region: RegionParams = RegionParams()) -> DataFrame:
    """Catalogue stations strictly inside the square around the centre.

    Keeps rows with (lat - c_lat)^2 < r^2 and (lon - c_lon)^2 < r^2. NULL or
    NaN coordinates fail the comparison and drop out; there is no wrap at the
    date line. Plain bounds are added first so the Parquet scan can skip row
    groups; the squared test then decides the boundary exactly.
    """
    r = float(region.half_width)
    lat, lon = F.col("latitude"), F.col("longitude")
    coarse = (
        (lat > region.centre_lat - r - 1e-9)
        & (lat < region.centre_lat + r + 1e-9)
        & (lon > region.centre_lon - r - 1e-9)
        & (lon < region.centre_lon + r + 1e-9)
    )
    dlat = lat - F.lit(region.centre_lat)
    dlon = lon - F.lit(region.centre_lon)
    exact = (dlat * dlat < F.lit(r * r)) & (dlon * dlon < F.lit(r * r))
    return stations.where(coarse & exact & ~F.isnan(lat) & ~F.isnan(lon))


def filter_unflagged_obs(obs: DataFrame) -> DataFrame:
    """Observations that passed every quality check (``qflag`` is NULL)."""
    return obs.where(F.col("qflag").isNull())


def semi_join_region_obs(obs: DataFrame, regional_stations: DataFrame) -> DataFrame:
    """Observations of regional stations only; never duplicates a row."""
    return obs.join(regional_stations.select("station_id"), "station_id", "left_semi")


def decode_elements(obs: DataFrame) -> DataFrame:
    """Route PRCP, TMIN and TMAX values to their own columns in mm and degrees."""
    return obs.select(
        "station_id",
        "obs_date",
        "element",
        *[decode_element("element", "value", code).alias(m) for m, code in ELEMENT_CODES.items()],
    )


def flag_weather_type(obs: DataFrame) -> DataFrame:
    """Mark weather-type observations with ``haswx`` = 'True'."""
    return obs.select("station_id", "obs_date", "element", is_weather_type("element").alias("haswx"))


def pivot_daily_weather(obs: DataFrame) -> DataFrame:
    """One row per (station_id, obs_date) with the largest decoded reading.

    Every group appears, even one holding only other elements (all measures
    NULL), so the elements are not filtered before grouping. Repeated rows and
    second readings resolve to the maximum. The aggregate runs partially on
    the map side, so a busy station never lands whole in one task.
    """
    return obs.groupBy("station_id", "obs_date").agg(
        *[F.max(decode_element("element", "value", code)).alias(m) for m, code in ELEMENT_CODES.items()]
    )


def sort_weather_by_date(daily: DataFrame) -> DataFrame:
    """Daily weather in ascending date, ties by station id (code point order)."""
    return daily.orderBy(F.col("obs_date").asc_nulls_first(), F.col("station_id").asc_nulls_first())


def parse_weather_dates(df: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Text dates next to the calendar date they name (NULL when malformed).

    Only exactly four, two and two digits joined by hyphens naming a real
    date parse; surrounding spaces, other layouts and impossible dates give
    NULL.
    """
    from dockweather.functions import parse_date_text

    return df.select(text_col, parse_date_text(text_col).alias("date"))
