"""Typed schemas of the three raw tables and the canonical column names."""

from __future__ import annotations

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# What a publisher's trip file says of a trip; the loader's own columns are not in it.
DELIVERED_TRIP = T.StructType([field for field in TRIPS.fields if field.name not in ("trip_id", "source_file", "loaded_at")])

WEATHER_STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gsn_flag", T.StringType()),
        T.StructField("hcn_crn_flag", T.StringType()),
        T.StructField("wmo_id", T.StringType()),
    ]
)

WEATHER_OBS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

WEATHER_DAILY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("tmin", T.DoubleType()),
        T.StructField("tmax", T.DoubleType()),
    ]
)

STATION_DAY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ride_station_id", T.LongType()),
        T.StructField("n_rides", T.LongType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("tmin", T.DoubleType()),
        T.StructField("tmax", T.DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIPS.fields]
MEASURES = ["prcp", "tmin", "tmax"]
