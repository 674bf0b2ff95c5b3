"""Hand-sized tables with exact binary coordinates for boundary cases.

Centre (40, -74), half-width 3, radius 0.25, cap 2. W1 lies exactly on dock
1's radius, W2 and W3 tie, W4 is outside the circle and W5 on the region's
edge. Dock 2 has no neighbour.
"""

import datetime as dt

from pyspark.sql import functions as F

from dockweather import schemas
from dockweather.params import DemandParams, RegionParams

PARAMS = DemandParams(region=RegionParams(40.0, -74.0, 3.0, (2024,)), radius=0.25, cap=2)

STATIONS = [
    ("W1", 40.25, -74.0),
    ("W2", 40.0, -73.875),
    ("W3", 40.125, -74.0),
    ("W4", 40.25, -73.75),
    ("W5", 43.0, -74.0),
]

OBS = [
    ("W1", "2024-01-05", "PRCP", 100, None),
    ("W2", "2024-01-05", "PRCP", 20, None),
    ("W2", "2024-01-05", "PRCP", 40, None),
    ("W2", "2024-01-05", "TMIN", -10, None),
    ("W2", "2024-01-05", "TMAX", 50, None),
    ("W3", "2024-01-05", "PRCP", 0, None),
    ("W3", "2024-01-05", "TMAX", 999, "X"),
    ("W2", "2024-01-06", "PRCP", 0, None),
    ("W3", "2024-01-06", "WT01", 1, None),
    ("W4", "2024-01-05", "PRCP", -5, None),
    ("W4", "2024-01-05", "TMIN", 80, None),
    ("W4", "2024-01-05", "TMAX", 30, None),
    ("W5", "2024-01-05", "PRCP", 500, None),
]

# trip_id, duration, start, stop, dock, lat, lon, gender
TRIPS = [
    (1, 600, "2024-01-05 08:00:00", "2024-01-05 08:10:00", 1, 40.0, -74.0, 1),
    (2, 1200, "2024-01-05 23:50:00", "2024-01-06 00:10:00", 1, 40.0, -74.0, 0),
    (3, 300, "2024-01-05 09:00:00", "2024-01-05 09:05:05", 1, 40.0, -74.0, None),
    (4, 60, "2024-01-06 10:00:00", "2024-01-06 10:01:00", 1, 40.0, -74.0, 2),
    (5, 60, "2024-01-07 10:00:00", "2024-01-07 10:01:00", 1, 40.0, -74.0, 1),
    (6, 60, "2024-01-05 10:00:00", "2024-01-05 10:01:00", 2, 42.0, -72.0, 1),
]


def stations(spark):
    rows = [(s, la, lo, 10.0, "NY", f"PLACE {s}", None, None, None) for s, la, lo in STATIONS]
    return spark.createDataFrame(rows, schemas.WEATHER_STATIONS)


def obs(spark):
    rows = [(s, dt.date.fromisoformat(d), e, v, None, q, "7", None) for s, d, e, v, q in OBS]
    return spark.createDataFrame(rows, schemas.WEATHER_OBS)


def trips(spark):
    rows = [
        (i, du, st, sp, dock, f"Dock {dock}", la, lo, dock, f"Dock {dock}", la, lo, 100 + i, "Subscriber", 1980, g, "tripdata_202401.csv", dt.datetime(2024, 2, 3))
        for i, du, st, sp, dock, la, lo, g in TRIPS
    ]
    df = spark.createDataFrame(rows, "trip_id long, tripduration long, starttime string, stoptime string, start_station_id long, start_station_name string, start_station_latitude double, start_station_longitude double, end_station_id long, end_station_name string, end_station_latitude double, end_station_longitude double, bikeid long, usertype string, birth_year int, gender int, source_file string, loaded_at timestamp")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRIPS.fields])
