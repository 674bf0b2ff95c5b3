"""Readers: the raw tables, header-bound CSV drops, ZIP archives and shards."""

from dockweather.sources.tables import (
    read_observation_years,
    read_station_catalog,
    read_table,
    read_trips,
    read_weather_obs,
    read_weather_stations,
)

__all__ = [
    "read_observation_years",
    "read_station_catalog",
    "read_table",
    "read_trips",
    "read_weather_obs",
    "read_weather_stations",
]
