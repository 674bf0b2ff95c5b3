"""Save the demand job's results once and reuse them on later runs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from dockweather.operators.rides import sample_trips
from dockweather.params import DemandParams
from dockweather.plans.demand import run_weather_demand
from dockweather.sinks.manifest import PENDING, input_fingerprint, read_manifest, write_manifest


def materialize_or_reuse(
    spark: SparkSession,
    trips: DataFrame,
    stations: DataFrame,
    obs: DataFrame,
    out: str,
    params: DemandParams = DemandParams(),
    fresh: bool = False,
    daily: DataFrame | None = None,
    ride_fraction: float = 1.0,
    ride_seed: int = 7,
) -> tuple[DataFrame, DataFrame, bool]:
    """Station-day and enriched trips, computed once and then read back.

    Saved results count only when ``<out>/manifest`` holds the fingerprint of
    the current parameters and input files; the manifest is reset before a
    recomputation and written after every table has committed, so a stopped
    run leaves nothing that counts as complete. ``fresh`` always recomputes
    and replaces. With a ``ride_fraction`` below 1 only a seeded sample of the trip
    lines counts (see ``sample_trips``). Returns (station_day, enriched_trips, reused).
    """
    sampling = {"ride_fraction": ride_fraction, "ride_seed": ride_seed} if ride_fraction < 1 else {}
    fp = input_fingerprint(spark, [trips, stations, obs], asdict(params) | sampling)
    manifest = f"{out}/manifest"
    if not fresh and read_manifest(spark, manifest) == fp:
        return spark.read.parquet(f"{out}/station_day"), spark.read.parquet(f"{out}/enriched_trips"), True
    write_manifest(spark, manifest, PENDING)
    if sampling:
        trips = sample_trips(trips, ride_fraction, ride_seed)
    result = run_weather_demand(spark, trips, stations, obs, out, params, daily)
    write_manifest(spark, manifest, fp)
    return result.station_day, result.enriched_trips, False
