"""The whole study as one restartable application."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from dockweather.operators.weather import filter_region
from dockweather.params import DemandParams
from dockweather.plans.analysis import demand_analysis, read_coefficients
from dockweather.plans.concurrent import run_together
from dockweather.plans.exports import export_enriched_sample
from dockweather.plans.regional import refresh_weather_years
from dockweather.plans.reuse import materialize_or_reuse
from dockweather.sinks.manifest import PENDING, input_fingerprint, read_manifest, write_manifest


def end_to_end(
    spark: SparkSession,
    trips: DataFrame,
    stations: DataFrame,
    obs: DataFrame,
    out: str,
    params: DemandParams = DemandParams(),
    sample_fraction: float = 0.05,
    sample_seed: int = 7,
    fresh: bool = False,
) -> DataFrame:
    """Weather preparation, demand engineering, exports and analysis.

    Stages and their saved results under ``out``:

    1. ``weather/``: regional stations and daily weather per year, rebuilt
       only for years without a matching manifest;
    2. ``engineered/``: bridge, station-day, enriched trips and the quality
       report JSON, reused when their manifest matches;
    3. ``enriched_sample/``: a seeded 5% CSV sample of enriched trips;
    4. ``analysis/``: the daily series and the coefficient CSV.

    Every stage is skipped when its manifest matches the current parameters
    and inputs, so a second identical run recomputes nothing and returns
    the same coefficient rows. ``fresh`` recomputes everything.
    """
    stations_out = f"{out}/weather/stations"

    def station_list() -> None:
        fp_stations = input_fingerprint(spark, [stations], asdict(params.region))
        if fresh or read_manifest(spark, f"{stations_out}_manifest") != fp_stations:
            write_manifest(spark, f"{stations_out}_manifest", PENDING)
            filter_region(stations, params.region).write.mode("overwrite").parquet(stations_out)
            write_manifest(spark, f"{stations_out}_manifest", fp_stations)

    _, daily = run_together(
        station_list, lambda: refresh_weather_years(spark, stations, obs, f"{out}/weather", params.region, fresh)
    )

    _, _, reused = materialize_or_reuse(spark, trips, stations, obs, f"{out}/engineered", params, fresh, daily)

    fp_all = input_fingerprint(
        spark, [trips, stations, obs], {**asdict(params), "fraction": sample_fraction, "seed": sample_seed}
    )

    def sample() -> None:
        if fresh or not reused or read_manifest(spark, f"{out}/sample_manifest") != fp_all:
            write_manifest(spark, f"{out}/sample_manifest", PENDING)
            export_enriched_sample(spark, trips, spark.read.parquet(f"{out}/engineered/station_day").drop("n_rides"), f"{out}/enriched_sample", sample_fraction, sample_seed)
            write_manifest(spark, f"{out}/sample_manifest", fp_all)

    def analyse() -> None:
        if fresh or not reused or read_manifest(spark, f"{out}/analysis_manifest") != fp_all:
            write_manifest(spark, f"{out}/analysis_manifest", PENDING)
            station_day = spark.read.parquet(f"{out}/engineered/station_day")
            demand_analysis(spark, station_day, f"{out}/analysis")
            write_manifest(spark, f"{out}/analysis_manifest", fp_all)

    run_together(sample, analyse)
    return read_coefficients(spark, f"{out}/analysis")
