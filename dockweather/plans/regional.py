"""Regional stations and their daily weather from the raw catalogue."""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.operators.weather import (
    filter_region,
    filter_unflagged_obs,
    pivot_daily_weather,
    semi_join_region_obs,
)
from dockweather.params import RegionParams
from dockweather.sinks.manifest import PENDING, file_facts, fingerprint, read_manifest, write_manifest
from dockweather.sources.tables import observation_years

DAILY_COLUMNS = ["station_id", "obs_date", "prcp", "tmin", "tmax"]


def regional_weather(stations: DataFrame, obs: DataFrame, region: RegionParams = RegionParams()) -> DataFrame:
    """Daily precipitation and temperatures of the region's stations.

    One lazy plan: the region filter, the year and flag predicates (pushed
    to the observation scan), a semi join to regional stations, then the
    long-to-wide pivot. Returns ``station_id, obs_date, prcp, tmin, tmax``.
    """
    regional = filter_region(stations, region)
    kept = filter_unflagged_obs(observation_years(obs, region.years))
    return pivot_daily_weather(semi_join_region_obs(kept, regional))


def save_regional_weather(
    spark: SparkSession,
    stations: DataFrame,
    obs: DataFrame,
    out: str,
    region: RegionParams = RegionParams(),
) -> DataFrame:
    """Write the regional station list and the daily weather, one part per year.

    ``<out>/stations`` holds every catalogue column of the regional
    stations; ``<out>/daily`` is partitioned by ``year``. Returns the daily
    weather read back from storage.
    """
    filter_region(stations, region).write.mode("overwrite").parquet(f"{out}/stations")
    daily = regional_weather(stations, obs, region).withColumn("year", F.year("obs_date"))
    daily.write.mode("overwrite").partitionBy("year").parquet(f"{out}/daily")
    return spark.read.parquet(f"{out}/daily").select(*DAILY_COLUMNS)


def refresh_weather_years(
    spark: SparkSession,
    stations: DataFrame,
    obs: DataFrame,
    out: str,
    region: RegionParams = RegionParams(),
    fresh: bool = False,
) -> DataFrame:
    """Build and save daily regional weather only for years not yet saved.

    ``<out>/daily`` is partitioned by ``year``; ``<out>/manifests/<year>``
    records the fingerprint of the parameters and inputs each saved year was
    made with, and the generation tag its rows carry. A year is rebuilt when
    it has no matching manifest, or for every listed year when ``fresh``;
    only those year partitions are replaced (dynamic partition overwrite),
    other years stay untouched. The manifest is reset before and written
    after each rebuild, so a stopped run never leaves a partial year counted
    as saved, and a repeated run writes nothing. Reads keep only rows whose
    generation matches their year's manifest, so a rebuilt year that came
    out empty shows no stale rows. Returns the saved rows of the listed years.
    """
    years = sorted(set(int(y) for y in region.years))
    base = {"centre": [region.centre_lat, region.centre_lon], "half_width": region.half_width}
    facts = file_facts(spark, [stations, obs])
    saved = {y: _read_year_manifest(spark, f"{out}/manifests/{y}") for y in years}
    todo = [y for y in years if fresh or saved[y]["fingerprint"] != fingerprint(facts, {**base, "year": y})]
    if todo:
        generation = uuid.uuid4().hex
        for y in todo:
            write_manifest(spark, f"{out}/manifests/{y}", PENDING)
        part = RegionParams(region.centre_lat, region.centre_lon, region.half_width, tuple(todo))
        daily = regional_weather(stations, obs, part).withColumns(
            {"year": F.year("obs_date"), "generation": F.lit(generation)}
        )
        (
            daily.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(f"{out}/daily")
        )
        for y in todo:
            entry = {"fingerprint": fingerprint(facts, {**base, "year": y}), "generation": generation}
            write_manifest(spark, f"{out}/manifests/{y}", json.dumps(entry))
            saved[y] = entry
    current = reduce(
        lambda a, b: a | b,
        [(F.col("year") == y) & (F.col("generation") == saved[y]["generation"]) for y in years],
        F.lit(False),
    )
    try:
        rows = spark.read.parquet(f"{out}/daily")
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _DAILY_TYPES))
    return rows.where(F.col("year").isin(years) & current).select(*DAILY_COLUMNS)


_DAILY_TYPES = [("station_id", "string"), ("obs_date", "date"), ("prcp", "double"), ("tmin", "double"), ("tmax", "double")]


def _read_year_manifest(spark: SparkSession, path: str) -> dict:
    text = read_manifest(spark, path)
    if not text or text == PENDING:
        return {"fingerprint": None, "generation": None}
    return json.loads(text)
