"""The dock-day demand job: neighbours, averaged weather and ride counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.functions.times import year_first
from dockweather.operators.enrich import enrich_trips, station_day_from_counts
from dockweather.operators.quality import full_report
from dockweather.operators.quality import ride_quality_from_counts, ride_rules
from dockweather.operators.rides import split_trip_summary, summary_rule_counts, trip_summary
from dockweather.session import checkpoint_dir
from dockweather.operators.spatial import nearest_within_radius, radius_join
from dockweather.operators.weather import filter_region
from dockweather.params import DemandParams
from dockweather.plans.concurrent import run_together
from dockweather.plans.regional import regional_weather
from dockweather.sinks.quality_json import write_quality_json
from dockweather.sources.archives import archive_members
from dockweather.sources.records import save_delivered_trips

STATION_DAY_COLUMNS = ["date", "ride_station_id", "n_rides", "prcp", "tmin", "tmax"]


@dataclass
class DemandOutputs:
    """Written results of one demand run, read back from storage."""

    bridge: DataFrame
    station_day: DataFrame
    enriched_trips: DataFrame
    quality_report: DataFrame


class DemandFrames:
    """Intermediate tables of one demand run.

    The trip summary (dock-day counts, dock positions and, with
    ``with_profile``, the trip-rule counts of the ride profile) is
    checkpointed on construction: the trips are read once for all of them. ``daily`` and ``bridge`` are
    checkpointed on first use, so every later consumer reads the stored
    table instead of scanning observations or re-running the neighbour
    search; ``daily_plan`` and ``bridge_plan`` are the same tables as
    unmaterialised plans, for callers that write them anyway. ``pairs``
    (all pairs within the radius) is only computed when asked for. Without
    ``with_profile`` no quality rule is evaluated and ``ride_profile`` is None.
    """

    def __init__(
        self,
        trips: DataFrame,
        stations: DataFrame,
        obs: DataFrame,
        params: DemandParams = DemandParams(),
        with_profile: bool = False,
    ):
        checkpoint_dir(trips.sparkSession)
        self.regional_stations = filter_region(stations, params.region)
        self.daily_plan = regional_weather(stations, obs, params.region)
        rules = ride_rules() if with_profile else {}
        summary = trip_summary(trips, params.count_col, rules).checkpoint(eager=True)
        self.counts, positions = split_trip_summary(summary)
        self.ride_profile = ride_quality_from_counts(summary_rule_counts(summary, len(rules))) if with_profile else None
        self.docks = positions.select(
            "ride_station_id", F.col("k.a").alias("start_latitude"), F.col("k.o").alias("start_longitude")
        )
        self.pairs = radius_join(self.docks, self.regional_stations, params.radius)
        self.bridge_plan = nearest_within_radius(self.docks, self.regional_stations, params.radius, params.cap).select(
            "ride_station_id", "weather_station_id", "rank"
        )

    @cached_property
    def daily(self) -> DataFrame:
        return self.daily_plan.checkpoint(eager=True)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.bridge_plan.checkpoint(eager=True)


def demand_frames(
    trips: DataFrame,
    stations: DataFrame,
    obs: DataFrame,
    params: DemandParams = DemandParams(),
    with_profile: bool = False,
) -> DemandFrames:
    """Build the regional weather, dock positions and dock-station bridge.

    The bridge comes from ``nearest_within_radius``, which never lists every
    station within the radius. The trip lines are read once: one
    grouping-sets aggregate yields the dock-day counts and the dock
    positions, and that small summary is checkpointed (to
    ``spark.checkpoint.dir``) so every later use reads it instead of the
    trips. This runs one Spark job when called; see ``DemandFrames``.
    """
    return DemandFrames(trips, stations, obs, params, with_profile)


def weather_demand(trips: DataFrame, stations: DataFrame, obs: DataFrame, params: DemandParams = DemandParams()) -> DataFrame:
    """Rides per dock and day with the average weather of its nearest stations.

    Returns ``date, ride_station_id, n_rides, prcp, tmin, tmax``: one row per
    (date, start dock) having trip lines, NULL keys grouping as values.
    ``n_rides`` counts lines with a known gender; the measures average the
    daily readings of the dock's ``cap`` nearest regional stations within
    ``radius``, each skipping NULLs.
    """
    return weather_demand_from(demand_frames(trips, stations, obs, params))


def weather_demand_from(f: DemandFrames) -> DataFrame:
    """The dock-day demand table of already built ``DemandFrames``.

    Uses the bridge and daily weather as plans: each appears once here, so
    materialising them would only add a job.
    """
    return station_day_from_counts(f.counts, f.bridge_plan, f.daily_plan).select(*STATION_DAY_COLUMNS)


def demand_from_archives(
    spark: SparkSession, folder: str, stations: DataFrame, obs: DataFrame, out: str, params: DemandParams = DemandParams()
) -> DataFrame:
    """``weather_demand`` from the publisher's ZIP archives of trip files in ``folder``.

    The typed trips, cut records and rejected files are saved under ``out`` (see
    ``save_delivered_trips``). Start times may also be written
    ``MM/dd/yyyy HH:mm:ss``.
    """
    trips = save_delivered_trips(archive_members(spark, folder), out)
    return weather_demand(trips.withColumn("starttime", year_first("starttime")), stations, obs, params)


def run_weather_demand(
    spark: SparkSession,
    trips: DataFrame,
    stations: DataFrame,
    obs: DataFrame,
    out: str,
    params: DemandParams = DemandParams(),
    daily: DataFrame | None = None,
) -> DemandOutputs:
    """The demand engineering job: write bridge, station-day, enriched trips, report.

    Stages are written in dependency order and later stages read the
    written tables back, which cuts lineage (a lost executor recomputes from
    the last written table, not from the raw inputs) and shares each result
    between its consumers; independent writes of a stage run as concurrent
    jobs:

    - ``<out>/bridge``: dock-to-station bridge with ranks;
    - ``<out>/station_day``: rides and averaged weather per dock-day;
    - ``<out>/enriched_trips``: every trip line with times, date and weather;
    - ``<out>/quality_report.json``: the three-section quality report.

    ``daily`` may pass regional daily weather saved by an earlier stage;
    otherwise it is computed from the raw observations and written to
    ``<out>/daily_weather``.
    """
    f = demand_frames(trips, stations, obs, params, with_profile=True)
    steps = [lambda: f.bridge_plan.write.mode("overwrite").parquet(f"{out}/bridge")]
    if daily is None:
        steps.append(lambda: f.daily_plan.write.mode("overwrite").parquet(f"{out}/daily_weather"))
    run_together(*steps)
    if daily is None:
        daily = spark.read.parquet(f"{out}/daily_weather")
    bridge = spark.read.parquet(f"{out}/bridge")
    station_day_from_counts(f.counts, bridge, daily).select(*STATION_DAY_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/station_day"
    )
    sd = spark.read.parquet(f"{out}/station_day")
    report = full_report(trips, daily, f.docks, bridge, f.counts.select("date").distinct(), f.ride_profile)
    run_together(
        lambda: enrich_trips(trips, sd).write.mode("overwrite").parquet(f"{out}/enriched_trips"),
        lambda: write_quality_json(report, f"{out}/quality_report.json"),
    )
    return DemandOutputs(
        bridge=bridge,
        station_day=sd,
        enriched_trips=spark.read.parquet(f"{out}/enriched_trips"),
        quality_report=report,
    )
