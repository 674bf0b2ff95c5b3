"""Command line: run one job over a folder of tables and save its result.

    python -m dockweather weather_demand_table /data/bikes /data/out/station_day
    python -m dockweather study /data/bikes /data/out --years 2013 2014 --radius 0.3
    python -m dockweather demand /data/bikes /data/out --half-width 0.15 --cap 5 --ride-fraction 0.1
    python -m dockweather --list

``study`` runs everything from raw tables to coefficients with your own
settings and saves each stage in the output folder; ``demand`` stops at the rides
and weather per dock and day. A second run with the same settings reuses what is
there; ``--fresh`` computes it anew. All other jobs use the default settings. The result is written as Parquet (``--format csv`` for header-first CSV).
The session is taken from the environment (``spark-submit`` settings); it
must name ``spark.checkpoint.dir`` for jobs that save intermediate results.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from dockweather import jobs
from dockweather.params import DemandParams, RegionParams
from dockweather.plans.end_to_end import end_to_end
from dockweather.plans.reuse import materialize_or_reuse
from dockweather.session import RECOMMENDED_CONF
from dockweather.sinks.csv import write_csv
from dockweather.sources import tables



def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def add_settings(parser: argparse.ArgumentParser) -> None:
    """Settings of study and demand; one that isn't given stays out of the parsed arguments."""
    group = parser.add_argument_group("settings of study and demand", argument_default=argparse.SUPPRESS)
    group.add_argument("--years", type=int, nargs="+", help="weather years to keep")
    group.add_argument("--half-width", type=float, help="half the side of the region, in degrees")
    group.add_argument("--radius", type=float, help="how far a dock's weather stations may be, in degrees")
    group.add_argument("--cap", type=int, help="most weather stations per dock")
    group.add_argument("--sample-fraction", type=float, help="study: share of trips in the CSV sample")
    group.add_argument("--sample-seed", type=int, help="study: seed of the CSV sample")
    group.add_argument("--ride-fraction", type=float, help="demand: share of trip lines that count")
    group.add_argument("--ride-seed", type=int, help="demand: seed of that share")
    group.add_argument("--fresh", action="store_true", help="compute saved stages anew")


def _inputs_and_params(spark: SparkSession, folder: str, settings: dict) -> tuple[list[DataFrame], DemandParams, dict]:
    """The tables, the settings that define regional weather and neighbours, and the other settings."""
    settings = dict(settings)
    region = {name: settings.pop(name) for name in ("years", "half_width") if name in settings}
    if "years" in region:
        region["years"] = tuple(sorted(set(region["years"])))
    matching = {name: settings.pop(name) for name in ("radius", "cap") if name in settings}
    inputs = [read(spark, folder) for read in (tables.read_trips, tables.read_weather_stations, tables.read_weather_obs)]
    return inputs, DemandParams(region=RegionParams(**region), **matching), settings


def run_study(spark: SparkSession, folder: str, out: str, settings: dict) -> DataFrame:
    """Run the whole study with ``settings``; returns the coefficients."""
    inputs, params, others = _inputs_and_params(spark, folder, settings)
    return end_to_end(spark, *inputs, out, params, **others)


def run_demand(spark: SparkSession, folder: str, out: str, settings: dict) -> DataFrame:
    """Save rides and weather per dock and day with ``settings``; returns them."""
    inputs, params, others = _inputs_and_params(spark, folder, settings)
    return materialize_or_reuse(spark, *inputs, out, params, **others)[0]


WITH_SETTINGS = {"study": (run_study, {"ride_fraction", "ride_seed"}), "demand": (run_demand, {"sample_fraction", "sample_seed"})}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dockweather", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    add_settings(parser)
    args = parser.parse_args(argv)
    settings = {name: value for name, value in vars(args).items() if name not in ("job", "folder", "out", "format", "list")}
    names = available()
    if args.list or not args.job:
        for name, fn in sorted({**names, **{name: run for name, (run, _) in WITH_SETTINGS.items()}}.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in (*names, *WITH_SETTINGS) or not args.folder or not args.out:
        parser.error("give a job from --list, an input folder and an output path")
    run, foreign = WITH_SETTINGS.get(args.job, (None, settings.keys()))
    if settings.keys() & foreign:
        parser.error(f"{args.job} doesn't take {', '.join(sorted(settings.keys() & foreign))}")
    builder = SparkSession.builder.appName(f"dockweather-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if run:
        run(spark, args.folder, args.out, settings).show(truncate=False)
        return 0
    result = names[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
