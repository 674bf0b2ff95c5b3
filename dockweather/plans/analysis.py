"""Demand analysis: daily series and the penalised Poisson weather effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.operators import model, studies
from dockweather.operators.rides import station_day_counts
from dockweather.sinks.csv import write_csv


def fit_weather_effects(station_day: DataFrame) -> DataFrame:
    """Fit the model on dock-days with a date; returns (feature, coef) rows."""
    return model.fit_poisson(model.training_rows(station_day))


def weather_effects_by_usertype(trips: DataFrame, station_day: DataFrame, usertypes: list[str]) -> DataFrame:
    """Fit the model to each user type's rides alone; returns (usertype, feature, rate_ratio).

    A dock-day's weather is that of ``station_day``, whoever rode. A user type
    without dock-days gives no rows, one without rides NULL ratios.
    """
    weather = station_day.select(F.col("date").alias("_d"), F.col("ride_station_id").alias("_s"), "prcp", "tmin", "tmax")
    results = trips.sparkSession.createDataFrame([], "usertype string, feature string, rate_ratio double")
    for usertype in usertypes:
        counts = station_day_counts(trips.where(F.col("usertype") == usertype)).where("date IS NOT NULL")
        same = (F.col("date") == F.col("_d")) & F.col("ride_station_id").eqNullSafe(F.col("_s"))
        own = counts.join(weather, same, "left").drop("_d", "_s").checkpoint()
        rides = own.agg(F.count("*"), F.sum("n_rides")).first()
        if rides[1]:
            fitted = fit_weather_effects(own).where(F.col("feature").isin("is_weekday", "precipitation"))
            rows = fitted.select(F.lit(usertype).alias("usertype"), "feature", F.exp("coef").alias("rate_ratio"))
        else:
            features = F.explode(F.array(F.lit("is_weekday"), F.lit("precipitation"))).alias("feature")
            rows = own.limit(1).select(F.lit(usertype).alias("usertype"), features, F.lit(None).cast("double").alias("rate_ratio"))
        results = results.union(rows)
    return results


def demand_analysis(spark: SparkSession, station_day: DataFrame, out: str) -> DataFrame:
    """Daily series and rate ratios of the weekday and precipitation flags.

    Writes ``<out>/daily_series`` (Parquet) and ``<out>/coefficients`` (CSV
    with a header) and returns the two coefficient rows read back.
    """
    studies.daily_demand_series(station_day).write.mode("overwrite").parquet(f"{out}/daily_series")
    ratios = model.rate_ratio_report(fit_weather_effects(station_day))
    write_csv(ratios.coalesce(1), f"{out}/coefficients")
    return read_coefficients(spark, out)


def read_coefficients(spark: SparkSession, out: str) -> DataFrame:
    """The saved coefficient rows (feature, coef, exp)."""
    raw = spark.read.option("header", True).schema("feature string, coef string, exp string").csv(f"{out}/coefficients")
    return raw.select("feature", F.col("coef").cast("double"), F.col("exp").cast("double"))
