"""How many bicycles and free places a dock needs to get through a day without restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockweather.functions import epoch_seconds
from dockweather.operators.rides import dedupe_trips

DAY = 86400


def dock_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and the extremes of each dock's balance per calendar day.

    A trip takes a bicycle from its start dock and later brings one to its end
    dock, maybe on the next day. Half a trip without a dock or a valid time is left
    out, the other half counts. Repeated lines count once. The balance starts each
    day at 0; ``bikes_needed`` is how far it falls below that, ``places_needed`` how
    far it rises above.

    Moves are summed per second first, so even the busiest dock's day is at most
    86,400 rows when its running balance is taken.
    """
    halves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), epoch_seconds("starttime").alias("second"), F.lit(1).alias("left"), F.lit(0).alias("came")),
        F.struct(F.col("end_station_id").alias("station_id"), epoch_seconds("stoptime").alias("second"), F.lit(0).alias("left"), F.lit(1).alias("came")),
    )
    trips = dedupe_trips(trips.select("trip_id", "start_station_id", "starttime", "end_station_id", "stoptime"))
    moves = trips.select(F.inline(halves)).where("station_id IS NOT NULL AND second IS NOT NULL")
    seconds = moves.groupBy("station_id", "second").agg(F.sum("left").alias("left"), F.sum("came").alias("came"))
    seconds = seconds.withColumn("date", F.date_from_unix_date(F.floor(F.col("second") / DAY).cast("int")))
    so_far = Window.partitionBy("date", "station_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    balance = seconds.withColumn("balance", F.sum(F.col("came") - F.col("left")).over(so_far))
    return balance.groupBy("date", "station_id").agg(
        F.sum("left").alias("n_departures"),
        F.sum("came").alias("n_arrivals"),
        F.greatest(-F.min("balance"), F.lit(0)).cast("long").alias("bikes_needed"),
        F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("places_needed"),
    )
