"""Matching docks to weather stations in planar degrees, distributed.

Three exact operators, all built from grid equi-joins (no nested loops):

- ``radius_join``: every (dock, station) pair within the radius. Both sides
  get integer cells a quarter as wide as the radius, each dock is matched
  with the block of cells around its own, and the squared distance filters
  the candidates. Small cells spread a dense cluster over many join keys.
  ``cap_neighbours`` then keeps the nearest k per dock.
- ``nearest_within_radius``: the k nearest stations within the radius
  without listing all pairs, through a pyramid of grids (O(k) candidates per
  dock however dense the stations are). This builds the demand job's bridge.
- ``first_within_radius``: the k stations within the radius that come first
  in catalogue order, by searching growing prefixes of stored position.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockweather.session import checkpoint_dir

# Widening factor of a grid cell over the radius, so floating-point rounding
# cannot put two points within the radius a cell too far apart.
CELL_MARGIN = 1.0 + 1e-9
CELLS_PER_RADIUS = 4


def squared_radius(radius: float) -> float:
    """The double nearest to radius^2 taken in decimal (0.2 -> 0.04 exactly)."""
    return float(Decimal(repr(float(radius))) ** 2)


def _cells(lat: F.Column, lon: F.Column, size: float) -> tuple[F.Column, F.Column]:
    # floor, not an integer cast: longitudes are negative.
    return F.floor(lat / F.lit(size)), F.floor(lon / F.lit(size))


def radius_join(
    docks: DataFrame,
    stations: DataFrame,
    radius: float = 0.2,
    station_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Pair each dock with every station within ``radius`` planar degrees.

    ``docks`` has ``ride_station_id, start_latitude, start_longitude``;
    ``stations`` has ``station_id, latitude, longitude``. Returns
    ``ride_station_id, weather_station_id, dist2`` (plus ``station_cols``
    carried from the station side) for dist2 <= radius^2, boundary included.
    Docks or stations with a NULL or NaN coordinate never match.
    """
    size = float(radius) * CELL_MARGIN / CELLS_PER_RADIUS
    limit = squared_radius(radius)
    d = docks.where(
        F.col("start_latitude").isNotNull()
        & F.col("start_longitude").isNotNull()
        & ~F.isnan("start_latitude")
        & ~F.isnan("start_longitude")
    )
    s = stations.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )
    dlat_cell, dlon_cell = _cells(F.col("start_latitude"), F.col("start_longitude"), size)
    offsets = F.sequence(F.lit(-CELLS_PER_RADIUS), F.lit(CELLS_PER_RADIUS))
    d = (
        d.withColumn("_i", F.explode(offsets))
        .withColumn("_j", F.explode(offsets))
        .select(
            "ride_station_id",
            "start_latitude",
            "start_longitude",
            (dlat_cell + F.col("_i")).alias("cell_lat"),
            (dlon_cell + F.col("_j")).alias("cell_lon"),
        )
    )
    slat_cell, slon_cell = _cells(F.col("latitude"), F.col("longitude"), size)
    s = s.select(
        F.col("station_id").alias("weather_station_id"),
        "latitude",
        "longitude",
        *station_cols,
        slat_cell.alias("cell_lat"),
        slon_cell.alias("cell_lon"),
    )
    dlat = F.col("start_latitude") - F.col("latitude")
    dlon = F.col("start_longitude") - F.col("longitude")
    return (
        d.join(s, ["cell_lat", "cell_lon"])
        .withColumn("dist2", dlat * dlat + dlon * dlon)
        .where(F.col("dist2") <= F.lit(limit))
        .select("ride_station_id", "weather_station_id", "dist2", *station_cols)
    )


def cap_neighbours(pairs: DataFrame, cap: int = 20, order_by: list | None = None) -> DataFrame:
    """Keep at most ``cap`` pairs per dock and number them 1, 2, ...

    By default the nearest come first, ties by the smaller station id; pass
    ``order_by`` (columns of ``pairs``) to rank differently, for instance by
    catalogue position. A ``row_number() <= cap`` filter lets Spark apply a
    per-partition group limit before the shuffle, so a dock with very many
    candidates never sends them all to one task.
    """
    order = order_by or [F.col("dist2").asc(), F.col("weather_station_id").asc()]
    w = Window.partitionBy("ride_station_id").orderBy(*order)
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(cap))
        .select("ride_station_id", "weather_station_id", F.col("rank").cast("int").alias("rank"))
    )


def unmatched_docks(docks: DataFrame, pairs: DataFrame, trips: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Docks with no station within the radius, and their trip line counts.

    ``pairs`` may be the radius pairs or the capped bridge: a dock has a pair
    exactly when it has a bridge entry. Docks with NULL coordinates are
    included: they can match nothing, so their trips get no weather either.
    Line counts come from dock-day ``counts`` when given, else from ``trips``.
    """
    if counts is not None:
        lines = counts.groupBy("ride_station_id").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
    else:
        lines = trips.groupBy(F.col("start_station_id").alias("ride_station_id")).agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        docks.join(pairs.select("ride_station_id").distinct(), "ride_station_id", "left_anti")
        .join(lines, "ride_station_id", "left")
        .select("ride_station_id", "start_latitude", "start_longitude", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    )


def _clean_docks(docks: DataFrame) -> DataFrame:
    return docks.where(
        F.col("start_latitude").isNotNull()
        & F.col("start_longitude").isNotNull()
        & ~F.isnan("start_latitude")
        & ~F.isnan("start_longitude")
    ).select("ride_station_id", "start_latitude", "start_longitude")


def _clean_stations(stations: DataFrame) -> DataFrame:
    return stations.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    ).select(F.col("station_id").alias("weather_station_id"), "latitude", "longitude")


def nearest_within_radius(
    docks: DataFrame,
    stations: DataFrame,
    radius: float = 0.2,
    k: int = 20,
    levels: int = 16,
    places: int | None = None,
    others_only: bool = False,
) -> DataFrame:
    """The ``k`` nearest stations within ``radius`` of each dock, ranked 1..k.

    Returns ``ride_station_id, weather_station_id, dist2, rank`` and equals
    ``cap_neighbours(radius_join(...), k)`` (nearest first, ties by station
    id), but never lists all pairs within the radius: where stations are
    dense, a dock looks only at O(k) candidates.

    Stations are counted on a pyramid of grids whose cell side halves from
    slightly above ``radius`` over ``levels`` steps. For each dock the finest
    level whose 3 x 3 block around the dock holds at least ``k`` stations
    gives k real stations, hence an upper bound on the k-th nearest
    distance. The exact search then scans the 3 x 3 block at the finest level
    whose cells are at least that bound (or the radius) wide, which contains
    every station within the bound, and keeps the k nearest within the
    radius. Every step is an equi-join on (level, cell) or a grouped
    aggregate; the ranking uses a ``row_number() <= k`` group limit.

    With ``places`` squared distances are rounded to so many decimal places
    before they are compared, so equal ones tie however they were computed.
    With ``others_only`` a station is no neighbour of a dock with its own id,
    which joins a table of stations with itself.
    """
    limit = squared_radius(radius)
    rounding = 10.0**-places if places is not None else 0.0
    size0 = max(float(radius), (limit + rounding) ** 0.5) * CELL_MARGIN
    d = _clean_docks(docks)
    s = _clean_stations(stations)

    level_list = F.array(*[F.lit(i) for i in range(levels + 1)])
    cells = s.select(
        "weather_station_id", "latitude", "longitude", F.explode(level_list).alias("level")
    ).select(
        "weather_station_id",
        "latitude",
        "longitude",
        "level",
        F.floor(F.col("latitude") / (F.lit(size0) / F.pow(F.lit(2.0), F.col("level").cast("double")))).alias("cx"),
        F.floor(F.col("longitude") / (F.lit(size0) / F.pow(F.lit(2.0), F.col("level").cast("double")))).alias("cy"),
    )
    counts = cells.groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("n"))

    def around(frame: DataFrame, level_col: str) -> DataFrame:
        size = F.lit(size0) / F.pow(F.lit(2.0), F.col(level_col).cast("double"))
        offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        return frame.withColumn("_o", F.explode(offsets)).withColumns(
            {
                "cx": F.floor(F.col("start_latitude") / size) + F.col("_o.di"),
                "cy": F.floor(F.col("start_longitude") / size) + F.col("_o.dj"),
            }
        ).drop("_o")

    per_level = around(d.withColumn("level", F.explode(level_list)), "level")
    block = per_level.join(counts, ["level", "cx", "cy"]).groupBy("ride_station_id", "level").agg(F.sum("n").alias("n"))
    chosen = block.groupBy("ride_station_id").agg(F.max(F.when(F.col("n") >= k + int(others_only), F.col("level"))).alias("bound_level"))

    dist2 = (F.col("start_latitude") - F.col("latitude")) * (F.col("start_latitude") - F.col("latitude")) + (
        F.col("start_longitude") - F.col("longitude")
    ) * (F.col("start_longitude") - F.col("longitude"))
    if places is not None:
        dist2 = F.round(dist2, places)
    neighbour = F.col("weather_station_id") != F.col("ride_station_id") if others_only else F.lit(True)
    seeded = d.join(chosen.where(F.col("bound_level").isNotNull()), "ride_station_id").withColumnRenamed("bound_level", "level")
    near = (
        around(seeded, "level")
        .join(cells, ["level", "cx", "cy"])
        .where(neighbour)
        .select("ride_station_id", dist2.alias("dist2"), "weather_station_id")
    )
    kth = Window.partitionBy("ride_station_id").orderBy("dist2", "weather_station_id")
    bound = (
        near.withColumn("_r", F.row_number().over(kth))
        .where(F.col("_r") == int(k))
        .select("ride_station_id", F.col("dist2").alias("bound2"))
    )

    reach = d.join(bound, "ride_station_id", "left").withColumn(
        "reach2", F.least(F.coalesce(F.col("bound2"), F.lit(limit)), F.lit(limit))
    )
    # Finest level whose cell side still covers the search distance.
    distance = F.sqrt(F.col("reach2") + F.lit(rounding))
    wanted = F.floor(F.log2(F.lit(size0) / (distance * F.lit(CELL_MARGIN))))
    reach = reach.withColumn(
        "level",
        F.when(distance <= 0, F.lit(levels)).otherwise(F.least(F.greatest(wanted, F.lit(0)), F.lit(levels))).cast("int"),
    )
    found = (
        around(reach, "level")
        .join(cells, ["level", "cx", "cy"])
        .select("ride_station_id", "weather_station_id", dist2.alias("dist2"), "reach2")
        .where(neighbour & (F.col("dist2") <= F.col("reach2")))
    )
    w = Window.partitionBy("ride_station_id").orderBy(F.col("dist2").asc(), F.col("weather_station_id").asc())
    return (
        found.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("ride_station_id", "weather_station_id", "dist2", F.col("rank").cast("int").alias("rank"))
    )


def with_storage_position(stations: DataFrame, file_col: str = "catalog_file", row_col: str = "catalog_row") -> DataFrame:
    """Add ``position``: the row's 0-based place in the table as stored.

    Files are taken in path order and rows in file order. Per-file row
    counts (one row per file) give each file's offset; no global sort.
    """
    per_file = stations.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(file_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return stations.join(F.broadcast(offsets), file_col).withColumn(
        "position", (F.col("_off") + F.col(row_col)).cast("bigint")
    ).drop("_off")


def first_within_radius(
    docks: DataFrame, stations: DataFrame, radius: float = 0.2, k: int = 20, first_batch: int | None = None, growth: int = 8
) -> DataFrame:
    """Per dock, the ``k`` stations within ``radius`` that come first by ``position``.

    ``stations`` has ``station_id, latitude, longitude, position`` (unique
    positions). Equals capping all pairs within the radius by position, but
    examines stations in growing position prefixes: a round joins the
    still-open docks to stations with ``position < T`` in their 3 x 3 grid
    block. A dock is settled once it has ``k`` matches below ``T`` (no later
    station can precede them) or once ``T`` passes the last position; ``T``
    then grows by ``growth``. Work per dock stays near O(k) where stations
    are dense. The open-dock table is checkpointed each round.
    """
    size = float(radius) * CELL_MARGIN
    limit = squared_radius(radius)
    spark = docks.sparkSession
    checkpoint_dir(spark)
    d = _clean_docks(docks)
    s = stations.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    ).select(
        F.col("station_id").alias("weather_station_id"),
        "latitude",
        "longitude",
        "position",
        F.floor(F.col("latitude") / F.lit(size)).alias("cx"),
        F.floor(F.col("longitude") / F.lit(size)).alias("cy"),
    )
    last = s.agg(F.max("position")).first()[0]
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    dist2 = (F.col("start_latitude") - F.col("latitude")) * (F.col("start_latitude") - F.col("latitude")) + (
        F.col("start_longitude") - F.col("longitude")
    ) * (F.col("start_longitude") - F.col("longitude"))
    order = Window.partitionBy("ride_station_id").orderBy("position")
    settled = []
    open_docks = d.checkpoint(eager=True)
    threshold = int(first_batch or 16 * k)
    while last is not None:
        final = threshold > last
        found = (
            open_docks.withColumn("_o", F.explode(offsets))
            .select(
                "ride_station_id",
                "start_latitude",
                "start_longitude",
                (F.floor(F.col("start_latitude") / F.lit(size)) + F.col("_o.di")).alias("cx"),
                (F.floor(F.col("start_longitude") / F.lit(size)) + F.col("_o.dj")).alias("cy"),
            )
            .join(s.where(F.col("position") < F.lit(threshold)), ["cx", "cy"])
            .where(dist2 <= F.lit(limit))
            .select("ride_station_id", "weather_station_id", "position", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= int(k))
            .checkpoint(eager=True)
        )
        if final:
            settled.append(found)
            break
        done = found.groupBy("ride_station_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= int(k))
        settled.append(found.join(done.select("ride_station_id"), "ride_station_id", "left_semi"))
        open_docks = open_docks.join(done.select("ride_station_id"), "ride_station_id", "left_anti").checkpoint(eager=True)
        if open_docks.isEmpty():
            break
        threshold *= int(growth)
    if not settled:
        return spark.createDataFrame([], "ride_station_id bigint, weather_station_id string, rank int")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("ride_station_id", "weather_station_id", F.col("rank").cast("int").alias("rank"))
