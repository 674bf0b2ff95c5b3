"""Column functions on hand-built rows, including malformed text."""

import datetime as dt

from pyspark.sql import functions as F

from dockweather.functions import (
    decode_element,
    epoch_seconds,
    is_precipitation,
    is_weather_type,
    is_weekday,
    parse_date_text,
    ride_date,
    text_day_above_31,
    text_month_above_12,
    unparseable_timestamp,
)

TIMES = [
    ("2013-07-01 00:01:16", 1372636876, dt.date(2013, 7, 1)),
    ("1970-01-01 00:00:00", 0, dt.date(1970, 1, 1)),
    ("2014-03-09 02:30:00", 1394332200, dt.date(2014, 3, 9)),
    ("2013-07-01 00:01:16.5", None, None),
    ("2014-02-30 10:00:00", None, None),
    ("2013-13-07 10:00:00", None, None),
    ("2013-08-32 10:00:00", None, None),
    (" 2013-07-01 00:01:16", None, None),
    ("2013-07-01 00:01:16 ", None, None),
    ("7/1/2013 08:16:22", None, None),
    ("2013-07-01 24:00:00", None, None),
    ("2013-7-01 00:01:16", None, None),
    ("", None, None),
    (None, None, None),
]


def test_trip_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "s string")
    got = df.select(epoch_seconds("s").alias("e"), ride_date("s").alias("d")).collect()
    assert [(r.e, r.d) for r in got] == [(e, d) for _, e, d in TIMES]


def test_every_day_text_parses_as_the_calendar_says(spark):
    def day(year, month, number):
        try:
            return dt.date(year, month, number)
        except ValueError:
            return None

    parts = [(y, m, d) for y in (1, 1500, 1582, 1900, 1969, 2000, 2014, 2016, 9999) for m in range(14) for d in range(33)]
    want = {f"{y:04d}-{m:02d}-{d:02d} 23:59:58": day(y, m, d) for y, m, d in parts}
    got = spark.createDataFrame([(text,) for text in want], "s string").select("s", ride_date("s").alias("d"), epoch_seconds("s").alias("e")).collect()
    assert {r.s: r.d for r in got} == want
    assert all(r.e == (None if r.d is None else (r.d - dt.date(1970, 1, 1)).days * 86400 + 86398) for r in got)


def test_epoch_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2014-03-09 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(epoch_seconds("s")).first()[0] == 1394332200
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_date_checks(spark):
    rows = ["2013-13-07 10:00:00", "2013-08-32 10:00:00", "2014-02-30 10:00:00", "7/1/2013 08:16:22", None, "2013-07-01 00:00:00.1"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = df.select(
        text_month_above_12("s").alias("m"), text_day_above_31("s").alias("d"), unparseable_timestamp("s").alias("u")
    ).collect()
    assert [r.m for r in got] == [True, False, False, False, None, False]
    assert [r.d for r in got] == [False, True, False, False, None, False]
    assert [r.u for r in got] == [True, True, True, True, False, True]


def test_parse_date_text(spark):
    rows = ["2013-01-05", "2013-13-01", "2013-01-32", "2013-02-30", "2016-02-29", "2013-1-5", " 2013-01-05", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [dt.date(2013, 1, 5), None, None, None, dt.date(2016, 2, 29), None, None, None, None]


def test_flags(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 5), 0.0), (dt.date(2024, 1, 6), -0.0), (dt.date(2024, 1, 7), None), (None, -1.0), (dt.date(2024, 1, 8), float("nan"))],
        "d date, p double",
    )
    got = df.select(is_weekday("d").alias("w"), is_precipitation("p").alias("r"), is_precipitation("p", False).alias("r0")).collect()
    assert [r.w for r in got] == [True, False, False, False, True]
    assert [r.r for r in got] == [False, False, True, True, True]
    assert [r.r0 for r in got] == [False, False, False, True, True]


def test_element_decoding(spark):
    df = spark.createDataFrame([("PRCP", 25), ("prcp", 25), ("TMAX", -31), ("WT01", 1), ("WTX", 1), (" WT01", 1)], "e string, v bigint")
    got = df.select(decode_element("e", "v", "PRCP").alias("p"), decode_element("e", "v", "TMAX").alias("t"), is_weather_type("e").alias("w")).collect()
    assert [r.p for r in got] == [2.5, None, None, None, None, None]
    assert [r.t for r in got] == [None, None, -3.1, None, None, None]
    assert [r.w for r in got] == [None, None, None, "True", "True", None]


def test_cluster_sizing():
    from dockweather.session import cluster_conf, suggested_shuffle_partitions

    assert suggested_shuffle_partitions(10) == 200
    assert suggested_shuffle_partitions(100 * 1024**4) == 409600
    conf = cluster_conf(100 * 1024**4)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "409600"


def test_mean_of_tenths_is_exact_in_any_order(spark):
    from dockweather.functions import mean_of_tenths

    values = [0.3, -0.1, -0.2, None]
    for parts in (1, 3, 4):
        df = spark.createDataFrame([(v,) for v in values], "p double").repartition(parts)
        assert df.agg(mean_of_tenths("p")).first()[0] == 0.0
    df = spark.createDataFrame([(9.5,), (10.5,)], "t double")
    assert df.agg(mean_of_tenths("t")).first()[0] == 10.0
    assert spark.createDataFrame([(None,)], "p double").agg(mean_of_tenths("p")).first()[0] is None


def test_trip_time_parsing_matches_python_datetime(spark):
    import random

    from dockweather.functions import epoch_seconds, ride_date

    rng = random.Random(5)
    texts = []
    for _ in range(400):
        y, mo, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
    epoch = dt.datetime(1970, 1, 1)

    def expected(text):
        try:
            value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None, None
        return int((value - epoch).total_seconds()), value.date()

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.e, r.d) for r in df.select(epoch_seconds("s").alias("e"), ride_date("s").alias("d")).collect()]
    assert got == [expected(t) for t in texts]
    assert sum(e is None for e, _ in got) > 50 and sum(e is not None for e, _ in got) > 50


def test_time_text_with_a_line_break_is_not_a_time(spark):
    row = spark.range(1).select(epoch_seconds(F.lit("2013-07-01 10:00:00\n")), parse_date_text(F.lit("2013-07-01\n"))).first()
    assert tuple(row) == (None, None)
