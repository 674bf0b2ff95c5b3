"""Readers over files the tests write: reordered CSV headers, ZIP archives, shards."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from dockweather import schemas
from dockweather.sources import archives, csv_files, shards
from tests import hand_tables as H

HEADER = [f.name for f in schemas.TRIPS.fields]


def _lines(spark, columns):
    rows = H.trips(spark).withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss")).collect()
    out = [",".join(columns)]
    for r in rows:
        out.append(",".join("" if r[c] is None else str(r[c]) for c in columns))
    return "\n".join(out) + "\n"


def test_csv_binds_by_header_name(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as fh:
        fh.write(_lines(spark, HEADER))
    with open(os.path.join(scratch, "b.csv"), "w") as fh:
        fh.write(_lines(spark, HEADER[::-1]))
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("not,a,trip,file\n")
    got = csv_files.ingest_trip_files(spark, scratch)
    want = H.trips(spark).unionAll(H.trips(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_keeps_text_exactly_and_nulls_bad_fields(spark, scratch):
    # Made-up delivery lines with a trailing space, a bad number and a missing field.
    text = ",".join(HEADER) + "\n" + ",".join(
        ["1", "abc", "2024-01-05 08:00:00", "", "7", "Oak St ", "40.5", "-74", "", "", "", "", "3", "Customer", "", "", "f.csv", "2024-02-03 00:00:00"]
    ) + "\n"
    with open(os.path.join(scratch, "f.csv"), "w") as fh:
        fh.write(text)
    r = csv_files.ingest_trip_files(spark, scratch).first()
    assert r.tripduration is None and r.stoptime is None and r.start_station_name == "Oak St "
    assert r.start_station_latitude == 40.5 and r.gender is None


def test_csv_rejects_missing_column_naming_file(spark, scratch):
    with open(os.path.join(scratch, "good.csv"), "w") as fh:
        fh.write(_lines(spark, HEADER))
    with open(os.path.join(scratch, "bad.csv"), "w") as fh:
        fh.write(_lines(spark, [c for c in HEADER if c != "gender"]))
    with pytest.raises(csv_files.HeaderError, match="bad.csv"):
        csv_files.ingest_trip_files(spark, scratch)


def test_weather_daily_files_skip_station_list(spark, scratch):
    with open(os.path.join(scratch, "weather_2024.csv"), "w") as fh:
        fh.write("obs_date,station_id,prcp,tmin,tmax\n2024-01-05,W1,1.5,,3\n2024-13-01,W2,,,\n")
    with open(os.path.join(scratch, "stations_roi.csv"), "w") as fh:
        fh.write("station_id,latitude,longitude\nW1,40,-74\n")
    got = sorted(map(tuple, csv_files.ingest_weather_daily_files(spark, scratch).collect()), key=str)
    import datetime as dt

    assert got == [("W1", dt.date(2024, 1, 5), 1.5, None, 3.0), ("W2", None, None, None, None)]


def test_zip_archives_ignore_other_members(spark, scratch):
    for k, cols in enumerate([HEADER, HEADER[::-1]]):
        header = ",".join(cols)
        with zipfile.ZipFile(os.path.join(scratch, f"drop_{k}.zip"), "w") as zf:
            zf.writestr(f"trips_{k}.csv", _lines(spark, cols).replace(header, header.replace("_", " ") if k else header))
            zf.writestr("readme.md", "not a csv member\n")
    got = archives.scan_zipped_trips(spark, scratch)
    want = H.trips(spark).unionAll(H.trips(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_union_binds_by_name(spark, scratch):
    t = H.trips(spark)
    a = t.where("trip_id <= 3")
    b = t.where("trip_id > 3").select(*t.columns[::-1])
    got = shards.union_by_name([a, b])
    assert got.columns == HEADER
    assert got.exceptAll(t).count() == 0 and t.exceptAll(got).count() == 0
    a.write.parquet(f"{scratch}/a")
    b.write.parquet(f"{scratch}/b")
    got = shards.read_trip_shards(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert got.exceptAll(t).count() == 0 and t.exceptAll(got).count() == 0


def test_zip_member_missing_a_column_is_named(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "drop.zip"), "w") as zf:
        zf.writestr("bad_member.csv", _lines(spark, [c for c in HEADER if c != "gender"]))
    with pytest.raises(Exception, match="bad_member.csv"):
        archives.scan_zipped_trips(spark, scratch).collect()


def test_delivered_csv_with_quotes_spaces_and_other_names(spark, scratch):
    names = [f.name for f in schemas.TRIPS.fields]
    row = {name: "" for name in names} | {"trip_id": "7", "start_station_id": "5", "start_station_name": '"W 5 ""A"", St"', "gender": "1"}
    header = [name.replace("_", " ") for name in names] + ["fare ($)"]
    with open(os.path.join(scratch, "2013-07 - trip data.csv"), "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join([*row.values(), "3.5"]) + "\n")
    (got,) = csv_files.ingest_trip_files(spark, scratch).collect()
    assert (got.trip_id, got.start_station_id, got.start_station_name, got.gender) == (7, 5, 'W 5 "A", St', 1)


def test_zip_archives_are_read_in_place_member_by_member(spark, scratch):
    """No task takes an archive's content, and each member has its own row to be dealt out by."""
    with zipfile.ZipFile(os.path.join(scratch, "two months.zip"), "w") as zf:
        for month in (7, 8):
            zf.writestr(f"trips_{month}.csv", _lines(spark, HEADER))
    got = archives.scan_zipped_trips(spark, scratch)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "content" not in plan.split("Relation")[0] and "member" in plan
    assert got.count() == 2 * H.trips(spark).count()
