"""Records of whole CSV texts, with line breaks and quotes made up for the tests."""

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from dockweather import schemas
from dockweather.plans.demand import demand_from_archives
from dockweather.sources.records import delivered_rows, read_station_list, save_delivered_trips, split_records
from tests import hand_tables

NAMES = schemas.DELIVERED_TRIP.names
TEXT = st.text(alphabet='a ,"\n\r\\é', max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TEXT, min_size=2, max_size=3), min_size=1, max_size=5), st.sampled_from(["\n", "\r\n"]))
def test_records_round_trip(records, end):
    out = io.StringIO(newline="")
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end).writerows(records)
    assert list(split_records(out.getvalue())) == records
    assert list(split_records(out.getvalue().removesuffix(end))) == records


def test_unquoted_text_stays_as_it_is():
    assert list(split_records('a\rb, "c",d\\,5" x\r\n\n"e\r\nf"')) == [["a\rb", ' "c"', "d\\", '5" x'], [], ["e\r\nf"]]
    assert list(split_records("")) == []


def trip(**known):
    return [str(known.get(name, "")) for name in NAMES]


def written(records, **options):
    out = io.StringIO(newline="")
    csv.writer(out, **options).writerows(records)
    return out.getvalue()


def test_delivered_trips(spark, scratch):
    spaced = [name.replace("_", " ") for name in NAMES]
    name = ' W 5 "A",\r\nSt\\'
    one = [spaced, trip(tripduration=60, start_station_id="NULL", start_station_name=name, birth_year="\\N"), ["5", "cut"], trip(gender=2)]
    two = [["fare", *NAMES[::-1]], ["x", *trip(bikeid=7, starttime="07/01/2013 00:00:00")[::-1]]]
    lacking = [[n for n in spaced if n != "start station id"], ["1"] * (len(NAMES) - 1)]
    files = [
        (1, "a.csv", written(one)), (2, "a.csv", written(two, quoting=csv.QUOTE_ALL, lineterminator="\n")), (3, "b.csv", written(lacking)),
        (4, "notes.txt", written(one)), (5, "none.csv", None), (6, None, written(one)), (7, "header.csv", written([spaced])),
    ]
    frame = spark.createDataFrame([(*file, "x") for file in files], "file_id long, file_name string, content string, outcome string")
    got = save_delivered_trips(frame, f"{scratch}/trips")
    assert got.columns == ["file_id", "record_no", *NAMES]
    rows = {(row["file_id"], row["record_no"]): {k: v for k, v in row.asDict().items() if v is not None} for row in got.collect()}
    assert set(rows) == {(1, 1), (1, 3), (2, 1)}
    assert rows[1, 1] == {"file_id": 1, "record_no": 1, "tripduration": 60, "start_station_name": name}
    assert rows[2, 1] == {"file_id": 2, "record_no": 1, "bikeid": 7, "starttime": "07/01/2013 00:00:00"}
    assert [(row["file_id"], row["record_no"], row["fields"]) for row in delivered_rows(spark, f"{scratch}/trips", "wrong_length").collect()] == [(1, 2, ["5", "cut"])]
    rejected = {row["file_id"]: row["problem"] for row in delivered_rows(spark, f"{scratch}/trips", "rejected").collect()}
    assert set(rejected) == {3, 5} and rejected[3] == "lacks start_station_id"
    assert save_delivered_trips(frame.limit(0), f"{scratch}/nothing").collect() == []


def test_demand_from_archives(spark, scratch):
    spaced = [name.replace("_", " ") for name in NAMES]
    known = {"start_station_id": 1, "start_station_latitude": 40.0, "start_station_longitude": -74.0, "gender": 1}
    one = [spaced, trip(starttime="2024-01-05 08:00:00", **known), trip(starttime="01/05/2024 09:00:00", **known), trip(starttime="13/05/2024 09:00:00", **known)]
    lacking = [[name for name in spaced if name != "start station id"]]
    for archive, members in {"a": {"1/x.csv": one, "2/x.csv": lacking}, "b": {"3/x.csv": one, "notes.txt": one}}.items():
        with zipfile.ZipFile(f"{scratch}/{archive}.zip", "w") as out:
            for name, records in members.items():
                out.writestr(name, written(records))
    demand = demand_from_archives(spark, scratch, hand_tables.stations(spark), hand_tables.obs(spark), f"{scratch}/trips", hand_tables.PARAMS)
    got = {row["date"]: tuple(row)[1:] for row in demand.collect()}
    # W1 (10 mm) lies on the radius, W2 (4 mm, its larger reading) and W3 (0 mm) are nearer.
    assert got == {dt.date(2024, 1, 5): (1, 4, 2.0, -1.0, 5.0), None: (1, 2, None, None, None)}
    rejected = delivered_rows(spark, f"{scratch}/trips", "rejected", T.StringType()).collect()
    assert [(row["file_id"].rpartition("/a.zip!")[2], row["problem"]) for row in rejected] == [("2/x.csv", "lacks start_station_id")]


def test_station_list(spark, scratch):
    columns = ["name", "id", *[n for n in schemas.WEATHER_STATIONS.names if n not in ("station_id", "name")]]
    rows = [columns, [' A "b",\nc ', "W1", "40.5", "x", "", "NY", "", "", "00725"], ["", "W2", "1", "2", "3", "", "", "", ""]]
    path = os.path.join(scratch, "stations.csv")
    with open(path, "w", newline="") as out:
        out.write(written(rows))
    got = {row["weather_station_id"]: tuple(row)[1:] for row in read_station_list(spark, path).collect()}
    assert got == {"W1": (40.5, None, None, "NY", ' A "b",\nc ', None, None, "00725"), "W2": (1.0, 2.0, 3.0, *[None] * 5)}
    with open(path, "w") as out:
        out.write("station_id,latitude\nW1,40\n")
    with pytest.raises(Exception, match="lacks id"):
        read_station_list(spark, path).collect()
