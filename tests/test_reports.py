"""Layers, CSV files in storage and published formats, on small tables built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from quartier.operators import reports
from quartier.plans import mllib_runs
from quartier.sources import folders
from quartier.sources.csv_files import read_csv


def test_cluster_palette_cycles(spark):
    df = spark.createDataFrame([(i, 0.0, 0.0, i) for i in range(6)], "id long, latitude double, longitude double, cluster int")
    got = [r["color"] for r in reports.cluster_layer(df).orderBy("id").collect()]
    assert got == ["red", "blue", "green", "purple", "orange", "red"]


def test_room_type_colours_match_exactly(spark):
    types = ["Entire home/apt", "Private room", "Shared room", "Hotel room", "Boat", None, "private room"]
    df = spark.createDataFrame([(i, None, 1.0, t) for i, t in enumerate(types)],
                               "id long, latitude double, longitude double, room_type string")
    got = reports.room_type_layer(df).orderBy("id").collect()
    assert [r["color"] for r in got] == ["blue", "green", "red", "orange", "gray", "gray", "gray"]
    assert got[0]["latitude"] == 0.0


def test_license_layer_fails_on_an_unknown_flag(spark):
    ok = spark.createDataFrame([(0, 1.0, 1.0, 0), (1, 1.0, 1.0, 1)], "id long, latitude double, longitude double, license int")
    assert [r["color"] for r in reports.license_layer(ok).orderBy("id").collect()] == ["red", "blue"]
    bad = spark.createDataFrame([(2, 1.0, 1.0, 2)], "id long, latitude double, longitude double, license int")
    with pytest.raises((PySparkException, Py4JJavaError)):
        reports.license_layer(bad).collect()




def test_read_csv_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w", newline="") as f:
        f.write('id,note,d,e\n1,"a, ""b""\nc",2020-01-02,\n2,"",2021-03-04,\n')
    df = read_csv(spark, f"{folder}/a.csv", required=("id", "note"))
    rows = df.orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2]
    assert rows[0]["note"] == 'a, "b"\nc'
    assert rows[1]["note"] is None and rows[0]["e"] is None
    assert rows[0]["d"] == dt.date(2020, 1, 2)
    with pytest.raises(ValueError) as err:
        read_csv(spark, f"{folder}/a.csv", required=("price", "license"))
    assert "price" in str(err.value) and "license" in str(err.value)


def test_layers_published_as_json(spark, small_tables):
    root = tempfile.mkdtemp(prefix="json-layers-")
    from quartier.plans.context import MarketJob

    job = MarketJob(spark, small_tables)
    labelled = job.prepared.df.join(job.main_labels.labels.select("id", "cluster"), "id")
    written = mllib_runs.write_layers(labelled, root, fmt="json")
    assert written["cluster"] == job.prepared.rows
    assert folders.read_latest(spark, f"{root}/layers/cluster", fmt="json").count() == job.prepared.rows
