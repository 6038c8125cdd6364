"""The run from CSV deliveries to segments: what counts, what is rejected and what is published."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quartier.plans import ingest
from quartier.sources.csv_files import REQUIRED_COLUMNS
from quartier.sources.folders import read_latest

FILES = "file_id long, path string, received_at timestamp_ntz, body string"


def record(rng, listing, **given) -> str:
    """One made-up CSV record."""
    values = {c: rng.randint(0, 30) for c in REQUIRED_COLUMNS} | {
        "id": listing, "name": "flat", "description": '"two\nlines, ""quoted"""', "host_since": "2020-01-31", "neighbourhood": "North",
        "room_type": "Private room", "price": '"$1,050.00"', "license": "Exempt", "latitude": 41.5, "longitude": 2.25} | given
    return ",".join(str(values[c]) for c in REQUIRED_COLUMNS)


@pytest.fixture
def deliver(spark, small_tables, tmp_path):
    """Writes deliveries as tables and runs the job on them; returns its rows and the output folder."""
    def run(name, files):
        tables, out = tmp_path / name, tmp_path / f"{name}-out"
        spark.createDataFrame(files, FILES).write.parquet(str(tables / "listing_files.parquet"))
        spark.read.parquet(f"{small_tables}/segment_runs.parquet").write.parquet(str(tables / "segment_runs.parquet"))
        return sorted(map(tuple, ingest.segment_listing_files(spark, str(tables), str(out)).collect())), str(out)
    return run


def test_latest_records_are_segmented_and_published(spark, deliver):
    rng = random.Random(1)
    head, at = ",".join(REQUIRED_COLUMNS), lambda day: dt.datetime(2026, 1, day)
    old = "\n".join([head, *(record(rng, n) for n in range(1, 13)), record(rng, 3, price=77)])
    new = "\r\n".join([head, record(rng, 2, price=50, room_type=""), record(rng, 20, latitude=""), "21,short"])
    files = [(7, "a.csv", at(1), old), (5, "b.csv", at(2), new)]
    rows, out = deliver("plain", files)
    found = {r[0]: r for r in rows}
    assert set(found) == {*range(1, 13), 20}
    assert found[1][1:5] == (41.5, 2.25, 1050.0, "Private room")
    assert found[2][3:5] == (50.0, None) and found[3][3] == 77.0 and found[20][1] == 0.0
    assert {r[5] for r in rows} <= {0, 1, 2, 3}
    assert sorted(map(tuple, read_latest(spark, f"{out}/report").collect()), key=repr) == sorted(rows, key=repr)
    assert all(read_latest(spark, f"{out}/layers/{name}").count() == 13 for name in ("cluster", "room_type", "license"))

    # The same files again, broken ones, and another order of arrival in the table change nothing.
    broken = [(30, "c.csv", at(9), head.replace("license", "permit") + "\n" + record(rng, 1, price=1)), (31, "d.csv", at(9), head + '\n1,"cut off')]
    again = [(40, "a.csv", at(20), old), *broken, *reversed(files)]
    assert deliver("again", again)[0] == rows


def test_too_few_listings_fail(deliver):
    rng = random.Random(1)
    with pytest.raises(ValueError, match="needs at least"):
        deliver("few", [(1, "a.csv", dt.datetime(2026, 1, 1), "\n".join([",".join(REQUIRED_COLUMNS), record(rng, 1), record(rng, 2)]))])


def test_tenure_is_counted_to_today_by_default(spark):
    from quartier.functions.cleaning import host_since_days

    start = spark.sql("SELECT date_format(current_date() - 40, 'yyyy-MM-dd') AS host_since")
    assert start.select(host_since_days("host_since")).first()[0] == 40
