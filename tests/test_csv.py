"""CSV deliveries: tokenizer rules, typed ingest, quarantines and re-deliveries.

Every CSV body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from quartier.sources import csv_files
from quartier.sources.csv_files import CsvError, REQUIRED_COLUMNS, tokenize

HEADER = ",".join(REQUIRED_COLUMNS)
NUMERIC = ["4.5"] * 10 + ["1"] * 11


def record(listing_id, name="Flat", price="$10.00", extra=None):
    fields = [str(listing_id), name, "desc", "7", "2020-01-01", "Centre", "Private room", price, "Exempt", *NUMERIC]
    if extra is not None:
        fields.append(extra)
    return ",".join(fields)


def test_tokenize_quotes_and_newlines():
    body = 'id,note,d,e\n1,"a, ""b""\nc",2020-01-02,\n2,"",2021-03-04,\n'
    assert tokenize(body) == [["id", "note", "d", "e"], ["1", 'a, "b"\nc', "2020-01-02", ""], ["2", "", "2021-03-04", ""]]


def test_tokenize_bom_and_crlf():
    body = "﻿a,b\r\n1,2\r\n3,\"x\r\ny\"\r\n"
    assert tokenize(body) == [["a", "b"], ["1", "2"], ["3", "x\r\ny"]]


def test_tokenize_without_final_newline():
    assert tokenize("a,b\n1,2") == [["a", "b"], ["1", "2"]]


@pytest.mark.parametrize("body", ['a,b\n1,"open\n', 'a,b\n1,x"y\n', 'a,b\n"q"x,1\n'])
def test_tokenize_rejects_broken_quoting(body):
    with pytest.raises(CsvError):
        tokenize(body)


def files_frame(spark, rows):
    return spark.createDataFrame(rows, "file_id long, path string, received_at timestamp_ntz, body string")


def test_ingest_types_rows_and_quarantines(spark):
    t = dt.datetime(2026, 6, 1)
    good = HEADER + "\n" + record(1) + "\n" + record(2, name='"Loft, ""big"""', price="NaN") + "\n"
    ragged = HEADER + "\n" + record(3) + "\n" + record(4, extra="surplus") + "\n" + record("x5") + "\n"
    no_licence = HEADER.replace(",license", "") + "\n1,2\n"
    cut = HEADER + "\n" + record(6) + '\n7,"never closed\n'
    extra_col = HEADER + ",notes\n" + record(8, extra="kept out") + "\n"
    only_header = HEADER + "\n"
    rows = [
        (10, "a.csv", t, good), (11, "b.csv", t, ragged), (12, "c.csv", t, no_licence),
        (13, "d.csv", t, cut), (14, "e.csv", t, extra_col), (15, "f.csv", t, only_header),
        (16, "a.csv", t + dt.timedelta(days=1), good),
    ]
    result = csv_files.ingest(files_frame(spark, rows))
    accepted = {(r["file_id"], r["record_no"]): r for r in result.accepted.collect()}
    assert sorted(accepted) == [(10, 1), (10, 2), (11, 1), (14, 1)]
    assert accepted[(10, 2)]["name"] == 'Loft, "big"'
    assert accepted[(10, 2)]["price"] == "NaN"
    assert accepted[(10, 1)]["review_scores_rating"] == 4.5
    assert accepted[(14, 1)]["id"] == 8
    files = {r["file_id"]: r["reason"] for r in result.rejected_files.collect()}
    assert set(files) == {12, 13}
    assert "license" in files[12]
    records = {(r["file_id"], r["record_no"]): r["reason"] for r in result.rejected_records.collect()}
    assert records == {(11, 2): "field count differs from header", (11, 3): "unreadable id"}
    assert len(result.accepted.columns) == 2 + len(REQUIRED_COLUMNS)


def test_csv_scan_keeps_redeliveries_and_pads_short_records(spark):
    t = dt.datetime(2026, 6, 1)
    body = "a,b,c\n1,,x\n2\n"
    rows = [(1, "p.csv", t, body), (2, "p.csv", t, body), (3, "q.csv", t, 'a\n"open\n')]
    got = sorted(tuple(r) for r in csv_files.csv_scan(files_frame(spark, rows)).collect())
    assert got[:6] == [
        (1, 1, 1, "a", "1"), (1, 1, 2, "b", None), (1, 1, 3, "c", "x"),
        (1, 2, 1, "a", "2"), (1, 2, 2, "b", None), (1, 2, 3, "c", None),
    ]
    assert len(got) == 12


@pytest.mark.parametrize("column", ["id", "host_id"])
def test_records_without_an_id_are_quarantined(spark, column):
    fields = record(2).split(",")
    fields[REQUIRED_COLUMNS.index(column)] = ""
    body = HEADER + "\n" + record(1) + "\n" + ",".join(fields) + "\n"
    got = csv_files.ingest(files_frame(spark, [(30, "a.csv", dt.datetime(2026, 6, 1), body)]))
    assert [r["id"] for r in got.accepted.collect()] == [1]
    assert [tuple(r) for r in got.rejected_records.collect()] == [(30, 2, f"unreadable {column}")]


def test_restartable_batch_ingest_commits_each_file_once(spark):
    import tempfile

    from quartier.plans.ingest import read_committed, run_ingest

    t = dt.datetime(2026, 6, 1)
    body = HEADER + "\n" + record(1) + "\n" + record(2) + "\n"
    first = files_frame(spark, [(20, "a.csv", t, body), (21, "b.csv", t, HEADER + "\n" + record(3) + "\n")])
    out = tempfile.mkdtemp(prefix="ingest-out-")
    run_ingest(spark, first, out)
    # The same files again plus a re-delivery of a.csv and one new file.
    again = files_frame(spark, [
        (20, "a.csv", t, body), (21, "b.csv", t, HEADER + "\n" + record(3) + "\n"),
        (22, "a.csv", t + dt.timedelta(days=2), body), (23, "c.csv", t, HEADER + "\n" + record(4) + "\n"),
    ])
    run_ingest(spark, again, out)
    accepted = sorted((r["file_id"], r["record_no"], r["id"]) for r in read_committed(spark, out, "accepted").collect())
    assert accepted == [(20, 1, 1), (20, 2, 2), (21, 1, 3), (23, 1, 4)]


def test_a_long_file_is_passed_on_in_pieces_and_a_broken_one_not_at_all(monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 3)
    whole = "﻿a,b\n" + "".join(f'{i},"é ""{i}"""\n' for i in range(7))
    batch = pa.record_batch({"file_id": [1, 2, 3], "body": [whole, whole + '"open', None]})
    pieces = list(csv_files._scan_batches(iter([batch])))
    assert [len(p) for p in pieces] == [3, 3, 1]
    assert [r for p in pieces for r in p.to_pylist()] == [
        {"file_id": 1, "record_no": i + 1, "header": ["a", "b"], "fields": [str(i), f'é "{i}"']} for i in range(7)]
    rows = [r for p in csv_files._align_batches(["b"])(iter([batch])) for r in p.to_pylist()]
    assert [(r["file_id"], r["record_no"]) for r in rows] == [(1, i) for i in range(8)] + [(2, 0), (3, 0)]
    assert rows[8]["file_error"] == "unreadable CSV: file ends inside a quoted field"
