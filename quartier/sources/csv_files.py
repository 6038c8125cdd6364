"""CSV deliveries: tokenising file bodies and typing listing records.

A delivery is one row of a files table: ``file_id``, ``path``,
``received_at`` and the whole file text in ``body``. Files are spread over
tasks; each task tokenises the files it holds with a small strict tokenizer
(below) and passes their records on in pieces, so a file of any size takes little
more memory than its text. All typing and validation of the resulting text fields happens
in Spark expressions.

CSV rules: the first line is the header; ``,`` separates fields; ``"``
quotes a field and ``""`` inside quotes is one quote; quoted fields may hold
newlines; lines end in LF or CRLF; a leading byte-order mark is ignored. A
file that ends inside quotes, or has a quote where a field cannot have one,
breaks the rules as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.cleaning import NUMBER_PATTERN

# Listing columns a delivery must carry, in output order, with their types.
TEXT_COLUMNS = (
    "name", "description", "host_since", "neighbourhood", "room_type", "price", "license",
)
DOUBLE_COLUMNS = (
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "latitude", "longitude", "reviews_per_month",
)
INT_COLUMNS = (
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d",
)
REQUIRED_COLUMNS = (
    "id", "name", "description", "host_id", "host_since", "neighbourhood", "room_type", "price",
    "license", *DOUBLE_COLUMNS, *INT_COLUMNS,
)

BYTE_ORDER_MARK = "\ufeff".encode()

# Records that a task passes on at a time.
RECORDS_PER_PIECE = 2_000

_QUOTED = re.compile(rb'"([^"]*(?:""[^"]*)*)"')
_UNQUOTED = re.compile(rb'[^",\r\n]*(?:\r(?!\n)[^",\r\n]*)*')
_INTEGER = r"^[+-]?[0-9]+\z"


class CsvError(ValueError):
    """The body breaks the quoting rules."""


def _characters(text: memoryview) -> int:
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def split_records(body: bytes | memoryview) -> Iterator[list[str]]:
    """The records of a CSV text in UTF-8, header included, one after the other.

    Raises :class:`CsvError` on reaching a place where the text ends inside quotes
    or has a quote where a field cannot have one.
    """
    body = memoryview(body).cast("B")
    if body[:3] == BYTE_ORDER_MARK:
        body = body[3:]
    fields: list[str] = []
    pos, end = 0, len(body)
    while pos < end or fields:
        if pos < end and body[pos] == ord('"'):
            m = _QUOTED.match(body, pos)
            if m is None:
                raise CsvError("file ends inside a quoted field")
            fields.append(str(m.group(1), "utf-8").replace('""', '"'))
        else:
            m = _UNQUOTED.match(body, pos)
            fields.append(str(m.group(0), "utf-8"))
        pos = m.end()
        after = bytes(body[pos:pos + 2])
        if after.startswith(b","):
            pos += 1
            continue
        if after and not after.startswith(b"\n") and after != b"\r\n":
            raise CsvError(f"quote where a field cannot have one at offset {_characters(body[:pos])}")
        pos += 1 if after.startswith(b"\n") else len(after)
        yield fields
        fields = []


def tokenize(body: str) -> list[list[str]]:
    """Split a CSV text into records of field strings (header included); see :func:`split_records`."""
    return list(split_records(body.encode()))


def _bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, memoryview]]:
    """File ids and texts in UTF-8, which are not copied."""
    for batch in batches:
        for file_id, body in zip(batch.column("file_id"), batch.column("body")):
            yield file_id.as_py(), memoryview(body.as_buffer() or b"")


def _none_if_empty(value: str) -> str | None:
    return value if value != "" else None


# ---------------------------------------------------------------------------
# CSV files in storage


def read_csv(spark, paths, schema=None, required: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header, quoted multi-line fields and doubled quotes.

    Without ``schema`` the types are inferred (an extra pass over the data);
    pass one for large inputs. A multi-line CSV file cannot be split, so each
    file is one task; many files are read in parallel. ``required`` columns
    are checked up front and all missing ones are named in one error.
    """
    reader = (
        spark.read.option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("sep", ",")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(paths)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df


# ---------------------------------------------------------------------------
# Raw scan: one row per (file, record, header field)

SCAN_SCHEMA = "file_id long, record_no int, header array<string>, fields array<string>"


_TEXTS = pa.list_(pa.string())
_SCANNED = pa.schema([("file_id", pa.int64()), ("record_no", pa.int32()), ("header", _TEXTS), ("fields", _TEXTS)])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_id, body in _bodies(batches):
        try:
            for _ in split_records(body):  # a broken file yields no rows, so all of it is checked first
                pass
        except CsvError:
            continue
        records = split_records(body)
        header = next(records, [])
        for piece in batched(enumerate(records, start=1), RECORDS_PER_PIECE):
            numbers, fields = zip(*piece)
            n = len(piece)
            yield pa.record_batch([[file_id] * n, numbers, [header] * n, fields], schema=_SCANNED)


def spread_files(files: DataFrame) -> DataFrame:
    """Hash-distribute deliveries by file id so files are tokenised in parallel."""
    return files.repartition(F.col("file_id"))


def csv_scan(files: DataFrame) -> DataFrame:
    """Every record of every delivery as named text fields, without validation."""
    records = spread_files(files.select("file_id", "body")).mapInArrow(_scan_batches, SCAN_SCHEMA)
    value = F.get("fields", F.col("field_no") - 1)
    return records.select("*", F.posexplode("header").alias("at", "column")).withColumn("field_no", F.col("at") + 1).select(
        "file_id", "record_no", "field_no", "column", F.when(value != "", value).alias("value"))


# ---------------------------------------------------------------------------
# Ingest: header check, alignment to the required columns, typing

ALIGNED_SCHEMA = (
    "file_id long, record_no int, fields array<string>, field_count int, header_count int, "
    "file_error string"
)


_ALIGNED = pa.schema([
    ("file_id", pa.int64()), ("record_no", pa.int32()), ("fields", _TEXTS), ("field_count", pa.int32()),
    ("header_count", pa.int32()), ("file_error", pa.string())])


def _align_batches(required: Sequence[str]):
    def aligned(file_id: int, body: memoryview) -> Iterator[tuple]:
        """A row for the file as a whole, then one for each record unless the file is rejected."""
        header, error = [], None
        try:
            records = split_records(body)
            header = next(records, [])
            for _ in records:  # a file is judged as a whole before its first record is passed on
                pass
            missing = [c for c in required if c not in header]
            if missing:
                error = "missing required columns: " + ", ".join(missing)
        except CsvError as exc:
            header, error = [], f"unreadable CSV: {exc}"
        yield file_id, 0, None, len(header), len(header), error
        if error is None:
            index = [header.index(c) for c in required]
            records = split_records(body)
            next(records)
            for record_no, record in enumerate(records, start=1):
                fields = [_none_if_empty(record[i]) if i < len(record) else None for i in index]
                yield file_id, record_no, fields, len(record), len(header), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(aligned(file_id, body) for file_id, body in _bodies(batches))
        for piece in batched(rows, RECORDS_PER_PIECE):
            yield pa.record_batch(list(zip(*piece)), schema=_ALIGNED)

    return run


def first_deliveries(files: DataFrame) -> DataFrame:
    """Drop re-deliveries: of files equal in path and body keep the earliest (then lowest id).

    Only (file_id, path, received_at, digest) take part in the window; the
    bodies are kept by a semi-join on the surviving file ids.
    """
    keys = files.select("file_id", "path", "received_at", F.sha2(F.col("body"), 256).alias("_digest"))
    w = Window.partitionBy("path", "_digest").orderBy("received_at", "file_id")
    kept = keys.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select("file_id")
    return files.join(kept, "file_id", "left_semi")


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def _parse_double(text: Column) -> Column:
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(text == F.lit("NaN"), F.lit(float("nan")))
    )


def typed_records(aligned: DataFrame) -> DataFrame:
    """Type the aligned text fields and name each record's first problem (NULL when none)."""
    f = F.col("fields")
    pos = {c: i for i, c in enumerate(REQUIRED_COLUMNS)}
    cols = [
        F.col("file_id"), F.col("record_no"),
        _parse_integer(f[pos["id"]]).alias("id"),
        *[f[pos[c]].alias(c) for c in ("name", "description")],
        _parse_integer(f[pos["host_id"]]).alias("host_id"),
        *[f[pos[c]].alias(c) for c in ("host_since", "neighbourhood", "room_type", "price", "license")],
        *[_parse_double(f[pos[c]]).alias(c) for c in DOUBLE_COLUMNS],
        *[F.when(f[pos[c]].rlike(_INTEGER), f[pos[c]].try_cast("int")).alias(c) for c in INT_COLUMNS],
    ]
    checks = [
        (F.col("field_count") != F.col("header_count"), F.lit("field count differs from header")),
        (f[pos["id"]].isNull() | _parse_integer(f[pos["id"]]).isNull(), F.lit("unreadable id")),
        (f[pos["host_id"]].isNull() | _parse_integer(f[pos["host_id"]]).isNull(), F.lit("unreadable host_id")),
    ]
    for c in DOUBLE_COLUMNS:
        checks.append((f[pos[c]].isNotNull() & _parse_double(f[pos[c]]).isNull(), F.lit(f"unreadable {c}")))
    for c in INT_COLUMNS:
        parsed = F.when(f[pos[c]].rlike(_INTEGER), f[pos[c]].try_cast("int"))
        checks.append((f[pos[c]].isNotNull() & parsed.isNull(), F.lit(f"unreadable {c}")))
    reason = None
    for cond, text in reversed(checks):
        reason = F.when(cond, text) if reason is None else F.when(cond, text).otherwise(reason)
    return aligned.filter(F.col("record_no") > 0).select(*cols, reason.alias("reason"))


OUTPUT_COLUMNS = ("file_id", "record_no", *REQUIRED_COLUMNS)


class IngestResult:
    """Accepted rows and both quarantines of one ingest over a set of deliveries."""

    def __init__(self, files: DataFrame, persist: bool = False):
        parsed = spread_files(files.select("file_id", "path", "body")).mapInArrow(
            _align_batches(REQUIRED_COLUMNS), ALIGNED_SCHEMA
        )
        if persist:
            # All three outputs read the tokenised records: tokenise once.
            from quartier.session import materialize

            parsed = materialize(parsed)
        self.file_status = parsed.filter("record_no = 0").select("file_id", "file_error")
        self.rejected_files = (
            self.file_status.filter(F.col("file_error").isNotNull())
            .join(files.select("file_id", "path"), "file_id")
            .select("file_id", "path", F.col("file_error").alias("reason"))
        )
        typed = typed_records(parsed)
        self.accepted = typed.filter(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)
        self.rejected_records = typed.filter(F.col("reason").isNotNull()).select(
            "file_id", "record_no", "reason"
        )


def ingest(files: DataFrame, skip_redeliveries: bool = True, persist: bool = False) -> IngestResult:
    """Validate deliveries and split them into accepted rows and quarantines.

    Set ``persist`` when more than one of the outputs will be written.
    """
    if skip_redeliveries:
        files = first_deliveries(files)
    return IngestResult(files, persist)
