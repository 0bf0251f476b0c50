"""Read large CSV files by several tasks, though quoted fields may hold line breaks.

A task that starts in the middle of a file cannot tell whether it stands inside a
quoted field. So each byte range is first read for both cases: how many records begin
in it, and whether it ends inside a field. One step over these few facts, a row for
each range, tells how every range really starts and which record is its first. Then
all ranges are parsed at once. A record that crosses the end of a range leaves pieces
on both sides, which meet under its number.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import upload_csv

# Tasks need only pyarrow, not this package: ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The rest of a quoted field, with the text behind its closing quote and the comma after it.
QUOTED_REST = re.compile(r'(?:[^"]|"")*+"[^,]*(,?)')
RECORDS_PER_BATCH = 10_000
_FACTS = "file string, start bigint, inside boolean, records bigint, ends_inside boolean"
_RECORDS = "record_no bigint, fields array<string>, place int, piece string"


class Start(NamedTuple):
    """How a range starts: its place among all, inside a field or not, and the number of the next record."""

    place: int
    inside: bool
    next_record: int


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends within a quoted field, if it starts so or not."""
    at = 0
    while True:
        if inside:
            rest = QUOTED_REST.match(line, at)
            if rest is None:
                return True
            if not rest[1]:
                return False
            at, inside = rest.end(), False
        elif line.startswith('"', at):
            at, inside = at + 1, True
        else:
            at = line.find(",", at) + 1
            if not at:
                return False


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file: ``(record_no, fields)``, numbered from 0 in file order.

    A folder of part files is read as one file, in the order of their names. Rules are
    those of uploads: quotes are special only where a field starts with one, empty lines
    are skipped, and a byte-order mark is ignored. A carriage return before a line end
    belongs to it. Fails if the last quoted field never ends.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.make_valid_utf8("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    facts: dict[tuple, dict] = {}
    for r in lines.mapInArrow(_measure, _FACTS).collect():
        facts.setdefault((r.file, r.start), {})[r.inside] = r
    starts, inside, number = {}, False, 0
    for place, key in enumerate(sorted(facts)):
        starts[key] = Start(place, inside, number)
        number += facts[key][inside].records
        inside = facts[key][inside].ends_inside
    if inside:
        raise ValueError(f"{path} ends within a quoted field")
    # Records without quotes come as text: Spark splits them faster than Python could hand over their fields.
    parsed = lines.mapInArrow(_parse(starts, whole=True), _RECORDS).select(
        "record_no", F.coalesce("fields", F.split("piece", ",", -1)).alias("fields"))
    if not any(s.inside for s in starts.values()):
        return parsed
    pieces = lines.mapInArrow(_parse(starts, whole=False), _RECORDS).groupBy("record_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda p: p["piece"]), "\n").alias("record"))
    return parsed.unionAll(pieces.mapInArrow(_split, "record_no bigint, fields array<string>"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, str]]:
    """The lines of a task with the range each belongs to."""
    for batch in batches:
        yield from zip(zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()), batch.column("line").to_pylist())


def _blank(line: str) -> bool:
    return line in ("", "\r")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range and for both ways it may start: how many records begin, and how it ends."""
    facts: dict[tuple, list] = {}
    for key, line in _ranges(batches):
        for case in facts.setdefault(key, [[False, 0, False], [True, 0, True]]):
            case[1] += not case[2] and not _blank(line)
            if '"' in line:
                case[2] = ends_inside(line, case[2])
    rows = [(*key, *case) for key, cases in facts.items() for case in cases]
    if rows:
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["file", "start", "inside", "records", "ends_inside"])


def _fields(record: str) -> list[str]:
    record = record.removesuffix("\r")
    return upload_csv.split_records(record)[0] if '"' in record else record.split(",")


def _parse(starts: dict[tuple, Start], whole: bool):
    """Parse the records that lie within a range, or give the pieces of those that cross its ends."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, held, inside, number, place = None, [], False, 0, 0
        for key, line in _ranges(batches):
            if key != current:
                if held:
                    yield number - 1, None, place, "\n".join(held)
                current, held = key, []
                place, inside, number = starts[key]
                crossed = inside
                if not place:
                    line = line.removeprefix("﻿")
            if not inside:
                if _blank(line):
                    continue
                number += 1
            held.append(line)
            inside = ends_inside(line, inside) if '"' in line else inside
            if not inside:
                record = "\n".join(held)
                if crossed:
                    yield number - 1, None, place, record
                elif whole:
                    yield (number - 1, _fields(record), None, None) if '"' in record else (number - 1, None, None, record.removesuffix("\r"))
                held, crossed = [], False
        if held:
            yield number - 1, None, place, "\n".join(held)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in records(batches):
            if (row[2] is None) == whole:
                rows.append(row)
            if len(rows) >= RECORDS_PER_BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return parse


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.list_(pa.string()), pa.int32(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["record_no", "fields", "place", "piece"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [_fields(record) for record in batch.column("record").to_pylist()]
        yield pa.record_batch([batch.column("record_no"), pa.array(fields, pa.list_(pa.string()))], names=["record_no", "fields"])
