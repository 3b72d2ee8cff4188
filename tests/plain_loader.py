"""Sequential pure-Python reference implementation of the load, used to validate the Spark jobs."""

import io
import json
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date

from tests.helpers import read_rows
from trailmart.schemas import BUCKET_OBJECTS, RAW_TABLES, SOURCE_FILE


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


@dataclass
class ZipMember:
    name: str
    data: bytes

    @property
    def table(self):
        return next((table for table in RAW_TABLES if table.kind in self.name), None)

    @property
    def lines(self):
        return [line.removesuffix(b"\n") for line in io.BytesIO(self.data)]


@dataclass
class BucketObject:
    key: str
    size: int
    readable: bool
    members: list[ZipMember] = field(default_factory=list)

    @property
    def date_parts(self):
        partition_values = dict(
            segment.split("=")[:2] for segment in self.key.split("/") if "=" in segment
        )
        return [partition_values.get(name) for name in ("year", "month", "day")]

    @property
    def date(self):
        return parse_date("-".join(part or "" for part in self.date_parts))

    @property
    def fed(self):
        return [member for member in self.members if member.table]

    @property
    def sound(self):
        return self.readable and not any(
            get_rejection_reason(line) for member in self.fed for line in member.lines
        )

    def within(self, start, end):
        return self.date is not None and start <= self.date <= end

    def rows(self):
        """Return the parsed rows of this object's members, grouped by target table."""
        rows_by_table = {member.table: [] for member in self.fed}
        for member in self.fed:
            for record in map(parse, member.lines):
                row = {
                    column: _cast_value(record.get(column), data_type)
                    for column, data_type in member.table.columns.items()
                }
                rows_by_table[member.table].append({**row, SOURCE_FILE: self.key})
        return rows_by_table


def read_bucket_objects(data_dir, state=BUCKET_OBJECTS):
    objects = []
    for row in read_rows(data_dir, state):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [
                ZipMember(entry.filename, archive.read(entry))
                for entry in archive.infolist()
            ]
            objects.append(
                BucketObject(row["object_key"], row["size_bytes"], True, members)
            )
        except zipfile.BadZipFile:
            objects.append(BucketObject(row["object_key"], row["size_bytes"], False))
    return objects


def load(data_dir, start=date(2020, 1, 1), end=date(2025, 11, 1), state=BUCKET_OBJECTS):
    """Return the existing rows and the incoming rows, each keyed by (table, source file)."""
    existing_rows, incoming_rows = {}, {}
    for table in RAW_TABLES:
        for row in read_rows(data_dir, table):
            existing_rows.setdefault((table, row[SOURCE_FILE]), []).append(row)
    for obj in read_bucket_objects(data_dir, state):
        if obj.within(start, end) and obj.sound:
            incoming_rows |= {
                (table, obj.key): rows for table, rows in obj.rows().items()
            }
    return existing_rows, incoming_rows


def parse(line):
    return json.loads(
        line.decode().strip(),
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=int,
    )


def get_rejection_reason(line):
    try:
        if not line.decode().strip():
            return "blank"
        return None if isinstance(parse(line), dict) else "not_object"
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"


def parse_date(text):
    try:
        return (
            date(*map(int, text.split("-")))
            if re.fullmatch(r"\d{4}-\d\d?-\d\d?", text)
            else None
        )
    except ValueError:
        return None


def _cast_value(value, data_type):
    text = value if value is None or isinstance(value, str) else _written(value)
    return {"true": True, "false": False}.get(text) if data_type == "boolean" else text


def _written(value):
    """Reconstruct a value's JSON text, assuming the test data separates items with a comma and one space."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {_written(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(_written, value)) + "]"
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)
