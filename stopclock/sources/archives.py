"""Readers for GTFS timetable archives: ZIP files of CSV members, stored one archive per row.

Spark cannot read ZIP files natively, so tasks stream the members with the standard library. A member is never
fully loaded into memory, and its records are passed to Spark as Arrow batches without being staged in storage.
"""

import csv
import hashlib
import io
import itertools
import lzma
import re
import shutil
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from stopclock import schemas
from stopclock.sources.files import TaskFolder
from stopclock.sources.storage import Location

MEMBER_FILE_NAMES = {table: f"{table}.txt" for table in schemas.TIMETABLE_SCHEMAS}

# CSV values read as null when they match the entire field. These are the default NA values in pandas.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MEMBER_METADATA_SCHEMA = {
    "member_name": "string",
    "status": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "header": "array<string>",
    "complete": "boolean",
}

# Exceptions raised by zipfile and its decompressors for truncated, corrupt or encrypted archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_RECORDS_PER_BATCH = 10_000
_LONE_CR = re.compile(r"\r(?!\n)")
# UTF-8 decoding never produces a surrogate, so this placeholder cannot collide with real data.
_CR_PLACEHOLDER = "\ud800"


def _flat_map_archives(
    archives: DataFrame,
    unpack_fn: Callable[[dict], Iterator[tuple[int, Sequence]]],
    columns: schemas.Columns,
) -> DataFrame:
    """Expand each archive into rows. ``unpack_fn`` yields batches as a row count and one list of values per column.

    All input columns except ``payload`` are passed through to each output row.
    """
    new_fields = [
        StructField(name, DataType.fromDDL(data_type))
        for name, data_type in columns.items()
    ]
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("payload")
            for row_index in range(len(batch)):
                for num_rows, values in unpack_fn(
                    *batch.slice(row_index, 1).to_pylist()
                ):
                    arrays = [
                        pa.array(column, data_type)
                        for column, data_type in zip(values, arrow_types.values())
                    ]
                    repeated = passthrough.take(np.full(num_rows, row_index))
                    yield pa.record_batch(
                        [*repeated.columns, *arrays],
                        [*passthrough.schema.names, *arrow_types],
                    )

    return archives.mapInArrow(
        unpack_batches, StructType([*archives.drop("payload").schema, *new_fields])
    )


def _iter_csv_records(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    """Yield CSV records ending in LF or CRLF. Lone CRs are escaped so the csv module does not end a record at them."""
    has_escaped_cr = False

    def iter_lines() -> Iterator[str]:
        nonlocal has_escaped_cr
        for line in io.TextIOWrapper(
            archive.open(member), encoding="utf-8-sig", errors="replace", newline="\n"
        ):
            if "\r" in line and _LONE_CR.search(line):
                has_escaped_cr, line = True, _LONE_CR.sub(_CR_PLACEHOLDER, line)
            yield line

    csv.field_size_limit(2**31 - 1)
    for record in filter(None, csv.reader(iter_lines())):
        yield (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
            if has_escaped_cr
            else record
        )


def _describe_members(payload: bytes) -> list[tuple]:
    """Return each member's name, status, size, digest and header. Reading a member in full also verifies its CRC."""

    def describe_member(archive: zipfile.ZipFile, member: str) -> tuple:
        if member not in archive.namelist():
            return member, "missing", None, None, None
        digest = hashlib.file_digest(archive.open(member), "sha256").hexdigest()
        header = [name.upper() for name in next(_iter_csv_records(archive, member), [])]
        return member, "found", archive.getinfo(member).file_size, digest, header

    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as zip_file:
            return [
                describe_member(zip_file, member)
                for member in MEMBER_FILE_NAMES.values()
            ]
    except _CORRUPT_ARCHIVE_ERRORS:
        return [
            (member, "unreadable", None, None, None)
            for member in MEMBER_FILE_NAMES.values()
        ]


def _is_complete(members: list[tuple]) -> bool:
    return all(status == "found" for _, status, *_ in members)


def _extract_members(payload: bytes, target: TaskFolder, subfolder: str) -> None:
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        for member in MEMBER_FILE_NAMES.values():
            with target.create(f"{subfolder}/{member}") as stream:
                shutil.copyfileobj(archive.open(member), stream)


def inspect_archives(archives: DataFrame, extract_to: str | None = None) -> DataFrame:
    """Build a manifest with one ``MEMBER_METADATA_SCHEMA`` row per archive and timetable member.

    ``status`` is found, missing or unreadable, ``header`` holds the uppercase column names, and an archive
    is ``complete`` if all three members are found at its root. With ``extract_to``, evaluating the manifest
    also copies the members of complete archives, byte for byte, to ``<extract_to>/<archive_id>/``.
    """
    uri = Location(archives.sparkSession, extract_to).uri if extract_to else None

    def inspect_archive(row: dict) -> Iterator[tuple[int, Sequence]]:
        members = _describe_members(row["payload"])
        is_complete = _is_complete(members)
        if is_complete and uri:
            _extract_members(row["payload"], TaskFolder(uri), str(row["archive_id"]))
        yield len(members), [*zip(*members), [is_complete] * len(members)]

    return _flat_map_archives(archives, inspect_archive, MEMBER_METADATA_SCHEMA)


def column_name(header_name: str, occurrence: int) -> str:
    """Return the column name for a header field. Duplicate names get a numeric suffix so that no field is lost."""
    name = header_name.upper() or "UNNAMED"
    return name if occurrence == 1 else f"{name}#{occurrence}"


def read_member(
    archives: DataFrame,
    table: str,
    columns: Sequence[str] | None = None,
    checked: bool = True,
) -> DataFrame:
    """Read the CSV records of one timetable table from complete archives, with all values as strings.

    If ``checked`` is false, archives are validated in the same pass and incomplete ones are skipped.
    ``columns`` defaults to the documented schema and is matched to each file's header regardless of case or
    order. Missing columns, missing trailing fields and ``NULL_MARKERS`` values are read as null.
    """
    column_names = list(
        schemas.TIMETABLE_SCHEMAS[table] if columns is None else columns
    )
    member = MEMBER_FILE_NAMES[table]

    def read_batches(row: dict) -> Iterator[tuple[int, Sequence]]:
        if not checked and not _is_complete(_describe_members(row["payload"])):
            return
        with zipfile.ZipFile(io.BytesIO(row["payload"])) as archive:
            records = _iter_csv_records(archive, member)
            header = [name.upper() for name in next(records, [])]
            file_columns = [
                column_name(name, header[:end].count(name))
                for end, name in enumerate(header, 1)
            ]
            while batch := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                values_by_column = dict(
                    zip(file_columns, itertools.zip_longest(*batch))
                )
                yield len(batch), [
                    values_by_column.get(name.upper()) or [None] * len(batch)
                    for name in column_names
                ]

    raw_df = _flat_map_archives(
        archives, read_batches, dict.fromkeys(column_names, "string")
    )
    fields = {name: F.col(schemas.quoted(name)) for name in column_names}
    null_markers = [F.lit(marker) for marker in NULL_MARKERS]
    return raw_df.withColumns(
        {
            name: F.when(~field.isin(null_markers), field)
            for name, field in fields.items()
        }
    )
