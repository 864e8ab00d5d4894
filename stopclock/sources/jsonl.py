"""Read, validate and write JSON Lines landing files. Each is written per snapshot and loaded all-or-nothing."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stopclock.schemas import RECORD_SCHEMA, to_ddl
from stopclock.sources.files import TaskFolder
from stopclock.sources.storage import Location

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Fast path: nearly every line has exactly the schema's keys, in order, with simple values. A regex match is
# enough to validate those lines, which avoids the JSON parsing needed for the rest.
_SIMPLE_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "bigint": "-?(?:0|[1-9][0-9]{0,17}+)",
}
_SIMPLE_FIELDS_PATTERN = ", ?".join(
    f'"{key}": ?(?:{_SIMPLE_VALUE_PATTERNS[data_type]}|null)'
    for key, data_type in RECORD_SCHEMA.items()
)
_SIMPLE_LINE_PATTERN = rf"\A\{{{_SIMPLE_FIELDS_PATTERN}\}}\z"


def to_json_line(record: Column) -> Column:
    """Serialize a record struct as one newline-terminated JSON line, including null fields."""
    return F.concat(F.to_json(record, {"ignoreNullFields": "false"}), F.lit("\n"))


def _split_lines() -> Column:
    """Split ``content`` into lines, ignoring one trailing newline. An empty file yields an empty array."""
    content = F.col("content")
    terminator_length = (
        F.when(content.endswith("\r\n"), 2).when(content.endswith("\n"), 1).otherwise(0)
    )
    body = (
        content.cast("binary")
        .substr(F.lit(1), F.octet_length(content) - terminator_length)
        .cast("string")
    )
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n")
    )


def _line_error_reason(line: Column) -> Column:
    """Return the reason a line fails validation, or null if it is valid."""
    # Spark's JSON parser ignores anything after the first value. To detect trailing text, wrap the line in both
    # an array and an object: trailing text cannot close both, so at least one parse fails.
    parsed_array = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_object = F.from_json(
        F.concat(F.lit('{"":'), line, F.lit("}")),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )
    fields = F.get(parsed_array, 0)
    is_single_object = (
        (F.array_size(parsed_array) == 1)
        & fields.isNotNull()
        & parsed_object.isNotNull()
    )
    missing_keys = F.array_except(F.lit(list(RECORD_SCHEMA)), F.map_keys(fields))
    typed_record = F.from_json(
        line, to_ddl(RECORD_SCHEMA | {"unparsed": "string"}), _STRICT_JSON_OPTIONS
    )
    return (
        F.when(line.rlike(_SIMPLE_LINE_PATTERN), None)
        .when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(~is_single_object.eqNullSafe(True), "not_object")
        .when(F.array_size(missing_keys) > 0, "missing_key")
        .when(typed_record["unparsed"].isNotNull(), "wrong_type")
    )


def find_bad_lines(files: DataFrame) -> DataFrame:
    """Return every line that would cause its file to be rejected, with its line number and first error reason."""
    lines = files.select(
        "file_id",
        "file_name",
        F.posexplode(_split_lines()).alias("position", "line_text"),
    )
    return lines.select(
        "file_id",
        (F.col("position") + 1).cast("bigint").alias("line_number"),
        "file_name",
        _line_error_reason(F.col("line_text")).alias("reason"),
        "line_text",
    ).filter(F.col("reason").isNotNull())


def is_valid_file() -> Column:
    """Return a predicate that is true if every line of ``content`` is valid."""
    return F.forall(_split_lines(), lambda line: _line_error_reason(line).isNull())


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``line_count`` and, for invalid files, the first ``bad_line`` number and its ``reason``.

    Each file is validated within its own row, which avoids a shuffle.
    """
    first_bad_line = F.array_position(
        F.transform("faults", lambda error: error.isNotNull()), True
    )
    return (
        files.withColumn("faults", F.transform(_split_lines(), _line_error_reason))
        .withColumns(
            {
                "line_count": F.array_size("faults").cast("bigint"),
                "bad_line": F.when(first_bad_line > 0, first_bad_line),
                "reason": F.get(F.array_compact("faults"), 0),
            }
        )
        .drop("faults")
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse files that passed ``validate_files`` into one row per line: file columns, then record columns."""
    lines = files.withColumn("line", F.explode(_split_lines())).drop("content")
    # Expand the struct with a generator to block predicate pushdown, since each pushed filter would reparse the line.
    record = F.inline(
        F.array(F.from_json("line", to_ddl(RECORD_SCHEMA), _STRICT_JSON_OPTIONS))
    )
    return lines.select(*lines.drop("line").columns, record)


def write_batches(chunks: DataFrame, folder: str) -> DataFrame:
    """Write text chunks to named files under ``folder`` and return the line count of each written file.

    ``chunks`` has ``file_path``, ``text`` and a ``tag`` of any type. The chunks of a file must be contiguous
    within a partition, as they are after an ``explode``. The result has one ``tag`` and ``line_count`` per file.
    A file whose first chunk has null text is skipped and gets a null count.

    Files are written as a side effect of evaluating the result, so recomputing it rewrites the same files.
    """
    uri = Location(chunks.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(uri)
        rows = itertools.chain.from_iterable(
            zip(batch["file_path"].to_pylist(), batch["text"].to_pylist(), batch["tag"])
            for batch in batches
        )
        for path, group in itertools.groupby(rows, key=lambda row: row[0]):
            _, first_text, tag = next(group)
            line_count = None
            if first_text is not None:
                with target.create(path) as stream:
                    stream.write(first_text)
                    stream.writelines(text for _, text, _ in group)
                line_count = target.count_lines(path)
            yield pa.record_batch(
                {
                    "tag": pa.array([tag]),
                    "line_count": pa.array([line_count], pa.int64()),
                }
            )

    output_schema = StructType(
        [chunks.schema["tag"], StructField("line_count", LongType())]
    )
    return chunks.select("file_path", F.col("text").cast("binary"), "tag").mapInArrow(
        write_partition, output_schema
    )
