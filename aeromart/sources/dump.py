"""Read a plain-text PostgreSQL dump in parallel without restoring it to a database.

The dump stores each table as a COPY block: tab-separated lines preceded by a header such as
`COPY bookings.seats (aircraft_code, seat_no, fare_conditions) FROM stdin;`.
"""

import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from aeromart.sources.filesystem import Location
from aeromart.sources.schemas import (
    SCHEMAS,
    TIMESTAMP_NTZ,
    SchemaError,
    declared_types_for,
)
from aeromart.sources.scratch import materialize
from aeromart.sources.tables import Tables

# COPY text format: block delimiters, null marker and control character escapes.
_COPY_HEADER_PATTERN = r"^COPY (.+?) \((.+)\) FROM stdin;$"
_COPY_TERMINATOR = r"\."
_NULL_MARKER = r"\N"
_ESCAPES = {
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}


@dataclass(frozen=True)
class _CopyBlock:
    """A table's COPY block, bounded by its header (`opening`) and terminator (`closing`)."""

    table: str
    columns: list[str]
    opening: Row
    closing: Row


def read_dump(
    spark: SparkSession, path: str | os.PathLike, names: Mapping[str, str] | None = None
) -> Tables:
    """Read the tables in a dump file. `names` optionally maps tables to their names in the dump.

    Data lines do not identify their table, so all lines are materialized with their file position.
    Only the header and terminator of each block are collected to the driver.
    """
    path = os.fspath(path)
    if not Location(spark, path).is_file():
        raise ValueError(f"a dump is a single file, but {path} is a folder")
    indexed_df = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    lines_df = materialize(indexed_df, "dump")
    blocks = list(_find_copy_blocks(lines_df))
    dataframes = {}
    for table in SCHEMAS:
        name = (names or {}).get(table, table)
        matches = [
            block
            for block in blocks
            if name in (block.table, block.table.split(".")[-1])
        ]
        if len(matches) > 1:
            raise SchemaError(
                f"table {table}: the dump has several; name it with its schema"
            )
        if matches:
            dataframes[table] = _parse_copy_block(lines_df, matches[0], table)
    return Tables(spark, **dataframes)


def _find_copy_blocks(lines_df: DataFrame) -> Iterator[_CopyBlock]:
    boundaries_df = lines_df.filter(
        (F.col("text") == _COPY_TERMINATOR) | F.col("text").rlike(_COPY_HEADER_PATTERN)
    )
    header = None
    for boundary in sorted(boundaries_df.collect()):
        if boundary.text != _COPY_TERMINATOR:
            header = header or boundary
        elif header:
            table, columns = re.match(
                _COPY_HEADER_PATTERN, header.text.replace('"', "")
            ).groups()
            yield _CopyBlock(table, columns.split(", "), header, boundary)
            header = None
    if header:
        raise SchemaError(f"the dump is cut off after: {header.text}")


def _parse_copy_block(lines_df: DataFrame, block: _CopyBlock, table: str) -> DataFrame:
    start, end = block.opening, block.closing
    split, line = F.col("split"), F.col("line")
    in_block = (
        split.between(start.split, end.split)
        & ((split > start.split) | (line > start.line))
        & ((split < end.split) | (line < end.line))
    )
    # Spark may evaluate downstream filters on all lines, so null out lines outside this block.
    fields = F.split(F.when(in_block, F.col("text")), "\t")
    num_columns = len(block.columns)
    error_message = F.lit(f"table {table}: a line does not have {num_columns} fields")
    validated = F.when(
        F.array_size(fields) != num_columns, F.raise_error(error_message)
    ).otherwise(fields)
    fields_df = lines_df.filter(in_block).select(validated.alias("fields"))
    return fields_df.select(
        [
            _cast_to_declared_type(
                _unescape(F.col("fields")[index]), field.dataType
            ).alias(field.name)
            for index, field in enumerate(declared_types_for(table, block.columns))
        ]
    )


def _unescape(field: Column) -> Column:
    def decode_escapes(part: Column) -> Column:
        for escape, character in _ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return part

    # Split on escaped backslashes first so the second backslash cannot start an escape sequence.
    unescaped = F.array_join(F.transform(F.split(field, r"\\\\"), decode_escapes), "\\")
    return F.when(~field.contains("\\"), field).when(field != _NULL_MARKER, unescaped)


def _cast_to_declared_type(text: Column, declared_type: DataType) -> Column:
    """Cast text to its declared type. Timestamps use their own offset, defaulting to UTC."""
    if declared_type != TIMESTAMP_NTZ:
        return text.cast(declared_type)
    has_offset = text.rlike(r"[+-]\d\d(:\d\d)*$")
    return (
        F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")
    )
