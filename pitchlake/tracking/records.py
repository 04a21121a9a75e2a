"""Parsing of tracking files into typed records, with a reason for each rejected record.

Each file holds one game, so it is parsed by the task that reads it, without a shuffle. The work is
parallelized across the cluster by file.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, isnotnull, isnull

from pitchlake.schemas import Schema, to_ddl
from pitchlake.session import limit_arrow_batch_size
from pitchlake.tracking import csv_batches
from pitchlake.tracking.layouts import CELL_TYPES, LAYOUTS, FileLayout, required_headers
from pitchlake.tracking.names import OTHER_KIND

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_batches)

_PREVIEW_SCHEMA: Schema = {
    "headers": "array<string>",
    "first_record": "array<string>",
    "first_date": "string",
}

_VALIDATION_SCHEMA: Schema = {
    "record_number": "int",
    "reason": "string",
    "bad_headers": "string",
    "headers": "array<string>",
    "cells": "array<string>",
}

REJECTED_RECORDS_SCHEMA: Schema = {"file_key": "string", **_VALIDATION_SCHEMA}


def preview_files(files: DataFrame) -> DataFrame:
    """Return a preview of the first lines of each classified pitch or positioning file.

    Replaces ``csv_text`` with ``headers``, ``missing_headers``, ``first_record`` (an array of
    cells) and ``first_date`` (the first non-blank date cell).
    """
    previews = _map_files_in_arrow(files, csv_batches.outline_files, _PREVIEW_SCHEMA)
    return previews.withColumn(
        "missing_headers", array_except(required_headers(), "headers")
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse classified files into one row per record, skipping files that lack required headers.

    Rows keep their file's columns except ``csv_text``, and gain ``record_number``, ``pitch_number``,
    ``parsed`` (see :class:`FileLayout`) and ``reason``, which is null for a valid record and
    otherwise the first of these that applies:

    - 'bad_value': a number or date cell is invalid; ``bad_headers`` lists the affected columns.
    - 'no_pitch_number': the pitch number is blank.
    - 'superseded': a later valid record in the file has the same pitch number.

    Rejected records also retain their raw ``cells`` and ``headers``.
    """
    headers_by_kind = {layout.kind: layout.headers_by_type for layout in LAYOUTS}
    parsed_ddl = ", ".join(
        f"`{name}`: array<{data_type}>" for name, data_type in CELL_TYPES.items()
    )
    record_schema = {
        **_VALIDATION_SCHEMA,
        "pitch_number": "int",
        "parsed": f"struct<{parsed_ddl}>",
    }
    return _map_files_in_arrow(
        files,
        partial(csv_batches.parse_files, needed_by_kind=headers_by_kind),
        record_schema,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter(isnull("reason")).drop(
        "reason", "bad_headers", "headers", "cells"
    )


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records, projected to ``REJECTED_RECORDS_SCHEMA``."""
    return records.filter(isnotnull("reason")).select(*REJECTED_RECORDS_SCHEMA)


def read_records(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return valid records from the classified files of one kind, with a typed column per field."""
    matching_files = files.filter(col("file_kind") == layout.kind)
    records = filter_valid_records(
        parse_records(matching_files.select("file_key", "file_kind", "csv_text"))
    )
    field_exprs = (f"{layout.value_sql(field)} AS {field}" for field in layout.fields)
    return records.selectExpr("file_key", "record_number", *field_exprs)


def _map_files_in_arrow(
    files: DataFrame, func: Callable, added_schema: Schema
) -> DataFrame:
    limit_arrow_batch_size(files.sparkSession)
    passthrough_schema = dict(files.drop("csv_text").dtypes)
    return files.filter(col("file_kind") != OTHER_KIND).mapInArrow(
        func, to_ddl(passthrough_schema | added_schema)
    )
