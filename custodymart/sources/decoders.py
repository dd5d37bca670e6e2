"""Parse a landed file into a header and rows of cells. This module runs on the executors.

CSV and workbook cells are emitted as raw text and cast later by Spark expressions.
Feather columns are already typed and keep their types.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa

# The (row number, values) pairs of a file, starting with the header.
Records = Iterator[tuple[int, Sequence]]

ROWS_PER_BATCH = 10_000

# Maps each declared type to the list column (name, element type) that holds a row's natively typed values.
TYPED_LIST_COLUMNS = {
    "double": ("doubles", pa.float64()),
    "bigint": ("bigints", pa.int64()),
    "int": ("ints", pa.int32()),
    "boolean": ("booleans", pa.bool_()),
    "timestamp_ntz": ("times", pa.timestamp("us")),
    "date": ("dates", pa.date32()),
}

# Maps each workbook cell type to its one-letter prefix.
CELL_KINDS = {"text": "s", "number": "n", "time": "t", "boolean": "b"}
# The IDs of Excel's built-in date and time formats, and a regex for the literal parts of a format code.
TIME_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
FORMAT_LITERAL_PATTERN = r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]'

DECODED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("dataset", pa.string()),
        ("file_format", pa.string()),
        # Populated on data rows.
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.binary())),
        ("other_cells", pa.map_(pa.string(), pa.binary())),
        *(
            (name, pa.list_(arrow_type))
            for name, arrow_type in TYPED_LIST_COLUMNS.values()
        ),
        # Populated on the single status row emitted for each file.
        ("file_name", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("status", pa.string()),
        ("row_count", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)


class DecodeOptions(NamedTuple):
    """File parsing options that vary by use case.

    Attributes:
        any_flags: Accept 0, 1 and text in a workbook's boolean columns, in addition to boolean cells.
        keep_before_cut: Keep the complete records of a CSV file that is truncated inside a quoted field,
            and mark the file as ``partial``.
        mark_kinds: Prefix each workbook cell with its type code from ``CELL_KINDS``.
    """

    any_flags: bool = False
    keep_before_cut: bool = False
    mark_kinds: bool = False


class TruncatedRecordError(ValueError):
    """Raised when a CSV file ends inside a quoted field."""


def read_csv_records(content: bytes) -> Records:
    """Yield the records of a UTF-8 CSV file, numbered from 0 and skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    # Append a blank line as a sentinel: it parses as an empty record unless it falls inside an unclosed quote.
    lines = chain(
        io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""), ["\n"]
    )
    row_number, previous_record = 0, []
    for record in csv.reader(lines):
        if previous_record:
            yield row_number, previous_record
            row_number += 1
        previous_record = record
    if previous_record:
        raise TruncatedRecordError(
            f"the file ends inside a quoted field of record {row_number}"
        )


def read_workbook_records(content: bytes, mark_kinds: bool = False) -> Records:
    """Yield the non-empty rows of an XLSX workbook's first sheet, with their sheet row numbers."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        namespace = workbook.tag.removesuffix("workbook")
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )

        def iter_elements(
            rel: ElementTree.Element, tag: str
        ) -> Iterator[ElementTree.Element]:
            with archive.open(
                posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
            ) as part:
                for _, element in ElementTree.iterparse(part):
                    if element.tag == tag:
                        yield element
                        element.clear()

        string_rels = [
            rel for rel in relationships if rel.get("Type").endswith("/sharedStrings")
        ]
        shared_strings = [
            _parse_rich_text(item, namespace)
            for rel in string_rels
            for item in iter_elements(rel, namespace + "si")
        ]
        style_rels = [
            rel
            for rel in relationships
            if mark_kinds and rel.get("Type").endswith("/styles")
        ]
        stylesheets = (
            stylesheet
            for rel in style_rels
            for stylesheet in iter_elements(rel, namespace + "styleSheet")
        )
        time_styles = {
            style
            for stylesheet in stylesheets
            for style in _find_time_styles(stylesheet, namespace)
        }
        first_sheet = workbook.find(f"{namespace}sheets/{namespace}sheet")
        sheet_rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        column_index = cache(_column_index)

        row_number = 0
        for row in iter_elements(
            next(rel for rel in relationships if rel.get("Id") == sheet_rel_id),
            namespace + "row",
        ):
            row_number = int(row.get("r", row_number + 1))
            values: list = []
            for cell in row.findall(namespace + "c"):
                if cell_ref := cell.get("r"):
                    values += [None] * (
                        column_index(cell_ref.rstrip(string.digits)) - len(values)
                    )
                value = _parse_cell_value(cell, shared_strings, namespace)
                if mark_kinds and value is not None:
                    value = CELL_KINDS[_infer_cell_kind(cell, time_styles)] + str(value)
                values.append(value)
            if any(value is not None for value in values) or row.findtext(
                f"{namespace}c/{namespace}v"
            ):
                yield row_number, values


def _column_index(letters: str) -> int:
    if not 0 < len(letters) <= 3:
        raise ValueError(f"{letters!r} is not a column")
    return (
        reduce(
            lambda acc, letter: acc * 26 + string.ascii_uppercase.index(letter) + 1,
            letters,
            0,
        )
        - 1
    )


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    runs = item.findall(namespace + "r") or [item]
    return "".join([run.findtext(namespace + "t", "") for run in runs])


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str], namespace: str
) -> str | bool | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _parse_rich_text(item, namespace)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return raw_value in ("1", "true") if cell_type == "b" else raw_value


def _find_time_styles(stylesheet: ElementTree.Element, namespace: str) -> Iterator[str]:
    """Yield the indices of the cell styles that format a number as a date or time."""
    custom_formats = {
        fmt.get("numFmtId"): fmt.get("formatCode", "")
        for fmt in stylesheet.iterfind(f"{namespace}numFmts/{namespace}numFmt")
    }
    for index, style in enumerate(
        stylesheet.iterfind(f"{namespace}cellXfs/{namespace}xf")
    ):
        format_id = style.get("numFmtId", "0")
        if format_id in custom_formats:
            is_time = re.search(
                "[dmyhs]",
                re.sub(FORMAT_LITERAL_PATTERN, "", custom_formats[format_id].lower()),
            )
        else:
            is_time = int(format_id) in TIME_FORMAT_IDS
        if is_time:
            yield str(index)


def _infer_cell_kind(cell: ElementTree.Element, time_styles: set[str]) -> str:
    if cell.get("t", "n") == "n":
        return "time" if cell.get("s", "0") in time_styles else "number"
    return "boolean" if cell.get("t") == "b" else "text"


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    declared: Mapping[str, Mapping[str, str]],
    rules: DecodeOptions = DecodeOptions(),
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into data rows plus one status row per file.

    Each file's rows are buffered as Arrow batches until the whole file has been read, so a file that fails
    partway through emits no data rows.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for index in range(batch.num_rows):
            [file] = batch.slice(index, 1).to_pylist()
            for decoded_batch in _decode_file(
                file, declared.get(file["dataset"], {}), rules
            ):
                buffer.append(decoded_batch)
                if len(buffer) >= 100 or sum(map(len, buffer)) >= ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_file(
    file: dict, columns: Mapping[str, str], rules: DecodeOptions
) -> list[pa.RecordBatch]:
    def build_status_batch(status: str, **details) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{**file, "status": status, **details}], DECODED_SCHEMA
        )

    if file["content"] is None:
        return [build_status_batch("missing", error="nothing was delivered")]
    if not file["content"]:
        return [build_status_batch("failed", error="the file is empty")]
    if file["file_format"] not in ("csv", "feather", "xlsx"):
        return [
            build_status_batch(
                "failed", error=f"unknown format {file['file_format']!r}"
            )
        ]
    header, batches, status, error_message = [], [], "loaded", None
    try:
        if file["file_format"] == "feather":
            table = pa.ipc.open_file(file["content"]).read_all()
            table.validate(full=True)
            header = table.column_names
            batches.extend(_iter_typed_batches(file, table, columns))
        else:
            header, records = _read_header_and_records(file, rules)
            batches.extend(_iter_text_batches(file, header, records, columns, rules))
    except Exception as error:
        # Corrupt files raise many unrelated exception types from the zip, XML, text and Arrow readers.
        status, error_message = "partial", f"{type(error).__name__}: {error}"
        if not (rules.keep_before_cut and isinstance(error, TruncatedRecordError)):
            return [build_status_batch("failed", error=error_message)]
    return [
        *batches,
        build_status_batch(
            status, header=header, row_count=sum(map(len, batches)), error=error_message
        ),
    ]


def _read_header_and_records(
    file: dict, rules: DecodeOptions
) -> tuple[list[str], Records]:
    is_csv = file["file_format"] == "csv"
    records = (
        read_csv_records(file["content"])
        if is_csv
        else read_workbook_records(file["content"], rules.mark_kinds)
    )
    prefix_length = int(rules.mark_kinds and not is_csv)
    return [
        "" if name is None else str(name)[prefix_length:]
        for name in next(records, (0, []))[1]
    ], records


def _index_header(header: Sequence[str]) -> dict[str, int]:
    """Map each trimmed, lowercased column name to the position of its first occurrence."""
    positions: dict[str, int] = {}
    for position, name in enumerate(header):
        positions.setdefault(name.strip(" ").lower(), position)
    positions.pop("", None)
    return positions


def _iter_text_batches(
    file: dict,
    header: list[str],
    records: Records,
    columns: Mapping[str, str],
    rules: DecodeOptions,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with declared columns in schema order and undeclared columns in a map keyed by name."""
    positions = _index_header(header)
    strict_booleans = file["file_format"] == "xlsx" and not rules.any_flags

    def extract_column(chunk: list[tuple[int, Sequence]], name: str) -> pa.Array:
        position = positions.get(name)
        values = [
            row[position] if position is not None and position < len(row) else None
            for _, row in chunk
        ]
        if strict_booleans and name in columns:
            is_boolean_column = columns[name] == "boolean"
            values = [
                value if isinstance(value, bool) == is_boolean_column else None
                for value in values
            ]
        return pa.array(
            [str(value) if isinstance(value, bool) else value for value in values],
            pa.binary(),
        )

    for chunk in _chunk_records(records):
        cells = {name: extract_column(chunk, name) for name in {**columns, **positions}}
        yield _build_record_batch(
            file, [row_number for row_number, _ in chunk], columns, cells, {}
        )


def _chunk_records(records: Records) -> Iterator[list[tuple[int, Sequence]]]:
    """Yield chunks of up to ``ROWS_PER_BATCH`` records. On truncation, flush the complete records before re-raising."""
    chunk = []
    try:
        for record in records:
            chunk.append(record)
            if len(chunk) == ROWS_PER_BATCH:
                yield chunk
                chunk = []
    except TruncatedRecordError:
        yield chunk
        raise
    yield chunk


def _iter_typed_batches(
    file: dict, table: pa.Table, columns: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`_iter_text_batches`, but columns that cast losslessly to their declared type stay typed."""
    start_row = 1
    for batch in table.to_batches(ROWS_PER_BATCH):
        arrays = {
            name: _normalize_array(batch.column(position))
            for name, position in _index_header(table.column_names).items()
        }
        typed_arrays = {
            name: cast_array
            for name in arrays
            if (cast_array := _try_lossless_cast(arrays[name], columns.get(name)))
            is not None
        }
        cells = {
            name: _cast_to_binary(values)
            for name, values in arrays.items()
            if name not in typed_arrays
        }
        yield _build_record_batch(
            file,
            np.arange(start_row, start_row + len(batch)),
            columns,
            cells,
            typed_arrays,
        )
        start_row += len(batch)


def _normalize_array(values: pa.Array) -> pa.Array:
    """Decode dictionary arrays, convert timezone-aware timestamps to UTC and truncate timestamps to microseconds."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    return (
        values.cast(pa.timestamp("us"), safe=False)
        if pa.types.is_timestamp(values.type)
        else values
    )


def _try_lossless_cast(values: pa.Array, declared: str | None) -> pa.Array | None:
    if declared not in TYPED_LIST_COLUMNS:
        return None
    target_type = TYPED_LIST_COLUMNS[declared][1]
    type_checks = pa.types.is_temporal, pa.types.is_boolean, pa.types.is_primitive
    if any(check(values.type) != check(target_type) for check in type_checks):
        return None
    try:
        return values.cast(target_type)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None


def _cast_to_binary(values: pa.Array) -> pa.Array:
    if pa.types.is_nested(values.type):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.binary(),
        )
    needs_string_cast = pa.types.is_primitive(values.type) or pa.types.is_decimal(
        values.type
    )
    return (values.cast(pa.string()) if needs_string_cast else values).cast(pa.binary())


def _build_record_batch(
    file: dict,
    row_numbers: Sequence[int],
    columns: Mapping[str, str],
    cells: Mapping[str, pa.Array],
    typed_arrays: Mapping[str, pa.Array],
) -> pa.RecordBatch:
    num_rows = len(row_numbers)

    def build_list_array(
        names: Sequence[str], arrays: Mapping[str, pa.Array], arrow_type: pa.DataType
    ) -> pa.ListArray:
        stacked = pa.chunked_array(
            [arrays.get(name, pa.nulls(num_rows, arrow_type)) for name in names],
            arrow_type,
        ).combine_chunks()
        row_major_indices = (
            np.arange(num_rows * len(names)).reshape(len(names), num_rows).T.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * len(names),
            stacked.take(row_major_indices),
        )

    undeclared_columns = [name for name in cells if name not in columns]
    other_names = pa.array(undeclared_columns * num_rows, pa.string())
    other_cells = build_list_array(undeclared_columns, cells, pa.binary())
    field_arrays = {
        "row_no": pa.array(row_numbers, pa.int32()),
        "cells": build_list_array(list(columns), cells, pa.binary()),
        "other_cells": pa.MapArray.from_arrays(
            other_cells.offsets, other_names, other_cells.values
        ),
    }
    field_arrays |= {
        name: pa.array([file[name]] * num_rows, DECODED_SCHEMA.field(name).type)
        for name in DECODED_SCHEMA.names[:3]
    }
    if typed_arrays:
        for declared_type, (field, arrow_type) in TYPED_LIST_COLUMNS.items():
            field_arrays[field] = build_list_array(
                [name for name in columns if columns[name] == declared_type],
                typed_arrays,
                arrow_type,
            )
    return pa.record_batch(
        [
            field_arrays.get(field.name, pa.nulls(num_rows, field.type))
            for field in DECODED_SCHEMA
        ],
        schema=DECODED_SCHEMA,
    )
