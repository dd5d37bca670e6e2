"""Build synthetic landed files and parse them with simple reference readers."""

from __future__ import annotations

import csv
import io
import zipfile
from datetime import datetime
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import feather

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """The XML of a cell after its label, such as ``t="e"><v>#N/A</v>``."""


def workbook(*rows: list, sheet_ending: str = "</sheetData></worksheet>") -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet.

    The empty second sheet is stored as ``sheet1.xml`` to catch readers that select a sheet by file name.
    Cell style 1 is a built-in datetime format, 2 is a custom date format, and 3 is a number format ("2 days").
    """
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        cell_type = "b" if isinstance(value, bool) else "n"
        return (
            ""
            if value is None
            else f'<c r="{cell_ref}" t="{cell_type}"><v>{value + 0}</v></c>'
        )

    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>'
    for row_number, row in enumerate(rows, 1):
        cells = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(ascii_uppercase, row)
        )
        sheet_xml += f'<row r="{row_number}">{cells}</row>'
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="d" Type="{RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
        f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet_xml + sheet_ending,
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="DD/MM/YYYY"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_feather_file(columns: dict[str, list], **options) -> bytes:
    buffer = io.BytesIO()
    feather.write_feather(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def landed(
    file_id: int, dataset: str, file_format: str, content: bytes | None, day: int = 1
) -> dict:
    """Build a ``landed_files`` row."""
    return {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": f"{file_id}.{file_format}",
        "file_format": file_format,
        "landed_at": datetime(2026, 1, day),
        "content": content,
    }


def read_landed_file(file: dict) -> list[list] | None:
    """Return a landed file's header and rows, or None if it is unreadable."""
    if not file["content"]:
        return None
    try:
        if file["file_format"] == "csv":
            return [
                row
                for row in csv.reader(
                    io.StringIO(file["content"].decode("utf-8-sig"), newline="")
                )
                if row
            ]
        if file["file_format"] == "feather":
            table = feather.read_table(io.BytesIO(file["content"]))
            return [
                table.column_names,
                *(list(row.values()) for row in table.to_pylist()),
            ]
        return _read_first_sheet(zipfile.ZipFile(io.BytesIO(file["content"])))
    except (UnicodeDecodeError, pa.ArrowInvalid, zipfile.BadZipFile):
        return None


def _read_first_sheet(archive: zipfile.ZipFile) -> list[list]:
    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda v: shared_strings[int(v)],
        "inlineStr": str,
        "b": lambda v: v == "1",
        "e": lambda v: None,
        "": float,
    }
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    rows = []
    for row in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "row",
    ):
        cells = {
            cell.getAttribute("r")[0]: parsers[cell.getAttribute("t")](get_text(cell))
            for cell in row.childNodes
        }
        if cells:
            rows.append(
                [
                    cells.get(column)
                    for column in ascii_uppercase[
                        : ascii_uppercase.index(max(cells)) + 1
                    ]
                ]
            )
    return rows
