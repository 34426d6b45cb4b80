"""Builders for synthetic export files, and a pure Python reference parser for text exports."""

import csv
import io
import re
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.sources.feeds import FEEDS
from tests.awkward import generate_edge_case_rows
from tests.support import utc

LOADED_AT = utc(2025, 1, 6)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """A cell's XML attributes and body, written verbatim, e.g. ``t="b"><v>1</v>``."""


def deliver(
    drop_folder, subfolder, file_id, content, loaded_at=LOADED_AT, name="export"
):
    path = Path(
        drop_folder,
        subfolder,
        f"id{file_id}_at{int(loaded_at.timestamp()) * 10**6}_{name}",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def to_delimited_text(feed, rows):
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=feed.separator)
    writer.writerows(
        [
            [field.header for field in feed.fields],
            *([row.get(c) for c in feed.columns] for row in rows),
        ]
    )
    return buffer.getvalue()


def build_workbook(sheets, use_shared_strings=True):
    """Build an XLSX file from ``{sheet name: rows}``. None omits a cell, and numbers are stored as floats."""
    shared_strings = {}

    def cell_xml(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{float(value):.17g}</v>"
        if use_shared_strings:
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'

    def row_xml(row_number, row):
        letters = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "AA", "AB", "AC"]
        cells = (
            f'<c r="{col}{row_number}" {cell_xml(value)}</c>'
            for col, value in zip(letters, row)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml, rels_xml = (
            "",
            f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>',
        )
        for index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="link{index}"/>'
            )
            rels_xml += f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
            rows_xml = "".join(
                row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        strings_xml = "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{rels_xml}</Relationships>',
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
    return buffer.getvalue()


def to_sheet_rows(feed, rows):
    def to_cell_value(row, field):
        value = row.get(field.name)
        return (
            Decimal(value) if value is not None and field.type == MONEY_TYPE else value
        )

    return [
        [field.header for field in feed.fields],
        *([to_cell_value(row, field) for field in feed.fields] for row in rows),
    ]


def generate_export_rows(seed):
    """Generate rows that an export file can represent: a single load timestamp, and empty strings as nulls."""
    tables = generate_edge_case_rows(seed)

    def to_export_row(row):
        return {name: value for name, value in row.items() if value != ""} | {
            "loaded_at": LOADED_AT
        }

    return {feed: [to_export_row(row) for row in tables[feed]] for feed in FEEDS}


def parse_text(feed, text):
    """Parse delimited text into ``(header, rows)``. The header is None for an empty file."""
    lines = io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
    header, *rows = [
        row for row in csv.reader(lines, delimiter=feed.separator) if row
    ] or [None]
    return header, rows


def _parse_value(text, spark_type):
    if spark_type == "string":
        return text or None
    if spark_type == MONEY_TYPE:
        return (
            Decimal(text)
            if re.fullmatch(r"-?0*[0-9]{1,16}(\.[0-9]{1,2})?", text)
            else None
        )
    limit = 2**31 if spark_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def expected_records(feed, file_id, text, loaded_at=LOADED_AT):
    header, rows = parse_text(feed, text)
    for row in rows:
        cells = dict(zip(header, row))
        raw_values = [cells.get(field.header, "") for field in feed.fields]
        values = [
            _parse_value(cell, field.type)
            for cell, field in zip(raw_values, feed.fields)
        ]
        malformed = len(row) != len(header) or any(
            cell and value is None for cell, value in zip(raw_values, values)
        )
        yield (file_id, *values, loaded_at, malformed)
