"""Helpers for building minimal xlsx files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_uppercase
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML. ``column``, if set, overrides its positional column."""

    kind: str
    inner: str
    column: str | None = None


def workbook(
    sheets: Mapping[str, Mapping[int, Sequence]], shared_strings: bool = True
) -> bytes:
    """Build xlsx bytes from ``{sheet name: {row number: cell values}}``. A None value skips that cell."""
    string_table: list[str] = []

    def to_raw_cell(value: object) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell("b", f"<v>{int(value)}</v>")
        if not isinstance(value, str):
            return RawCell("n", f"<v>{value}</v>")
        if not shared_strings:
            return RawCell("inlineStr", f"<is><t>{escape(value)}</t></is>")
        string_table.append(f"<si><t>{escape(value)}</t></si>")
        return RawCell("s", f"<v>{len(string_table) - 1}</v>")

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            (column, to_raw_cell(value))
            for column, value in zip(_COLUMN_LETTERS, values)
            if value is not None
        )
        body = "".join(
            f'<c r="{c.column or column}{row_number}" t="{c.kind}">{c.inner}</c>'
            for column, c in cells
        )
        return f'<row r="{row_number}">{body}</row>'

    parts = {
        "_rels/.rels": _build_relationships_xml([("officeDocument", "xl/workbook.xml")])
    }
    for n, rows in enumerate(sheets.values()):
        body = "".join(build_row_xml(*numbered_row) for numbered_row in rows.items())
        parts[f"xl/worksheets/part{n}.xml"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 7}" r:id="link{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_MAIN_NS}">{"".join(string_table)}</sst>'
    )
    targets = [("worksheet", f"/xl/worksheets/part{n}.xml") for n in range(len(sheets))]
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(
        [*targets, ("sharedStrings", "sharedStrings.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="link{n}" Type="{_OFFICE_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(relationships)}</Relationships>'
    )
