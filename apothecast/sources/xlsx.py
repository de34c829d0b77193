"""Read raw cell values from an xlsx file. This runs on executors; all type conversion is left to Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Collection, Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROW, MAX_COLUMN = 1_048_576, 16_384


class SheetRow(NamedTuple):
    """A non-empty row. ``cells`` maps 1-based column numbers to text; ``numeric`` lists the numeric columns."""

    sheet_row: int
    cells: dict[int, str]
    numeric: list[int]


class Workbook:
    """An xlsx reader that loads shared strings up front and parses rows lazily. Raises if the file is corrupt."""

    def __init__(self, content: bytes, sheet_names: Collection[str]) -> None:
        self._archive = archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = next(
            path
            for rel_type, path in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_path)
        self._shared = [
            _join_text_runs(item)
            for rel_type, path in relationships.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, path, "si")
        ]
        self.sheets: dict[str, str] = {}
        for sheet in _iter_elements(archive, workbook_path, "sheet"):
            if sheet.get("name") in sheet_names:
                rel_id = next(
                    value
                    for name, value in sheet.attrib.items()
                    if name.endswith("}id")
                )
                self.sheets[sheet.get("name")] = relationships[rel_id][1]

    def rows(self, sheet_name: str) -> Iterator[SheetRow]:
        """Iterate over the non-empty rows of a sheet listed in ``sheets``."""
        return _iter_non_empty_rows(
            self._archive, self.sheets[sheet_name], self._shared
        )


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    tag_suffix = "}" + tag
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    part_dir, name = posixpath.split(part_path)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(part_dir, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(
            archive, posixpath.join(part_dir, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _join_text_runs(item: Element) -> str:
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    return "".join(
        node.text or ""
        for run in runs
        for node in run.iter()
        if node.tag.endswith("}t")
    )


def _iter_non_empty_rows(
    archive: zipfile.ZipFile, path: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_number = 0
    for element in _iter_elements(archive, path, "row"):
        row_number = int(element.get("r", row_number + 1))
        namespace = element.tag.removesuffix("row")
        row = SheetRow(row_number, {}, [])
        column_number = 0
        for cell in element.findall(f"{namespace}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if not (1 <= row_number <= MAX_ROW and 1 <= column_number <= MAX_COLUMN):
                raise ValueError(
                    f"cell outside the sheet: row {row_number}, column {column_number}"
                )
            if text := _read_cell_text(cell, namespace, shared_strings):
                row.cells[column_number] = text
                if cell.get("t", "n") == "n":
                    row.numeric.append(column_number)
        if row.cells:
            yield row


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number


def _read_cell_text(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "e":
        return None
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    return shared_strings[int(value)] if cell_type == "s" and value else value
