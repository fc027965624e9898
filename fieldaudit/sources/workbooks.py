"""Read a shared option list from the first sheet of its category workbook."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from fieldaudit.sources.stata import format_decimal


def read_options(content: bytes) -> list[list[str | None]]:
    """Return the code and title of each row whose ``id`` is a 32-bit integer, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        rows = dict(_read_first_sheet(workbook))
    col_numbers = {
        name: col_number
        for col_number, name in sorted(rows.pop(1, {}).items(), reverse=True)
    }
    if "id" not in col_numbers:
        raise ValueError("the first sheet has no column named id")
    options = (
        [cells.get(col_numbers["id"], ""), cells.get(col_numbers.get("text")) or None]
        for cells in rows.values()
    )
    return [[code, title] for code, title in options if _is_int32(code)]


def _is_int32(cell: str) -> bool:
    return (
        bool(re.fullmatch("-?0*[0-9]{1,10}", cell)) and -(2**31) <= float(cell) < 2**31
    )


def _read_first_sheet(
    workbook: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its cells keyed by column number, inferring numbers the file omits."""

    def read_xml_part(name: str) -> Element:
        return ElementTree.fromstring(
            workbook.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
        )

    relationships = list(read_xml_part("_rels/workbook.xml.rels"))
    (sheet_id,) = (
        v
        for k, v in read_xml_part("workbook.xml").find("{*}sheets/{*}sheet").items()
        if k.endswith("}id")
    )
    (sheet,) = (
        read_xml_part(rel.get("Target"))
        for rel in relationships
        if rel.get("Id") == sheet_id
    )
    string_tables = (
        read_xml_part(rel.get("Target"))
        for rel in relationships
        if rel.get("Type").endswith("/sharedStrings")
    )
    shared_strings = [
        _extract_rich_text(entry)
        for table in string_tables
        for entry in table.iterfind("{*}si")
    ]

    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        col_number = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            col_letters = cell.get("r", "").rstrip("0123456789")
            col_number = (
                sum(
                    26**i * (ord(c) - ord("@"))
                    for i, c in enumerate(reversed(col_letters))
                )
                or col_number + 1
            )
            cells[col_number] = _get_cell_text(cell, shared_strings)
        yield row_number, cells


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    return format_decimal(float(value)) if value and cell_type == "n" else value


def _extract_rich_text(entry: Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in entry.iterfind(path)
    )
