"""Per-file XLSX parser that reads the raw cell values of a workbook's first sheet.

This module is pickled by value and runs on the executors, so it imports nothing from this package.
XML names are matched without their namespaces, which differ between versions of the format.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Maps each column number in a row to (raw text or None if empty, whether the cell is numeric).
Cells = dict[int, tuple[str | None, bool]]


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield the row number and cells of each row in the first sheet that has at least one cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_children(archive, strings_part, "{*}sst")
            ]
            if strings_part
            else []
        )
        row_number = 0
        for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if cells := _parse_cells(row, shared_strings):
                yield row_number, cells


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in tab order and of the shared strings table."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return targets


def _iter_children(
    archive: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of an element, parsing the document in chunks to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as source:
        while chunk := source.read(2**14):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _parse_cells(row: Element, shared_strings: list[str]) -> Cells:
    cell_tag, value_tag, inline_tag = (
        _get_namespace(row) + name for name in ("c", "v", "is")
    )
    cells, column_number = {}, 0
    for cell in row.findall(cell_tag):
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(inline_tag)))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
        cells[column_number] = text or None, cell_type == "n"
    return cells


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    namespace = _get_namespace(item)
    elements = (item, *item.findall(f"{namespace}r"))
    return "".join([element.findtext(f"{namespace}t", "") for element in elements])


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for A7, 27 for AA7, and 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
