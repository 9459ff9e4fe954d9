"""Per-file decoders for Office Open XML workbooks (.xlsx) and documents (.docx).

Plain functions over the bytes of one file, used inside Arrow-batched Spark tasks
(see :mod:`campusflow.sources.office`).  They follow the public Office Open XML
format: parts are found through relationships, workbook cells are placed by their
reference, shared and inline strings are resolved, and Word cells spanning several
grid columns repeat their text.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree as ET

# Largest uncompressed part read from an archive; bigger parts make the file an error.

REL_OFFICE_DOC = "officeDocument"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el, name: str):
    """Attribute by local name, whatever its namespace."""
    for key, value in el.attrib.items():
        if _local(key) == name:
            return value
    return None


def _children(el, name: str):
    return [c for c in el if _local(c.tag) == name]


def _child(el, name: str):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


class Unreadable(Exception):
    """The bytes are not a readable archive, or a member fails its checksum."""


class NotAWorkbook(Exception):
    """The archive opens but holds no readable workbook or sheet."""


def open_archive(content: bytes) -> zipfile.ZipFile:
    """Open a zip archive and verify every member's checksum."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError) as exc:
        raise Unreadable(str(exc)) from exc
    if bad is not None:
        raise Unreadable(f"checksum failure in {bad}")
    return zf


def _xml(zf: zipfile.ZipFile, name: str):
    """Root element of part ``name``, parsed as it is unpacked; None if there is no such part."""
    if name not in zf.namelist():
        return None
    try:
        with zf.open(name) as part:
            return ET.parse(part).getroot()
    except (ET.ParseError, LookupError) as exc:
        raise NotAWorkbook(f"bad XML in {name}") from exc


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type suffix, absolute target) for ``part``."""
    folder, base = posixpath.split(part)
    root = _xml(zf, posixpath.join(folder, "_rels", base + ".rels"))
    out = {}
    if root is None:
        return out
    for rel in root:
        target = rel.get("Target", "")
        kind = rel.get("Type", "").rsplit("/", 1)[-1]
        if target.startswith("/"):
            path = target.lstrip("/")
        else:
            path = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id", "")] = (kind, path)
    return out


def _main_part(zf: zipfile.ZipFile, default: str) -> str:
    for kind, path in _rels(zf, "").values():
        if kind == REL_OFFICE_DOC:
            return path
    return default


# -- workbooks ----------------------------------------------------------------


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    m = _CELL_REF.match(ref or "")
    if not m:
        return -1
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Text of a string item: its <t>, or its rich-text runs; phonetic runs are left out."""
    t = _child(el, "t")
    parts = [t.text or ""] if t is not None else []
    for r in _children(el, "r"):
        rt = _child(r, "t")
        if rt is not None:
            parts.append(rt.text or "")
    return "".join(parts)


class Workbook:
    """Sheets of one workbook, in workbook order, read on demand."""

    def __init__(self, content: bytes):
        self.zf = open_archive(content)
        names = set(self.zf.namelist())
        self.part = _main_part(self.zf, "xl/workbook.xml")
        if self.part not in names:
            raise NotAWorkbook("no workbook part")
        root = _xml(self.zf, self.part)
        rels = _rels(self.zf, self.part)
        sheets_el = _child(root, "sheets")
        self.sheets: list[tuple[str, str]] = []
        for sh in _children(sheets_el, "sheet") if sheets_el is not None else []:
            rid = _attr(sh, "id")
            target = rels.get(rid, ("", ""))[1]
            self.sheets.append((sh.get("name", ""), target))
        self._shared = None
        self._shared_path = next((p for k, p in rels.values() if k == "sharedStrings"), None)

    @property
    def sheet_names(self) -> list[str]:
        return [name for name, _ in self.sheets]

    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if self._shared_path:
                root = _xml(self.zf, self._shared_path)
                if root is not None:
                    self._shared = [_text_of(si) for si in _children(root, "si")]
        return self._shared

    def rows(self, index: int) -> list[dict[int, str]]:
        """Rows of sheet ``index`` in sheet order, each a dict column -> non-empty text."""
        if index >= len(self.sheets):
            raise NotAWorkbook("sheet missing")
        root = _xml(self.zf, self.sheets[index][1])
        if root is None:
            raise NotAWorkbook("sheet part missing")
        data = _child(root, "sheetData")
        out = []
        for row in _children(data, "row") if data is not None else []:
            cells: dict[int, str] = {}
            next_col = 0
            for c in _children(row, "c"):
                ref = c.get("r")
                col = column_index(ref) if ref else next_col
                next_col = col + 1
                value = self._cell_text(c)
                if value is not None and value != "":
                    cells[col] = value
            out.append(cells)
        return out

    def _cell_text(self, c) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            is_el = _child(c, "is")
            return _text_of(is_el) if is_el is not None else None
        v = _child(c, "v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            try:
                return self.shared_strings()[int(v.text)]
            except (ValueError, IndexError):
                return None
        return v.text


def sheet_table(rows: list[dict[int, str]]) -> tuple[list | None, list[list]]:
    """(header, data rows) of a sheet: cells from column A to the header's last non-empty
    column, missing or empty cells as None.  (None, []) for a sheet without rows."""
    if not rows:
        return None, []
    head = rows[0]
    width = max(head) + 1 if head else 0
    header = [head.get(i) for i in range(width)]
    return header, [[r.get(i) for i in range(width)] for r in rows[1:]]


# What a damaged, encrypted or oddly encoded part can raise.
DECODE_ERRORS = (NotAWorkbook, LookupError, ValueError, zipfile.BadZipFile, zlib.error, OSError, RuntimeError)


def read_workbook(content: bytes, wanted=None):
    """Decode a workbook.

    ``wanted`` is None for the first sheet only, or a set of sheet names.  Returns
    ``(status, sheets)`` with status 'missing', 'corrupt', 'error', 'empty' or 'loaded'
    (judged on the first sheet), and sheets a list of ``(name, header, rows)`` for the
    sheets read.  A wanted sheet that cannot be read has no header and no rows; it does
    not keep the others from being read.
    """
    if not content:
        return "missing", []
    try:
        wb = Workbook(content)
        if not wb.sheets:
            return "error", []
        status, out = "error", []
        for i, name in enumerate(wb.sheet_names):
            if i and (wanted is None or name not in wanted):
                continue
            try:
                header, rows = sheet_table(wb.rows(i))
            except DECODE_ERRORS:
                if wanted is None:
                    return "error", []
                header, rows = None, []
            else:
                status = status if i else "loaded" if rows else "empty"
            if wanted is None or name in wanted:
                out.append((name, header, rows))
        return status, out
    except Unreadable:
        return "corrupt", []
    except DECODE_ERRORS:
        return "error", []


# -- documents ----------------------------------------------------------------


def _paragraph_text(p) -> str:
    """Text of the paragraph's runs; tab stops and other settings are not text."""
    marks = {"tab": "\t", "br": "\n", "cr": "\n", "noBreakHyphen": "-"}
    runs = (run for run in p.iter() if _local(run.tag) == "r")
    nodes = (node for run in runs for node in run)
    return "".join((node.text or "") if _local(node.tag) == "t" else marks.get(_local(node.tag), "") for node in nodes)


def _cell_text(tc) -> str:
    return "\n".join(_paragraph_text(p) for p in _children(tc, "p"))


def _grid_span(tc) -> int:
    pr = _child(tc, "tcPr")
    span = _child(pr, "gridSpan") if pr is not None else None
    try:
        return max(1, int(_attr(span, "val"))) if span is not None else 1
    except (TypeError, ValueError):
        return 1


def _continues_merge(tc) -> bool:
    pr = _child(tc, "tcPr")
    vm = _child(pr, "vMerge") if pr is not None else None
    return vm is not None and _attr(vm, "val") in (None, "continue")


def read_document_tables(content: bytes) -> list[list[list[str]]] | None:
    """Top-level tables of a Word document as rows of cell texts; None if unreadable.

    A cell's text is its paragraphs joined by newlines; a cell spanning n grid columns
    gives its text n times; a cell continuing a vertical merge repeats the text above.
    Nested tables are skipped.  Texts are not stripped here.
    """
    try:
        zf = open_archive(content)
        part = _main_part(zf, "word/document.xml")
        root = _xml(zf, part)
    except (Unreadable, *DECODE_ERRORS):
        return None
    if root is None:
        return None
    body = _child(root, "body")
    if body is None:
        return None
    tables = []
    for tbl in _children(body, "tbl"):
        rows = []
        above: list[str] = []
        for tr in _children(tbl, "tr"):
            row: list[str] = []
            for tc in _children(tr, "tc"):
                span = _grid_span(tc)
                if _continues_merge(tc) and len(above) > len(row):
                    text = above[len(row)]
                else:
                    text = _cell_text(tc)
                row.extend([text] * span)
            rows.append(row)
            above = row
        tables.append(rows)
    return tables
