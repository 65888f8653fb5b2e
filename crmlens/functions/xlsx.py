"""A values-only codec for spreadsheet workbooks (Office Open XML, ``.xlsx``).

Reads and writes cell values of named sheets: text, numbers and booleans,
with a header row and no styling. It is the per-file helper behind the
workbook source and sink, run inside Spark tasks, one workbook per call.
Reading handles shared and inline strings and sparse rows (cells located by
their reference, such as ``C7``).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

# Rows one sheet can hold, header included.
MAX_SHEET_ROWS = 1_048_576

# Namespaces of the workbook parts.
NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
NS_TYPES = "http://schemas.openxmlformats.org/package/2006/content-types"
# Content and relationship types of the parts this codec writes.
TYPE_WORKBOOK = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"
TYPE_WORKSHEET = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
TYPE_RELS = "application/vnd.openxmlformats-package.relationships+xml"
REL_OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"
REL_WORKSHEET = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"

_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(ord("A") + rem) + out
    return out


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, Decimal)) and value == value:
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    text = escape(str(value))
    space = ' xml:space="preserve"' if text != text.strip() else ""
    return f'<c r="{ref}" t="inlineStr"><is><t{space}>{text}</t></is></c>'


def _sheet_xml(header: Sequence[str], rows: Iterable[Sequence]) -> Iterator[str]:
    yield f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{NS_MAIN}"><sheetData>'
    letters = [column_letters(i) for i in range(len(header))]
    for r, values in enumerate([header, *rows], start=1):
        if r > MAX_SHEET_ROWS:
            raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} rows")
        cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
        yield f'<row r="{r}">{cells}</row>'
    yield "</sheetData></worksheet>"


# Fixed member time, so equal content gives equal bytes.
_ZIP_TIME = (1980, 1, 1, 0, 0, 0)


class _Zip(zipfile.ZipFile):
    def writestr(self, name, data, *args, **kwargs):
        info = zipfile.ZipInfo(name, date_time=_ZIP_TIME)
        info.compress_type = zipfile.ZIP_DEFLATED
        return super().writestr(info, data)

    def open_member(self, name):
        info = zipfile.ZipInfo(name, date_time=_ZIP_TIME)
        info.compress_type = zipfile.ZIP_DEFLATED
        return self.open(info, "w")


def encode_workbook(sheets: Mapping[str, tuple[Sequence[str], Iterable[Sequence]]]) -> bytes:
    """A workbook with one sheet per entry ``name -> (header, rows)``."""
    buf = io.BytesIO()
    names = list(sheets)
    with _Zip(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{TYPE_WORKSHEET}"/>'
            for i in range(1, len(names) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Types xmlns="{NS_TYPES}">'
            f'<Default Extension="rels" ContentType="{TYPE_RELS}"/><Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{TYPE_WORKBOOK}"/>{overrides}</Types>',
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS_PKG_REL}">'
            f'<Relationship Id="rId1" Type="{REL_OFFICE_DOCUMENT}" Target="xl/workbook.xml"/></Relationships>',
        )
        sheet_list = "".join(
            f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
            for i, n in enumerate(names, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{NS_MAIN}" xmlns:r="{NS_REL}">'
            f"<sheets>{sheet_list}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{REL_WORKSHEET}" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(names) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS_PKG_REL}">{rels}</Relationships>',
        )
        for i, name in enumerate(names, start=1):
            header, rows = sheets[name]
            with z.open_member(f"xl/worksheets/sheet{i}.xml") as part:
                for chunk in _sheet_xml(header, rows):
                    part.write(chunk.encode("utf-8"))
    return buf.getvalue()


def _q(tag: str, ns: str = NS_MAIN) -> str:
    return f"{{{ns}}}{tag}"


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_q("t")))


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ET.fromstring(z.read("xl/workbook.xml"))
    return [s.get("name") for s in root.iter(_q("sheet"))]


def read_sheet_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of ``sheet`` as lists of cell texts (None for empty cells), in sheet order.

    Empty rows inside the sheet are yielded as empty lists so that positions
    follow the sheet. Raises ``KeyError`` when the workbook has no such sheet.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in book.iter(_q("sheet")):
            if s.get("name") == sheet:
                rid = s.get(_q("id", NS_REL))
        if rid is None:
            raise KeyError(sheet)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(_q("Relationship", NS_PKG_REL)) if r.get("Id") == rid)
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            strings = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(_q("si"))]
        expected = 1
        with z.open(part) as stream:
            for _, row in ET.iterparse(stream):
                if row.tag != _q("row"):
                    continue
                number = int(row.get("r") or expected)
                while expected < number:
                    yield []
                    expected += 1
                values: list[str | None] = []
                for pos, c in enumerate(row.iter(_q("c"))):
                    ref = _REF.match(c.get("r") or "")
                    col = column_index(ref.group(1)) if ref else pos
                    kind = c.get("t")
                    v = c.find(_q("v"))
                    if kind == "inlineStr":
                        text = _text(c)
                    elif kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif v is not None:
                        text = v.text
                        if kind == "b":
                            text = "true" if text == "1" else "false"
                    else:
                        text = None
                    values.extend([None] * (col + 1 - len(values)))
                    values[col] = text
                yield values
                expected = number + 1
                row.clear()
