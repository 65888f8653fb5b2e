import io
import zipfile
from decimal import Decimal

import pytest

from crmlens.functions import xlsx
from crmlens.sinks.workbooks import encode_workbooks, write_files
from crmlens.sources.workbooks import read_sheet, sheet_rows


def test_codec_round_trip_with_odd_values():
    header = ["a", "b", "c"]
    rows = [[1, "  padded ", None], [Decimal("2.50"), "<&\"'>", True], [None, None, None], ["é ü 名", 3.5, False]]
    content = xlsx.encode_workbook({"One": (header, rows), "Two": (["x"], [["y"]])})
    assert xlsx.sheet_names(content) == ["One", "Two"]
    got = list(xlsx.read_sheet_rows(content, "One"))
    assert got[0] == header
    assert got[1] == ["1", "  padded "]
    assert got[2] == ["2.50", "<&\"'>", "true"]
    assert got[3] == []
    assert got[4] == ["é ü 名", "3.5", "false"]
    assert xlsx.encode_workbook({"One": (header, rows)}) == xlsx.encode_workbook({"One": (header, rows)})
    with pytest.raises(KeyError):
        list(xlsx.read_sheet_rows(content, "Missing"))


def _shared_string_workbook() -> bytes:
    """A workbook as other tools write it: shared strings, sparse cells, a gap row."""
    buf = io.BytesIO()
    main = xlsx.NS_MAIN
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{xlsx.NS_REL}"><sheets>'
                   f'<sheet name="Sales Members" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{xlsx.NS_PKG_REL}">'
                   '<Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>_</t></si><si><t>Id</t></si>'
                   '<si><t>Name</t></si><si><t>Team</t></si><si><r><t>A</t></r><r><t>na</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                   '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
                   '<row r="3"><c r="A3"><v>7</v></c><c r="C3" t="s"><v>4</v></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_reader_handles_shared_strings_and_sparse_cells(spark, scratch):
    with open(f"{scratch}/made.xlsx", "wb") as fh:
        fh.write(_shared_string_workbook())
    rows = read_sheet(spark, scratch).collect()
    assert [(r._, r.Id, r.Name, r.Team, r.position) for r in rows] == [(7, None, "Ana", None, 1)]


def test_damaged_workbooks_are_reported(spark, sf001):
    """Made-up files beside real ones: cut short, empty, not a workbook, one that lacks a part, and one without the sheet."""
    good = _shared_string_workbook()
    lacking = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(lacking, "w") as new:
        for name in old.namelist():
            if "sharedStrings" not in name:
                new.writestr(name, old.read(name))
    files = {"good": good, "cut": good[: len(good) // 2], "empty": b"", "text": b"a,b", "lacking": lacking.getvalue(), "null": None,
             "other": xlsx.encode_workbook({"Leavers": (["Id"], [["x"]])})}
    rows = sheet_rows(spark.createDataFrame(list(files.items()), "file_name string, content binary")).collect()
    assert {r.workbook for r in rows if r.error} == {"cut", "empty", "text", "lacking", "null"}
    assert [(r.workbook, r.Name) for r in rows if not r.error] == [("good", "Ana")]
    table = spark.read.parquet(f"{sf001}/roster_workbook.parquet")
    found = sheet_rows(table)
    assert found.where("error is not null").isEmpty()
    holding = {r.file_name for r in table.collect() if "Sales Members" in xlsx.sheet_names(bytes(r.content))}
    assert {r.workbook for r in found.collect()} == holding


def test_large_and_alike_groups_keep_all_rows(spark, scratch):
    # Made-up groups: one larger than a workbook, names that look alike as file names, and none.
    groups = ["North America"] * 7 + ["North_America", "north/america", "none", None]
    rows = spark.createDataFrame([(g, n) for n, g in enumerate(groups)], "region string, _ long").repartition(4)
    books = encode_workbooks(rows, "region", "Sheet", ["_"], max_rows=3)
    index = books.collect()
    assert sorted(b.n_rows for b in index if b.group == "North America") == [1, 3, 3]
    assert len({b.file_name for b in index}) == len(index) == 7
    write_files(books, f"{scratch}/books")
    back = read_sheet(spark, f"{scratch}/books", "Sheet", "_ long").collect()
    assert sorted(r._ for r in back) == list(range(len(groups)))
    for book in {r.workbook for r in back}:
        held = [r._ for r in sorted(back, key=lambda r: r.position) if r.workbook == book]
        assert held == sorted(held)
