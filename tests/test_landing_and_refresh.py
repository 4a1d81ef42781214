"""Landing files, staging and stored refreshes."""

from __future__ import annotations

import datetime as dt
from berthwise import session
from berthwise.operators import bronze, silver
from berthwise.plans import jobs, refresh
from berthwise.plans.tables import ScheduleTables
from berthwise.sources import tables
from tests.test_expressions import _xlsx

STAMP = dt.datetime(2026, 7, 1, 0, 0)

# Made-up landing files for the test: two good files, one header-only
# workbook and one of each kind of failure.
HTML = (
    "<html><head><meta charset=udf-8></head><body><table>"
    "<tr><th>h1</th><th>h2</th></tr><tr><td>B1</td><td>10</td></tr><tr><td>B2</td><td> 20 </td></tr>"
    "</table></body></html>"
).encode("utf-8")
XML = (
    '<Root xmlns="urn:x"><ColumnInfo><Column id="plvBerth"/><Column id="plvAtb"/></ColumnInfo>'
    '<Rows><Row><Col id="plvBerth">601</Col></Row></Rows></Root>'
).encode()


def _files(spark):
    rows = [
        ("/landing/terminal_1_schedule_20260630_08.xls", HTML),
        ("/landing/terminal_6_schedule_20260630_09.XML", XML),
        ("/landing/terminal_3_schedule_20260630_10.xlsx", _xlsx([["title"], ["선석", "양하"]])),
        ("/landing/terminal_3_schedule_20260630_11.xlsx", b"PK\x03\x04 truncated"),
        ("/landing/terminal_6_schedule_20260630_12.xml", b"<Root><Row/></Root>"),
        ("/landing/terminal_6_schedule_20260630_13.xml", b""),
        ("/landing/terminal_9999_schedule_20260630_08.xls", HTML),
        ("/landing/schedule_export_1_20260630.xls", HTML),
        ("/landing/terminal_1_schedule_20261345_07.xls", HTML),
        ("/landing/terminal_1_schedule_20260630_08.txt", b"not a schedule"),
        ("/landing/archive/terminal_1_schedule_20260630_07.xls", HTML),
    ]
    data = [(p, STAMP, len(c), bytearray(c)) for p, c in rows]
    return spark.createDataFrame(data, "path string, modification_time timestamp, length long, content binary")


def _terminals(spark):
    return spark.createDataFrame(
        [(1, "terminal_1", None, 1, "xls", "no_header", None), (3, "terminal_3", None, 3, "xlsx", "header_row", 1),
         (6, "terminal_6", None, 6, "xml", "xml_custom", None)],
        "terminal_no long, terminal_id string, terminal_name string, layout_no int, file_format string, "
        "header_mode string, header_row int",
    )


def test_refresh_twice_changes_nothing(spark, small_dir):
    t = ScheduleTables(spark, small_dir)
    wh = refresh.Warehouse(spark, session.work_folder(spark, "twice"))
    refresh.load_history(wh, t.rows, t.terminals, t.layouts)
    files = tables.landing_files(spark, small_dir)
    first = refresh.full_refresh(wh, files, t.terminals, t.layouts, dt.date(2026, 6, 30))
    snap1 = sorted(first.collect())
    counts1 = {n: wh.table(n).count() for n in ("bronze", "silver", "error_log", "change_history")}
    second = refresh.full_refresh(wh, files, t.terminals, t.layouts, dt.date(2026, 6, 30))
    assert sorted(second.collect()) == snap1
    assert {n: wh.table(n).count() for n in counts1} == counts1
    batch_hourly = jobs.full_refresh(spark, small_dir)
    assert sorted(batch_hourly.collect()) == snap1


def _workbook(rows: str, styles: str = "") -> bytes:
    import io
    import zipfile

    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {space}><sheetData>{rows}</sheetData></worksheet>")
        book.writestr("xl/styles.xml", f"<styleSheet {space}>{styles}</styleSheet>")
    return buffer.getvalue()
