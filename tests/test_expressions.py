"""Golden cases for the column expressions and the per-file decoders."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from berthwise.functions import keys, text, times


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("2,140 /88 / 7", [2140, 88, 7]),
        ("30//6", [30, 6, None]),
        ("-2/41/9", [None, 41, 9]),
        ("5／16｜0", [5, 16, 0]),
        ("1,015 /960 / 12", [1015, 960, 12]),
        ("  ", [None, None, None]),
        (None, [None, None, None]),
        ("12.0 | 3", [None, 3, None]),
    ],
)
def test_split_packed(spark, cell, expected):
    assert _one(spark, cell, text.split_packed) == expected


@pytest.mark.parametrize("cell, expected", [("1,015", 1015), ("-5", -5), ("12.0", None), ("abc", None), ("99999999999", None)])
def test_to_count(spark, cell, expected):
    assert _one(spark, cell, text.to_count) == expected


@pytest.mark.parametrize(
    "cell, expected",
    [(" \tB1　", "B1"), ("nan", None), ("None", None), ("<NA>", None), ("  ", None), ("NaN", "NaN"), (" a b ", "a b")],
)
def test_clean_text(spark, cell, expected):
    assert _one(spark, cell, text.clean_text) == expected


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("2026-06-27 05:59:00", dt.datetime(2026, 6, 27, 5, 59)),
        ("2026-06-27 05:59", dt.datetime(2026, 6, 27, 5, 59)),
        ("2026/06/27 05:59", dt.datetime(2026, 6, 27, 5, 59)),
        ("2026-06-27", dt.datetime(2026, 6, 27)),
        ("2026-02-30 10:00", None),
        ("2026-06-27 24:00", None),
        ("2026.06.27 10:00", None),
        ("06-27 10:00", None),
        ("TBD", None),
        ("미정", None),
        ("2026-06-27 10:00 est", None),
        ("2026-6-27 10:00", None),
    ],
)
def test_parse_time(spark, cell, expected):
    assert _one(spark, cell, times.parse_time) == expected


def test_work_date_starts_at_six(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 27, 5, 59),), (dt.datetime(2026, 6, 27, 6, 0),)], "t timestamp")
    got = [r[0] for r in df.select(times.work_date(F.col("t"))).collect()]
    assert got == [dt.date(2026, 6, 26), dt.date(2026, 6, 27)]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(49680,), (-49680,), (1800,)], "s long")
    got = [r[0] for r in df.select(times.round_div(F.col("s"), 86400)).collect()]
    assert got == [0.58, -0.58, 0.02]


def test_file_name_ids(spark):
    df = spark.createDataFrame([("terminal_1_schedule_20260626_10.xls", 1)], "f string, r int")
    no = keys.terminal_no(F.col("f"))
    row = df.select(
        keys.snapshot_time(F.col("f")).alias("t"),
        keys.snapshot_id(no, F.col("f")).alias("s"),
        keys.bronze_row_id(no, F.col("f"), F.col("r")).alias("b"),
    ).first()
    assert row.t == dt.datetime(2026, 6, 26, 10)
    assert row.s == "1_20260626_10"
    assert row.b == "brz_01_20260626_10_0001"


def test_business_key_skips_nulls(spark):
    df = spark.createDataFrame(
        [("terminal_2", "MISB-002/2026", "GJ626W/GJ626W", dt.date(2026, 7, 3)), ("terminal_5", None, None, dt.date(2026, 7, 3))],
        "t string, m string, s string, d date",
    )
    got = [r[0] for r in df.select(keys.business_key(F.col("t"), F.col("m"), F.col("s"), F.col("d"))).collect()]
    assert got == ["terminal_2_MISB-002/2026_GJ626W/GJ626W_2026-07-03", "terminal_5_2026-07-03"]


def test_gold_key_fallbacks(spark):
    rows = [
        (None, None, None, None, "C1", 10, None, dt.date(2026, 7, 3)),
        (None, None, None, None, None, None, None, None),
        ("  ", "V1 ", None, None, None, 1, 2, dt.date(2026, 7, 3)),
    ]
    df = spark.createDataFrame(rows, "mv string, vn string, sv string, rt string, ca string, d int, l int, w date")
    ident, kind = keys.gold_identity(*[F.col(c) for c in ("mv", "vn", "sv", "rt", "ca", "d", "l")])
    got = [(r[0], r[1]) for r in df.select(keys.gold_key(ident, F.col("w")), kind).collect()]
    assert got == [
        ("WEAK_C1_10_0_2026-07-03", "weak_carrier_workload"),
        ("UNKNOWN_0_0_UNKNOWN_DATE", "unknown"),
        ("VN_V1_2026-07-03", "vessel_name"),
    ]


# --- decoders: files built here, read back -------------------------------------

def _xlsx(rows):
    """A minimal workbook with inline strings and numeric cells (made up for the test)."""
    def col(i):
        return chr(ord("A") + i)

    body = []
    for r, cells in enumerate(rows, start=1):
        cs = []
        for i, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{col(i)}{r}"
            if isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        body.append(f'<row r="{r}">{"".join(cs)}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f'<sheetData>{"".join(body)}</sheetData></worksheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_union_sources_pads_and_keeps_duplicates(spark):
    from berthwise.operators import bronze

    a = spark.createDataFrame([("x", 1)], "k string, a int")
    b = spark.createDataFrame([("x", "t"), ("x", "t")], "k string, b string")
    out = bronze.union_sources([a, b])
    assert out.columns == ["k", "a", "b"]
    assert out.count() == 3


def test_expand_hours_bounds(spark):
    from berthwise.operators import gold

    calls = spark.createDataFrame(
        [(dt.datetime(2026, 6, 1, 10, 30), dt.datetime(2026, 6, 1, 12, 30))], "eta timestamp, etd timestamp"
    )
    assert [r.work_hour.hour for r in gold.expand_hours(calls).collect()] == [10, 11, 12]


def test_dirty_names_and_counts_do_not_stop_the_load(spark):
    """Made-up headers that become equal, and a stay of a hundred years."""
    import datetime as dt

    from berthwise.functions import text
    from berthwise.operators import gold

    row = spark.sql("SELECT map('A B', '1', 'A_B', '2', 'c', '3') AS f").select(text.sanitize_keys(F.col("f")).alias("f")).first()
    assert row.f == {"A_B": "1", "A_B_2": "2", "c": "3"}
    calls = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 30), dt.datetime(2126, 1, 1, 9, 5))], "eta timestamp, etd timestamp")
    hours = gold.expand_hours(calls).agg(F.count("*").alias("n"), F.countDistinct("work_hour").alias("d"), F.min("work_hour").alias("a"), F.max("work_hour").alias("b")).first()
    assert hours.n == hours.d == 36524 * 24
    assert (hours.a, hours.b) == (dt.datetime(2026, 1, 1, 10), dt.datetime(2126, 1, 1, 9))
