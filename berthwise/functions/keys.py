"""Identifiers derived from file names and schedule fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthwise.functions.times import format_date

# A schedule file name carries the terminal number and the snapshot hour:
# terminal_{n}_schedule_{yyyyMMdd}_{HH}.{ext}
TERMINAL_NO_PATTERN = r"terminal_([0-9]+)_"
STAMP_PATTERN = r"_([0-9]{8})_([0-9]{2})(\.[^./]*)?$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def terminal_no(file_name: Column) -> Column:
    """Terminal number from 'terminal_{n}_', as a bigint (null when absent)."""
    digits = F.regexp_extract(file_name, TERMINAL_NO_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def snapshot_day(file_name: Column) -> Column:
    return F.regexp_extract(file_name, STAMP_PATTERN, 1)


def snapshot_hour(file_name: Column) -> Column:
    return F.regexp_extract(file_name, STAMP_PATTERN, 2)


def snapshot_time(file_name: Column) -> Column:
    """Snapshot hour from the stem's last two '_' tokens; null when invalid."""
    day, hour = snapshot_day(file_name), snapshot_hour(file_name)
    stamp = F.concat(day, hour)
    return F.when((day != "") & (hour != ""), F.try_to_timestamp(stamp, F.lit("yyyyMMddHH")))


def terminal_id(no: Column) -> Column:
    return F.concat(F.lit("terminal_"), no.cast("string"))


def snapshot_id(no: Column, file_name: Column) -> Column:
    """'{n}_{yyyyMMdd}_{HH}'."""
    return F.concat_ws("_", no.cast("string"), snapshot_day(file_name), snapshot_hour(file_name))


def bronze_row_id(no: Column, file_name: Column, row_no: Column) -> Column:
    """'brz_{n, 2+ digits}_{yyyyMMdd}_{HH}_{row, 4+ digits}'."""
    return F.format_string(
        "brz_%02d_%s_%s_%04d", no, snapshot_day(file_name), snapshot_hour(file_name), row_no
    )


def business_key(terminal: Column, mother: Column, sun: Column, work_day: Column) -> Column:
    """Terminal, both voyage codes and the operating day joined by '_', nulls skipped."""
    return F.concat_ws("_", terminal, mother, sun, format_date(work_day))


def _nonblank(col: Column) -> Column:
    trimmed = F.trim(col)
    return F.when(trimmed != "", trimmed)


def gold_identity(mother: Column, vessel: Column, sun: Column, route: Column, carrier: Column,
                  discharge: Column, loading: Column) -> tuple[Column, Column]:
    """Best available call identity and its type.

    The first non-blank of mother_vessel, vessel_name, sun_vessel, route wins;
    a carrier alone gives a weak identity that includes the counts; with
    nothing at all the identity is built from the counts only.
    """
    mv, vn, sv, rt, ca = (_nonblank(c) for c in (mother, vessel, sun, route, carrier))
    d = F.coalesce(discharge, F.lit(0)).cast("string")
    lo = F.coalesce(loading, F.lit(0)).cast("string")
    identity = (
        F.when(mv.isNotNull(), F.concat(F.lit("MV_"), mv))
        .when(vn.isNotNull(), F.concat(F.lit("VN_"), vn))
        .when(sv.isNotNull(), F.concat(F.lit("SV_"), sv))
        .when(rt.isNotNull(), F.concat(F.lit("RT_"), rt))
        .when(ca.isNotNull(), F.concat_ws("_", F.lit("WEAK"), ca, d, lo))
        .otherwise(F.concat_ws("_", F.lit("UNKNOWN"), d, lo))
    )
    kind = (
        F.when(mv.isNotNull(), F.lit("mother_vessel"))
        .when(vn.isNotNull(), F.lit("vessel_name"))
        .when(sv.isNotNull(), F.lit("sun_vessel"))
        .when(rt.isNotNull(), F.lit("route"))
        .when(ca.isNotNull(), F.lit("weak_carrier_workload"))
        .otherwise(F.lit("unknown"))
    )
    return identity, kind


def gold_key(identity: Column, work_day: Column) -> Column:
    return F.concat(identity, F.lit("_"), F.coalesce(format_date(work_day), F.lit("UNKNOWN_DATE")))
