"""Silver: bronze rows mapped onto one typed, validated schedule schema.

Each terminal's layout (``terminals.layout_no`` and ``layout_columns``) is
compiled into a small map per layout, ``standard field -> source column``,
which is broadcast to every task: both configuration tables are fixed-size
registries, not data that grows with the schedule.  Mapping, cleaning,
parsing and validation are then plain column expressions on each row, with
no shuffle; silver has exactly one row per kept bronze row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise import settings
from berthwise.functions import keys
from berthwise.functions.text import clean_text, sanitize_name, split_packed, to_count
from berthwise.functions.times import parse_time, work_date
from berthwise.operators.bronze import latest_delivery

SILVER_COLUMNS = (
    "terminal_id",
    "terminal_name",
    "snapshot_id",
    "snapshot_time",
    "bronze_row_id",
    "source_file_name",
    "source_file_path",
    "source_row_number",
    "row_hash",
    "parsed_at",
    "eta_work_date",
    "business_key",
    *settings.STANDARD_FIELDS,
    "is_valid",
    "error_msg",
    "eta_date",
    "total_workload",
    "eta_hour",
    "eta_dayofweek",
    "is_amp",
)

ERROR_LOG_COLUMNS = (
    "snapshot_id",
    "terminal_id",
    "bronze_row_id",
    "source_file_name",
    "source_file_path",
    "source_row_number",
    "row_hash",
    "parsed_at",
    "error_msg",
)


def layout_maps(layouts: DataFrame) -> DataFrame:
    """Per layout, a map from standard field to sanitized source column.

    ``_drop`` columns are left out; a packed workload column appears under
    the key ``_workload``.  If two columns claim one field the first by
    position wins.
    """
    used = layouts.filter(F.col("standard_field") != settings.DROPPED_COLUMN).select(
        "layout_no", "position", "standard_field", sanitize_name(F.col("source_column")).alias("source_key")
    )
    per_field = used.groupBy("layout_no", "standard_field").agg(
        F.min_by("source_key", "position").alias("source_key")
    )
    return per_field.groupBy("layout_no").agg(
        F.map_from_entries(F.collect_list(F.struct("standard_field", "source_key"))).alias("field_map")
    )


def terminal_config(terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Terminal number, name and its layout's field map (fixed registry size)."""
    return terminals.select("terminal_no", "terminal_name", "layout_no").join(
        layout_maps(layouts), "layout_no", "left"
    )


_MAPPED = (*settings.STANDARD_FIELDS, settings.PACKED_WORKLOAD)


def _key_column(field: str) -> str:
    return f"_key_{field.lstrip('_')}"


def with_config(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach each row's source column per standard field; unknown terminals get none.

    The source column of every field is resolved once per terminal in the
    small configuration table, so each row does one map lookup per field.
    """
    cfg = terminal_config(terminals, layouts)
    keys_ = {_key_column(f): F.try_element_at(F.col("field_map"), F.lit(f)) for f in _MAPPED}
    cfg = cfg.withColumns(keys_).select("terminal_no", "terminal_name", *keys_)
    return bronze.join(F.broadcast(cfg), "terminal_no", "left")


def _source(field: str) -> Column:
    return F.try_element_at(F.col("fields"), F.col(_key_column(field)))


def _has_packed() -> Column:
    return F.col(_key_column(settings.PACKED_WORKLOAD)).isNotNull()


def mapped_fields(configured: DataFrame) -> DataFrame:
    """Add cleaned text columns for all fifteen standard fields.

    Also adds ``packed_text`` (the raw packed workload cell), ``_packed``
    (whether the layout packs its counts) and ``_split`` (the three split
    counts).  Counts of packed layouts come from the split; all texts are
    stripped of Unicode white space and blank markers become null.
    """
    packed = _has_packed()
    packed_text = F.when(packed, _source(settings.PACKED_WORKLOAD))
    df = configured.withColumns({"_packed": packed, "packed_text": packed_text})
    df = df.withColumn("_split", F.when(F.col("_packed"), split_packed(F.col("packed_text"))))
    texts = {}
    for field in settings.STANDARD_FIELDS:
        raw = _source(field)
        if field in settings.COUNT_FIELDS:
            idx = settings.COUNT_FIELDS.index(field)
            raw = F.when(F.col("_packed"), F.col("_split")[idx].cast("string")).otherwise(raw)
        texts[field] = clean_text(raw)
    return df.withColumns(texts)


def parsed_times(df: DataFrame) -> DataFrame:
    """Add ``{eta,etd,closing}_raw`` texts and their parsed timestamps."""
    out = df
    for field in settings.TIME_FIELDS:
        out = out.withColumn(f"{field}_raw", F.col(field))
    return out.withColumns({f: parse_time(F.col(f"{f}_raw")) for f in settings.TIME_FIELDS})


def counts(df: DataFrame) -> DataFrame:
    """Integer counts: the split cell for packed layouts, else the cleaned text."""
    cols = {}
    for idx, field in enumerate(settings.COUNT_FIELDS):
        cols[field] = F.when(F.col("_packed"), F.col("_split")[idx]).otherwise(to_count(F.col(field)))
    return df.withColumns(cols)


def validation(df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``error_msg`` from the ten validation rules.

    Needs raw texts (``*_raw``) and parsed times together to tell a missing
    value from an unparseable one.  Equal times pass.
    """
    eta, etd, closing = F.col("eta"), F.col("etd"), F.col("closing")
    eta_raw, etd_raw, closing_raw = F.col("eta_raw"), F.col("etd_raw"), F.col("closing_raw")
    checks = [
        (F.col("berth").isNull() & F.col("vessel_name").isNull(), settings.MSG_NO_BERTH_OR_VESSEL),
        (eta_raw.isNull(), settings.MSG_NO_ETA),
        (etd_raw.isNotNull() & etd.isNull(), settings.MSG_BAD_ETD),
        (closing_raw.isNotNull() & closing.isNull(), settings.MSG_BAD_CLOSING),
        (eta_raw.isNotNull() & eta.isNull(), settings.MSG_BAD_ETA),
        (etd < eta, settings.MSG_ETD_BEFORE_ETA),
        (closing > eta, settings.MSG_CLOSING_AFTER_ETA),
    ]
    for field in settings.COUNT_FIELDS:
        checks.append((F.col(field) < 0, field + settings.MSG_NEGATIVE_SUFFIX))
    failures = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    msg = F.array_join(failures, settings.ERROR_SEPARATOR)
    return df.withColumn("_fail", failures).withColumns(
        {"is_valid": F.size("_fail") == 0, "error_msg": F.when(F.size("_fail") > 0, msg)}
    ).drop("_fail")


def standardized(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Bronze rows with mapped texts, parsed times, counts and validity."""
    return validation(counts(parsed_times(mapped_fields(with_config(bronze, terminals, layouts)))))


def to_silver(checked: DataFrame, parsed_at: dt.datetime | Column) -> DataFrame:
    """Typed silver columns from standardized rows."""
    stamp = parsed_at if isinstance(parsed_at, Column) else F.lit(parsed_at).cast("timestamp")
    eta = F.col("eta")
    work_day = work_date(eta)
    total = sum(F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in settings.COUNT_FIELDS).try_cast("int")
    derived = checked.withColumns(
        {
            "source_file_path": F.concat(F.lit("/raw/"), F.col("terminal_id"), F.lit("/"), F.col("source_file_name")),
            "parsed_at": stamp,
            "eta_work_date": work_day,
            "business_key": keys.business_key(F.col("terminal_id"), F.col("mother_vessel"), F.col("sun_vessel"), work_day),
            "eta_date": F.to_date(eta),
            "total_workload": total,
            "eta_hour": F.hour(eta),
            "eta_dayofweek": F.dayofweek(eta),
            "is_amp": F.when(F.upper(F.col("amp")) == "Y", 1).otherwise(0),
        }
    )
    return derived.select(*SILVER_COLUMNS)


def _renames(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame, renamed: DataFrame) -> DataFrame:
    """Bronze rows with ``_renames``: the columns that stand in for missing ones, as (missing, present)."""
    usual = layout_maps(layouts).select("layout_no", F.explode("field_map").alias("standard_field", "missing"))
    pairs = (
        renamed.select("layout_no", "standard_field", sanitize_name(F.col("source_column")).alias("present"))
        .join(usual, ["layout_no", "standard_field"])
        .groupBy("layout_no")
        .agg(F.array_sort(F.collect_set(F.struct("missing", "present"))).alias("_all"))
    )
    by_terminal = terminals.join(pairs, "layout_no").select("terminal_no", "_all")
    joined = bronze.join(F.broadcast(by_terminal), "terminal_no", "left")

    def applies(pair: Column) -> Column:
        return ~F.map_contains_key("fields", pair["missing"]) & F.map_contains_key("fields", pair["present"])

    return joined.withColumn("_renames", F.filter("_all", applies)).drop("_all")


def uses_renamed_columns(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame, renamed: DataFrame) -> DataFrame:
    """The bronze rows that ``renamed`` columns give a value they lacked."""
    return _renames(bronze, terminals, layouts, renamed).filter(F.size("_renames") > 0).drop("_renames")


def with_renamed_columns(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame, renamed: DataFrame) -> DataFrame:
    """Bronze with cells of renamed source columns also under their usual names.

    ``renamed`` has (layout_no, source_column, standard_field).  A row that has the usual
    column keeps it; of several new names present in a row the first in order counts.
    """
    pairs = F.coalesce("_renames", F.array().cast("array<struct<missing:string,present:string>>"))
    names = F.array_distinct(F.transform(pairs, lambda pair: pair["missing"]))
    first = F.transform(names, lambda name: F.filter(pairs, lambda pair: pair["missing"] == name)[0])
    added = F.map_from_arrays(names, F.transform(first, lambda pair: F.col("fields")[pair["present"]]))
    return _renames(bronze, terminals, layouts, renamed).withColumn("fields", F.map_concat("fields", added)).drop("_renames")


def build_silver(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame,
                 parsed_at: dt.datetime = settings.DEFAULT_RUN_CLOCK, renamed: DataFrame | None = None) -> DataFrame:
    """Standardise and validate the newest delivery of every snapshot.

    One silver row per kept bronze row; invalid rows stay, flagged by
    ``is_valid`` and explained by ``error_msg``.  ``renamed`` lists source
    columns that took the place of others (see :func:`with_renamed_columns`).
    """
    return silver_of_newest(latest_delivery(bronze), terminals, layouts, parsed_at, renamed)


def silver_of_newest(newest: DataFrame, terminals: DataFrame, layouts: DataFrame,
                     parsed_at: dt.datetime = settings.DEFAULT_RUN_CLOCK, renamed: DataFrame | None = None) -> DataFrame:
    """:func:`build_silver` for bronze that holds only the newest delivery of every snapshot."""
    if renamed is not None:
        newest = with_renamed_columns(newest, terminals, layouts, renamed)
    return to_silver(standardized(newest, terminals, layouts), parsed_at)


def error_log(silver: DataFrame) -> DataFrame:
    """Invalid silver rows with their lineage and joined error message."""
    return silver.filter(~F.col("is_valid")).select(*ERROR_LOG_COLUMNS)


def map_standard_fields(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Cleaned text of the fifteen standard fields per bronze row."""
    df = mapped_fields(with_config(bronze, terminals, layouts))
    return df.select("bronze_row_id", "file_hash", "terminal_id", *settings.STANDARD_FIELDS)


def split_packed_workload(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split packed workload cells of layouts that pack their three counts."""
    df = mapped_fields(with_config(bronze, terminals, layouts)).filter(F.col("_packed"))
    return df.select(
        "bronze_row_id",
        "file_hash",
        "packed_text",
        F.col("_split")[0].alias("discharge"),
        F.col("_split")[1].alias("loading"),
        F.col("_split")[2].alias("shift"),
    )


def parse_schedule_times(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Raw and parsed eta, etd and closing per bronze row."""
    df = parsed_times(mapped_fields(with_config(bronze, terminals, layouts)))
    return df.select("bronze_row_id", "file_hash", "eta_raw", "etd_raw", "closing_raw", "eta", "etd", "closing")


def validate_schedule_rows(bronze: DataFrame, terminals: DataFrame, layouts: DataFrame) -> DataFrame:
    """Validity and error message per bronze row."""
    return standardized(bronze, terminals, layouts).select("bronze_row_id", "file_hash", "is_valid", "error_msg")
