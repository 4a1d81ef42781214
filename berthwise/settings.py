"""Fixed vocabulary of the schedule pipeline.

The values here are part of the published output (messages, labels, id
formats), so they are kept together and spelled exactly as users see them.
"""

from __future__ import annotations

import datetime as dt

# Characters replaced by "_" in source column names before they are stored
# (space, semicolon, braces, parentheses, newline, tab, equals sign).
SANITIZE_PATTERN = r"[ ;{}()\n\t=]"

# Cell texts that mean "no value" once surrounding white space is removed.
BLANK_MARKERS = ("", "nan", "None", "<NA>")

# The fifteen standard schedule fields, in silver column order.
STANDARD_FIELDS = (
    "berth",
    "carrier",
    "vessel_name",
    "mother_vessel",
    "sun_vessel",
    "head_bridge_stern",
    "route",
    "eta",
    "etd",
    "closing",
    "discharge",
    "loading",
    "shift",
    "amp",
    "status",
)
COUNT_FIELDS = ("discharge", "loading", "shift")
TIME_FIELDS = ("eta", "etd", "closing")

# Layout markers in layout_columns.standard_field.
PACKED_WORKLOAD = "_workload"
DROPPED_COLUMN = "_drop"

# Accepted schedule time texts: (guard regex, Spark datetime pattern).
# The regex insists on two-digit fields and nothing around the value.
TIME_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$", "yyyy/MM/dd HH:mm"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)

# Validation messages, in the order the rules are checked.
MSG_NO_BERTH_OR_VESSEL = "선석/선명 모두 없음"
MSG_NO_ETA = "ETA 없음"
MSG_BAD_ETD = "ETD 날짜 형식 오류"
MSG_BAD_CLOSING = "Closing 날짜 형식 오류"
MSG_BAD_ETA = "ETA 날짜 형식 오류"
MSG_ETD_BEFORE_ETA = "ETD가 ETA보다 빠름"
MSG_CLOSING_AFTER_ETA = "Closing이 ETA보다 늦음"
MSG_NEGATIVE_SUFFIX = " 음수"
ERROR_SEPARATOR = ", "

# The operating day starts at 06:00 port time.
WORK_DAY_START_HOUR = 6

# Change labels of the change history, most disruptive first.  The position
# in this tuple (1-based) is the priority used by prioritized_changes.
CHANGE_LABELS = (
    "new_schedule",
    "terminal_change",
    "berth_change",
    "ETA_change",
    "ETD_change",
    "closing_change",
    "discharge_change",
    "loading_change",
    "shift_change",
    "else_change",
)

# Columns that the change history compares and keeps a previous copy of.
VERSION_COLUMNS = (
    "row_hash",
    "snapshot_id",
    "parsed_at",
    "eta",
    "etd",
    "closing",
    "berth",
    "discharge",
    "loading",
    "shift",
    "terminal_id",
)

# Display name of a call with no vessel name or voyage code.
UNKNOWN_VESSEL_PREFIX = "미확인 선박("
UNKNOWN_CARRIER = "UNKNOWN"

# Default run clock of the published tables.
DEFAULT_RUN_CLOCK = dt.datetime(2026, 7, 1, 0, 0, 0)

# Order in which versions of one call follow each other.
VERSION_ORDER = ("snapshot_time", "snapshot_id", "source_row_number")
