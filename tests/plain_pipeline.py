"""A plain-Python restatement of the schedule pipeline, for tests only.

It follows the published rules row by row with dictionaries, with no Spark,
so the distributed operators can be compared against it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict

SANITIZE = re.compile(r"[ ;{}()\n\t=]")
FIELDS = ("berth", "carrier", "vessel_name", "mother_vessel", "sun_vessel", "head_bridge_stern", "route",
          "eta", "etd", "closing", "discharge", "loading", "shift", "amp", "status")
FORMATS = (
    (re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", re.A), "%Y-%m-%d %H:%M:%S"),
    (re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", re.A), "%Y-%m-%d %H:%M"),
    (re.compile(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", re.A), "%Y/%m/%d %H:%M"),
    (re.compile(r"^\d{4}-\d{2}-\d{2}$", re.A), "%Y-%m-%d"),
)
UNICODE_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))


def sanitize(name):
    return SANITIZE.sub("_", name)


def row_json(pairs):
    return "{" + ",".join(
        json.dumps(k, ensure_ascii=False) + ":" + json.dumps(v, ensure_ascii=False) for k, v in pairs
    ) + "}"


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def parse_name(name):
    m = re.search(r"terminal_(\d+)_", name)
    s = re.search(r"_(\d{8})_(\d{2})(\.[^./]*)?$", name)
    n = int(m.group(1))
    day, hour = s.group(1), s.group(2)
    return n, day, hour, dt.datetime.strptime(day + hour, "%Y%m%d%H")


def bronze(rows):
    """rows: dicts with file_name, row_no, fields (list of pairs), staged_at."""
    seen = {}
    for r in rows:
        seen[(r["file_name"], r["row_no"], r["staged_at"])] = r
    deliveries = defaultdict(list)
    for r in seen.values():
        deliveries[(r["file_name"], r["staged_at"])].append(r)
    out = []
    firsts = {}
    for (name, staged), items in deliveries.items():
        n, day, hour, snap = parse_name(name)
        prepared = []
        for r in sorted(items, key=lambda x: x["row_no"]):
            pairs = [(sanitize(k), v) for k, v in r["fields"]]
            prepared.append((r["row_no"], pairs, md5(row_json(pairs))))
        file_hash = md5(",".join(h for _, _, h in prepared))
        snapshot_id = f"{n}_{day}_{hour}"
        key = (snapshot_id, file_hash)
        if key not in firsts or (staged, name) < firsts[key][0]:
            firsts[key] = ((staged, name), n, day, hour, snap, prepared)
    for (snapshot_id, file_hash), ((staged, name), n, day, hour, snap, prepared) in firsts.items():
        for row_no, pairs, h in prepared:
            out.append(dict(
                terminal_no=n, terminal_id=f"terminal_{n}", snapshot_id=snapshot_id, snapshot_time=snap,
                source_file_name=name, source_row_number=row_no, fields=pairs, row_hash=h, file_hash=file_hash,
                ingested_at=staged, bronze_row_id=f"brz_{n:02d}_{day}_{hour}_{row_no:04d}",
            ))
    return out


def clean(v):
    if v is None:
        return None
    s = v.strip(UNICODE_WS)
    return None if s in ("", "nan", "None", "<NA>") else s


def parse_time(text):
    if text is None:
        return None
    for rx, fmt in FORMATS:
        if rx.match(text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def to_count(text):
    if text is None:
        return None
    t = text.replace(",", "")
    if re.fullmatch(r"-?[0-9]+", t, re.A):
        v = int(t)
        return v if -2**31 <= v < 2**31 else None
    return None


def split_packed(text):
    if text is None:
        return [None, None, None]
    parts = [p.strip(UNICODE_WS) for p in re.split(r"[/|／｜]", text)]
    parts = [p.replace(",", "") for p in parts if p != ""]
    out = []
    for i in range(3):
        p = parts[i] if i < len(parts) else None
        out.append(int(p) if p is not None and re.fullmatch(r"[0-9]+", p, re.A) and int(p) < 2**31 else None)
    return out


def silver(bronze_rows, terminals, layouts, parsed_at):
    """terminals: {terminal_no: layout_no}; layouts: list of (layout_no, position, source, field)."""
    maps = defaultdict(dict)
    for layout_no, position, source, field in sorted(layouts, key=lambda x: (x[0], x[1])):
        if field != "_drop" and field not in maps[layout_no]:
            maps[layout_no][field] = sanitize(source)
    newest = {}
    for b in bronze_rows:
        k = (b["ingested_at"], b["source_file_name"], b["file_hash"])
        if b["snapshot_id"] not in newest or k > newest[b["snapshot_id"]]:
            newest[b["snapshot_id"]] = k
    out = []
    for b in bronze_rows:
        if (b["ingested_at"], b["source_file_name"], b["file_hash"]) != newest[b["snapshot_id"]]:
            continue
        fields = dict(b["fields"])
        layout = terminals.get(b["terminal_no"])
        fmap = maps.get(layout, {}) if layout is not None else {}
        text = {f: (fields.get(fmap[f]) if f in fmap else None) for f in FIELDS}
        packed = "_workload" in fmap
        split = split_packed(fields.get(fmap["_workload"])) if packed else None
        if packed:
            for i, f in enumerate(("discharge", "loading", "shift")):
                text[f] = None if split[i] is None else str(split[i])
        text = {f: clean(v) for f, v in text.items()}
        times = {f: parse_time(text[f]) for f in ("eta", "etd", "closing")}
        counts = {f: (split[i] if packed else to_count(text[f])) for i, f in enumerate(("discharge", "loading", "shift"))}
        msgs = []
        if text["berth"] is None and text["vessel_name"] is None:
            msgs.append("선석/선명 모두 없음")
        if text["eta"] is None:
            msgs.append("ETA 없음")
        if text["etd"] is not None and times["etd"] is None:
            msgs.append("ETD 날짜 형식 오류")
        if text["closing"] is not None and times["closing"] is None:
            msgs.append("Closing 날짜 형식 오류")
        if text["eta"] is not None and times["eta"] is None:
            msgs.append("ETA 날짜 형식 오류")
        if times["eta"] and times["etd"] and times["etd"] < times["eta"]:
            msgs.append("ETD가 ETA보다 빠름")
        if times["eta"] and times["closing"] and times["closing"] > times["eta"]:
            msgs.append("Closing이 ETA보다 늦음")
        for f in ("discharge", "loading", "shift"):
            if counts[f] is not None and counts[f] < 0:
                msgs.append(f"{f} 음수")
        eta = times["eta"]
        work = (eta - dt.timedelta(hours=6)).date() if eta else None
        row = dict(
            terminal_id=b["terminal_id"], snapshot_id=b["snapshot_id"], snapshot_time=b["snapshot_time"],
            bronze_row_id=b["bronze_row_id"], source_file_name=b["source_file_name"],
            source_file_path=f"/raw/{b['terminal_id']}/{b['source_file_name']}",
            source_row_number=b["source_row_number"], row_hash=b["row_hash"], parsed_at=parsed_at,
            eta_work_date=work,
            business_key="_".join(x for x in (b["terminal_id"], text["mother_vessel"], text["sun_vessel"],
                                               work.isoformat() if work else None) if x is not None),
            is_valid=not msgs, error_msg=", ".join(msgs) if msgs else None,
            eta_date=eta.date() if eta else None,
            total_workload=sum(counts[f] or 0 for f in ("discharge", "loading", "shift")),
            eta_hour=eta.hour if eta else None,
            eta_dayofweek=(eta.isoweekday() % 7) + 1 if eta else None,
            is_amp=1 if text["amp"] is not None and text["amp"].upper() == "Y" else 0,
        )
        row.update({f: text[f] for f in FIELDS})
        row.update(times)
        row.update(counts)
        out.append(row)
    return out


def round_half_away(seconds, unit):
    sign = -1 if seconds < 0 else 1
    q, r = divmod(abs(seconds) * 100, unit)
    if 2 * r >= unit:
        q += 1
    return sign * q / 100


def gold_key(r):
    def nb(v):
        return v.strip(" ") if v is not None and v.strip(" ") != "" else None
    d = str(r["discharge"] if r["discharge"] is not None else 0)
    lo = str(r["loading"] if r["loading"] is not None else 0)
    for f, p, kind in (("mother_vessel", "MV_", "mother_vessel"), ("vessel_name", "VN_", "vessel_name"),
                       ("sun_vessel", "SV_", "sun_vessel"), ("route", "RT_", "route")):
        if nb(r[f]) is not None:
            ident = p + nb(r[f])
            break
    else:
        if nb(r["carrier"]) is not None:
            ident, kind = f"WEAK_{nb(r['carrier'])}_{d}_{lo}", "weak_carrier_workload"
        else:
            ident, kind = f"UNKNOWN_{d}_{lo}", "unknown"
    date = r["eta_work_date"].isoformat() if r["eta_work_date"] else "UNKNOWN_DATE"
    return f"{ident}_{date}", kind


def integrated(silver_rows):
    out = []
    for r in silver_rows:
        g = dict(r)
        g["gold_key"], g["gold_key_type"] = gold_key(r)

        def hours(a, b, unit=3600):
            if a is None or b is None:
                return None
            return round_half_away(int((b - a).total_seconds()), unit)

        g["stay_hours"] = hours(r["eta"], r["etd"])
        g["stay_days"] = hours(r["eta"], r["etd"], 86400)
        g["closing_to_eta_hours"] = hours(r["closing"], r["eta"])
        out.append(g)
    return out


def order_key(r):
    return (r["snapshot_time"], r["snapshot_id"], r["source_row_number"])


def change_history(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["gold_key"]].append(r)
    out = []
    checks = (("terminal_id", "terminal_change"), ("berth", "berth_change"), ("eta", "ETA_change"),
              ("etd", "ETD_change"), ("closing", "closing_change"), ("discharge", "discharge_change"),
              ("loading", "loading_change"), ("shift", "shift_change"))
    for versions in by_key.values():
        versions.sort(key=order_key)
        prev = None
        for v in versions:
            if prev is None:
                out.append(dict(v, change_type="NEW", change_detail="new_schedule", prev_snapshot_id=None))
            elif v["row_hash"] != prev["row_hash"]:
                label = next((lab for c, lab in checks if v[c] != prev[c]), "else_change")
                out.append(dict(v, change_type="CHANGED", change_detail=label, prev_snapshot_id=prev["snapshot_id"]))
            prev = v
    return out


def latest(rows):
    best = {}
    for r in rows:
        if r["gold_key"] not in best or order_key(r) > order_key(best[r["gold_key"]]):
            best[r["gold_key"]] = r
    return list(best.values())


def hourly(rows):
    cells = defaultdict(list)
    for r in latest(rows):
        if r["eta"] is None or r["etd"] is None or not r["etd"] > r["eta"]:
            continue
        if not r["total_workload"] > 0 or not (r["stay_hours"] or 0) > 0:
            continue
        h = r["eta"].replace(minute=0, second=0, microsecond=0)
        end = r["etd"].replace(minute=0, second=0, microsecond=0)
        while h <= end:
            cells[(r["terminal_id"], h)].append(r)
            h += dt.timedelta(hours=1)
    out = {}
    for key, calls in cells.items():
        out[key] = dict(
            vessel_count=len(calls),
            estimated_hourly_workload=sum(c["total_workload"] / c["stay_hours"] for c in calls),
            berth_list=", ".join(sorted({c["berth"] for c in calls if c["berth"] is not None})),
        )
    return out
