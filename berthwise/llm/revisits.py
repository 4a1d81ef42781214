"""Resolve "not modified" captures of a web archive to the page they stand for.

A crawler that asks for a page again and hears "304 Not Modified" stores only
the new headers.  Such a revisit is joined to the latest earlier full response
for the same canonical URL.  If both carry a validator (an entity tag, or else
a modification date) the validators must agree.  The resolved capture has the
full response's headers, updated with those of the revisit that a cache may
take over.

One URL may hold a large part of all captures.  The search therefore runs in
two levels: inside slices of time with about equally many captures, then over
one row per URL and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of time; a URL's captures are spread over at most so many tasks.
SLICES = 200
LOTS = 10_000

#: Headers of a "not modified" answer that don't replace stored ones: they
#: describe that answer's own (missing) body or its connection.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
]

#: Query parameters that track visitors and don't change the page.
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, "www.", default port, fragment or tracking; host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = [F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)([^?]*)\??(.*)$", i) for i in (1, 2, 3)]
    host = F.regexp_replace(F.lower(parts[0]), r"^www\.|:(?:80|443)$", "")
    kept = F.array_sort(F.filter(F.split(parts[2], "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(?:=|$)")))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.concat(host, F.when(parts[1] == "", "/").otherwise(parts[1]), query)


def parse_headers(block: Column) -> Column:
    """Map from lower-case header name to value; the last of equal names counts."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda line: line.rlike("^[^:\\s]+:"))
    entries = F.transform(
        lines, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("key"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value"))
    )
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1))
    return F.map_from_entries(last)


def validators_agree(stored: Column, revisit: Column) -> Column:
    """Entity tags decide (weak ones compare like strong ones), then modification dates; nothing to compare agrees."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    both_tags = tag(stored).isNotNull() & tag(revisit).isNotNull()
    both_dates = stored["last-modified"].isNotNull() & revisit["last-modified"].isNotNull()
    return (
        F.when(both_tags, tag(stored) == tag(revisit))
        .when(both_dates, stored["last-modified"] == revisit["last-modified"])
        .otherwise(True)
    )


def merge_headers(stored: Column, revisit: Column) -> Column:
    """Stored headers, with those of the revisit that may replace or join them."""
    named = F.transform(F.split(F.coalesce(revisit["connection"], F.lit("")), ","), lambda n: F.lower(F.trim(n)))
    barred = F.array_union(F.array(*map(F.lit, KEPT_HEADERS)), named)
    taken = F.map_filter(revisit, lambda name, _: ~F.array_contains(barred, name))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(taken, name)), taken)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures``, with the response it stands for.

    ``captures`` has capture_id, url, captured_at, status (200 for a full
    response, 304 for a revisit; others take no part) and headers (a header
    block as text).  Returns capture_id, url, captured_at, source_id (null
    unless resolved), outcome (``resolved``, ``changed`` if validators
    disagree, or ``no_source``) and merged headers.  The body stays where it
    is, under ``source_id``.

    Of responses captured at the same moment the one with the larger id counts
    as the later.  A revisit needs a strictly earlier response.  Captures
    without URL or time can't be resolved.  Repeated rows are resolved alike.
    """
    taken = captures.filter(F.col("status").isin(200, 304)).select(
        "capture_id", "url", "captured_at", "status", "headers", canonical_url(F.col("url")).alias("page")
    )
    keys = taken.select("capture_id", "page", F.unix_micros("captured_at").alias("at"), (F.col("status") == 200).alias("is_full"))
    keys = keys.filter("page IS NOT NULL AND at IS NOT NULL AND capture_id IS NOT NULL")
    edges = keys.agg(F.percentile_approx("at", [i / SLICES for i in range(1, SLICES)], 10_000).alias("edges"))  # one row
    sliced = keys.join(F.broadcast(edges)).withColumn("slice", F.size(F.filter("edges", lambda edge: edge < F.col("at")))).drop("edges")

    full = F.when(F.col("is_full"), F.struct("at", "capture_id"))
    inside = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy("page", "slice").agg(F.max(full).alias("last")).select(
        "page", "slice", F.max("last").over(before).alias("carried")
    )
    found = sliced.withColumn("own", F.max(full).over(inside)).filter(~F.col("is_full")).join(carried, ["page", "slice"])
    sources = found.select("capture_id", F.coalesce("own", "carried")["capture_id"].alias("source_id")).distinct()

    revisits = taken.filter("status = 304").drop("status", "page").join(sources, "capture_id", "left")
    stored = taken.filter("status = 200").dropDuplicates(["capture_id"]).select(F.col("capture_id").alias("source_id"), F.col("headers").alias("_stored"))
    # rows without a source match nothing; dealt by a second key they don't meet in one task
    lot = F.when(F.col("source_id").isNull(), F.pmod(F.xxhash64("capture_id", "url"), F.lit(LOTS))).otherwise(0)
    joined = revisits.withColumn("_lot", lot).join(stored.withColumn("_lot", F.lit(0).cast("long")), ["source_id", "_lot"], "left").withColumns(
        {"_old": parse_headers(F.col("_stored")), "_new": parse_headers(F.col("headers"))}
    )
    outcome = (
        F.when(F.col("source_id").isNull(), "no_source")
        .when(validators_agree(F.col("_old"), F.col("_new")), "resolved")
        .otherwise("changed")
    )
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "capture_id", "url", "captured_at", F.when(resolved, F.col("source_id")).alias("source_id"), "outcome",
        F.when(resolved, merge_headers(F.col("_old"), F.col("_new"))).otherwise(F.col("_new")).alias("headers"),
    )
