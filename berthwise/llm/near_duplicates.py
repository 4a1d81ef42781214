"""Find near-duplicate documents with compressed minimum hashes.

1. Every text becomes its set of five-word shingles.  Texts with equal sets
   form a class, and only the class's first document goes on.
2. A set is sketched with a HyperMinHash: its hashes are dealt to 128 buckets,
   and of each bucket's smallest hash only the number of leading zeros and ten
   bits after them are kept.  Empty buckets borrow from full ones.
3. Four neighbouring registers make a band.  Sets that agree in a band are
   compared with the first of them only, so a group of any size costs about as
   many comparisons as it has members.
4. Pairs whose similarity, estimated from the registers and corrected for
   chance agreement, comes near the threshold are verified on the full sets.
5. Bands that still hold several groups are searched once more.  Bands with the
   same largest group are searched together: each member outside that group
   against all others, in blocks of bounded size that hold the full sets.  Only
   links that join two groups leave a block, however alike its members are.

Links join documents into groups.  A pair at the threshold shares no band with
a probability below one in 100,000, and more similar pairs even less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise import session
from berthwise.llm.arrow_tasks import map_batches, map_stream
from berthwise.llm.hashing import shingle_set
from berthwise.operators.identity import connected_components

SHINGLE_WORDS = 5
#: Two texts are linked if 100 * shared >= SIMILAR_PERCENT * all of their shingles.
SIMILAR_PERCENT = 75

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Estimates may fall short of the threshold by so many standard deviations.
DEVIATIONS = 4
#: About as many full sets are held together when the pairs of a hub are verified.
CELL = 256
#: A block of the second search has about so many sets, and bytes of them, on either side.
BLOCK = 1024
BLOCK_BYTES = 64 << 20
#: Bits of the map that tells which texts are worth reading again (8 MB).
MAP_BITS = 1 << 26

_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
#: For each bucket, the order in which it asks the others for their register.
_DONORS = np.stack([np.random.default_rng(bucket).permutation(BUCKETS) for bucket in range(BUCKETS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a set of hashes in rising order, as unsigned 16-bit numbers."""
    places = np.searchsorted(shingles, _BUCKET_STARTS)
    full = places < np.append(places[1:], len(shingles))
    rest = shingles[places[full]] << np.uint64(BUCKET_BITS)
    _, size = np.frexp((rest >> np.uint64(11)).astype(np.float64))
    zeros = (53 - size).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    result = np.zeros(BUCKETS, np.uint16)
    result[full] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    if not full.all():
        empty = np.flatnonzero(~full)
        donors = _DONORS[empty]
        result[empty] = result[donors[np.arange(len(empty)), full[donors].argmax(1)]]
    return result


def chance_agreement(size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Probability that registers of unrelated sets agree.

    Smallest hashes are spread exponentially; a register covers a cell as wide
    as its power of two over 2^mantissa, 1 / (2 ln 2) of the value on average.
    """
    return size * other / (size + other) ** 2.0 / (2 * np.log(2) * 2**MANTISSA_BITS)


def may_be_similar(agreeing: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the sizes allow the threshold and the estimated similarity comes near it."""
    chance = chance_agreement(size, other)
    estimate = (agreeing - chance) / (1 - chance)
    threshold = SIMILAR_PERCENT / 100
    filled = BUCKETS * (1 - (1 - 1 / BUCKETS) ** np.minimum(size, other))
    near = estimate >= threshold - DEVIATIONS * np.sqrt(threshold * (1 - threshold) / filled)
    return near & (np.minimum(size, other) >= threshold * np.maximum(size, other))


def _sketch(batch: pa.RecordBatch) -> dict[str, list]:
    sets = [shingle_set(text, SHINGLE_WORDS) for text in batch["text"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": list(map(len, sets)),
        "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
        "bands": [registers(s).view(np.int64) if len(s) else None for s in sets],
    }


def _matrix(bands: pa.Array) -> np.ndarray:
    """One row of registers for each list of bands."""
    return bands.flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS)


def _promising(batch: pa.RecordBatch) -> dict[str, list]:
    agreeing = (_matrix(batch["bands_a"]) == _matrix(batch["bands_b"])).mean(1)
    chosen = pa.array(may_be_similar(agreeing, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()))
    return {name: batch[name].filter(chosen) for name in ("a", "b")}


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) whose registers allow enough similarity."""
    sides = pairs
    for side in "ab":
        own = sketches.select(F.col("doc_id").alias(side), F.col("bands").alias(f"bands_{side}"), F.col("n_shingles").alias(f"size_{side}"))
        sides = sides.join(own, side)
    return map_batches(sides, _promising, "a long, b long")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Each cell starts with the sets it needs; its pairs (a, b) follow."""
    current, sets = None, {}
    for batch in batches:
        links: dict[str, list] = {"src": [], "dst": []}
        for *cell, a, b, data in zip(*(batch[c].to_pylist() for c in ("row", "column", "a", "b", "shingles"))):
            if cell != current:
                current, sets = cell, {}
            if a is None:
                sets[b] = np.frombuffer(data, np.uint64)
                continue
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= SIMILAR_PERCENT * (len(sets[a]) + len(sets[b]) - shared):
                links["src"].append(a)
                links["dst"].append(b)
        yield links


def _spot(doc_id: str) -> F.Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MAP_BITS))


def _bit_map(parts: DataFrame) -> np.ndarray:
    """One bit for each hashed id in ``parts.b``.

    Its size is fixed.  It saves reading most texts again and shuffling them;
    ids that share a bit are sorted out by the join that follows.
    """
    spots = parts.select(_spot("b").alias("spot"))
    chunks = spots.groupBy(F.shiftright("spot", 15).alias("chunk")).agg(
        F.bitmap_construct_agg(F.col("spot").bitwiseAND(32767)).alias("bits")
    )
    bits = np.zeros((MAP_BITS >> 15, 4096), np.uint8)
    for row in chunks.collect():  # at most 2048 rows of 4 KB
        bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _by_hub(pairs: DataFrame) -> DataFrame:
    """Cells for pairs with common first members: one row of cells for each of them."""
    spread = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("columns"))
    return pairs.join(spread, "a").select("a", "b", F.col("a").alias("row"), F.pmod(F.xxhash64("b"), "columns").alias("column"))


def _full_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows of ``ids`` with the full shingle set of the document ``b``."""
    wanted = documents.sparkSession.sparkContext.broadcast(_bit_map(ids))

    def shingles(batch: pa.RecordBatch) -> dict[str, list]:
        spots = batch["spot"].to_numpy()
        chosen = pa.array((wanted.value[spots >> 3] >> (spots & 7) & 1).astype(bool))
        texts = batch["text"].filter(chosen).to_pylist()
        return {"b": batch["doc_id"].filter(chosen), "shingles": [shingle_set(t, SHINGLE_WORDS).tobytes() for t in texts]}

    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", "text", _spot("doc_id").alias("spot"))
    return ids.join(map_batches(texts, shingles, "b long, shingles binary"), "b")


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (src, dst) among pairs dealt to cells, confirmed on the full shingle sets.

    A set is sent once to each cell that needs it, not to each pair.
    """
    pairs = pairs.checkpoint()
    parts = pairs.select("row", "column", F.explode(F.array("a", "b")).alias("b")).distinct()
    sets = _full_sets(parts, documents)
    rows = sets.select("row", "column", F.lit(None).cast("long").alias("a"), "b", "shingles").unionByName(
        pairs.withColumn("shingles", F.lit(None).cast("binary"))
    )
    ordered = rows.repartition("row", "column").sortWithinPartitions("row", "column", F.asc_nulls_first("a"))
    return map_stream(ordered, _verify, "src long, dst long")


def _shared_bands(bands: DataFrame) -> DataFrame:
    """Members of bands that several documents share, with the band's hub, its smallest doc_id, and its size."""
    hubs = bands.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    return bands.join(hubs, ["band", "key"])


class _Block:
    """Sets of one block with the group of each; links found here merge groups."""

    def __init__(self, ids: list[int], groups: list[int], sets: list[np.ndarray]) -> None:
        self._ids, self._groups, self._sets = np.array(ids), np.array(groups), sets
        self._sizes = np.array([len(s) for s in sets])
        self._registers = np.stack([registers(s) for s in sets])
        self._merged: dict[int, int] = {}

    def links(self, group: int, shingles: np.ndarray) -> list[int]:
        """One similar document of every other group that ``shingles`` belongs to as well."""
        while group in self._merged:
            group = self._merged[group]
        own = registers(shingles)
        shares_band = (self._registers.view(np.int64) == own.view(np.int64)).any(1)
        near = np.flatnonzero(shares_band & (self._groups != group))
        agreeing = (self._registers[near] == own).mean(1)
        near = near[may_be_similar(agreeing, self._sizes[near], np.float64(len(shingles)))]
        if not len(near):
            return []
        sizes = self._sizes[near]
        others = np.concatenate([self._sets[i] for i in near])
        found = shingles[np.minimum(np.searchsorted(shingles, others), len(shingles) - 1)] == others
        shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
        similar = near[100 * shared >= SIMILAR_PERCENT * (sizes + len(shingles) - shared)]
        joined, first = np.unique(self._groups[similar], return_index=True)
        self._merged.update(dict.fromkeys(joined.tolist(), group))
        self._groups[np.isin(self._groups, joined)] = group
        return self._ids[similar[first]].tolist()


def _link_strays(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Links between groups; each block starts with the sets that its strays are compared with."""
    current, members, block = None, ([], [], []), None
    for batch in batches:
        links: dict[str, list] = {"src": [], "dst": []}
        keys = zip(*(batch[c].to_pylist() for c in ("largest", "stray_block", "other_block")))
        rows = zip(*(batch[c].to_pylist() for c in ("is_stray", "b", "component", "shingles")))
        for key, (is_stray, doc_id, component, data) in zip(keys, rows):
            if key != current:
                current, members, block = key, ([], [], []), None
            shingles = np.frombuffer(data, np.uint64)
            if not is_stray:
                for column, value in zip(members, (doc_id, component, shingles)):
                    column.append(value)
            elif members[0]:
                block = block or _Block(*members)
                for other in block.links(component, shingles):
                    links["src"].append(doc_id)
                    links["dst"].append(other)
        yield links


def _missed_links(bands: DataFrame, sketches: DataFrame, components: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (src, dst) between groups that share bands of three or more members."""
    grouped = bands.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = grouped.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("part"))
    mixed = parts.groupBy("band", "key").agg(
        F.max(F.struct("part", "component"))["component"].alias("largest"), F.sum("part").alias("n"), F.max("part").alias("most")
    ).filter("n > 2 AND most < n")
    members = (
        grouped.join(mixed, ["band", "key"])
        .select("largest", "doc_id", "component")
        .distinct()
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("is_stray", F.col("component") != F.col("largest"))
        .withColumnRenamed("doc_id", "b")
        .checkpoint()
    )

    def blocks(chosen: F.Column) -> F.Column:
        size = F.sum(F.when(chosen, 8 * F.col("n_shingles")))
        return 1 + F.floor(F.greatest(F.count_if(chosen) / BLOCK, size / BLOCK_BYTES))

    counts = members.groupBy("largest").agg(blocks(F.lit(True)).alias("other_blocks"), blocks(F.col("is_stray")).alias("stray_blocks"))

    def dealt(own: str, across: str) -> dict[str, F.Column]:
        """A member's own block on one side, and all blocks of the other side."""
        return {
            f"{own}_block": F.pmod(F.xxhash64("b"), f"{own}_blocks"),
            f"{across}_block": F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}_blocks") - 1)),
        }

    sets = _full_sets(members, documents).join(counts, "largest")
    columns = ["largest", "stray_block", "other_block", "is_stray", "b", "component", "shingles"]
    strays = sets.filter("is_stray").withColumns(dealt("stray", "other"))
    others = sets.withColumn("is_stray", F.lit(False)).withColumns(dealt("other", "stray"))
    rows = strays.select(*columns).unionByName(others.select(*columns))
    ordered = rows.repartition(*columns[:3]).sortWithinPartitions(*columns[:4])
    return map_stream(ordered, _link_strays, "src long, dst long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group of every row of (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links lead to; ``kept`` marks
    the row that carries it.  Texts without words are linked with nothing.
    Rows without a doc_id can't be linked: they keep a null component and are
    kept.  Rows that repeat a doc_id get the same group and the same mark.
    """
    session.ensure_checkpoint_dir(documents.sparkSession)
    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>"
    signatures = map_batches(documents.select("doc_id", "text"), _sketch, schema).checkpoint()
    named = signatures.filter("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    sketches = named.join(classes, "set_id").filter("doc_id = first_id").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands").checkpoint()
    bands = sketches.select("doc_id", F.posexplode("bands").alias("band", "key"))

    shared = _shared_bands(bands).checkpoint()
    hub_pairs = shared.filter("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verified(_by_hub(_estimated(hub_pairs, sketches).checkpoint()), documents).checkpoint()
    components = connected_components(links).withColumnRenamed("node", "doc_id").withColumnRenamed("group_id", "component")
    more = _missed_links(shared.filter("members > 2").select("band", "key", "doc_id"), sketches, components, documents).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.unionByName(more)).withColumnRenamed("node", "doc_id").withColumnRenamed("group_id", "component")

    groups = classes.join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("group_id")
    )
    return signatures.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("group_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def keep_first_of_groups(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates, all columns kept.

    Of equal texts under one doc_id one stays; rows without a doc_id all stay.
    """
    kept = near_duplicates(documents).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    first = documents.join(kept, "doc_id", "left_semi").withColumn("_digest", F.md5("text"))
    first = first.dropDuplicates(["doc_id", "_digest"]).drop("_digest")
    return first.unionByName(documents.filter("doc_id IS NULL"))
