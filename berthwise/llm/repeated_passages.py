"""Remove passages that an earlier document already has, wherever they occur.

A passage is any run of fifty words.  It repeats if it also starts in a document
with a smaller id, and then all of its words go.

1. Recurring passages are found without listing every run of fifty words.  A run
   is filed under its anchor, the smallest hash among its ten-word phrases, so
   equal runs share an anchor.  Neighbouring runs with one anchor form a stretch.
   An anchor that occurs in one document only is done with.  If all stretches of
   an anchor are equal, its first and last runs cover the same words as all of
   them; otherwise every run of the stretch is looked at.
2. These runs are counted over all documents.  Documents are dealt to parts of
   bounded size, and a part receives the recurring passages that occur in it with
   the first document of each.  So a passage that fills the corpus costs each part
   one row, and no automaton outgrows its part.
3. Each part compiles its passages into an Aho-Corasick automaton and streams its
   documents through it.  A phrase of ten words counts as one letter, which makes a
   passage a word of five letters; a document is read ten times, from each of its
   first ten words on.  A match counts if the hashes of all fifty words agree too.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from berthwise import session
from berthwise.llm import arrow_tasks
from berthwise.llm.hashing import KEEP_CASE, run_hashes, span_hashes, word_bounds

PASSAGE_WORDS = 50
PHRASE_WORDS = 10
PHRASES = PASSAGE_WORDS // PHRASE_WORDS

#: Phrases are told apart by 6 bits inside the automaton.
LETTER_BITS = 6
CHECK_BITS = 63 - PHRASES * LETTER_BITS
#: Text per part.  An automaton holds at most the passages of its part.
PART_BYTES = 16 << 20
#: Bits in the map of anchors, for each anchor in it and at most (64 MB).  A full
#: map lets more runs through to the exact count and changes no result.
BITS_PER_ANCHOR = 16
MOST_MAP_BITS = 1 << 29
CHUNK_BITS = 15

_LETTERS = np.arange(48, 48 + (1 << LETTER_BITS), dtype=np.uint8)


class Passages:
    """The runs of fifty words in one text, by their first word."""

    def __init__(self, text: str | None) -> None:
        self.data = (text or "").encode().translate(KEEP_CASE)
        letters, starts, ends = word_bounds(self.data)
        self.n_words = len(starts)
        self.count = max(0, self.n_words - PASSAGE_WORDS + 1)
        if self.count:
            self._words = span_hashes(letters, starts, ends)
            self.phrases = run_hashes(self._words, PHRASE_WORDS)

    def anchors(self) -> np.ndarray:
        """The smallest phrase hash inside each run."""
        lowest, width, wanted = self.phrases, 1, PASSAGE_WORDS - PHRASE_WORDS + 1
        while 2 * width <= wanted:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        return np.minimum(lowest[: self.count], lowest[wanted - width :][: self.count])

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two numbers that identify each run; the second one starts with its five letters."""
        letters, check = np.zeros((2, self.count), np.uint64)
        for place in range(0, PASSAGE_WORDS, PHRASE_WORDS):
            phrase = self.phrases[place : place + self.count]
            letters = letters << np.uint64(LETTER_BITS) | phrase >> np.uint64(64 - LETTER_BITS)
            check = check * np.uint64(0x9E3779B97F4A7C15) + phrase
        low = letters << np.uint64(CHECK_BITS) | check >> np.uint64(64 - CHECK_BITS)
        return run_hashes(self._words, PASSAGE_WORDS).view(np.int64), low.view(np.int64)


def _stretches(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last run of each stretch."""
    edges = np.flatnonzero(anchors[1:] != anchors[:-1])
    return np.append(0, edges + 1), np.append(edges, len(anchors) - 1)


def _file_stretches(batch: pa.RecordBatch) -> dict[str, list]:
    """Every stretch with its anchor and a hash of its words."""
    ids, anchors, stretches = [], [], []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        passages = Passages(text)
        if passages.count:
            own = passages.anchors()
            first, last = _stretches(own)
            high, _ = passages.keys()
            ids.append(np.full(len(first), doc_id))
            anchors.append(own[first])
            # Where a phrase repeats within a run, edges don't cover a stretch: mark it as varied.
            covered = last - first < PASSAGE_WORDS
            stretches.append(np.where(covered, high[first] * 3 + high[last] * 5 + (last - first), doc_id))
    return {"doc_id": _joined(ids), "anchor": _joined(anchors), "stretch": _joined(stretches)}


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)


def _anchor_map(anchors: DataFrame, bits: int, condition: str) -> np.ndarray:
    """One bit for each anchor that meets ``condition``, by its lowest bits."""
    spot = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    chunks = (
        anchors.filter(condition)
        .groupBy(F.shiftright(spot, CHUNK_BITS).alias("chunk"))
        .agg(F.bitmap_construct_agg(spot.bitwiseAND(F.lit((1 << CHUNK_BITS) - 1))).alias("bits"))
    )
    found = np.zeros((bits >> CHUNK_BITS, 4096), np.uint8)
    for row in chunks.toLocalIterator():  # 4 KB for every 2^15 bits of the map
        found[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _recurring(documents: DataFrame) -> DataFrame:
    """Passages (high, low) that a part needs, with the first document that has them."""
    stretches = arrow_tasks.map_batches(documents.filter("doc_id IS NOT NULL").select("doc_id", "text"), _file_stretches, "doc_id long, anchor long, stretch long")
    anchors = (
        stretches.groupBy("anchor")
        .agg(*(f(c).alias(f"{n}_{c}") for c in ("doc_id", "stretch") for n, f in (("min", F.min), ("max", F.max))))
        .filter("min_doc_id < max_doc_id")
        .select("anchor", (F.col("min_stretch") < F.col("max_stretch")).alias("varied"))
        .checkpoint()
    )
    bits = 1 << CHUNK_BITS
    while bits < min(MOST_MAP_BITS, BITS_PER_ANCHOR * anchors.count()):
        bits *= 2
    maps = documents.sparkSession.sparkContext.broadcast((_anchor_map(anchors, bits, "true"), _anchor_map(anchors, bits, "varied")))

    def runs(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        found: dict[str, list] = {"part": [], "doc_id": [], "high": [], "low": []}
        for part, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))):
            passages = Passages(text)
            if not passages.count:
                continue
            own = passages.anchors()
            spots = (own & np.uint64(bits - 1)).astype(np.int64)
            recurs, varies = ((m[spots >> 3] >> (spots & 7) & 1).astype(bool) for m in maps.value)
            at_edge = np.zeros(passages.count, bool)
            for edge in _stretches(own):
                at_edge[edge] = True
            chosen = recurs & (varies | at_edge)
            if chosen.any():
                for name, values in zip(("high", "low"), passages.keys()):
                    found[name].append(values[chosen])
                for name, value in (("part", part), ("doc_id", doc_id)):
                    found[name].append(np.full(len(found["high"][-1]), value))
        return {name: _joined(arrays) for name, arrays in found.items()}

    candidates = arrow_tasks.map_batches(
        documents.filter("doc_id IS NOT NULL").select("part", "doc_id", "text"), runs, "part long, doc_id long, high long, low long"
    )
    in_parts = candidates.groupBy("high", "low", "part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    everywhere = F.min("first").over(Window.partitionBy("high", "low"))
    return in_parts.withColumn("first", everywhere).filter("first < last").select("part", "high", "low", "first")


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _compile(passages: pa.Table) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton of a part, and its passages in order.  A match gives the place of the
    first passage that is spelled like it."""
    high, low, first = (passages[name].to_numpy() for name in ("high", "low", "first"))
    order = np.lexsort((high, low))
    high, low, first = high[order], low[order], first[order]
    words = low >> CHECK_BITS
    new = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    shifts = np.arange(PHRASES - 1, -1, -1) * LETTER_BITS
    spelled = _LETTERS[words[new, None] >> shifts & (1 << LETTER_BITS) - 1].tobytes().decode()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, place in enumerate(new.tolist()):
        automaton.add_word(spelled[number * PHRASES : (number + 1) * PHRASES], place)
    automaton.make_automaton()
    return automaton, high, low, first


def _reading_order(count: int) -> np.ndarray:
    """Places of phrases: every tenth from the first on, every tenth from the second on, and so on."""
    return np.concatenate([np.arange(start, count, PHRASE_WORDS) for start in range(PHRASE_WORDS)])


def _repeated_words(passages: Passages, doc_id: int, known: tuple) -> np.ndarray:
    """Which words of a document lie in a passage that an earlier document has."""
    automaton, highs, lows, firsts = known
    order = _reading_order(len(passages.phrases))
    text = _LETTERS[passages.phrases[order] >> np.uint64(64 - LETTER_BITS)].tobytes().decode()
    matches = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
    starts, places = order[matches[:, 0] - PHRASES + 1], matches[:, 1]
    # a match may run from the end of one reading into the next
    whole = order[matches[:, 0]] - starts == PASSAGE_WORDS - PHRASE_WORDS
    starts, places = starts[whole], places[whole]
    high, low = (key[starts] for key in passages.keys())
    changes = np.zeros(passages.n_words + 1, np.int64)
    while len(starts):
        agrees = (highs[places] == high) & (lows[places] == low)
        repeated = starts[agrees & (firsts[places] < doc_id)]
        np.add.at(changes, repeated, 1)
        np.add.at(changes, repeated + PASSAGE_WORDS, -1)
        places = places + 1  # passages that are spelled alike stand next to each other
        more = ~agrees & (places < len(lows))
        more[more] = lows[places[more]] >> CHECK_BITS == low[more] >> CHECK_BITS
        starts, places, high, low = starts[more], places[more], high[more], low[more]
    return np.cumsum(changes[:-1]) > 0


def _strip_part(documents: pa.Table, passages: pa.Table) -> pa.Table:
    known = _compile(passages) if len(passages) else None
    rows: dict[str, list] = {"doc_id": documents["doc_id"].to_pylist(), "n_words": [], "n_removed": [], "kept_text": []}
    for doc_id, text in zip(rows["doc_id"], documents["text"]):
        own = Passages(text.as_py())
        words, removed = own.data.split(), 0
        if known and own.count and doc_id is not None:
            repeated = _repeated_words(own, doc_id, known)
            removed = int(repeated.sum())
            if removed:
                words = [word for word, gone in zip(words, repeated.tolist()) if not gone]
        rows["n_words"].append(own.n_words)
        rows["n_removed"].append(removed)
        rows["kept_text"].append(b" ".join(words).decode())
    return pa.table(rows, schema=_RESULT)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every row of (doc_id, text) without the passages that an earlier document has.

    Returns doc_id, n_words (before), n_removed and kept_text, the words that stay,
    joined by spaces.  Passages are judged on the texts as given, not on what is left of
    them.  A null text has no words.  Rows without a doc_id are neither earlier nor later
    than others: they lose nothing and cost no other row anything.  Of rows that repeat a
    doc_id none is earlier, so they keep what only they share.
    """
    arrow_tasks.prepare(documents)
    session.ensure_checkpoint_dir(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id()))
    dealt = documents.select("doc_id", "text", F.pmod(spread, F.lit(1 + size // PART_BYTES)).alias("part"))
    passages = _recurring(dealt)
    return dealt.groupBy("part").cogroup(passages.groupBy("part")).applyInArrow(_strip_part, from_arrow_schema(_RESULT))
