"""Group spelling variants: words one letter apart, of which one is far more frequent.

1. Words are counted in each task and then over the corpus.
2. A word's neighbours are found by making its edits and asking a Bloom filter which
   of them may be words.  The filter is broadcast.  It has a shard for each word length
   and keeps a word's bits in one 64-bit block; its size is bounded, and a fuller filter
   only says "maybe" more often.
3. Edits that may be words are shuffled, as hashes, to the vocabulary.  That join and a
   comparison of both words remove false answers.

Of two neighbours only one makes the edit: the longer word drops a letter, or the word
with the smaller letter takes the larger one.  The link is then used both ways.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise import session
from berthwise.llm.arrow_tasks import map_batches
from berthwise.llm.hashing import mix, power_table

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: A variant's usual form is at least so many times as frequent.
FORM_RATIO = 5

#: Letters are a-z and the accented range of Latin-1; only A-Z are lower-cased.
_LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint64)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

BITS_PER_WORD = 16
MOST_BLOCKS = 1 << 22
#: Longer words share the last shard.
LONGEST_SHARD = 64
#: Letters of one word whose edits are made together.
EDITED_LETTERS = 10_000


def _count_words(batch: pa.RecordBatch) -> dict[str, list]:
    find = re.compile(rb"[a-z\xc0-\xff]{%d,}" % LEAST_LETTERS).findall
    words: Counter[bytes] = Counter()
    for text in batch["text"].to_pylist():
        words.update(find((text or "").encode("latin-1", "replace").translate(_LOWER)))
    return {"word": [word.decode("latin-1") for word in words], "n": list(words.values())}


def count_words(documents: DataFrame) -> DataFrame:
    """Words of (text) that are long and frequent enough, with their number of occurrences."""
    counted = map_batches(documents.select("text"), _count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_OCCURRENCES)


def _parts(word: str) -> tuple[np.ndarray, np.ndarray]:
    """A word's letters, and the running sums of its hash."""
    letters = np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.uint64)
    return letters, np.append(np.uint64(0), np.cumsum(letters * power_table(len(letters))[0, : len(letters)]))


def word_key(word: str) -> int:
    return int(mix(_parts(word)[1][-1:])[0])


def edit_keys(word: str) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths and hashes of the word with one letter dropped or replaced by a larger one."""
    letters, sums = _parts(word)
    powers, inverses = power_table(len(letters) + 1)
    for start in range(0, len(letters), EDITED_LETTERS):
        places = np.arange(start, min(start + EDITED_LETTERS, len(letters)))
        # of equal letters side by side only the last is dropped
        last = places[letters[places] != np.append(letters, np.uint64(0))[places + 1]]
        yield len(letters) - 1, mix(sums[last] + (sums[-1] - sums[last + 1]) * inverses[1])
        own = letters[places, None]
        replaced = sums[-1] + (_LETTERS - own) * powers[places, None]
        yield len(letters), mix(replaced[_LETTERS > own])


class BlockedFilter:
    """Where each word length keeps its blocks, and the blocks themselves once they are known."""

    def __init__(self, words_by_length: dict[int, int]) -> None:
        self.offsets, self.sizes = np.zeros((2, LONGEST_SHARD + 1), np.int64)
        share = min(BITS_PER_WORD / 64, MOST_BLOCKS / max(1, sum(words_by_length.values())))
        for length, words in words_by_length.items():
            self.sizes[length] = 1 + int(words * share)
        self.offsets[1:] = np.cumsum(self.sizes)[:-1]
        self.blocks = np.zeros(int(self.sizes.sum()), np.uint64)

    def places(self, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key and its five bits there."""
        shard = min(length, LONGEST_SHARD)
        bits = np.zeros(len(keys), np.uint64)
        for shift in range(0, 30, 6):
            bits |= np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        return (keys >> np.uint64(30)).astype(np.int64) % self.sizes[shard] + self.offsets[shard], bits

    def may_hold(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Those of ``keys`` that may belong to words of this length."""
        if not self.sizes[min(length, LONGEST_SHARD)]:
            return keys[:0]
        blocks, bits = self.places(length, keys)
        return keys[self.blocks[blocks] & bits == bits]


def _vocabulary_filter(words: DataFrame) -> BlockedFilter:
    """The filter of all words, built in tasks and merged block by block."""
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    empty = BlockedFilter({row["shard"]: row["count"] for row in words.groupBy(shard.alias("shard")).count().collect()})

    def bits(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        keys = batch["key"].to_numpy().view(np.uint64)
        found = [empty.places(length, keys[i : i + 1]) for i, length in enumerate(batch["length"].to_pylist())]
        return {"block": np.array([b[0] for b, _ in found]), "bits": np.array([m[0] for _, m in found]).view(np.int64)}

    placed = map_batches(words.select("key", F.length("word").alias("length")), bits, "block long, bits long")
    merged = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most MOST_BLOCKS and one for each shard
    empty.blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return empty


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of ``words`` (word, n, key) that are one letter apart, both ways."""
    shared = words.sparkSession.sparkContext.broadcast(_vocabulary_filter(words))

    def edits(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        sources, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for key, word in zip(batch["key"].to_pylist(), batch["word"].to_pylist()):
            for length, keys in edit_keys(word):
                found.append(shared.value.may_hold(length, keys))
                sources.append(np.full(len(found[-1]), key))
        return {"source": np.concatenate(sources), "key": np.concatenate(found).view(np.int64)}

    maybe = map_batches(words.select("word", "key"), edits, "source long, key long")
    targets = maybe.join(words.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key").drop("key")
    pairs = targets.join(words.withColumnRenamed("key", "source"), "source").filter(F.levenshtein("word", "near", 1) == 1)
    sides = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(sides)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each of ``forms`` (word, form) leads to.

    Every step doubles the distance looked ahead.  Forms grow in frequency by a fixed
    factor, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of (text) with its usual form and the root of its group.

    Words are runs of Latin letters, of at least ``LEAST_LETTERS`` letters and
    ``LEAST_OCCURRENCES`` occurrences.  Returns word, form (the most frequent word one
    letter apart, the first in order of ties, if it is ``FORM_RATIO`` times as frequent;
    else null), root (where forms lead to; the word itself if it has none), n, n_near
    (words one letter apart) and form_n.  Null texts have no words; repeated rows count
    as often as they occur.
    """
    session.ensure_checkpoint_dir(documents.sparkSession)

    def keyed(batch: pa.RecordBatch) -> dict[str, list]:
        keys = np.array([word_key(word) for word in batch["word"].to_pylist()], np.uint64)
        return {"word": batch["word"], "n": batch["n"], "key": keys.view(np.int64)}

    words = map_batches(count_words(documents), keyed, "word string, n long, key long").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= FORM_RATIO * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
