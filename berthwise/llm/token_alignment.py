"""Align the tokens that two vocabularies give the same text.

Both tokenizers encode a text; each token covers a range of its bytes.  Where
tokens of both end at the same byte, the text is cut, so both id lists fall into
groups that spell the same bytes.  Words are always cut apart, so each distinct
word is encoded once.  Inside a group, tokens whose
ranges overlap are linked.

How often two ids are linked is counted over the whole corpus.  Chunks of texts
carry their own distinct pairs, so a frequent pair is one row for each chunk, and
only the counts a chunk needs come back to it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from berthwise import session
from berthwise.llm import arrow_tasks
from berthwise.llm.byte_pair_encoding import library_encoding

PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Text in one chunk; its pairs and their counts are in memory together.
CHUNK_CHARS = 8 << 20
#: Longer words are encoded again each time; they hardly repeat.
LONGEST_WORD = 64
#: A worker forgets the words it has seen beyond this number; that bounds memory and
#: changes no result.
MOST_WORDS = 300_000
#: A pair of ids is one number: the byte-level id times this, plus the piece id.
PAIR_BASE = 1 << 32

_BLANK_SIGN = "▁"
_WORDS = re.compile(r"(?<=\S) ").split
_NOTHING = 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)


class Aligner:
    """Encodes texts with a byte-level vocabulary and a piece vocabulary and aligns the tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        import sentencepiece

        encoding = library_encoding(byte_level)
        self._encode = encoding.encode_ordinary
        self._bytes = [encoding.decode_single_token_bytes(number) for number in range(encoding.n_vocab)]
        self._sizes = list(map(len, self._bytes))
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._piece_bytes = [self._spelled(number) for number in range(self._pieces.get_piece_size())]
        self._piece_sizes = list(map(len, self._piece_bytes))
        names = map(self._pieces.id_to_piece, range(self._pieces.get_piece_size()))
        self._by_word = not any(_BLANK_SIGN in name.lstrip(_BLANK_SIGN) for name in names)
        self._words: dict[str, tuple[int, int, int, list[int], str]] = {}

    def _spelled(self, number: int) -> bytes:
        piece = self._pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(number) else piece.replace(_BLANK_SIGN, " ").encode()

    def _cut(self, text: str) -> tuple[int, int, int, list[int], str] | None:
        """Numbers of ids, pieces and groups, linked pairs, and the groups as text; None if either vocabulary changes the text."""
        ids, pieces = self._encode(" " + text), self._pieces.encode(text, num_threads=1)
        spelled = (" " + text).encode()
        if b"".join(map(self._bytes.__getitem__, ids)) != spelled or b"".join(map(self._piece_bytes.__getitem__, pieces)) != spelled:
            return None
        groups, pairs, start, piece_start, i, j = [], [], 0, 0, 0, 0
        end, piece_end = self._sizes[ids[0]], self._piece_sizes[pieces[0]]
        while True:
            pairs.append(ids[i] * PAIR_BASE + pieces[j])
            step, piece_step = end <= piece_end, piece_end <= end
            i, j = i + step, j + piece_step
            if step and piece_step:  # both end here, and with them the group
                groups.append(f"{','.join(map(str, ids[start:i]))}|{','.join(map(str, pieces[piece_start:j]))}")
                start, piece_start = i, j
                if i == len(ids):
                    return len(ids), len(pieces), len(groups), pairs, ";".join(groups)
            if step:
                end += self._sizes[ids[i]]
            if piece_step:
                piece_end += self._piece_sizes[pieces[j]]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of ids, pieces and groups, the groups as text, the distinct linked pairs in rising order and how often each is linked.

        There is nothing if either vocabulary changes the text.  No token of either goes on
        across a space that follows another sign, so a text is the sum of its words, and a
        word is encoded once.
        """
        if not text:
            return _NOTHING
        if len(self._words) > MOST_WORDS:
            self._words.clear()
        words = _WORDS(text) if self._by_word else [text]
        times, known = Counter(words), {}
        for word in times:
            entry = known[word] = self._words.get(word) or self._cut(word)
            if entry is None:  # only the whole text tells whether it is changed
                whole = self._cut(text)
                if whole is None:
                    return _NOTHING
                words, times, known = [text], {text: 1}, {text: whole}
                break
            if len(word) <= LONGEST_WORD:
                self._words[word] = entry
        repeats = np.fromiter(times.values(), np.int64, len(times))
        ids, pieces, groups, linked, _ = zip(*known.values())
        totals = (int(repeats @ np.array(numbers)) for numbers in (ids, pieces, groups))
        sizes = np.fromiter(map(len, linked), np.int64, len(linked))
        pairs, places = np.unique(np.fromiter(chain.from_iterable(linked), np.int64, sizes.sum()), return_inverse=True)
        links = np.bincount(places, np.repeat(repeats, sizes), len(pairs)).astype(np.int64)
        return *totals, ";".join([known[word][4] for word in words]), pairs, links


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(byte_level, pieces)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed steps from one to the next."""
    steps = np.diff(numbers, prepend=0)
    return len(numbers).to_bytes(8, "little") + pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    steps = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8).reshape(8, size).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.int64).ravel())


_ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, pairs binary, times binary"


def _chunk_pairs(batch: pa.RecordBatch) -> dict[str, np.ndarray | list]:
    """How often each chunk in the batch links each of its pairs."""
    packed: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for chunk, pairs, times in zip(*(batch[c].to_pylist() for c in ("chunk", "pairs", "times"))):
        packed.setdefault(chunk, []).append((_unpack(pairs), _unpack(times)))
    chunks, codes, counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for chunk, lists in packed.items():
        distinct, places = np.unique(np.concatenate([pairs for pairs, _ in lists]), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, places, np.concatenate([times for _, times in lists]))
        chunks += [chunk] * len(distinct)
        codes.append(distinct)
        counts.append(totals)
    return {"chunk": chunks, "pair": np.concatenate(codes), "links": np.concatenate(counts)}


_SCORED = pa.schema([
    *((name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
    ("groups_sha256", pa.string()), ("groups", pa.string()),
])


def _score_chunk(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the corpus-wide counts of every text's links."""
    pairs = counts["pair"].to_numpy()
    order = np.argsort(pairs)
    pairs, links, best = pairs[order], counts["links"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
    sums: dict[str, list[int]] = {"n_links": [], "n_best": [], "count_sum": []}
    for own, times in zip(texts["pairs"], texts["times"]):
        places, repeats = np.searchsorted(pairs, _unpack(own.as_py())), _unpack(times.as_py())
        sums["n_links"].append(int(repeats.sum()))
        sums["n_best"].append(int(repeats[best[places]].sum()))
        sums["count_sum"].append(int((repeats * links[places]).sum()))
    columns = {name: texts[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups")} | sums
    return pa.table([columns[name] for name in _SCORED.names], schema=_SCORED)


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str, with_groups: bool = False) -> DataFrame:
    """How the tokens of two vocabularies line up in every row of (doc_id, text).

    Texts are encoded with a space before them and without special tokens.  Returns
    doc_id, n_a and n_b (byte-level tokens and pieces), n_groups, n_links (pairs of
    tokens that overlap), n_best (links of a pair of ids that is linked as often as any
    pair of its piece in the corpus), count_sum (how often the corpus links the pair,
    summed over links) and groups_sha256, a digest of the groups.  A group is written as
    its ids joined by commas, first the byte-level ones, then after a bar the pieces;
    semicolons part groups.  ``with_groups`` adds that text as ``groups``.

    A text that is null, empty or changed by either tokenizer has no tokens: its numbers
    are 0 and its digest is empty.  Repeated rows each count.
    """
    spark = documents.sparkSession
    session.ensure_checkpoint_dir(spark)
    files = []
    for name in (byte_level_file, piece_file):
        with open(name, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(files)  # of fixed size, whatever the corpus

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        aligner, chunk, held = _aligner(*shared.value), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows: dict[str, list] = {field.split()[0]: [] for field in _ALIGNED.split(", ")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                n_ids, n_pieces, n_groups, described, pairs, times = aligner.align(text)
                digest = hashlib.sha256(described.encode()).hexdigest() if n_groups else ""
                shown = described if with_groups else None
                row = chunk, doc_id, n_ids, n_pieces, n_groups, digest, shown, _pack(pairs), _pack(times)
                for values, value in zip(rows.values(), row):
                    values.append(value)
                held += len(text or "")
                if held > CHUNK_CHARS:
                    chunk, held = chunk + 1, 0
            yield rows

    aligned = arrow_tasks.map_stream(documents.select("doc_id", "text"), align, _ALIGNED).checkpoint()
    pairs = arrow_tasks.map_batches(aligned.select("chunk", "pairs", "times"), _chunk_pairs, "chunk long, pair long, links long")
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("piece", F.col("pair") % PAIR_BASE)
    most = totals.groupBy("piece").agg(F.max("links").alias("most"))
    counts = totals.join(most, "piece").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    needed = pairs.select("chunk", "pair").distinct().join(counts, "pair")
    scored = aligned.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(_score_chunk, from_arrow_schema(_SCORED))
    return scored if with_groups else scored.drop("groups")
