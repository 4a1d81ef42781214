"""Score documents for quality with naive Bayes support vectors.

The n-grams are runs of one to four word shapes and single words.  A word's
shape says how long it is, which of its letters are capitals, how many digits
and other signs it has, and whether it repeats the word before.  Shapes see
what makes text poor in any language: shouting, symbol noise, tables without
sentences, words repeated over and over.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm import ngram_models
from berthwise.llm.hashing import FOLD_CASE, KEEP_CASE, mix, span_hashes, window_hashes, word_bounds

#: A document counts as good from this score on.
CUTOFF = 0.3
LONGEST_RUN = 4

_KINDS = np.zeros((4, 256), np.int32)  # capitals, digits, ends of sentences or clauses, other signs
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [ord(c) for c in ".,;:?'\"()-"]] = 1
_KINDS[3, [c for c in range(33, 127) if not chr(c).isalnum() and not _KINDS[2, c]]] = 1


def word_shapes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A small number per word that tells its shape."""
    sizes = ends - starts
    shape = np.minimum(np.log2(sizes).astype(np.int64), 4)
    for kind in _KINDS:
        counts = np.add.reduceat(kind[letters], starts)  # blanks after a word are of no kind
        share = np.where(counts == 0, 0, np.where(2 * counts > sizes, 3, np.minimum(counts, 2)))
        shape = shape * 4 + share
    repeats = np.zeros(len(words), np.int64)
    repeats[1:] = words[1:] == words[:-1]
    return shape * 2 + repeats


def quality_features(text: str | None) -> np.ndarray:
    data = (text or "").encode()
    letters, starts, ends = word_bounds(data.translate(KEEP_CASE))
    if not len(starts):
        return np.empty(0, np.int32)
    words = span_hashes(np.frombuffer(data.translate(FOLD_CASE), np.uint8), starts, ends)
    shapes = mix(word_shapes(letters, starts, ends, words).astype(np.uint64) + np.uint64(1))
    runs = [window_hashes(shapes, width) for width in range(1, LONGEST_RUN + 1)]
    return ngram_models.into_buckets(np.concatenate([words, *runs]))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted.

    Learns from ``labels.quality`` where ``held_out`` (an expression over
    doc_id, by default false) doesn't hold, and scores every row, held out or
    not.  Repeated rows each get their score; rows with a null id are scored
    and never learnt from.
    """
    apart = F.lit(False) if held_out is None else held_out
    model = ngram_models.train_on(documents, labels, "quality", ~apart, quality_features)
    return ngram_models.score_documents(documents, model, quality_features, apart, CUTOFF)
