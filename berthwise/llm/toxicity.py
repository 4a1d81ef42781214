"""Score documents for toxicity by their character n-grams.

Runs of four to six characters catch an insult in any inflection or compound,
and in languages without a word list.  Only runs inside words and at their
borders are used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm import ngram_models

#: A document counts as toxic from this score on.
CUTOFF = 0.3
WIDTHS = (4, 5, 6)
#: Multiplying by it moves what tells runs apart into the highest bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def toxicity_features(text: str | None) -> np.ndarray:
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[codes < 48] = 32  # blanks, controls and common punctuation all end a word
    runs, hashes = codes.copy(), []
    inner_blanks = (codes == 32).astype(np.uint8)
    for width in range(2, max(WIDTHS) + 1):
        count = len(codes) - width + 1
        if count < 1:
            break
        runs = runs[:count] * np.uint64(0x100000001B3) + codes[width - 1 :]
        if width in WIDTHS:
            blanks = np.zeros(count, np.uint8)
            for place in range(1, width - 1):
                blanks |= inner_blanks[place : place + count]
            hashes.append((runs[blanks == 0] + np.uint64(width)) * SPREAD)
    return ngram_models.into_buckets(np.concatenate(hashes)) if hashes else np.empty(0, np.int32)


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted.

    Learns from ``labels.toxic`` where ``held_out`` (an expression over doc_id,
    by default false) doesn't hold, and scores every row, held out or not.
    Repeated rows each get their score; rows with a null id are scored and
    never learnt from.
    """
    apart = F.lit(False) if held_out is None else held_out
    model = ngram_models.train_on(documents, labels, "toxic", ~apart, toxicity_features)
    return ngram_models.score_documents(documents, model, toxicity_features, apart, CUTOFF)


def keep_harmless(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that don't count as toxic, all columns kept."""
    model = ngram_models.train_on(documents, labels, "toxic", F.lit(True), toxicity_features)
    return ngram_models.filter_documents(documents, model, toxicity_features, CUTOFF)
