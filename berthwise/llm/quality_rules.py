"""Filter documents by quality rules whose cutoffs are proven on labelled data.

Each rule compares one measure of a text with a cutoff.  In every stratum (a
language) the cutoffs are tightened step by step, in a fixed order from lenient
to strict, and labelled documents show how many good ones the rules would
reject together.  A step is admitted only if an exact binomial test shows that
they reject at most a given share of good documents.  Because the order is
fixed and a stricter step never rejects less, the first step that fails ends
the sequence, and the whole sequence costs one error probability.

One unsuitable rule must not hold back the others, so every set of rules has a
sequence of its own.  All rules together get half of a stratum's error
probability and the other sets share the rest; with ``CONFIDENCE`` all strata
keep their promise at once.  The admitted step that rejects most labelled bad
documents wins, and each rule then takes the most lenient cutoff that still
rejects the same ones.

Strata with too few labelled good documents to prove anything are judged
together.  Without enough labels at all the rules reject nothing.

Everything is made of DataFrame expressions.  Texts are never shuffled, only
their measures are.
"""

from __future__ import annotations

from itertools import combinations
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise import session

#: All rules of a stratum together reject at most this share of good documents ...
FALSE_REJECTIONS = 0.02
#: ... with at least this probability, over all strata.
CONFIDENCE = 0.95
#: Strata with too few labelled good documents to prove a cutoff are judged together, as one.
REST = "\x00others"

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Candidate cutoffs per measure; a document is rejected above the cutoff.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "duplicate_line_share": [0.2, 0.3, 0.5, 0.7],
    "repeated_word_share": [0.1, 0.15, 0.2, 0.3, 0.4],
    "capital_share": [0.1, 0.15, 0.2, 0.3, 0.5],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.5],
}

#: Every cutoff as (rule, cutoff), from lenient to strict, the rules taking turns.
STEPS = [
    (name, cutoff)
    for _, name, cutoff in sorted(
        (place / len(cutoffs), name, cutoff)
        for name, cutoffs in CUTOFFS.items()
        for place, cutoff in enumerate(sorted(cutoffs, reverse=True))
    )
]
#: Every set of rules, all rules together first.
RULE_SETS = [rules for size in range(len(CUTOFFS), 0, -1) for rules in combinations(CUTOFFS, size)]

_BLANK_RUN = r"[\x20\x09-\x0D]+"
_NOT_BLANK = r"[^\x20\x09-\x0D]"


def _count_chars(text: Column, pattern: str) -> Column:
    """Characters inside matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _not_copied(value: Column) -> Column:
    """``value``, but computed where it stands.

    The optimiser copies what a filter refers to into the filter, and again
    for every mention.  It leaves expressions alone whose value depends on
    the row's place, and the row number here, never negative, makes this one.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def text_measures(documents: DataFrame) -> DataFrame:
    """Adds the counts every rule needs to each row; a null text has none.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once: windows are hashed, sorted with their position, and equal
    neighbours mark repeated positions, so a text takes n log n steps.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.withColumns(
        {
            "_words": F.array_remove(F.split(text, _BLANK_RUN), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_BLANK)),
        }
    )
    windows = split.withColumn(
        "_windows",
        F.when(
            F.size("_words") >= 3,
            F.sort_array(
                F.transform(
                    F.slice("_words", 1, F.size("_words") - 2),
                    lambda word, i: F.struct(
                        F.xxhash64(word, F.col("_words")[i + 1], F.col("_words")[i + 2]).alias("hash"),
                        i.alias("at"),
                    ),
                )
            ),
        ),
    )
    repeated = windows.withColumn(
        "_repeated",
        F.transform(
            F.filter(
                F.col("_windows"),
                lambda window, i: (window["hash"] == F.get("_windows", i + 1)["hash"])
                | (window["hash"] == F.get("_windows", i - 1)["hash"]),
            ),
            lambda window: window["at"],
        ),
    )
    covered = F.array_distinct(F.concat("_repeated", F.transform("_repeated", lambda at: at + 1), F.transform("_repeated", lambda at: at + 2)))
    return repeated.withColumns(
        {
            "n_words": _not_copied(F.size("_words").cast("long")),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count_chars(text, "[#*$%&|<>]+").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long"),
            "_n_lines": F.size("_lines"),
            "_capitals": _count_chars(text, r"\p{Lu}+"),
            "_exclamations": _count_chars(text, "!+"),
        }
    ).drop("_words", "_lines", "_windows", "_repeated")


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations_per_word": F.col("_exclamations") / words,
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def log_binomial_tail(rejected: Column, total: Column, share: float) -> Column:
    """Log of the probability of at most ``rejected`` successes in ``total`` trials.

    The terms are summed relative to the last one, which is the largest while
    ``rejected`` is below the mean.  Use it only there.
    """
    odds = share / (1 - share)
    start = F.struct((total * F.log(F.lit(1 - share))).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        step = (total - k + 1) / k * odds
        return F.struct((state["term"] + F.log(step)).alias("term"), (state["sum"] / step + 1).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda state: state["term"] + F.log(state["sum"]))


def _first_step(name: str, ratio: Column) -> Column:
    """The first of ``STEPS`` at which the rule rejects a document; null if none does."""
    steps = [F.when(ratio > cutoff, i) for i, (rule, cutoff) in enumerate(STEPS) if rule == name]
    return F.coalesce(*steps)


def strata_alone(sizes: list[int], others: int, false_rejections: float = FALSE_REJECTIONS) -> int:
    """How many of the largest strata can be judged alone.

    ``sizes`` are their good documents, largest first, and ``others`` those of
    all further strata.  Every stratum, the common one included, must have
    enough of them to admit a step that rejects none.  Only sizes decide, so
    the choice favours no outcome of the tests.
    """
    for alone in range(len(sizes), 0, -1):
        common = sum(sizes[alone:]) + others
        least = log((1 - CONFIDENCE) / 2 / (alone + (common > 0))) / log1p(-false_rejections)
        if sizes[alone - 1] >= least and (not common or common >= least):
            return alone
    return 0


def admitted_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str, false_rejections: float = FALSE_REJECTIONS
) -> DataFrame:
    """One row per stratum with the cutoff of each rule (null where none is admitted).

    ``measured`` has doc_id, the stratum column and the measures of labelled
    documents; ``labels`` has (doc_id, quality).
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    judged = measured.filter(~base_failed()).join(known, "doc_id")
    # Documents that the same steps reject count together: few rows, however many labels.
    counts = judged.groupBy(
        F.coalesce(F.col(stratum), F.lit(REST)).alias("_stratum"),
        *(_first_step(name, ratio).alias(name) for name, ratio in _ratios().items()),
    ).agg(F.count_if(F.col("_quality") == 1).alias("_good"), F.count_if(F.col("_quality") == 0).alias("_bad")).checkpoint()
    sizes = counts.groupBy("_stratum").agg(F.sum("_good").alias("size"))
    everything = sizes.agg(F.sum("size")).first()[0] or 0
    provable = log((1 - CONFIDENCE) / 2) / log1p(-false_rejections)  # each takes that many labels, which bounds the rows
    largest = sizes.filter((F.col("_stratum") != REST) & (F.col("size") >= provable)).orderBy(F.desc("size"), "_stratum").collect()
    others = everything - sum(row["size"] for row in largest)
    alone = [row["_stratum"] for row in largest[: strata_alone([row["size"] for row in largest], others, false_rejections)]]
    counts = counts.withColumn("_stratum", F.when(F.col("_stratum").isin(alone), F.col("_stratum")).otherwise(REST))
    totals = counts.groupBy("_stratum").agg(F.sum("_good").alias("_total"))

    def first_of(rules: tuple[str, ...]) -> Column:
        return F.array_min(F.array(*rules))

    sequences = counts.select(
        "_stratum", "_good", "_bad", F.posexplode(F.array(*map(first_of, RULE_SETS))).alias("_set", "_step")
    ).filter("_step IS NOT NULL")
    so_far = Window.partitionBy("_stratum", "_set").orderBy("_step")
    steps = sequences.groupBy("_stratum", "_set", "_step").agg(F.sum("_good").alias("_good"), F.sum("_bad").alias("_bad")).withColumns(
        {"_rejected": F.sum("_good").over(so_far), "_caught": F.sum("_bad").over(so_far)}
    ).join(F.broadcast(totals), "_stratum")
    common = everything > sum(row["size"] for row in largest[: len(alone)])
    half = (1 - CONFIDENCE) / 2 / max(1, len(alone) + common)
    error = F.when(F.col("_set") == 0, half).otherwise(half / (len(RULE_SETS) - 1))
    proven = F.when(
        F.col("_rejected") < false_rejections * F.col("_total"),
        log_binomial_tail(F.col("_rejected"), F.col("_total"), false_rejections) <= F.log(error),
    ).otherwise(False)
    best = steps.filter(proven & (F.col("_caught") > 0)).groupBy("_stratum").agg(
        F.max_by(F.struct("_set", "_step"), F.struct("_caught", -F.col("_rejected"), -F.col("_step"), -F.col("_set"))).alias("_best")
    ).select("_stratum", "_best.*")

    def cutoff(name: str) -> Column:
        """That of the last admitted step at which the rule rejects a bad document it let pass before."""
        used = F.col("_set").isin([i for i, rules in enumerate(RULE_SETS) if name in rules])
        step = F.max(F.when(used & (F.col(name) <= F.col("_step")) & (F.col("_bad") > 0), F.col(name)))
        return F.get(F.array(*(F.lit(float(value)) for _, value in STEPS)), step).alias(name)

    # strata without an admitted step keep a row: the common cutoffs are not for them
    return counts.join(F.broadcast(best), "_stratum", "left").groupBy("_stratum").agg(*map(cutoff, CUTOFFS))


def _measured(documents: DataFrame, labels: DataFrame, stratum: str) -> tuple[DataFrame, DataFrame]:
    """Measures of every document without its text, and one row with all cutoffs.

    The measures are stored once: reading every text is the costly part.
    """
    session.ensure_checkpoint_dir(documents.sparkSession)
    measured = text_measures(documents.select("doc_id", "text", F.col(stratum).alias("_stratum_value"))).drop("text").checkpoint()
    cutoffs = admitted_cutoffs(measured, labels, "_stratum_value")
    # a row for each stratum with enough labels, and one for the others: one map from stratum to cutoffs
    entries = F.collect_list(F.struct("_stratum", F.struct(*CUTOFFS).alias("cutoffs")))
    return measured, cutoffs.agg(F.map_from_entries(entries).alias("_cutoffs"))


def _judge(measured: DataFrame, table: DataFrame, stratum: str) -> DataFrame:
    own = F.coalesce(F.col("_cutoffs")[F.coalesce(F.col(stratum), F.lit(REST))], F.col("_cutoffs")[REST])
    judged = measured.join(F.broadcast(table)).withColumn("_own", own)
    passed = ~base_failed()
    for name, ratio in _ratios().items():
        passed = passed & F.coalesce(ratio <= F.col("_own")[name], F.lit(True))
    return judged.withColumns({"base_failed": base_failed(), "kept": passed})


def judge_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, measures and verdict for every row of ``documents``.

    The measures are n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words.  ``base_failed`` marks documents below ``MIN_WORDS`` words
    or with mostly repeated words, which fail whatever the labels say; null and
    empty texts are among them.  A null stratum belongs to the common one.
    Repeated rows are judged alike.
    """
    return _judge(*_measured(documents, labels, stratum), "_stratum_value").select("doc_id", *RESULT_COLUMNS)


def keep_good(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``documents`` that pass, all columns kept.

    Texts are measured a second time rather than shuffled to meet their verdict.
    """
    _, table = _measured(documents, labels, stratum)
    packed = documents.select("text", stratum, F.struct("*").alias("_row"))
    return _judge(text_measures(packed), table, stratum).filter("kept").select("_row.*")


RESULT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
