"""Quality rules whose cutoffs are proven to spare good documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.llm.joins import broadcast_if_small
from surveylens.llm.text_columns import WORD, lines
from surveylens.session import checkpoint_root

WINDOW_WORDS = 8
# What a rule looks at, as a share from 0 to 1 that is higher in worse texts.
RULES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}
CUTOFFS = 100
# Good documents that a bad one must outweigh when a cutoff is chosen.
FALSE_REJECTION_COST = 10
# One in so many good documents helps to order the cutoffs and does not test them.
PILOT = 10


def text_measures(documents: DataFrame) -> DataFrame:
    r"""Count words, symbols and repetitions in every whole text.

    Adds to the columns of ``documents``, replacing any of these names:
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_capitals``, A-Z; ``n_lines``, lines with a word; ``n_dup_lines``,
    those equal to an earlier one; ``n_repeat_words``, words that lie in an 8-word
    window found twice or more in the text. All are 0 for null and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.filter(lines("text"), lambda line: line.rlike(WORD))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_capitals": F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
        "n_lines": F.size(found),
        "n_dup_lines": F.size(found) - F.size(F.array_distinct(found)),
        "n_repeat_words": _let(F.col("_words"), _repeated_words),
    }
    names = [c for c in documents.columns if c not in measures]
    return documents.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).select(
        *names, *[column.cast("long").alias(name) for name, column in measures.items()]
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words of a text in windows that occur twice or more."""
    starts = F.when(
        F.size(words) > WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    ).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(keys: Column) -> Column:
        in_order = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(in_order, _covered_words)
        )

    return _let(windows, covered)


def _covered_words(in_order: Column) -> Column:
    """Words under the windows whose key a neighbour in key order shares."""
    twice = F.transform(
        in_order,
        lambda w, i: F.when(
            (F.get(in_order, i - 1)["key"] == w["key"]) | (F.get(in_order, i + 1)["key"] == w["key"]), w["at"]
        ),
    )
    starts = F.array_sort(F.array_compact(twice))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, at: F.struct(
            (a["words"] + at + WINDOW_WORDS - F.greatest(a["end"], at)).alias("words"),
            (at + WINDOW_WORDS).alias("end"),
        ),
        lambda a: a["words"],
    )


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` draws at ``rate``; 1 if ``k`` is above the mean.

    The terms are summed as logarithms, so large ``n`` do not underflow. Their number is
    at most ``rate * n``; ``n`` counts labels.
    """
    odds = math.log(rate / (1 - rate))
    first = n * math.log(1 - rate)
    total = F.aggregate(
        F.sequence(F.lit(0), k.cast("int")),
        F.struct(first.alias("term"), F.lit(float("-inf")).alias("sum")),
        lambda a, j: F.struct(
            (a["term"] + F.log((n - j) / (j + 1)) + odds).alias("term"),
            (
                F.greatest(a["sum"], a["term"])
                + F.log1p(F.exp(F.least(a["sum"], a["term"]) - F.greatest(a["sum"], a["term"])))
            ).alias("sum"),
        ),
        lambda a: F.exp(a["sum"]),
    )
    return F.when(k <= rate * n, F.least(F.lit(1.0), total)).otherwise(1.0)


def safe_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The cutoff of each rule in each stratum, from documents labelled good or bad.

    ``labelled`` has ``doc_id``, ``stratum``, ``quality`` (1 good, 0 bad) and the measures. With
    probability ``1 - error``, no stratum loses more than ``max_false_rejection`` of its good
    documents to all rules together. In each stratum the cutoffs of all rules form one sequence
    that starts without any and lowers one cutoff at a time. Its order comes from the bad
    documents and a few good ones, the pilot: first the useful cutoffs, those of the most
    useful rule in front. The other good documents test it: a place is safe if so few
    rejections up to there would be improbable at a higher rate, by the exact binomial
    distribution. The tests end at the first that fails, so the error is divided by the number
    of strata only. Of the safe places, the one that rejects most bad documents is taken, each
    good one counting as ``FALSE_REJECTION_COST`` of them.
    Returns ``stratum``, ``rule`` and ``cutoff``; rules that have no safe and useful cutoff
    in a stratum have no row there.
    """
    pilot = (F.col("quality") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(PILOT)) == 0)
    steps = F.array(*[F.struct(F.lit(name).alias("rule"), _step(name).alias("step")) for name in RULES])
    known = labelled.where("quality IN (0, 1)").select("stratum", "quality", pilot.alias("pilot"), steps.alias("steps"))

    # The sequence: every step that a document has, as a place in its stratum.
    rule = Window.partitionBy("stratum", "rule")
    from_above = rule.orderBy(F.desc("step"))
    gain = F.col("bad_caught") - FALSE_REJECTION_COST * PILOT * F.col("pilot_lost")
    order = [F.desc("useful"), F.desc(F.when(F.col("useful"), F.col("most"))), "rule", F.desc("step")]
    places = (
        known.select("stratum", "quality", "pilot", F.inline("steps"))
        .where("step > 0")
        .groupBy("stratum", "rule", "step")
        .agg(F.sum(1 - F.col("quality")).alias("bad"), F.count_if("pilot").alias("pilots"))
        .withColumn("bad_caught", F.sum("bad").over(from_above))
        .withColumn("pilot_lost", F.sum("pilots").over(from_above))
        .withColumn("gain", gain)
        .withColumn("most", F.max("gain").over(rule))
        .withColumn("best", F.max_by("step", F.struct("gain", "step")).over(rule))
        .withColumn("useful", (F.col("most") > 0) & (F.col("step") >= F.col("best")))
        .select("stratum", "rule", "step", F.row_number().over(Window.partitionBy("stratum").orderBy(*order)).alias("place"))
    )
    by_step = places.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("rule", "step"), "place"))).alias("places")
    )

    # Each document is rejected from the first place on that reaches one of its steps.
    first = F.array_min(F.transform("steps", lambda s: F.col("places")[s]))
    along = Window.partitionBy("stratum").orderBy("place")
    tests = F.size(F.collect_set(F.struct("stratum")).over(Window.partitionBy()))
    tail = binomial_tail(F.col("n_good"), F.col("good_lost"), max_false_rejection)
    gain = F.col("bad_caught") - FALSE_REJECTION_COST * F.col("good_lost")
    chosen = (
        known.where(~F.col("pilot"))
        .join(broadcast_if_small(by_step), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .groupBy("stratum", F.coalesce(first, F.lit(2**31 - 1)).alias("place"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .withColumn("n_good", F.sum("good").over(Window.partitionBy("stratum")))
        .withColumn("good_lost", F.sum("good").over(along))
        .withColumn("bad_caught", F.sum("bad").over(along))
        .withColumn("safe", (tail <= error / tests).cast("int"))
        .withColumn("safe", F.min("safe").over(along))
        .where((F.col("safe") == 1) & (F.col("place") < 2**31 - 1) & (gain > 0))
        .groupBy(F.col("stratum").alias("_stratum"))
        .agg(F.max_by("place", F.struct(gain, -F.col("place"))).alias("last"))
    )
    return (
        places.join(broadcast_if_small(chosen), F.col("stratum").eqNullSafe(F.col("_stratum")) & (F.col("place") <= F.col("last")))
        .groupBy("stratum", "rule")
        .agg((F.min("step") / CUTOFFS).alias("cutoff"))
    )


def _share(rule: str) -> Column:
    return F.coalesce(F.expr(f"try_divide({RULES[rule].replace(' / ', ', ')})"), F.lit(0.0))


def _step(rule: str) -> Column:
    return F.least(F.floor(_share(rule) * CUTOFFS + 1e-9), F.lit(CUTOFFS)).cast("int")


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.02,
    error: float = 0.05,
    min_words: int = 20,
    max_repeated_percent: int = 30,
) -> DataFrame:
    """Judge every document by two fixed rules and by cutoffs fitted to labelled documents.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``, the stratum (null is one too);
    ``labels`` needs ``doc_id`` and ``quality``. Returns one row per input row: ``doc_id``,
    the measures, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated windows), ``rejected_by`` (the fitted
    rules that reject it) and ``kept``. Without labels only the fixed rules apply. A
    document labelled twice counts once, as bad if any label says so.
    """
    checkpoint_root(documents.sparkSession)
    measured = (
        text_measures(documents.select(F.col("doc_id").cast("long"), "text", F.col("lang").alias("stratum")))
        .drop("text")
        .checkpoint()
    )
    fixed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    quality = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    labelled = measured.where(~fixed).join(quality, "doc_id")
    cutoffs = (
        safe_cutoffs(labelled, max_false_rejection, error)
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
        .select(F.col("stratum").alias("_stratum"), "cutoffs")
        .checkpoint()
    )
    rejecting = F.array_compact(
        F.array(*[F.when(_step(r) >= F.round(F.col("cutoffs")[r] * CUTOFFS), F.lit(r)) for r in RULES])
    )
    return (
        measured.join(broadcast_if_small(cutoffs), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", fixed)
        .withColumn("rejected_by", rejecting)
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
        .drop("stratum", "_stratum", "cutoffs")
    )
