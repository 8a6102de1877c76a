"""Mix the sources of a corpus to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.llm.joins import broadcast_if_small
from surveylens.llm.text_columns import word_count
from surveylens.session import checkpoint_root

# A source's expected words may differ from its target by this share of the target.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 60
# Shifts tried at once when rates are rounded to whole copies.
SHIFTS = 16
# The rounding first shifts all documents of a source and then, to close what one long
# document leaves open, those of at most this share of its mean size.
SMALL = 0.25


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has ``source`` and ``size``. The sources, by code point with null
    last, take ``weights`` in turn and share ``share`` times all words by them. No
    target exceeds ``max_copies`` times its source's words; what lies above goes to
    the other sources by weight. Returns ``source``, ``source_size`` and ``target``.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    rising = Window.orderBy("full_at", F.asc_nulls_last("source"))
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))),
        )
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("most", F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target"),
        )
    )


def mixing_plan(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """One row per source that decides how often each of its documents is taken.

    Among all rates between 0 and ``max_copies`` whose expected words meet the
    source's target, the chosen ones stay nearest to one copy each in relative
    entropy. They are ``max_copies / (1 + (max_copies - 1) * exp(-tilt * size))``,
    with one tilt per source: the solution of the convex dual, found by Newton steps
    that each aggregate the word counts on the cluster. Common shifts per source then
    round the rates to copies so that the words taken miss the target by about one short
    document. Sources that must be taken in full have an infinite tilt.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("source", word_count("text").alias("size"), _chance().alias("chance")).checkpoint()
    targets = source_targets(sizes, weights, share, max_copies)
    plan = _tilts(sizes, targets, max_copies).select("*", F.lit(0.0).alias("shift"), F.lit(0.0).alias("small_shift"))
    plan = _shifted(sizes, plan, "shift", 4, max_copies)
    return _shifted(sizes, plan, "small_shift", 3, max_copies)


def copies(max_copies: int, size: Column, chance: Column, shift: Column, small_shift: Column) -> Column:
    """How often a document is taken; needs the columns ``tilt`` and ``unit`` of the plan."""
    own_shift = shift + F.when(size <= SMALL * F.col("unit"), small_shift).otherwise(0.0)
    whole = F.floor(_rate(max_copies, size) + chance + own_shift)
    return F.greatest(F.lit(0), F.least(F.lit(max_copies), whole)).cast("int")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Add to each document its word count and how often the mix takes it.

    Reads ``doc_id``, ``text`` and ``source``. Every row comes back with ``size``,
    ``source_size``, ``target`` (its source's) and ``copies``, which replace columns of
    these names. Reruns give the same copies. Null texts have size 0; null is a source
    of its own. Documents without words are taken once or not at all. Repeated rows are
    treated alike.
    """
    plan = mixing_plan(documents, weights, share, max_copies)
    mixed = (
        documents.select(F.struct("*").alias("row"), word_count("text").alias("size"), _chance().alias("chance"), "source")
        .join(broadcast_if_small(plan.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(max_copies, F.col("size"), F.col("chance"), F.col("shift"), F.col("small_shift")))
    )
    added = ["size", "source_size", "target", "copies"]
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in added]
    return mixed.select(*kept, *added)


def _chance() -> Column:
    """A number from 0 to 1 that depends on the document's id only."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / F.lit(float(2**40))


def _rate(max_copies: int, size: Column) -> Column:
    tilted = F.exp(-F.col("tilt") * size / F.col("unit"))
    return F.when(F.col("tilt") == float("inf"), F.lit(float(max_copies))).otherwise(
        max_copies / (1 + (max_copies - 1) * tilted)
    )


def _tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve each source's dual by Newton steps on the log-odds of its expected words."""
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = counts.withColumnRenamed("source", "_source")
    most = F.col("source_size") * F.lit(float(max_copies))
    units = counts.groupBy("_source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("unit"))
    full = F.col("target") >= most * (1 - 1e-9)
    plan = (
        targets.join(units, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select(
            "source",
            "source_size",
            "target",
            F.coalesce("unit", F.lit(1.0)).alias("unit"),
            F.when(full & (F.col("source_size") > 0), float("inf")).otherwise(0.0).alias("tilt"),
            F.lit(-1e6).alias("low"),
            F.lit(1e6).alias("high"),
            (full | (F.col("source_size") == 0)).alias("solved"),
        )
        .checkpoint()
    )
    words = F.col("n") * F.col("size")
    rate = _rate(max_copies, F.col("size"))
    slope = rate * (1 - rate / max_copies) * F.col("size") / F.col("unit")
    for _ in range(MAX_NEWTON_STEPS):
        open_sources = plan.where(~F.col("solved"))
        if open_sources.isEmpty():
            break
        sums = (
            counts.join(broadcast_if_small(open_sources), F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source")
            .agg(F.sum(words * rate).alias("expected"), F.sum(words * slope).alias("slope"))
        )
        off = F.log(F.col("expected") / (most - F.col("expected"))) - F.log(F.col("target") / (most - F.col("target")))
        newton = F.col("tilt") - off * F.col("expected") * (most - F.col("expected")) / (most * F.col("slope"))
        above = F.col("expected") > F.col("target")
        low = F.when(above, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(above, F.col("tilt")).otherwise(F.col("high"))
        met = F.abs(F.col("expected") - F.col("target")) <= TOLERANCE * F.col("target")
        inside = (newton > low) & (newton < high)
        moved = F.when(met, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        is_open = ~F.col("solved")
        plan = (
            plan.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(
                "source",
                "source_size",
                "target",
                "unit",
                F.when(is_open, moved).otherwise(F.col("tilt")).alias("tilt"),
                F.when(is_open, low).otherwise(F.col("low")).alias("low"),
                F.when(is_open, high).otherwise(F.col("high")).alias("high"),
                (F.col("solved") | met).alias("solved"),
            )
            .checkpoint()
        )
    return plan.select("source", "source_size", "target", "unit", "tilt")


def _shifted(sizes: DataFrame, plan: DataFrame, shift: str, rounds: int, max_copies: int) -> DataFrame:
    """Set one shift of each source so that its rounded rates come nearest to its target.

    The words taken rise with the shift. Each round divides the interval that holds the
    target into ``SHIFTS`` parts and keeps one.
    """
    sizes = sizes.where("size > 0").select(F.col("source").alias("_source"), "size", "chance")
    names = plan.columns
    plan = plan.withColumn(shift, F.lit(-1.0)).withColumn("width", F.lit(2.0)).checkpoint()
    for _ in range(rounds):
        taken = [
            F.sum(
                F.col("size")
                * copies(
                    max_copies,
                    F.col("size"),
                    F.col("chance"),
                    *[F.col(c) + (F.col("width") * k / SHIFTS if c == shift else 0.0) for c in ("shift", "small_shift")],
                )
            )
            for k in range(SHIFTS + 1)
        ]
        sums = (
            sizes.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source", "target")
            .agg(F.array(*taken).alias("taken"))
            .select("_source", F.transform("taken", lambda t: t - F.col("target")).alias("excess"))
        )
        # The last part that starts with no more than the target, or the first one.
        part = F.greatest(F.lit(1), F.size(F.filter(F.slice("excess", 1, SHIFTS), lambda x: x <= 0)))
        nearer_end = F.abs(F.element_at("excess", part + 1)) < F.abs(F.element_at("excess", part))
        plan = (
            plan.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("part", F.coalesce(part, F.lit(1)))
            .withColumn("nearest", F.col(shift) + F.col("width") * (F.col("part") - 1 + nearer_end.cast("int")) / SHIFTS)
            .withColumn(shift, F.col(shift) + F.col("width") * (F.col("part") - 1) / SHIFTS)
            .withColumn("width", F.col("width") / SHIFTS)
            .select(*names, "width", "nearest")
            .checkpoint()
        )
    return plan.withColumn(shift, F.coalesce("nearest", shift)).select(*names)
