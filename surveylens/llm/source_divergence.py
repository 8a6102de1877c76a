"""How the word use of sources differs within each language, from one pass over the texts.

Tasks count words in memory. When a block is full they hand on its counts as a run in term
order. Spark deals the runs to shards by a hash of the term and merges them there in order,
spilling to disk as needed, and neighbouring equal terms add up to the frequencies.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.session import checkpoint_root

# Terms of all groups that a task counts in memory, some 150 bytes each.
BLOCK_TERMS = 400_000
SCALE = 1_000_000_000
# Added to every count, so that a term that a group lacks has a share as well.
PRIOR = 5

# Letters and everything beyond ASCII make terms; only A-Z are lower-cased.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
_RUN = "lang string, source string, term string, n long, texts long"


def term_runs(documents: DataFrame) -> DataFrame:
    """Sorted runs of counts: occurrences ``n`` and texts with the term by language and source.

    Null texts, languages and sources count as ''. Every group also has a row with the term ''.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        texts: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def spilled() -> pa.RecordBatch:
            rows = [
                (lang, source, term.decode(), n, texts[lang, source][term])
                for (lang, source), terms in sorted(occurrences.items())
                for term, n in sorted(terms.items())
            ]
            occurrences.clear()
            texts.clear()
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "texts"]
            )

        held = 0
        for batch in batches:
            for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
                terms = (text or "").encode().lower().translate(_LETTERS).split()
                counts = occurrences[tuple(group)]
                held -= len(counts)
                counts.update(terms)
                counts[b""] += 0
                held += len(counts)
                texts[tuple(group)].update(set(terms))
                if held >= BLOCK_TERMS:
                    yield spilled()
                    held = 0
        yield spilled()

    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return documents.select(*filled).mapInArrow(run, _RUN)


def merged_runs(runs: DataFrame) -> DataFrame:
    """The runs merged in term order within hash shards: one row per language, source and term."""
    keys = ["lang", "source", "term"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([last, table]) if last is not None else table
            if not len(table):
                continue
            sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum"), ("texts", "sum")])
            sums = sums.rename_columns([*keys, "n", "texts"])
            # The term of the last row may go on in the next batch. Its sum can stand anywhere.
            goes_on = functools.reduce(pc.and_, (pc.equal(sums[k], table[k][-1]) for k in keys))
            last = sums.filter(goes_on)
            yield from sums.filter(pc.invert(goes_on)).to_batches()
        if last is not None:
            yield from last.to_batches()

    in_order = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return in_order.mapInArrow(add_up, _RUN)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths; NULL without any kept term."""
    return F.when(terms > 0, 1 + _divided(F.lit(SCALE).cast("long") * (n + PRIOR), total + PRIOR * terms))


def _divided(one: Column, other: Column) -> Column:
    return F.call_function("div", one, other)


def source_divergence(documents: DataFrame, min_texts: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``min_texts`` texts use.

    Reads ``text``, ``lang`` and ``source``. A term's share in a group is smoothed and exact to a
    billionth. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part
    ``pair`` every other source and the sum of absolute differences of all shares; for part
    ``term`` the ``top_terms`` terms that the source uses most above its language's share.

    Null texts, languages and sources count as '', and repeated rows each time. A language
    without such terms has pairs of value 0 and no terms; an empty table gives no row.
    """
    checkpoint_root(documents.sparkSession)
    counts = merged_runs(term_runs(documents)).checkpoint()
    used = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("lang_n"))
    kept = counts.where("n > 0").join(used.where(F.col("texts") >= min_texts).drop("texts"), ["lang", "term"]).checkpoint()

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        counts.where("term = ''").select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)))
        .checkpoint()
    )
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "absent",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )

    above = shares.where("share > lang_share").withColumn("value", F.col("share") - F.col("lang_share"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (
        above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )
    return _pairs(groups, shares).withColumn("rank", F.row_number().over(by_value)).union(telling)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The sum of absolute differences of the shares of each two sources of a language.

    Most terms are absent from most sources. So every pair starts as if all were absent from
    both, each source's own terms correct that from their distribution, and only terms that two
    sources share correct their pair.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = groups.join(other, "lang").where("source <> item")
    apart = F.abs(F.col("absent") - F.col("item_absent"))
    base = pairs.select("lang", "source", "item", (F.col("terms") * apart).alias("value"))

    spread = shares.groupBy("lang", "source", "absent", "share").count()
    own = (
        spread.join(other, "lang")
        .where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("count") * (F.abs(F.col("share") - F.col("item_absent")) - apart)).alias("value"))
    )
    mirrored = own.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("users"))
    a, b = F.col("a"), F.col("b")
    shared = (
        users.where(F.size("users") > 1)
        .select("lang", "users", F.explode("users").alias("a"))
        .select("lang", "a", F.explode("users").alias("b"))
        .where(a["source"] != b["source"])
        .groupBy("lang", a["source"].alias("source"), b["source"].alias("item"))
        .agg(
            F.sum(
                F.abs(a["share"] - b["share"])
                - F.abs(a["share"] - b["absent"])
                - F.abs(a["absent"] - b["share"])
                + F.abs(a["absent"] - b["absent"])
            ).alias("value")
        )
    )
    return (
        base.union(own).union(mirrored).union(shared)
        .groupBy("lang", "source", F.lit("pair").alias("part"), "item")
        .agg(F.sum("value").alias("value"))
    )
