"""Source comparison against exact counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from surveylens.llm import source_divergence

DDL = "text STRING, lang STRING, source STRING, term INT"


def expected(rows, min_texts: int, top: int) -> set[tuple]:
    counts, texts = {}, {}
    for text, lang, source in [tuple(v or "" for v in r) for r in rows]:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(found)
        texts.setdefault(lang, Counter()).update(set(found))
    result = set()
    for lang, sources in counts.items():
        kept = [t for t, n in texts[lang].items() if n >= min_texts]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(p[t] - whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                limit = top if part == "term" else len(found)
                result |= {(lang, s, part, item, v, k + 1) for k, (v, item) in enumerate(found[:limit])}
    return result


@pytest.mark.parametrize("block", [400_000, 20])
def test_matches_exact_counts(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    rng = random.Random(4)
    words = ["the", "THE", "Äpfel", "äpfel", "x1y", "naïve", "中文", "a b", "don't", "Z", "😀", "–", *(f"w{'abc'[k % 3]}{'xyz'[k // 3]}" for k in range(9))]
    rows = []
    for _ in range(300):
        source = rng.choice(["s1", "s2", "s3", None, "é"])
        text = " ".join(rng.choices(words[: rng.choice((5, len(words)))], k=rng.randrange(0, 30)))
        rows.append((rng.choice([text, text, text, None, ""]), rng.choice(["en", "de", None]), source))
    rows += [("rare words only", "fr", "s1"), (None, "fr", "s2"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], DDL).repartition(3)
    got = source_divergence.source_divergence(table, min_texts=10, top_terms=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows, 10, 4)


def test_terms_that_span_batches_add_up_to_one_row(spark):
    rows = [("en", "s1", f"{k * 7919:x}", 1, 1) for k in range(6000)]
    terms = spark.createDataFrame(rows * 3, "lang string, source string, term string, n long, texts long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "100")
    try:
        merged = source_divergence.merged_runs(terms).collect()
    finally:
        spark.conf.set(size, before)
    assert len(merged) == 6000
    assert {(r.n, r.texts) for r in merged} == {(3, 3)}


def test_an_empty_table_has_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DDL)).count() == 0
