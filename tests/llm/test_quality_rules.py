"""Text measures against a plain count, and the guarantee behind the fitted cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveylens.llm.quality_rules import apply_quality_rules, binomial_tail, text_measures

LABELS = "doc_id BIGINT, quality INT"
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, n_words STRING"


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a b c d e f g h", "a " * 8, "a " * 9, "x\x0by z 😀 #<>\n\nx\nx\r\nx"]
    for _ in range(60):
        words = [rng.choice("abcä#") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 90))]
        texts.append("".join(w + rng.choice((" ", "\n", "\t")) for w in words * rng.choice((1, 1, 2))))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_measures(table).collect()}
    assert got == {k: measures(t) for k, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (500, 1), (500, 2), (3000, 9)]
    table = spark.createDataFrame(cases, "n BIGINT, k BIGINT")
    for r in table.select("n", "k", binomial_tail(F.col("n"), F.col("k"), 0.005).alias("p")).collect():
        exact = sum(math.comb(r.n, j) * 0.005**j * 0.995 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(exact if r.k <= 0.005 * r.n else 1.0, rel=1e-9)


def test_fitted_cutoffs_catch_bad_texts_and_spare_good_ones(spark):
    rng = random.Random(9)

    def text(bad: bool) -> str:
        words = [f"word{rng.randrange(10**6)}" for _ in range(60)]
        return " ".join(w + "###***" if bad and rng.random() < 0.6 else w for w in words)

    documents = [(k, text(k % 10 == 0), "ab"[k % 2], "x") for k in range(6000)]
    labels = [(k, int(k % 10 != 0)) for k in range(0, 5000)]
    odd = [(6000, None, None, "x"), (6001, "too short", "a", "x"), (6002, "again and again " * 30, None, "x")]
    got = apply_quality_rules(spark.createDataFrame(documents + odd, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 6003
    unseen = [r for r in got if 5000 <= r.doc_id < 6000]
    assert all(r.kept == (r.doc_id % 10 != 0) for r in unseen)
    assert all(r.base_failed and not r.kept for r in got if r.doc_id >= 6000)


def test_a_few_hundred_labels_are_enough_for_a_cutoff(spark):
    """Four languages with 300 good labels each."""
    rng = random.Random(10)
    plain = [" ".join(f"word{rng.randrange(10**6)}" for _ in range(40)) for _ in range(1320)]
    documents = [(k, t.replace(" ", "### ") if k % 11 == 0 else t, "abcd"[k % 4], "x") for k, t in enumerate(plain)]
    labels = [(k, int(k % 11 != 0)) for k in range(1320)]
    got = apply_quality_rules(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert all(r.kept == (r.doc_id % 11 != 0) for r in got)


def test_without_labels_only_the_fixed_rules_apply(spark):
    documents = [(1, " ".join(f"w{k}" for k in range(30)) + "#" * 500, "a", ""), (2, "short", "a", "")]
    no_labels = spark.createDataFrame([], LABELS)
    got = apply_quality_rules(spark.createDataFrame(documents, DOCUMENTS), no_labels).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: False}
    assert apply_quality_rules(spark.createDataFrame([], DOCUMENTS), no_labels).count() == 0
