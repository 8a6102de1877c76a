"""Spans of personal data: the rules against their patterns, and the tagger's learning."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from surveylens.llm import personal_data, span_tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if is_valid(k, m[0])]


def test_rules_match_their_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+", "1", "25", "255", "0", "4111111111111111", "(", ")", "é", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert personal_data.rule_spans(text)[0] == by_pattern(text), text


def made_up_texts(seed: int, count: int) -> list[str]:
    """Made-up sentences with invented addresses and numbers."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    texts = []
    for _ in range(count):
        found = rng.choice(
            [f"user{digits(2)}@mail{digits(1)}.example.org", f"10.{rng.randrange(256)}.{rng.randrange(256)}.7",
             f"+49 {digits(3)} {digits(7)}", "4111 1111 1111 1111", f"{digits(3)} items", "at 5 o'clock"]
        )
        texts.append(f"Some words come before {found} and some more words follow it here.")
    return texts


def test_found_spans_hold_all_that_the_rules_find(spark):
    documents = spark.createDataFrame([(t, 1) for t in made_up_texts(1, 300)], "text STRING, personal_data INT")
    weights = personal_data.train(documents)
    texts = [*made_up_texts(2, 100), None, "", "é" * 50 + "+49 123 4567890"]
    for r in personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text STRING"), weights).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.by_rule] == by_pattern(r.text or "")
        spans = sorted((s.start, s.end) for s in r.personal_data if not s.by_rule)
        assert all(0 <= a < b <= len(r.text) for a, b in spans)


def test_the_tagger_finds_spans_by_itself(spark):
    weights = personal_data.train(spark.createDataFrame([(t,) for t in made_up_texts(1, 1500)], "text STRING"))
    texts = made_up_texts(3, 200)
    found = personal_data.tagged_spans(texts, weights)
    truth = [by_pattern(t) for t in texts]
    hits = sum(len(set(a) & set(b)) for a, b in zip(found, truth))
    assert hits >= 0.9 * sum(map(len, truth))
    assert hits >= 0.9 * sum(map(len, found))


def test_copies_of_a_document_do_not_crowd_out_others(spark):
    texts = made_up_texts(4, 400)
    once, often = (
        Counter(personal_data.training_windows(spark.createDataFrame([(t,) for t in texts + texts[:5] * copies], "text STRING")))
        for copies in (0, 3000)
    )
    assert set(often) == set(once)
    assert max(often.values()) <= personal_data.COPIES


def test_without_spans_there_is_no_tagger(spark):
    assert personal_data.train(spark.createDataFrame([("plain",), (None,)], "text STRING")) is None
    assert personal_data.train(spark.createDataFrame([], "text STRING")) is None


def test_gradient_matches_small_steps():
    rng = np.random.default_rng(8)
    classes, tags = rng.integers(0, span_tagger.CLASSES, (3, 7)), rng.integers(0, 4, (3, 7))
    weights = span_tagger.new_weights(4)
    _, slopes = span_tagger.loss_and_gradient(classes, tags, weights)
    for name, values in weights.items():
        for at in zip(*(rng.integers(0, n, 5) for n in values.shape)):
            losses = []
            for step in (1e-5, -1e-5):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][at] += step
                losses.append(span_tagger.loss_and_gradient(classes, tags, moved)[0])
            assert abs((losses[0] - losses[1]) / 2e-5 - slopes[name][at]) < 1e-6
