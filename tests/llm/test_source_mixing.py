"""The mix of sources meets its targets and repeats itself."""

from __future__ import annotations

import random

import pytest

from surveylens.llm.source_mixing import mix_sources

DDL = "doc_id BIGINT, text STRING, source STRING, copies STRING"


def expected_targets(sizes: dict[str | None, int], share: float = 1.5) -> dict[str | None, float]:
    """Share the words by weight; what exceeds twice a source goes to the others again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(weights[s] for s in names if s not in full)
        targets = {s: 2.0 * sizes[s] if s in full else left * weights[s] / rest for s in names}
        above = {s for s in names if targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    made = []
    for k in range(4000):
        source = rng.choices(["web", "books", "Wiki", "ärzte", None], [60, 20, 10, 5, 5])[0]
        made.append((k, " ".join(["w"] * rng.choice((0, 3, 40, 200))), source, "x"))
    return [*made, (4000, None, "web", "x"), (4001, "w " * 20_000, "web", "x")]


def test_taken_words_come_near_the_targets(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, DDL)).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    taken: dict = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    targets = expected_targets(sizes)
    assert {r.source: r.source_size for r in got} == sizes
    assert {r.source: r.target for r in got} == pytest.approx(targets)
    assert {0, 1, 2} >= {r.copies for r in got}
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=max(400, 0.005 * target))


def test_reruns_and_other_partitions_agree(spark, rows):
    table = spark.createDataFrame(rows, DDL)
    first = {r.doc_id: r.copies for r in mix_sources(table).collect()}
    assert first == {r.doc_id: r.copies for r in mix_sources(table.repartition(5, "text")).collect()}


def test_tables_without_words(spark):
    assert mix_sources(spark.createDataFrame([], DDL)).count() == 0
    got = mix_sources(spark.createDataFrame([(1, None, None, ""), (2, "", "a", "")], DDL)).collect()
    assert [(r["size"], r.source_size, r.target) for r in got] == [(0, 0, 0.0)] * 2
