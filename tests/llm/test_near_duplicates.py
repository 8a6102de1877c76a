"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from surveylens.llm import near_duplicates
from surveylens.llm.components import connected_components

DDL = "doc_id BIGINT, text STRING, kept STRING, bands INT"


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def groups(rows: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    """The smallest doc_id that each one reaches, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def edited_texts(seed: int) -> list[str]:
    """Made-up texts: families of copies with a few changed words, near the threshold too."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((5, 30, 120)))]
        for _ in range(rng.randrange(1, 8)):
            changed = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 12)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
            texts.append(rng.choice((" ", "\n", " \t ")).join(changed))
    return texts


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("block", [1000, 3])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    odd = [None, "", " \n\t", "one", "ONE", "one two", "Äpfel one", "äpfel one", "a\x0bb a\x0bb"]
    rows = list(enumerate([*edited_texts(7), *odd]))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DDL)
    got = near_duplicates.near_duplicate_groups(table, shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(rows, size)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, size)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    text = " ".join(f"w{k}" for k in range(20))
    table = spark.createDataFrame([(3, text), (3, text), (None, text), (9, text)], "doc_id BIGINT, text STRING")
    got = near_duplicates.near_duplicate_groups(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (3, 3, True), (3, 3, True), (9, 3, False)
    ]


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DDL)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(100)] + [(500, 501)], "one BIGINT, other BIGINT")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(101)} | {500: 500, 501: 500}
