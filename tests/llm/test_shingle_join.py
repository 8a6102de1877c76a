"""The similarity join against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import pytest
from test_near_duplicates import edited_texts, shingles

from surveylens.llm import shingle_join

DDL = "doc_id BIGINT, text STRING, size STRING, place INT, shingle INT"


def groups(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("size, percent", [(2, 80), (4, 85)])
def test_groups_match_a_comparison_of_all_pairs(spark, size, percent):
    passage = " ".join(f"p{k}" for k in range(40))
    odd = [None, "", " \n\t", "one", "ONE", "one two", "Äpfel one", "äpfel one", "a\x0bb a\x0bb"]
    # A passage in many otherwise different texts links none of them.
    quoting = [f"{' '.join(f'q{k}x{j}' for j in range(60))} {passage}" for k in range(30)]
    rows = list(enumerate([*edited_texts(11), *edited_texts(12), *odd, *quoting, passage, passage + " end"]))
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DDL)
    got = shingle_join.similar_text_groups(table, size, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(rows, size, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, size)) for i, t in rows}


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    text = " ".join(f"w{k}" for k in range(20))
    table = spark.createDataFrame([(3, text), (3, text), (None, text), (9, text)], "doc_id BIGINT, text STRING")
    got = shingle_join.similar_text_groups(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (3, 3), (3, 3), (9, 3)]


def test_an_empty_table_has_no_groups(spark):
    assert shingle_join.similar_text_groups(spark.createDataFrame([], DDL)).count() == 0
