"""Removal of shared lines against a plain pass over all documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from surveylens.llm.repeated_lines import drop_repeated_lines, keep_bitmaps

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    result = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(line_key(x), i) == i]
        result[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def made_up_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    pool = [f"shared line number {k} " + "ä" * (k % 4) + "x" * (12 + k) for k in range(12)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\n"), (3, "\n\n" + pool[11] + "\n")]
    for i in range(4, 40):
        lines = [rng.choice(pool) if rng.random() < 0.6 else f"own {i} {k}" for k in range(rng.randrange(1, 9))]
        lines = [rng.choice((x, x.upper().replace("Ä", "ä"), f"\t{x}\r", f" {x}  ")) for x in lines]
        rows.append((i, "\n".join(lines)))
    return rows


def test_lines_match_a_plain_pass(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id INT, text STRING, n_dropped INT, line STRING")
    got = drop_repeated_lines(table).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got} == expected(rows)
    assert all(r.line == "x" for r in got)
    assert next(r for r in got if r.doc_id == 0).text is None


def test_bitmaps_list_runs_of_kept_lines(spark):
    line = "a line that is long enough to be counted as shared"
    rows = [(i, f"first\n{line}\nlast") for i in range(5)]
    got = keep_bitmaps(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: [tuple(run)[:1] for run in r.keep_runs] for r in got} == {i: [(0,), (2,)] for i in range(4)}


def test_repeated_rows_count_as_one_document(spark):
    line = "a line that is long enough to be counted as shared"
    rows = [(i, line) for i in (1, 2, 3, 4, 4, 4)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert [r.n_dropped for r in got] == [0] * 6
    rows = [(i, line) for i in (1, 2, 3, 4, 5, 5, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (1, ""), (2, ""), (3, ""), (4, ""), (5, line), (5, line)]


def test_an_empty_table_stays_empty(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
