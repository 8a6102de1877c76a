"""License notices planted in long texts are found where they stand."""

from __future__ import annotations

import random

from surveylens.llm.licenses import NOTICES, Notices, find_notices, known_notices, scan_licenses


def filler(rng: random.Random, words: int) -> str:
    return " ".join(f"wörd{rng.randrange(5000)}" for _ in range(words))


def test_planted_notices_are_found_in_place(spark):
    rng = random.Random(4)
    rows, planted = [], {}
    for k, (name, notice) in enumerate((n, t) for n, texts in NOTICES.items() for t in texts):
        before = filler(rng, rng.choice((0, 5, 3000)))
        shown = notice.upper() if k % 3 == 0 else notice.replace(" ", "\n  ")
        rows.append((k, f"{before} {shown} {filler(rng, 50)}", "x"))
        planted[k] = (name, len(before) + 1)
    got = scan_licenses(spark.createDataFrame(rows, "doc_id INT, text STRING, notices STRING")).collect()
    for r in got:
        assert planted[r.doc_id] in [(n.license, n.start) for n in r.notices], rows[r.doc_id][1][-400:]
        assert {n.license for n in r.notices} == {planted[r.doc_id][0]}


def test_a_notice_with_a_changed_word_counts_and_half_of_one_does_not(spark):
    words = NOTICES["BSD-3-Clause"][0].split()
    changed = " ".join([*words[:2], *words[2:]][:-1] + ["met!"])
    rows = [(1, f"x y z {changed} a b"), (2, " ".join(words[: len(words) // 2])), (3, None), (4, ""), (5, "MIT")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id INT, text STRING")).collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in got} == {1: ["BSD-3-Clause"], 2: [], 3: [], 4: [], 5: []}


def test_texts_side_by_side_do_not_mix(spark):
    """A notice cut in two at the border of two documents is in neither."""
    first, second = NOTICES["GPL-3.0"][1][:100], NOTICES["GPL-3.0"][1][100:]
    rows = [(k, first if k % 2 == 0 else second) for k in range(20)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id INT, text STRING").coalesce(1)).collect()
    assert [len(r.notices) for r in got] == [0] * 20
    assert scan_licenses(spark.createDataFrame([], "doc_id INT, text STRING")).count() == 0


def licenses_in(text: str) -> list[str]:
    return [name for name, _, _ in find_notices([text], Notices(known_notices()))[0]]


def test_whole_licenses_are_found():
    notices = Notices(known_notices())
    for name, texts in known_notices().items():
        for text in texts:
            found = find_notices([f"Some words before it. {text} And some after it."], notices)[0]
            assert {n for n, _, _ in found} == {name}, text[:80]


def test_short_wordings_are_read_exactly():
    wordings = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR ISC": ["GPL-2.0", "ISC"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "Licensed under either MIT or Apache-2.0, as you like.": ["MIT", "Apache-2.0"],
        "available under GPLv3": ["GPL-3.0"],
        "License: Boost Software License 1.0": ["BSL-1.0"],
        "License: Unlicense": ["Unlicense"],
        "He works under MIT supervision.": [],
    }
    assert {w: licenses_in(w) for w in wordings} == wordings


def test_siblings_are_told_apart():
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version."
    )
    two_clauses, three_clauses = known_notices()["BSD-2-Clause"][0], known_notices()["BSD-3-Clause"][0]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        header.format("General Public", "2"): ["GPL-2.0"],
        header.format("Affero General Public", "3"): ["AGPL-3.0"],
        header.format("Lesser General Public", "2.1"): ["LGPL-2.1"],
        header.format("General Public", "4"): ["GPL-4.0"],
        two_clauses: ["BSD-2-Clause"],
        three_clauses: ["BSD-3-Clause"],
        # The conditions that both have tell nothing.
        three_clauses[:140]: [],
    }
    assert {t: licenses_in(t) for t in texts} == texts
