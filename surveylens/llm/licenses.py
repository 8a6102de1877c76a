"""Find license notices in documents by comparing windows of text with templates."""

from __future__ import annotations

import importlib.resources
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.llm import fingerprints
from surveylens.llm.license_names import named_licenses

SHINGLE_WORDS = 5
# Share of a notice's distinct shingles that a document must hold in one place.
CONTAINMENT = 0.8
# Bands of one minimum each. Some window of a notice that a document holds is at least
# half equal to its counterpart there; 16 bands miss such a pair once in 65,000 times,
# and a long notice has several.
BANDS = 16
# Widest window, in shingles.
WIDEST = 32
# Shingles of several texts that are compared at once.
CHUNK_SHINGLES = 400_000

# Notices of more shingles count as whole licenses. Their windows start at every eighth
# shingle, as those of the texts do, so that some lie within four of one another.
LONG = 400

# Notices by which files commonly state their license, by SPDX name. The whole licenses are
# in the folder ``license_texts``.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    **{
        f"GPL-{v}.0": [
            f"This work is licensed under the GNU General Public License, version {v}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {v} of the License, "
            "or (at your option) any later version.",
        ]
        for v in (1, 2, 3)
    },
    **{
        f"{name}-{v}": [
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind} General Public License as published by the Free Software Foundation, either version {v} of the "
            "License, or (at your option) any later version.",
        ]
        for name, v, work, kind in (
            ("LGPL", "2.0", "library", "Library"),
            ("LGPL", "2.1", "library", "Lesser"),
            ("LGPL", "3.0", "library", "Lesser"),
            ("AGPL", "3.0", "program", "Affero"),
        )
    },
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
for _kind, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES.setdefault(f"CC-{_kind}-4.0", []).append(
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f"conditions of this Creative Commons {_title} 4.0 International Public License"
    )
NOTICES["AGPL-3.0"].append(
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your version supports "
    "such interaction) an opportunity to receive the Corresponding Source of your version"
)

# Words that tell licenses with nearly equal notices apart: a find has those of its notice.
_TELLING = re.compile(
    rb"\b(?:version|v|by|sa|nc|nd|attribution|sharealike|noncommercial|noderivatives) \d+(?: \d+)?\b"
    rb"|\b(?:lesser|library|affero) general\b|\b(?:noncommercial|sharealike|noderivatives|by nc|endorse|advertising)\b"
)
# The same for whole licenses, which name their siblings too.
_TELLING_LONG = {
    "GPL-3.0": b"this license refers to version 3 of the gnu general public license",
    "CC-BY-SA-4.0": b"creative commons attribution sharealike 4 0 international public license",
}


_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SEEDS = np.random.default_rng(9).integers(0, 2**62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _plain(text: str | None) -> bytes:
    """A text's bytes with ASCII punctuation blanked, which keeps every position."""
    return (text or "").encode().translate(_PUNCTUATION)


def _words(plain: bytes) -> bytes:
    return b" ".join(plain.lower().split())


def known_notices() -> dict[str, list[str]]:
    """:data:`NOTICES` and the whole licenses."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(importlib.resources.files("surveylens.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return known


def _shingles(text: str | None) -> np.ndarray:
    words = fingerprints.word_hashes(_plain(text))
    return fingerprints.shingle_hashes(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else words[:0]


def _window_minima(shingles: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """For each band and width: the width, the band, the step and the minima of the windows.

    Windows of up to 4 shingles start at every shingle, wider ones at every fourth of their
    width. A window of one shingle has one band, since the others would say the same.
    """
    for band, seed in enumerate(_SEEDS):
        minima, width = shingles * seed, 1
        while len(minima):
            if width > 1 or band == 0:
                step = max(1, width // 4)
                yield width, band, step, minima[::step]
            if width == WIDEST:
                break
            minima, width = np.minimum(minima[:-width], minima[width:]), width * 2


class Notices:
    """The windows of all notices, found by their minima."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self.names: list[str] = []
        self.shingles: list[np.ndarray] = []
        self.distinct: list[np.ndarray] = []
        self.telling: list[set[bytes]] = []
        self.windows: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for name, texts in notices.items():
            for text in texts:
                shingles = _shingles(text)
                if not len(shingles):
                    raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text}")
                number, widest = len(self.names), min(WIDEST, 1 << (len(shingles).bit_length() - 1))
                self.names.append(name)
                self.shingles.append(shingles)
                self.distinct.append(np.unique(shingles))
                self.telling.append(set(_TELLING.findall(_words(_plain(text)))))
                step = WIDEST // 4 if len(shingles) > LONG else 1
                for band, seed in enumerate(_SEEDS[: 1 if widest == 1 else BANDS]):
                    windows = np.lib.stride_tricks.sliding_window_view(shingles * seed, widest)[::step]
                    for k, key in enumerate(windows.min(axis=1).tolist()):
                        self.windows[widest, band][key].append((number, k * step))
        # One bit per 18 middle bits of a minimum rules out nearly all windows of a text.
        self.filters = {}
        for place, keys in self.windows.items():
            self.filters[place] = np.zeros(1 << 18, bool)
            self.filters[place][[key >> 20 & 0x3FFFF for key in keys]] = True

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Notices and the shingles at which they may start."""
        found = set()
        for width, band, step, minima in _window_minima(shingles):
            if (width, band) in self.filters:
                keys = self.windows[width, band]
                middle = ((minima >> np.uint64(20)) & np.uint64(0x3FFFF)).astype(np.int64)
                for k in np.flatnonzero(self.filters[width, band][middle]):
                    for number, start in keys.get(int(minima[k]), ()):
                        # Places of a long notice that are close to one another count as one.
                        grain = 1 + len(self.shingles[number]) // 64
                        found.add((number, (int(k) * step - start) // grain * grain))
        return found

    def match(self, number: int, start: int, shingles: np.ndarray) -> tuple[int, int, int] | None:
        """The first and last shingle of a notice near ``start``, if enough of it is there.

        The third number says how well it fits: the shingles that are there less the missing.
        """
        notice, distinct = self.shingles[number], self.distinct[number]
        slack = len(notice) // 4
        first = max(0, start - slack)
        near = shingles[first : max(0, start + len(notice) + slack)]
        least = CONTAINMENT * len(distinct) - 1e-9
        if len(near) < least:
            return None
        held = np.flatnonzero(distinct[np.minimum(np.searchsorted(distinct, near), len(distinct) - 1)] == near)
        count = len(np.unique(near[held]))
        if count < least:
            return None
        return first + int(held[0]), first + int(held[-1]), 2 * count - len(distinct)

    def tells(self, number: int, place: bytes) -> bool:
        """Whether the words of a place are those of this license and not of a sibling."""
        if len(self.shingles[number]) > LONG:
            return _TELLING_LONG.get(self.names[number], b"") in place
        return set(_TELLING.findall(place)) == self.telling[number]


def find_notices(texts: Sequence[str | None], notices: Notices) -> list[list[tuple[str, int, int]]]:
    """The license, start and end of every notice in each text, counted in characters.

    Of overlapping finds, the one that fits best stays.
    """
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    chunk: list[tuple[int, np.ndarray]] = []
    size = 0
    for k, text in enumerate(texts):
        chunk.append((k, _shingles(text)))
        size += len(chunk[-1][1])
        if size >= CHUNK_SHINGLES or k == len(texts) - 1:
            _find_in_chunk(texts, chunk, notices, found)
            chunk, size = [], 0
    return found


def _find_in_chunk(
    texts: Sequence[str | None],
    chunk: list[tuple[int, np.ndarray]],
    notices: Notices,
    found: list[list[tuple[str, int, int]]],
) -> None:
    ends = np.cumsum([len(s) for _, s in chunk])
    hits: dict[int, set[tuple[int, int, int, int]]] = defaultdict(set)
    for number, start in notices.candidates(np.concatenate([s for _, s in chunk])):
        middle = start + len(notices.shingles[number]) // 2
        # A window may reach over the border of two texts: look in both.
        for at in {int(np.searchsorted(ends, max(0, p), "right")) for p in (start, middle, start + len(notices.shingles[number]) - 1)}:
            if at < len(chunk):
                shingles = chunk[at][1]
                match = notices.match(number, start - int(ends[at] - len(shingles)), shingles)
                if match:
                    hits[at].add((number, *match))
    for at, (k, _) in enumerate(chunk):
        original = (texts[k] or "").encode()
        # The license, its first byte and end, and how well it fits.
        finds = [(*named, len(original[named[1] : named[2]].split()) - SHINGLE_WORDS) for named in named_licenses(original)]
        if at in hits:
            data = _plain(texts[k])
            starts, stops = fingerprints.word_bounds(np.frombuffer(data, np.uint8))
            for number, first, last, fit in hits[at]:
                begin, end = int(starts[first]), int(stops[last + SHINGLE_WORDS - 1])
                if notices.tells(number, _words(data[begin:end])):
                    finds.append((notices.names[number], begin, end, fit))
        taken: list[tuple[str, int, int]] = []
        for name, begin, end, _ in sorted(finds, key=lambda f: (-f[3], f[1] - f[2], f[1], f[0])):
            if not any(_same_place((name, begin, end), other) for other in taken):
                taken.append((name, begin, end))
        for name, begin, end in sorted(taken, key=lambda m: (m[1], m[2], m[0])):
            before = len(original[:begin].decode())
            found[k].append((name, before, before + len(original[begin:end].decode())))


def _same_place(one: tuple[str, int, int], other: tuple[str, int, int]) -> bool:
    """Finds of one license may not overlap, those of two by less than half of the shorter."""
    shared = min(one[2], other[2]) - max(one[1], other[1])
    shorter = min(one[2] - one[1], other[2] - other[1])
    return shared > (0 if one[0] == other[0] else shorter // 2)


def scan_licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Find the license notices in every whole text.

    ``notices`` maps license names to the wordings of their notices, of at least five words
    each; the default is :func:`known_notices`. Case, white space and ASCII punctuation do not
    matter. Overlapping windows of each text are compared with windows of the notices by
    their smallest hashes; a notice counts as found if the text holds at least 80% of its
    distinct five-word shingles in one place, and the words that tell it from its siblings.
    Licenses that a text names in fewer words are read by :func:`named_licenses`.

    Returns ``doc_id`` and ``notices``, an array of (license, start, end) in characters, end
    exclusive, by position. One row per input row; null and short texts have no notice.
    """
    chosen = dict(notices or known_notices())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Notices(chosen)
        for batch in batches:
            found = find_notices(batch.column("text").to_pylist(), wanted)
            rows = [[{"license": n, "start": s, "end": e} for n, s, e in spans] for spans in found]
            kind = pa.list_(pa.struct({"license": pa.string(), "start": pa.int32(), "end": pa.int32()}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "notices"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, notices array<struct<license string, start int, end int>>"
    )
