"""Find e-mail and network addresses, card and phone numbers: by rules, and by a tagger."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.llm import span_tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Every kind holds one of these characters; texts and windows without any hold no span.
TRIGGER = "[0-9@]"
# Characters in a window; the next one starts halfway, so a span of up to half a window
# lies in one whole window at least.
WINDOW = 96
TRAINING_WINDOWS = 1_500
# Times that one window may be among them, if there are too few others.
COPIES = 75
# Characters that a span of the tagger has at least.
SHORTEST = 6
# Windows that the tagger reads at once.
BATCH = 512

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_TRIGGER = re.compile(TRIGGER)


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        # Leading zeros go first: Python reads no number of thousands of digits.
        parts = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """From each at sign, back over the local part and on over the domain: linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans that the rules find, and the look-alikes that fail their checks.

    Each kind is matched on its own, leftmost first, without overlaps: e-mail addresses;
    four dotted numbers up to 255; 13 to 19 digits, single blanks or hyphens between them,
    with a right check digit; and ``+`` before 9 to 15 digits with the usual marks.
    """
    found, failed = list(_emails(text)), []
    for kind, pattern in _NUMBERS.items():
        for match in pattern.finditer(text):
            (found if _valid(kind, match[0]) else failed).append((kind, *match.span()))
    return found, failed


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a trigger."""
    starts = set()
    for match in _TRIGGER.finditer(text):
        k = match.start() // (WINDOW // 2)
        starts |= {k, max(0, k - 1)}
    return [k * (WINDOW // 2) for k in sorted(starts)]


def _tagged(spans: list[Span], start: int) -> str:
    """One digit for each character of a window: 0 outside, odd where a span starts, then even."""
    tags = np.zeros(WINDOW, int)
    for kind, first, last in spans:
        if start <= first and last <= start + WINDOW:
            tags[first - start : last - start] = 2 * KINDS.index(kind) + 2
            tags[first - start] -= 1
    return "".join(map(str, tags))


def _allowed_moves() -> np.ndarray:
    """A span goes on only after its own start."""
    tags = np.arange(2 * len(KINDS) + 1)
    goes_on = (tags > 0) & (tags % 2 == 0)
    return ~goes_on[None] | (tags[:, None] == tags) | (tags[:, None] == tags - 1)


def training_windows(documents: DataFrame, count: int = TRAINING_WINDOWS) -> list[tuple[str, str]]:
    """Windows of ``text`` whose spans the rules know, with their tags.

    An even choice of ``count`` distinct windows, by a hash, reaches the driver, so
    that copies of a document do not crowd out the others. Repeats only fill places that are
    left. Windows with look-alikes that fail a check, or that cut a span, are left out: nothing
    says what they are.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, tags = [], []
            for text in batch.column("text").to_pylist():
                found, failed = rule_spans(text)
                # A phone number is no failed card number.
                failed = [s for s in failed if s[2] - s[1] >= 7 and not any(a <= s[1] + 1 and s[2] <= b for _, a, b in found)]
                for start in _windows(text):
                    end = start + WINDOW
                    cut = any(a < start < b or a < end < b for _, a, b in found)
                    if not cut and not any(a < end and b > start for _, a, b in failed):
                        windows.append(text[start:end])
                        tags.append(_tagged(found, start))
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(tags, pa.string())], ["text", "tags"])

    sample = (
        documents.select("text")
        .where(F.col("text").rlike(TRIGGER))
        .mapInArrow(label, "text string, tags string")
        .groupBy("text", "tags")
        .count()
        .orderBy(F.xxhash64("text"), "text")
        .limit(count)
        .collect()
    )
    dealt = [(row["text"], row["tags"]) for copy in range(COPIES) for row in sample if row["count"] > copy]
    return dealt[:count]


def train(documents: DataFrame, windows: int = TRAINING_WINDOWS) -> dict[str, np.ndarray] | None:
    """Train the tagger on ``windows`` :func:`training_windows`; None if no window holds a span."""
    sample = training_windows(documents, windows)
    if not any(tags.strip("0") for _, tags in sample):
        return None
    classes = span_tagger.character_classes([text for text, _ in sample], WINDOW)
    tags = np.array([[int(t) for t in row] for _, row in sample])
    return span_tagger.fit(classes, tags, 2 * len(KINDS) + 1)


def tagged_spans(texts: list[str], weights: dict[str, np.ndarray]) -> list[list[Span]]:
    """What the tagger finds in each whole text.

    All windows with a trigger are decoded. Finds of one kind that overlap across windows join
    to one span; of different kinds that overlap, the longest stays.
    """
    places = [(k, start) for k, text in enumerate(texts) for start in _windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    allowed = _allowed_moves()
    for first in range(0, len(places), BATCH):
        part = places[first : first + BATCH]
        classes = span_tagger.character_classes([texts[k][s : s + WINDOW] for k, s in part], WINDOW)
        for (k, start), tags in zip(part, span_tagger.best_tags(classes, weights, allowed)):
            opened = np.flatnonzero(tags % 2 == 1)
            for at in opened:
                end = at + 1
                while end < WINDOW and tags[end] == tags[at] + 1:
                    end += 1
                last = min(start + int(end), len(texts[k]))
                found[k].append((KINDS[(tags[at] - 1) // 2], start + int(at), last))
    return [_reconciled(spans, text) for spans, text in zip(found, texts)]


def _reconciled(spans: list[Span], text: str) -> list[Span]:
    joined: list[Span] = []
    for kind, start, end in sorted(spans):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1] = (kind, joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((kind, start, end))
    likely = [s for s in joined if _TRIGGER.search(text, s[1], s[2]) and s[2] - s[1] >= SHORTEST]
    return _without_overlaps(likely, [])


def _without_overlaps(spans: list[Span], fixed: list[Span]) -> list[Span]:
    """The longest spans that touch neither one another nor the fixed ones."""
    last = max((s[2] for s in chain(spans, fixed)), default=0)
    covered = bytearray(last)
    for _, start, end in fixed:
        covered[start:end] = b"\1" * (end - start)
    kept = []
    for span in sorted(spans, key=lambda s: (s[1] - s[2], s)):
        _, start, end = span
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            kept.append(span)
    return kept


def find_personal_data(documents: DataFrame, weights: dict[str, np.ndarray] | None) -> DataFrame:
    """Add ``personal_data``, every span found in the whole text, replacing such a column.

    An array of (kind, start, end, by_rule) by kind and start, in characters, end exclusive.
    All spans of :func:`rule_spans` are there; the tagger adds those that touch none of them.
    Without weights only the rules apply. Null and empty texts have no span.
    """
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()})

    @F.arrow_udf("array<struct<kind string, start int, end int, by_rule boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        known = [rule_spans(t)[0] if t else [] for t in values]
        guessed = tagged_spans([t or "" for t in values], weights) if weights else [[]] * len(values)
        rows = []
        for ruled, more in zip(known, guessed):
            both = [(*s, True) for s in ruled] + [(*s, False) for s in _without_overlaps(more, ruled)]
            both.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            rows.append([dict(zip(("kind", "start", "end", "by_rule"), s)) for s in both])
        return pa.array(rows, pa.list_(kind))

    # Texts without a trigger need no Python.
    return documents.withColumn("personal_data", spans(F.when(F.col("text").rlike(TRIGGER), F.col("text"))))
