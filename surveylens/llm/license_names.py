"""Read which license a text names, as in "licensed under the GNU GPL, version 2"."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Between the words of a name, which may go on after a line break in a comment.
_GAP = r"[\s,;/*#\"'()-]{1,12}"
_VERSION = rf"(?:{_GAP})?(?:(?:version|v\.?)(?:{_GAP})?)?(\d(?:\.\d)?)(?![0-9a-z]|\.[0-9])"
_LICENSE = rf"(?:{_GAP}(?:public{_GAP})?licen[sc]e)?"


def _words(name: str) -> str:
    return name.replace(" ", _GAP)


# Licenses that differ by version; the version that the text gives completes the name.
_VERSIONED = {
    "AGPL": "(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl",
    "LGPL": "(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl",
    "GPL": "(?:gnu )?general public licen[sc]e|(?:gnu )?gpl",
    "GFDL": "(?:gnu )?free documentation licen[sc]e|(?:gnu )?gfdl",
    "Apache": "apache(?: software)?(?: licen[sc]e)?",
    "MPL": "mozilla public licen[sc]e|mpl",
    "EPL": "eclipse public licen[sc]e|epl",
    "EUPL": "european union public licen[sc]e|eupl",
    "CDDL": "common development and distribution licen[sc]e|cddl",
    "CPL": "common public licen[sc]e",
    "BSL": "boost software licen[sc]e",
    "BUSL": "business source licen[sc]e|busl",
    "OFL": "(?:sil )?open font licen[sc]e|(?:sil )?ofl",
    "AFL": "academic free licen[sc]e",
    "OSL": "open software licen[sc]e",
    "Artistic": "artistic licen[sc]e",
}
_PLAIN = {
    "MIT-0": "mit no attribution|mit 0",
    "MIT": "mit|expat",
    "0BSD": "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause",
    "BSD-2-Clause": "(?:2|two) clause bsd|bsd (?:2|two) clause|(?:simplified|freebsd) bsd",
    "BSD-3-Clause": "(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl",
    "CC0-1.0": r"cc0(?: 1\.0)?|creative commons (?:zero|cc0)(?: 1\.0)?",
}
# In a full notice the version of a GNU license comes after its publisher.
_PUBLISHER = rf"(?:{_GAP}a?[lg]*pl\)?)?(?:{_words(' as published by the free software foundation')}(?:{_GAP}either)?)?"
_CREATIVE_COMMONS = (
    rf"(?:creative{_GAP}commons|cc){_GAP}(?:attribution|by)(?P<nc>{_GAP}(?:non{_GAP}commercial|noncommercial|nc))?"
    rf"(?:(?P<sa>{_GAP}(?:share{_GAP}alike|sharealike|sa))|(?P<nd>{_GAP}(?:no{_GAP}deriv\w*|noderiv\w*|nd)))?"
    rf"{_LICENSE}{_VERSION}"
)
_NAMES = [
    *[(n, re.compile(f"(?:{_words(p)}){_PUBLISHER}{_VERSION}".encode())) for n, p in _VERSIONED.items()],
    *[(n, re.compile(rf"version{_GAP}(\d(?:\.\d)?){_GAP}of{_GAP}the{_GAP}(?:{_words(p)})(?![0-9a-z])".encode())) for n, p in _VERSIONED.items()],
    ("CC", re.compile(_CREATIVE_COMMONS.encode())),
    *[(n, re.compile(f"(?:{_words(p)}){_LICENSE}(?![0-9a-z\x7f])".encode())) for n, p in _PLAIN.items()],
]
_VERBS = "licen[sc]ed|released|distributed|available|published|provided|shared|offered|covered|issued|modify it"
_BEFORE = re.compile(rf"(?:this{_GAP}\w+{_GAP}is{_GAP})?\b(?:{_words(_VERBS)}){_GAP}$".encode())
_TERMS = re.compile(rf"{_GAP}(?:(?P<terms>(?:the{_GAP})?terms{_GAP}(?:and{_GAP}conditions{_GAP})?of{_GAP}))?(?:(?:the|an?|either){_GAP})*".encode())
_FIELD = re.compile(rb"(?<![a-z0-9-])licen[sc]e[\"']?[ \t]*[:=][ \t]*[\"']?")
_MORE = re.compile(rb"[\s,]*(?:/|&|\band\b|\bor\b)[\s/]*(?:or\s+)?(?:(?:the|an?)\s+)?")
_TAG = re.compile(rb"spdx-license-identifier:[ \t]*((?:[(\s]*[a-z0-9.+-]+\)*[ \t]+(?:and|or|with)[ \t]+)*[( \t]*[a-z0-9.+-]+)")
_TAG_PART = re.compile(rb"(with[ \t]+)?([a-z0-9.+-]+)")
Found = tuple[str, int, int]


def _name_at(data: bytes, start: int) -> tuple[str, int] | None:
    for name, pattern in _NAMES:
        match = pattern.match(data, start)
        if match and name == "CC":
            kinds = "".join(f"-{k.upper()}" for k in ("nc", "nd", "sa") if match[k])
            name = f"CC-BY{kinds}"
        if match:
            version = match[match.lastindex].decode() if pattern.groups else ""
            return name + (version and f"-{version if '.' in version else version + '.0'}"), match.end()
    return None


def _names_from(data: bytes, begin: int, start: int) -> Iterator[Found]:
    """The name at ``start`` and those that "and" or "or" join to it."""
    found = _name_at(data, start)
    while found:
        yield found[0], begin, found[1]
        more = _MORE.match(data, found[1])
        begin = more.end() if more else 0
        found = _name_at(data, begin) if more else None


def named_licenses(original: bytes) -> Iterator[Found]:
    """Each license that a text says it is under: its SPDX name, first byte and end.

    Read are "licensed under" and the like before a name with its version, fields such as
    ``License: MIT``, and SPDX tags with any identifier. "Only" and "or later" are not told apart.
    """
    data = original.lower()
    at = data.find(b"under")
    while at >= 0:
        terms = _TERMS.match(data, at + 5)
        if terms and _name_at(data, terms.end()):
            # The search goes back over a bounded part of the text only.
            first = max(0, at - 60)
            before = _BEFORE.search(data[first:at])
            names = list(_names_from(data, first + before.start() if before else at, terms.end()))
            # "Under MIT supervision" names no license.
            if before or terms["terms"] or b"licen" in data[at : names[0][2]]:
                yield from names
        at = data.find(b"under", at + 5)
    if b"licen" not in data:
        return
    for field in _FIELD.finditer(data):
        yield from _names_from(data, field.start(), field.end())
    for tag in _TAG.finditer(data):
        begin = tag.start()
        for part in _TAG_PART.finditer(data, tag.start(1), tag.end(1)):
            if not part[1] and part[2] not in (b"and", b"or"):
                written = original[part.start(2) : part.end(2)].decode().rstrip(".")
                name = re.sub(r"(?i)(-only|-or-later|\+)$", "", written)
                yield _SPELLED.get(name.lower(), name), begin, part.end()
                begin = part.end()


_SPELLED = {name.lower(): name for name in _PLAIN}
