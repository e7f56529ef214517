"""License detection with ordered signature rules.

A signature is a regular expression over the words of a text (lower case,
one space apart) with a keyword, a label and a priority. Most texts hold no
keyword and are never matched; in the others, a rule only sees the words
around its own keyword. Where detections overlap, a detection that lies
inside one of higher priority, or inside a longer one of the same priority,
is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.text import LOWER_BYTES, Block, column_function, per_block

#: Phrases whose consecutive words always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}

#: label | keyword | name as a regular expression | versions in use
NAMES = """
apache | apache | apache(?: software)? | 1.0 1.1 2.0
gpl | general | (?:gnu )?general public | 1 2 3
gpl | gpl | (?:gnu )?gpl ?v? | 1 2 3
gpl | gplv2 | gplv2 |
gpl | gplv3 | gplv3 |
lgpl | lesser | (?:gnu )?lesser general public | 2.1 3
lgpl | library | (?:gnu )?library general public | 2
lgpl | lgpl | (?:gnu )?lgpl ?v? | 2 2.1 3
agpl | affero | (?:gnu )?affero general public | 1 3
agpl | agpl | (?:gnu )?agpl ?v? | 1 3
gfdl | documentation | (?:gnu )?free documentation | 1.1 1.2 1.3
mpl | mozilla | mozilla public | 1.0 1.1 2.0
mpl | mpl | mpl | 1.0 1.1 2.0
epl | eclipse | eclipse public | 1.0 2.0
cddl | cddl | cddl | 1.0 1.1
cddl | distribution | common development and distribution | 1.0 1.1
eupl | european | european union public | 1.0 1.1 1.2
artistic | artistic | (?:perl )?artistic | 1.0 2.0
osl | osl | (?:open software|osl) | 1.0 2.0 2.1 3.0
afl | academic | academic free | 1.1 1.2 2.0 2.1 3.0
apsl | apple | apple public source | 1.0 1.1 1.2 2.0
cpl | cpl | (?:common public|cpl) | 1.0
zpl | zope | zope public | 1.1 2.0 2.1
lppl | latex | latex project public | 1.0 1.1 1.2 1.3
ofl | sil | (?:sil )?open font | 1.0 1.1
bsl | boost | boost software | 1.0
bsl | business | business source | 1.1
psf | python | python(?: software foundation)? | 2
php | php | php | 3.0 3.01
ecl | educational | educational community | 1.0 2.0
ms-pl | microsoft | microsoft (?:public|reciprocal) |
bsd | bsd | (?:(?:0|2|3|4) clause |new |simplified |modified |revised )?bsd(?: (?:0|2|3|4) clause)? |
mit | mit | mit(?: x11)? |
mit | expat | expat |
isc | isc | isc |
zlib | zlib | zlib(?: libpng)? |
wtfpl | wtfpl | wtfpl | 2
unlicense | unlicense | unlicense |
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? |
odbl | odbl | (?:open database|odbl) | 1.0
cc0 | cc0 | cc0 | 1.0
cc0 | commons | creative commons zero | 1.0
cc-by | cc | cc by | 1.0 2.0 2.5 3.0 4.0
cc-by | commons | creative commons (?:by|attribution) | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | cc | cc by sa | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | commons | creative commons attribution share ?alike | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | cc | cc by nc | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | commons | creative commons attribution non ?commercial | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | cc | cc by nd | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa | cc | cc by nc sa | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd | cc | cc by nc nd | 1.0 2.0 2.5 3.0 4.0
"""

#: Statements that name no license of their own: label | keyword | expression | score
STATEMENTS = """
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy | 0.9
bsd | redistribution | redistribution and use in source and binary forms with or without modification | 0.9
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee | 0.9
public-domain | domain | (?:released|dedicated|placed|is) (?:to|into|in) the public domain | 0.8
all-rights-reserved | reserved | all rights reserved | 0.6
"""

NEAR = 24
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    score: float


def signatures() -> list[Signature]:
    """All rules, the most specific first: for each license and version a tag,
    a grant and a title, then the same without version, then statements."""
    end = r"(?![^ ])"
    out = []

    def add(label: str, keyword: str, pattern: str, priority: int, score: float) -> None:
        out.append(Signature(label, keyword, re.compile(f"(?<![^ ])(?:{pattern}){end}"), priority, score))

    for line in NAMES.strip().splitlines():
        label, keyword, name = line.split(" | ")[:3]
        versions = line.split(" | ")[3] if line.count(" | ") == 3 else ""
        name = name.removesuffix(" |")
        for version in versions.split():
            number = version.replace(".", " ") if not version.endswith(".0") else f"{version[:-2]}(?: 0)?"
            tail = f"(?: licen[sc]e)?(?: version| v)? ?{number}(?: international)?"
            full = f"{label}-{version}"
            add(full, keyword, f"spdx license identifier {name}{tail}", 6, 1.0)
            add(full, keyword, f"(?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?{name}{tail}", 5, 1.0)
            add(full, keyword, f"{name}{tail}", 4, 0.9)
        add(label, keyword, f"(?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?{name}(?: licen[sc]e)?", 3, 0.9)
        add(label, keyword, f"{name} licen[sc]e", 2, 0.7)
    for line in STATEMENTS.strip().splitlines():
        label, keyword, pattern, score = (x.strip() for x in line.split(" | "))
        add(label, keyword, pattern, 1, float(score))
    return out


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    signature: Signature


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop every detection inside one of higher priority, or of the same priority
    and greater length. One pass by start: a detection lies inside an earlier one if
    that reaches as far."""
    kept: list[Detection] = []
    reach: dict[int, int] = {}
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.signature.priority, d.signature.label)):
        priority = d.signature.priority
        if not any(end >= d.end for p, end in reach.items() if p >= priority):
            kept.append(d)
        reach[priority] = max(reach.get(priority, 0), d.end)
    return kept


class Scanner:
    def __init__(self) -> None:
        self.by_keyword: dict[str, list[Signature]] = {}
        for s in signatures():
            self.by_keyword.setdefault(s.keyword, []).append(s)
        self.keywords = list(self.by_keyword)
        self.keyword_hashes = word_hashes(self.keywords)
        self.phrases = [(word_hashes(p.split()), label) for p, label in PHRASES.items()]

    def detect(self, words: list[str], hits: list[tuple[int, str]]) -> list[Detection]:
        """Detections near keyword positions hits (word number, keyword)."""
        found = set()
        for at, keyword in hits:
            lo = max(0, at - NEAR)
            text = " ".join(words[lo:at + NEAR])
            for signature in self.by_keyword[keyword]:
                for m in signature.pattern.finditer(text):
                    first = lo + text.count(" ", 0, m.start())
                    found.add(Detection(first, first + m.group().count(" ") + 1, signature))
        return resolve(list(found))

    def scan(self, texts: pa.Array) -> pa.Array:
        block = Block(texts)
        data = LOWER_BYTES[block.data]
        start, stop = block.runs(_WORD[data])
        row = block.row_of(start)
        bounds = np.searchsorted(start, block.bounds)
        block.data = data
        hashes = block.hashes(start, stop)
        places = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
            for k, h in enumerate(phrase[1:], 1):
                at = at[hashes[at + k] == h]
            at = at[row[at] == row[at + len(phrase) - 1]]
            places += [(int(i), label) for i in at]
        at = np.flatnonzero(np.isin(hashes, self.keyword_hashes))
        by_row: dict[int, tuple[list, list]] = {}
        for i, label in places:
            by_row.setdefault(int(row[i]), ([], []))[0].append((i - int(bounds[row[i]]), label))
        which = {int(h): k for h, k in zip(self.keyword_hashes, self.keywords)}
        for i in at.tolist():
            by_row.setdefault(int(row[i]), ([], []))[1].append((i, which[int(hashes[i])]))
        out = [{"n_words": int(n), "base": [], "found": []} for n in np.diff(bounds)]
        for r, (base, hits) in by_row.items():
            lo = int(bounds[r])
            near = sorted({w for i, _ in hits for w in range(max(lo, i - NEAR), min(int(bounds[r + 1]), i + NEAR))})
            words = _Words({w - lo: data[start[w]:stop[w]].tobytes().decode("utf-8", "replace") for w in near},
                           int(bounds[r + 1]) - lo)
            out[r]["base"] = [{"start": i, "label": label} for i, label in sorted(base)]
            out[r]["found"] = [{"start": d.start, "end": d.end, "label": d.signature.label,
                                "score": d.signature.score}
                               for d in self.detect(words, [(i - lo, k) for i, k in hits])]
        return pa.array(out, RESULT)


class _Words:
    """The words near keywords, addressed by their number in the text."""

    def __init__(self, known: dict[int, str], length: int):
        self.known, self.length = known, length

    def __getitem__(self, span: slice) -> list[str]:
        return [self.known[i] for i in range(span.start, min(span.stop, self.length))]


def word_hashes(words: list[str]) -> np.ndarray:
    block = Block(pa.array(words, pa.large_string()))
    return block.hashes(block.bounds[:-1], block.bounds[1:])


RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("base", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
    ("found", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                  ("label", pa.string()), ("score", pa.float64())])))])
_scanner: list[Scanner] = []


def _scan(texts: pa.Array) -> pa.Array:
    if not _scanner:
        _scanner.append(Scanner())
    return _scanner[0].scan(texts)


def scan_licenses(text: Column) -> Column:
    """Struct of n_words, base (start, label) for every place of a fixed phrase
    and found (start, end, label, score) for the detections that remain.

    Positions count words from 0, ends are exclusive. Words are runs of
    letters, digits and non-ASCII characters; A-Z match a-z. A null or empty
    text has no words and no detections.
    """
    kind = ("struct<n_words: long, base: array<struct<start: long, label: string>>, found: "
            "array<struct<start: long, end: long, label: string, score: double>>>")
    return column_function(per_block(_scan), kind)(text)
