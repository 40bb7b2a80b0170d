"""Licence detection with ordered signature rules.

A text is reduced to lower-case words.  Every rule is a regular expression over those words
with keywords, one of which must occur before the expression is tried.  Rules come from licence names
and from the ways in which texts refer to a licence, so each name is looked for in each way.  Further
rules know sentences from the licences themselves, for texts that quote one without its name.
Where detections overlap, one that lies inside another of the same or a higher priority is
dropped, so "licensed under the apache license version 2 0" is one detection and not three.

``PHRASES`` are always reported, whatever else covers them.

Defined cases: a NULL or empty text has no words, no labels and the score 0.  Repeated rows each
get their result; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import ascii_lower_table, whole_text

#: Phrases that are counted wherever their words follow each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence label, the start of a word that must occur (of several, any one), and an expression for its name in lower-case words.
NAMES = [
    ("apache", "apache", r"apache(?: software)?(?: license)?(?: v(?:ersion)?)?(?: 2(?: 0)?)?"),
    ("mit", "mit expat", r"(?:mit|expat)(?: x11)?(?: license)?"),
    ("bsd-2-clause", "bsd freebsd", r"(?:bsd 2 clause|simplified bsd|freebsd|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)?(?: license)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license(?: v(?:ersion)?)?(?: [23](?: [01])?)?"),
    ("gpl-2", "public", r"(?:gnu )?general public license v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3", "public", r"(?:gnu )?general public license v(?:ersion)? ?3(?: 0)?"),
    ("gpl", "public", r"gnu (?:general )?public license"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v?[23])?(?: [23](?: 0)?)?(?: only| or later)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?:v?3)?(?: 3(?: 0)?)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v?[23])?(?: [23](?: [01])?)?(?: only| or later)?"),
    ("mpl", "mozilla", r"mozilla public license(?: v(?:ersion)?)?(?: [12] [01])?"),
    ("mpl", "mpl", r"mpl(?: [12] [01])?"),
    ("epl", "eclipse", r"eclipse public license(?: v(?:ersion)?)?(?: [12] 0)?"),
    ("eupl", "european", r"european union public licen[cs]e(?: 1 [12])?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)?(?: license)?"),
    ("boost", "boost", r"boost software license(?: 1 0)?"),
    ("artistic", "artistic", r"artistic license(?: 2 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "font", r"(?:sil )?open font license(?: 1 1)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odbl", "database", r"open database license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial(?: [1-4] [05])?"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1-4] [05])?"),
    ("public-domain", "domain", r"public domain"),
    ("proprietary", "proprietary", r"proprietary(?: and confidential)?(?: license)?"),
]

#: Ways to refer to a licence, ``{}`` being its name: priority (lowest first) and how sure a detection is.
MENTIONS = [
    (1, 1.0, r"(?:is |are |be )?(?:dual )?licensed (?:to you )?under (?:the )?(?:terms of (?:the )?)?{}"),
    (1, 1.0, r"(?:re)?distributed under (?:the )?(?:terms of (?:the )?)?{}"),
    (1, 1.0, r"(?:released|published|available|provided) (?:in |under )(?:the )?(?:terms of (?:the )?)?{}"),
    (1, 1.0, r"spdx license identifier {}"),
    (2, 0.9, r"(?:license|licence|licensed|licenses) {}"),
    (2, 0.9, r"(?:see|read|under|subject to) the {}"),
    (3, 0.6, r"{}"),
]
#: Licence label, keyword, and an expression for words that only the licence's own text has.
BODIES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
]
#: What a base phrase alone says.
PHRASE_SCORE = 0.5
#: Names too common as plain words to count without a way of reference.
PLAIN_WORDS = re.compile(
    rb"mit|expat|bsd(?: style)?|apache(?: software)?(?: v(?:ersion)?)?(?: 2(?: 0)?)?|proprietary|public domain|zlib|mpl"
)

_TABLE = ascii_lower_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Rule(NamedTuple):
    priority: int
    label: str
    keywords: tuple[bytes, ...]
    score: float
    pattern: re.Pattern[bytes]
    plain: bool


class Found(NamedTuple):
    start: int
    end: int
    priority: int
    label: str
    score: float


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every licence name in every way of reference, and the licences' own words, by priority."""
    ways = [(priority, score, way, name) for priority, score, way in MENTIONS for name in NAMES]
    ways += [(1, 1.0, "{}", body) for body in BODIES]
    out = [
        Rule(
            priority, label, tuple(f" {k}".encode() for k in keywords.split()), score,
            re.compile(f"(?<= ){way.format(f'(?:{name})')}(?= )".encode()), way == "{}",
        )
        for priority, score, way, (label, keywords, name) in ways
    ]
    return sorted(out, key=lambda r: r.priority)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_TABLE).split()


def detect(words: bytes) -> list[Found]:
    """Detections in words joined by, and set in, single spaces, without those that a better one contains."""
    kept: list[Found] = []
    present: dict[tuple[bytes, ...], bool] = {}
    for rule in rules():
        if rule.keywords not in present:
            present[rule.keywords] = any(k in words for k in rule.keywords)
        if present[rule.keywords]:
            kept += [
                Found(m.start(), m.end(), rule.priority, rule.label, rule.score)
                for m in rule.pattern.finditer(words) if not (rule.plain and PLAIN_WORDS.fullmatch(m[0]))
            ]
    kept.sort(key=lambda f: (f.start, -f.end, f.priority))
    out: list[Found] = []
    reach = [-1] * (MENTIONS[-1][0] + 1)  # how far detections kept so far extend, by priority
    for f in kept:
        if max(reach[: f.priority + 1]) < f.end:
            out.append(f)
            reach[f.priority] = max(reach[f.priority], f.end)
    return out


def phrase_starts(words: bytes, phrase: str) -> Iterator[int]:
    """Numbers of the words at which ``phrase`` starts."""
    wanted, at, seen, last = f" {phrase} ".encode(), -1, 0, 0
    while (at := words.find(wanted, at + 1)) >= 0:
        seen += words.count(b" ", last, at)
        last = at
        yield seen


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, places of base phrases, first and last of them, base labels, all labels and score."""
    found = words_of(text)
    words = b" " + b" ".join(found) + b" "
    starts = {label: list(phrase_starts(words, phrase)) for phrase, label in PHRASES.items()}
    places = sorted(s for each in starts.values() for s in each)
    base = {label for label, each in starts.items() if each}
    more = detect(words)
    score = max([f.score for f in more] + [PHRASE_SCORE] * bool(base), default=0.0)
    return (
        len(found), len(places), places[0] if places else None, places[-1] if places else None,
        ",".join(sorted(base)), ",".join(sorted(base | {f.label for f in more})), score,
    )


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, the places of base phrases, and the licences found."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(scan(t.as_buffer().to_pybytes()) for t in texts))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col(id_col), scanned(whole_text(text_col)).alias("found")).select(id_col, "found.*")
