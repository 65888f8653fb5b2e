"""Licence statements found by their sentences.

Texts are cut into sentences, and a sentence that a licence is known for gets that
sentence's identifier. A licence rule is an ordered list of identifiers, matched
against a document's identifiers in the order in which they occur. Lines that name a
licence by its SPDX identifier count as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.session import ship_code

# Sentences that licences are known for, as words in lower case.
SENTENCES = {
    "apache-line": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-line": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "gpl3-line": "this work is licensed under the gnu general public license version 3",
    "gpl3-short-line": "licensed under the gnu general public license version 3",
    "mpl-line": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-1-line": "subject to the mozilla public license version 1 1",
    "epl-line": "made available under the terms of the eclipse public license 2 0",
    "epl-version-line": "made available under the terms of the eclipse public license v 2 0",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted",
    "boost-line": "distributed under the boost software license version 1 0",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license",
    "zlib-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely",
    "unlicense-line": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "cc0-line": "licensed under cc0 1 0",
}

# What each licence's statement consists of, in order. Longer rules win over shorter ones.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-line"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-line"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-only", ["gpl3-line"]),
    ("GPL-3.0-only", ["gpl3-short-line"]),
    ("MPL-2.0", ["mpl-line"]),
    ("MPL-1.1", ["mpl-1-line"]),
    ("EPL-2.0", ["epl-line"]),
    ("EPL-2.0", ["epl-version-line"]),
    ("ISC", ["isc-old-grant"]),
    ("BSL-1.0", ["boost-line"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("Unlicense", ["unlicense-line"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-line"]),
]

# The GNU licences differ in name and version only, and the Creative Commons ones in their terms.
GNU = {
    "GPL-1.0": ("general", "1"),
    "GPL-2.0": ("general", "2"),
    "GPL-3.0": ("general", "3"),
    "LGPL-2.0": ("library general", "2"),
    "LGPL-2.1": ("lesser general", "2 1"),
    "LGPL-3.0": ("lesser general", "3"),
    "AGPL-3.0": ("affero general", "3"),
}
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nc": "attribution noncommercial",
    "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}


def _add(licence: str, name: str, sentence: str) -> None:
    SENTENCES[name] = sentence
    RULES.append((licence, [name]))


for _licence, (_kind, _version) in GNU.items():
    _name, _gnu = _licence.lower(), f"gnu {_kind} public license"
    _published = f"under the terms of the {_gnu} as published by the free software foundation"
    _add(f"{_licence}-or-later", f"{_name}-later", f"{_published} either version {_version} of the license or at your option any later version")
    _add(f"{_licence}-or-later", f"{_name}-later-short", f"{_published} either version {_version} or at your option any later version")
    _add(f"{_licence}-only", f"{_name}-only", f"{_published} version {_version}")
    _add(f"{_licence}-only", f"{_name}-only-first", f"under the terms of the {_gnu} version {_version} as published by the free software foundation")
    for _start in ("licensed", "this work is licensed"):
        _add(f"{_licence}-or-later", f"{_name}-later-{_start[:4]}", f"{_start} under the {_gnu} version {_version} or later")
    if _licence != "GPL-3.0":
        _add(f"{_licence}-only", f"{_name}-line", f"licensed under the {_gnu} version {_version}")
for _terms, _words in COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _cited = f"licensed under cc {_terms.replace('-', ' ')} {_version.replace('.', ' ')}"
        _add(f"CC-{_terms.upper()}-{_version}", f"cc-{_terms}-{_version}-line", _cited)
    _add(f"CC-{_terms.upper()}-4.0", f"cc-{_terms}-notice", f"licensed under a creative commons {_words} 4 0 international license")

# The ways in which everyday texts cite a licence by its name.
CITED = {
    "MIT": ("mit license",),
    "Apache-2.0": ("apache license 2 0", "apache license version 2 0", "apache 2 0 license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license"),
    "ISC": ("isc license",),
    "MPL-2.0": ("mozilla public license 2 0", "mozilla public license version 2 0"),
    "BSL-1.0": ("boost software license 1 0",),
}
for _licence, _names in CITED.items():
    for _number, _cited in enumerate(_names):
        for _start in ("licensed", "released", "distributed", "available"):
            for _article in ("the ", ""):
                if f"{_start} under {_article}{_cited}" not in SENTENCES.values():
                    _add(_licence, f"{_licence.lower()}-{_start}-{_number}{_article.strip()}", f"{_start} under {_article}{_cited}")
# Sentences and lines that consist of a licence's name alone, such as a heading.
TITLES = {name: licence for licence, names in CITED.items() for cited in names for name in (cited, f"the {cited}")}

# Every known sentence has one of these, so texts and sentences without them are passed over.
_TRIGGER = re.compile(r"licen|permi|redistrib|warrant|unencumber|waived", re.IGNORECASE)
# Notices run on after a colon, a semicolon and the "v." of a version.
_SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?!\s|$)|(?<=\b[vV])\.|\n(?!\s*\n))+")
# A line that names its licence by identifier, or several joined to an expression.
_NAME = r"\(*[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?\)*"
_IDENTIFIER = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")
_WORD = re.compile(r"[^\W_]+")
_TITLE = re.compile(r"(?im)^[^\w\n]{0,9}\w[^\n]{0,60}licen[sc]e[^\w\n]{0,9}$|^[^\w\n]{0,9}\w[^\n]{0,60}licen[sc]e[ ,v.]{1,3}(?:version )?\d\.\d[^\w\n]{0,9}$")


_NAMES = {sentence: name for name, sentence in SENTENCES.items()}
_KNOWN = re.compile(f"(?<= )(?:{'|'.join(sorted(_NAMES, key=len, reverse=True))})(?= )")
_BY_START: dict[str, list[tuple[str, list[str]]]] = {}
for _licence, _rule in sorted(RULES, key=lambda r: -len(r[1])):
    _BY_START.setdefault(_rule[0], []).append((_licence, _rule))


def sentence_ids(text: str) -> list[tuple[str, int, int]]:
    """Identifier, start and end of each known sentence, in order. The longest known one counts.

    Words around it in the same sentence don't matter, nor do marks and line breaks inside it.
    """
    found = []
    for match in _SENTENCE.finditer(text) if _TRIGGER.search(text) else ():
        if not _TRIGGER.search(match[0]):
            continue
        words = list(_WORD.finditer(match[0]))
        plain = " " + " ".join(w[0].lower() for w in words) + " "
        starts = list(accumulate((len(w[0]) + 1 for w in words), initial=1))  # of each word in ``plain``
        for known in _KNOWN.finditer(plain):
            first, last = bisect_left(starts, known.start()), bisect_left(starts, known.end()) - 1
            found.append((_NAMES[known[0]], match.start() + words[first].start(), match.start() + words[last].end()))
    return found


def matched_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[str]]]:
    """Licence, start, end and identifiers of each statement. No sentence serves two statements.

    A statement's sentences lie between its first one and the next of that kind, where another statement begins.
    """
    found, used, places = [], set(), {}
    for k, (name, _, _) in enumerate(sentences):
        places.setdefault(name, []).append(k)
    for start, (name, _, _) in enumerate(sentences):
        if start in used:
            continue
        same = places[name]
        after = bisect_right(same, start)
        end = same[after] if after < len(same) else len(sentences)
        for licence, rule in _BY_START.get(name, ()):
            taken = [start]
            for part in rule[1:]:
                own = places.get(part, [])
                at = bisect_right(own, taken[-1])
                while at < len(own) and own[at] in used:
                    at += 1
                if at == len(own) or own[at] >= end:
                    break
                taken.append(own[at])
            if len(taken) == len(rule):
                found.append((licence, sentences[start][1], sentences[taken[-1]][2], rule))
                used.update(taken)
                break
    return sorted(found, key=lambda f: f[1:3])


def _titles(text: str) -> Iterator[tuple[str, int, int, list[str]]]:
    """Lines that are a licence's name and nothing else."""
    for line in _TITLE.finditer(text):
        licence = TITLES.get(" ".join(w.lower() for w in _WORD.findall(line[0])))
        if licence:
            yield licence, *line.span(), ["title"]


def statements(text: str) -> list[tuple[str, int, int, list[str]]]:
    """All licence statements of a text: those made of known sentences, identifier lines and headings.

    A heading right above a statement of the same licence belongs to it.
    """
    named = [(m[1], *m.span(), ["identifier-line"]) for m in _IDENTIFIER.finditer(text)]
    found = sorted([*matched_rules(sentence_ids(text)), *named, *_titles(text)], key=lambda f: f[1:3])
    return [f for f, following in zip_longest(found, found[1:]) if f[3] != ["title"] or not following or following[0] != f[0]]


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, licence, start, end, sentences)``: one row per licence statement in a text.

    Null and empty texts have none. Repeated rows are scanned each; other columns play no part.
    """
    ship_code(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += [(doc_id, *found) for found in statements(text.as_py() or "")]
            ids, names, starts, ends, sentences = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            arrays = [pa.array(c, k) for c, k in zip((ids, names, starts, ends, sentences), kinds, strict=True)]
            yield pa.record_batch(arrays, ["id", "licence", "start", "end", "sentences"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(scan, "id long, licence string, start int, end int, sentences array<string>")
    return found.withColumnRenamed("id", id_col)
