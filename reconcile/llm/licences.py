"""Licence scans: recognise licence sentences, then match their order against licence rules.

Comment marks are taken off the lines first. Each sentence of a text, or run of its lines, is then
normalised (lower case, letters and digits only, one wording for phrases of equal meaning) and looked
up among known licence sentences. What remains of a text is a short sequence of sentence identifiers. A
rule names a licence and the identifiers that must follow each other; the longest rule that
fits at a place wins, so a full three-clause text isn't also reported as a two-clause one.

Defined results for odd input: null and empty texts hold no licence; a licence that is repeated
is reported at each place; repeated rows are scanned each. Other columns are ignored. A negated
notice ("not released under ...") names no licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Names by which notices call a licence, as in "licensed under the MIT License".
NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0", "MPL 2.0 License"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL 2.0", "EPL 2.0 License"),
    "BSL-1.0": ("Boost Software License 1.0", "Boost License 1.0"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 License", "CC0 1.0", "CC0 1.0 License", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero 1.0 Universal"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _kind, _title in _CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _names = [f"{name} {_version}" for name in (f"CC {_kind}", f"Creative Commons {_kind}", f"Creative Commons {_title}")]
        _region = "International" if _version == "4.0" else "Unported"
        NAMES[f"CC-{_kind}-{_version}"] = tuple(f"{name}{end}" for name in _names for end in ("", " License", f" {_region}", f" {_region} License"))

#: Known licence sentences by identifier; `*` stands for any words, such as a holder's name or a notice's subject.
SENTENCES = {
    "apache-file-notice": '* licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-name": "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-product": "This product includes software developed by *",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
    "and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit '
    "the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do "
    "so, all subject to the following",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-title": "Mozilla Public License Version 2.0",
    "epl-notice": "* licensed under Eclipse Public License 2.0 which is available at *",
    "cc0-waiver": "To the extent possible under law, * waived all copyright and related or neighboring rights to *",
    "cc0-title": "CC0 1.0 Universal",
}
#: Licences and the sentences that must follow each other.
RULES = (
    ("Apache-2.0", ("apache-file-notice",)),
    ("Apache-2.0", ("apache-file-notice", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-product", "bsd-name")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("MPL-2.0", ("mpl-title",)),
    ("EPL-2.0", ("epl-notice",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-title",)),
)

#: GNU licences: short name, full name, version and the date in the title of the licence text.
_GNU = (
    ("GPL", "GNU General Public License", "2.0", "June 1991"),
    ("GPL", "GNU General Public License", "3.0", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2.0", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3.0", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3.0", "19 November 2007"),
)
for _short, _full, _version, _date in _GNU:
    _only, _later, _number = f"{_short}-{_version}-only", f"{_short}-{_version}-or-later", _version.removesuffix(".0")
    _names = [f"{name} {v}" for name in (_full, _short, f"GNU {_short}", f"{_full} ({_short})") for v in {_number: 0, _version: 0}]
    _names += [f"{_short}v{_number}", f"GNU {_short}v{_number}"]
    NAMES[_only] = tuple(f"{name}{end}" for name in _names for end in ("", " only", " License"))
    NAMES[_later] = tuple(f"{name} {end}" for name in _names for end in ("or later", "or any later version", "or (at your option) any later version"))
    _terms = f"you can redistribute * and/or modify it under the terms of the {_full}"
    _published = "as published by the Free Software Foundation"
    SENTENCES |= {
        f"{_full} published": f"{_terms} {_published}",
        f"{_only} title": f"{_full} Version {_number}, {_date}",
        f"{_only} terms": f"{_terms} version {_number} {_published}",
        f"{_only} terms 2": f"{_terms} {_published}, version {_number} of the License",
        f"{_later} terms": f"{_terms} {_published}, either version {_number} of the License, or (at your option) any later version",
        f"version {_number}": f"version {_number} of the License",
        f"version {_number} or later": f"either version {_number} of the License, or (at your option) any later version",
    }
    RULES += (
        *((_only, (f"{_only} {x}",)) for x in ("title", "terms", "terms 2")),
        (_later, (f"{_later} terms",)),
        (_only, (f"{_full} published", f"version {_number}")),
        (_later, (f"{_full} published", f"version {_number} or later")),
    )
for _licence, _names in NAMES.items():
    SENTENCES |= {f"{_licence} as {name}": f"* licensed under {name}" for name in _names}
    RULES += tuple((_licence, (f"{_licence} as {name}",)) for name in _names)
for _licence in sorted({licence for licence, _ in RULES}):
    for _tag in {_licence: 0, _licence.removesuffix("-only"): 0}:
        SENTENCES[f"{_tag} tag"] = f"SPDX-License-Identifier: {_tag}"
        RULES += ((_licence, (f"{_tag} tag",)),)

#: Sentences end at a stop before white space, unless it belongs to "v. 2.0" or a tag, and at an empty line.
_ENDS = re.compile(r"(?<=[.!?:;])(?<!\bv\.)(?<!Identifier:)\s+|\n\s*\n\s*|;\s*")
#: What comments put before and behind their lines.
_MARKS = re.compile(r"^[^\S\n]*(?:#+|//+!?|/?\*+(?!/)|--+|;+|%+|<!--|rem\b|dnl\b)(?=\s|$)|(?:\*/|-->)[^\S\n]*$", re.IGNORECASE | re.MULTILINE)
_LINK = re.compile(r"\]\([^()\s]*\)")
_LATER = re.compile(r"(?<=\d)\+")
_LINE_END = re.compile(r"$", re.MULTILINE)
_WORD = re.compile(r"[^\W_]+")
_GRANTED = r"(?:licen[cs]ed|released|distributed|published|available|provided|offered|shared)"
#: Phrases of equal meaning and the one that stands for them.
_SAME = (
    (re.compile(r"\blicence"), "license"),
    (re.compile(r"\bv(?:ersion)? ?(?=\d)"), ""),
    (re.compile(rf"\b{_GRANTED} under (?:(?:the|an?) )?(?:terms (?:and conditions )?of (?:(?:the|an?) )?)?"), "licensed under "),
    (re.compile(r"^(licensed under .*?) see .*"), r"\1"),
)
_NEGATED = re.compile(r"(?:\b(?:not|never|cannot|no\s+longer)|n['’]t)(?:\s+\w+){0,2}\s*$", re.IGNORECASE)
#: Characters from the beginning of a known sentence to its end, at most.
SENTENCE_CHARS = 2_000
SCHEMA = "doc_id long, licences array<struct<licence: string, first_sentence: int, last_sentence: int>>"


def normalise(sentence: str) -> str:
    plain = " ".join(_WORD.findall(_LATER.sub(" or later", _LINK.sub("]", sentence)).lower()))
    for phrase, same in _SAME:
        plain = phrase.sub(same, plain)
    return plain


def _opening(sentence: str) -> str:
    """A pattern for the first words of a known sentence as they stand in texts."""
    first = _WORD.findall(sentence.split("*")[0].lower())[:3]
    return rf"{_GRANTED}[\W_]+under" if first[:2] == ["licensed", "under"] else r"[\W_]+".join(first)


def _with_gaps(sentence: str) -> re.Pattern:
    parts = [normalise(part) for part in sentence.split("*")]
    return re.compile(" .+? ".join(filter(None, parts)) + ("" if parts[-1] else " .+"))


class SentenceRules:
    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str, tuple[str, ...]], ...]) -> None:
        # Sentences that may have any subject are looked up from the words behind it on.
        known = {name: s.removeprefix("*") for name, s in sentences.items()}
        self.exact = {normalise(s): name for name, s in known.items() if "*" not in s}
        self.open = [(_with_gaps(s), name) for name, s in known.items() if "*" in s]
        self.rules = defaultdict(list)
        for rule in sorted(rules, key=lambda r: -len(r[1])):
            self.rules[rule[1][0]].append(rule)
        # Cheap test: every known sentence opens with one of a few phrases, at a line's start or behind a subject.
        lines = "|".join(sorted({_opening(s) for s in sentences.values() if s[0] != "*"})) or "(?!)"
        behind = "|".join(sorted({_opening(known[name]) for name, s in sentences.items() if s[0] == "*"})) or "(?!)"
        self.begins = re.compile(rf"^[^\w\n]*(?:\d+[.)][^\w\n]*)?(?P<line>{lines})\b|\b(?P<behind>{behind})\b", re.IGNORECASE | re.MULTILINE).search

    def identify(self, sentence: str) -> str | None:
        plain = normalise(sentence)
        return self.exact.get(plain) or next((name for pattern, name in self.open if pattern.fullmatch(plain)), None)

    def known(self, sentence: str) -> Iterator[str]:
        """Identifiers of the known sentences in a sentence: the whole, or runs of its lines."""
        at = 0
        while begin := self.begins(sentence, at):
            start, at = begin.start(begin.lastgroup), begin.end()
            if begin.lastgroup == "behind" and _NEGATED.search(sentence[max(start - 60, 0) : start]):
                continue
            ends = [m.start() for m in _LINE_END.finditer(sentence, at, start + SENTENCE_CHARS)]
            for end in reversed(ends):
                if name := self.identify(sentence[start:end]):
                    yield name
                    at = end
                    break

    def sequence(self, text: str) -> list[tuple[int, str]]:
        """Place and identifier of each known sentence."""
        return [(place, name) for place, sentence in enumerate(_ENDS.split(_MARKS.sub("", text))) for name in self.known(sentence)]

    def licences(self, text: str) -> list[dict]:
        known, found, at = self.sequence(text), [], 0
        names = tuple(name for _, name in known)
        while at < len(names):
            rule = next((r for r in self.rules[names[at]] if names[at : at + len(r[1])] == r[1]), None)
            if rule:
                last = at + len(rule[1]) - 1
                found.append({"licence": rule[0], "first_sentence": known[at][0], "last_sentence": known[last][0]})
                at = last
            at += 1
        return found


def scan_licences(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """The licences named in each text of `documents` (doc_id, text), with the sentences they span (from 0)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = SentenceRules(sentences, rules)
        kind = pa.list_(pa.struct([("licence", pa.string()), ("first_sentence", pa.int32()), ("last_sentence", pa.int32())]))
        for batch in batches:
            found = [matcher.licences(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "licences"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, SCHEMA)
