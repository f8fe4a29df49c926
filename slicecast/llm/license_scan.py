"""Recognise licences by the order of their sentences.

Every sentence of a text is normalised and looked up among known sentences of
licences and licence notices. A colon or semicolon ends a sentence as well, so
notices are known by their clauses. The clauses found, in order, are matched
against rules that name the sentences of each licence, so wrapped lines, comment
marks, a copyright line in between or a missing title don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read

MOST_BETWEEN = 3  # unknown sentences that may stand between two of a rule
RESERVED = "LicenseRef-all-rights-reserved"

# Sentences of common licences and notices; letter case and punctuation don't count.
# Where some texts have a comma and others a semicolon, the semicolon stands here.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-declared": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-is": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-declared": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-named": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-declared": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "library-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-declared": "Licensed under CC BY-NC 4.0.",
    "cc-by-declared": "Licensed under CC BY 4.0.",
    "cc-by-sa-declared": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "reserved": "All rights reserved.",
    "apache-terms": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "gpl2-text": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users.",
    "gpl3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl3-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "mpl2-terms": "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "unlicense-grant": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
}

# Sentences that name somebody, by how they end after the name.
ENDINGS = {
    "bsd-names": ["nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                  "may not be used to endorse or promote products derived from this software without specific prior written permission"],
}

# Ordered sentences that tell a licence, by its SPDX identifier; the longest rule that fits wins.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")), ("MIT", ("mit-grant",)), ("MIT", ("mit-declared",)), ("MIT", ("mit-licensed",)), ("MIT", ("mit-is",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")), ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice", "apache-copy")), ("Apache-2.0", ("apache-notice",)), ("Apache-2.0", ("apache-declared",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")), ("GPL-3.0-or-later", ("gpl-free",)), ("GPL-2.0-or-later", ("gpl2-free", "gpl-hope")),
    ("GPL-2.0-or-later", ("gpl2-free",)), ("GPL-3.0-only", ("gpl3-declared",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-declared",)), ("CC-BY-NC-4.0", ("cc-by-nc-work",)), ("CC-BY-4.0", ("cc-by-declared",)), ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-declared",)),
    ("Apache-2.0", ("apache-terms",)), ("GPL-2.0-only", ("gpl2-text",)), ("GPL-3.0-only", ("gpl3-text",)), ("AGPL-3.0-only", ("agpl3-text",)),
    ("LGPL-3.0-only", ("lgpl3-text",)), ("MPL-2.0", ("mpl2-terms",)), ("Unlicense", ("unlicense-release", "unlicense-grant")), ("Unlicense", ("unlicense-release",)),
    ("Apache-2.0", ("apache-named",)), (RESERVED, ("reserved",)),
]

_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Names by which one sentence declares a licence.
_NAMES = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"], "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal License", "a Creative Commons CC0 1.0 Universal License"],
    **{f"{k}-only": [f"the GNU {name} Public License, version {v}", f"the GNU {name} Public License v{v}", f"the {k.split('-')[0]}, version {v}"] for k, (name, v) in _GNU.items()},
    **{f"{k}-or-later": [f"the GNU {name} Public License, version {v} or later", f"the GNU {name} Public License, version {v} or any later version"] for k, (name, v) in _GNU.items()},
    **{f"CC-{k}-{v}": [f"CC {k} {v}", f"a Creative Commons {name} {v} {area} License", f"the Creative Commons {name} {v} {area} License"]
       for k, name in _CREATIVE_COMMONS.items() for v, area in (("4.0", "International"), ("3.0", "Unported"))},
}
_DECLARES = ("Licensed under", "Released under", "Distributed under", "Available under",
             *(f"This {work} is {how} under" for work in ("work", "project", "software", "program", "library", "document", "text") for how in ("licensed", "released", "distributed")))


def _add_notices() -> None:
    """Add the notices of the GNU licences, the dedication to the public domain and one-sentence declarations."""
    for key, (name, version) in _GNU.items():
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        notices = [(f"{key}-or-later", f"{terms} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."),
                   (f"{key}-only", f"{terms} version {version} as published by the Free Software Foundation."),
                   (f"{key}-only", f"{terms} as published by the Free Software Foundation; version {version} of the License.")]
        for licence, notice in notices:
            for work, hope in (("program", "gpl-hope"), ("library", "library-hope")):
                for sentence in (notice, f"This {work} is free software; {notice}"):
                    SENTENCES[sentence] = sentence
                    RULES.extend([(licence, (sentence,)), (licence, (sentence, hope))])
    SENTENCES["cc0-waiver"] = "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."
    RULES.append(("CC0-1.0", ("cc0-waiver",)))
    for licence, names in _NAMES.items():
        for sentence in (f"{declares} {name}." for declares in _DECLARES for name in names):
            SENTENCES.setdefault(sentence, sentence)
            RULES.append((licence, (sentence,)))


_add_notices()

_NOT_WORD = re.compile(r"[^a-z0-9]+")
_SENTENCE_END = re.compile(r"(?<=[.:;])\s+|\n\s*\n")


def normalised(sentence: str) -> str:
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


def _clauses(name: str) -> tuple[str, ...]:
    """A known sentence's clauses, normalised; each is its own identifier."""
    return tuple(normalised(s) for s in _SENTENCE_END.split(SENTENCES[name]))


def _known_clauses() -> dict[str, tuple[str, ...]]:
    """Clauses by the text of each run of them, as a comma may stand where another text has a semicolon."""
    known = {}
    for clauses in map(_clauses, SENTENCES):
        for start, end in combinations(range(len(clauses) + 1), 2):
            known[" ".join(clauses[start:end])] = clauses[start:end]
    return known


def _rules_by_first() -> dict[str, list[tuple[str, tuple[str, ...]]]]:
    """Rules in clauses by their first one, the longest first.

    Reserved rights that stand before a licence belong to its copyright line.
    """
    rules: dict[str, dict[tuple[str, ...], str]] = {}
    reserved = _clauses("reserved")
    for licence, names in RULES:
        clauses = tuple(c for name in names for c in _clauses(name))
        for rule in (clauses, reserved + clauses) if licence != RESERVED else (clauses,):
            rules.setdefault(rule[0], {}).setdefault(rule, licence)
    return {first: sorted(((licence, rule) for rule, licence in own.items()), key=lambda r: -len(r[1])) for first, own in rules.items()}


_KNOWN = _known_clauses()
_BY_ENDING = [(ending, _clauses(name)) for name, endings in ENDINGS.items() for ending in endings]
_FIRST_WORDS = tuple({k.split(" ", 1)[0] for k in _KNOWN})
_HINT = re.compile(r"\b(?:" + "|".join(_FIRST_WORDS) + r")\b", re.IGNORECASE)
_BY_FIRST = _rules_by_first()


def _lookup(sentence: str) -> tuple[str, ...] | None:
    """The known clauses that a sentence consists of."""
    words = normalised(sentence)
    return _KNOWN.get(words) or next((clauses for ending, clauses in _BY_ENDING if words.endswith(ending)), None)


def find_licences(text: str) -> list[tuple[str, int, int]]:
    """Licences of one text in order, each with its first and last sentence, counted from 0."""
    if not _HINT.search(text):
        return []
    found, number = [], 0
    for sentence in _SENTENCE_END.split(text):
        parts = [_lookup(sentence)]
        if parts == [None] and "\n" in sentence:  # lines that no full stop parts from their neighbours
            parts = [_lookup(line) for line in sentence.split("\n")]
        for clauses in parts:
            found.extend((number, clause) for clause in clauses or ())
            number += 1
    licences = []
    while found:
        for licence, rule in _BY_FIRST.get(found[0][1], ()):
            at = _fit(found, rule)
            if at is not None:
                licences.append((licence, found[0][0], found[at[-1]][0]))
                found = [x for i, x in enumerate(found) if i not in at]
                break
        else:
            found = found[1:]
    return licences


def _fit(found: list[tuple[int, str]], rule: tuple[str, ...]) -> list[int] | None:
    """Places in ``found`` of a rule's clauses, beginning with the first one found."""
    places, last = [], found[0][0]
    for i, (number, name) in enumerate(found):
        if len(places) == len(rule) or number - last > MOST_BETWEEN + 1:
            break
        if name == rule[len(places)]:
            places.append(i)
            last = number
        elif not places:
            break
    return places if len(places) == len(rule) else None


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences found in every row of ``docs`` (doc_id, text).

    Returns doc_id and licences, an array of (licence, first_sentence,
    last_sentence) in the order of the text, empty where none is found or the
    text is null. Other columns are ignored.
    """
    licence = pa.struct([("licence", pa.string()), ("first_sentence", pa.int32()), ("last_sentence", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("licence", "first_sentence", "last_sentence"), x, strict=True)) for x in find_licences(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(licence))], names=["doc_id", "licences"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licences array<struct<licence string, first_sentence int, last_sentence int>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every row of ``documents``, and whether all of them allow commercial use; null where none is found."""
    return with_commercial_use(scan_licences(read(spark, data_dir, "documents")))


def with_commercial_use(found: DataFrame) -> DataFrame:
    """Add commercial_use to rows with ``licences``: true if all allow it, null if there are none."""
    forbids = F.exists("licences", lambda x: x.licence.contains("-NC-") | (x.licence == RESERVED))
    return found.withColumn("commercial_use", F.when(F.size("licences") > 0, ~forbids))
