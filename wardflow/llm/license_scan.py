"""License scans: which known license notices a document carries, and how their wording differs.

Words like "license" mark the places where a notice may stand.  The text around
such a place is compressed with each notice as a dictionary; the more bytes a
notice saves, the earlier it is compared with the text word by word.  The first
one that is there, with nearly all its words in order and no other name or
version, is the finding.  Relatives share their first sentences, and the one of
which most is there saves most.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardflow.llm.common import add_columns, read_table

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    f"{BSD_OPENING}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution"
)

#: Licenses that are named in one sentence or in a tag, by identifier: the names that authors use for them.
NAMED = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0"],
}
CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMED |= {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version}"]
    for kind, name in CC_KINDS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}

#: Notices of several sentences, as authors put them into files. "BSD" stands for an opening whose clauses do not follow.
PASSAGES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-3-Clause", f"{BSD_CLAUSES}. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
]
#: What comes before the name of a license where a text is put under it.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "available under")
HEADINGS = [(key, name) for key, names in NAMED.items() for name in names]  # count only on a line of their own
NOTICES = (
    PASSAGES
    + [(key, f"{opening} {name}") for key, name in HEADINGS for opening in OPENINGS]
    + [(key, f"SPDX-License-Identifier: {key}") for key in (*NAMED, "MIT OR Apache-2.0", "Apache-2.0 OR MIT")]
    + HEADINGS
)
#: Words that tell one license from another; none may be missing or put in.
NAMES = {"affero", "apache", "boost", "by", "cc", "eclipse", "gnu", "isc", "lesser", "library", "mit", "mozilla", "zlib"}
NAMES |= {word.lower() for kind in CC_KINDS.items() for word in kind}
#: What marks a place where a notice may stand: letters that are quick to look for, and the whole pattern.
CUES = {
    "licen": r"licen[cs]e",
    "permission": r"permission\s+(?:is|to\s+use)",
    "redistribution": r"redistribution\s+and\s+use",
    "creative": r"creative\s+commons",
    "cc0": r"cc0",
    "cc": r"cc[\s-]+by",
    "gpl": r"gnu\s+gpl",
    "unencumbered": r"unencumbered",
    "waived": r"waived\s+all",
}
CUE = re.compile("|".join(CUES.values()), re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
UNSAID = {"a", "the", "this", "v", "version", "only", "or-later"}  # left out by some authors, put in by others
#: A clause that ends before a notice and says that it does not hold.
DENIED = re.compile(r"\b(?:not|never|cannot|\w+n't)\s+(?:[\w-]+\s+){0,4}$", re.IGNORECASE)
TOLERANCE = 0.1


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    differences: str  # "-word" for one that is missing, "+word" for one put in


def _words(text: str) -> tuple[list[str], array, array]:
    """The words that notices are compared by, and their starts and ends; "v2.0" and "2.0" are the same."""
    words, starts, ends, known = [], array("q"), array("q"), {}
    for m in WORD.finditer(text):
        word = m[0].lower()
        if word[0] == "v" and word[1:2].isdigit():
            word = word[1:]
        word = word.removesuffix("-only").removesuffix("-or-later")
        if word not in UNSAID:
            words.append(known.setdefault(word, word))
            starts.append(m.start())
            ends.append(m.end())
    return words, starts, ends


NOTICE_WORDS = [_words(text)[0] for _, text in NOTICES]
NOTICE_COUNTS = [Counter(words) for words in NOTICE_WORDS]
FIRST_HEADING = len(NOTICES) - len(HEADINGS)
REACH = int(max(map(len, NOTICE_WORDS)) * (1 + TOLERANCE)) + 1  # words of the longest notice, some put in
NEAR = 100  # characters beside a notice that are read to tell whether it holds


def _by_needed_word() -> dict[str, list[int]]:
    """The notices by a word that must be there: their rarest, or "" for long ones, of which any word may be missing."""
    used, found = Counter(w for words in NOTICE_COUNTS for w in words), defaultdict(list)
    for k, words in enumerate(NOTICE_WORDS):
        found["" if len(words) * TOLERANCE >= 1 else min(words, key=used.__getitem__)].append(k)
    return dict(found)


NEEDED = _by_needed_word()


def possible_notices(words: list[str]) -> list[int]:
    """The notices of which nearly all words occur in ``words``; no other one can be there."""
    there = Counter(words)
    near = (k for w in ("", *there) for k in NEEDED.get(w, ()))
    return [k for k in near if sum(n > there[w] and n - there[w] for w, n in NOTICE_COUNTS[k].items()) <= TOLERANCE * len(NOTICE_WORDS[k])]


@lru_cache(maxsize=None)
def _compressor(notice: int | None) -> zstandard.ZstdCompressor:
    """One with the words of a notice as its dictionary, or without one."""
    if notice is None:
        return zstandard.ZstdCompressor(level=3)
    words = " ".join(NOTICE_WORDS[notice]).encode()
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def by_bytes_saved(words: list[str], notices: list[int]) -> list[int]:
    """``notices``, first the one that as a dictionary shortens ``words`` most; of equals the longer one."""
    data = " ".join(words).encode()
    return sorted(notices, key=lambda k: (len(_compressor(k).compress(data)), -len(NOTICE_WORDS[k]), k))


def _other_license(missing: list[str], put_in: list[str]) -> bool:
    """Whether differing words name another license or version; a number put in may just count a clause."""
    return not NAMES.isdisjoint(missing + put_in) or any(c.isdigit() for w in missing for c in w)


def compare_wording(notice: list[str], words: list[str], cue: int) -> tuple[int, int, int, str] | None:
    """The place around the word ``cue`` of ``words`` that reads most like ``notice``, if one is close enough.

    It is given as the number of differing words, the first word, the end, and the differences.
    """
    best = None
    slack = int(len(notice) * TOLERANCE)
    wanted, openings = Counter(notice), set(notice[: slack + 1])
    for start in range(max(0, cue - len(notice) - slack + 1), cue + 1):
        if words[start] not in openings:
            continue
        for end in range(max(cue + 1, start + len(notice) - slack), min(len(words), start + len(notice) + slack) + 1):
            there = Counter(words[start:end])
            least = max((wanted - there).total(), (there - wanted).total())  # so many words differ in any order
            if least > slack or best and least >= best[0]:
                continue
            steps = [s for s in SequenceMatcher(None, notice, words[start:end], autojunk=False).get_opcodes() if s[0] != "equal"]
            count = sum(max(b - a, d - c) for _, a, b, c, d in steps)
            missing = [w for _, a, b, _, _ in steps for w in notice[a:b]]
            put_in = [w for _, _, _, c, d in steps for w in words[start:end][c:d]]
            if count <= slack and (not best or count < best[0]) and not _other_license(missing, put_in):
                best = (count, start, end, " ".join([f"-{w}" for w in missing] + [f"+{w}" for w in put_in]))
            if not count:
                return best
    return best


def _holds(text: str, notice: int, start: int, end: int) -> bool:
    """Whether the words found put the text under the license: a mere name must fill its line, and a sentence must not deny it."""
    before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
    if notice < FIRST_HEADING:
        return not DENIED.search(before)
    return not _words(before.rpartition("\n")[2])[0] and NOTICE_COUNTS[notice].keys() >= set(_words(after.partition("\n")[0])[0])


def license_notices(text: str) -> list[Finding]:
    """The license notices in ``text``, in order and without overlaps; spans are in code points.

    Of several notices that stand at the same place, the one that saves most
    bytes counts.
    """
    found, done = [], 0
    lower = text.lower()
    if not any(letters in lower and re.search(pattern, lower) for letters, pattern in CUES.items()):
        return found
    words, starts, ends = _words(text)
    for cue in CUE.finditer(text):
        at = bisect_right(ends, cue.start())
        if at < done or at == len(words):
            continue
        low = max(done, at - REACH)
        around = words[low : at + REACH]
        for k in by_bytes_saved(around, possible_notices(around)):
            place = compare_wording(NOTICE_WORDS[k], around, at - low)
            if place and _holds(text, k, starts[low + place[1]], ends[low + place[2] - 1]):
                done = low + place[2]
                found.append(Finding(NOTICES[k][0], starts[low + place[1]], ends[done - 1], place[3]))
                break
    return found


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its license notices instead of the text.

    ``n_notices``; ``licenses``, their different identifiers in alphabetical
    order; ``spans`` as ``identifier:start:end``; ``differences``, where a
    wording differs.  All are lists joined by commas, empty without a notice.
    A null text counts as empty.
    """
    added = T.StructType([T.StructField("n_notices", T.LongType())] + [T.StructField(c, T.StringType()) for c in ("licenses", "spans", "differences")])

    def compute(columns: list[list]) -> list[list]:
        rows = []
        for text in columns[0]:
            found = license_notices((text or b"").decode("utf-8", "replace"))
            spans = ",".join(f"{f.license}:{f.start}:{f.end}" for f in found)
            rows.append((len(found), ",".join(sorted({f.license for f in found})), spans, ",".join(f.differences for f in found if f.differences)))
        return [list(c) for c in zip(*rows)] or [[]] * len(added)

    return add_columns(docs, [text_col], added, compute, [text_col])


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The license notices in every document of the ``documents`` table."""
    return scan(read_table(spark, source, "documents").select("doc_id", "text"))
