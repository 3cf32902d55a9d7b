"""License notices planted into made-up text are found where they stand; other text is left alone."""

import random

from wardflow.llm import license_scan
from wardflow.llm.license_scan import HEADINGS, NOTICES, PASSAGES, by_bytes_saved, license_notices, scan


def test_planted_notices():
    rng = random.Random(6)
    for name, notice in NOTICES * 2:
        prose = [" ".join(rng.choice(["some", "plain", "words", "at", "under", "one"]) for _ in range(rng.randint(0, 60))) for _ in range(2)]
        blank = " " if (name, notice) in HEADINGS else rng.choice([" ", "\n"])
        text = prose[0] + "\n" + notice.replace(" ", blank) + ".\n" + prose[1]
        found = license_notices(text)
        assert [f.license for f in found] == [name], (text, found)
        shown = text[found[0].start : found[0].end].split()
        assert shown == notice.removeprefix("This ").removeprefix("The ").rstrip("\")").split() and not found[0].differences


def brute_force(text):
    """Every notice tried, word for word, at every place; the longest at the first place counts."""
    words, starts, ends = license_scan._words(text)
    found, at = [], 0
    while at < len(words):
        there = [k for k, n in enumerate(license_scan.NOTICE_WORDS) if words[at : at + len(n)] == n and k < license_scan.FIRST_HEADING]
        if there:
            k = max(there, key=lambda k: len(license_scan.NOTICE_WORDS[k]))
            at += len(license_scan.NOTICE_WORDS[k])
            found.append((NOTICES[k][0], starts[at - len(license_scan.NOTICE_WORDS[k])], ends[at - 1]))
        else:
            at += 1
    return found


def test_every_notice_at_every_place():
    rng = random.Random(8)
    for _ in range(150):
        parts = [rng.choice(NOTICES[: license_scan.FIRST_HEADING])[1] if rng.random() < 0.4 else rng.choice(["plain words", "a driving license", "under", "2.0"]) for _ in range(12)]
        text = ". ".join(parts)
        assert [f[:3] for f in license_notices(text)] == brute_force(text), text


def test_bytes_saved_choose_among_relatives(monkeypatch):
    long = next(text for name, text in PASSAGES if name == "BSD-3-Clause")
    assert [f.license for f in license_notices(long)] == ["BSD-3-Clause"]
    assert NOTICES[by_bytes_saved(license_scan._words(long)[0], range(len(NOTICES)))[0]][0] == "BSD-3-Clause"
    monkeypatch.setattr(license_scan, "by_bytes_saved", lambda words, notices: sorted(notices))
    assert [f.license for f in license_notices(long)] == ["BSD"]


def test_tags_headings_and_denials():
    def names(text):
        return [f.license for f in license_notices(text)]

    assert names("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;") == ["GPL-2.0"]
    assert names("# SPDX-License-Identifier: MIT OR Apache-2.0") == ["MIT OR Apache-2.0"]
    assert names("# The MIT License (MIT)\n\nCopyright (c) 2020") == ["MIT"]
    assert names("We compared the MIT License with others.") == []
    assert names("We do not accept code licensed under the MIT License.") == []
    assert names("This is not ours. Licensed under CC BY 3.0") == ["CC-BY-3.0"]
    assert names("available under a Creative Commons Attribution-ShareAlike 2.5 license") == ["CC-BY-SA-2.5"]


def test_wording_differences():
    long = next(text for name, text in PASSAGES if name == "MIT").replace("free of charge", "free of cost")
    assert [(f.license, f.differences) for f in license_notices(long)] == [("MIT", "-charge +cost")]
    assert license_notices("Licensed under the Apache License, Version 1.1") == []
    assert license_notices("a driving license, a license to sell, license " * 50) == []
    two = license_notices("Released under the MIT License.\nLicensed under CC BY-NC 4.0.")
    assert [f.license for f in two] == ["MIT", "CC-BY-NC-4.0"]


def test_relatives_are_told_apart():
    gnu = "it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or"
    for kind, version, name in [("", "3", "GPL-3.0"), ("", "2", "GPL-2.0"), ("Lesser ", "3", "LGPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Affero ", "3", "AGPL-3.0")]:
        assert [(f.license, f.differences) for f in license_notices(gnu.format(kind, version))] == [(name, "")]
    assert license_notices(gnu.format("Other Lesser ", "7")) == []
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
    third = "\n3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    end = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    assert [f.license for f in license_notices(bsd + end)] == ["BSD-2-Clause"]
    assert [f.license for f in license_notices(bsd + third + end)] == ["BSD-3-Clause"]
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    assert [f.license for f in license_notices(isc)] == ["ISC"]
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0."
    assert [f.license for f in license_notices(mpl)] == ["MPL-2.0"]


def test_scan(spark):
    rows = [(1, "Released under the MIT License.", 5), (2, None, 5), (3, "", None), (4, "x " * 100_000 + "Licensed under CC BY 4.0", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Licenses int")
    found = {r.doc_id: (r.n_notices, r.licenses, r.spans) for r in scan(docs).collect()}
    assert found == {1: (1, "MIT", "MIT:0:30"), 2: (0, "", ""), 3: (0, "", ""), 4: (1, "CC-BY-4.0", "CC-BY-4.0:200000:200024")}
    assert scan(docs.limit(0)).count() == 0
