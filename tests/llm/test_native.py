"""Exact dedup, quality votes and licence scans against plain Python versions."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.llm import exact_dedup, license_scan, quality_votes
from clickweave.sources.tables import read_table

SPACE = re.compile(r"[\x20\x09-\x0D]+")

ODD = [
    (1, "a b\nc"), (2, "a  b c "), (3, "abc"), (4, None), (5, ""), (6, " \n\t"), (None, "a bc"),
    (7, "zz"), (7, "zz"), (7, "z z"), (8, "z z"), (-5, "Zz"), (9, "x" * 50_000), (10, "x" * 50_000 + " "),
]


def copies_by_hand(pairs):
    groups = defaultdict(list)
    for i, t in pairs:
        groups[SPACE.sub("", t or "")].append((i, len(t or "")))
    out = []
    for content, rows in groups.items():
        best = max(rows, key=lambda r: (r[1], -(2**63 if r[0] is None else r[0])))
        seen = False
        for r in sorted(rows, key=str):
            kept = r == best and not seen
            seen |= kept
            out.append((r[0], best[0], len(rows), kept, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out, key=str)


def test_exact_copies(make_docs):
    got = exact_dedup.exact_copies(make_docs(ODD))
    assert sorted(map(tuple, got.collect()), key=str) == copies_by_hand(ODD)
    assert exact_dedup.exact_copies(make_docs([])).count() == 0


def test_exact_copies_of_a_table(spark, sf0001):
    pairs = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    got = exact_dedup.exact_dedup_job(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=str) == copies_by_hand(pairs)


def measures_by_hand(text):
    words = [w for w in SPACE.split(text or "") if w]
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [x for x in (text or "").split("\n") if SPACE.sub("", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0,
            len(lines) - len(set(lines)), len(repeated))


def test_text_measures(spark, make_docs, sf0001):
    loop = "one two three four five six seven eight nine ten "
    odd = ODD + [(20, loop * 3), (21, loop + "x " + loop), (22, "w " * 30), (23, "a|b\na|b\n \n\n<#>"),
                 (24, "eight words are here now to make one"), (25, "w " * 8), (26, "w " * 9)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for docs in (make_docs(odd), read_table(spark, sf0001, "documents")):
        for r in quality_votes.measure(docs).select("row.text", *[f"measures.{n}" for n in names]).collect():
            assert tuple(r)[1:] == measures_by_hand(r["text"]), repr(r["text"])[:200]


def test_votes_agree_with_labels(spark, sf001):
    """No label is used in learning, so all of them are held out."""
    judged = quality_votes.quality_votes_job(spark, sf001).where("n_words >= 50")
    labels = read_table(spark, sf001, "labels")
    seen = Counter((r["quality"], r["kept"]) for r in judged.join(labels, "doc_id").collect())
    assert seen[1, True] >= 0.99 * (seen[1, True] + seen[1, False])
    assert seen[0, False] >= 0.8 * (seen[0, True] + seen[0, False])


def test_quality_filter_keeps_columns(make_docs):
    clean = " ".join(f"word{i} goes along quietly" for i in range(30))
    docs = make_docs([(1, clean), (2, None), (3, ""), (4, "short"), (4, clean)])
    kept = quality_votes.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]
    assert quality_votes.keep_good(make_docs([])).count() == 0


def test_license_scan(make_docs):
    mit = " ".join(w for _, w in license_scan.SENTENCES[3:6])
    docs = make_docs([
        (1, "Intro text without stop\nLicensed under CC BY-NC 4.0.\nMore."),
        (2, mit.replace("copies of", "copies\nof")), (3, " ".join(reversed(mit.split(": ")))),
        (4, None), (5, ""), (6, "We are not licensed under the Apache License, Version 2.0."),
        (7, "Released under the MIT License! licensed under the APACHE license, version 2.0."),
        (8, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        (9, "Released under the MIT License. " * 20_000),
    ])
    got = {r["doc_id"]: r for r in license_scan.scan(docs).collect()}
    assert {i: r["licenses"] for i, r in got.items()} == {
        1: ["CC-BY-NC-4.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: [], 7: ["Apache-2.0", "MIT"],
        8: ["MPL-2.0"], 9: ["MIT"]}
    assert got[2]["sentences"] == ["mit-grant", "mit-notice", "as-is"] and got[9]["n_sentences"] == 20_000
    assert license_scan.scan(make_docs([])).count() == 0


GPL_NOTICE = """    Copyright (C) 2020  A. Author

    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
BSD_2 = """Copyright (c) 2020, A. Author

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
BSD_3 = BSD_2 + """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
STANDARD_NOTICES = [
    ("GPL-3.0", GPL_NOTICE.format(":", ",", 3)), ("GPL-3.0", GPL_NOTICE.format(";", ";", 3)),
    ("GPL-2.0", GPL_NOTICE.format(";", ";", 2)), ("GPL-2.0", GPL_NOTICE.format(":", ",", 2)),
    ("BSD-2-Clause", BSD_2 + BSD_END), ("BSD-3-Clause", BSD_3.format("the copyright holder") + BSD_END),
    ("BSD-3-Clause", BSD_3.format("Example Inc.") + BSD_END),
    ("Apache-2.0", """you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software"""),
    ("MIT", """Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *[(name, f"This work is licensed under {short}. To view a copy of this license, visit {url}")
      for name, short, url in [
          ("CC-BY-4.0", "CC BY 4.0", "https://creativecommons.org/licenses/by/4.0/"),
          ("CC-BY-SA-4.0", "CC BY-SA 4.0", "https://creativecommons.org/licenses/by-sa/4.0/"),
          ("CC-BY-NC-4.0", "CC BY-NC 4.0", "https://creativecommons.org/licenses/by-nc/4.0/")]],
    ("CC0-1.0", "This work is marked with CC0 1.0. To view a copy of this license, visit "
                "https://creativecommons.org/publicdomain/zero/1.0/"),
]


def test_standard_notices_are_recognised(make_docs):
    both = BSD_2 + BSD_END + "\n\n" + BSD_3.format("the copyright holder")
    docs = [*enumerate(text for _, text in STANDARD_NOTICES), (-1, both)]
    got = {r["doc_id"]: r["licenses"] for r in license_scan.scan(make_docs(docs)).collect()}
    assert got == {-1: ["BSD-2-Clause", "BSD-3-Clause"], **{i: [name] for i, (name, _) in enumerate(STANDARD_NOTICES)}}


def test_known_wordings_are_single_sentences():
    for _, wording in license_scan.SENTENCES:
        assert len([x for x in re.split(license_scan.SENTENCE_END, wording) if x.strip()]) == 1, wording


def test_votes_find_labelled_junk_and_spare_clean_documents(spark, sf001):
    judged = quality_votes.quality_votes_job(spark, sf001).where("not base_failed").select("doc_id", "kept")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    shares = {r["label"]: r["kept"] for r in judged.join(labels, "doc_id").groupBy("label").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.1


def test_votes_keep_their_meaning_when_faults_are_rare():
    clean = {"+++": 90_000, "+0+": 9_000, "00+": 500}
    for junk in (100, 1_000, 20_000):
        quality = quality_votes.posteriors(clean | {"-++": junk})
        assert quality["-++"] < 0.5 < min(quality[p] for p in clean)


@pytest.mark.parametrize("text, licenses", [
    ("// SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]), ("SPDX-License-Identifier: LicenseRef-own", []),
    ("Distributed under the MIT license.", ["MIT"]), ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
    ("Licensed under the ISC License.", ["ISC"]), ("It is not distributed under the MIT license.", []),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("""This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.""", ["LGPL-2.1"]),
])
def test_common_statements(make_docs, text, licenses):
    assert license_scan.scan(make_docs([(1, text)])).first()["licenses"] == licenses


def test_thousands_of_notices_in_one_text(make_docs):
    """Twice as many notices take about twice the time, not eight times."""
    bsd = {name: wording for name, wording in license_scan.SENTENCES if name.startswith("bsd")}
    notice = "\n".join([*bsd.values(), f"Neither name may {license_scan.NO_ENDORSEMENT}.", ""])
    start = time.monotonic()
    row = license_scan.scan(make_docs([(1, notice * 4000)])).first()
    assert row["licenses"] == ["BSD-3-Clause"] and row["n_sentences"] == 16_000
    assert time.monotonic() - start < 60
