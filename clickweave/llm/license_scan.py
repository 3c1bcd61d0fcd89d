"""Licence recognition from sentences: known sentences first, then rules over their order.

A text is split into sentences, each normalised to lower-case words. Sentences
of known licence texts have an identifier, and so have sentences that only name
a licence ("Distributed under the MIT license.") and SPDX lines. A document's
identifiers, in text order, are matched against ordered rules, so a licence
counts only when its sentences stand in the right order, with at most other
licence sentences in between. One pass over the identifiers follows how far
each rule has got, so time grows with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import documents, text_or_empty

LGPL_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
              "published by the Free Software Foundation")
GPL_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
             "by the Free Software Foundation")

# Sentences of licence texts and notices: identifier and wording. Each is one
# sentence by SENTENCE_END, or it could not be found. Copyright lines are left
# out, because they name a different holder each time.
SENTENCES = (
    ("mit-ref", "Released under the MIT License."),
    ("mit-ref", "Licensed under the MIT License."),
    ("mit-ref", "This project is licensed under the MIT License."),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files (the \"Software\"), to deal in the Software "
                  "without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                  "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."),
    ("as-is", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
              "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
              "NONINFRINGEMENT."),
    ("apache2-ref", "Licensed under the Apache License, Version 2.0."),
    ("apache2-ref", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache2-ref", "Released under the Apache License, Version 2.0."),
    ("apache2-comply", "you may not use this file except in compliance with the License."),
    ("apache2-obtain", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    # An empty line before the address makes it a sentence of its own.
    ("apache2-obtain", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl3-ref", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl3-ref", "Licensed under the GNU General Public License, version 3."),
    ("gpl2-ref", "This work is licensed under the GNU General Public License, version 2."),
    # Some notices have a semicolon before the version, which ends the sentence there.
    ("gpl-free", "This program is free software:"),
    ("gpl3-terms", GPL_TERMS + ", either version 3 of the License, or (at your option) any later version."),
    ("gpl2-terms", GPL_TERMS + ", either version 2 of the License, or (at your option) any later version."),
    ("gpl-terms", GPL_TERMS + ";"),
    ("gpl3-version", "either version 3 of the License, or (at your option) any later version."),
    ("gpl2-version", "either version 2 of the License, or (at your option) any later version."),
    ("gpl-free", "This library is free software:"),
    ("lgpl-terms", LGPL_TERMS + ";"),
    ("lgpl3-terms", LGPL_TERMS + ", either version 3 of the License, or (at your option) any later version."),
    ("lgpl21-version", "either version 2.1 of the License, or (at your option) any later version."),
    ("gpl-useful", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"),
    ("gpl-useful", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"),
    ("gpl-no-warranty", "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided "
                   "with the distribution."),
    # Its "v. 2.0." ends one sentence and makes up the next.
    ("mpl-ref", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    ("version-2", "2.0."),
    ("cc-by-4-ref", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4-ref", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4-ref", "Licensed under CC BY-NC 4.0."),
    ("cc0-ref", "Licensed under CC0 1.0."),
    ("cc-by-4-ref", "This work is licensed under CC BY 4.0."),
    ("cc-by-sa-4-ref", "This work is licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4-ref", "This work is licensed under CC BY-NC 4.0."),
    ("cc0-ref", "This work is marked with CC0 1.0."),
)

# How statements and SPDX lines name licences, as normalised words.
NAMES = {
    "mit": "MIT", "isc": "ISC", "unlicense": "Unlicense", "zlib": "Zlib", "wtfpl": "WTFPL",
    "apache": "Apache-2.0", "apache 2": "Apache-2.0", "apache 2 0": "Apache-2.0",
    "apache license 2 0": "Apache-2.0", "apache license version 2 0": "Apache-2.0",
    "bsd 2 clause": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause",
    "gpl 2 0": "GPL-2.0", "gpl v2": "GPL-2.0", "gplv2": "GPL-2.0", "gnu general public license version 2": "GPL-2.0",
    "gpl 3 0": "GPL-3.0", "gpl v3": "GPL-3.0", "gplv3": "GPL-3.0", "gnu general public license version 3": "GPL-3.0",
    "gnu gpl v3": "GPL-3.0", "gnu general public license v3 0": "GPL-3.0",
    "lgpl 2 1": "LGPL-2.1", "gnu lesser general public license version 2 1": "LGPL-2.1",
    "lgpl 3 0": "LGPL-3.0", "gnu lesser general public license version 3": "LGPL-3.0",
    "agpl 3 0": "AGPL-3.0", "gnu affero general public license version 3": "AGPL-3.0",
    "mpl 2 0": "MPL-2.0", "mozilla public license 2 0": "MPL-2.0", "mozilla public license version 2 0": "MPL-2.0",
    "cc by 4 0": "CC-BY-4.0", "creative commons attribution 4 0 international": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0", "creative commons attribution sharealike 4 0 international": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0", "creative commons attribution noncommercial 4 0 international": "CC-BY-NC-4.0",
    "cc0 1 0": "CC0-1.0", "cc0 1 0 universal": "CC0-1.0",
}
# A sentence that states a licence by name, in normalised words; the group is the name.
STATEMENT = (r"^(?:(?:this|the) \S+ is )?(?:dual )?(?:licensed|released|distributed|published|available|provided) under "
             r"(?:the terms of )?(?:the |an? )?(.+?)(?: licen[cs]e)?$")
# An SPDX line becomes a sentence of its own; "-only" and "-or-later" don't change the licence.
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.-]+?)(?:-only|-or-later)?(?![A-Za-z0-9.-])"

# Licences and the ordered sentence identifiers that establish each.
RULES = (
    ("MIT", ("mit-ref",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache2-ref",)),
    ("Apache-2.0", ("apache2-comply", "apache2-obtain")),
    ("GPL-3.0", ("gpl3-ref",)),
    ("GPL-3.0", ("gpl-free", "gpl3-terms", "gpl-useful", "gpl-no-warranty")),
    ("GPL-3.0", ("gpl-free", "gpl-terms", "gpl3-version", "gpl-useful", "gpl-no-warranty")),
    ("GPL-2.0", ("gpl2-ref",)),
    ("GPL-2.0", ("gpl-free", "gpl2-terms", "gpl-useful", "gpl-no-warranty")),
    ("GPL-2.0", ("gpl-free", "gpl-terms", "gpl2-version", "gpl-useful", "gpl-no-warranty")),
    ("LGPL-2.1", ("gpl-free", "lgpl-terms", "lgpl21-version", "gpl-useful", "gpl-no-warranty")),
    ("LGPL-3.0", ("gpl-free", "lgpl-terms", "gpl3-version", "gpl-useful", "gpl-no-warranty")),
    ("LGPL-3.0", ("gpl-free", "lgpl3-terms", "gpl-useful", "gpl-no-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-ref", "version-2")),
    ("CC-BY-4.0", ("cc-by-4-ref",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-ref",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-ref",)),
    ("CC0-1.0", ("cc0-ref",)),
)

# The third clause of BSD-3-Clause names the holder, so only its end is known.
NO_ENDORSEMENT = ("be used to endorse or promote products derived from this software without specific prior written "
                  "permission")
# A rule does not hold where this sentence follows its last one: the text is a longer licence's.
LONGER = {"BSD-2-Clause": "bsd-endorse"}

# A sentence ends at . ! ? : or ; before white space or the text's end, or at
# an empty line. Single line breaks inside a sentence are white space.
SENTENCE_END = r"[.!?:;]+(?=\s|$)|\n\s*\n"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between the words."""
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _holds(sentences: Column, identifiers: tuple[str, ...], longer: str | None = None) -> Column:
    """Whether the sentences hold these identifiers in this order, without ``longer`` next.

    Counts how many identifiers have been met. Once all are, one more sentence
    is awaited: if it is ``longer``, the last one doesn't count.
    """
    n, wanted = len(identifiers), F.array(*map(F.lit, identifiers))

    def step(met: Column, sentence: Column) -> Column:
        after_all = F.when(sentence == longer, n - 1).otherwise(n + 1) if longer else F.lit(n + 1)
        return F.when(met > n, met).when(met == n, after_all).otherwise(
            met + (F.get(wanted, met) == sentence).cast("int"))

    return F.aggregate(sentences, F.lit(0), step) >= n


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, licenses, sentences and n_sentences.

    ``sentences`` holds the identifiers of known licence sentences in text
    order and ``licenses`` the sorted names whose rules they satisfy. A known
    sentence is also found as the last line of a longer one, when the line
    before it lacks a full stop. Null and empty texts have neither; repeated
    rows are scanned one by one; other columns are ignored.
    """
    known = F.create_map(*[x for name, wording in SENTENCES
                           for x in (normalised(F.lit(wording)), F.lit(name))])

    names = F.create_map(*[F.lit(x) for name, licence in NAMES.items() for x in (name, f"is {licence}")])
    text = F.when(F.contains(text_or_empty(), F.lit("SPDX-License-Identifier")),
                  F.regexp_replace(text_or_empty(), SPDX_LINE, "\n\nspdx $1\n\n")).otherwise(text_or_empty())

    def identify(sentence: Column) -> Column:
        last_line = F.substring_index(sentence, "\n", -1)
        words = normalised(sentence)
        return F.coalesce(
            F.try_element_at(known, words),
            F.when(F.contains(words, F.lit(" under ")) | F.startswith(words, F.lit("licensed under ")),
                   F.try_element_at(names, F.regexp_extract(words, STATEMENT, 1))),
            F.when(F.startswith(words, F.lit("spdx ")), F.try_element_at(names, F.substr(words, F.lit(6)))),
            F.when(F.contains(sentence, F.lit("\n")), F.try_element_at(known, normalised(last_line))),
            F.when(F.contains(F.lower(sentence), F.lit("endorse"))
                   & F.endswith(normalised(sentence), F.lit(NO_ENDORSEMENT)), F.lit("bsd-endorse")))

    found = docs.select(
        "doc_id",
        F.array_compact(F.transform(F.split(text, SENTENCE_END), identify)).alias("sentences"))
    rules = [F.when(_holds(F.col("sentences"), ids, LONGER.get(name)), F.lit(name)) for name, ids in RULES]
    # What a sentence states by name needs no rule.
    named = F.transform(F.filter("sentences", lambda s: F.startswith(s, F.lit("is "))), lambda s: F.substr(s, F.lit(4)))
    licenses = F.concat(F.array_compact(F.array(*rules)), named)
    return found.select(
        "doc_id",
        F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(licenses)))
        .otherwise(F.array().cast("array<string>")).alias("licenses"),
        "sentences",
        F.size("sentences").cast("bigint").alias("n_sentences"),
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan(documents(spark, data_dir))
