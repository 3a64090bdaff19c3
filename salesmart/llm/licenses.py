"""Licence texts and notices, recognised by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright notices.  All of that is normalised away, and what remains is looked up by
digest: once for a document's whole text and once for each of its lines, so a
notice inside a document is found as well.  Known texts go through the same
expressions as documents; of long licences only the digests are kept, in
``license_digests``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.license_digests import DIGESTS
from salesmart.llm.tables import read

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

#: (licence, text): whole licences and the notices that name them.
KNOWN = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT + "\n" + _ISC_DISCLAIMER),
    ("ISC", "ISC License\n" + _ISC_GRANT + "\n" + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT.partition(", provided")[0] + ".\n" + _ISC_DISCLAIMER),
    *((name, notice.format(title)) for name, titles in {
        "MIT": ["the MIT License", "MIT"],
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
        "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
        "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
        "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
        "CC0-1.0": ["CC0 1.0"],
        "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
        "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
        "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
        "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    }.items() for title in titles for notice in ("Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This software is licensed under {}.")),
]

#: Spellings that licences use for the same word.
SAME_WORD = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "copyright owner": "copyright holder", "merchantibility": "merchantability", "and or": "and"}


#: What follows the copyright notices of a licence.
GRANTS = ("permission is hereby granted", "permission to use copy", "redistribution and use in source", "everyone is permitted to copy")
#: The notices in front of it: from the first one, near the start of the text, up to the grant.
NOTICES = rf"^(.{{0,200}}?)(?:portions )?copyright .{{0,2000}}?(?={'|'.join(GRANTS)})"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces; line breaks stay, and copyright signs are the word."""
    signs = F.regexp_replace(text, r"(?i)©|\(c\)", " copyright ")
    return F.regexp_replace(F.lower(signs), r"[^\p{L}\p{N}\n]++", " ")


def _spelled(words: Column) -> Column:
    for other, word in SAME_WORD.items():
        words = F.replace(words, F.lit(other), F.lit(word))
    return words


#: Where BSD licences name their holder or number their conditions, and what stands there for all of them.
BSD_BLANKS = {
    r"neither the names? of (?:\S+ ){1,20}?nor the names of (?:its|any|other) ": "neither the name of the holder nor the names of its ",
    r"provided by (?:\S+ ){1,20}?as is ": "provided by the holder as is ",
    r"in no event shall (?:\S+ ){1,20}?be liable ": "in no event shall the holder be liable ",
    r" [0-9a-d] (?=redistributions (?:of|in) |neither the name )": " ",
}


def _whole(words: Column) -> Column:
    """A whole text as it is compared: lines are joined first, so it does not matter where they break."""
    text = F.regexp_replace(_spelled(F.trim(F.regexp_replace(words, r"\s++", " "))), NOTICES, "$1")
    bsd = text
    for pattern, same in BSD_BLANKS.items():
        bsd = F.regexp_replace(bsd, pattern, same)
    return F.when(F.contains(text, F.lit("redistribution and use in source and binary forms")), bsd).otherwise(text)


def known_digests(known: DataFrame) -> DataFrame:
    """(digest, license_id) of the texts in ``known`` (license_id, text); equal digests go to the first id."""
    return known.select("license_id", F.sha2(_whole(canonical(F.col("text"))), 256).alias("digest")).groupBy("digest").agg(F.min("license_id").alias("license_id"))


def known_texts(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in KNOWN))))


def find_licenses(documents: DataFrame, known: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, line, license_id) for every licence or notice found.

    ``line`` counts from 0; it is null where the whole text is the licence.  Null
    and blank texts have none.  ``known`` (license_id, text) replaces the built-in
    texts.
    """
    spark = documents.sparkSession
    if known is None:
        long = F.explode(F.from_json(F.lit(json.dumps(DIGESTS)), "map<string, string>")).alias("digest", "license_id")
        digests = known_digests(known_texts(spark)).unionByName(spark.range(1).select(long))
    else:
        digests = known_digests(known)
    lines = documents.select(F.col(doc_id), canonical(F.col(text).cast("string")).alias("_text")).where("_text IS NOT NULL")
    units = F.concat(F.array(F.struct(F.lit(None).cast("int").alias("line"), _whole(F.col("_text")).alias("text"))),
                     F.transform(F.split("_text", "\n"), lambda line, k: F.struct(k.alias("line"), F.trim(_spelled(line)).alias("text"))))
    found = lines.select(doc_id, F.inline(units)).where("text <> ''").select(doc_id, "line", F.sha2("text", 256).alias("digest"))
    return found.join(digests, "digest").select(doc_id, "line", "license_id")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text and notice in the documents."""
    return find_licenses(read(spark, folder, "documents"))
