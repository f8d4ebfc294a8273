"""License scan by canonical digests.

A text is brought into canonical form: lower case, no punctuation, no copyright
statements, one spelling of words that are written in several ways. Texts that say the same then have the
same digest, and a hash join finds those of known licenses. Whole documents are looked up,
which finds license files, and so is each of their lines, which finds license notices.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.text import read_documents, whole_text

# One-line notices, by the SPDX identifier of their license.
NOTICES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICE_FORMS = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "Distributed under the {}",
    "SPDX-License-Identifier: {}",
]
GAP = r"[^\p{L}\p{N}]+"
# First words of licenses and of their paragraphs that follow a copyright statement.
AFTER_COPYRIGHT = [
    "permission is hereby granted",
    "permission is granted",
    "permission to use",
    "redistribution and use",
    "this software is provided",
    "everyone is permitted",
    "licensed under",
    "this program is free software",
    "this program comes with",
    "this library is free software",
    "gnomovision comes with",
]
# What makes "copyright" part of a sentence, and not a mark before a name.
NOT_A_NAME = (
    "holders?|owners?|ownership|notices?|laws?|interests?|disclaimers?|permissions?|licen[sc]es?|treaty|treaties"
    "|statements?|doctrines?|protection|infringements?|rights?|resulting|and|or|on|of|if|in|is|are|as|to|for|that"
    "|the (?:software|library|program|work)"
)
YEAR = r"[\s,:]*(?:[\[<{(]|\d{2}|yyyy|year\b)"
MARK = rf"(?:copyright[\s:]*(?:\(c\)|©)|©|(?:copyright|\(c\))(?={YEAR}))"
NAMED_MARK = rf"copyright(?=[ \t]+(?!(?:{NOT_A_NAME})\b)\p{{L}})"
ALL_RIGHTS = GAP.join(["", "all", "rights", "reserved"])
# A statement ends before the license's words, which may be on its line or on the next ones,
# but not beyond an empty line.
TO_LICENSE = (
    r"(?:(?!\n[^\p{L}\p{N}\n]*\n)[\s\S])*?"
    rf"(?:{ALL_RIGHTS}|(?={GAP}(?:{'|'.join(w.replace(' ', GAP) for w in AFTER_COPYRIGHT)})\b))"
)
COPYRIGHT = (
    rf"(?m)(?:^[^\p{{L}}\p{{N}}\n©(]*(?:{MARK}|{NAMED_MARK})(?:{TO_LICENSE}|.*$)|{MARK}{TO_LICENSE})(?:{ALL_RIGHTS})?"
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "https": "http",
}


def canonical(text: Column) -> Column:
    """The text without what may differ between copies of one license."""
    text = F.lower(text)
    marked = text.contains("copyright") | text.contains("©") | text.contains("(c)")
    text = F.when(marked, F.regexp_replace(text, COPYRIGHT, " ")).otherwise(text)
    text = F.trim(F.regexp_replace(text, GAP, " "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, digest) of the known license texts, with and without title, and notices."""
    rows = [(name, form.format(n)) for name, names in NOTICES.items() for n in names for form in NOTICE_FORMS]
    for file in files("scholarlake.llm").joinpath("licenses").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8").strip()
            terms, end, _ = text.partition(END_OF_TERMS)  # advice on its use may follow
            forms = {text, terms, terms + end}
            rows += [(file.name.removesuffix(".txt"), t) for f in forms for t in (f, f.partition("\n")[2])]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select("license", digest(F.col("text")).alias("digest")).distinct()


def license_scan(docs: DataFrame) -> DataFrame:
    """Licenses in `docs`: doc_id, license, whole_text (the document is nothing else) and
    places (how many of its lines say so).

    One row for each id and license; documents without one have no row. A null text counts
    as empty, rows that share an id count as one document.
    """
    text = whole_text("text")
    # The whole text comes first; a text of one line is looked up once.
    parts = F.array_distinct(F.concat(F.array(text), F.split(text, "\n", -1)))
    lines = docs.select("doc_id", F.posexplode(parts).alias("at", "part"))
    known = F.broadcast(known_licenses(docs.sparkSession))  # a fixed list of the library
    return (
        lines.select("doc_id", "at", digest(F.col("part")).alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id", "license")
        .agg(F.max(F.col("at") == 0).alias("whole_text"), F.count(F.lit(1)).alias("places"))
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses found in all documents."""
    return license_scan(read_documents(spark, data_dir))
