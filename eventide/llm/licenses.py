"""Recognise licences in texts by the sentences they consist of.

Sentences are normalised and mapped to identifiers of known licence sentences.  Ordered rules
then match sequences of identifiers: the first rule that fits takes its sentences, so a licence
that contains the sentences of a shorter one is found first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences of public licences, without case and punctuation.  A text's sentence may hold
#: more words round them, such as a name.
SENTENCES = {
    "mit-name": "under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS"',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software",
    "apache-2": "under the Apache License, Version 2.0",
    "gpl-2": "under the GNU General Public License, version 2",
    "gpl-3": "under the GNU General Public License, version 3",
    "gpl-terms": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-terms": "under the terms of the GNU Lesser General Public License",
    "agpl-terms": "under the terms of the GNU Affero General Public License",
    "version-2": "either version 2 of the License",
    "version-3": "either version 3 of the License",
    "mpl-2": "subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "under CC BY 4.0",
    "cc-by-sa": "under CC BY-SA 4.0",
    "cc-by-nc": "under CC BY-NC 4.0",
    "cc-by-nc-sa": "under CC BY-NC-SA 4.0",
    "cc-by-name": "under a Creative Commons Attribution 4.0 International License",
    "cc-zero": "dedicated to the public domain under CC0 1.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licences and the sentences that make them up, in the order in which they are tried.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3"]),
    ("LGPL-2.0-or-later", ["lgpl-terms", "version-2"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "version-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL", ["gpl-terms"]),
    ("LGPL", ["lgpl-terms"]),
    ("AGPL", ["agpl-terms"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa"]),
    ("CC0-1.0", ["cc-zero"]),
    ("Unlicense", ["unlicense"]),
]

#: Every known sentence holds one of these, so texts without them need no closer look.
HINT = r"(?i)licen[cs]e|permission|redistribution|notice|software|under\s+cc\b|cc0|public\s+domain"


def normal(sentence: str) -> str:
    return " " + re.sub("[^a-z0-9]+", " ", sentence.lower()).strip() + " "


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence ends at a full stop, colon or semicolon before a space, or at an empty line, but not
    at the short form "v." of a version; line breaks and comment marks inside it do not matter.
    """
    sentences = F.split(text, r"(?<!\b[vV])[.:;]+\s+|\n\s*\n")
    known = F.array(*[F.struct(F.lit(normal(s)).alias("words"), F.lit(name).alias("name"))
                      for name, s in SENTENCES.items()])

    def names(sentence: Column) -> Column:
        plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "), F.lit(" "))
        plain = F.regexp_replace(plain, " +", " ")
        held = F.transform(F.filter(known, lambda k: plain.contains(k["words"])),
                           lambda k: F.struct(F.call_function("instr", plain, k["words"]).alias("at"), k["name"].alias("name")))
        return F.transform(F.array_sort(held), lambda k: k["name"])

    return F.flatten(F.transform(F.filter(sentences, lambda s: s.rlike(HINT)), names))


def licences(sentences: Column) -> Column:
    """Licences that a sequence of identifiers contains, by the ordered rules."""
    rules = F.array(*[F.struct(F.lit("," + ",,".join(names) + ",").alias("names"), F.lit(licence).alias("licence"))
                      for licence, names in RULES])
    start = F.struct(F.concat(F.lit(","), F.array_join(sentences, ",,"), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        fits = state["left"].contains(rule["names"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["names"], F.lit(";"))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    return F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in ``docs(doc_id, text)``: (doc_id, licences, sentences).

    ``sentences`` lists the identifiers of the known sentences in order.  Both lists are empty for
    null texts and texts without a licence.
    """
    none = F.array().cast("array<string>")
    found = F.when(F.col("text").rlike(HINT), licence_sentences(F.col("text"))).otherwise(none)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("sentences"))
            .select("doc_id", F.when(F.size("sentences") > 0, licences(F.col("sentences"))).otherwise(none)
                    .alias("licences"), "sentences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
