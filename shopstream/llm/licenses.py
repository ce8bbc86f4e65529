"""License notices in documents, by MinHash over overlapping windows.

The words of a document give five-word shingles, and each window holds two
neighbouring ones. Under each of ``BANDS`` hash functions, a window whose least
value is also the least of a template retrieves that template. A shingle is the
less of itself and a neighbour with probability 2/3, so a template that a text holds
is missed once in 6,500 times. Shingle containment in the document then decides, and
the words that tell a license from its relatives (a version, "Lesser", a third clause).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents

BANDS = 8
SHINGLE = 5

_CC_PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_GNU = (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"),
        ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met")
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. ")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted")


def _creative_commons():
    for kind in _CC_KINDS:
        name = "-".join(_CC_PARTS[part] for part in kind.split("-"))
        for version, area in _CC_VERSIONS.items():
            code = f"CC-{kind}-{version}"
            for long in {name, name.replace("NoDerivatives", "NoDerivs")}:
                yield code, (f"This work is licensed under a Creative Commons {long} {version} "
                             f"{area} License.")
            for start in ("under", "under a", "under the", "License:"):
                yield code, f"{start} CC {kind} {version}"


def _gnu():
    for code, family, version in _GNU:
        code = f"{code}-{version if '.' in version else version + '.0'}"
        name, thing = f"GNU {family}General Public License", "library" if family[:1] == "L" else "program"
        yield code, f"This work is licensed under the {name}, version {version}."
        yield code, (f"This {thing} is free software: you can redistribute it and/or modify it under "
                     f"the terms of the {name} as published by the Free Software Foundation, "
                     f"either version {version} of the License, or (at your option) any later version.")


# Notices as their licenses word them: (license, text).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
     "this file except in compliance with the License."),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD}{_BSD_CLAUSES}This software is provided"),
    ("BSD-3-Clause", f"{_BSD}{_BSD_CLAUSES}3. Neither the name of"),
    ("BSD-4-Clause", f"{_BSD}{_BSD_CLAUSES}3. All advertising materials mentioning features"),
    ("0BSD", f"{_ISC}. The software is provided \"as is\""),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear "
     "in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
     "or neighboring rights to this work."),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the "
     "public domain worldwide"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
     "v. 2.0."),
    *_creative_commons(),
    *_gnu(),
)


def _telling() -> dict[str, str]:
    """For licenses with relatives, a pattern of what tells them apart. It stands in one
    piece, so that a text with two notices does not show a third license."""
    after = "with the distribution ([a-z0-9] )?"
    found = {
        "Apache-2.0": "apache license version 2 0 ",
        "BSD": f"conditions are met (?!.*{after}(this software|(neither )?the name|all advertising))",
        "BSD-2-Clause": f"{after}this software ",
        "BSD-3-Clause": f"{after}(neither )?the name ",
        "BSD-4-Clause": f"{after}all advertising ",
        "0BSD": "fee is hereby granted the software ",
        "ISC": "fee is hereby granted provided ",
        "MPL-2.0": "mozilla public license v 2 0 ",
    }
    for code, family, version in _GNU:
        number = version.replace(".", " ")
        found[f"{code}-{version if '.' in version else version + '.0'}"] = (
            f" gnu {family.lower()}general public license "
            f"(as published by the free software foundation either )?version {number} ")
    for kind in _CC_KINDS:
        name = " ".join(_CC_PARTS[part].lower() for part in kind.split("-"))
        for version in _CC_VERSIONS:
            number = version.replace(".", " ")
            found[f"CC-{kind}-{version}"] = (
                f" (creative commons {name.replace('noderivatives', 'noderiv(ative)?s')}"
                f"|cc {kind.lower().replace('-', ' ')}) {number} ")
    return found


TELLING = _telling()


def with_shingles(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add hashes of the text's runs of five words; a word is a run of ASCII letters
    and digits. Words are a column of their own, so that they are split once."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")
    places = F.sequence(F.lit(1), F.size("_words") - SHINGLE + 1)
    runs = F.transform(places, lambda i: F.xxhash64(F.slice("_words", i, F.lit(SHINGLE))))
    return (rows.withColumn("_words", words)
            .withColumn(name, F.when(F.size("_words") >= SHINGLE, runs)
                        .otherwise(F.array().cast("array<bigint>"))).drop("_words"))


def find_licenses(docs: DataFrame, templates=TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row per document and license with a notice in the text: ``containment``
    is the largest share of a notice's shingles found there.

    ``templates`` are ``(license, text)`` pairs of five words or more; they are
    part of the program, so their number does not grow with the data. Null, empty and
    short texts hold no notice. Repeated rows count once.
    """
    spark = docs.sparkSession
    notices = with_shingles(
        spark.createDataFrame([(i, *t, TELLING.get(t[0], "")) for i, t in enumerate(templates)],
                              "template int, license string, notice string, telling string"),
        "notice", "wanted").withColumn("wanted", F.array_distinct("wanted"))

    def least_value(band: int) -> Column:
        return F.array_min(F.transform("wanted", lambda h: F.xxhash64(h, F.lit(band))))

    def windows(band: int) -> Column:
        # The last shingle's window is the shingle itself: least() passes over nulls.
        least = F.zip_with("found", F.slice("found", 2, F.greatest(F.size("found"), F.lit(1))),
                           lambda a, b: F.least(F.xxhash64(a, F.lit(band)), F.when(
                               b.isNotNull(), F.xxhash64(b, F.lit(band)))))
        return F.filter(least, lambda value: value.isin(known))

    rows = notices.select("template", *(least_value(band).alias(f"b{band}")
                                        for band in range(BANDS))).collect()
    lookup = [(row[0], value) for row in rows for value in row[1:] if value is not None]
    known = sorted({value for _, value in lookup})
    keys = spark.createDataFrame(lookup, "template int, key bigint")
    found_keys = F.array_distinct(F.concat(*map(windows, range(BANDS))))
    # The outer form: for the plain one, Spark puts a filter on these keys below the
    # projections, which would split the whole text anew for each of its shingles.
    candidates = (with_shingles(documents.texts(docs), "text", "found")
                  .select("doc_id", "text", "found", F.explode_outer(found_keys).alias("key"))
                  .join(F.broadcast(keys), "key")
                  .join(F.broadcast(notices.select("template", "license", "telling", "wanted")), "template"))
    share = F.size(F.array_intersect("wanted", "found")) / F.size("wanted")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " "), F.lit(" "))
    told = F.when(share >= containment, F.regexp(plain, F.col("telling")))
    return (candidates.where(told).withColumn("containment", share)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment")))
