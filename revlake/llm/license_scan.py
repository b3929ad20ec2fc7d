"""Which documents carry a known license notice.

Texts become words (runs of letters and digits, lower case) and five-word shingles,
and are covered by overlapping windows whose length follows that of the notices
looked for. Windows and notices have a MinHash in each of ``BANDS`` bands. A window
that shares one with a notice is compared with it in full: the notice is found where at
least ``CONTAINED`` of its shingles are in the window.

Notices of related licenses differ in a few words, so several can be found at one place. Each
is laid over the text where its own shingles are, and only the one with the most words in
common stays. Where licenses share a notice word for word, or as many words of theirs are
there, the text can't tell them apart and all are named together, as "A or B".

A window holding 80% of a notice shares more than a quarter of all their shingles with
it, so all bands miss it with a chance below 0.75 ** BANDS, about one in 100 million.

A window can only share a notice's MinHash if it holds the very shingle that gave it.
These shingles are few and known beforehand, so MinHashes are computed just for windows
that hold one; all others could match in no band.

Everything is DataFrame functions. Null and empty texts carry no notice; a notice that
occurs twice in a document gives one row; empty tables give no rows; further columns
are ignored.

Notices under five words are one shingle of their own length. Windows of that length are
made where a text has the same words, so these notices are found when they stand there whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.storage import stored

WORDS = 5
BANDS = 64
CONTAINED = 0.8

#: Common license notices as their publishers word them, by SPDX identifier or reference.
NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause or BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("ECL-2.0", 'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in '
                "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version"),
    ("MIT", "Released under the MIT License"),
    ("MIT or MIT-0 or X11", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Licenses whose notices differ from those of GPL-3.0 in name and version only.
GNU = [("AGPL-3.0", "Affero General", "3"), ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("LGPL-2.0", "Library General", "2"),
       ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3")]
GNU_NOTICES = [
    "This work is licensed under the GNU {} Public License, version {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version",
]
NOTICES += [(license, text.format(name, version)) for license, name, version in GNU for text in GNU_NOTICES]
#: Licenses that files name by an SPDX tag.
TAGGED = ["AGPL-3.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "GPL-3.0", "MIT", "MPL-2.0"]
NOTICES += [(license, f"SPDX-License-Identifier: {license}") for license in TAGGED]


def once(value: Column) -> Column:
    """``value``, held as a column: the optimizer neither copies nor moves expressions tied to the task.

    Without this, a filter on a column built from ``value`` would repeat it for every
    element of an array.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def with_words(rows: DataFrame) -> DataFrame:
    """Add ``words``, the words of a text in order."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    return rows.withColumn("words", once(words))


def shingle(first: Column, i: Column, width: int) -> Column:
    """The hash of ``width`` words from ``first``, the word at ``i``."""
    return F.xxhash64(first, *[F.get("words", i + k) for k in range(1, width)])


def shingles_of(width: int) -> Column:
    """The hashes of all runs of ``width`` words."""
    return F.transform(F.slice("words", 1, F.greatest(F.size("words") - width + 1, F.lit(0))), lambda first, i: shingle(first, i, width))


def with_shingles(rows: DataFrame) -> DataFrame:
    """Add ``shingles``, the hashes of a text's five-word shingles in order."""
    return with_words(rows).withColumn("shingles", once(shingles_of(WORDS))).drop("words")


def min_hashes(shingles: Column) -> Column:
    """The smallest hash of a set in each band, with the shingle that gave it."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.array_min(
        F.transform(shingles, lambda x: F.struct(F.xxhash64(x, band).alias("hash"), x.alias("shingle")))))


def scan_licenses(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Documents (doc_id, text) in which a notice (license, text) was found.

    One row for each document and license: ``doc_id``, ``license``, ``containment`` (share
    of the notice's shingles) and ``first_word`` (where the first such notice begins).
    """
    width = F.least(F.size("words"), F.lit(WORDS))
    known = (with_words(notices.select("license", "text")).where(F.get("words", F.lit(0)) != "").withColumn("width", width)
             .withColumn("shingles", F.coalesce(*[F.when(F.col("width") == n, shingles_of(n)) for n in range(1, WORDS + 1)]))
             .select("license", "width", F.get("words", F.lit(0)).alias("first"), "shingles", F.array_distinct("shingles").alias("notice"))
             .withColumn("span", F.pow(2, F.ceil(F.log2(F.size("notice")))).cast("int"))
             .withColumn("bands", min_hashes(F.col("notice"))))
    known = stored(known, "notices")
    # As many at most as there are notices and bands.
    long = known.where(F.col("width") == WORDS)
    tell_tale = [r[0] for r in long.select(F.explode("bands.shingle")).distinct().collect()]
    spans = sorted(r[0] for r in long.select("span").distinct().collect())
    short = known.where(F.col("width") < WORDS).select("width", "first", F.col("notice")[0].alias("shingle")).collect()
    if not spans:
        spans, tell_tale = [1], []

    def windows(span: int) -> Column:
        """All windows of one length that hold a tell-tale shingle."""
        stride = max(1, span // 2)
        length = span + stride - 1
        number = lambda at: F.sequence(F.greatest(F.lit(0), F.ceil((at - length + 1) / stride)).cast("int"),
                                       F.floor(at / stride).cast("int"))
        return F.transform(F.array_distinct(F.flatten(F.transform("hits", number))), lambda n: F.struct(
            F.lit(WORDS).alias("width"), F.lit(span).alias("span"), (n * stride).alias("first_word"),
            F.slice("shingles", n * stride + 1, length).alias("window")))

    def short_windows(width: int) -> Column:
        """The places of all notices of so few words."""
        firsts, whole = ({r[k] for r in short if r.width == width} for k in ("first", "shingle"))
        found = lambda word, i: F.when(word.isin(firsts) & shingle(word, i, width).isin(whole), F.struct(
            F.lit(width).alias("width"), F.lit(1).alias("span"), i.alias("first_word"), F.array(shingle(word, i, width)).alias("window")))
        return F.filter(F.transform("words", found), lambda x: x.isNotNull())

    no_windows = F.array().cast("array<struct<width:int,span:int,first_word:int,window:array<bigint>>>")
    brief = F.concat(no_windows, *map(short_windows, sorted({r.width for r in short})))
    hits = F.filter(F.transform("shingles", lambda x, i: F.when(x.isin(tell_tale), i)), lambda i: i.isNotNull())
    near = (with_words(documents.select("doc_id", "text")).withColumn("shingles", once(shingles_of(WORDS)))
            .select("doc_id", "shingles", once(hits).alias("hits"), once(brief).alias("brief"))
            .where((F.size("hits") > 0) | (F.size("brief") > 0))
            .select("doc_id", once(F.concat("brief", *map(windows, spans))).alias("w"))
            .select("doc_id", F.explode("w").alias("w")).select("doc_id", "w.*"))
    banded = near.select("*", once(min_hashes(F.col("window"))["hash"]).alias("hashes")).select(
        "doc_id", "width", "span", "first_word", "window", F.posexplode("hashes").alias("band", "hash"))
    of_notice = known.select("license", "shingles", "notice", "width", "span", F.posexplode("bands.hash").alias("band", "hash"))
    share = lambda part: F.size(F.array_intersect(part, "notice")) / F.size("notice")
    matched = (banded.join(of_notice, ["width", "span", "band", "hash"]).where(share(F.col("window")) >= CONTAINED)
               .dropDuplicates(["doc_id", "width", "span", "first_word", "license", "notice"]))
    return best_at_each_place(matched, share)


def best_at_each_place(matched: DataFrame, share: Callable[[Column], Column]) -> DataFrame:
    """Of the notices found in windows, those that fit their place in the text best."""
    size = F.size("shingles")
    # Where the notice would begin, by each shingle that it has in common with the window.
    begins = F.array_distinct(F.filter(F.transform("window", lambda x, i: F.when(
        F.array_contains("shingles", x), F.greatest(i - F.array_position("shingles", x).cast("int") + 1, F.lit(0)))), lambda i: i.isNotNull()))
    # A quarter more, for words put in between.
    part = F.slice("window", F.col("begin") + 1, size + F.ceil(size / 4).cast("int"))
    laid = matched.withColumn("begin", F.explode(begins)).withColumn("containment", share(part))
    start, words = F.col("first_word") + F.col("begin"), size + F.col("width") - 1
    fit = F.struct((F.round(F.col("containment") * F.size("notice")).cast("int") + F.col("width") - 1).alias("words"), "containment")
    places = laid.where(F.col("containment") >= CONTAINED).select("doc_id", F.struct(
        fit.alias("fit"), "license", start.alias("start"), (start + F.floor(words / 2)).cast("int").alias("middle")).alias("m"),
        F.sequence(start, start + words - 1).alias("words")).select("doc_id", "m", F.explode("words").alias("word"))
    best = places.groupBy("doc_id", "word").agg(F.collect_set("m").alias("all")).withColumn(
        "best", F.filter("all", lambda m: m["fit"] == F.array_max("all.fit")))
    names = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform("best.license", lambda x: F.split(x, " or "))))), " or ")
    return (best.where(F.exists("best", lambda m: m["middle"] == F.col("word")))
            .groupBy("doc_id", names.alias("license"))
            .agg(F.max(F.array_max("best.fit.containment")).alias("containment"), F.min(F.array_min("best.start")).alias("first_word")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents of the corpus."""
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), notices)
