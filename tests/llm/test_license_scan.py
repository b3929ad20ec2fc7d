"""License notices: found where planted, whole or slightly changed, and nowhere else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revlake.llm.license_scan import NOTICES, scan_licenses, with_shingles


def test_shingles_are_hashes_of_five_words(spark):
    rows = spark.createDataFrame([(1, " A b, c-d e\nf!"), (2, "a b c d"), (3, ""), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.shingles for r in with_shingles(rows).collect()}
    want = spark.range(1).select(*[F.xxhash64(*map(F.lit, x)) for x in ("abcde", "bcdef")]).first()
    assert found == {1: list(want), 2: [], 3: [], 4: None}


def test_notices(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice("abcdefg") + str(rng.randrange(99)) for _ in range(n))
    rows, want = [(1000, None), (1001, ""), (1002, "licensed under"), (1003, filler(20_000))], set()
    for k in range(150):
        license, text = NOTICES[k % len(NOTICES)]
        words = text.split()
        if k % 3 == 1 and len(words) > 25:
            words[0] = words[-1] = "changed"
        rows.append((k, f"{filler(rng.randrange(300))} {' '.join(words).upper() if k % 2 else ' '.join(words)}\n{filler(rng.randrange(9))}"))
        want.add((k, license))
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, license string, span int")
    notices = spark.createDataFrame([*NOTICES, ("none", None), ("short", "four words are few")], "license string, text string")
    found = scan_licenses(frame.repartition(4), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    assert all(0.8 <= r.containment <= 1 for r in found)


def test_notices_under_five_words(spark):
    rows = [(1, "Some text. All rights reserved."), (2, "// SPDX-License-Identifier: MIT"), (3, "all rights are reserved"), (4, "All rights")]
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "LicenseRef-All-Rights-Reserved", 2), (2, "MIT", 0)}


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    texts = {gnu.format("General", 2): {"GPL-2.0"}, gnu.format("General", 3): {"GPL-3.0"}, gnu.format("Affero General", 3): {"AGPL-3.0"},
             gnu.format("Lesser General", 3): {"LGPL-3.0"}, gnu.format("Lesser General", "2.1"): {"LGPL-2.1"},
             "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"}, bsd: {"BSD-2-Clause or BSD-3-Clause"},
             gnu.format("General", 2) + " " + gnu.format("Affero General", 3): {"GPL-2.0", "AGPL-3.0"},
             "SPDX-License-Identifier: MIT-0": {"MIT-0"}, "All rights reserved. " + bsd: {"LicenseRef-All-Rights-Reserved", "BSD-2-Clause or BSD-3-Clause"}}
    rows = spark.createDataFrame([(k, f"some words before {text} and after") for k, text in enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(rows, spark.createDataFrame(NOTICES, "license string, text string")).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(texts))] == list(texts.values())
    assert {r.first_word for r in found if r.doc_id < 7} == {3}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, license string, text string")
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    assert scan_licenses(none, notices).count() == 0
    assert scan_licenses(notices.withColumn("doc_id", F.lit(1)), none).count() == 0
