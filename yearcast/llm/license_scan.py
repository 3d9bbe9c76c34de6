"""Find licence notices in texts: MinHash bands over text windows, then exact containment.

Texts and notices become rows of words (letters a-z and digits, in lower case) and five-word shingles.  A text
is cut into windows of eight words that overlap by four, so every shingle lies whole in one
window.  Notices are indexed by windows at every offset.  A window and a notice window that agree
in one of 24 minima are a candidate; with one shingle of four in common that already happens with
probability 1 - 0.75^24 = 99.9%, and always for a verbatim notice that fills a window wherever the windows begin.
Shorter notices are indexed by their shingles too, so that any shingle in common makes a candidate.  A candidate
counts if the text around the window holds at least three quarters of the notice's shingles, among them one
that no other licence's notices have if there are any.  A notice of up to eight shingles must be there whole,
since one word of it may name another version or a relative of the licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.storage import saved

SHINGLE, WINDOW, BANDS = 5, 4, 24

#: Names of licences as short notices use them.
NAMES = {
    "MIT": ["the MIT License", "an MIT license", "the terms of the MIT License"],
    "ISC": ["the ISC License", "an ISC license"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license", "Apache 2.0", "Apache-2.0"],
    "BSD": ["the BSD License", "a BSD-style license"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0", "MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Unlicense": ["the terms of the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal license", "the Creative Commons Zero license"],
}
for _id, _name, _short, _versions in (
    ("GPL", "GNU General Public License", "GPL", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3.0",)),
):
    for _v in _versions:
        _n = _v.removesuffix(".0")
        NAMES[f"{_id}-{_v}"] = [f"the {_name}, version {_n}", f"the {_name} v{_n}", f"the {_name} {_v}", f"version {_n} of the {_name}", f"the GNU {_short} v{_n}", f"the GNU {_short} version {_n}", f"the {_short}v{_n} license", f"{_short} {_v}"]
for _id, _name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    NAMES[f"CC-{_id}-4.0"] = [f"CC {_id} 4.0", f"a CC {_id} 4.0", f"the CC {_id} 4.0", f"a Creative Commons {_name} 4.0", f"the Creative Commons {_name} 4.0", f"Creative Commons {_name} 4.0"]
    NAMES[f"CC-{_id}-3.0"] = [f"CC {_id} 3.0", f"a CC {_id} 3.0", f"the CC {_id} 3.0", f"a Creative Commons {_name} 3.0", f"the Creative Commons {_name} 3.0", f"Creative Commons {_name} 3.0"]

#: Passages of the licences' texts and of the longer notices that they ask for.
PASSAGES = [
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]


def _short_notices() -> list[tuple[str, str]]:
    """Every licence's names after the usual verbs, and its SPDX line, where that has enough words."""
    said = [(key, f"{verb} under {name}") for key, names in NAMES.items() for name in names for verb in ("Licensed", "Released", "Distributed", "Published", "Available")]
    said += [(key, f"SPDX-License-Identifier: {key}") for key in NAMES]
    return [(key, text) for key, text in said if len(re.findall("[A-Za-z0-9]+", text)) >= SHINGLE]


#: Notices as works carry them, by licence; several notices may name the same one.
NOTICES = PASSAGES + list(dict.fromkeys(_short_notices()))


def _words(text: Column) -> Column:
    """The words of a text; a separator at either end leaves no empty word."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^a-z0-9]+|[^a-z0-9]+$", ""), "[^a-z0-9]+")


def _shingles(words: str) -> Column:
    """Hashes of every run of five words of the array column ``words``."""
    last = F.size(words) - SHINGLE + 1
    return F.transform(F.slice(words, 1, F.greatest(last, F.lit(0))), lambda w, i: F.xxhash64(w, *(F.get(F.col(words), i + k) for k in range(1, SHINGLE))))


def _once(value: Column, name: str) -> Column:
    """``value`` as a generated column.  The optimizer would copy a plain one into every lambda that uses it,
    and split the text anew for each of its words."""
    return F.inline(F.array(F.struct(value.alias(name))))


def _bands(shingles: Column) -> Column:
    """The window's minimum under each of the hash functions, with the function's number."""
    return F.array(*(F.struct(F.lit(k).alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(k)))).alias("low")) for k in range(BANDS)))


def _singles(shingles: Column) -> Column:
    """The shingles themselves, in the form of one more band."""
    return F.transform(shingles, lambda s: F.struct(F.lit(BANDS).alias("band"), s.alias("low")))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_containment: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, license, containment, word)``: each licence that a text has a notice of.

    ``containment`` is the largest share of a notice's shingles found together, ``word`` the number (from 0) of the word
    near which the first such notice begins.  Texts without notices, null and empty texts give no row; rows of
    equal ids are reported together.  Notices must have five words at least and are few enough to be
    sent to every task.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, license string, t string")
    known = known.select("notice", "license", _once(_words(F.col("t")), "w")).select("notice", "license", _once(_shingles("w"), "s")).withColumn("own", F.array_distinct("s"))
    users: dict[int, set[str]] = {}
    for name, own in known.select("license", "own").collect():
        for s in own:
            users.setdefault(s, set()).add(name)
    wanted, shared = sorted(users), sorted(s for s, names in users.items() if len(names) > 1)
    known = saved(known.withColumn("telling", F.filter("own", lambda s: ~s.isin(shared))), "license-notices")
    offsets = F.sequence(F.lit(1), F.greatest(F.size("s") - WINDOW + 1, F.lit(1)))
    index = known.select("notice", F.explode(offsets).alias("at"), "s").select("notice", F.inline(_bands(F.slice("s", F.col("at"), WINDOW))))
    short = known.where(F.size("s") < 2 * WINDOW - 1).select("notice", F.inline(_singles(F.col("s"))))
    index = index.unionByName(short).distinct()

    # A window can only agree with a notice in a minimum if it has one of the notices' shingles.
    words = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), _once(_words(F.col(text_col)), "w"))
    texts = words.select("_id", _once(_shingles("w"), "s")).where(F.exists("s", lambda s: s.isin(wanted)))
    texts = saved(texts, "license-texts")
    places = F.array_distinct(F.filter(F.transform("s", lambda s, i: F.when(s.isin(wanted), F.floor(i / WINDOW).cast("int"))), lambda w: w.isNotNull()))
    windows = texts.select("_id", "s", F.explode(places).alias("window"))
    inside = F.slice("s", F.col("window") * WINDOW + 1, WINDOW)
    found = windows.select("_id", "s", "window", F.explode(F.concat(_bands(inside), _singles(inside))).alias("b"))
    pairs = found.join(F.broadcast(index), (F.col("b.band") == F.col("band")) & (F.col("b.low") == F.col("low")))
    pairs = pairs.select("_id", "s", "window", "notice")
    checked = pairs.join(F.broadcast(known.select("notice", "license", "own", "telling")), "notice")
    first = F.greatest(F.col("window") * WINDOW + 1 - F.size("own"), F.lit(1))
    near = F.slice("s", first, 2 * F.size("own") + WINDOW)
    share = F.size(F.array_intersect(near, "own")) / F.size("own")
    checked = checked.where((F.size("telling") == 0) | F.arrays_overlap(near, "telling"))
    return checked.select("_id", "license", "window", "own", share.alias("share")).where(F.col("share") >= F.when(F.size("own") <= 2 * WINDOW, 1.0).otherwise(min_containment)).groupBy("_id", "license").agg(F.max("share").alias("containment"), (F.min("window") * WINDOW).cast("int").alias("word")).withColumnRenamed("_id", id_col)
