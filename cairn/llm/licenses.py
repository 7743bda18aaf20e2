"""Find licence notices by word-pair overlap with templates."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What follows "Licensed under" in a short notice.  A name without its version
# has its own entry, so that it is not taken for one of the versions.
NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache", "the Apache License"),
    *[("Apache-" + v, f"the Apache License, Version {v}") for v in ("1.0", "1.1", "2.0")],
    ("MPL", "the Mozilla Public License"),
    *[("MPL-" + v, f"the Mozilla Public License, version {v}") for v in ("1.0", "1.1", "2.0")],
    *[("EPL-" + v, f"the Eclipse Public License, version {v}") for v in ("1.0", "2.0")],
    *[
        entry
        for short, name, versions in [
            ("GPL", "GNU General Public License", ("1", "2", "3")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
            ("LGPL", "GNU Library General Public License", ("2",)),
            ("AGPL", "GNU Affero General Public License", ("3",)),
        ]
        for entry in [
            (short, f"the {name}"),
            *[(f"{short}-{float(v)}", f"the {name}{mark}{v}") for v in versions for mark in (", version ", " v")],
            *[(f"{short}-{float(v)}", f"the {name} v{v}.0") for v in versions if "." not in v],
        ]
    ],
    *[
        entry
        for code, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for entry in [
            (f"CC-{code}", f"a Creative Commons {name} License"),
            *[
                (f"CC-{code}-{v}", text)
                for v, port in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]
                for text in (f"CC {code} {v}", f"a Creative Commons {name} {v} {port} License")
            ],
        ]
    ],
    ("CC0-1.0", "CC0 1.0 Universal"),
]
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)
GNU_NOTICE = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# Standard notices as their licences recommend them, the short licence texts,
# and the headings by which the long ones begin.
LICENSE_TEMPLATES = [
    *[(license, f"Licensed under {name}.") for license, name in NAMES],
    *[(license, f"This work is licensed under {name}.") for license, name in NAMES],
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("GPL-2.0", GNU_NOTICE.format(what="program", name="General Public", version="2")),
    ("LGPL-2.1", GNU_NOTICE.format(what="library", name="Lesser General Public", version="2.1")),
    ("LGPL-3.0", GNU_NOTICE.format(what="library", name="Lesser General Public", version="3")),
    ("AGPL-3.0", GNU_NOTICE.format(what="program", name="Affero General Public", version="3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
MIN_DICE = 0.8


def normalised(text: Column) -> Column:
    """Lower-case words and numbers joined by single spaces; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(text: Column) -> Column:
    """The neighbouring word pairs of a text over all its lines, each with the ``line`` it begins in."""
    lines = F.split(normalised(text), "\n")
    words = F.flatten(
        F.transform(lines, lambda line, i: F.transform(F.filter(F.split(line, " "), lambda w: w != ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line"))))
    )
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.struct(F.concat(a["word"], F.lit(" "), b["word"]).alias("pair"), a["line"].alias("line")))
    return F.filter(pairs, lambda p: p["pair"].isNotNull())


def telling_words(patterns: list[list[str]], share: float) -> list[str]:
    """Words of which every passage that can match a pattern holds at least one.

    A match lacks at most ``1 - share`` of the pattern's pairs, so it is enough
    that the words occur in more pairs than that.
    """
    chosen: list[str] = []
    for pattern in patterns:
        may_lack = len(pattern) - math.ceil(len(pattern) * share - 1e-9)
        while len(left := [p for p in pattern if not any(word in p.split(" ") for word in chosen)]) >= len(pattern) - may_lack:
            counts = Counter(word for pair in left for word in set(pair.split(" ")))
            chosen.append(max(counts, key=lambda word: (min(len(word), 7), counts[word], word)))
    return chosen


def best_stretches(hits: Column, n: Column, share: float, min_dice: float) -> Column:
    """The best stretch from each start: ``first`` and ``last`` pair, ``dice``, ``shared`` and ``line``.

    ``hits`` are the places of a template's pairs in a document, in order.  One
    counts in a stretch unless the template's number of such pairs is already
    reached there, that is, unless ``back`` lies in the stretch too.
    """
    fewest, most = F.ceil(n * share - 1e-9).cast("int"), F.floor(n / share + 1e-9).cast("int")
    places = F.sequence(F.lit(0), F.greatest(F.size(hits) - 1, F.lit(0)))
    starts = F.filter(places, lambda i: F.get(hits, i + fewest - 1)["pos"] - F.get(hits, i)["pos"] < most)

    def best(i: Column) -> Column:
        first = F.get(hits, i)["pos"]

        def longer(so_far: Column, hit: Column) -> Column:
            shared = so_far["count"] + F.when(hit["back"] < first, 1).otherwise(0)
            dice = 2 * shared / (n + hit["pos"] - first + 1)
            better = dice >= so_far["dice"]
            return F.struct(
                shared.alias("count"),
                F.when(better, dice).otherwise(so_far["dice"]).alias("dice"),
                F.when(better, shared).otherwise(so_far["shared"]).alias("shared"),
                F.when(better, hit["pos"]).otherwise(so_far["last"]).alias("last"),
            )

        none = F.struct(F.lit(0).alias("count"), F.lit(0.0).alias("dice"), F.lit(0).alias("shared"), F.lit(-1).alias("last"))
        found = F.aggregate(F.slice(hits, i + 1, most), none, longer)
        return F.struct(found.alias("best"), first.alias("first"), F.get(hits, i)["line"].alias("line"))

    return F.filter(F.transform(starts, best), lambda s: s["best"]["dice"] >= min_dice)


def best_apart(found: Column) -> Column:
    """Of stretches sorted best first, those that no better one taken before overlaps."""

    def take(taken: Column, one: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["first"] <= one["last"] + 1) & (one["first"] <= t["last"] + 1))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(one)))

    return F.aggregate(found, F.slice(found, 1, 0), take)


def license_matches(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text", min_dice: float = MIN_DICE
) -> DataFrame:
    """Passages of ``docs`` whose word pairs match a licence template.

    ``templates`` has ``license`` and ``text``.  A passage is any stretch of
    consecutive words, within a line or over several.  It matches a template
    when the Dice coefficient of their word pairs (repeats count) is at least
    ``min_dice`` (above 0).  Of matches that overlap, the best counts, and of
    equally good ones that with more shared pairs.  Returns one row per match:
    ``doc_id``, ``line`` (where it begins, from 1; 0 if it is the whole of a
    text of several lines), ``license`` and ``dice``.
    Null and empty texts match nothing; equal rows each report their own
    matches; other columns are ignored.

    Only documents with one of a few telling words are split into word pairs,
    and only pairs that occur in a template are compared further.
    """
    share = min_dice / (2 - min_dice)
    known = [(r["license"], r["pattern"]) for r in templates.select("license", word_pairs(F.col("text"))["pair"].alias("pattern")).collect() if r["pattern"]]
    counted = [(pair, no, license, len(pattern), times) for no, (license, pattern) in enumerate(known) for pair, times in Counter(pattern).items()]
    patterns = docs.sparkSession.createDataFrame(counted, "pair string, template int, license string, n int, times int")
    words = telling_words([pattern for _, pattern in known], share)
    lower = F.lower(F.col(text))
    # Short words are parts of many others.
    short = "|".join(word for word in words if len(word) < 4)
    whole_word = [F.regexp_like(lower, F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{short})(?![\p{{L}}\p{{N}}])"))] if short else []
    likely = docs.filter(reduce(or_, [*[F.contains(lower, F.lit(word)) for word in words if len(word) >= 4], *whole_word], F.lit(False)))
    split = likely.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.regexp_like(F.col(text), F.lit("\n")).alias("lines"), word_pairs(F.col(text)).alias("pairs")
    )
    pairs = split.select("row", "doc_id", "lines", F.size("pairs").alias("total"), F.posexplode("pairs").alias("pos", "at"))
    hits = pairs.select("row", "doc_id", "lines", "total", "pos", "at.pair", "at.line").join(F.broadcast(patterns), "pair").repartition("row")
    before = Window.partitionBy("row", "template", "pair").orderBy("pos").rowsBetween(-max([c[-1] for c in counted], default=1), -1)
    recent = hits.withColumn("recent", F.collect_list("pos").over(before))
    back = F.coalesce(F.get("recent", F.size("recent") - F.col("times")), F.lit(-1))
    document = ["row", "doc_id", "lines", "total"]
    placed = recent.groupBy(*document, "template", "license", "n").agg(F.sort_array(F.collect_list(F.struct("pos", back.alias("back"), "line"))).alias("hits"))
    found = placed.select(*document, "license", F.explode(best_stretches(F.col("hits"), F.col("n"), share, min_dice)).alias("s"))
    stretches = found.select(*document, "license", "s.first", "s.line", "s.best.last", "s.best.dice", "s.best.shared")
    # Stretches that overlap, directly or over others, are judged together.
    in_order = Window.partitionBy("row").orderBy("first", "last", "license", "dice", "shared")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("apart", F.when(F.col("first") > reached + 1, 1).otherwise(0))
    passages = apart.withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("dice")).alias("loss"), (-F.col("shared")).alias("few"), "first", "license", "last", "line")))
    best = passages.groupBy(*document, "passage").agg(ranked.alias("found")).select(*document, F.explode(best_apart(F.col("found"))).alias("m"))
    whole = F.col("lines") & (F.col("m.first") == 0) & (F.col("m.last") == F.col("total") - 1)
    return best.select("doc_id", F.when(whole, 0).otherwise(F.col("m.line")).alias("line"), "m.license", (-F.col("m.loss")).alias("dice"))
