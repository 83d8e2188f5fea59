"""License notices in text, found by MinHash over overlapping windows.

Texts are read as lower-case words of letters, digits and dots.  A window of
eight words starts at every fourth word of a text and at every word of a
template, so a notice of five words or more lies in some window of the text,
and a passage of a longer one equals a window of its template.  Windows are
compared by 32 bands of one minimum each: two windows that share a quarter of
their shingles meet in a band but for a chance of one in ten thousand.  A
template found this way is reported if the text holds four fifths of its
five-word shingles.  A template of fewer words is one shingle of its own length,
which the text must hold.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_side, whole_text
from ratewise.session import checkpointed

SHINGLE_WORDS, WINDOW_WORDS, STRIDE = 5, 8, 4
BANDS = 32
# Too frequent in any text, or inside other words, to tell that it may hold a notice.
COMMON_WORDS = {"mpl", "the", "under", "version"}
NOT_WORD = r"[^a-z0-9.]+|\.(?![a-z0-9])"

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices(version: str) -> list[str]:
    """Notices of one version of the GNU General Public License.

    Short ones have eight words at most, so that all their shingles must be
    there and another version or a sister license doesn't pass for this one.
    """
    forms = [f"version {version}", f"version {version}.0", f"v{version}", f"v{version}.0", f"{version}.0"]
    header = "terms of the GNU General Public License as published by the Free Software Foundation"
    return [*[f"{start} the GNU General Public License {form}" for form in forms for start in ("under", "of")],
            *[f"under {the}{name} {form}" for form in forms for the in ("", "the ") for name in ("GPL", "GNU GPL")],
            *[f"under {the}{name}v{version}" for the in ("", "the ") for name in ("GPL", "GNU GPL")],
            f"License-Identifier: GPL-{version}.0",
            f"{header}, either version {version} of the License", f"{header}, version {version} of the License"]


# Notices as licenses and their users word them: short forms, the header of source
# files, and for the license's own text its title or first passage.  A license is
# reported if a text holds any of its notices.
TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "MIT": ["under the MIT License", "under MIT License", "under an MIT license", "licensed under MIT",
            "terms of the MIT License", "The MIT License (MIT)", "License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "Apache-2.0": ["under the Apache License, Version 2.0", "of the Apache License, Version 2.0",
                   "under the Apache License 2.0", "under the Apache License v2.0", "under Apache License 2.0",
                   "under the Apache 2.0", "under Apache 2.0", "License-Identifier: Apache-2.0",
                   "www.apache.org/licenses/LICENSE-2.0", "Apache License Version 2.0, January 2004"],
    "GPL-2.0": [*gnu_notices("2"), "Version 2, June 1991 Copyright (C) 1989, 1991"],
    "GPL-3.0": [*gnu_notices("3"), "GNU General Public License Version 3, 29 June"],
    # Of any version.
    "GPL text": "it under the terms of the GNU General Public License as published by the Free Software "
                "Foundation",
    "LGPL": ["under the GNU Lesser General Public License", "terms of the GNU Lesser General Public License",
             "under the GNU Library General Public License", "terms of the GNU Library General Public License",
             "under the LGPL", "under LGPL", "under the GNU LGPL", "under the LGPLv2.1", "under the LGPLv3",
             "under LGPLv2.1", "under LGPLv3", "License-Identifier: LGPL",
             "GNU Lesser General Public License Version 2.1, February", "GNU Lesser General Public License Version 3, 29"],
    "AGPL-3.0": ["under the GNU Affero General Public License", "terms of the GNU Affero General Public License",
                 "under the AGPL", "under AGPL", "under the GNU AGPL", "under the AGPLv3", "under AGPLv3",
                 "under the GNU AGPLv3", "License-Identifier: AGPL",
                 "GNU Affero General Public License Version 3, 19"],
    "MPL": ["under the Mozilla Public License", "terms of the Mozilla Public License",
            "subject to the Mozilla Public License", "under the MPL license", "MPL 2.0", "MPL v2.0", "MPLv2", "MPL 1.1",
            "License-Identifier: MPL", "Mozilla Public License Version 2.0 1. Definitions",
            "Mozilla Public License Version 1.1 1. Definitions"],
    "BSD": ["under the BSD License", "under a BSD license", "under BSD license", "terms of the BSD License",
            "BSD-style license", "3-Clause BSD License", "2-Clause BSD License", "BSD 3-Clause", "BSD 2-Clause",
            "under the new BSD license", "under the simplified BSD license", "License-Identifier: BSD",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "ISC": ["under the ISC License", "under ISC License", "terms of the ISC License", "License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies"],
    "Unlicense": ["under the Unlicense", "under the Unlicense license", "License-Identifier: Unlicense",
                  "This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["under CC0", "under the CC0", "CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version}",
                               f"creativecommons.org/licenses/{kind}/{version}"]
       for kind, name in CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")},
}


def template_words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def listed_notices(templates: dict[str, str | list[str]]) -> list[tuple[str, str]]:
    """Each license with each of its notices."""
    return [(name, text) for name, texts in templates.items()
            for text in ([texts] if isinstance(texts, str) else texts)]


def telling_words(templates: list[str], percent: int) -> list[str]:
    """Words of which each text with enough of a template's shingles has at least one.

    For each template, its longest words, common ones last, are taken until the shingles without
    any of them are fewer than ``percent`` of all.
    """
    found: set[str] = set()
    for text in templates:
        words = template_words(text)
        shingles = {tuple(words[i:i + SHINGLE_WORDS])
                    for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
        while 100 * sum(not found & set(s) for s in shingles) >= percent * len(shingles):
            missing = Counter(w for s in shingles if not found & set(s) for w in set(s))
            found.add(max(missing, key=lambda w: (w not in COMMON_WORDS, len(w), missing[w], w)))
    return sorted(found)


def shingle_hashes(words: str, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of the shingles of ``length`` words in order; a shorter text is one shingle."""
    last = F.greatest(F.size(words) - length, F.lit(0))
    return F.transform(F.sequence(F.lit(1), last + 1),
                       lambda i: F.xxhash64(F.slice(words, i, length)))


def short_shingles(words: str, templates: list[str]) -> Column:
    """The distinct hashes of those of the text's shingles that equal a template of under five words."""
    found = F.array().cast("array<bigint>")
    short = [t for t in map(template_words, templates) if len(t) < SHINGLE_WORDS]
    for length in sorted({len(t) for t in short}):
        known = F.array(*[F.xxhash64(F.array(*map(F.lit, t))) for t in short if len(t) == length])
        found = F.concat(found, F.array_intersect(shingle_hashes(words, length), known))
    return found


def window_bands(shingles: str, stride: int) -> Column:
    """The distinct band keys of all windows that start at every ``stride``-th shingle."""
    held = WINDOW_WORDS - SHINGLE_WORDS + 1
    starts = F.sequence(F.lit(1), F.size(shingles), F.lit(stride))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(band, F.array_min(
            F.transform(F.slice(shingles, i, held), lambda s: F.xxhash64(s, band))))))))


def find_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None,
                  percent: int = 80) -> DataFrame:
    """``doc_id, license, share`` for each license of which a text of ``docs(doc_id, text)`` holds a notice.

    ``share`` is the part of the notice's shingles found, of the notice with
    the largest part.  ``templates`` has one or several notices by license.  Texts without a
    notice, null texts among them, have no row; a repeated row gives its
    matches again.  Other columns are ignored.
    """
    notices = listed_notices(templates or TEMPLATES)
    wordings = [text for _, text in notices]
    spark = docs.sparkSession
    words = F.filter(F.split(F.lower("text"), NOT_WORD), lambda w: w != "")
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)],
                                  "notice int, license string, text string").select(
        "notice", "license", words.alias("words")).withColumn("shingles", shingle_hashes("words"))
    known = known.select("notice", "license", F.array_distinct("shingles").alias("template"),
                         F.when(F.size("words") < SHINGLE_WORDS, F.col("shingles"))
                         .otherwise(window_bands("shingles", 1)).alias("bands"))
    keys = known.select("notice", F.explode("bands").alias("band"))

    lower = F.lower(whole_text())
    any_word = F.lit(False)
    for word in telling_words(wordings, percent):
        any_word = any_word | lower.contains(word)
    texts = docs.where(any_word).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    texts = texts.select("doc_id", "row", words.alias("words")).where(F.size("words") > 0)
    texts = checkpointed(texts.select("doc_id", "row", shingle_hashes("words").alias("shingles"),
                                      short_shingles("words", wordings).alias("short")),
                         "license-shingles")
    bands = F.concat(window_bands("shingles", STRIDE), "short")
    met = (texts.select("row", F.explode(bands).alias("band"))
           .join(small_side(keys), "band").select("row", "notice").distinct())
    share = F.size(F.array_intersect("template", F.concat("shingles", "short"))) / F.size("template")
    held = (texts.join(met, "row").join(small_side(known.select("notice", "license", "template")), "notice")
            .select("row", "doc_id", "license", share.alias("share")).where(F.col("share") * 100 >= percent))
    return (held.groupBy("row", "doc_id", "license").agg(F.max("share").alias("share"))
            .select("doc_id", "license", "share"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the corpus."""
    return find_licenses(read_documents(spark, data_dir))
