"""Licence notices in documents, by likeness to templates.

Each paragraph is normalised to lower-case words and compared with licence templates by the
Dice coefficient of their word bigrams: twice the number they share, over the sum of both. The
coefficient cannot reach the threshold unless the sizes are close, so a template is only
tried on paragraphs within its size bounds. All of it is one pass of built-in
column expressions over the documents; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIKENESS = 0.7

# Notices by which texts commonly state their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
}


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, normalised as :func:`bigrams` does."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def bigrams(words: Column) -> Column:
    """Distinct word bigrams of an array of words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b),
    ))


def _words(paragraph: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(paragraph), "[^a-z0-9]+", " ")), " ")


def best_template(paragraph: Column, templates: Mapping[str, str], likeness: float) -> Column:
    """Struct of ``score`` and ``license`` of the most alike template, NULL under the threshold."""
    named = {name: template_bigrams(t) for name, t in templates.items()}
    pruned = lambda found: F.greatest(*[
        F.when(
            # 2 * min(sizes) / (sum of sizes) bounds the coefficient.
            F.size(found).between(int(len(t) * likeness / (2 - likeness)), int(len(t) * (2 - likeness) / likeness) + 1),
            F.struct(
                (2 * F.size(F.array_intersect(found, F.array(*map(F.lit, t)))) / (F.size(found) + len(t))).alias("score"),
                F.lit(name).alias("license"),
            ),
        ) for name, t in named.items()
    ], F.lit(None).cast("struct<score:double,license:string>"))
    best = F.transform(F.array(bigrams(_words(paragraph))), pruned)[0]
    return F.transform(F.array(best), lambda b: F.when(b["score"] >= likeness, b))[0]


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES, likeness: float = LIKENESS,
) -> DataFrame:
    """Per row of ``docs``: its id and ``licenses``, an array of (``paragraph``, ``license``, ``score``).

    ``paragraph`` counts lines from 0. Only lines whose length in characters is within reach of some template are
    split into words. Texts without a notice, NULL and empty ones have an empty array. Equally
    alike templates go to the name that sorts last. Repeated rows stay; an empty table gives an empty result."""
    longest = 2 * max(len(t) for t in templates.values()) * (2 - likeness) / likeness
    shortest = min(len(" ".join(template_bigrams(t))) for t in templates.values()) / 4
    lines = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    near = F.filter(lines, lambda p: F.length(p["x"]).between(int(shortest), int(longest)))
    found = F.transform(near, lambda p: F.struct(p["i"].alias("i"), best_template(p["x"], templates, likeness).alias("b")))
    return docs.select(F.col(id_col), F.transform(
        F.filter(found, lambda p: p["b"].isNotNull()),
        lambda p: F.struct(p["i"].alias("paragraph"), p["b"]["license"].alias("license"), p["b"]["score"].alias("score")),
    ).alias("licenses"))
