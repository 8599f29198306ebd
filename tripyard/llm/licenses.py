"""Find the licence of every file of a source tree.

Notices in files are compared with licence texts by TF-IDF cosine.  Files without a notice take
the licence of the nearest folder above them that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import slices

_GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation; either version {} of the License")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met "

#: Common notices and opening lines of public licences, by SPDX id.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU.format("program", "", "2"),
    ],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU.format("library", "Lesser ", "2.1")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU.format("library", "Lesser ", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU.format("program", "Affero ", "3")],
    "BSD-2-Clause": [_BSD + "2 clause", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [_BSD + "3 clause", "Licensed under the BSD 3-Clause License."],
    "BSD-4-Clause": [_BSD + "4 clause", "Licensed under the BSD 4-Clause License."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "Released under the ISC License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0.", "Creative Commons Attribution-ShareAlike 3.0 Unported"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-3.0": ["Licensed under CC BY 3.0.", "Creative Commons Attribution 3.0 Unported"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"],
    "CC0-1.0": ["Released under CC0 1.0.", "Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "Zlib": [
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
    "EPL-2.0": [
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
}

NOTICE = r"(?i)licen[cs]|creative commons|permission is hereby|permission to use|redistribut|free software|public domain|\bcc0\b"
#: Licence of a licence file that no template resembles.
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: What tells related licences apart, besides their numbers.
KINDS = [re.compile(x) for x in (r"gnu general public|\bgpl", r"lesser|library general|\blgpl", r"affero|\bagpl", r"share ?alike|\bsa\b",
                                 r"non ?commercial|\bnc\b", r"no ?deriv|\bnd\b")]
NUMBER = re.compile(r"\b(?:[al]?gpl)?v?([0-9](?:\.[0-9])?)(?![0-9.])\b")


def traits(text: str) -> tuple[tuple[bool, ...], set[float]]:
    """Which of ``KINDS`` a notice speaks of, and its version and clause numbers."""
    plain = " ".join(TERM.findall(text.lower()))
    return tuple(bool(k.search(plain)) for k in KINDS), {float(n) for n in NUMBER.findall(plain)}


class Templates:
    """Unit TF-IDF vectors of licence texts, held sparsely by term."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names = [name for name, notices in texts.items() for _ in notices]
        self.traits = [traits(t) for notices in texts.values() for t in notices]
        terms = [Counter(TERM.findall(t.lower())) for notices in texts.values() for t in notices]
        seen = Counter(t for found in terms for t in found)
        self.idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in seen.items()}
        self.unseen = math.log(1 + len(terms)) + 1
        self.weights: dict[str, list[tuple[int, float]]] = {}
        for i, found in enumerate(terms):
            norm = math.sqrt(sum((n * self.idf[t]) ** 2 for t, n in found.items()))
            for t, n in found.items():
                self.weights.setdefault(t, []).append((i, n * self.idf[t] / norm))

    def nearest(self, text: str) -> tuple[str, float]:
        """Licence with the highest cosine to a notice, and that cosine.  Only licences of the
        same kind count whose numbers the notice has."""
        terms = Counter(TERM.findall(text.lower()))
        cosine, norm = np.zeros(len(self.names)), 0.0
        for t, n in terms.items():
            weight = n * self.idf.get(t, self.unseen)
            norm += weight**2
            for i, w in self.weights.get(t, ()):
                cosine[i] += w * weight
        kinds, numbers = traits(text)
        cosine[[own != kinds or not needed <= numbers for own, needed in self.traits]] = 0
        best = int(cosine.argmax())
        return self.names[best], float(cosine[best] / math.sqrt(norm)) if norm else 0.0


def clauses(lines: list[str]) -> str:
    """Number of clauses of the BSD licence that starts here, in words; empty for other text."""
    if not re.search(r"(?i)redistribution and use", lines[0]):
        return ""
    terms = " ".join(TERM.findall(" ".join(lines[:40]).lower()))
    if "binary form must reproduce" not in terms:
        return ""
    return f" {2 + ('endorse or promote' in terms) + ('advertising materials' in terms)} clause"


def notices(lines: list[str]) -> list[str]:
    """Candidate notices around a line that speaks of a licence: the line, and the line with
    one to three that follow it, as notices wrap."""
    return [" ".join(lines[i:i + n]) + clauses(lines[i:i + 40]) for i, line in enumerate(lines) if re.search(NOTICE, line) for n in range(1, 5) if i + n <= len(lines)]


def own_licences(files: DataFrame, templates: dict[str, list[str]], least: float, text: str = "text") -> DataFrame:
    """Replace the text by ``licence, similarity`` of its best notice; null where no notice in
    the whole text reaches ``least``."""
    columns = [c for c in files.columns if c != text]

    def scanned(batches):
        known = Templates(templates)
        for part in slices(batches, text):
            names, scores = [None] * part.num_rows, [None] * part.num_rows
            speaks = pc.fill_null(pc.match_substring_regex(part.column(text), NOTICE), False)
            for i in np.flatnonzero(speaks.to_numpy(zero_copy_only=False)).tolist():
                name, score = max((known.nearest(n) for n in notices(part.column(text)[i].as_py().split("\n"))), key=lambda x: x[1])
                if score >= least:
                    names[i], scores[i] = name, score
            yield pa.record_batch([*(part.column(c) for c in columns), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "licence", "similarity"])

    schema = "".join(f"`{c}` {files.schema[c].dataType.simpleString()}, " for c in columns)
    return files.select(*columns, text).mapInArrow(scanned, f"{schema}licence string, similarity double")


def scan_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.7, path: str = "path", text: str = "text") -> DataFrame:
    """Licence of every file.

    ``files`` has a path with ``/`` between folders, and a text.  The text is replaced by
    ``licence, similarity, origin, licence_folder``.  ``origin`` is ``notice`` if the file itself
    names its licence, ``folder`` if it comes from the licence file of the nearest folder above
    or around it, and null if neither is found.  If a folder has several licence files, the
    closest match counts, then the first name.  A licence file with other terms is ``unknown``,
    and so are the files that inherit from it.  Null paths inherit nothing, and a licence file
    without text passes on nothing.  Columns of the new names are replaced.
    """
    new = ("licence", "similarity", "origin", "licence_folder", "_folder", "_grants")
    files = files.select(*[c for c in files.columns if c.lower() not in new])
    grants = F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILE) & F.col(text).rlike(r"\S")
    own = own_licences(files.withColumn("_grants", F.coalesce(grants, F.lit(False))), templates, least, text)
    unknown = F.col("_grants") & F.col("licence").isNull()
    own = own.withColumns({
        "licence": F.when(unknown, UNKNOWN).otherwise(F.col("licence")), "similarity": F.when(unknown, 0.0).otherwise(F.col("similarity")),
        "_folder": F.regexp_replace(path, "/?[^/]*$", "")}).checkpoint()
    named = own.where("_grants")
    granted = named.groupBy(F.col("_folder").alias("above")).agg(F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("grant"))

    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where("_folder is not null").select("_folder").distinct().select("_folder", F.explode(F.array_distinct(above)).alias("above"))
    inherited = folders.join(granted, "above").groupBy("_folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "grant")).alias("nearest"))
    found = own.join(inherited, "_folder", "left")
    taken = F.col("licence").isNull() & F.col("nearest").isNotNull()
    return found.select(
        *[c for c in own.columns if c not in new],
        F.coalesce("licence", "nearest.grant.licence").alias("licence"),
        F.when(taken, -F.col("nearest.grant.order")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(taken, "folder").when(F.col("licence").isNotNull(), "notice").alias("origin"),
        F.when(taken, F.col("nearest.above")).alias("licence_folder"))
