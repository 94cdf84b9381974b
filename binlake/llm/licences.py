"""Licence scan of a file tree.

Around every mention of a licence, the words are compared with licence templates as TF-IDF vectors, in windows as long as
each template, so a statement is found wherever it stands. The nearest template by cosine is the file's licence. Files
without one inherit that of the licence file in the nearest directory above them, found by joining paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import log, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored

#: Typical statements of each licence, by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the Apache License"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2", "GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU General Public License as published by the Free Software Foundation, either version 2 of the License",
        "GNU General Public License Version 2",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3", "GNU General Public License version 3 as published by the Free Software Foundation",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU General Public License Version 3",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License version 3 as published by the Free Software Foundation",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Lesser General Public License Version 3",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License version 3 as published by the Free Software Foundation",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Affero General Public License Version 3",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "nor the names of its contributors may be used to endorse"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Endings of the SPDX identifiers of the GNU licences.
GNU_ENDINGS = ("", "+", "-only", "-or-later")
#: Words that tell licences apart. A window lacks none that its template has: "the ISC License" is not the MIT License.
NAMES = frozenset(
    "mit apache gnu lesser affero bsd 2-clause 3-clause mozilla cc0 cc by by-sa by-nc by-nd commons attribution "
    "attribution-sharealike attribution-noncommercial attribution-noderivatives 1 2 3 4".split()
)
#: Names that make another licence of the one whose other words they stand among; a window has none that its template lacks.
VARIANTS = frozenset({"lesser", "affero"})
#: A licence whose text holds that of another in full, and the other, which then doesn't count.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}
#: A statement with one of these in it, or up to so many words before it, denies the licence unless its template says so too.
DENIALS, DENIAL_REACH = frozenset({"not", "never"}), 3
#: Cosine from which a window counts as a template's.
NEAR = 0.6
#: Every template has a word with one of these.
MENTION = r"licen[cs]|domain|hereby|redistribution|endorse"
MENTIONED, MENTIONS = re.compile(MENTION.encode(), re.I), re.compile(MENTION)
WORD = re.compile(r"[^\W_]+(?:-[^\W_]+|\.\d+)*\+?")
VERSION = re.compile(r"v?(\d+)(?:\.0)?")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"


def words_of(text: str) -> list[str]:
    """Words in lower case, versions and the spelling of "licence" made alike."""
    words = WORD.findall(text.lower().replace("licenc", "licens"))
    return [v[1] if (v := VERSION.fullmatch(w)) else w for w in words]


@lru_cache(maxsize=1)
def _templates() -> tuple[list[tuple[str, Counter, frozenset[str], float]], dict[str, float], float]:
    """(licence, words, names among them, length) of each template, the weight of their words and that of any other.

    Document frequencies are counted over the templates, so what is found in a file doesn't depend on other files.
    """
    some = [(licence, Counter(words_of(t))) for licence, statements in TEMPLATES.items() for t in statements]
    known = len(some)
    for licence in TEMPLATES:
        for ending in GNU_ENDINGS if "GPL" in licence else ("",):
            some.append((licence, Counter(words_of(f"SPDX-License-Identifier: {licence}{ending}"))))
    found_in = Counter(w for _, words in some for w in words)
    weight = {w: log((len(some) + 1) / (n + 1)) + 1 for w, n in found_in.items()}
    made = []
    for i, (licence, words) in enumerate(some):
        names = words.keys() & NAMES if i < known else words.keys()
        made.append((licence, words, frozenset(names), sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))))
    return made, weight, log(len(some) + 1) + 1


def _longest() -> int:
    return max(words.total() for _, words, _, _ in _templates()[0])


def denied(words: tuple[str, ...], start: int, end: int, template: Counter) -> bool:
    """Whether the words of a statement, or those just before it, deny the licence; "if not, see" does not."""
    return any(
        words[i] in DENIALS and words[i] not in template and (i == 0 or words[i - 1] != "if") for i in range(max(0, start - DENIAL_REACH), min(end, len(words))))


@lru_cache(maxsize=20_000)
def nearest_template(before: tuple[str, ...], after: tuple[str, ...]) -> tuple[float, str] | None:
    """(similarity, licence) of the best window that holds the first word of ``after``, if any is near a template."""
    templates, weight, other = _templates()
    words, at = before + after, len(before)
    present, best = set(words), None
    for licence, template, names, length in templates:
        if not names <= present:
            continue
        size = template.total()
        for start in range(max(0, at - size + 1), max(0, min(at, len(words) - size)) + 1):
            window = Counter(words[start : start + size])
            if names <= window.keys() and window.keys() & VARIANTS <= names and not denied(words, start, start + size, template):
                dot = sum(n * template[w] * weight[w] ** 2 for w, n in window.items() if w in template)
                own = sqrt(sum((n * weight.get(w, other)) ** 2 for w, n in window.items()))
                found = (round(dot / (own * length), 9), licence)
                if found[0] >= NEAR and (best is None or found > best):
                    best = found
    return best


def licence_of(text: bytes) -> tuple[float, str] | None:
    """(similarity, licence) of the statement in a text that is most like its template, if there is any.

    A licence that the text of another contains in full doesn't count beside it.
    """
    if not MENTIONED.search(text):
        return None
    words, reach = words_of(text.decode()), _longest() + DENIAL_REACH
    around = {(tuple(words[max(0, i - reach + 1) : i]), tuple(words[i : i + reach])) for i, w in enumerate(words) if MENTIONS.search(w)}
    found = {x for a in around if (x := nearest_template(*a))}
    part = {CONTAINS.get(licence) for _, licence in found}
    return max((x for x in found if x[1] not in part), default=None)


def file_licences(spark: SparkSession, files: DataFrame, file_id: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """For every row of ``files`` its id, path, ``licence``, ``similarity`` and ``inherited_from``.

    A licence in the file itself comes first; of several, the one most like its template, then the last by name. Else
    the licence file of the nearest directory at or above the file's own counts, with ``inherited_from`` naming that
    directory. Files without any have nulls, and so do files with a null text and no licence above them. Repeated rows
    are all returned; rows without a path inherit nothing.
    """
    numbered = files.select(F.col(file_id).alias("id"), F.col(path).alias("path"), F.col(text).alias("text"))

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        return lambda texts: ([found] if (found := licence_of(t)) else [] for t in texts)

    said = map_texts(numbered, ["id", "path"], "text", "similarity double, licence string", make)
    best = F.max(F.struct("similarity", "licence")).alias("own")
    own = stored(spark, said.groupBy("id", "path").agg(best), "own-licences")

    folder_of = F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1)
    licence_files = own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
    folders = licence_files.groupBy(folder_of.alias("above")).agg(F.max("own").alias("given"))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    all_folders = numbered.where(F.col("path").isNotNull()).select(folder_of.alias("folder")).distinct()
    nearest = (
        all_folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("above")).join(folders, "above")
        .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("up"))
    )
    rows = numbered.select("id", "path", folder_of.alias("folder"))
    own = own.withColumnsRenamed({"id": "own_id", "path": "own_path"})
    judged = rows.join(own, F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
    judged = judged.join(nearest, "folder", "left")
    chosen = F.coalesce("own", "up.given")
    return judged.select(
        F.col("id").alias(file_id), F.col("path").alias(path), chosen["licence"].alias("licence"), chosen["similarity"].alias("similarity"),
        F.when(F.col("own").isNull(), F.col("up.above")).alias("inherited_from"),
    )
