"""License scans by patience alignment.

A notice in a document is aligned with a license template on the words that occur once in both. The
longest run of such anchors in the same order is kept, and the gaps between them are aligned the same
way. The share of the template's words that find their place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")

# Notices as their licenses ask for them to be given, and common short forms.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT (text)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (program)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "BSD (short)": "Released under the BSD License.",
    "ISC": "Released under the ISC License.",
    "ISC (text)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 (program)": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
}
# Names that say which license is meant wherever they stand, whole and without a change.
SHORT_NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "GPL-2.0": ("GPLv2", "GPL version 2", "GPL v2"),
    "GPL-3.0": ("GPLv3", "GPL version 3", "GPL v3"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("LGPLv3", "LGPL version 3", "LGPL v3"),
    "AGPL-3.0": ("AGPLv3", "AGPL version 3", "AGPL v3"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0"),
}
# Licenses whose identifiers are looked for in lines such as "SPDX-License-Identifier: MIT".
SPDX_IDS = (
    *("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"),
    *("AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
)
PHRASES = {f"{name} ({short})": short for name, shorts in SHORT_NAMES.items() for short in shorts}
PHRASES |= {f"{name} (SPDX)": f"SPDX-License-Identifier: {name}" for name in SPDX_IDS}
TEMPLATES |= PHRASES
# A notice doesn't hold if one of these stands before it, with at most such linking words between.
DENIALS = {"not", "never", "isn", "aren", "wasn", "cannot"}
LINKING = {"t", "be", "is", "are", "released", "licensed", "distributed", "available", "offered", "covered", "under", "by", "the", "a", "gnu"}
# Phrases that tell a license from others with a similar notice. A copy must hold each without a change.
TELLING = {
    "MIT": ("MIT",),
    "BSD (short)": ("BSD License",),
    "ISC": ("ISC",),
    "Apache-2.0": ("Apache", "2.0"),
    "MPL-2.0": ("Mozilla", "2.0"),
    "GPL-3.0": ("GNU General", "version 3"),
    "GPL-3.0 (program)": ("GNU General", "version 3"),
    "GPL-2.0": ("GNU General", "version 2"),
    "GPL-2.0 (program)": ("GNU General", "version 2"),
    "LGPL-2.1": ("GNU Lesser", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser", "version 3"),
    "AGPL-3.0": ("GNU Affero", "version 3"),
    "CC-BY-4.0": ("BY 4.0",),
    "CC-BY-NC-4.0": ("BY-NC 4.0",),
    "CC-BY-SA-4.0": ("BY-SA 4.0",),
    "CC-BY-ND-4.0": ("BY-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("BY-NC-ND 4.0",),
    **{name: (phrase,) for name, phrase in PHRASES.items()},
}


def _anchors(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of the words that occur once in each, as the longest list that rises in both."""

    def once(words: list[str]) -> dict[str, int]:
        seen: dict[str, int] = {}
        for i, w in enumerate(words):
            seen[w] = -1 if w in seen else i
        return seen

    in_b = once(b)
    pairs = [(i, in_b[w]) for w, i in once(a).items() if i >= 0 and in_b.get(w, -1) >= 0]
    tops: list[int] = []  # patience sorting: the smallest last place of a list of each length
    ends: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(tops, j)
        tops[n : n + 1] = [j]
        ends[n : n + 1] = [k]
        before.append(ends[n - 1] if n else -1)
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def aligned(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in template, place in text) of equal words, rising in both."""
    found, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        chain = _anchors(template[a:b], text[c:d])
        if chain:
            found += [(a + i, c + j) for i, j in chain]
            stops = [(-1, -1), *chain, (b - a, d - c)]
            gaps += [(a + i + 1, a + k, c + j + 1, c + m) for (i, j), (k, m) in zip(stops, stops[1:], strict=False)]
    return sorted(found)


def _places(phrase: list[str], words: list[str]) -> list[int]:
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]


def _denied(tokens: list[str], at: int) -> bool:
    """Whether the words before this place say that the notice doesn't hold, as in "not released under"."""
    while at > 0 and tokens[at - 1] in LINKING:
        at -= 1
    return at > 0 and tokens[at - 1] in DENIALS


def _around(template: list[str], telling: list[list[str]], tokens: list[str]) -> list[tuple[int, int]]:
    """The best alignment that holds every telling phrase whole, built around each place of the first."""
    spans = [(_places(p, template)[0], len(p)) for p in telling]
    (at, width), size, best = spans[0], len(template), []
    for place in _places(telling[0], tokens):
        low, end = max(0, place - at - size), place + width
        pairs = [(i, low + j) for i, j in aligned(template[:at], tokens[low:place])]
        pairs += [(at + i, place + i) for i in range(width)]
        rest = tokens[end : end + 2 * size - at - width]
        pairs += [(at + width + i, end + j) for i, j in aligned(template[at + width :], rest)]
        found = dict(pairs)
        whole = all(a in found and all(found.get(a + i) == found[a] + i for i in range(n)) for a, n in spans)
        if whole and len(pairs) > len(best) and not _denied(tokens, pairs[0][1]):
            best = pairs
    return best


def _scan(
    text: str | None, templates: dict[str, list[str]], telling: dict[str, list[list[str]]], words: frozenset, least: float
) -> list[dict]:
    tokens = WORD.findall((text or "").lower())
    present = words.intersection(tokens)
    out = []
    for name, template in templates.items():
        need = least * len(template)
        if not template or sum(w in present for w in template) < need:
            continue  # even a perfect order can't reach the coverage
        if name in telling:
            pairs = _around(template, telling[name], tokens)
            if pairs and len(pairs) >= need:
                place = {"first_word": pairs[0][1], "end_word": pairs[-1][1] + 1}
                out.append({"license": name, "coverage": len(pairs) / len(template), **place})
            continue
        own, size = set(template), len(template)
        at = np.flatnonzero(np.fromiter((w in own for w in tokens), bool, len(tokens)))
        best = (0, 0, 0)
        # A copy lies whole in one of these overlapping windows, with room for added words.
        for low in range(0, len(tokens), size):
            high = low + 3 * size
            if np.searchsorted(at, high) - np.searchsorted(at, low) < need:
                continue
            pairs = aligned(template, tokens[low:high])
            if len(pairs) > best[0] and not _denied(tokens, low + pairs[0][1]):
                best = (len(pairs), low + pairs[0][1], low + pairs[-1][1] + 1)
        if best[0] >= need:
            out.append({"license": name, "coverage": best[0] / size, "first_word": best[1], "end_word": best[2]})
    return out


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, key: str = "doc_id", min_coverage: float = 0.8
) -> DataFrame:
    """One row per document and license that it holds: key, license, coverage, first_word, end_word.

    The place is that of the best copy, in words. Letter case and punctuation don't count. A copy may
    hold up to the template's length in added words. The built-in templates also ask for the words
    that tell a license apart, such as its name and version. A notice that is denied, as in "not
    released under", doesn't count. Of equally good copies the first is given. Null and empty texts
    hold no license. Repeated rows give repeated results. Other columns are ignored.
    """
    split = {name: WORD.findall(t.lower()) for name, t in (TEMPLATES if templates is None else templates).items()}
    telling = {
        name: [WORD.findall(p.lower()) for p in phrases] for name, phrases in (TELLING if templates is None else {}).items()
    }
    words = frozenset(w for t in split.values() for w in t)

    @F.pandas_udf("array<struct<license:string,coverage:double,first_word:int,end_word:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([_scan(t, split, telling, words, min_coverage) for t in texts])

    return docs.select(F.col(key).alias("_key"), F.inline(scan.asNondeterministic()(F.col("text")))).withColumnRenamed(
        "_key", key
    )
