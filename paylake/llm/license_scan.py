"""License notices inside texts, in Spark expressions only.

Templates and texts become lower-case words and shingles of five words. For every template size,
windows of that many shingles slide over the text. A window retrieves templates that share one of its
MinHash bands. The number of bands follows from the least similarity that a true match can have, so
that one is missed with a probability of 0.001 at most. A match then needs ``contained`` of the
template's shingles in the window and its surroundings, counted exactly. Licenses share much of their
wording, so a match yields to a fuller one of another license at the same place.

Before that, texts without any key word pass by. Key words are chosen such that a template cannot be
contained without one of them, so this loses nothing. Windows far from any key word are left out for the same reason.

Many notices are too short for shingles, such as an SPDX tag or "licensed under the GPL v3". What follows an
SPDX tag or the words "licensed under" is therefore also looked up in a list of license names.
"""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.columns import let

WORDS = r"[\p{L}\p{N}]+"
SHINGLE = 5

_FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
_GNU = [
    (f"{short}-{version}.0" if "." not in version else f"{short}-{version}", name, version)
    for short, name, versions in (
        ("GPL", "General Public License", "1 2 3"), ("LGPL", "Library General Public License", "2"),
        ("LGPL", "Lesser General Public License", "2.1 3"), ("AGPL", "Affero General Public License", "3"),
    )
    for version in versions.split()
]
_CC = [
    (f"CC-{kind}-{version}", f"CC {kind} {version}", f"Creative Commons {name} {version} {area}")
    for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives" if version == "4.0" else "Attribution-NoDerivs"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives" if version == "4.0" else "Attribution-NonCommercial-NoDerivs"),
    )
]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
)
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."


def _clauses(*more: str) -> tuple[str, str]:
    """The BSD conditions with and without numbers."""
    first, *rest = _BSD + more
    return " ".join([first, *rest]), " ".join([first, *(f"{i}. {x}" for i, x in enumerate(rest, 1))])


#: Notices as projects print them, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((f"{key}-only", f"This work is licensed under the GNU {name}, version {version}.") for key, name, version in _GNU),
    *((f"{key}-or-later", f"This work is licensed under the GNU {name}, version {version} or any later version.") for key, name, version in _GNU),
    *((f"{key}-only", _FREE.format(name) + f"version {version} of the License.") for key, name, version in _GNU),
    *((f"{key}-only", f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation.") for key, name, version in _GNU),
    *((f"{key}-or-later", _FREE.format(name) + f"either version {version} of the License, or (at your option) any later version.") for key, name, version in _GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("BSD-2-Clause", _BSD[0]),
    *(("BSD-2-Clause", text) for text in _clauses()),
    *(("BSD-3-Clause", text) for text in _clauses(_NAMES)),
    *(("BSD-4-Clause", text) for text in _clauses(_ADVERTISING, _NAMES)),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "This project is licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    *((key, f"This work is licensed under a {name} License.") for key, _, name in _CC),
    *((key, f"Licensed under {short}.") for key, short, _ in _CC),
)

#: Licenses by the names that people give them. Names are compared as ``plain_name`` writes them.
NAMES = {
    **{name: key for name, key in (
        ("MIT", "MIT"), ("Expat", "MIT"), ("ISC", "ISC"), ("0BSD", "0BSD"), ("BSD", "BSD"), ("Apache", "Apache"), ("Apache 2.0", "Apache-2.0"),
        ("Apache Software License 2.0", "Apache-2.0"), ("ASL 2.0", "Apache-2.0"), ("Zlib", "Zlib"), ("Boost", "BSL-1.0"), ("Boost 1.0", "BSL-1.0"),
        ("BSL-1.0", "BSL-1.0"), ("SIL Open Font", "OFL-1.1"), ("SIL Open Font 1.1", "OFL-1.1"), ("OFL", "OFL-1.1"), ("OFL-1.1", "OFL-1.1"),
        ("Unlicense", "Unlicense"), ("CC0", "CC0-1.0"), ("CC0 1.0", "CC0-1.0"), ("MPL", "MPL"), ("MPL 1.1", "MPL-1.1"), ("MPL 2.0", "MPL-2.0"),
        ("EPL", "EPL"), ("EPL 1.0", "EPL-1.0"), ("EPL 2.0", "EPL-2.0"),
    )},
    **{name.format(n): f"BSD-{n}-Clause" for n in (2, 3, 4) for name in ("BSD {}-Clause", "{}-Clause BSD")},
    **{"Simplified BSD": "BSD-2-Clause", "New BSD": "BSD-3-Clause", "Modified BSD": "BSD-3-Clause"},
    **{key.split("-")[0]: key.split("-")[0] for key, _, _ in _GNU},
    **{f"{key}{end}": f"{key}{end or '-only'}" for key, _, _ in _GNU for end in ("", "-only", "-or-later")},
    **{key.rsplit("-", 1)[0]: key.rsplit("-", 1)[0] for key, _, _ in _CC},
    **{key: key for key, _, _ in _CC},
}
#: What stands before the name of a license, and up to 120 characters after that.
STATED = r"(?is)(?:spdx-license-identifier:|licensed[\s*#/]+under)(?=(.{1,120}))"
#: Wordings that say the same, replaced in this order.
SAME = (
    (r"[^a-z0-9.+]+", " "), (r"\.(?![0-9])", " "), (r"\b(?:the|terms|conditions|of|and|a|an|version|gnu)\b", " "), (r" +", " "),
    (r"lesser general public|library general public", "lgpl"), (r"affero general public", "agpl"), (r"general public", "gpl"),
    (r"mozilla public", "mpl"), (r"eclipse public", "epl"), (r"creative commons", "cc"), (r"attribution", "by"), (r"share ?alike", "sa"),
    (r"non ?commercial", "nc"), (r"no ?deriv(?:ative)?s", "nd"), (r"\b(?:licen[sc]e|software)\b", " "), (r"v\.? ?(?=[0-9])", " "), (r"(?<=[a-z])(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""), (r"\+| or (?:at your option )?(?:any )?later", " or later"), (r" +", " "),
)
#: Words of the longest name.
NAME_WORDS = 8


def plain_name(text: Column) -> Column:
    """A license's name in lower case, without filling words, with the usual short forms."""
    text = F.lower(text)
    for pattern, replacement in SAME:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def stated_licenses(text: Column, names: dict[str, str]) -> Column:
    """Licenses that a text names after an SPDX tag or "licensed under": ``license``, ``contained`` and ``at``.

    ``names`` has plain names. Of several that fit, the longest counts.
    """
    known = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    longest = lambda words: F.transform(F.sequence(F.lit(NAME_WORDS), F.lit(1), F.lit(-1)), lambda n: F.try_element_at(known, F.array_join(F.slice(words, 1, n), " ")))
    name = lambda said: F.get(F.filter(longest(F.split(plain_name(said), " ")), lambda x: x.isNotNull()), F.lit(0))
    before = lambda said: F.size(F.regexp_extract_all(F.substring(text, F.lit(1), F.instr(text, said) - 1), F.lit(WORDS), F.lit(0)))
    said = F.array_distinct(F.regexp_extract_all(text, F.lit(STATED), F.lit(1)))
    found = F.transform(said, lambda x: F.struct(name(x).alias("license"), F.lit(1.0).alias("contained"), before(x).alias("at")))
    return F.filter(found, lambda x: x["license"].isNotNull())


def word_hashes(text: Column) -> Column:
    """Hashes of all words, A to Z and accented capitals lower-cased."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0)), lambda w: F.xxhash64(w))


def runs(words: Column) -> Column:
    """Hashes of all runs of five words; null below five words."""
    gram = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)])
    return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), gram))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words of a text; null below five words."""
    return let(word_hashes(text), runs)


def mixed(hashes: Column, band: int) -> Column:
    """The hashes under another order, of which a band keeps the least."""
    return F.transform(hashes, lambda x: F.xxhash64(x, F.lit(band)))


def stride(size: int) -> int:
    return max(1, size // 8)


def bands(size: int, contained: float, missed: float = 0.001) -> int:
    """MinHash bands that retrieve the worst true match of a template of ``size`` shingles surely enough."""
    shared = math.ceil(contained * size) - stride(size) // 2
    likeness = shared / (2 * size - shared)
    return 1 if likeness >= 1 else math.ceil(math.log(missed) / math.log(1 - likeness))


def key_words(templates, contained: float) -> list[str]:
    """Words of which each template needs one, as too many of its shingles hold them."""
    chosen: list[str] = []
    for _, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        runs = [words[i : i + SHINGLE] for i in range(len(words) - SHINGLE + 1)]
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(bool(set(chosen) & set(r)) for r in runs) > (1 - contained) * len(runs):
                break
            chosen += [word] * (word not in chosen)
    return chosen


def find_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    contained: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    names: dict[str, str] = NAMES,
) -> DataFrame:
    """One row per document and license found: its id, ``license``, ``contained`` and ``at``.

    ``contained`` is the best share of a template's shingles found together, ``at`` the word near which
    it begins. ``names`` maps names that follow "licensed under" to licenses; they count as fully contained. ``templates`` (name, text) is meant for up to some hundred notices of five words or more.
    Null, empty and unlicensed texts give no row, nor does an empty table. Rows with the same id count as one document, rows without an id each as their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(list(templates), "name string, text string").select("name", shingles(F.col("text")).alias("s")).collect()
    notices = [(r["name"], r["s"]) for r in notices if r["s"]]
    sizes = {size: bands(size, contained) for size in sorted({len(s) for _, s in notices})}
    most = max(sizes.values(), default=0)
    minima = spark.createDataFrame([(i, s) for i, (_, s) in enumerate(notices)], "i int, s array<long>").select(
        "i", F.array(*[F.array_min(mixed(F.col("s"), b)) for b in range(most)]).alias("m")
    )
    minima = {r["i"]: r["m"] for r in minima.collect()}

    distinct = [dict.fromkeys(s) for _, s in notices]
    longs = lambda i: f"array({', '.join(f'{x}L' for x in distinct[i])})"

    def rivals(i: int) -> str:
        """Notices of other licenses whose text passes as notice ``i``, and how far into them it begins."""
        out = []
        for j, (name, s) in enumerate(notices):
            both = distinct[i].keys() & distinct[j].keys()
            if name != notices[i][0] and len(both) >= contained * len(distinct[i]):
                x = min(both, key=s.index)
                out.append(f"named_struct('s', {longs(j)}, 'size', {len(s)}, 'shift', {s.index(x) - notices[i][1].index(x)})")
        return f"cast(array({', '.join(out)}) as array<struct<s: array<bigint>, size: int, shift: int>>)"

    keys = key_words(templates, contained)
    key_hashes = F.array(*[F.xxhash64(F.lit(w)) for w in keys]).cast("array<long>")

    def matches(s: Column, orders: Column, places: Column) -> Column:
        """Notices in the shingles ``s``; ``places`` are those of the key words."""
        found = []
        for size, count in sizes.items():
            own = [i for i, (_, t) in enumerate(notices) if len(t) == size]
            hit = lambda at: F.expr("false") if not own else _any(F.array_min(F.slice(orders[b], at + 1, size)).isin([minima[i][b] for i in own]) for b in range(count))
            reach = size // 4
            keyed = lambda at: F.exists(places, lambda p: (p >= at - reach) & (p < at + size + reach + SHINGLE))
            starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1, F.lit(stride(size))), lambda at: keyed(at) & hit(at))
            known = F.expr(f"array({', '.join(f"named_struct('license', {notices[i][0]!r}, 's', {longs(i)}, 'rivals', {rivals(i)})" for i in own)})")
            found.append(F.flatten(F.transform(starts, lambda at: there(s, size, known, at))))
        return F.concat(*found)

    def near(s: Column, at: Column, size: Column, margin: Column) -> Column:
        first, stop = F.greatest(at - margin, F.lit(0)), F.greatest(at + size + margin, F.lit(0))
        return F.slice(s, first + 1, (stop - first).cast("int"))

    def there(s: Column, size: int, known: Column, at: Column) -> Column:
        """Notices at one place, without those of which a fuller notice of another license has all that was found."""
        around = near(s, at, F.lit(size), F.lit(size // 4))
        found = let(around, lambda text: F.transform(known, lambda t: F.struct(t.alias("t"), F.array_intersect(t["s"], text).alias("hits"))))
        share = lambda x: F.size(x["hits"]) / F.size(x["t"]["s"])
        text = lambda r: near(s, at - r["shift"], r["size"], F.shiftright(r["size"], 1))
        fuller = lambda x, r, h: (F.size(h) >= contained * F.size(r["s"])) & (F.size(h) > F.size(x["hits"])) & (F.size(F.array_except(x["hits"], h)) == 0)
        beaten = lambda x: F.exists(x["t"]["rivals"], lambda r: let(F.array_intersect(r["s"], text(r)), lambda h: fuller(x, r, h)))
        found = F.filter(F.filter(found, lambda x: share(x) >= contained), lambda x: ~beaten(x))
        return F.transform(found, lambda x: F.struct(x["t"]["license"].alias("license"), share(x).alias("contained"), at.alias("at")))

    orders = lambda s: F.array(*[mixed(s, b) for b in range(most)])
    places = lambda w: F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.array_contains(key_hashes, F.get(w, i)))
    long = lambda w: let(runs(w), lambda s: F.when(s.isNotNull(), let(orders(s), lambda o: let(places(w), lambda p: matches(s, o, p)))))
    plain = {r["plain"]: names[r["name"]] for r in spark.createDataFrame([(n,) for n in names], "name string").select("name", plain_name(F.col("name")).alias("plain")).collect()}
    none = F.array().cast("array<struct<license: string, contained: double, at: int>>")
    found = F.concat(F.coalesce(let(word_hashes(F.col(text_col)), long), none), stated_licenses(F.col(text_col), plain))

    marks = [*keys, "licensed", "spdx-license-identifier"]
    worth = docs.where(let(F.lower(F.col(text_col)), lambda t: _any(F.contains(t, F.lit(w)) for w in dict.fromkeys(marks))))
    # Documents without an id are told apart by a number, so that their licenses aren't taken for those of one document.
    unnamed = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()).alias("row")
    rows = worth.select(id_col, text_col, unnamed).select(F.col(id_col).alias("id"), "row", F.inline(found))
    best = rows.groupBy("id", "row", "license").agg(F.max(F.struct("contained", (-F.col("at")).alias("at"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", "best.contained", (-F.col("best.at")).alias("at"))


def _any(conditions) -> Column:
    out = None
    for condition in conditions:
        out = condition if out is None else out | condition
    return out
