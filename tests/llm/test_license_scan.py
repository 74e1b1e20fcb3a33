"""License notices planted in made-up texts."""

import random
import re

from paylake.llm.license_scan import TEMPLATES, bands, find_licenses, key_words


def test_every_notice_is_found_anywhere(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(str(rng.randint(0, 999)) for _ in range(n))
    docs, want = [(-1, None), (-2, ""), (-3, "license"), (-4, "The license of the MIT building was free. " * 40)], set()
    for i in range(300):
        name, text = TEMPLATES[i % len(TEMPLATES)]
        docs.append((i, words(rng.randint(0, 90)) + "\n" + rng.choice([text, text.upper(), text.replace(" ", "  \n")]) + " " + words(rng.randint(0, 90))))
        want.add((i, name))
    found = find_licenses(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, license string"))
    rows = found.collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == want
    assert all(r["contained"] == 1 for r in rows)


def test_a_changed_notice_needs_most_of_its_shingles(spark):
    text = TEMPLATES[2][1].split()
    near, far = text.copy(), text.copy()
    near[20] = "thing"
    for i in range(0, len(far), 9):
        far[i] = "other"
    df = spark.createDataFrame([(1, " ".join(near)), (2, " ".join(far))], "doc_id long, text string")
    assert [r["doc_id"] for r in find_licenses(df).collect()] == [1]
    assert find_licenses(df.limit(0)).collect() == []


def test_bands_and_key_words():
    assert bands(1, 0.8) == 1
    assert all(3 < bands(n, 0.8) < 12 for n in (5, 8, 16, 50))
    assert all(any(w in t.lower() for w in key_words(TEMPLATES, 0.8)) for _, t in TEMPLATES)


def test_licenses_with_shared_wording_keep_their_names(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(t for n, t in TEMPLATES if n == "BSD-3-Clause").replace("the copyright holder", "Example Works")
    texts = {
        "GPL-2.0-or-later": gnu.format("General Public License", "2"),
        "GPL-3.0-or-later": gnu.format("General Public License", "3"),
        "LGPL-2.1-or-later": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", "3"),
        "BSD-3-Clause": bsd,
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    }
    docs = [(i, f"Some words before it. {t} And some after it.") for i, t in enumerate(texts.values())]
    docs.append((9, texts["GPL-2.0-or-later"] + " Other parts: " + texts["GPL-3.0-or-later"]))
    found = {(r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == set(enumerate(texts)) | {(9, "GPL-2.0-or-later"), (9, "GPL-3.0-or-later")}


def test_everyday_notices(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Licensed under the MIT license. See LICENSE for details.": "MIT",
        "This project is licensed under the Apache License 2.0": "Apache-2.0",
        "It is licensed under the GPL v3.": "GPL-3.0-only",
        "Licensed under GPLv2+, like the rest.": "GPL-2.0-or-later",
        "licensed under the GNU Lesser General Public License version 2.1 or (at your option) any later version": "LGPL-2.1-or-later",
        "This work is licensed under the GNU General Public License, version 2 or any later version.": "GPL-2.0-or-later",
        "Text licensed under the Creative Commons Attribution-ShareAlike License; terms apply.": "CC-BY-SA",
        "Photo licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "licensed\n * under the 3-clause BSD license": "BSD-3-Clause",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.": "Zlib",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "BSL-1.0",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
        "The shop is licensed under the laws of the city, and so is the mitten maker.": None,
        "She was licensed under another name.": None,
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(i, name) for i, name in enumerate(texts.values()) if name}


def test_documents_without_an_id_of_their_own(spark):
    text = "Licensed under the MIT license. Again: released under the MIT License. SPDX-License-Identifier: ISC"
    found = find_licenses(spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["license"], r["at"]) for r in found) == sorted([(i, *x) for i in (0, 0, 1) for x in (("MIT", 2), ("ISC", 14))])


def test_containment_against_plain_python(spark):
    """Notices with changed words, found exactly if enough of their shingles are left."""
    rng = random.Random(3)
    plain = lambda text: re.findall(r"[^\W_]+", text.lower())
    grams = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    notices = [t for t in TEMPLATES if t[0] in ("MPL-2.0", "0BSD", "Unlicense", "Zlib")]
    docs, want = [], set()
    for i in range(160):
        name, text = notices[i % len(notices)]
        words = plain(text)
        for at in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[at] = "changed"
        around = [str(rng.randint(0, 999)) for _ in range(60)]
        docs.append((i, " ".join(around[:30] + words + around[30:])))
        if len(grams(plain(text)) & grams(words)) >= 0.8 * len(grams(plain(text))):
            want.add((i, name))
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), tuple(notices)).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == want
    assert 40 < len(want) < 160
