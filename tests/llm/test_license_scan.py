"""Licence scans: cosines against plain Python, and inheritance along paths."""

from __future__ import annotations

import math
import re
from collections import Counter

from gridlake.llm.license_scan import STATEMENT, TELLING, TEMPLATES, match_statements, scan_licenses


def test_cosines_equal_plain_python(spark):
    statements = ["Licensed under the Apache License, Version 2.0.", "released under the MIT licence", "CC BY-NC 4.0 licensed",
                  "Copyright 2020 by nobody. All rights reserved.", "no license", "License License LICENSE", "permits é", "?"]
    rows = spark.createDataFrame(list(enumerate(statements)), "id long, statement string")
    terms = [Counter(re.findall(r"\w+", s.lower())) for s in statements + [t for _, t in TEMPLATES]]
    df = Counter(w for t in terms[-len(TEMPLATES):] for w in t)
    vectors = [{w: n * (math.log((1 + len(TEMPLATES)) / (1 + df[w])) + 1) for w, n in t.items()} for t in terms]
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    expected = {}
    for k in range(len(statements) - 1):
        cosines = [(sum(x * t.get(w, 0) for w, x in vectors[k].items()) / norm(vectors[k]) / norm(t), name)
                   for t, (name, _) in zip(vectors[-len(TEMPLATES):], TEMPLATES) if set(TELLING[name]) & set(t) & set(vectors[k])]
        best = min(((-round(c, 9), name) for c, name in cosines), default=(0, None))
        if -best[0] >= 0.6:
            expected[k] = (best[1], -best[0])
    found = {r.id: (r.license, round(r.cosine, 9)) for r in match_statements(rows).collect()}
    assert found == expected and len(found) >= 4


def test_files_take_the_nearest_license(spark):
    mit, apache = "x\nReleased under the MIT License.\ny", "Licensed under the Apache License, Version 2.0."
    rows = [("LICENSE", mit), ("a/b/COPYING.txt", apache), ("a/b/c/d/x.py", None), ("a/x.py", ""), ("a/bb/x.py", "text"),
            ("a/b/y.py", mit), ("a/b/c/license_notes", "nothing"), (None, "text"), (None, mit), ("/r/x", "t"), ("a/x.py", "")]
    files = spark.createDataFrame([(*r, 1, "") for r in rows], "path string, text string, license int, directory string")
    found = Counter((r.path, r.license, r.origin, r.inherited_from) for r in scan_licenses(files).collect())
    assert found == Counter([
        ("LICENSE", "MIT", "own", None), ("a/b/COPYING.txt", "Apache-2.0", "own", None),
        ("a/b/c/d/x.py", "Apache-2.0", "inherited", "a/b/"), ("a/x.py", "MIT", "inherited", ""),
        ("a/x.py", "MIT", "inherited", ""), ("a/bb/x.py", "MIT", "inherited", ""), ("a/b/y.py", "MIT", "own", None),
        ("a/b/c/license_notes", "Apache-2.0", "inherited", "a/b/"), (None, None, None, None), (None, "MIT", "own", None),
        ("/r/x", "MIT", "inherited", "")])
    assert scan_licenses(files.limit(0)).collect() == []


def test_every_form_of_notice_is_compared(spark):
    forms = TEMPLATES + [
        ("proprietary", "All rights reserved."), ("MIT", "Released under the MIT License."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.")]
    assert [text for _, text in forms if not re.search(STATEMENT, text)] == []
    files = spark.createDataFrame([(f"{k}/x", f"some words\n{text}\nmore words") for k, (_, text) in enumerate(forms)], "path string, text string")
    found = {r.path: (r.license, r.origin) for r in scan_licenses(files).collect()}
    assert found == {f"{k}/x": (name, "own") for k, (name, _) in enumerate(forms)}


def test_notices_are_found_across_lines_and_inside_them(spark):
    around = "the river and the mill of the town are not in use by day " * 3
    texts = {
        "MPL-2.0": "# This Source Code Form is subject to the terms of the Mozilla\n# Public License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n# file, You can obtain one at the address below.",
        "MIT": f"{around} Site by nobody, released under the MIT License, {around}",
        "proprietary": f"{around} (c) 2020 nobody. All rights reserved. {around}",
        "GPL-3.0": f"{around}\nGNU GENERAL PUBLIC\nLICENSE\nVersion 3, 29 June 2007\n{around}",
        "Apache-2.0": f"{around} is licensed under\n  the Apache\n  License, Version\n 2.0 {around}",
        None: f"{around} she drives under the license of the town; a table is reserved; all is permitted {around}",
    }
    files = spark.createDataFrame([(f"{name}/x", text) for name, text in texts.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {f"{name}/x": name for name in texts}


def test_usual_ways_to_name_a_license(spark):
    header = ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as\n"
              " * published by the Free Software Foundation; either version {} of\n * the License, or (at your option) any later version.")
    named = {
        header.format(2): "GPL-2.0", header.format(3): "GPL-3.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "This page is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "under the terms of the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "GNU General Public License version 2": "GPL-2.0", "# SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0", "SPDX-License-Identifier: ISC": None,
        "Mozilla Public License 2.0": "MPL-2.0", "the BSD 3-Clause License": "BSD-3-Clause", "BSD 2-Clause License": "BSD-2-Clause",
        "the lesser clause of the library": None}
    files = spark.createDataFrame([(f"{k}/x", f"some words\n{text}\nmore words") for k, text in enumerate(named)], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {f"{k}/x": name for k, name in enumerate(named.values())}
