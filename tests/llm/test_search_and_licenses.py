"""Vector searches against all pairs, and the licence scan on a small source tree."""

from __future__ import annotations

import numpy as np

from runestat.llm import code_search, exact_search, licenses, vector_blocks


def _rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 24))
    vectors[50:150] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 24), (902, [None, 1.0]), (903, [0.0] * 24)]
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "ROW_BLOCK", 64)
    vectors, table = _rows(spark)
    rows = exact_search.integer_vectors(table)
    whole = np.floor(vectors * 256).astype(int)
    got = exact_search.top_by_inner_product(rows.where("id % 50 = 0 and id < 900"), rows.where("id < 900")).collect()
    for q in range(0, 400, 50):
        want = sorted((-int(whole[i] @ whole[q]), i) for i in range(400) if i != q)[:5]
        assert [(-r.score, r.id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_code_search_finds_most_neighbours(spark):
    vectors, table = _rows(spark)
    rows = vector_blocks.usable_vectors(table, "vec_id", "embedding")
    got = code_search.nearest_by_cosine(rows.where("id % 10 = 0"), rows).collect()
    assert 903 not in {r.id for r in got} | {r.query_id for r in got}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 10):
        want = {i for _, i in sorted((-round(float(units[i] @ units[q]), 12), i) for i in range(400) if i != q)[:5]}
        hits += len(want & {r.id for r in got if r.query_id == q})
    assert hits >= 0.9 * 5 * 40


def test_licenses_hold_for_the_folders_below(spark):
    tree = spark.createDataFrame(
        [
            ("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/LICENSE.txt", "Released under the MIT License."), ("a/b/x.py", "pass"),
            ("c/y.py", "Code.\nThis work is licensed under the GNU General Public License, version 3."), ("c/z.py", None), ("c/w.py", "a driver's licence is needed"), (None, "x"),
        ],
        "path string, text string",
    )
    got = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(tree).collect()}
    assert got == {
        "LICENSE": ("Apache-2.0", "LICENSE"), "a/LICENSE.txt": ("MIT", "a/LICENSE.txt"), "a/b/x.py": ("MIT", "a"),
        "c/y.py": ("GPL-3.0", "c/y.py"), "c/z.py": ("Apache-2.0", ""), "c/w.py": ("Apache-2.0", ""),
    }


def test_whole_texts_and_headers_name_their_licence(spark):
    texts = {path.stem: path.read_text(encoding="utf-8") for path in licenses.TEXTS_DIR.glob("*.txt")}
    # The copyright holders are made up.
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Writer\nAll rights reserved.\n\n{text}", name) for name, text in texts.items()]
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    for kind, version, name in (("General Public License", 3, "GPL-3.0"), ("General Public License", 2, "GPL-2.0"), ("Lesser General Public License", 2.1, "LGPL-2.1")):
        header = f"Sorts numbers.\n\nCopyright (C) 2020  A. Writer\n\n{gnu.format(kind, version)}"
        rows.append((f"src/{name}.py", "#!/bin/python\n" + "\n".join(f"# {line}" for line in header.split("\n")) + "\nprint(1)", name))
        rows.append((f"src/{name}.c", f"/*\n * " + header.replace("\n", "\n * ") + "\n */\nint x;", name))
    rows.append(("src/bsd.c", f"/* Copyright 2020 A. Writer. All rights reserved.\n\n{texts['BSD-3-Clause']} */\nint x;", "BSD-3-Clause"))
    for given, name in (("MIT", "MIT"), ("GPL-2.0-or-later", "GPL-2.0"), ("Apache-2.0 OR MIT", "Apache-2.0 OR MIT"), ("BSD-3-Clause", "BSD-3-Clause")):
        rows.append((f"spdx/{given}.js", f"// SPDX-License-Identifier: {given}\nlet x;", name))
    rows.append(("own.txt", "All rights reserved.", "Proprietary"))
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame([row[:2] for row in rows], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in rows}
