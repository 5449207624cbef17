"""Vectors, URLs, licences and graph components on rows built here."""

import numpy as np
import pytest

from offerlake.llm import graph, hosts, licenses, near_vectors


@pytest.mark.parametrize("cell, block", [(16384, 1024), (20, 16)])
def test_near_duplicate_vectors(spark, monkeypatch, cell, block):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    seeds = rng.standard_normal((40, 24))
    vectors = [(seeds[i % 40] + rng.standard_normal(24) * 0.12).tolist() for i in range(240)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 0.0], [1.0, 0.01]]
    labels = [i % 2 for i in range(240)] + [0] * 9
    rows = [(i, v, None if i == 7 else label) for i, (v, label) in enumerate(zip(vectors, labels))]
    sound = [v if v and None not in v and np.isfinite(v).all() and any(v) and label is not None else None for _, v, label in rows]
    near = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    links = [{j for j in range(len(rows)) if j != i and sound[i] and sound[j] and rows[i][2] == rows[j][2] and near(sound[i], sound[j])} for i in range(len(rows))]
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(rows))]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sum(map(len, links)) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links[i]), component[i], component[i] == i) for i in range(len(rows))}
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (5000, 5000), (None, 4)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000, 1002: 1000}


def test_url_verdicts(spark):
    rows = [
        (1, "https://A.Example.ORG/en/2?x=/es/", None, "example.org/"),
        (2, "http://example.org/es/a#top", None, None),
        (3, "http://example.org/en/17", "", None),
        (4, "https://good.example.com/fr/1", '<a href="https://liked.example.net/x">x</a>', None),
        (5, "https://bad.other.com/de/1", "", None),
        (6, "https://liked.example.net/en/1", "", None),
        (7, "https://fan.third.net/en/1", "<a class=b href='http://BAD.other.com'>x</a>", None),
        (8, None, None, None),
        (9, "no host", "", None),
        (10, "https://notorg/x", "", None),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert found == {
        1: ("a.example.org", "/en/2", "org/", "allow"),
        2: ("example.org", "/es/a", "example.org/es/", "block"),
        3: ("example.org", "/en/17", "example.org/en/1", "block"),
        4: ("good.example.com", "/fr/1", "com/fr/", "allow"),
        5: ("bad.other.com", "/de/1", "com/de/", "block"),
        6: ("liked.example.net", "/en/1", None, "allow"),
        7: ("fan.third.net", "/en/1", None, "block"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("notorg", "/x", None, "allow"),
    }
    assert hosts.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_licenses(spark):
    mit = licenses.TEMPLATES[1][1]
    rows = [
        ("a/LICENSE", "Copyright 2020 Somebody\n" + mit + ", and so on."),
        ("a/b/c/code.py", "import os"),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\nimport os"),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/x.txt", None),
        ("z/driver.txt", "She got her license to drive last spring, at long last."),
        ("top.txt", ""),
        (None, "Released under the MIT License."),
    ]
    found = {r.path: (r.license, r.found_in, r.directory) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/LICENSE"][0] == "MIT"
    assert found["a/b/c/code.py"] == ("MIT", "directory", "a")
    assert found["a/b/own.py"] == ("Apache-2.0", "own text", None)
    assert found["a/b/d/e/x.txt"] == ("GPL-3.0-only", "directory", "a/b/d")
    assert found["z/driver.txt"] == found["top.txt"] == (None, "nowhere", None)
    assert None in found


def test_license_file_names(spark):
    mit = "Permission is granted under the MIT License."
    names = {"LICENSE-MIT": True, "license_mit.txt": True, "UNLICENSE": True, "COPYING3": True, "Copying.Lesser": True, "licensed.txt": False, "my-license": False}
    rows = [(f"{k}/{name}", licenses.TEMPLATES[1][1]) for k, name in enumerate(names)] + [(f"{k}/below/code.py", "import os") for k in range(len(names))]
    rows += rows[:1] + [("other/LICENSE-MIT", mit)]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[f"{k}/below/code.py"] == "MIT" for k in range(len(names))] == [*names.values()]
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_full_licenses_and_wrapped_headers(spark):
    texts = dict(licenses.full_texts())
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by", "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    rows = [
        ("m/LICENSE", texts["MIT"].replace("<year> <copyright holders>", "2020 Somebody")),
        ("m/src/code.py", "import os"),
        ("g/COPYING", texts["GPL-3.0-only"]),
        ("h/code.py", "import os\n# Copyright (C) 2020 Somebody\n" + "".join(f"# {line}\n" for line in gpl) + "import re\nprint(re, os)\n"),
        ("b/code.c", "/*\n" + texts["BSD-2-Clause"].replace("<year> <owner>", "2020 Somebody") + "\n*/\nint main() { return 0; }\n"),
        ("o/code.py", "# Everybody may enjoy this melody forever\nimport os"),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(files, [*licenses.TEMPLATES, ("Melody", "Everybody may enjoy this melody forever.")]).collect()}
    assert found == {
        "m/LICENSE": ("MIT", "own text"),
        "m/src/code.py": ("MIT", "directory"),
        "g/COPYING": ("GPL-3.0-only", "own text"),
        "h/code.py": ("GPL-3.0-or-later", "own text"),
        "b/code.c": ("BSD-2-Clause", "own text"),
        "o/code.py": ("Melody", "own text"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(15)], "source string, target string")
    seeds = spark.createDataFrame([("h15", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in hosts.spread_trust(links, seeds).collect()}
    assert set(found) == {f"h{i}" for i in range(16)}
    assert all(found[f"h{i}"][0] == 0 and 0 < found[f"h{i}"][1] < found[f"h{i + 1}"][1] for i in range(1, 15))
