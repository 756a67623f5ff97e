import textwrap

from tidemark.llm.licence_texts import PASSAGES
from tidemark.llm.licences import scan_licences


def test_own_notice_or_nearest_directory(spark):
    rows = [
        ("top/LICENSE", "Released under the MIT License."), ("top/a.py", "print()"), ("top/sub/deep/b.py", None),
        ("top/sub/COPYING.txt", "intro\nLicensed under the GNU General Public License, version 3."),
        ("top/sub/c.py", "code\r\n# Licensed under the Apache License, Version 2.0.\nmore"), ("other/d.py", "a licence was mentioned once, nothing more"),
        ("topless.py", ""), (None, "Released under the MIT License."),
    ]
    found = scan_licences(spark.createDataFrame([(*r, 1, "x") for r in rows], "path string, text string, line int, licence string"))
    own = {r.path: (r.licence, r.found_in) for r in found.collect()}
    assert own == {
        "top/LICENSE": ("MIT", "top/LICENSE"), "top/a.py": ("MIT", "top/LICENSE"), "top/sub/deep/b.py": ("GPL-3.0", "top/sub/COPYING.txt"),
        "top/sub/COPYING.txt": ("GPL-3.0", "top/sub/COPYING.txt"), "top/sub/c.py": ("Apache-2.0", "top/sub/c.py"),
        "other/d.py": (None, None), "topless.py": (None, None), None: (None, None),
    }
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_wrapped_headers_and_whole_licences(spark):
    rows, expected = [], {}
    for name, texts in PASSAGES.items():
        for i, text in enumerate(texts):
            path = f"{name}/{i}/a.py"
            rows.append((path, "import os\n" + textwrap.fill(text, 60, initial_indent=" * ", subsequent_indent=" * ") + "\ncode = 1\n" * 50))
            expected[path] = name
    bsd = PASSAGES["BSD-3-Clause"][0].replace("the copyright holder nor", "Example Works nor")
    rows += [("bsd/LICENSE", "Copyright 2020 Example Works\n\n" + textwrap.fill(bsd, 70)), ("bsd/src/b.c", "int x;"),
             ("line.md", "A small tool that reads tables and writes them again, sorted by name. Released under the MIT License."),
             ("none.md", "You need permission to enter, and a driving licence. The GNU General Public License is long.")]
    expected |= {"bsd/LICENSE": "BSD-3-Clause", "bsd/src/b.c": "BSD-3-Clause", "line.md": "MIT", "none.md": None}
    found = scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == expected
