"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
from collections import Counter

import pytest

from blottermap.llm import license_templates as texts
from blottermap.llm import licenses
from blottermap.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from blottermap.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.samples import collect_multiset, prose, table

SCHEMA = "doc_id long, repo string, path string, text string"
BODY = prose("body", 200)
MIT_FILE = (
    f"MIT License\n\nCopyright (c) 2021 Nobody In Particular\n\n{texts.MIT_GRANT}"
)
BSD_FILE = "\n\n".join(
    [
        "All rights reserved.",
        texts.BSD_CONDITIONS,
        texts.BSD_THIRD_CONDITION,
        texts.BSD_DISCLAIMER,
    ]
)
APACHE_SOURCE = (
    "# Copyright 2020 Someone\n#\n# "
    + texts.APACHE_HEADER.replace("\n", "\n# ")
    + f"\n\n{BODY}"
)

# Pairs of an input (repo, path, text) and its expected (license, origin, license_path).
FILES = [
    (("r", "LICENSE", MIT_FILE), ("MIT", "license_file", "LICENSE")),
    (("r", "main.py", BODY), ("MIT", "inherited", "LICENSE")),
    (("r", "main.py", BODY), ("MIT", "inherited", "LICENSE")),
    (("r", "src/deep/er/license.py", None), ("MIT", "inherited", "LICENSE")),
    (("r", "src/own.py", APACHE_SOURCE), ("Apache-2.0", "header", "src/own.py")),
    (
        ("r", "lib/COPYING.txt", BSD_FILE),
        ("BSD-3-Clause", "license_file", "lib/COPYING.txt"),
    ),
    (("r", "./lib//x/y.c", ""), ("BSD-3-Clause", "inherited", "lib/COPYING.txt")),
    (("r", "library/y.c", ""), ("MIT", "inherited", "LICENSE")),
    (
        ("r", "closed/licence", "Ask first."),
        (UNRECOGNIZED, "license_file", "closed/licence"),
    ),
    (("r", "closed/a", BODY), (UNRECOGNIZED, "inherited", "closed/licence")),
    (("r", None, None), ("MIT", "inherited", "LICENSE")),
    (("tie", "LICENSE.txt", MIT_FILE), ("MIT", "license_file", "LICENSE.txt")),
    (("tie", "LICENSE-MIT", MIT_FILE), ("MIT", "license_file", "LICENSE-MIT")),
    (("tie", "COPYING", None), (UNRECOGNIZED, "license_file", "COPYING")),
    (
        ("tie", "a", "MIT students lost a driving license."),
        ("MIT", "inherited", "LICENSE-MIT"),
    ),
    (
        ("bare", "a", f"{prose('long', 60_000)}\nLicensed under CC BY-NC 4.0."),
        ("CC-BY-NC-4.0", "header", "a"),
    ),
    (
        ("bare", "b", f"© 2019 Acme Widgets. All rights reserved.\n{BODY}"),
        (ALL_RIGHTS_RESERVED, "header", "b"),
    ),
    (
        ("bare", "c", "// SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("LGPL-2.1", "header", "c"),
    ),
    (("bare", "d", "Licensed under the Frobnicate License."), (None, None, None)),
    ((None, None, None), (None, None, None)),
]


def test_detects_declared_and_inherited_licenses(spark):
    result = scan_licenses(table(spark, [(None, *file) for file, _ in FILES], SCHEMA))
    expected = Counter((*file[:2], *license_info) for file, license_info in FILES)
    assert (
        collect_multiset(result, "repo", "path", "license", "origin", "license_path")
        == expected
    )


def test_detects_notice_with_other_text_on_same_line(spark):
    filler = " ".join(BODY.replace(".", " ").split())
    mit_header = " ".join(f"Copyright (c) 2021 Nobody {texts.MIT_GRANT}".split())
    expected = {
        f"{filler} Released under the MIT License. {filler}": "MIT",
        f"{filler} All rights reserved {filler}": ALL_RIGHTS_RESERVED,
        "/*! tiny.js v1.2 (c) 2020 Nobody, Released under the MIT License. */!function(e,t){e.tiny=t()}(this)": "MIT",
        "/*! tiny.js v1.2 | (c) 2020 Nobody | ISC License */!function(e,t){e.tiny=t()}(this)": "ISC",
        f"{filler} licensed under the GNU Lesser General Public\nLicense, version 2.1 {filler}": "LGPL-2.1",
        f"{mit_header} {filler}": "MIT",
        f"{filler} she sold all the rights to her land {filler}": None,
        f"{filler} MIT students lost a driving license {filler}": None,
    }
    notices = [template for template in TEMPLATES if not template.title]
    expected |= {
        f"{filler} {' '.join(notice.text.split())} {filler}": notice.license
        for notice in notices
    }
    expected |= {
        f"{'word ' * n}Licensed under CC BY-NC 4.0 {filler}": "CC-BY-NC-4.0"
        for n in range(450)
    }
    result = scan_licenses(
        table(
            spark,
            [(doc_id, "r", "a", text) for doc_id, text in enumerate(expected)],
            SCHEMA,
        )
    )
    assert [row.license for row in result.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_full_text_match_overrides_line_matches_and_is_inherited(spark):
    expected = {
        f"Tiny, a library by Nobody.\n\n{texts.read_license_text(name)}": name
        for name in texts.TITLES
    }
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        expected[
            texts.read_license_text(name).partition("END OF TERMS AND CONDITIONS")[0]
        ] = name
    # Simulate the AGPL by renaming the GPL, since the two texts are nearly identical.
    agpl_text = texts.read_license_text("GPL-3.0").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    expected[agpl_text.replace("GNU General", "GNU Affero General")] = "AGPL-3.0"
    license_files = [
        (doc_id, str(doc_id), "COPYING", text) for doc_id, text in enumerate(expected)
    ]
    source_files = [
        (doc_id, repo, "src/a.c", BODY) for doc_id, repo, _, _ in license_files
    ]
    result = scan_licenses(table(spark, license_files + source_files, SCHEMA))
    assert collect_multiset(result, "doc_id", "license") == Counter(
        [*enumerate(expected.values())] * 2
    )


def test_every_template_is_recognized_as_its_own_license(spark):
    files = [
        (doc_id, "r", f"{doc_id}/LICENSE", template.text.upper())
        for doc_id, template in enumerate(TEMPLATES)
    ]
    rows = scan_licenses(table(spark, files, SCHEMA)).orderBy("doc_id").collect()
    assert [(row.license, row.cosine) for row in rows] == [
        (template.license, 1.0) for template in TEMPLATES
    ]


def test_cosine_similarity_matches_dense_reference_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_CHARS", 0)
    templates = [
        LicenseTemplate("A", "license red red blue"),
        LicenseTemplate("B", "license blue green"),
    ]
    notice = "license red blue blue pink"

    def compute_tfidf(text: str) -> list[float]:
        counts = Counter(text.split())
        doc_freqs = {"license": 2, "red": 1, "blue": 2, "green": 1, "pink": 0}
        weights = [
            counts[t] and (1 + math.log(counts[t])) * (1 + math.log(3 / (1 + n)))
            for t, n in doc_freqs.items()
        ]
        return [weight / math.hypot(*weights) for weight in weights]

    (row,) = scan_licenses(
        table(spark, [(1, "r", "a", notice)], SCHEMA), templates, min_cosine=0.1
    ).collect()
    assert (row.license, row.cosine) == (
        "A",
        pytest.approx(
            math.sumprod(compute_tfidf(notice), compute_tfidf(templates[0].text))
        ),
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, [], SCHEMA)).collect() == []
