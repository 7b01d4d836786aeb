from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.known_licenses import (
    FULL_TEXT_DIGESTS,
    LICENSE_TEXTS,
    builtin_licenses,
    read_licenses,
)
from tillhouse.llm.licenses import scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
# The copyright holders are fictional.
VARIANTS = [
    (
        "MIT",
        f"MIT Licence\n\nCopyright (c) 2019-2024 Example Works\n© 2025 Somebody\n\n{MIT}",
    ),
    (
        "MIT",
        textwrap.indent(textwrap.fill(MIT, 31), " * ").replace("\n", "\r\n").upper(),
    ),
    (
        "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
    ),
    (
        "BSD-3-Clause",
        f"# Copyright 2020 Example Works\n# All rights reserved.\n{BSD.replace('holder', 'owner')}",
    ),
    ("BSD-3-Clause", BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii.")),
    (None, MIT.replace("free of charge", "for a fee")),
    (None, f"{MIT}\nIt must not be used on Sundays."),
    (None, f"{generate_prose(50_000, 1)}\n{MIT}"),
    *LICENSE_TEXTS.items(),
]


def test_matching_ignores_only_non_substantive_differences(spark):
    rows = collect_by_doc_id(
        scan_licenses(
            documents(spark, [text for _, text in VARIANTS]), builtin_licenses(spark)
        )
    )
    assert [rows[doc_id]["license_id"] for doc_id in range(len(VARIANTS))] == [
        expected for expected, _ in VARIANTS
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="this system keeps no copies of the long licences",
)
def test_long_licenses_are_matched_by_digest(spark):
    apache, gpl = (
        (SYSTEM_LICENSES / name).read_text() for name in ("Apache-2.0", "GPL-3")
    )
    variants = [
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2024 Example Works"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0].replace("License", "Licence")),
        ("GPL-3.0", textwrap.indent(gpl.replace("https", "http"), "# ").upper()),
        (None, gpl.replace("irrevocable", "revocable")),
    ]
    texts = [
        *(text for _, text in variants),
        *(file.read_text() for file in SYSTEM_LICENSES.iterdir()),
    ]
    rows = collect_by_doc_id(
        scan_licenses(documents(spark, texts), builtin_licenses(spark))
    )
    license_ids = [rows[doc_id]["license_id"] for doc_id in range(len(texts))]
    assert license_ids[: len(variants)] == [expected for expected, _ in variants]
    assert set(license_ids[len(variants) :]) >= set(FULL_TEXT_DIGESTS)


def test_detects_license_notices_on_any_line(spark):
    texts = [
        f"{generate_prose(30, 1)}\nLicenced under CC BY-NC 4.0.\n{generate_prose(30, 2)}\n// SPDX-License-Identifier: MIT",
        "It is not released under the MIT License.",
    ]
    rows = collect_by_doc_id(
        scan_licenses(documents(spark, texts), builtin_licenses(spark))
    )
    assert [rows[0]["licenses"], rows[1]["licenses"], rows[0]["license_id"]] == [
        ["CC-BY-NC-4.0", "MIT"],
        [],
        None,
    ]


def test_edge_case_rows_produce_no_false_positives(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, MIT, MIT], [*range(10), None, None])
    rows = collect_by_doc_id(
        scan_licenses(
            with_extra_columns(docs, "digest", "license_id", "line"),
            builtin_licenses(spark),
        )
    )
    assert (
        [row["licenses"] for row in rows.values() if row["licenses"]]
        == [rows[None]["licenses"]]
        == [["MIT"]]
    )
    assert [rows[doc_id]["text_digest"] for doc_id in range(5)] == [None] * 3 + [
        hashlib.sha256(b"one").hexdigest()
    ] * 2
    assert scan_licenses(documents(spark, []), builtin_licenses(spark)).count() == 0


def test_reads_license_catalog_from_directory(spark, tmp_path):
    files = {
        "House-1.0.txt": "Use it, but\nreturn it.",
        "Same": "use it but return it",
        "Blank": "--",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    rows = collect_by_doc_id(
        scan_licenses(
            documents(spark, ["USE IT - but return it!", ""]),
            read_licenses(spark, str(tmp_path)),
        )
    )
    assert [rows[0]["license_id"], rows[1]["license_id"]] == ["House-1.0", None]
