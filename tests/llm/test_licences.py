"""The copyright holders here are made up for the tests."""

import re
import textwrap
from importlib import metadata
from pathlib import Path

import pytest

from stackwatch.llm.licence_catalog import build_licence_catalog
from stackwatch.llm.licences import scan_licences
from stackwatch.llm.queries import document_licences, read_documents
from tests.building import to_records
from tests.llm.corpora import make_documents_df, without_broadcasts

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENCE_NAMES = {
    name: name
    for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.3", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
}
SYSTEM_LICENCE_NAMES |= {
    name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
}
SYSTEM_LICENCE_NAMES |= {"BSD": "BSD-3-Clause", "Artistic": "Artistic-1.0-Perl"}


def test_matches_licence_variants_and_rejects_modified_terms(spark):
    catalog = to_records(build_licence_catalog(spark))
    mit = next(
        row["text"].strip()
        for row in catalog
        if row["text"].startswith("\nPermission is hereby")
    )
    bsd = min((row["text"] for row in catalog if "endorse" in row["text"]), key=len)
    rewrapped = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace('"', "“"), 37
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n{mit}",
            ["MIT"],
            "permissive",
            True,
        ),
        (
            textwrap.indent(f"© Some One\r\n{rewrapped.upper()}", " * "),
            ["MIT"],
            "permissive",
            True,
        ),
        (
            f"Copyright 2001 Acme\nAll rights reserved.\n{bsd.replace('1.', '*')}",
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        (
            bsd.replace("copyright holder", "copyright owner"),
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        (mit.replace("free of charge", "for a fee"), [], None, False),
        (
            "Prose.\nreleased under the MIT Licence!\nMore prose.",
            ["MIT"],
            "permissive",
            False,
        ),
        (
            "# SPDX-License-Identifier: GPL-3.0\ncode()",
            ["GPL-3.0"],
            "share_alike",
            False,
        ),
        (
            "License: ISC\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "ISC"],
            "restricted",
            False,
        ),
        (
            "Story.\n© 2020 Acme. All Rights Reserved",
            ["LicenseRef-All-Rights-Reserved"],
            "proprietary",
            False,
        ),
        (
            "Intro\n\nLicensed under the Apache\nLicense, Version 2.0\n\nEnd",
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        ("This is not released under the MIT License.", [], None, False),
        (
            "long " * 300_000 + "\nReleased under the MIT License.",
            ["MIT"],
            "permissive",
            False,
        ),
        ("Copyright 2020 Acme", [], None, False),
        ("", [], None, False),
        (None, [], None, False),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    actual = to_records(
        scan_licences(make_documents_df(spark, [rows[0], *rows, (None, cases[5][0])])),
        "doc_id",
    )
    expected = [case[1:] for case in (cases[0], *cases, cases[5])]
    assert [
        (row["licences"], row["category"], row["whole_text"]) for row in actual
    ] == expected


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_matches_published_licences_as_full_text_and_source_headers(spark):
    published = {
        licence: (SYSTEM_LICENCES_DIR / name).read_text()
        for name, licence in SYSTEM_LICENCE_NAMES.items()
    }
    published["MIT"] = next(
        file for file in metadata.files("pytest") if file.name == "LICENSE"
    ).read_text()
    headers = {licence: published[licence] for licence in ("MIT", "BSD-3-Clause")}
    headers["Apache-2.0"] = (
        "Copyright 2020 Acme. All rights reserved."
        + published["Apache-2.0"].split("owner]")[-1]
    )
    source_files = [
        f"#!/bin/sh\n{textwrap.indent(text, '# ', bool)}\nimport os\n"
        for text in headers.values()
    ]
    modified = (
        published["Apache-2.0"].replace("irrevocable", "revocable").split("APPENDIX")[0]
    )

    actual = to_records(
        scan_licences(
            make_documents_df(
                spark, enumerate([*published.values(), *source_files, modified])
            )
        ),
        "doc_id",
    )
    full_text_rows = actual[: len(published)]
    header_rows = actual[len(published) : -1]
    assert [(row["licences"], row["whole_text"]) for row in full_text_rows] == [
        ([licence], True) for licence in published
    ]
    assert [tuple(row.values())[1:] for row in header_rows] == [
        ([licence], "permissive", False) for licence in headers
    ]
    assert actual[-1]["licences"] == []


def test_supports_custom_catalog_without_broadcast_joins(spark):
    catalog_df = spark.createDataFrame(
        [("House", "internal", "For our eyes.")], ["licence", "category", "text"]
    )
    with without_broadcasts(spark):
        actual = to_records(
            scan_licences(
                make_documents_df(spark, [(1, "x\nFOR OUR EYES"), (1, "other")]),
                catalog_df,
            ),
            "category",
        )
        assert [(row["licences"], row["category"]) for row in actual] == [
            (["House"], "internal"),
            ([], None),
        ]
        assert scan_licences(make_documents_df(spark, []), catalog_df).count() == 0


def test_query_detects_notices_without_python_udfs(spark, data):
    result_df = document_licences(spark, data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "RDD"))
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    pairs = list(
        zip(
            to_records(result_df, "doc_id"),
            to_records(read_documents(spark, data), "doc_id"),
            strict=True,
        )
    )
    for notice, licence in notices.items():
        rows_with_notice = [
            row for row, document in pairs if notice in document["text"].split("\n")
        ]
        assert rows_with_notice and all(
            licence in row["licences"] for row in rows_with_notice
        )
    assert all(
        re.search("(?i)licen|reserved", document["text"])
        for row, document in pairs
        if row["licences"]
    )


def plain_wording(text: str) -> str:
    without_copyright = re.sub(
        r"(?m)^\W*(copyright *(\(c\)|©|:|\d{4})|©).*?(?=all rights reserved|$)",
        "",
        text.lower(),
    )
    words = re.findall(r"[^\W_]+", without_copyright.replace("licenc", "licens"))
    normalised = " ".join(word for word in words if word not in ("the", "a"))
    return " ".join(normalised.replace("all rights reserved", "").split()) or normalised


def test_query_matches_brute_force_lookup_of_texts_paragraphs_and_lines(spark, data):
    catalog_entries = [
        (plain_wording(row["text"]), row["licence"])
        for row in to_records(build_licence_catalog(spark))
    ]

    def lookup_licences(text: str) -> list[str]:
        segments = set(
            map(plain_wording, [text, *text.split("\n\n"), *text.split("\n")])
        )
        return sorted(
            {
                licence
                for licence_text, licence in catalog_entries
                if licence_text and licence_text in segments
            }
        )

    expected = [
        lookup_licences(row["text"] or "")
        for row in to_records(read_documents(spark, data), "doc_id")
    ]
    assert any(expected)
    assert [
        row["licences"] for row in to_records(document_licences(spark, data), "doc_id")
    ] == expected
