"""The copyright holders and license modifications in these tests are fictional."""

import textwrap
from pathlib import Path

import pytest

from roomclime.llm import queries
from roomclime.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS, known_wordings
from roomclime.llm.licenses import build_catalogue, read_catalogue, scan_licenses
from tests.llm import corpora
from tests.llm.corpora import create_documents_df
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def scan_texts(spark, texts, column: str = "text_license") -> list:
    result = scan_licenses(create_documents_df(spark, enumerate(texts)))
    return [value for _, value in collect_sorted_rows(result, "doc_id", column)]


def test_each_known_text_matches_only_its_own_license(spark):
    license_ids, texts = zip(*known_wordings())
    assert scan_texts(spark, texts, "licenses") == [
        [license_id] for license_id in license_ids
    ]


def test_ignores_line_wrapping_and_comment_prefixes(spark):
    cases = [
        (
            license_id,
            textwrap.indent(
                "\n".join(textwrap.fill(p, width) for p in text.split("\n")), prefix
            ),
        )
        for license_id, text in TEXTS.items()
        for width, prefix in ((23, ""), (41, " * "), (67, "# "), (80, "// "))
    ]
    assert scan_texts(spark, [text for _, text in cases]) == [
        license_id for license_id, _ in cases
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Example Ltd.\r\n{mit.upper()}",
        "© Some One\n"
        + mit.replace('"', "“")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
        "Copyright 2001 A\nAll rights reserved.\n"
        + bsd.replace("HOLDER OR", "OWNER OR"),
        bsd.replace("1. ", "  * ").replace("2. ", "(b) ").replace("3. ", "- "),
        TEXTS["Apache-2.0"].replace("http:", "https:"),
    ]
    assert scan_texts(spark, variants) == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
    ]


def test_bsd_third_clause_allows_named_copyright_holder(spark):
    bsd = TEXTS["BSD-3-Clause"]
    with_holder = bsd.replace(
        "name of the copyright holder", "name of Example & Sons,\n Ltd."
    )
    assert scan_texts(
        spark, [with_holder, with_holder.replace("may be used", "must be used")]
    ) == [
        "BSD-3-Clause",
        None,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = {
        name: name
        for name in "CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    files |= {f"{name}.0": name for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()}
    files |= {"Apache-2.0": "Apache-2.0", "Artistic-1.0-Perl": "Artistic"}
    texts = [(SYSTEM_LICENSES_DIR / name).read_text() for name in files.values()]
    apache = (SYSTEM_LICENSES_DIR / "Apache-2.0").read_text()
    texts.append(
        apache.replace("[yyyy] [name of copyright owner]", "2020 Example Ltd.")
    )
    texts.append(apache.partition("APPENDIX")[0])
    assert scan_texts(spark, texts) == [*files, "Apache-2.0", "Apache-2.0"]


def test_reads_catalogue_from_directory(spark, tmp_path):
    for name, text in {
        "Own 1.0+.txt": "Do as\nyou like.\n",
        "notes.md": "No licence.",
    }.items():
        (tmp_path / name).write_text(text)
    docs = create_documents_df(spark, enumerate(["DO AS YOU LIKE", "No licence."]))
    result = scan_licenses(docs, read_catalogue(spark, str(tmp_path)))
    assert collect_sorted_rows(result, "doc_id", "text_license") == [
        (0, "Own 1.0+"),
        (1, None),
    ]


def test_modified_licenses_and_mentions_do_not_match(spark):
    mit = TEXTS["MIT"]
    non_matches = [
        mit.replace("without restriction", "with restrictions"),
        mit + "It shall be used for good.",
        mit[:-40],
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0",
        "Copyright 2020 Example",
        *corpora.EDGE_CASE_TEXTS,
    ]
    assert scan_texts(spark, non_matches, "licenses") == [[]] * len(non_matches)


def test_detects_notices_anywhere_in_long_text(spark):
    text = (
        "words\n" * 50_000
        + "// SPDX-License-Identifier: MIT\nALL RIGHTS RESERVED\nLicense: MIT"
    )
    result = scan_licenses(create_documents_df(spark, [(1, text)]))
    assert collect_sorted_rows(result) == [(1, None, [ALL_RIGHTS_RESERVED, "MIT"], 1)]


def test_custom_catalogue_handles_nulls_duplicates_and_empty_input(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        ("C", "…"),
        ("D", None),
        (None, "x"),
    ]
    catalogue = build_catalogue(
        make_dataframe(spark, entries, "license_id string, text string")
    )
    rows = [(1, "Do as\nyou like!"), (1, "Do as\nyou like!"), (1, "x"), (None, None)]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows))
    assert collect_sorted_rows(scan_licenses(docs, catalogue)) == [
        (None, None, [], 1),
        (1, None, [], 1),
        (1, "A", ["A", "B"], 2),
    ]
    assert scan_licenses(docs, catalogue.limit(0)).count() == 3
    assert scan_licenses(docs.limit(0), catalogue).collect() == []


def test_query_detects_sample_licenses_without_python_udfs(spark, sample_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "MIT License": "MIT",
    }
    result = queries.license_scan(spark, sample_dir)
    assert collect_sorted_rows(result, "doc_id", "licenses") == [
        (
            doc_id,
            [
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in text
            ],
        )
        for doc_id, text in corpora.read_sample_rows(sample_dir)
    ]
    plan = get_physical_plan(result)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
