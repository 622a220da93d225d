import re
import textwrap

from marketsignals.llm.known_licenses import LICENSE_TEXTS, known_licenses
from marketsignals.llm.licenses import canonical_digest, scan_licenses
from tests.llm.corpora import collect_by_id, make_documents_df, edge_case_rows
from tests.support import make_df, plan_text, values


def test_license_matching_ignores_cosmetic_but_not_substantive_changes(spark):
    bsd_variant = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"MIT Licence\n\nCopyright (c) 2020 Ada Vole\n{LICENSE_TEXTS['MIT']}": "MIT",
        textwrap.indent(textwrap.fill(LICENSE_TEXTS["MIT"].upper(), 23), " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        f"© 1999-2004 Acme\nAll rights reserved.\n{bsd_variant.replace(' and ', ' & ')}": "BSD-3-Clause",
        LICENSE_TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
        LICENSE_TEXTS["Apache-2.0"]
        .replace("http:", "https:")
        .replace('"', "”"): "Apache-2.0",
        LICENSE_TEXTS["MIT"] + "It shall not be sold.": None,
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a charge"): None,
    }
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(cases))),
        "text_license",
        "licenses",
    )
    assert actual == {
        doc_id: (license_id, [license_id] if license_id else [])
        for doc_id, license_id in enumerate(cases.values())
    }


def test_notices_match_whole_lines_and_paragraphs(spark):
    cases = {
        f"{edge_case_rows()[5][1]}\nReleased under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        "// SPDX-License-Identifier: MIT\nx\nLicensed under CC BY-NC 4.0": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        f"A tool.\n{LICENSE_TEXTS['GPL-2.0']}\nUsage": (["GPL-2.0"], "copyleft"),
        "Notes\nAll rights reserved.": (
            ["LicenseRef-All-Rights-Reserved"],
            "proprietary",
        ),
        "This is not released under the MIT License.": ([], "unknown"),
    }
    result_df = scan_licenses(make_documents_df(spark, enumerate(cases)))
    assert collect_by_id(result_df, "licenses", "category") == dict(
        enumerate(cases.values())
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text(result_df)
    )


def test_handles_edge_case_rows_in_documents_and_licenses(spark):
    rows = [
        ("B", "custom", "One!"),
        ("A", "custom", "one"),
        ("C", None, None),
        ("D", None, "--"),
        (None, None, "two"),
    ]
    licenses_df = make_df(
        spark, "license_id string, category string, text string", rows
    )
    actual = values(
        scan_licenses(make_documents_df(spark, edge_case_rows()), licenses_df),
        "text_license",
        "category",
    )
    assert actual == [(None, "unknown")] * (len(edge_case_rows()) - 1) + [
        ("A", "custom")
    ]


def test_known_licenses_have_unique_digests(spark):
    digests_df = (
        known_licenses(spark)
        .select("license_id", canonical_digest("text").alias("digest"))
        .distinct()
    )
    assert digests_df.count() == digests_df.select("digest").distinct().count()
