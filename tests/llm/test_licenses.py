import random
import textwrap

import pyarrow as pa
import pytest

from tallymill.llm import licenses, reports
from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, get_query_plan, collect_rows

MIT = TEMPLATES[0].wording
GPL_NOTICE = next(t.wording for t in TEMPLATES if t.license == "GPL-3.0")
LICENSE_STATEMENTS = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scan():
    scanner = licenses.LicenseScanner(
        TEMPLATES, licenses.CUE_PATTERN, licenses.TOLERANCE
    )
    return lambda text: scanner(pa.array([text]))[0][0]


def test_identifies_each_template_embedded_in_other_text(scan):
    rng = random.Random(0)
    for template in TEMPLATES:
        for padding_words in 0, 5, 2000:
            commented = textwrap.indent(
                textwrap.fill(template.wording, 50), "  // "
            ).upper()
            text = f"{' '.join(generate_words(rng, padding_words))}\n{commented}\n{' '.join(generate_words(rng, padding_words))}"
            (finding,) = scan(text)
            assert (finding.license, finding.missing, finding.added) == (
                template.license,
                [],
                [],
            )
            assert (
                text[finding.start : finding.stop] == commented.strip(" /.")
                and finding.saved_bytes > 0
            )


def test_reports_missing_and_added_words(scan):
    (finding,) = scan(MIT.replace("sublicense, and/or sell", "and/or lend"))
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["sublicense", "sell"],
        ["lend"],
    )


@pytest.mark.parametrize(
    "text",
    [
        MIT.replace("is hereby", "is not hereby"),
        MIT[: len(MIT) // 2],
        GPL_NOTICE.replace("version 3", "version 9"),
        "Licensed under the Apache License, Version 1.1",
        "This file is not released under the MIT License.",
        "They had all their rights read to them, reserved a table and renewed a driving license.",
    ],
)
def test_rejects_false_positives(scan, text):
    assert scan(text) == []


def test_finds_each_occurrence_exactly_once(scan):
    findings = scan("\n".join([*LICENSE_STATEMENTS, MIT] * 40))
    assert [finding.license for finding in findings] == [
        *LICENSE_STATEMENTS.values(),
        "MIT",
    ] * 40


def test_handles_edge_cases_and_reports_strictest_terms(spark):
    dual_licensed = "Released under the MIT License. Images are under CC BY-NC 4.0."
    rows = [
        *EDGE_CASE_TEXTS,
        (None, dual_licensed),
        (20, dual_licensed),
        (20, dual_licensed),
        (21, "long text " * 600_000 + "All rights reserved"),
    ]
    result_df = licenses.scan_licenses(
        with_clashing_columns(make_documents(spark, rows))
    ).select("doc_id", "licenses", "terms")
    expected = [
        (doc_id, ["CC-BY-NC-4.0", "MIT"], "non-commercial") for doc_id in (None, 20, 20)
    ]
    expected += [
        (21, ["All-Rights-Reserved"], "reserved"),
        *((doc_id, [], None) for doc_id in range(len(EDGE_CASE_TEXTS))),
    ]
    assert_rows(result_df, expected)
    assert licenses.scan_licenses(make_documents(spark, [])).isEmpty()


def test_custom_templates_require_matching_cue(spark):
    docs = make_documents(spark, ["For use within the house only."])
    custom_templates = [LicenseTemplate("House", "reserved", "use within the house")]
    assert_rows(
        licenses.scan_licenses(docs, custom_templates, cues="house").select("licenses"),
        [(["House"],)],
    )
    with pytest.raises(ValueError, match="a cue"):
        licenses.scan_licenses(docs, custom_templates)


def test_report_finds_exactly_the_declared_licenses(spark, any_tables):
    result_df = reports.document_licenses(spark, any_tables)
    texts = collect_rows(
        read_corpus_table(spark, any_tables, "documents").fillna(""), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted(
                name
                for statement, name in LICENSE_STATEMENTS.items()
                if statement in text
            ),
        )
        for doc_id, text in texts
    ]
    assert sum(
        bool(names) for _, names in expected
    ) > 10 and "Exchange" not in get_query_plan(result_df)
    assert_rows(result_df.select("doc_id", "licenses"), expected)
