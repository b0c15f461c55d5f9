"""Tests that pruning candidates by size and by distinctive words does not drop any license match."""

import re
from random import Random

from farelake.llm.license_scan import scan_licenses
from farelake.llm.license_templates import (
    PROPRIETARY_LICENSE_ID,
    LICENSE_TEXTS,
    get_standard_templates,
)
from farelake.llm.queries import document_licenses
from tests.building import collect_sorted_rows
from tests.llm.brute_force import licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_sample_rows,
)


def names(spark, texts, **options):
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts)), **options)
    )
    return [[match.license for match in matches] for _, matches in rows]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, licenses(text, get_standard_templates()))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    actual = collect_sorted_rows(
        document_licenses(spark, sample_dir), "doc_id", "license", "dice"
    )
    assert actual == [
        (doc_id, *(matches[0] if matches else (None, None)))
        for doc_id, matches in expected
    ]
    assert any(matches for _, matches in expected)


def test_edited_templates_and_edge_cases_match_brute_force(spark):
    rng = Random(1)
    templates = get_standard_templates()
    # License texts with words deliberately replaced.
    edited_texts = [
        apply_random_edits(
            template_text, rng.random(), rng.randint(0, len(template_text) // 40)
        )
        for _, template_text in templates * 3
    ]
    rows = [
        *enumerate(
            f"{generate_text(n, n % 3 * 15)}\n\n{text}"
            for n, text in enumerate(edited_texts)
        ),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, licenses(text, templates)) for doc_id, text in rows]
    assert collect_sorted_rows(scan_licenses(documents(spark, rows))) == sort_rows(
        expected
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    templates = get_standard_templates()
    assert [
        matches[0] for matches in names(spark, [text for _, text in templates])
    ] == [name for name, _ in templates]


def test_detects_comment_headers_inline_notices_and_spelling_variants(spark):
    header = "\n".join(f"// {line}" for line in LICENSE_TEXTS["MIT"].splitlines())
    texts = [
        f"{header}\n\n{generate_text(1, 500)}",
        f"{generate_text(2, 20)} RELEASED UNDER THE ISC LICENCE! {generate_text(3, 20)}\nLicensed under CC BY-NC 4.0",
        "A license is needed to fish under the bridge.",
    ]
    assert names(spark, texts) == [["MIT"], ["CC-BY-NC-4.0", "ISC"], []]


def format_license_comment(license_id):
    license_text = re.sub(
        r"\s+(?=[123]\. |THIS SOFTWARE IS)", "\n\n", LICENSE_TEXTS[license_id]
    )
    return "\n".join(f" * {line}" for line in license_text.splitlines())


def test_detects_multi_paragraph_license_in_long_text(spark):
    before = generate_text(1, 400)
    after = generate_text(2, 400)
    cases = [
        (name, text)
        for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-3.0")
        for text in (
            f"{format_license_comment(name)}\n\n{after}",
            f"{before}\n\n{format_license_comment(name)}\n\n{after}",
            f"{before}\n{format_license_comment(name)}\n{after}",
            " ".join(f"{before} {LICENSE_TEXTS[name]} {after}".split()),
            "\n".join([before, *LICENSE_TEXTS[name].split(), after]),
        )
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    )
    assert actual == [(n, [(name, 1.0)]) for n, (name, _) in enumerate(cases)]


def test_handles_similar_licenses_in_one_text_and_many_repeated_lines(spark):
    reworded = format_license_comment("BSD-2-Clause").replace(
        "COPYRIGHT HOLDER", "AUTHOR"
    )
    texts = [
        f"{reworded}\n\n{format_license_comment('BSD-3-Clause')}\n\n{generate_text(1, 400)}",
        "All rights reserved.\n" * 10_000
        + f"{format_license_comment('BSD-2-Clause')}\n{generate_text(2, 400)}",
    ]
    assert names(spark, texts) == [
        ["BSD-3-Clause", "BSD-2-Clause"],
        ["BSD-2-Clause", PROPRIETARY_LICENSE_ID],
    ]


def test_supports_custom_templates(spark):
    custom_templates = [
        ("b", "share and enjoy"),
        ("a", "Share, and enjoy!"),
        ("too short", "share"),
    ]
    assert names(spark, ["share and enjoy", "share"], templates=custom_templates) == [
        ["a"],
        [],
    ]
    assert names(spark, ["share and enjoy"], templates=[]) == [[]]
