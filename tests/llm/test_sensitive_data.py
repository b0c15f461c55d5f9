"""Tests for PII and secret detection and redaction. All addresses, numbers, names and credentials are synthetic."""

from random import Random

import pytest

from farelake.llm.pii import PiiSanitizer
from farelake.llm.queries import leaked_secrets, personal_data
from farelake.llm.secret_scan import SecretScanner
from tests.building import collect_sorted_rows
from tests.llm.brute_force import PERSONAL_DATA_RULES, SECRET_RULES, build_span_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    write_corpus,
)

FRAGMENTS = [
    *" .-_@+()\n:=\"'é\U0001f600a1",
    *(
        "a@b.c",
        "x.y@example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2",
        "4111 1111 1111 1111",
        "4111111111111112",
    ),
    *(
        "+1 (555) 010-0000",
        "PassWord = ",
        "api_key:",
        "apikey='",
        "toKen=",
        "ſecret=",
        "AKIA",
        "QRSTUVW2",
        "0a1b2c3d",
    ),
]
KEY = "9f3b7c1d5e8a2046bd"
TUTORIAL_KEY = "c4e1a7f09b3d6285ea"


@pytest.mark.parametrize(
    ("query", "rules"),
    [(personal_data, PERSONAL_DATA_RULES), (leaked_secrets, SECRET_RULES)],
)
def test_detected_spans_match_reference_regexes(
    spark, sample_dir, tmp_path, query, rules
):
    rng = Random(1)
    fuzzed_rows = [
        (5000 + n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for n in range(1500)
    ]
    rows = (
        [(10_000 + doc_id, text) for doc_id, text in read_sample_rows(sample_dir)]
        + fuzzed_rows
        + EDGE_CASE_ROWS
    )
    actual = collect_sorted_rows(query(spark, write_corpus(tmp_path, rows)))
    expected = sort_rows(
        (doc_id, *build_span_report(text, rules)) for doc_id, text in rows
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *report) for doc_id, report, _ in expected
    ]
    base_spans = [
        [span for span in row[-1].split(",") if span.partition(":")[0] in rules]
        for row in actual
    ]
    assert base_spans == [spans for *_, spans in expected]


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@" + "b." * 100_000,
        "\ufeffsee 1.2.3.4" * 20_000,
    ]
    actual = collect_sorted_rows(
        PiiSanitizer()
        .sanitise(documents(spark, enumerate(texts)))
        .selectExpr("doc_id", "size(entities)", "text")
    )
    assert actual == [
        (0, 0, texts[0]),
        (1, 0, texts[1]),
        (2, 0, texts[2]),
        (3, 1, "[EMAIL]."),
        (4, 20_000, "\ufeffsee [IP]" * 20_000),
    ]


def test_terms_are_removed_or_generalized_by_disclosure_risk(spark):
    texts = [
        "Ask Quibbleton, the harpist: qb@example.org",
        "The harpist QUIBBLETON is at QB@example.org, or ask the desk",
        "The harpist plays tonight.",
        *["Zorblat has +1 (555) 010-0000"] * 3,
        None,
        *(f"Ask the {generate_text(seed, 5)}" for seed in range(300)),
    ]
    actual = collect_sorted_rows(
        PiiSanitizer().sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    # The email is in 2 of 307 documents and "harpist" is in those plus one more: 1 + log(2/3) / log(307/2) = 0.92.
    assert [text for _, text in actual] == [
        "Ask , the [EMAIL_DETAIL]: [EMAIL]",
        "The [EMAIL_DETAIL]  is at [EMAIL], or ask the desk",
        "The [EMAIL_DETAIL] plays tonight.",
        *["[PHONE_DETAIL] has [PHONE]"] * 3,
        *texts[6:],
    ]


def test_name_in_single_document_is_generalized_only_if_rare_and_near_entity(spark):
    texts = [
        "Ask Émberwick about fernlore at ew@example.org, or write to émberwick",
        f"Thistledown {'and so on ' * 3}td@example.org",
        "Ask Marrowgate about it.",
        *(f"Ask the {generate_text(seed, 5)}" for seed in range(50)),
    ]
    actual = collect_sorted_rows(
        PiiSanitizer().sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        "Ask [EMAIL_DETAIL] about fernlore at [EMAIL], or write to [EMAIL_DETAIL]",
        f"Thistledown {'and so on ' * 3}[EMAIL]",
        *texts[2:],
    ]


def test_only_confirmed_terms_are_sanitized_in_documents_without_entities(spark):
    texts = [
        *(f"Quibbleton {n} qb@example.org" for n in range(10)),
        *["Zorblat has 10.0.0.1"] * 10,
        *["Quibbleton met Zorblat."] * 2,
        *["Nobody has met us."] * 300,
    ]
    actual = collect_sorted_rows(
        PiiSanitizer().sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *(f"[EMAIL_DETAIL] {n} [EMAIL]" for n in range(10)),
        *["[IP_DETAIL] has [IP]"] * 10,
        *["[EMAIL_DETAIL] met Zorblat."] * 2,
        *texts[22:],
    ]


def test_term_entity_co_occurrence_is_counted_at_document_level(spark):
    filler = "and so on " * 5
    texts = [
        *(f"Quibbleton {filler}{n} qb@example.org" for n in range(2)),
        *(f"Zorblat {filler * (n > 1)}{n} zb@example.org" for n in range(10)),
        *[filler] * 300,
    ]
    actual = collect_sorted_rows(
        PiiSanitizer().sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *(f" {filler}{n} [EMAIL]" for n in range(2)),
        *(f" {filler * (n > 1)}{n} [EMAIL]" for n in range(10)),
        *texts[12:],
    ]


def test_redacts_many_distinct_emails_in_one_document(spark):
    emails = " ".join(f"u{number}@example.org" for number in range(50_000))
    sanitized_df = PiiSanitizer().sanitise(
        documents(spark, [(1, emails), (2, "nobody")])
    )
    assert collect_sorted_rows(sanitized_df, "doc_id", "text") == [
        (1, " ".join(["[EMAIL]"] * 50_000)),
        (2, "nobody"),
    ]


def test_redacts_only_live_credentials_with_few_owners(spark):
    rows = [
        *(
            (n, f"é token = '{KEY}' and password={TUTORIAL_KEY} {n}", "aa", "one")
            for n in range(12)
        ),
        (12, f"password={TUTORIAL_KEY}", "aa", "two"),
        (13, f"see {TUTORIAL_KEY}", "aa", None),
        (
            14,
            "api_key=YOUR_API_KEY_HERE secret: settings.secret_key 4111111111111111",
            "aa",
            "two",
        ),
        (15, "ghp_" + "Zq7Lm2Xv" * 4, "aa", "two"),
        (16, None, None, None),
    ]
    docs_df = documents(spark, rows)
    redacted_df = SecretScanner().redact(docs_df, length_column="n_chars")
    expected_texts = [row[1].replace(KEY, "[SECRET]") for row in rows[:15]] + [
        "[SECRET]"
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        *((n, text, len(text)) for n, text in enumerate(expected_texts)),
        (16, None, None),
    ]
    verdicts = set(
        collect_sorted_rows(
            SecretScanner().ownership(docs_df), "n_owners", "n_repositories", "verdict"
        )
    )
    assert verdicts == {
        (1, 12, "live"),
        (3, 14, "example"),
        (1, 1, "placeholder"),
        (1, 1, "live"),
    }


def test_secret_with_two_owners_is_classified_as_example_only_with_many_repositories(
    spark,
):
    rows = [
        (n, f"{TUTORIAL_KEY} {KEY * (n < 9)}", f"repository {n}", f"owner {n % 2}")
        for n in range(10)
    ]
    scanner = SecretScanner(owner="source", repository="lang")
    assert collect_sorted_rows(
        scanner.ownership(documents(spark, rows)), "n_repositories", "verdict"
    ) == [
        (9, "live"),
        (10, "example"),
    ]
