"""Test PII and secret detection. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re
import string
import uuid

import pytest

from sojourn.llm.jobs import leaked_secrets, personal_data
from sojourn.llm.pii import find_personal_data, redact_personal_data
from sojourn.llm.secret_scan import SecretScanner, find_secrets, learn_identifiers
from tests.comparing import assert_same_rows, rows_of
from tests.inspecting import get_physical_plan
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

CARD = "4111 1111 1111 1111"


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
FRAGMENTS = [
    *" \n.-+@()_=:'\"é🙂a7",
    *(
        CARD,
        "4111111111111111",
        "1.2.3.4",
        "0255",
        "256",
        "9" * 12,
        "a@b.c",
        "+1 (555) 010",
        "-99",
    ),
    *("ToKen", "api_key", "paſſword", "secret: ", "AKIA", "Q7" * 6, "0fe9" * 4),
]


def expected_span_summary(doc_id: int, text: str | None, rules: dict) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = (sum(span[1] == rank for span in spans) for rank in range(len(rules)))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def collect_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    spans_df = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in spans
        ]
        for doc_id, spans in sorted(spans_df.collect())
    ]


@pytest.mark.parametrize(
    "job, kinds", [(personal_data, PII_RULES), (leaked_secrets, SECRET_RULES)]
)
def test_common_span_types_match_reference_regexes(
    spark, sample_dir, tmp_path, job, kinds
):
    rng = random.Random(0)
    fuzz_rows = [(-n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(1, 1500)]
    rows = fuzz_rows + make_edge_case_rows() + read_sample_rows(sample_dir)
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = job(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("spans"), [expected_span_summary(*row, kinds) for row in rows]
    )


def test_validates_checksums_and_adjusts_score_by_context(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    cases = {
        f"🙂 {CARD}": [("card", CARD, 0.8)],
        f"my Visa is {CARD}": [("card", CARD, 1.0)],
        f"{CARD} (order)": [("card", CARD, 0.6)],
        "card 4111 1111 1111 1112": [],
        f"to {iban}.": [("iban", iban, 0.8)],
        f"to {iban[:-1]}3.": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.8)],
        "serial 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing 123456780": [("routing", "123456780", 0.6)],
        "routing 123456781": [],
        "just 123456780": [],
        "call (212) 555-0100": [("tel", "(212) 555-0100", 0.6)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
    }
    assert collect_spans(spark, list(cases)) == list(cases.values())
    assert collect_spans(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


def test_context_window_extends_past_adjacent_numbers(spark):
    # These numbers are synthetic test data.
    tel_spans = [("tel", f"212-555-010{n}", 0.6) for n in range(3)]
    a, b, c = (span[1] for span in tel_spans)
    cases = {
        f"Call {a} or {b}": tel_spans[:2],
        f"\ufeff🙂 fax {a}, {b}, {c}": tel_spans,
        f"{a}, {b} (fax)": tel_spans[:2],
        "routing 123456780, 123456780": [("routing", "123456780", 0.6)] * 2,
        f"call {a}{'🙂' * 23}{b}": tel_spans[:2],
        f"call {a}{'🙂' * 24}{b}": tel_spans[:1],
    }
    assert collect_spans(spark, list(cases)) == list(cases.values())
    redacted_df = redact_personal_data(
        make_documents_df(spark, [(1, f"Call {a} or {b}")])
    )
    assert rows_of(redacted_df.select("text")) == [("Call [TEL] or [TEL]",)]


def test_detects_ibans_and_cards_with_trailing_text(spark):
    iban = "BE68 5390 0754 7034"
    cases = {
        f"{iban} EUR 100": [("iban", iban, 0.8)],
        f"{iban} 2024": [("iban", iban, 0.8)],
        "BE68539007547034 BIC": [("iban", "BE68539007547034", 0.8)],
        f"card {CARD} 12/29": [("pan", CARD, 0.6)],
        "3782 822463 10005 12/29 cvv": [("pan", "3782 822463 10005", 0.6)],
        "card 4111 1111 1111 1112 12/29": [],
        f"readings {CARD} 12": [],
    }
    assert collect_spans(spark, list(cases)) == list(cases.values())


def test_detects_cards_embedded_in_digit_runs(spark):
    # These card numbers are synthetic test data.
    visa = CARD.replace(" ", "")
    other_card = "7000000000000005"
    cases = {
        f"🙂 {other_card} {visa}": [("pan", other_card, 0.7), ("pan", visa, 0.7)],
        f"4111111111111112-{visa}": [("pan", visa, 0.7)],
        f"order 2024 {visa} 12": [("pan", visa, 0.5)],
        f"card 2024 {visa}": [("pan", visa, 1.0)],
        f"card 2025 {CARD}": [("pan", CARD, 0.6)],
        f"card 2024{visa}": [],
    }
    assert collect_spans(spark, list(cases)) == list(cases.values())


def test_embedded_card_detection_matches_brute_force(spark):
    def is_card(value: str) -> bool:
        return PII_RULES["card"][1](re.match(".*", value))

    def find_embedded_cards(run: str) -> list[str]:
        groups = list(re.finditer("[0-9]+", run))
        candidates = (
            run[first.start() : last.end()] for first in groups for last in groups
        )
        return [] if is_card(run) else list(filter(is_card, candidates))

    rng = random.Random(0)
    group_sizes = (
        rng.choices([1, 2, 4, 4, 6, 14, 16, 19, 20], k=1 + n % 12) for n in range(300)
    )
    runs = [
        rng.choice(" -").join(str(rng.randrange(10**k)) for k in sizes)
        for sizes in group_sizes
    ]
    actual = collect_spans(spark, runs, min_score=0)
    assert [[s[1] for s in spans if s[0] == "pan"] for spans in actual] == list(
        map(find_embedded_cards, runs)
    )


def test_redaction_scales_to_long_runs_and_many_spans(spark):
    num_spans = 30_000
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    docs_df = make_documents_df(
        spark, list(enumerate([*texts, "é 1.2.3.4 " * num_spans]))
    )
    expected = [*texts[:3], "[EMAIL]", "é [IP] " * num_spans]
    assert_same_rows(
        redact_personal_data(docs_df).select("doc_id", "text"), enumerate(expected)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f"🙂{CARD}﻿ a@b.c,1.2.3.4": "🙂[CARD]﻿ [EMAIL],[IP]",
        "to 1.2.3.4x@5.6.7.8.example!": "to [EMAIL]!",
    }
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), *((0, text) for text in cases)]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*make_edge_case_rows(), *((0, text) for text in cases.values())]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_pii_detection_avoids_python_udfs_and_shuffles(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(personal_data(spark, sample_dir))
    )


def test_empty_input_produces_empty_results(spark):
    docs_df = make_documents_df(spark, [])
    assert learn_identifiers(docs_df) == []
    assert all(
        f(docs_df).isEmpty()
        for f in (find_personal_data, redact_personal_data, find_secrets)
    )


SECRET_TEMPLATES = [
    'auth_key = "{}"',
    "Authorization: Bearer {}",
    "db://app:{}@host",
    "SIGNING_KEY_2: {}",
]


def test_reports_random_strings_only_in_credential_contexts():
    rng, scanner = random.Random(0), SecretScanner()
    for template in SECRET_TEMPLATES * 25:
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 60))
        )
        text = f"{generate_text(1, 90)}\n{template.format(value)}\nlog({value}) {generate_text(2, 90)}"
        start = text.index(value)
        assert [span[:3] for span in scanner.scan(text)] == [
            ("novel", start, start + len(value))
        ]
        assert scanner.scan(f"the basic {value} of a key, or id = {value}") == []


# Generate synthetic keys in the formats that real services issue.
KEY_GENERATORS = {
    "uuid": lambda rng: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    "hex": lambda rng: rng.randbytes(20).hex().upper(),
    "lower": lambda rng: "".join(
        rng.choices(string.ascii_lowercase + string.digits, k=32)
    ),
    "mixed": lambda rng: "".join(
        rng.choices(string.ascii_letters + string.digits, k=32)
    ),
    "letters": lambda rng: "".join(rng.choices(string.ascii_letters, k=32)),
    "prefixed": lambda rng: "quokka_live_" + rng.randbytes(16).hex().upper(),
}


@pytest.mark.parametrize("count", [3, 10, 100])
@pytest.mark.parametrize("form", KEY_GENERATORS)
def test_detects_all_keys_on_consecutive_lines(form, count):
    rng, scanner = random.Random(0), SecretScanner()
    for template in [*SECRET_TEMPLATES, "NAME_KEY={}"]:
        keys = [KEY_GENERATORS[form](rng) for _ in range(count)]
        lines = "\n".join(map(template.format, keys))
        for text in (lines, f"{generate_text(1, 90)}\n{lines}\n{generate_text(2, 90)}"):
            assert [text[span.start : span.end] for span in scanner.scan(text)] == keys


@pytest.mark.parametrize("form", KEY_GENERATORS)
def test_placeholders_among_keys_are_not_reported(form):
    rng, scanner = random.Random(0), SecretScanner()
    for placeholder in ("YOUR_PRIVATE_PASSWORD_HERE", "x" * 32, str(uuid.UUID(int=0))):
        keys = [KEY_GENERATORS[form](rng) for _ in range(10)]
        text = "\n".join(
            f"NAME_KEY={value}" for value in [*keys[:5], placeholder, *keys[5:]]
        )
        assert [text[span.start : span.end] for span in scanner.scan(text)] == keys


@pytest.mark.parametrize("place", SECRET_TEMPLATES)
@pytest.mark.parametrize(
    "value",
    [
        "YOUR_PRIVATE_PASSWORD_HERE",
        "defaultConnectionString",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
        "self.configuration.credentials",
        "quokka_wombat_numbat_2",
    ],
)
def test_ignores_compressible_identifiers_and_placeholders(place, value):
    code = f"def load(quokka_wombat_numbat):\n    {place.format(value)}\n"
    assert SecretScanner().scan(code) == []


def test_learned_identifier_words_suppress_false_positives(spark):
    identifiers = (
        "quokka_wombat wombatNumbat numbat_quokka QuokkaNumbatWombat "
        + "copied_often " * 9
    )
    docs_df = make_documents_df(
        spark, [(1, identifiers), (2, "auth = quokkaWombatNumbat")]
    )
    vocabulary = learn_identifiers(docs_df)
    assert vocabulary == ["numbat", "quokka", "wombat"]
    span_counts = (
        find_secrets(docs_df, words).selectExpr("sum(size(spans))")
        for words in ([], vocabulary)
    )
    assert list(map(rows_of, span_counts)) == [[(1,)], [(0,)]]
