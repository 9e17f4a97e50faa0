"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import random
import re

from tests.llm.corpus import generate_text, uses_python_worker
from tests.support import assert_rows, get_physical_plan
from tillhouse.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapSettings,
    find_personal_data,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_seeds(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(docs, stored_plans, no_broadcast):
    parts = [
        "a",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "é",
        "1",
        "255",
        "256",
        "007",
        "x@y.z",
        "1.2.3",
        "\n",
        "(555)",
    ]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-0199", "9" * 12]
    rows = [(n, "".join(random.Random(n).choices(parts, k=40))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (402, "a@b.c_d@e.f"),
        (None, "at 10.0.0.1"),
        rows[0],
        (1, "same id 1.1.1.1"),
    ]
    pii_df = find_personal_data(docs(rows))
    seeds = [
        (doc_id, [span[:3] for span in spans if span.kind != DISCOVERED_KIND])
        for doc_id, spans in pii_df.collect()
    ]
    assert_rows(seeds, [(doc_id, find_reference_seeds(text)) for doc_id, text in rows])
    assert {
        span[0] for _, spans in seeds for span in spans
    } == REFERENCE_PATTERNS.keys()
    assert not uses_python_worker([*stored_plans, get_physical_plan(pii_df)])


def test_handles_very_long_character_runs_and_texts(docs):
    long_runs = f"{'1' * 300_000} {'a' * 300_000} b@c{'.d' * 50_000} {'1 ' * 100_000}"
    ((_, spans),) = find_personal_data(
        docs([(1, long_runs + "x, 10.0.0.1" * 5000)])
    ).collect()
    seeds = [span for span in spans if span.kind != DISCOVERED_KIND]
    assert [span.kind for span in seeds] == ["email"] + ["ip"] * 5000
    assert seeds[-1].end == len(long_runs) + 55_000


def test_bootstrapping_discovers_identifiers_iteratively(docs):
    usernames = [f"user{n}x77" for n in range(8)]
    mentions = [
        *(f"reach me: person{n}@example.org" for n in range(40)),
        *(f"Reach me {username}" for username in usernames),
        *(f"account name {username}" for username in usernames),
        "account name second9hand",
        # A common word must not become a context pattern, even if most identifiers that follow it are seeds.
        *(f"ba other{n}@example.org" for n in range(10)),
        "ba model3000",
        "unrelated part12345",
    ]
    rows = [
        (n, f"{generate_text(n, 60)} {mention} tail{'abcdefgh'[n % 8] * (n // 8)}")
        for n, mention in enumerate(mentions)
    ]

    def discover_identifiers(**settings):
        pii_rows = find_personal_data(
            docs(rows), BootstrapSettings(**settings)
        ).collect()
        return {
            rows[n][1][span.start : span.end]
            for n, spans in pii_rows
            for span in spans
            if span.kind == DISCOVERED_KIND
        }

    assert discover_identifiers(iterations=1) == set(usernames)
    assert discover_identifiers() == {*usernames, "second9hand"}


def test_handles_empty_input(docs):
    assert find_personal_data(docs([])).count() == 0
