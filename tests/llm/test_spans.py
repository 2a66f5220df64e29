"""Tests for detecting and redacting secrets and PII. All credentials, addresses and numbers here are fake."""

import hashlib
import random
import re

import pytest

from starloom.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from starloom.llm.secret_scan import (
    OwnershipSettings,
    redact_secrets,
    scan_secrets,
    secret_report,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


# Each kind maps to (reference regex, capture group of the value, value validator).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        lambda value: len(value) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, lambda value: len(value) >= 20),
    "hex": ("[0-9a-f]+", 0, lambda value: len(value) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        0,
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", 0, is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0,
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    "token",
    "API_Key",
    "paſswd",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Q7" * 4,
    "0a1b2c3d4e5f",
    "x",
    "\U0001f600",
]
PII_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1.2",
    "0255",
    "256",
    "+1",
    " (555) ",
    "-",
    " ",
    "4111111111111111",
    "é",
    "_",
]


def key(seed: int) -> str:
    return hashlib.sha1(str(seed).encode()).hexdigest()


@pytest.mark.parametrize(
    ("report", "kinds", "parts"),
    [
        (secret_report, SECRET_RULES, SECRET_FRAGMENTS),
        (personal_data_report, PII_RULES, PII_FRAGMENTS),
    ],
)
def test_base_spans_match_brute_force(
    spark, corpus_of, sample_texts, report, kinds, parts
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "\n".join(random_texts), *sample_texts]
    actual = collect_sorted_by_id(report(spark, corpus_of(texts)))
    for row, text in zip(actual, texts, strict=True):
        spans = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, (pattern, group, is_valid)) in enumerate(kinds.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[group])
        )
        formatted_spans = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{kind}"] == sum(span[3] == kind for span in spans) for kind in kinds
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
    assert all(sum(row[f"n_{kind}"] for row in actual) > 10 for kind in kinds)


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark, corpus_of):
    size = 200_000
    corpus_dir = corpus_of(
        [
            "a" * size + " @",
            "1 " * size,
            "1" * size + ".1",
            "a@b" + ".c" * size,
            "token=" + "f0" * size,
        ]
    )
    pii_rows = collect_sorted_by_id(personal_data_report(spark, corpus_dir))
    secret_rows = collect_sorted_by_id(secret_report(spark, corpus_dir))
    assert [row["spans"] for row in pii_rows] == [
        "",
        "",
        "",
        f"email:0:{3 + 2 * size}",
        "",
    ]
    assert secret_rows[-1]["spans"] == f"assign:0:{6 + 2 * size},hex:6:{6 + 2 * size}"


def test_assignment_span_includes_name_but_only_value_is_masked(spark, corpus_of):
    corpus_dir = corpus_of(['\U0001f600 {"API_KEY" : "k3Yv4lu3"} token=short'])
    [row] = collect_sorted_by_id(secret_report(spark, corpus_dir))
    assert (row["n_assign"], row["spans"]) == (1, "assign:4:24")
    assert row["base_sha256"] == hashlib.sha256(b"assign:4:24").hexdigest()
    masked = redact_secrets(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert masked.first().text == '\U0001f600 {"API_KEY" : "[SECRET]"} token=short'


@pytest.fixture(scope="module")
def repositories(spark):
    opaque_token = "Zq3" + key(7)[:14].upper() + "wxyzstuvmn"
    rows = [
        (
            f"owner {n % 5}",
            f"fork {n}",
            f"as in the manual: {key(1)} or {opaque_token[::-1]}",
        )
        for n in range(10)
    ]
    rows += [
        ("careless", f"service {n}", f"é token = '{key(2)}' and {opaque_token}.")
        for n in range(10)
    ]
    rows += [(owner, "shared", f"key {key(3)}") for owner in ("one", None)]
    rows += [
        ("writer", "docs", "password: your_password"),
        ("admin", "setup", "db://root:hunter2@host"),
    ]
    rows_with_ids = [(doc_id, *row, len(row[-1])) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, user string, repo string, text string, n_chars int"
    )


def test_ownership_distinguishes_examples_from_live_credentials(repositories):
    actual = [
        [
            (
                finding["kind"],
                finding["n_owners"],
                finding["n_repositories"],
                finding["verdict"],
            )
            for finding in row["findings"]
        ]
        for row in collect_sorted_by_id(
            scan_secrets(repositories, OwnershipSettings("user", "repo"))
        )
    ]
    assert actual[:10] == [[("hex", 5, 10, "example")]] * 10
    assert (
        actual[10:20]
        == [[(kind, 1, 10, "live") for kind in ("assign", "hex", "opaque")]] * 10
    )
    assert actual[20:22] == [[("hex", 2, 2, "uncertain")]] * 2
    assert actual[22:] == [
        [("assign", 1, 1, "placeholder")],
        [("url_password", 1, 1, "uncertain")],
    ]


def test_redaction_masks_only_potentially_live_secrets(repositories):
    before = collect_sorted_by_id(repositories)
    after = collect_sorted_by_id(
        redact_secrets(repositories, OwnershipSettings("user", "repo"))
    )
    changed_texts = {
        row["text"]
        for row, original in zip(after, before, strict=True)
        if row != original
    }
    assert changed_texts == {
        "é token = '[SECRET]' and [SECRET].",
        "key [SECRET]",
        "db://root:[SECRET]@host",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in after)


def collect_discovered_entities(result, texts: list[str]) -> set[tuple[str, str]]:
    return {
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in collect_sorted_by_id(result.documents)
        for span in row["spans"]
        if span["rank"] == len(PII_RULES)
    }


def test_bootstrapping_learns_patterns_iteratively_from_seeds(spark):
    local_numbers = [f"(555) 010-{n:04d}" for n in range(20)]
    texts = [f"Please call me on +1 555 010 {n:04d}" for n in range(60)]
    texts += [f"Please call me on {number}" for number in local_numbers]
    texts += [f"Our hotline: {number}" for number in [*local_numbers, "0800/77-77"]]
    texts += [f"printed in {year}-01" for year in range(1990, 2020)] + [
        "printed in +1 555 010 0000"
    ] * 100
    docs = documents(spark, texts)
    one_step, all_steps = (
        find_personal_data(docs, settings=BootstrapSettings(steps=steps))
        for steps in (1, 3)
    )
    assert collect_discovered_entities(one_step, texts) == {
        ("phone", number) for number in local_numbers
    }
    assert collect_discovered_entities(all_steps, texts) == {
        ("phone", number) for number in [*local_numbers, "0800/77-77"]
    }
    assert {row.pattern for row in all_steps.patterns.collect()} == {
        "on _",
        "me on _",
        "hotline _",
        "our hotline _",
    }


def test_seeds_can_introduce_new_entity_kind(spark):
    texts = [f"ask for badge EMP-{n}00{n}." for n in range(1, 8)] + [
        "see part EMP-9009"
    ]
    seeds = [("staff", f"emp-{n}00{n}") for n in range(1, 7)] + [
        (None, "EMP-9009"),
        ("staff", None),
    ]
    result = find_personal_data(
        documents(spark, texts),
        spark.createDataFrame(seeds, "kind string, value string"),
    )
    assert collect_discovered_entities(result, texts) == {
        ("staff", f"EMP-{n}00{n}") for n in range(1, 8)
    }


def test_redaction_masks_pii_by_kind_and_preserves_other_data(spark):
    redacted_by_text = {
        f"Please call me on +1 555 010 {n:04d}.": "Please call me on [PHONE]."
        for n in range(9)
    }
    redacted_by_text["\U0001f600 call me on (555) 010-7777 today"] = (
        "\U0001f600 call me on [PHONE] today"
    )
    redacted_by_text["é a@b.org from 10.0.0.1\n" * 5000] = (
        "é [EMAIL] from [IP]\n" * 5000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "printed in 1990-01",
        *redacted_by_text,
        *redacted_by_text,
    ]
    conflicting_columns = dict.fromkeys(
        ("carried", "row", "base", "tokens", "spans"), 1
    )
    docs = documents(spark, texts).selectExpr(
        "*",
        "length(text) as n_chars",
        *(f"1 as {name}" for name in conflicting_columns),
    )
    assert collect_sorted_by_id(redact_personal_data(docs)) == [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": None if text is None else len(text),
            **conflicting_columns,
        }
        for doc_id, text in enumerate(
            redacted_by_text.get(text, text) for text in texts
        )
    ]
    assert redact_personal_data(docs.limit(0)).collect() == []


def test_mask_offsets_are_correct_after_invalid_utf8(spark):
    # Deliberately invalid UTF-8: an encoded surrogate and a truncated multibyte character.
    corrupted = b"\xed\xa0\x80 \xf0\x9f token=" + key(1).encode() + b" end"
    docs = spark.sql(
        f"select 1L as doc_id, string(x'{corrupted.hex()}') as text, 'web' as source"
    )
    assert (
        redact_secrets(docs).first().text.replace("\ufffd", "")
        == "  token=[SECRET] end"
    )
