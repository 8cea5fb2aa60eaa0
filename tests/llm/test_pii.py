"""Test PII detection against a pure Python reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from hirelake.llm import pii, queries
from hirelake.llm.corpus import Corpus
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, generate_text
from tests.made_up import make_dataframe


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in "0123456789"]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def discover_pii_values(spark, texts: list[str], **options) -> set[str]:
    detections = pii.find_personal_data(
        documents(spark, list(enumerate(texts))), **options
    ).collect()
    return {
        texts[n][s.start : s.end]
        for n, spans in detections
        for s in spans
        if s.kind not in REFERENCE_DETECTORS
    }


def test_detects_known_formats_in_fuzzed_and_edge_case_texts(spark):
    fragments = [*" .-+@()_%a1🚀é\n", "a@b.c", "1.2.3.", "255", "256", "0007"]
    fragments += ["+1 (555) ", "4111 1111 ", "11111111"]
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(1000, 4000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(7, f"{VERY_LONG_TEXT} a@b.org")] * 2,
        (None, "1.2.3.4 1.2.3.99999999999"),
    ]
    detections = pii.find_personal_data(documents(spark, rows)).collect()
    known_format_spans = [
        (n, [s[:3] for s in spans if s.kind in REFERENCE_DETECTORS])
        for n, spans in detections
    ]
    assert {span[0] for _, spans in known_format_spans for span in spans} == set(
        REFERENCE_DETECTORS
    )
    assert sorted(map(repr, known_format_spans)) == sorted(
        repr((n, find_reference_spans(text))) for n, text in rows
    )


def test_long_repetitive_texts_do_not_overflow_stack_or_hang(spark):
    texts = ["7" * 300_000, "1-" * 200_000, "a" * 300_000 + "@"]
    texts += ["a@b" + ".c" * 100_000, "a@b.cd " * 20_000]
    detections_df = pii.find_personal_data(documents(spark, list(enumerate(texts))))
    assert_rows(
        detections_df.selectExpr("doc_id", "size(spans)"),
        list(enumerate([0, 0, 0, 1, 20_000])),
    )


def test_bootstrapping_expands_from_seeds_each_iteration(spark):
    texts = [
        f"{generate_text(n)}. Reach me at user{n}@mail.example {generate_text(-n)}"
        for n in range(1, 9)
    ]
    handles = {f"@handle_{n}" for n in range(4)}
    texts += [f"{generate_text(handle)} reach ME at: {handle}" for handle in handles]
    texts += [
        f"{generate_text(handle)} signed by {handle}"
        for handle in [*handles, "AB-20931"]
    ]
    texts += [
        "Order AB-20931 stands anywhere",
        "part number XK-99120",
        "reach me at home",
    ]
    assert (
        discover_pii_values(spark, texts, settings=pii.BootstrapConfig(iterations=1))
        == handles
    )
    assert discover_pii_values(spark, texts) == handles | {"AB-20931"}


def test_bootstrapping_follows_long_pattern_chains(spark):
    prefixes = ["badge", "ticket", "locker", "permit", "voucher"]
    linking_ids = [
        [f"ID-{step}000{n}" for n in range(3)] for step in range(len(prefixes) + 1)
    ]
    texts, seed_values = [], list(linking_ids[0])
    for step, prefix in enumerate(prefixes):
        pattern_seeds = [f"SEED-{step}00{n}" for n in range(4)]
        texts += [
            f"{prefix} {value}"
            for value in [*pattern_seeds, *linking_ids[step], *linking_ids[step + 1]]
        ]
        seed_values += pattern_seeds
    seeds_df = make_dataframe(spark, list(zip(seed_values)), "value string")
    assert discover_pii_values(spark, texts, seeds=seeds_df) == set(seed_values).union(
        *linking_ids
    )


def test_detects_short_and_digit_free_usernames(spark):
    usernames = {"john.smith", "anne-marie.müller", "@bob", "j_d"}
    texts = [f"Reach me at user{n}@mail.example" for n in range(12)]
    texts += [
        f"Reach me at {value}."
        for value in [*usernames, "5pm", "e.g", "mid-week", "weekends"]
    ]
    assert discover_pii_values(spark, texts) == usernames


def test_common_words_and_duplicates_do_not_create_patterns(spark):
    texts = [f"in the user{n}@mail.example" for n in range(8)] + ["in the XK-99120"]
    texts += (
        ["in the house " * 50]
        + ["write to one@mail.example"] * 30
        + ["write to ZZ-12345"]
    )
    assert discover_pii_values(spark, texts) == set()


def test_custom_seeds_bootstrap_new_patterns(spark):
    seed_values = [f"E-1000{n}" for n in range(4)]
    texts = [f"Staff badge {badge}." for badge in [*seed_values, "F-77777"]]
    seeds_df = make_dataframe(spark, list(zip([*seed_values, None])), "value string")
    assert discover_pii_values(spark, texts, seeds=seeds_df) == {
        *seed_values,
        "F-77777",
    }


def test_query_matches_python_reference(spark, medium_data):
    expected = []
    for row in Corpus(spark, medium_data).documents().collect():
        spans = find_reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(queries.personal_data(spark, medium_data), expected)
