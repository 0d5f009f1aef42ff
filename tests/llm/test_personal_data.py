"""All addresses, numbers and keys in this module are synthetic test data."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from gridstar.llm.mentions import find_mentions
from gridstar.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def reference_matches(text):
    """Return (kind, start, end) for each match of a standard PII format, using naive regexes and validators."""

    def is_luhn_valid(digits):
        return (
            sum(
                [d, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d]][i % 2]
                for i, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(char) for char in match[0] if char.isdigit()])
    ]


def discover_pii(spark, texts, *args):
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(texts)), *args).collect()
    )
    return {
        texts[n][span.start : span.end]: span.kind
        for n in spans_by_doc
        for span in spans_by_doc[n]
        if not span.by_format
    }


FRAGMENTS = [
    *"@._-+( )\né𝔘",
    "a",
    "a@b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2.3.4",
    CARD_NUMBER,
    "+49 30 1234567",
    "1.2",
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_format_detection_matches_reference(text):
    assert sorted(
        mention[:3] for mention in find_mentions(text) if mention.kind
    ) == sorted(reference_matches(text))


def test_repetitive_input_is_scanned_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1", "1 ", "-", "a.", "(1"):
        find_mentions("7 @ " + fragment * 100_000)
    assert time.process_time() - start < 10


def test_bootstrapping_discovers_new_formats_then_new_contexts(spark):
    texts = [
        f"{generate_prose(n, 8)} hotline: +49 30 555{n:04} {generate_prose(-n, 8)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_prose(n, 8)} hotline: 030 555-{n:04} {generate_prose(n + 99, 8)}"
        for n in range(100, 130)
    ]
    texts += [
        "written on the wall was 030 555-9999 in red",
        "released on 2019-03-10 as build 20190310",
        generate_prose(1, 99),
    ]
    first_generation = {f"030 555-{n:04}": "phone" for n in range(100, 130)}
    assert (
        discover_pii(spark, texts, None, BootstrapConfig(generations=1))
        == first_generation
    )
    assert discover_pii(spark, texts) == first_generation | {"030 555-9999": "phone"}


def test_bootstrapping_ignores_duplicates_and_ambiguous_contexts(spark):
    texts = ["ticket ann@example.org"] * 50 + ["ticket AB123456", "see XY-987654"]
    texts += [
        f"see {value}"
        for n in range(20)
        for value in (f"user{n}@example.org", f"10.0.0.{n}")
    ]
    assert discover_pii(spark, texts) == {}


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    texts = [
        f"{generate_prose(n, 5)} patient=PX{n:06}, {generate_prose(-n, 5)}"
        for n in range(24)
    ]
    seed_rows = [*((f"PX{n:06}", "patient") for n in range(15)), (None, "x")]
    seeds_df = create_literal_df(spark, seed_rows, "value string, kind string")
    assert discover_pii(spark, texts, seeds_df) == {
        f"PX{n:06}": "patient" for n in range(24)
    }


def test_masking_preserves_rows_and_schema(spark):
    filler = generate_prose(1, 50_000)
    cases = [
        (
            1,
            f"𝔘 ann@example.org, {CARD_NUMBER} and 10.0.0.1.",
            "𝔘 [EMAIL], [CARD] and [IP].",
        ),
        (None, "+1 10.20.30.40 overlaps", "[PHONE] overlaps"),
        (2, f"{filler}\n+1 (555) 555-0100", f"{filler}\n[PHONE]"),
    ] * 2
    docs_df = documents(spark, [*(row[:2] for row in cases), *EDGE_CASE_ROWS])
    masked_df = mask_personal_data(docs_df)
    assert (
        masked_df.dtypes == docs_df.dtypes
        and masked_df.where("key != 'extra' OR spans != 'extra'").isEmpty()
    )
    assert_same_rows(
        collect_sorted_rows(masked_df.select("doc_id", "text")),
        [*(row[::2] for row in cases), *EDGE_CASE_ROWS],
    )


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    assert_same_rows(
        collect_sorted_rows(find_personal_data(documents(spark, EDGE_CASE_ROWS))),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert mask_personal_data(documents(spark, [])).isEmpty()
