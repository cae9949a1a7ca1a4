"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from lootlake.llm.corpus import read_table
from lootlake.llm.identifiers import IDENTIFIERS, identifier_from_names
from lootlake.llm.queries import personal_data
from lootlake.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import documents, sort_rows, values
from tests.support import collect_records


def passes_luhn(digits):
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(term - 9 if term > 9 else term for term in terms) % 10 == 0


def find_expected_spans(text):
    def extract_digits(value):
        return [char for char in value if char.isdigit()]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1",
    "255",
    "256.",
    "1.2.3.4",
    " ",
    "-",
    "+1",
    "(",
    "é",
    "4242",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4242 4242 4242"]), max_size=25).map("".join)
)
def test_linear_time_patterns_match_reference_patterns(text):
    actual = [
        (it.kind, start, end) for it in IDENTIFIERS for start, end, _ in it.find(text)
    ]
    assert actual == find_expected_spans(text)


def test_query_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    texts = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    rows = collect_records(personal_data(spark, data_dir))
    assert len(rows) == len(texts) and any("term" in row["spans"] for row in rows)
    for row in rows:
        spans = sorted(
            find_expected_spans(texts[row["doc_id"]]), key=lambda span: span[1]
        )
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_card"] == sum(span[0] == "card" for span in spans)
        assert [s for s in row["spans"].split(",") if s and "term" not in s] == expected
        assert expected or row["spans"] == ""


def create_address_corpus(spark):
    """Create 200 documents, 3 with an email address. 'Zyx' and 'plumber' rarely occur elsewhere."""
    pii_texts = [
        f"Ask the plumber in Zyx, {greeting}: ann@example.org" for greeting in "abc"
    ]
    clean_texts = ["ask the plum in town a b c"] * 196 + ["Greetings from Zyx!"]
    return documents(spark, enumerate(pii_texts + clean_texts))


def test_generalises_or_redacts_quasi_identifiers(spark):
    texts = dict(values(sanitise(create_address_corpus(spark)), "doc_id", "text"))
    assert texts[0] == "Ask the [plu*] in [REMOVED], a: [EMAIL]"
    assert (texts[3], texts[199]) == (
        "ask the plum in town a b c",
        "Greetings from Zyx!",
    )


def test_policy_controls_disclosure_threshold_taxonomy_and_scope(spark):
    # Disclosure of the address is 1 - log(4 / 3) / log(200 / 3) = 0.93 for 'zyx', 1 for 'plumber'.
    lenient_df = sanitise(
        create_address_corpus(spark), SanitisationPolicy(max_disclosure=0.94)
    )
    assert (
        dict(values(lenient_df, "doc_id", "text"))[0]
        == "Ask the [plu*] in Zyx, a: [EMAIL]"
    )
    taxonomy = {"zyx": "place", "town": "place"}
    global_policy = SanitisationPolicy(
        [identifier_from_names("name", "Ann")], 0.92, broader=taxonomy, everywhere=True
    )
    texts = dict(
        values(sanitise(create_address_corpus(spark), global_policy), "doc_id", "text")
    )
    assert texts[0] == "Ask the [plu*] in [place], a: [NAME]@example.org"
    assert texts[199] == "Greetings from [place]!"


def test_detects_quasi_identifiers_at_any_distance_from_identifier(spark):
    body = "and so on " * 20
    cases = [
        (f"Dear Quilla, {body}a q@example.org", f"Dear [qui*], {body}a [EMAIL]"),
        (f"Dear Quilla, {body}b q@example.org", f"Dear [qui*], {body}b [EMAIL]"),
        (f"{body}Zyx z@example.org 10.0.0.1", f"{body}[REMOVED] [EMAIL] [IP]"),
        (f"Zyx {body}z@example.org 10.0.0.1", f"[REMOVED] {body}[EMAIL] [IP]"),
        *[(f"z@example.org 10.0.0.1 {body}Zyx", f"[EMAIL] [IP] {body}[REMOVED]")] * 3,
        # Duplicates of a single text are not enough to associate a distant word with an address.
        *[(f"Wombat {body}w@example.org", f"Wombat {body}[EMAIL]")] * 3,
        (f"{body}w@example.org", f"{body}[EMAIL]"),
    ]
    corpus = [text for text, _ in cases] + ["dear a b and so on quite"] * 200
    texts = dict(
        values(sanitise(documents(spark, enumerate(corpus))), "doc_id", "text")
    )
    assert [texts[doc_id] for doc_id in range(len(cases))] == [
        text for _, text in cases
    ]


def test_handles_edge_case_rows(spark):
    pathological_text = "a" * 300_000 + " @ " + "1" * 300_000 + ".5 "
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 10.0.0.1", "😀 [IP]"),
        (3, "x@y.example", "[EMAIL]"),
        (3, "x@y.example", "[EMAIL]"),
        (3, "another text", "another text"),
        (4, "1.2.3.4@y.example!", "[EMAIL]!"),
        (5, pathological_text + "+1 (555) 010-0199", pathological_text + "[PHONE]"),
    ]
    result_df = sanitise(
        documents(spark, [case[:2] for case in cases]), SanitisationPolicy(min_texts=2)
    )
    assert values(result_df, "doc_id", "text") == sort_rows(
        (doc_id, text) for doc_id, _, text in cases
    )
    spans = dict(values(result_df, "doc_id", "spans"))
    assert [(s["kind"], s["start"], s["end"]) for s in spans[4]] == [
        ("email", 0, 17),
        ("ip", 0, 7),
    ]
    assert (spans[None][0]["start"], spans[1]) == (2, [])


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).count() == 0
