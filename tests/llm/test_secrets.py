"""Tests for secret scanning. All credentials are synthetic and come from a seeded generator."""

import random
import string

import ahocorasick
import pytest

from lootlake.llm import secrets
from tests.llm.support import documents, sort_rows, generate_text, table, values

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
SYLLABLES = "lan tern mos sy riv er"


def generate_random_token(rng, length=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def generate_labelled_findings(seed, count):
    """Yield secrets and three kinds of false positives, identifiable by context, path or value."""
    rng = random.Random(seed)
    for _ in range(count):
        prefix = rng.choice(["token = ", "password: "])
        path, prefix, value, is_secret = rng.choice(
            [
                (
                    "app/live.py",
                    prefix,
                    generate_random_token(rng, rng.randint(20, 40)),
                    True,
                ),
                (None, prefix, generate_random_token(rng), True),
                ("app/live.py", "commit ", generate_random_token(rng), False),
                ("tests/fixture.py", prefix, generate_random_token(rng), False),
                (
                    "app/live.py",
                    prefix,
                    generate_text(SYLLABLES, 4, rng.random()).replace(" ", "_"),
                    False,
                ),
            ]
        )
        contexts = (generate_text(SYLLABLES, 3, rng.random()) for _ in range(2))
        yield path, f"{next(contexts)} {prefix}", value, next(contexts), is_secret


@pytest.fixture(scope="module")
def secret_filter(spark):
    invalid_rows = [("a", "b", None, "c", True), ("a", None, "value", None, None)]
    labelled_df = table(
        spark, FINDINGS_SCHEMA, [*generate_labelled_findings(1, 600), *invalid_rows]
    )
    return secrets.train_secret_filter(
        labelled_df, ["lan", "tern", "mos", "riv"], max_findings=500
    )


def test_filter_is_accurate_on_held_out_findings(spark, secret_filter):
    scored_df = secret_filter.score(
        table(spark, FINDINGS_SCHEMA, generate_labelled_findings(2, 300))
    )
    predictions = values(scored_df, "is_secret", "score")
    assert (
        sum(is_secret == (score >= 0.5) for is_secret, score in predictions)
        >= 0.97 * 300
    )


def test_scan_keeps_secrets_and_flags_false_positives_in_edge_case_rows(
    spark, secret_filter
):
    value = generate_random_token(random.Random(3))
    secret_text = f"é token = {value}"
    padding = "mossy river " * 100_000
    rows = [
        *[(1, secret_text, None, "app/live.py")] * 2,
        (None, secret_text),
        (2, secret_text, None, "tests/fixture.py"),
        (3, f"in commit {value}", None, "app/live.py"),
        (4, padding + secret_text, None, "app/live.py"),
        (5, None),
        (6, ""),
    ]
    findings_df = secrets.scan_secrets(documents(spark, rows), secret_filter)
    assert values(findings_df, "doc_id", "start", "rule", "is_secret") == sort_rows(
        [(doc_id, 10, "assignment", doc_id != 2) for doc_id in (1, 1, None, 2)]
        + [(3, 10, "random_looking", False), (4, len(padding) + 10, "assignment", True)]
    )
    assert "value" not in findings_df.columns
    assert secrets.scan_secrets(documents(spark, []), secret_filter).count() == 0


def test_each_rule_matches_and_untrained_filter_flags_all_candidates(spark):
    token = generate_random_token(random.Random(4), 36)
    texts_by_rule = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{token}",
        "vendor_token": f"key=ghp_{token}",
        "web_token": f"eyJ{token}.{token}.{token}",
        "url_password": f"https://admin:{token[:9]}@db.example",
        "assignment": f'{{"Password": "{token[:7]}"}}',
        "random_looking": token,
    }
    untrained_filter = secrets.train_secret_filter(table(spark, FINDINGS_SCHEMA, []))
    docs_df = documents(spark, enumerate(texts_by_rule.values()))
    findings_df = secrets.scan_secrets(docs_df, untrained_filter, min_score=1)
    assert values(findings_df, "doc_id", "rule", "is_secret") == [
        (*pair, True) for pair in enumerate(texts_by_rule)
    ]


def test_value_shape_features():
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    automaton.add_word("key")
    automaton.make_automaton()
    length, entropy, coverage, run_fraction, *transitions = (
        secrets.value_shape_features("Key_1234", automaton)
    )
    assert (length, entropy, coverage, run_fraction) == (8, 3, 3 / 8, 3 / 7)
    assert transitions[-1] == 3 / 7 and sum(transitions) == pytest.approx(1)


def test_dictionary_selects_words_by_document_frequency(spark):
    texts = [
        "Moss, moss moss of 2024",
        "fern of river 2024",
        "Fern! of river 2024",
        "fern",
        None,
    ]
    dictionary = secrets.build_corpus_dictionary(
        documents(spark, enumerate(texts)), size=2
    )
    assert set(dictionary) - set(secrets.PLACEHOLDER_WORDS) == {"fern", "river"}
