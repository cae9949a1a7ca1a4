import random
from collections import Counter

import pytest

from lootlake.llm import corpus
from lootlake.llm.quality import (
    extract_host,
    evaluate_quality_by_host,
    measure_documents,
)
from tests.llm.support import documents, sort_rows, table, values, words

GOOD = " ".join(words("w", 20))
SHORT = " ".join(words("w", 19))
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    tokens = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a\n", "😀# ", " \n", "a\t"]
    rows = [(size, "".join(rng.choices(fragments, k=size))) for size in range(120)]
    rows += [
        (None, None),
        rows[50],
        (1, " ".join(words("w", 60_000) * 2 + words("v", 9))),
    ]
    assert values(
        measure_documents(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
    ) == sort_rows((doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows)


def test_documents_exactly_at_threshold_pass(spark):
    repeated = words("r", 9) + ["gap"] + words("r", 9)
    texts = [
        GOOD,
        SHORT,
        " ".join(repeated + words("w", 41)),
        " ".join(repeated + words("w", 40)),
    ]
    metrics_df = measure_documents(documents(spark, enumerate(texts)))
    assert dict(values(metrics_df, "doc_id", "base_failed")) == {
        0: False,
        1: True,
        2: False,
        3: True,
    }


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_smoothed_failure_rate_drops_large_low_quality_host_but_keeps_small_one(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    spam = GOOD + " $$$"
    hosts = {f"good{i}": [SHORT] * 3 + [GOOD] * 27 for i in range(20)}
    hosts |= {
        "large": [spam] * 40 + [GOOD] * 20,
        "small": [spam] * 2 + [GOOD],
        None: [spam, SHORT],
    }
    rows = [(1, text, None, host) for host, texts in hosts.items() for text in texts]
    quality_df = evaluate_quality_by_host(documents(spark, rows))
    n_kept = Counter(
        host for host, is_kept in values(quality_df, "host", "kept") if is_kept
    )
    assert (n_kept["good0"], n_kept["large"], n_kept["small"], n_kept[None]) == (
        27,
        0,
        3,
        1,
    )
    rate = dict(values(quality_df, "host", "host_failure_rate"))
    assert (
        0.1 < rate["good0"] < rate["small"] < 0.5 < rate["large"] < 2 / 3
        and rate[None] is None
    )


def test_extracts_host_from_url(spark):
    urls_df = table(
        spark, "url string", [("https://WWW.A.example/x?y",), ("no url",), (None,)]
    )
    assert values(urls_df, extract_host("url")) == [("a.example",), (None,), (None,)]


@pytest.mark.parametrize("rows", [[], [(1, GOOD, None, "only")]])
def test_handles_too_few_hosts_to_fit_prior(spark, rows):
    assert values(evaluate_quality_by_host(documents(spark, rows)), "kept") == [
        (True,)
    ] * len(rows)
