import math
import random
import re
import string

import pytest

from lootlake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    measure_contamination,
)
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    documents,
    sort_rows,
    table,
    values,
    with_conflicting_columns,
    words,
)


def split(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items, rule):
    doc_words = split(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(doc_words) - window_size + 1):
                matches = [
                    doc_words[doc_start + i :][:shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(matches) >= math.ceil(len(matches) * rule.min_containment):
                    hits.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hits),
        sorted(matched_ids - {None}),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(6, 2, min_containment=0.5)], ids=str
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(2)
    vocabulary = ["a", "B", "b", "É", "é", "c1", "d", "e-f"]

    def random_text(count):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=count))

    items = [(i, random_text(rng.randint(3, 22))) for i in range(12)]
    items += [
        (20, "Solo"),
        (21, "two words"),
        (22, None),
        (23, "!?"),
        (None, "no name"),
        items[0],
    ]
    rows = [
        (
            i,
            f"{random_text(rng.randrange(9))} {rng.choice(items[:12])[1][i % 7 :]} {random_text(3)}",
        )
        for i in range(60)
    ]
    rows += [
        (61, None),
        (62, ""),
        (None, "SOLO"),
        (None, "two, words"),
        (1, "no name"),
        rows[2],
    ]
    benchmark_df = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    result_df = measure_contamination(documents(spark, rows), benchmark_df, rule)
    assert values(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(
        (doc_id, *brute_force_contamination(text, items, rule)) for doc_id, text in rows
    )


def test_flags_five_percent_overlap_and_scans_long_texts_in_full(spark):
    item_words = words("q", 14)
    words_by_id = {
        1: words("w", 247) + item_words[:13],
        2: words("w", 248) + item_words[:13],
        3: item_words + ["gap"] + item_words + words("w", 200_000) + item_words[1:],
        4: item_words[:12],
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(body)) for doc_id, body in words_by_id.items()]
    )
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(7, " ".join(item_words)), (8, "absent")]
    )
    spans = dict(
        values(measure_contamination(docs_df, benchmark_df), "doc_id", "spans")
    )
    assert [tuple(span.values()) for span in spans[3]] == [
        (0, 14),
        (15, 29),
        (200_029, 200_042),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs_df.columns,
        [(2,), (3,), (4,)],
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result_df = measure_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ] * len(rows)
