import random

import pytest

from lootlake.llm import corpus
from lootlake.llm.line_dedup import remove_repeated_lines, clean_repeated_lines
from tests.llm.support import documents, sort_rows, values, words


def brute_force_line_dedup(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, "\n".join(remaining_lines), sorted(removed_indices)


@pytest.mark.parametrize("max_broadcast_bytes", [2**25, 0])
def test_line_dedup_matches_brute_force(many_tasks, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(9)
    lines = ["", " a", "a\r", *"bcdefgh"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    texts += ["x\ny\nz"] * 3000 + ["\n".join(words("long", 40_000) * 2)]
    result_df = remove_repeated_lines(documents(many_tasks, enumerate(texts)))
    assert values(result_df, "*") == sort_rows(brute_force_line_dedup(texts))


def test_handles_edge_case_rows(spark):
    cases = [
        (None, "a\nb\nc", "a\nb\nc"),
        (1, "x\na\nb\n\nc\nd\ny", "x\nd\ny"),
        (2, "p\nq\nr", "p\nq\nr"),
        (2, "p\nq\nr", "p\nq\nr"),
        (3, "a\nb\nc\nd", ""),
        (4, "a\nb", "a\nb"),
        (5, "", ""),
        (6, None, None),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    expected = sort_rows((doc_id, text) for doc_id, _, text in cases)
    assert values(remove_repeated_lines(docs_df), "doc_id", "text") == expected
    clean_df = clean_repeated_lines(docs_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [
        row for row in expected if row[0] != 3
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
