import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lootlake.llm import jaccard
from lootlake.llm.shingles import Similarity, signatures_of
from tests.llm.support import documents, sort_rows, values, words


def is_similar(left, right, similarity):
    return bool(left) and len(left & right) >= similarity.ratio * len(left | right)


def brute_force_components(texts, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for text in texts:
        tokens = text.lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], similarity):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return sort_rows(zip(range(len(shingle_sets)), map(len, shingle_sets), labels))


def generate_near_duplicates(seed, count, vocabulary):
    """Generate token lists by slightly mutating earlier ones, so many pairs are near any threshold."""
    rng = random.Random(seed)
    token_lists = [
        rng.choices(vocabulary, k=size) for size in (1, 3, 9, 18, 34, 66, 130)
    ]
    while len(token_lists) < count:
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.randint(0, 1 + len(tokens) // 20)):
            position = rng.randint(0, len(tokens))
            inserted = rng.choices(vocabulary, k=rng.randint(0, 2))
            tokens[position : position + rng.randint(0, 2)] = inserted
        token_lists.append(tokens)
    return token_lists


@pytest.mark.parametrize("bounds", [(), (0,), (0, 0), (4, 20), (2, 8, 30)], ids=str)
@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(bounds, threshold):
    similarity = Similarity(1, threshold, bounds)
    vocabulary = [random.Random(seed).getrandbits(64) for seed in range(400)]
    token_sets = [
        set(doc) for doc in generate_near_duplicates(5, 150, vocabulary) if doc
    ]
    frequency = Counter(token for token_set in token_sets for token in token_set)

    def compute_signatures(token_set):
        shared = sorted(
            (frequency[token], token) for token in token_set if frequency[token] > 1
        )
        counts, tokens = np.array(shared, np.uint64).reshape(-1, 2).T
        return dict(zip(*signatures_of(len(token_set), tokens, counts, similarity)))

    pairs = combinations(zip(token_sets, map(compute_signatures, token_sets)), 2)
    similar_pairs = [
        (a, b, len(x & y)) for (x, a), (y, b) in pairs if is_similar(x, y, similarity)
    ]
    assert len(similar_pairs) > 50
    for a, b, overlap in similar_pairs:
        assert any(min(a[key], b[key]) >= overlap for key in a.keys() & b.keys())


def test_signature_count_scales_linearly_with_set_size():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64))
    signatures, _ = signatures_of(
        len(tokens), tokens, np.full(len(tokens), 10**6), Similarity()
    )
    assert len(tokens) // 5 < len(signatures) < 10 * len(tokens)


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 0.85), Similarity(2, 0.8, (3, 12))], ids=str
)
def test_groups_match_brute_force_with_small_blocks(many_tasks, similarity):
    texts = [
        " ".join(tokens) for tokens in generate_near_duplicates(6, 400, words("w", 12))
    ]
    docs_df = documents(many_tasks, enumerate(texts))
    groups_df = jaccard.near_duplicate_groups(docs_df, similarity, tokens_per_block=400)
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, similarity)


def test_groups_similar_sets_when_all_their_signatures_have_a_dissimilar_pivot(spark):
    rare = words("r", 5)
    common = words("c", 20)
    other = words("d", 20)
    token_lists = [rare + other, rare + common + ["x"], rare + common + ["y"]]
    token_lists += [common + other + [unique_token] for unique_token in "uvw"]
    docs_df = documents(spark, enumerate(map(" ".join, token_lists)))
    groups_df = jaccard.near_duplicate_groups(docs_df, Similarity(1, 0.8))
    assert values(groups_df, "doc_id", "component_id") == list(
        enumerate([0, 1, 1, 3, 3, 3])
    )


def test_handles_edge_case_rows(spark):
    base_words = words("a", 20)
    long_doc_words = words("b", 150_000)
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "", 0, 3),
        (4, "Two\tWORDS É", 3, 4),
        (5, "É words two ", 3, 4),
        (6, "two words é", 3, 6),
        (7, " ".join(base_words), 20, -8),
        (-8, " ".join(base_words[:17]), 17, -8),
        (9, " ".join(base_words[4:]), 16, 9),
        (10, " ".join(long_doc_words), 150_000, 10),
        (11, " ".join(long_doc_words[20_000:]), 130_000, 10),
    ]
    rows = [case[:2] for case in cases] + [(None, "two words É"), cases[5][:2]]
    groups_df = jaccard.near_duplicate_groups(
        documents(spark, rows), Similarity(1, 0.85)
    )
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id", "n_rows"
    ) == sort_rows(
        (doc_id, size, component_id, 1 + (doc_id == 6))
        for doc_id, _, size, component_id in cases
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(words("a", 60))
    rows = [
        (2, text + " more"),
        (1, text),
        (1, text),
        (3, "one"),
        (3, "other"),
        (None, text),
    ]
    docs_df = documents(spark, [*rows, (4, None), (5, None)])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [(1,), (3,), (4,), (5,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0
