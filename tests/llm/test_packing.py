import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lootlake.llm.corpus import read_table, get_tokenizer_path
from lootlake.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_by_mixture,
)
from lootlake.llm.queries import mixture_packing, load_word_encoder
from lootlake.llm.tokenizing import TextEncoder
from tests.llm.support import documents, sort_rows, generate_text, values
from tests.support import collect_records


def ids_of(texts, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def simulate_deficit_round_robin(totals, weights, length):
    """Return each token's queue index in sequential deficit round-robin order."""
    remaining = np.array(totals)
    deficits = np.zeros(len(totals), int)
    schedule = []
    while remaining.any():
        shares = np.where(remaining > 0, weights, 0.0)
        shares = shares if shares.any() else np.where(remaining > 0, totals, 0.0)
        deficits += np.ceil(shares / shares.sum() * length * CREDIT_PER_TOKEN).astype(
            int
        )
        for queue in range(len(totals)):
            n_scheduled = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue] -= n_scheduled * CREDIT_PER_TOKEN
            remaining[queue] -= n_scheduled
            schedule += [queue] * n_scheduled
    return schedule


def assert_contiguous(segments, length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, length)
        assert 0 < segment["length"] <= length - segment["offset"]
        position += segment["length"]


@pytest.mark.parametrize("seed", range(25))
def test_closed_form_matches_sequential_round_robin(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 7, 90, 500]) for _ in range(rng.randint(0, 6))] + [40]
    weights = [rng.choice([0, 0.001, 0.2, 0.31, 1]) for _ in totals]
    queues = np.repeat(np.arange(len(totals)), totals)
    token_offsets = np.concatenate([np.arange(total) for total in totals])
    positions = DeficitRoundRobin(totals, weights, 16).place_of(queues, token_offsets)
    assert sorted(positions) == list(range(sum(totals)))
    assert queues[np.argsort(positions)].tolist() == simulate_deficit_round_robin(
        totals, weights, 16
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(8)
    fragments = [
        *map(chr, range(0x600)),
        *"日😀\u2028\u3000",
        "'s",
        "<|endoftext|>",
        *"ab .," * 300,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    (encoded,) = load_word_encoder().encode(iter([pa.array(texts)]))
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded.to_pylist()
    ] == ids_of(texts)


def test_sequences_match_source_mixture_regardless_of_partitioning(spark, many_tasks):
    sources = ["web"] * 3 + ["code", "books"]
    rows = [
        (n, generate_text("ka lo mi", 5 + n % 40, n), None, sources[n % 5])
        for n in range(150)
    ]
    shares = {"web": 0.5, "code": 0.2, "books": 0.3}
    packed_df = pack_by_mixture(
        documents(many_tasks, rows), load_word_encoder(), 64, shares
    )
    segments = collect_records(packed_df)
    assert_contiguous(segments, 64)

    token_counts = defaultdict(Counter)
    for segment in segments:
        token_counts[segment["sequence_id"]][segment["source"]] += segment["length"]
    last_books_seq_id = max(
        seq_id for seq_id in token_counts if token_counts[seq_id]["books"]
    )
    assert last_books_seq_id > 50
    for source, share in shares.items():
        counts = [token_counts[seq_id][source] for seq_id in range(last_books_seq_id)]
        assert max(abs(count - 64 * share) for count in counts) < 3
        assert abs(sum(counts) - 64 * share * last_books_seq_id) < 3
    assert abs(token_counts[last_books_seq_id + 2]["web"] - 64 * 5 / 7) < 3

    repacked_df = pack_by_mixture(
        documents(spark, rows[::-1]).coalesce(1), load_word_encoder(), 64, shares
    )
    assert sort_rows(collect_records(repacked_df)) == sort_rows(segments)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_sequences(spark, file):
    texts = [
        None,
        "",
        " \n",
        "It's  É́ a b\x1c <|endoftext|>c 12",
        " ",
        "long " * 30_000,
    ]
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    rows += [(None, "no id", None, "tiny"), rows[3]]
    encoder = TextEncoder(get_tokenizer_path(file), 2, by_word=file.startswith("word"))
    packed_df = pack_by_mixture(documents(spark, rows), encoder, 128, {"tiny": 0.0001})
    actual, padding = Counter(), []
    for sequence in collect_records(assemble_sequences(packed_df, 128, pad_id=70_000)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        padding += ids[sequence["n_tokens"] :]
        assert len(ids) == 128
        for segment in sequence["segments"]:
            tokens = enumerate(
                ids[segment["offset"] :][: segment["length"]], segment["start"]
            )
            actual.update((segment["doc_id"], *token) for token in tokens)
    expected = zip(rows, ids_of([row[1] for row in rows], file))
    assert actual == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )
    assert padding == [70_000] * (-actual.total() % 128)


def test_query_packs_each_sample_corpus_token_exactly_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    tokens_by_doc = dict(zip(doc_ids, ids_of(texts)))
    segments = collect_records(mixture_packing(spark, data_dir))
    offsets = Counter()
    assert_contiguous(segments, 4096)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        tokens = tokens_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            offsets[segment["doc_id"]],
            len(tokens),
        )
        offsets[segment["doc_id"]] += segment["length"]
        segment_tokens = np.array(
            tokens[segment["start"] : offsets[segment["doc_id"]]], "<u4"
        )
        assert segment["ids_crc32"] == zlib.crc32(segment_tokens)
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}


def test_empty_input_returns_no_rows(spark):
    assert pack_by_mixture(documents(spark, []), load_word_encoder()).count() == 0


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), 2, by_word=True)
    with pytest.raises(ValueError, match="shares"):
        pack_by_mixture(
            documents(spark, []), load_word_encoder(), shares={"a": 0.7, "b": 0.7}
        )
