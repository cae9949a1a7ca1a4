import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lootlake.llm.corpus import read_table, get_tokenizer_path
from lootlake.llm.queries import token_counts
from lootlake.llm.token_counts import TokenCounter, as_unigram, count_tokens
from tests.llm.support import documents, sort_rows, values

MODEL = "piece_bpe_32k.model"
COUNT_COLUMNS = ("n_tokens", "n_bpe_tokens")


@pytest.fixture(scope="module")
def unigram_encoder():
    """Return SentencePiece's reference Viterbi encoder with the same pieces and scores."""
    return SentencePieceProcessor(
        model_proto=as_unigram(Path(get_tokenizer_path(MODEL)).read_bytes())
    )


@pytest.fixture(scope="module")
def both_counts(unigram_encoder):
    """Return a function that computes the reference unigram and BPE token counts for a text."""
    encoders = unigram_encoder, SentencePieceProcessor(
        model_file=get_tokenizer_path(MODEL)
    )
    return lambda text: [len(encoder.encode(text or "")) for encoder in encoders]


def build_tokenizer_model(scores, model_type="UNIGRAM"):
    proto = sentencepiece_model_pb2.ModelProto(trainer_spec={"model_type": model_type})
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


def assert_counts_match_encoder(model, texts, column):
    encoded = SentencePieceProcessor(model_proto=model).encode(texts)
    assert TokenCounter(model).count(texts).field(column).tolist() == list(
        map(len, encoded)
    )


def test_tie_break_prefers_path_whose_last_piece_starts_first():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    [counts] = TokenCounter(build_tokenizer_model(scores)).count(["abcd"]).tolist()
    assert counts["n_tokens"] == len(["▁", "a", "b", "cd"])


@pytest.mark.parametrize("seed", range(30))
def test_unigram_counts_match_encoder_with_tied_scores(seed):
    rng = random.Random(seed)
    alphabet = "abc▁" if seed % 3 == 0 else "abc"
    stems = ("".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(25))
    pieces = ["▁", *(rng.choice(["", "▁"]) + stem for stem in stems)]
    model = build_tokenizer_model({piece: -rng.randint(1, 3) for piece in pieces})
    assert as_unigram(model) == model
    texts = ["".join(rng.choices("aaabbbcc  é", k=size)) for size in range(120)]
    assert_counts_match_encoder(model, texts, "n_tokens")


@pytest.mark.parametrize("seed", range(30))
def test_bpe_counts_match_encoder_with_tied_scores(seed):
    rng = random.Random(seed)
    alphabet = "abc▁" if seed % 3 == 0 else "abc"
    stems = ("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(60))
    pieces = [*"▁abc", *(rng.choice(["", "", "▁"]) + stem for stem in stems)]
    model = build_tokenizer_model(
        {piece: -rng.randint(1, 4) for piece in pieces}, "BPE"
    )
    texts = ["".join(rng.choices("aaaabbbbccc é\1", k=size)) for size in range(120)]
    assert_counts_match_encoder(model, texts, "n_bpe_tokens")


def test_counts_match_encoder_on_sample_corpus(spark, data_root, both_counts):
    data_dir = str(data_root / "sf0.01")
    texts = values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert values(token_counts(spark, data_dir), "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *both_counts(text)) for doc_id, text in texts
    )


def test_bpe_count_is_null_for_unigram_model(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_tokenizer_model({"▁": -1, "a": -1, "aa": -1}))
    assert values(
        count_tokens(documents(spark, [(1, "aaa")]), str(path)), *COUNT_COLUMNS
    ) == [(3, None)]


def test_count_tokens_handles_edge_case_rows(spark, both_counts):
    rows = [(1, None), (2, ""), (None, "  a\t\tb \n"), *[(3, "𝔘 naïve 日本語 😀")] * 2]
    rows += [(4, "the quick fox " * 50_000), (5, "ab" * 50_000)]
    counts_df = count_tokens(documents(spark, rows), get_tokenizer_path(MODEL))
    assert values(counts_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *both_counts(text)) for doc_id, text in rows
    )
    assert (
        values(
            count_tokens(documents(spark, []), get_tokenizer_path(MODEL)), "n_tokens"
        )
        == []
    )
