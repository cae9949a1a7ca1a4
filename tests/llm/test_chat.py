"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lootlake.llm.chat import (
    PART_SCHEMA,
    audit_formatting,
    format_conversations,
    text_parts,
)
from tests.llm.support import table, values, with_conflicting_columns
from tests.support import collect_records

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"


def create_text_messages(spark, rows):
    messages_df = table(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return with_conflicting_columns(messages_df).withColumn(
        "parts", text_parts(col("text"))
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 2240, "height": 1120},
        {"type": "audio", "uri": "b.wav", "seconds": 2.02},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "See <image 1>"},
    ]
    malformed = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
        None,
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (2, 0, "user", malformed),
    ]
    rows += [(3, 0, "user", None), (3, 1, None, [])]
    formatted_df = format_conversations(table(spark, MESSAGES_SCHEMA, rows))
    first, second, third = collect_records(formatted_df.orderBy("conv_id"))

    assert first["text"] == (
        "<turn><role>user</role>Compare\n<image 1>\n<audio 2></turn>\n"
        "<turn><role>assistant</role><document 3>\nSee <\\image 1></turn>\n"
    )
    assert [tuple(attachment.values()) for attachment in first["attachments"]] == [
        (1, "image", "a.png", first["text"].index("<image 1>"), 40 * 20),
        (2, "audio", "b.wav", first["text"].index("<audio 2>"), 51),
        (3, "document", "c.pdf", first["text"].index("<document 3>"), 768),
    ]
    (loss_span,) = first["loss_spans"]
    assert first["text"][loss_span["start"] : loss_span["end"]] == "See <\\image 1>"
    assert (first["n_turns"], first["n_tokens"]) == (2, 2 + 800 + 51 + 768 + 4)
    assert [(a["kind"], a["tokens"]) for a in second["attachments"]] == [
        ("image", 1600),
        ("audio", 25),
        ("document", 256),
    ]
    assert (
        third["text"] == "<turn><role>user</role></turn>\n<turn><role></role></turn>\n"
    )


def test_arbitrary_text_round_trips_across_segments(many_tasks):
    rng = random.Random(1)
    fragments = ["<", "\\", "/", "turn>", "</turn>\n", "<role>", "</role>", "<\\/turn>"]
    fragments += ["\n", "é😀", "$1"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turn_numbers = [None, *range(9)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(["assistant", random_text(), None]),
            random_text(),
        )
        for conv_id in [None, 1, 1, 1, 2, 3] * 12
    ]
    rows += rows[:5] + [
        (4, 0, "assistant", None),
        (5, 0, "assistant", "long </turn> " * 50_000),
    ]

    expected = []
    for conv_id in {row[0] for row in rows}:
        messages = [
            (t is None, t, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        ]
        turns = [(role, text) for *_, role, text in sorted(messages)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )

    formatted_df = format_conversations(
        create_text_messages(many_tasks, rows), turns_per_segment=5
    )
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 5
    audit_df = audit_formatting(formatted_df)
    assert values(audit_df, *audit_df.columns[:5]) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatting(format_conversations(create_text_messages(spark, []))).count()
        == 0
    )
