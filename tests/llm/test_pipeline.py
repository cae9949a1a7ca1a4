import pytest

import corpus_pipeline
from lootlake.session import materialize
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    documents,
    sort_rows,
    generate_text,
    table,
    values,
)


def text(seed, count=80):
    return generate_text("ka lo mi ne su ta ri", count, seed)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    footer = "\n".join(text(seed, 6) for seed in (100, 101, 102))
    item = text(103, 20)
    table(spark, BENCHMARK_SCHEMA, [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [(doc_id, text(doc_id), "ka", f"source{doc_id % 2}") for doc_id in range(10)]
    rows += [
        (None, text(10)),
        (10, f"{text(11)}\n{footer}"),
        (11, f"{text(12)}\n{footer}"),
    ]
    rows += [(12, text(13, 60_000))]
    rejects_by_stage = {
        "language_id": [(20, None), (21, ""), (22, "12345"), (23, "日本語の文章です")],
        "line_dedup": [(24, footer)],
        "near_duplicates": [(25, text(0) + " kalo"), (26, text(1)), rows[2]],
        "decontamination": [(27, f"{text(14)} {item}")],
    }
    docs_df = documents(spark, sum(rejects_by_stage.values(), rows))
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        del rejects_by_stage[name]
        assert docs_df.dtypes == input_dtypes
        assert values(docs_df, "doc_id") == sort_rows(
            row[:1] for row in sum(rejects_by_stage.values(), rows)
        )
    assert values(docs_df.filter("doc_id = 11"), "text", "n_chars") == [
        (text(12), len(text(12)))
    ]
    packed_df = pack(spark, docs_df, str(tmp_path))
    assert values(packed_df.filter("start = 0"), "doc_id") == values(docs_df, "doc_id")


@pytest.mark.parametrize("count", [0, 5])
def test_run_packs_corpus_directory(spark, tmp_path_factory, count):
    data_dir = tmp_path_factory.mktemp(f"corpus{count}-")
    rows = [(doc_id, text(doc_id), "ka") for doc_id in range(count)]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, BENCHMARK_SCHEMA, []).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(data_dir)).filter("start = 0").count() == count
    )
