"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The classifier is trained on manually labelled findings. Its features include a candidate's length,
character class transitions and dictionary coverage, plus the words in its path and surrounding
context.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sha2,
    struct,
    transform,
    xxhash64,
)

from lootlake.llm.batches import set_default_batch_size
from lootlake.llm.terms import partial_document_counts
from lootlake.operators.history import with_row_number
from lootlake.session import materialize, temporary_scratch

CONTEXT_CHARS = 48
NEIGHBOUR_WORDS = 3
SHAPE_FEATURES = 20

# Credential patterns, most specific first. Group 1 captures the candidate. They behave the same in
# Python and RE2, and run in linear time because every quantifier before the group is bounded.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{1,8}([A-Za-z0-9+/=\r\n]{32,})",
    "vendor_token": r"\b((?:AKIA|ASIA|AIza|gh[opsur]_|glpat-|xox[abprs]-|sk[-_])[\w-]{16,})",
    "web_token": r"\b(eyJ[\w-]{8,512}\.[\w.-]{16,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s:/@]{4,128})@",
    "assignment": (
        r"(?i:key|token|secret|passw(?:or)?d|pwd|credential)s?"
        r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?([^\s"',;]{6,})"""
    ),
    "random_looking": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

# Words that suggest a value is a placeholder rather than a real secret.
PLACEHOLDER_WORDS = (
    "change default dummy example fake here insert key none null password placeholder "
    "redacted replace sample secret test todo token value your"
).split()

_CANDIDATE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(("rule", "before", "value", "after"), pa.string())
)


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: PipelineModel
    dictionary: Collection[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the probability of a real secret, to findings (path, before, value, after)."""
        predictions = self.forest.transform(
            _extract_features(findings, self.dictionary)
        )
        score = vector_to_array(col("probability"))[1]
        return predictions.select(
            col("row").withField("score", score).alias("row")
        ).select("row.*")


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the top `size` words of 3-30 letters by document frequency, plus placeholder words."""
    doc_frequencies = (
        partial_document_counts(docs)
        .filter(col("term").rlike(r"\A\p{L}{3,30}\z"))
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    with temporary_scratch(docs.sparkSession):
        top_terms = _top_n(doc_frequencies, [desc("n_docs"), "term"], size).collect()
    return sorted({*PLACEHOLDER_WORDS, *(row.term for row in top_terms)})


def _top_n(df: DataFrame, order_by: list[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows using a distributed sort.

    This avoids `limit`, which would collect `count` rows from every task.
    """
    return with_row_number(df, order_by).filter(col("place") <= count).drop("place")


def train_secret_filter(
    labelled_findings: DataFrame,
    dictionary: Collection[str] = PLACEHOLDER_WORDS,
    max_findings: int = 10_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretFilter | None:
    """Train the random forest on labelled findings (path, before, value, after, is_secret).

    Findings with a null label or value are dropped, and the `max_findings` distinct findings with
    the lowest hashes form the training sample. Return None unless it contains both classes.
    """
    columns = ["path", "before", "value", "after", "is_secret"]
    valid_findings = (
        labelled_findings.select(*columns)
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    with temporary_scratch(labelled_findings.sparkSession):
        row_hash = xxhash64(*columns, lit(seed))
        # A single sorted partition makes the forest's sampling independent of input partitioning.
        sample = (
            _top_n(valid_findings, [row_hash], max_findings)
            .repartition(1)
            .sortWithinPartitions(row_hash)
        )
        label = col("row.is_secret").cast("double")
        training_df = materialize(
            _extract_features(sample, dictionary).withColumn("label", label)
        )
        if training_df.select("label").distinct().count() < 2:
            return None
        stages = [
            CountVectorizer(
                inputCol="words", outputCol="context", vocabSize=96, binary=True
            ),
            VectorSizeHint(inputCol="shape", size=SHAPE_FEATURES),
            VectorAssembler(inputCols=["shape", "context"], outputCol="features"),
            RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=20,
                featureSubsetStrategy="onethird",
                maxMemoryInMB=32,
                seed=seed,
            ),
        ]
        return SecretFilter(Pipeline(stages=stages).fit(training_df), dictionary)


def find_candidates(docs: DataFrame, path: str | Column = "source") -> DataFrame:
    """Return one row (doc_id, path, start, end, rule, before, value, after) per rule match.

    Offsets are in code points and end-exclusive. If matches overlap, the earlier rule has priority.
    """

    @arrow_udf(
        "array<struct<start: long, end: long, "
        "rule: string, before: string, value: string, after: string>>"
    )
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [[] for _ in range(len(texts))]
        may_match = pc.match_substring_regex(texts, "|".join(RULES.values()))
        for row in pc.indices_nonzero(may_match).to_pylist():
            candidates[row] = sorted(_iter_candidates(texts[row].as_py()))
        return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))

    set_default_batch_size(docs)
    path_col = (
        (col(path) if isinstance(path, str) else path).cast("string").alias("path")
    )
    # Mark the UDF nondeterministic, or Spark would run it again to filter out empty results.
    candidates_col = extract_candidates.asNondeterministic()(
        col("text").cast("string")
    ).alias("found")
    return docs.select("doc_id", path_col, candidates_col).select(
        "doc_id", "path", inline("found")
    )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter | None,
    path: str | Column = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Find and classify candidate secrets.

    Return (doc_id, path, start, end, rule, value_sha256, score, is_secret) for each candidate. Raw
    values are not returned, and no shuffle is needed. A score of at least `min_score` counts as a
    secret; without a filter, every candidate does.

    Null and empty texts yield no candidates, and a null path contributes no words. Rows with null
    or duplicate ids are all scanned. Other columns are ignored.
    """
    candidates = find_candidates(docs, path)
    scored = (
        secret_filter.score(candidates)
        if secret_filter
        else candidates.withColumn("score", lit(1.0))
    )
    return scored.select(
        *("doc_id", "path", "start", "end", "rule"),
        sha2("value", 256).alias("value_sha256"),
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )


def _iter_candidates(text: str) -> Iterator[tuple[int, int, str, str, str, str]]:
    matched_mask = bytearray(len(text))
    for rule, pattern in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                yield start, end, rule, before, match[1], text[
                    end : end + CONTEXT_CHARS
                ]


def _extract_features(findings: DataFrame, dictionary: Collection[str]) -> DataFrame:
    """Return each finding as `row`, with its `shape` vector and tagged path and context `words`."""

    @arrow_udf("array<double>")
    def compute_shape_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*dictionary, *PLACEHOLDER_WORDS}:
            automaton.add_word(word)
        automaton.make_automaton()
        for values in batches:
            features = [
                value_shape_features(value or "", automaton)
                for value in values.to_pylist()
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    def tokenise(column: str) -> Column:
        lowercased = lower(coalesce(column, lit("")))
        words = regexp_extract_all(lowercased, lit(r"\p{L}+|[=:]"), 0)
        return transform(words, lambda word: concat(lit(f"{column} "), word))

    contexts = (reverse(tokenise("before")), tokenise("after"))
    neighbours = (F.slice(context, 1, NEIGHBOUR_WORDS) for context in contexts)
    return findings.select(
        struct("*").alias("row"),
        array_to_vector(compute_shape_features("value")).alias("shape"),
        concat(tokenise("path"), *neighbours).alias("words"),
    )


def value_shape_features(value: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Compute the numeric features of a candidate value.

    These are its length, entropy, dictionary coverage, the fraction of adjacent characters in runs
    like 'xxx' or '123', and the rates of the 16 transitions between character classes (lowercase,
    uppercase, digit and other).
    """
    n_chars = max(len(value), 1)
    n_pairs = max(len(value) - 1, 1)
    entropy = -sum(
        count / n_chars * math.log2(count / n_chars)
        for count in Counter(value).values()
    )
    matches = automaton.iter(value.lower())
    covered_indices = {
        end - offset for end, length in matches for offset in range(length)
    }
    n_run_pairs = sum(
        0 <= ord(right) - ord(left) <= 1 for left, right in pairwise(value)
    )
    char_classes = (
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    )
    transitions = Counter(pairwise(char_classes))
    transition_rates = (
        transitions[pair] / n_pairs for pair in product(range(4), repeat=2)
    )
    return [
        len(value),
        entropy,
        len(covered_indices) / n_chars,
        n_run_pairs / n_pairs,
        *transition_rates,
    ]
