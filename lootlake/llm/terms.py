"""Term normalisation and document frequencies. A term is a lowercased, punctuation-trimmed word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lootlake.llm.batches import chunks, set_default_batch_size, run_bounds, split_words
from lootlake.llm.corpus import text_or_empty

PUNCTUATION = string.punctuation + "«»‘’“”„…–—¡¿"


def terms_of(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def partial_document_counts(
    docs: DataFrame, normalisers: Sequence[Callable[[pa.Array], pa.Array]] = (terms_of,)
) -> DataFrame:
    """Return partial (term, n_docs) counts that sum to each normalised term's document frequency.

    Each task pre-aggregates its chunks of text, so only a small fraction of the words is shuffled.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words = split_words(batch["text"][chunk])
                for normalise in normalisers:
                    terms = normalise(words.vocabulary).dictionary_encode()
                    term_ids = terms.indices.to_numpy().astype(np.int64)[words.codes]
                    term_doc_keys = np.sort(term_ids << 32 | words.rows)
                    n_docs = np.bincount(
                        term_doc_keys[run_bounds(term_doc_keys)[:-1]] >> 32
                    )
                    yield pa.record_batch({"term": terms.dictionary, "n_docs": n_docs})

    set_default_batch_size(docs)
    return docs.select(text_or_empty().alias("text")).mapInArrow(
        count_documents, "term string, n_docs long"
    )
