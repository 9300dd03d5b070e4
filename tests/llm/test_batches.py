"""Test the array helpers on batch slices, since large partitions are processed in slices."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    CHUNK_BYTES,
    chunks,
    split_bytes,
    flatten_bytes,
    flatten_code_points,
    configure_arrow_batch_size,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, words

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_array_helpers_respect_chunk_boundaries(kind):
    batch = pa.record_batch({"text": pa.array(TEXTS, kind)})
    text_arrays = [chunk["text"] for chunk in chunks([batch], 8)]
    assert len(text_arrays) > 3 and pa.concat_arrays(text_arrays).to_pylist() == TEXTS
    for text_array in text_arrays:
        texts = text_array.to_pylist()
        assert split_bytes(*flatten_bytes(text_array)).to_pylist() == [
            text.encode() for text in texts
        ]
        assert flatten_code_points(text_array)[0].tolist() == list(
            map(ord, "".join(texts))
        )
        vocabulary, word_ids, offsets = split_words(text_array)
        words_per_text = [
            vocabulary.take(ids).to_pylist()
            for ids in np.split(word_ids, offsets[1:-1])
        ]
        assert words_per_text == list(map(words, texts))


def test_batch_size_is_bounded_without_truncating_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"size": [len(flatten_bytes(batch["text"])[0])]})
            for batch in batches
        )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(batch_sizes) == 20_000_000
    assert max(batch_sizes) <= CHUNK_BYTES + 100_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"
