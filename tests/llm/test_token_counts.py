"""Test token counts against the ``tokenizers`` library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.production import BYTE_BPE_FILE, get_tokenizer_path
from starmart.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import rows

BPE_PATH = get_tokenizer_path(BYTE_BPE_FILE)
FRAGMENTS = [
    *" '\n\t.!a1é\u00a0\x85\x1c",
    "  ",
    *"'s 'll 're 'T the <|endoftext|> <|".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(BPE_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def spec():
    return json.loads(Path(BPE_PATH).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def counter(spec):
    return TokenCounter(spec)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_token_counts_match_reference(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_fast_path_excludes_tokens_unreachable_by_merges(spec):
    base_tokens = [token for token in spec["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*base_tokens, "ab", "bc", "abc"])
    }
    model = spec["model"] | {"vocab": vocabulary, "merges": ["a b", "b c", "a bc"]}
    small_counter = TokenCounter(spec | {"model": model, "added_tokens": []})
    assert {b"ab", b"bc", b"abc"} & set(small_counter.whole_tokens.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert small_counter.count(pa.array(["abc", "ab"])).tolist() == [2, 1]


@pytest.mark.parametrize("given_rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, library_count, given_rows):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in given_rows
    ]
    assert rows(count_tokens(documents(spark, given_rows), BPE_PATH)) == rows(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
