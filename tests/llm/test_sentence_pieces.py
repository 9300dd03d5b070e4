"""Test the transducer against the ``sentencepiece`` library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, read_piece_model
from starmart.llm.piece_transducer import Decoder, Encoder
from starmart.llm.production import SENTENCE_PIECE_FILE, get_tokenizer_path
from starmart.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import rows

MODEL_FILE = get_tokenizer_path(SENTENCE_PIECE_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
FRAGMENTS = [*" \n\t.=-ae1é▁😀𝔘", "    ", "====", "the", "ing", "aaa", "<s>", "<0x41>"]
PIECES = st.integers(259, 31_999).map(
    lambda piece_id: REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_piece_model(MODEL_FILE))


@pytest.fixture(scope="module")
def decoder():
    return Decoder(read_piece_model(MODEL_FILE))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | PIECES | st.text()).map("".join),
        min_size=1,
    )
)
def test_shortest_path_encoding_matches_reference(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


def test_tie_breaking_on_repeated_characters_matches_reference(encoder):
    texts = [f"x{char * length}the" for char in " =a." for length in range(70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(3, 400) | st.integers(3, 31_999)), min_size=1))
def test_decoding_matches_reference(decoder, id_lists):
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def write_unigram_model(path, byte_fallback: bool = True) -> str:
    """Write a minimal unigram model file with synthetic scores and return its path."""
    rng = random.Random(1)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)]
    texts = "▁ a b c ab bc ca abc ▁a ▁ab cab aa".split()
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in texts]
    entries = (
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_protobuf_field(3, 1) + encode_protobuf_field(
        35, byte_fallback
    )
    normalizer_spec = encode_protobuf_field(1, b"identity")
    spec_fields = encode_protobuf_field(2, trainer_spec) + encode_protobuf_field(
        3, normalizer_spec
    )
    path.write_bytes(
        b"".join(encode_protobuf_field(1, entry) for entry in entries) + spec_fields
    )
    return str(path)


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    model_file = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabbcc  é", k=rng.randrange(14))) for _ in range(400)]
    reference = SentencePieceProcessor(model_file=model_file)
    actual = Encoder(read_piece_model(model_file)).encode(pa.array(texts)).to_pylist()
    # Segmentations with the same pieces in a different order are equally likely, up to rounding.
    assert list(map(sorted, actual)) == [
        sorted(reference.encode(text)) for text in texts
    ]
    assert [reference.decode(ids) for ids in actual] == [
        " ".join(text.split()) for text in texts
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        read_piece_model(
            write_unigram_model(tmp_path / "plain.model", byte_fallback=False)
        )


@pytest.mark.parametrize(
    "given_rows", [[*EDGE_CASE_ROWS, (99, "a▁b")], []], ids=["odd", "empty"]
)
def test_encodes_and_decodes_every_row(spark, given_rows):
    encoded_df = encode_pieces(documents(spark, given_rows), MODEL_FILE)
    texts = [(doc_id, text or "") for doc_id, text in given_rows]
    assert rows(encoded_df) == rows(
        [(doc_id, REFERENCE_TOKENIZER.encode(t), "▁" not in t) for doc_id, t in texts]
    )
    assert rows(decode_pieces(encoded_df, MODEL_FILE)) == rows(
        [(doc_id, t.replace("▁", " ")) for doc_id, t in texts]
    )


def test_decoding_handles_null_special_and_invalid_ids(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, 99_999],
        [3 + 0xE2, 3 + 0x41],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, piece_ids array<int>"
    )
    texts = [text for _, text in rows(decode_pieces(encoded_df, MODEL_FILE))]
    assert texts == ["", "", "the the", "the ⁇  ⁇ ", "\ufffdA"]
