"""SentencePiece encoding and decoding of a corpus. Both run in a single pass without a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.llm.batches import CHUNK_BYTES, map_texts, slice_by_size
from starmart.llm.piece_model import read_piece_model
from starmart.llm.piece_transducer import Decoder, Encoder


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``piece_ids`` and a ``round_trip`` flag.

    The ids match the ``sentencepiece`` library, without BOS or EOS tokens; ties between paths go to
    the one with the longer last piece. ``round_trip`` is false if decoding does not reproduce the
    text, e.g. when it contains the whitespace marker itself. Null or empty texts produce no ids.
    Duplicate rows and null ids pass through; other columns are ignored.
    """
    model = read_piece_model(model_file)
    encoder, decoder = Encoder(model), Decoder(model)

    def encode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        piece_ids = encoder.encode(texts)
        return piece_ids, pc.equal(decoder.decode(piece_ids), texts)

    schema = "piece_ids array<int>, round_trip boolean"
    return map_texts(docs, encode, schema, chunk_bytes=CHUNK_BYTES // 2)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string. Control pieces are dropped, null or out-of-range ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = Decoder(read_piece_model(model_file))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = (
                pc.list_value_length(batch["piece_ids"]).fill_null(0).to_numpy()
            )
            for start, end in slice_by_size(piece_counts, CHUNK_BYTES // 4):
                doc_ids, piece_ids = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": decoder.decode(piece_ids)}
                )

    schema = StructType([encoded.schema["doc_id"]]).add("text", "string")
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, schema)
