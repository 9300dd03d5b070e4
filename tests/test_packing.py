"""Test that ID packing is lossless and collision-free."""

from starmart.operators.packing import pack_ids, unpack_ids
from tests.support import table

# Synthetic values: a hex ID, near misses, and strings that resemble its packed form.
HEX_ID = "6162636465666768696a6b6c6d6e6f70"
DECODED_ID = bytes.fromhex(HEX_ID).decode()
TEXTS = [
    HEX_ID,
    HEX_ID.upper(),
    HEX_ID[:-1],
    HEX_ID[:-1] + "\n",
    HEX_ID + "\n",
    HEX_ID + "0",
    "0" * 32,
    "é" * 16,
    "é" * 8,
]
TEXTS += [
    DECODED_ID,
    DECODED_ID[:-1],
    DECODED_ID[:-1] + "\0",
    DECODED_ID + "\0",
    "",
    " ",
    None,
]


def test_packed_ids_round_trip_without_collisions(spark):
    packed_df = pack_ids(
        table(spark, "order_id string, kept string", *zip(TEXTS, TEXTS))
    )
    packed_by_text = {row.kept: row.order_id for row in packed_df.collect()}
    assert len(packed_by_text[HEX_ID]) == 16 and packed_by_text[None] is None
    assert len(set(map(repr, packed_by_text.values()))) == len(TEXTS)
    assert [row.order_id for row in unpack_ids(packed_df).collect()] == TEXTS
