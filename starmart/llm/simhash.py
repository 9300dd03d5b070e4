"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints within a given Hamming distance have a midpoint within half that distance of both.
Each distinct fingerprint therefore emits every variant in its Hamming ball of half the distance,
and a single shuffle groups equal variants. Fingerprints are deduplicated first, so the size of the
ball bounds the number of fingerprints per variant, regardless of skew in the corpus.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from starmart.llm.batches import (
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from starmart.llm.documents import content_key, filter_by_keys
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join
from starmart.storage.scratch import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42

_CHUNK_BYTES = 2**20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Only ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a null or blank
    text has fingerprint 0 and is matched like any other. Tied bit votes resolve to 0. Duplicate
    rows are preserved, a group with only null ids has a null ``component_id``, and other columns
    are ignored.
    """
    members = _with_group_leaders(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each near-duplicate group."""
    duplicates = stage(
        _with_group_leaders(docs, shingle_words, max_distance)
        .groupBy("key", (col("key") == col("leader.key")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        "near-duplicates",
    )
    unique_leaders = filter_by_keys(docs, duplicates.select("key"), "left_anti")
    duplicated_leaders = filter_by_keys(
        docs, duplicates.filter("leads").select("key"), "left_semi"
    )
    deduplicated = duplicated_leaders.groupBy(content_key()).agg(
        first(struct("*")).alias("row")
    )
    return unique_leaders.union(deduplicated.select("row.*"))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash as the bitwise majority of its word shingles' XXH64 hashes."""
    distinct_words, word_indices, text_offsets = split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", distinct_words.type)
    space = pa.scalar(" ", distinct_words.type)
    padded_words = pc.binary_join_element_wise(distinct_words, empty, space)
    data, word_offsets = flatten_bytes(padded_words.take(word_indices))

    word_counts = np.diff(text_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_indices = concat_ranges(text_offsets[:-1], shingle_counts)
    starts = word_offsets[first_word_indices].tolist()
    ends = (
        word_offsets[first_word_indices + np.repeat(widths, shingle_counts)] - 1
    ).tolist()
    text_bytes = data.tobytes()
    digests = [
        xxh64_intdigest(text_bytes[a:b], HASH_SEED) for a, b in zip(starts, ends)
    ]
    hashes = np.array(digests, "<u8")

    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    bits_by_text = np.split(bits, lengths_to_offsets(shingle_counts)[1:-1])
    votes = np.array(
        [text_bits.sum(axis=0, dtype=np.int32) for text_bits in bits_by_text]
    )
    majority = votes > shingle_counts[:, None] // 2
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def build_hamming_ball_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified (``fingerprint``, ``hub``) edges connecting all near-duplicate fingerprints.

    Fingerprints that share a variant are paired only with the one nearest to it, the hub. This
    preserves connectivity: the hub at a matching pair's midpoint is within ``max_distance`` of both.
    """
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for flipped_bits in combinations(range(FINGERPRINT_BITS), num_flips)
    ]
    ball_masks = lit(np.array(masks, np.uint64).view(np.int64))
    variants = distinct_fingerprints.select(
        "fingerprint", explode(ball_masks).alias("mask")
    ).selectExpr("fingerprint ^ mask AS variant", "mask")
    window_spec = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    hub_mask = first("mask").over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
    return (
        variants.withColumn("hub_mask", hub_mask)
        .selectExpr("variant ^ mask AS fingerprint", "variant ^ hub_mask AS hub")
        .filter(expr("bit_count(fingerprint ^ hub)").between(1, max_distance))
        .distinct()
    )


def _with_group_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint`` and group representative ``leader``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    hashed_docs = map_texts(
        docs.select("doc_id", "text", content_key().alias("key")),
        lambda texts: [fingerprints(texts, shingle_words)],
        "fingerprint long",
        keep=["doc_id", "key"],
        chunk_bytes=_CHUNK_BYTES,
    )
    hashed_docs = stage(hashed_docs, "fingerprints")
    edges = build_hamming_ball_edges(
        hashed_docs.select("fingerprint").distinct(), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = skew_join(hashed_docs, components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    leaders = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return skew_join(members, leaders, "component")
