"""Quality filtering by divergence from per-language references, using only DataFrame operations.

Each text is summarised by two histograms: character counts by class, and word counts with a bin
for each of the language's most common words plus one for all others. Prose stays close to its
language's overall distributions. Symbol-heavy text, all-caps text, keyword lists and menus
diverge from them, as measured by the Jensen-Shannon distance.

The first pass computes the reference histograms. The second evaluates each row independently.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    find_in_set,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.documents import WORD_PATTERN, text_or_empty, extract_words
from starmart.operators.columns import with_columns_evaluated_once
from starmart.operators.joins import size_aware_join
from starmart.storage.scratch import stage

SYMBOL_PATTERN = "[#*$%&|<>]"
# The histogram bins are plain letters and whitespace, then these classes, then everything else.
SPECIAL_CHAR_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:'\"()\-，。、]",
    "[!?]",
    SYMBOL_PATTERN,
)

_PLAIN_LETTER_PATTERN = r"[\p{Ll}\p{Lo}\p{M}]++"
# Java matches listed Latin-1 characters with a lookup table, which is much faster than a Unicode class.
_COMMON_PLAIN_CHAR_PATTERN = (
    "[ \t\n\v\f\r" + "".join(filter(str.islower, map(chr, range(256)))) + "]+"
)
_POSITION_BITS = 31
_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Distances range from 0 (identical) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.28
    max_word_distance: float = 0.30
    #: Number of most frequent words per language that get their own histogram bin; at most 127.
    common_words: int = 24
    #: Languages with fewer words than this have no reliable reference and skip the distance checks.
    min_reference_words: int = 2_000

    def __post_init__(self):
        if not 0 < self.common_words < 128:
            raise ValueError("common_words must be from 1 to 127")


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    reference_docs: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, counts, distances and the ``kept`` flag for each row.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    Other texts are kept unless they diverge too far from the reference for their ``lang``, computed
    from ``reference_docs`` (default: ``docs``). The word distance threshold is relaxed for short
    texts, whose histograms are noisy. Thresholds are inclusive. Rows with no ``lang`` could be in
    any language, so they share one reference and are checked on character distance only. Without a
    usable reference, the distances are null and those checks pass. Duplicate rows and null ids are
    preserved; other columns are ignored.
    """
    references = language_references(
        docs if reference_docs is None else reference_docs, thresholds
    )
    reference_bytes = (
        references.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    texts = docs.select("doc_id", _language_column(), text_or_empty().alias("text"))
    texts = size_aware_join(texts, references, "language", reference_bytes, "left")

    text = col("text")
    words = col("words")
    n_words = col("n_words")
    texts = with_columns_evaluated_once(
        texts,
        {
            "words": extract_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            "marked": _extract_special_chars(text),
        },
    )
    ranks = _encode_word_ranks(words, col("common_list"), col("longest_common"))
    texts = with_columns_evaluated_once(
        texts, {"hashed": _hash_trigrams(words), "ranks": ranks}
    )
    texts = with_columns_evaluated_once(
        texts, {"windows": _find_candidate_trigrams(words, col("hashed"))}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matching_chars(col("marked"), SYMBOL_PATTERN),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    metrics = with_columns_evaluated_once(
        texts,
        {name: count.cast("long") for name, count in counts.items()}
        | {
            "own_classes": array(*_count_char_classes(text, col("marked"))),
            "own_words": _count_word_ranks(
                col("ranks"), col("common_words"), size(words)
            ),
        },
    )
    metrics = with_columns_evaluated_once(
        metrics,
        {
            "character_distance": js_distance(col("own_classes"), col("class_counts")),
            "word_distance": js_distance(col("own_words"), col("word_counts")),
        },
    )

    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    # Sampling noise adds about 0.2 * bins / words to the squared distance.
    noise = try_divide(lit(0.3 * thresholds.common_words), n_words)
    diverges = (col("character_distance") > thresholds.max_character_distance) | (
        col("word_distance") > sqrt(thresholds.max_word_distance**2 + noise)
    )
    return metrics.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & ~coalesce(diverges, lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )


def language_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``class_counts``, ``common_words`` and ``word_counts`` over all text per ``language``.

    The first element of ``word_counts`` counts all words outside ``common_words``. Frequency ties
    are broken by code point, and words containing a comma are excluded from ``common_words``.
    """
    texts = docs.select(_language_column(), text_or_empty().alias("text"))
    with_special_chars = with_columns_evaluated_once(
        texts, {"marked": _extract_special_chars(col("text"))}
    )
    class_sums = [
        F.sum(count) for count in _count_char_classes(col("text"), col("marked"))
    ]
    class_counts = with_special_chars.groupBy("language").agg(
        array(*class_sums).alias("class_counts")
    )

    words = texts.select("language", explode(extract_words(col("text"))).alias("word"))
    counts = words.groupBy("language", "word").count()
    word_totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequency_window = Window.partitionBy("language").orderBy(desc("count"), "word")
    top_words = (
        counts.filter(~col("word").contains(","))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= thresholds.common_words)
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("top"),
            F.sum("count").alias("top_total"),
        )
    )
    word_counts = concat(array(col("total") - col("top_total")), "top.count")
    references = (
        class_counts.join(word_totals, "language")
        .join(top_words, "language")
        .filter(col("total") >= thresholds.min_reference_words)
        .select(
            "language",
            "class_counts",
            col("top.word").alias("common_words"),
            array_join("top.word", ",").alias("common_list"),
            array_max(transform("top.word", octet_length)).alias("longest_common"),
            when(col("language") != "", word_counts).alias("word_counts"),
        )
    )
    return stage(references, "language-references")


def js_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms; null if either is null or empty."""

    def normalise(histogram: Column) -> Column:
        return aggregate(
            histogram,
            lit(0.0),
            lambda total, count: total + count,
            lambda total: transform(histogram, lambda count: try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalise(counts),
        normalise(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, term: total + term)) / 2)


def _language_column() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("language")


def _extract_special_chars(text: Column) -> Column:
    """Return the characters that are neither whitespace nor plain letters."""
    return regexp_replace(
        regexp_replace(text, _COMMON_PLAIN_CHAR_PATTERN, ""), _PLAIN_LETTER_PATTERN, ""
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_char_classes(text: Column, special_chars: Column) -> list[Column]:
    """Count characters by class, rescanning only the much shorter ``special_chars`` string."""
    class_counts = [
        _count_matching_chars(special_chars, pattern)
        for pattern in SPECIAL_CHAR_CLASSES
    ]
    other_count = length(
        regexp_replace(special_chars, f"[{''.join(SPECIAL_CHAR_CLASSES)}]+", "")
    )
    return [length(text) - length(special_chars), *class_counts, other_count]


def _encode_word_ranks(
    words: Column, common_words_csv: Column, max_word_bytes: Column
) -> Column:
    """Encode each candidate common word as a character whose code is its rank, or 0 if unranked."""
    candidates = F.filter(words, lambda word: octet_length(word) <= max_word_bytes)
    return array_join(
        transform(candidates, lambda word: char(find_in_set(word, common_words_csv))),
        "",
    )


def _count_word_ranks(ranks: Column, common_words: Column, n_words: Column) -> Column:
    """Count unranked words, then each common word. String search is faster than array filtering."""

    def count_excluding(rank: Column) -> Column:
        return octet_length(replace(ranks, char(rank)))

    counts = transform(
        common_words, lambda _, idx: octet_length(ranks) - count_excluding(idx + 1)
    )
    return concat(array(n_words - count_excluding(lit(0))), counts)


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array of one long per trigram: hash in the high bits, position in the low."""

    def pack_trigram(first_word: Column, position: Column) -> Column:
        digest = xxhash64(
            first_word, get(words, position + 1), get(words, position + 2)
        )
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(position)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack_trigram))


def _find_candidate_trigrams(words: Column, packed_hashes: Column) -> Column:
    """Expand the few trigrams with duplicate hashes into structs, sorted so equal ones are adjacent."""

    def has_duplicate_hash(packed: Column, idx: Column) -> Column:
        matches_previous, matches_next = (
            shiftright(
                packed.bitwiseXOR(get(packed_hashes, idx + offset)), _POSITION_BITS
            )
            == 0
            for offset in (-1, 1)
        )
        return matches_previous | matches_next

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        fields = (
            words[position + offset].alias(name)
            for offset, name in enumerate(_TRIGRAM_FIELDS)
        )
        return struct(*fields, position.alias("place"))

    return sort_array(
        transform(F.filter(packed_hashes, has_duplicate_hash), unpack_trigram)
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def get_duplicate_positions(trigram: Column, idx: Column) -> Column:
        previous = get(trigrams, idx - 1)
        is_duplicate = reduce(
            and_, (trigram[name] == previous[name] for name in _TRIGRAM_FIELDS)
        )
        positions = [
            occurrence["place"] + offset
            for occurrence in (previous, trigram)
            for offset in range(3)
        ]
        return when(is_duplicate, array(*positions))

    covered_positions = flatten(
        array_compact(transform(trigrams, get_duplicate_positions))
    )
    return size(array_distinct(covered_positions))
