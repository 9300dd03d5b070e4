"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of blocks with a fixed word count. Blocks are assigned in descending order of
the quotient ``target / (2 * turn + 1)``, where ``turn`` is the block's index within its source.
Splitting that sequence into shards gives every shard integer quotas and keeps every prefix of
shards as close to the targets as the block size allows. Blocks are then filled from each source's
documents, concatenated in a seeded random order that repeats once the source is exhausted.

All numbering uses range-partitioned sorts, so source sizes can be arbitrarily skewed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    when,
    xxhash64,
)

from starmart.llm.documents import (
    WORD_PATTERN,
    content_key,
    unique_column_name,
    text_or_empty,
    with_text,
)
from starmart.operators.joins import skew_join
from starmart.operators.ordering import add_dense_id, add_running_totals
from starmart.storage.scratch import stage


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``documents`` and ``spans`` identify documents by ``key``."""

    #: ``key``, ``doc_id``, ``source`` and ``size`` (in words) of each document.
    documents: DataFrame
    #: ``source``, with its ``source_size`` and ``target`` in words.
    sources: DataFrame
    #: Number of ``blocks`` per ``shard`` and ``source``.
    quotas: DataFrame
    #: Sampled word spans: ``key``, ``epoch``, ``shard``, ``first_word`` (0-based) and ``n_words``.
    spans: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``."""
        sampled_counts = self.spans.groupBy("key").agg(F.sum("n_words").alias("taken"))
        docs_with_counts = self.documents.join(sampled_counts, "key", "left").fillna(
            {"taken": 0}
        )
        return skew_join(
            docs_with_counts, self.sources, "source", match_nulls=True
        ).select("doc_id", "size", "source_size", "target", "taken", "source")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one row per sampled document and epoch, with all input columns.

        If a source's last block ends mid-document, that document is truncated to the sampled words.
        """
        key_col, cutoffs_col, cutoff_col = (
            unique_column_name(docs, name) for name in ("key", "cuts", "cut")
        )
        epoch_counts = self.spans.groupBy("key", "epoch", "size").agg(
            F.sum("n_words").alias("taken")
        )
        cutoff = when(col("taken") < col("size"), col("taken")).otherwise(0).cast("int")
        doc_cutoffs = epoch_counts.groupBy(col("key").alias(key_col)).agg(
            collect_list(cutoff).alias(cutoffs_col)
        )
        deduplicated = docs.withColumn(key_col, content_key("source")).dropDuplicates(
            [key_col]
        )
        sampled_docs = deduplicated.join(doc_cutoffs, key_col).withColumn(
            cutoff_col, explode(cutoffs_col)
        )
        text = when(col(cutoff_col) > 0, _truncate_to_words(col(cutoff_col))).otherwise(
            col("text")
        )
        return with_text(sampled_docs, text).drop(key_col, cutoffs_col, cutoff_col)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the columns needed for planning: ``key``, ``doc_id``, ``source`` and ``size`` in words.

    A null text has size 0. Rows are deduplicated on id, source and text.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = docs.select(
        content_key("source").alias("key"), "doc_id", "source", size.alias("size")
    )
    return stage(sizes.distinct(), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked_sources = add_dense_id(
        sizes.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in weight_cycle])[
        ((col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` times the total word count across sources by weight.

    ``sizes`` is the output of ``compute_document_sizes``. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the other sources. Null is treated
    as a regular source. Sources without a positive weight and documents without words are never
    sampled. Ties between quotients are broken by source, in code point order.
    The plan is deterministic for the given rows and seed, and empty input gives an empty plan.
    """
    if budget_share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and sizes must be positive"
        )
    sources = _compute_capped_targets(sizes, weights, budget_share, max_epochs)
    blocks = apportion_blocks(sources, block_words, shard_blocks)
    candidate_spans = _assign_spans_to_blocks(
        sizes, sources, max_epochs, block_words, seed
    )
    spans = (
        skew_join(candidate_spans, blocks, ["source", "turn"], match_nulls=True)
        .groupBy("key", "size", "epoch", "shard")
        .agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
    )
    quotas = blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))
    return MixPlan(sizes, sources, quotas, spans)


def apportion_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Return one row per block of the mix, with its ``shard``, assigned ``source`` and ``turn``."""
    active_sources = sources.filter("target > 0")
    total_words, n_sources = active_sources.agg(
        coalesce(F.sum("target"), lit(0.0)), count("*")
    ).first()
    n_blocks = round(total_words / block_words)
    # Rounding costs each source at most half a block, so later turns can never be selected.
    last_turn = floor(col("target") / (total_words or 1) * (n_blocks + n_sources / 2))
    candidates = _explode_turns(
        active_sources.select("source", "target", last_turn.alias("last_turn"))
    )
    quotient = col("target") / (2 * col("turn") + 1)
    ranked = add_dense_id(
        candidates, "seat", [quotient.desc(), asc_nulls_last("source"), "turn"]
    )
    return ranked.filter(col("seat") <= n_blocks).selectExpr(
        f"(seat - 1) DIV {shard_blocks} AS shard", "source", "turn"
    )


def _explode_turns(sources: DataFrame, stride: int = 2**16) -> DataFrame:
    """Generate one row per ``turn`` through ``last_turn``, spreading large sources across tasks."""
    strides = sources.selectExpr(
        "*", f"explode(sequence(0L, last_turn, {stride}L)) AS base"
    )
    return strides.repartition("source", "base").selectExpr(
        "source",
        "target",
        f"explode(sequence(base, least(base + {stride - 1}, last_turn))) AS turn",
    )


def _compute_capped_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets ``min(level * weight, cap)`` words.

    Sources saturate in order of ``cap / weight``. Assuming that all sources before a given one are
    saturated yields a lower bound on the level, and the maximum of these bounds is the true level.
    """
    decimal_weight = F.max("weight").cast("decimal(28,12)")
    sources = skew_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(decimal_weight.alias("weight")),
        "source",
        "left",
        match_nulls=True,
    )
    sources = stage(
        sources.withColumn("cap", col("source_size") * max_epochs), "sources"
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted_sources = sources.filter("weight > 0")
    total_cap = weighted_sources.agg(F.sum("cap")).first()[0] or 0
    reverse_saturation_order = [
        (col("cap") / col("weight").cast("double")).desc(),
        "source",
    ]
    running_totals = add_running_totals(
        weighted_sources,
        reverse_saturation_order,
        {"open_caps": "cap", "open_weight": "weight"},
    )
    remaining_budget = budget_share * total_words - (total_cap - col("open_caps"))
    level = (
        running_totals.agg(
            F.max(remaining_budget / col("open_weight").cast("double"))
        ).first()[0]
        or 0.0
    )
    uncapped_target = coalesce(col("weight").cast("double"), lit(0.0)) * level
    return sources.select(
        "source", "source_size", least("cap", uncapped_target).alias("target")
    )


def _assign_spans_to_blocks(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document word spans that would fill each source's block at each ``turn``."""
    random_order = ["source", xxhash64(lit(seed), "key"), "key"]
    doc_ends = add_running_totals(
        sizes.filter("size > 0"), random_order, {"end": "size"}
    )
    source_ends = add_running_totals(sources, ["source"], {"source_end": "source_size"})
    return (
        skew_join(doc_ends, source_ends, "source", match_nulls=True)
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "end - size - source_end + (epoch + 1) * source_size AS start")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
            " AS turn",
        )
        .selectExpr("*", f"greatest(turn * {block_words} - start, 0) AS first_word")
        .selectExpr(
            "*",
            f"least((turn + 1) * {block_words} - start, size) - first_word AS n_words",
        )
        .select("key", "size", "source", "epoch", "turn", "first_word", "n_words")
    )


def _truncate_to_words(n_words: Column) -> Column:
    """Truncate the text to its first ``n_words`` words, preserving the original whitespace."""
    spaced_words = regexp_extract_all("text", lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    return array_join(F.slice(spaced_words, 1, n_words), "")
