"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the input columns, including
extra columns of any name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import production
from starmart.llm.batches import configure_arrow_batch_size
from starmart.llm.repeated_passages import remove_repeats
from starmart.llm.sentence_pieces import encode_pieces
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import drop_toxic, train_toxicity_model
from starmart.storage.scratch import drop_staged_table, stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Null and empty texts are
    kept. Documents that score exactly at the threshold are dropped.
    """
    configure_arrow_batch_size(spark)
    labels = production.read_training_labels(spark, sf_dir, "toxic")
    model = train_toxicity_model(production.read_table(spark, sf_dir), labels)
    return drop_toxic(docs, model, production.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null ids sort last and identical rows are deduplicated. Texts with no words form one cluster.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result.

    All occurrences are removed, including across duplicate rows. Null and empty texts pass through.
    """
    configure_arrow_batch_size(spark)
    return remove_repeats(docs, production.MIN_REPEAT_BYTES)


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target word count.

    Null is treated as a separate source, duplicate rows count once, and texts with no words are
    never sampled. Ties between sources are broken in code point order.
    """
    return production.plan_standard_mix(docs).apply(docs)


def as_sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document with SentencePiece and verify that its text round-trips.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts produce no tokens.
    """
    configure_arrow_batch_size(spark)
    return encode_pieces(
        docs, production.get_tokenizer_path(production.SENTENCE_PIECE_FILE)
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_target_weights),
    ("sentencepiece", as_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = raw_docs = production.read_table(spark, sf_dir)
    for name, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir), name)
        if previous_docs is not raw_docs:
            drop_staged_table(previous_docs)
    return docs
