"""Predefined corpus jobs with the signature ``query(spark, data_dir)``, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, size

from starmart.llm import production
from starmart.llm.batches import configure_arrow_batch_size
from starmart.llm.documents import in_fold
from starmart.llm.language_model import score_documents, train_language_model
from starmart.llm.production import read_table, get_tokenizer_path, read_training_labels
from starmart.llm.quality_classifier import classify, train_classifier
from starmart.llm.quality_rules import evaluate_quality
from starmart.llm.repeated_passages import find_repeats
from starmart.llm.sentence_pieces import encode_pieces
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.token_counts import count_tokens
from starmart.llm.top_k import quantize, search_top_k
from starmart.llm.toxicity import score_toxicity, train_toxicity_model


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 20% holdout."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(production.BYTE_BPE_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 1024)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    docs = read_table(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _scores_to_predictions(
        score_toxicity(docs, model), production.TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's target."""
    return production.plan_standard_mix(read_table(spark, data_dir)).words_taken()


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the text round-trips."""
    model_file = get_tokenizer_path(production.SENTENCE_PIECE_FILE)
    encoded = encode_pieces(read_table(spark, data_dir), model_file)
    return encoded.withColumn("n_tokens", size("piece_ids").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. Scores of 0.3 or higher pass."""
    docs = read_table(spark, data_dir)
    model = train_classifier(docs, read_training_labels(spark, data_dir, "quality"))
    return _scores_to_predictions(classify(docs, model), 0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a SHA-256 of the remaining text."""
    configure_arrow_batch_size(spark)
    repeats = find_repeats(read_table(spark, data_dir), production.MIN_REPEAT_BYTES)
    return repeats.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = in_fold(production.HELD_OUT_LABEL_FOLD).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)
