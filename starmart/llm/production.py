"""Settings and inputs shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.llm.documents import in_fold
from starmart.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 200
TOXICITY_THRESHOLD = 0.5
# This fold (20% of the labels) is excluded from all classifier training and reserved for evaluation.
HELD_OUT_LABEL_FOLD = 0


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(HELD_OUT_LABEL_FOLD))
    return labels.select("doc_id", col(label_col).alias("label"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, capped at two epochs, with source weights cycling 5, 2, 1."""
    sizes = compute_document_sizes(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )
