"""Shared training utilities: bounded sampling of labelled documents and model replica averaging."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, pmod, xxhash64

from starmart.llm.documents import text_or_empty
from starmart.operators.joins import semi_join, size_aware_join
from starmart.storage.scratch import drop_staged_table, stage

# Maximum number of replicas aggregated by a single task or by the driver.
_FAN_IN = 32
_REPLICA_SCHEMA = "replica long, weight double, parameters binary"
_LABEL_BYTES = 48

#: Trains on one partition. Returns a weight (the amount of data seen) and the final parameters.
Trainer = Callable[[Iterable[pa.RecordBatch]], tuple[float, np.ndarray]]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_examples`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels and ids with conflicting
    labels are ignored. Ids are sampled by hash and deduplicated by keeping the minimum text.
    """
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    matched_labels = semi_join(consistent_labels.drop("highest"), docs, "doc_id")
    # Pre-sample by fraction so the exact limit sorts few rows, regardless of the label count.
    fraction = 2 * max_examples / max(matched_labels.count(), 1)
    sample_key = pmod(xxhash64("doc_id"), 2**40) / 2**40
    sampled_labels = (
        matched_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    sample = size_aware_join(
        texts, sampled_labels, "doc_id", max_examples * _LABEL_BYTES
    )
    return stage(
        sample.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "examples"
    )


def train_and_average_replicas(
    df: DataFrame, train: Trainer, start: np.ndarray
) -> np.ndarray:
    """Train one replica per partition and return their weighted average, or ``start`` if no data.

    This is iterative parameter mixing (McDonald, Hall and Mann, 2010). Replicas are combined by a
    fixed-shape tree aggregation, so the result is deterministic and each step has bounded fan-in.
    """

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, parameters = train(batches)
        if weight:
            yield from _serialize_replica(
                TaskContext.get().partitionId(), weight, parameters
            ).to_batches()

    replicas = staged_replicas = stage(
        df.mapInArrow(train_partition, _REPLICA_SCHEMA), "replicas"
    )
    max_replica_id = staged_replicas.agg(F.max("replica")).first()[0]
    while max_replica_id is not None and max_replica_id >= _FAN_IN:
        groups = replicas.withColumn("parent", expr(f"replica DIV {_FAN_IN}")).groupBy(
            "parent"
        )
        replicas = groups.applyInArrow(_average_replicas, _REPLICA_SCHEMA)
        max_replica_id = max_replica_id // _FAN_IN
    final_replicas = replicas.toArrow()
    drop_staged_table(staged_replicas)
    return (
        _deserialize_parameters(
            _average_replicas(final_replicas)["parameters"][0]
        ).copy()
        if len(final_replicas)
        else start
    )


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replica_ids = replicas["replica"].to_numpy()
    weights = replicas["weight"].to_numpy()
    serialized = replicas["parameters"]
    weighted_sum = sum(
        weights[i] * _deserialize_parameters(serialized[i])
        for i in replica_ids.argsort()
    )
    return _serialize_replica(
        replica_ids[0] // _FAN_IN, weights.sum(), weighted_sum / weights.sum()
    )


def _deserialize_parameters(serialized: pa.Scalar) -> np.ndarray:
    return np.frombuffer(serialized.as_buffer(), np.float32)


def _serialize_replica(
    replica_id: int, weight: float, parameters: np.ndarray
) -> pa.Table:
    serialized = parameters.astype(np.float32).tobytes()
    return pa.table(
        {
            "replica": [int(replica_id)],
            "weight": [float(weight)],
            "parameters": [serialized],
        }
    )
