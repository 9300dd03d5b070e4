"""Streaming ingestion of CSV files into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.filters import filter_by_value
from starmart.schemas import EXPORT_COLUMNS, LONG, TEXT
from starmart.session import run_concurrently
from starmart.sources.csv_records import (
    good_records,
    judge_records,
    quarantined_records,
    split_files,
)
from starmart.storage.batches import BatchTable
from starmart.streaming.job import StreamJob, held

_POSITION_COLUMNS = {"file_id": LONG, "record_no": LONG}


class CsvIngest(StreamJob):
    """Appends valid records from one source's files to a table and quarantines the rest.

    The stream has one row per file, with ``file_id``, ``source_name`` and ``body``.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str):
        super().__init__(spark, folder)
        self._source = source
        self._records = BatchTable(
            spark, f"{folder}/{source}", _POSITION_COLUMNS | EXPORT_COLUMNS[source]
        )
        quarantine_columns = _POSITION_COLUMNS | {"reason": TEXT, "record": TEXT}
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_by_value(stream, "source_name", self._source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(judge_records(split_files(batch_df), [self._source])) as validated_df:
            run_concurrently(
                self.spark,
                partial(
                    self._records.append,
                    good_records(validated_df, self._source),
                    batch_id,
                ),
                partial(
                    self.quarantine.append, quarantined_records(validated_df), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self._records.read()
