"""Jobs that process the table of raw CSV files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.filters import filter_by_value
from starmart.sources.exports import read_csv_file_table
from starmart.storage.scratch import new_output_folder
