"""Read corpus tables and materialize intermediate results on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.plans.scratch import materialize
from kithspark.plans.settings import holding
from kithspark.sources.tables import table_path

_WHILE_SETTLING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in chunks of a few megabytes, so larger Arrow batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame on shared storage and clean up its upstream shuffle files.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    with holding(rows.sparkSession, _WHILE_SETTLING):
        return materialize(rows)
