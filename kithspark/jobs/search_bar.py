"""Jobs that serve the suggestion models, keyed by typed text so each lookup reads only the keys it needs."""

from pyspark.sql import DataFrame, SparkSession

from kithspark.operators.text.search import suggest_by_key
from kithspark.sinks.keyed import KeyedTable
from kithspark.sinks.table import Table

INPUT_SUGGESTIONS_SCHEMA = "input_id bigint, pos bigint, kind string, lookup_key string, suggestion string, score double"


def publish_keyed_models(models: DataFrame, keyed_folder: str) -> KeyedTable:
    """Publish a build of both models, fully overwriting the previous one so no stale suggestions remain."""
    return KeyedTable.write(models, keyed_folder, "lookup_key")


def input_suggestions_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of the latest suggestions for each input."""
    return Table(spark, folder, INPUT_SUGGESTIONS_SCHEMA, key="input_id")


def upsert_input_suggestions(
    inputs: DataFrame, keyed_folder: str, table_folder: str
) -> DataFrame:
    """Upsert the suggestions for each input, using the models written by :func:`publish_keyed_models`."""
    spark = inputs.sparkSession
    suggestions = suggest_by_key(inputs, KeyedTable(spark, keyed_folder))
    return input_suggestions_table(spark, table_folder).upsert(suggestions)
