"""Writer for directories of tab-separated (TSV) files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithspark import filesystem


def _list_data_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in filesystem.list_names(spark, folder) if name[0] not in "_."
    ]


def require_empty_output_dir(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if ``folder`` holds a completed run or data files that would mix with the output."""
    if filesystem.is_write_complete(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished run")
    if _list_data_files(spark, folder):
        raise FileExistsError(f"{folder} holds files that belong to no finished run")


def _escape_leading_bom(line: Column) -> Column:
    """Double a leading byte order mark (BOM) on the first line of a file, since readers strip one."""
    bom = F.lit("\ufeff")
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    return F.when(is_first_line & line.startswith(bom), F.concat(bom, line)).otherwise(
        line
    )


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write one tab-separated line per row, with nulls as empty fields."""
    spark = df.sparkSession
    require_empty_output_dir(spark, folder)
    fields = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns)
    writer = filesystem.writer_with_success_marker(
        df.select(_escape_leading_bom(F.concat_ws("\t", *fields)))
    )
    if not filesystem.exists(spark, f"{folder}/_temporary"):
        writer.mode("append").text(folder)
        return
    # A killed run left task output in _temporary. Use a staging directory so Spark does not commit it too.
    staging_dir = f"{folder}/_attempt-{uuid.uuid4().hex}"
    writer.text(staging_dir)
    for name in [*_list_data_files(spark, staging_dir), filesystem.SUCCESS_MARKER]:
        filesystem.move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    filesystem.remove_temp_folder(spark, staging_dir)
