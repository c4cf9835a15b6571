"""Loading employee extracts continuously as their files land.

The source is a folder that receives Parquet files of extract rows (15 columns)
over time. Progress lives in a checkpoint folder, so a stopped stream restarts
where it stopped: the file source records which files each micro-batch read, and
the file sink commits each batch's output once, so no row is lost or written twice.

:func:`load_extracts` appends every landed row to a staging table, late rows included
(there is no watermark: a row is never too late to be loaded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dqaudit.schema import EXTRACT_SCHEMA


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, schema: StructType = EXTRACT_SCHEMA) -> DataFrame:
    """The landing folder as a stream of rows, of extracts by default, under the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def load_extracts(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append everything landed so far to the staging table and return the table.

    Each call processes what has landed since the last one and stops; calling again
    with the same folders resumes from the checkpoint.
    """
    stream = read_landing(spark, landing_dir, files_per_batch)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", staging_dir)
        .outputMode("append")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(EXTRACT_SCHEMA).parquet(staging_dir)
