"""Load the trajectory tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Columns are selected and cast by name so a file written with a
    slightly different physical type (for example a zoned timestamp) still
    lands in the declared schema; Catalyst prunes unused columns at the scan.
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read one table as a stream with its declared schema."""
    schema = schemas.TABLES[name]
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(os.path.join(folder, f"{name}.parquet"))
    )
