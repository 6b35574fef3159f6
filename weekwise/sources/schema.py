"""Schema inspection as a small table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

SCHEMA_COLUMNS = StructType([
    StructField("position", IntegerType(), False),
    StructField("name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("nullable", BooleanType(), False),
])


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and
    whether it may hold nulls. Reads metadata only, never the rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)
