"""File exports: text to CSV and the weekly table to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weekwise.sources.files import NO_NULL_TEXT, lines_in_one_task, read_lines, write_csv
from weekwise.sources.tables import SCHEMAS, read_table, work_dir


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold something besides white space, unchanged."""
    return lines.where(~F.col("value").rlike(r"(?U)\A\s*\z"))


def text_to_csv(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Write the non-blank lines of a text file as exactly one headerless
    CSV part file in ``out_dir`` (replacing its contents) and return them.

    The single output file funnels the rows through one task, which gets them
    compressed and in the order of the text. Values with commas, quotes or line breaks are quoted
    and embedded quotes escaped with a backslash.
    """
    kept = non_blank_lines(read_lines(spark, text_path))
    write_csv(lines_in_one_task(kept), out_dir, files=1, header=False)
    return kept


TEXT_TO_CSV_SQL = r"""
SELECT value FROM text_lines WHERE NOT regexp_full_match(value, '\s*')
"""


def weekly_as_text(sales: DataFrame) -> DataFrame:
    """The weekly table with quantity as plain decimal text."""
    return sales.select("regionid", "product", "yearweek", F.col("qty").cast("string").alias("qty"))


def export_weekly_csv(sales: DataFrame, out_dir: str) -> None:
    """Write the weekly table as headerless CSV part files, one per task,
    replacing the folder's contents. Padding is written as is."""
    (weekly_as_text(sales).write.mode("overwrite")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir))


def read_weekly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported weekly CSV folder back, every column as text: an
    unquoted empty field is null, a quoted empty field an empty string."""
    schema = StructType([StructField(f.name, StringType(), True)
                         for f in SCHEMAS["weekly_volume"].fields])
    return (spark.read.schema(schema).option("header", False)
            .option("nullValue", NO_NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_weekly_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the weekly table to CSV and return what the folder holds."""
    out = out_dir or work_dir(spark, "weekly-csv")
    export_weekly_csv(read_table(spark, tables_dir, "weekly_volume"), out)
    return read_weekly_csv(spark, out)


WRITE_WEEKLY_CSV_SQL = """
SELECT regionid, product, yearweek, CAST(qty AS VARCHAR) AS qty FROM weekly_volume
"""
