"""CSV and text sources and sinks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from weekwise.functions.numeric import number_text


# Never equal to a field's text: with it as the null marker, an unquoted empty
# field still reads as null while a quoted empty field ("") reads as "".
NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = True, keep_empty_strings: bool = True) -> DataFrame:
    """Read headed CSV files. Names come from the header and, without a
    ``schema``, every column stays text: no type inference pass over the
    data, and values such as ``007`` or ``1,234`` keep their text.

    With ``keep_empty_strings`` an empty quoted field reads as an empty
    string and only an unquoted empty field as null, which is how Spark
    writes the two."""
    reader = spark.read.option("header", header).option("inferSchema", False)
    if keep_empty_strings:
        reader = reader.option("nullValue", NO_NULL_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files without a header under a declared schema, by position.

    A record with more or fewer fields than the schema, or a field that is
    neither empty nor a value of its type, fails the job. Every field is read
    as text first, since Spark would take ``7d`` for a number. Text keeps its
    blanks and leading zeros; an unquoted empty field is null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    text = StructType([StructField(name, StringType()) for name in schema.names])
    rows = (spark.read.schema(text).option("header", False).option("mode", "FAILFAST")
            .option("columnPruning", False).option("nullValue", NO_NULL_TEXT).csv(path))

    def typed(field: StructField):
        given = F.col(field.name)
        if isinstance(field.dataType, StringType):
            return given
        clean = number_text(given) if isinstance(field.dataType, NumericType) else F.trim(given)
        value = clean.try_cast(field.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"not a {field.dataType.simpleString()} in {field.name}: "), given))
        return (F.when(given.isNull() | (given == ""), F.lit(None)).when(value.isNotNull(), value)
                .otherwise(wrong.cast(field.dataType)).alias(field.name))

    return rows.select(*[typed(f) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``value``."""
    return spark.read.text(path)


def lines_in_one_task(lines: DataFrame, block: int = 1000) -> DataFrame:
    """The column ``value`` of ``lines``, in the same order, in one partition.

    Lines travel to it in compressed blocks, so the one task reads a fraction of the
    text, and what it puts in order are blocks. A line holds no line feed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), block):
                text = b"\n".join(batch.column(0).slice(start, block).to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int64()),
                    "text": pa.array([zlib.compress(text)], pa.binary())})
                number += 1

    unpacked = F.udf(lambda text: bytearray(zlib.decompress(text)), "binary", useArrow=False)
    blocks = lines.select(F.col("value").cast("binary")).mapInArrow(pack, "part int, number long, text binary")
    return (blocks.repartition(1).sortWithinPartitions("part", "number")
            .select(F.explode(F.split(unpacked("text").cast("string"), "\n")).alias("value")))


def write_csv(df: DataFrame, path: str, files: int | None = None, header: bool = False,
              mode: str = "overwrite") -> None:
    """Write CSV part files into ``path``, replacing its contents.

    ``files=None`` keeps the plan's parallelism: each task writes its own part
    file. ``files=1`` yields a single part file; it funnels all rows through
    one task, so use it only for small exports. Quotes inside values are
    escaped with a backslash, Spark's default.
    """
    out = df if files is None else df.coalesce(files)
    (out.write.mode(mode)
        .option("header", header)
        .option("emptyValue", "")
        .csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, replacing the previous one."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
