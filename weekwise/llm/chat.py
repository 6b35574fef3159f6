"""Turn logged conversations into training texts.

Chat services often log a conversation again after every turn. All but the
longest of such snapshots are dropped: each turn has a hash of all turns up
to it, and a conversation whose last hash is that of an earlier turn in
another conversation is a beginning of that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import joined, stored
from weekwise.sources.tables import read_table


def complete_conversations(turns: DataFrame) -> DataFrame:
    """Find the conversations that are no beginning of another.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Of equal
    conversations the one with the smallest id stays. Returns ``conv_id``,
    ``n_turns`` and ``n_copies``, the number of equal conversations.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    chained = stored(
        turns.select("conv_id", "turn", "role", "text").distinct()
        .withColumn("n", F.row_number().over(ordered))
        .select("conv_id", "n", F.lead("n").over(ordered).isNull().alias("last"),
                *[F.bit_xor(F.xxhash64(F.lit(seed), "n", *said)).over(so_far).alias(name)
                  for seed, name in ((1, "one"), (2, "two"))]), "chat-prefixes")
    key = ["n", "one", "two"]
    whole = chained.where("last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = chained.where("NOT last").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select(
        "conv_id", F.col("n").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame, opening: str = "<|im_start|>",
                         closing: str = "<|im_end|>") -> DataFrame:
    """Write each complete conversation as one text.

    Every turn gives ``opening``, its role, a line break, its text, ``closing``
    and a line break, in the order of ``turn``; turns of the same number follow
    by role and text. Exact repeats of a row count once, a null role or text is
    empty, and rows without ``conv_id`` form one conversation. Other columns are
    ignored and an empty table gives no rows. Returns the columns of
    ``complete_conversations`` and ``text``. A conversation is put together in
    one task, as it becomes one value.
    """
    said = F.concat(F.lit(opening), F.coalesce("role", F.lit("")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit(closing + "\n"))
    kept = stored(complete_conversations(turns), "chat-kept")
    rows = joined(turns.select("conv_id", "turn", "role", "text").distinct(), kept, ["conv_id"], "inner")
    lines = F.array_sort(F.collect_list(F.struct("turn", "role", "text", said.alias("said"))))
    return (rows.groupBy("conv_id", "n_turns", "n_copies").agg(lines.alias("_lines"))
            .select("conv_id", "n_turns", "n_copies",
                    F.array_join(F.col("_lines.said"), "").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts from the whole ``conversations`` table."""
    return render_conversations(read_table(spark, tables_dir, "conversations"))
