"""Allow and block pages by their address.

Rules are kept in a trie: first the labels of the host, last one first, then
the segments of the path. A page follows its host and path down the trie, and
the deepest rule on the way decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm.tables import ascii_lower
from weekwise.sources.tables import read_table

#: Verdict, host and path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: More rules than this are matched by a join instead of a trie in each task.
MOST_RULES = 1_000_000
FOUND = "struct<rule:string,verdict:string>"


def _add(trie: dict, verdict: str, host: str, path: str) -> None:
    node = trie
    for label in reversed(host.split(".")):
        node = node.setdefault(label, {})
    node = node.setdefault("/", {})
    for segment in path.split("/")[1:-1]:
        node = node.setdefault(segment, {})
    node["/"] = (host + path, verdict)


def _find(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    found, node = None, trie
    segments = path.split("/")[1:-1]
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get("/")
        if below is None or not path.startswith("/"):
            continue
        best = below.get("/")
        for segment in segments:
            below = below.get(segment)
            if below is None:
                break
            best = below.get("/", best)
        found = best or found
    return found


def _by_trie(rows: DataFrame, rules: list) -> DataFrame:
    trie: dict = {}
    for rule in sorted(rules, key=lambda r: r["verdict"]):  # block replaces an equal allow
        _add(trie, rule["verdict"], rule["host"], rule["path"])
    shared = rows.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf(FOUND)
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [_find(shared.value, h, p) or (None, None)
                 for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    return rows.withColumn("_found", judge("host", "path"))


def _by_join(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The same by equality with each ending of the host and start of the path."""
    labels, segments = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        (F.size(labels) - i).alias("labels"),
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("host")))
    paths = F.transform(F.sequence(F.lit(1), F.size(segments) - 1), lambda i: F.struct(
        i.alias("segments"), F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/"))
        .alias("path")))
    keys = rows.select("host", "path").distinct()
    near = (keys.where("startswith(path, '/')")
            .withColumn("h", F.explode(hosts)).withColumn("p", F.explode(paths)))
    own = rules.select(F.col("host").alias("_h"), F.col("path").alias("_p"), "verdict")
    best = (near.join(own, (F.col("h.host") == F.col("_h")) & (F.col("p.path") == F.col("_p")))
            .groupBy("host", "path").agg(F.max_by(
                F.struct(F.concat("_h", "_p").alias("rule"), "verdict"),
                F.struct("h.labels", "p.segments", "verdict")).alias("_found")))
    return rows.join(best, ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               most_rules: int = MOST_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``, which
    begins and ends with a slash. A rule fits its host and all hosts below it,
    for paths that start with its own. The rule of the longest host wins, then
    that of the longest path; of two equal ones, block. Pages that no rule fits
    get ``default`` and a null ``rule``. The host is what follows the first
    ``://``, with A to Z lower-cased; an url that is null or lacks it has an
    empty host and path. Columns of ``pages`` with the names of new ones are
    replaced. The trie is sent to every executor up to ``most_rules`` rules; more
    are joined.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    rows = pages.drop("_found", "rule", "verdict").withColumns(
        {"host": F.coalesce(ascii_lower(host), F.lit("")), "path": F.coalesce(path, F.lit(""))})
    known = rules.limit(most_rules + 1).collect()
    for rule in known:
        if not (rule["path"].startswith("/") and rule["path"].endswith("/")):
            raise ValueError(f"a rule's path must begin and end with a slash: {rule['path']}")
    found = _by_trie(rows, known) if len(known) <= most_rules else _by_join(rows, rules)
    return (found.withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", F.lit(default))).drop("_found"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on every row of the ``pages`` table."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
