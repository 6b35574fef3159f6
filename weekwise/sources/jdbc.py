"""Database tables over JDBC: parallel reads, replacing writes and copies.

One code path serves every database; the connection's URL picks the
dialect (``jdbc:oracle:``, ``jdbc:postgresql:``, ``jdbc:mysql:``,
``jdbc:sqlserver:``...). The vendor's JDBC driver must be on the cluster's
class path.

A plain JDBC read uses one connection and one task for the whole table. At
scale, read in parallel: either split a numeric column into ranges
(``partition_column`` with bounds) or pass explicit ``predicates``, one per
task. ``split_predicates`` builds predicates for a text column from the
database's own hash so that every row, nulls included, falls in exactly one
split; ``read_table_split`` reads a table that way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


PORTS = {"postgresql": 5432, "mysql": 3306, "sqlserver": 1433}


def _oracle_service(address: str) -> tuple:
    """Host, port and service or SID of the part of an Oracle url after ``@``."""
    if address.startswith("("):
        host, port, name = (re.search(rf"\(\s*{key}\s*=\s*([^)\s]+)", address)
                            for key in ("host", "port", "(?:service_name|sid)"))
        return host and host[1], int(port[1]) if port else 1521, name and name[1]
    found = re.match(r"(?:tcps?:)?(?://)?([^:/?]+)(?::(\d+))?(?:[:/]([^:/?]+))?", address)
    return (found[1], int(found[2] or 1521), found[3]) if found else (address,)


def _database(url: str) -> tuple:
    """Kind, host, port and database of a JDBC url; letter case and other
    settings do not count."""
    if oracle := re.match(r"jdbc:oracle:\w+:[^@]*@(.*)", url.lower()):
        return ("oracle", *_oracle_service(oracle[1]))
    found = re.match(r"jdbc:(\w+)://([^:/;?]+)(?::(\d+))?(?:/([^?;]*))?", url.lower())
    if not found:
        return (url.lower(),)
    kind, host, port, name = found.groups()
    named = re.search(r";\s*database(?:name)?=([^;]*)", url.lower())
    return kind, host, int(port or PORTS.get(kind, 0)), named[1] if named else name


@dataclass(frozen=True)
class Connection:
    """Where a table lives. ``properties`` carries user, password, driver."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def same_database(self, other: "Connection") -> bool:
        """Whether both urls name the same database, with or without the
        usual port."""
        return _database(self.url) == _database(other.url)

    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}


# A hash of a text column as each database writes it, for spreading rows over
# parallel reads. Keyed by the JDBC URL prefix.
HASH_SQL = {
    "jdbc:oracle:": "ORA_HASH({col})",
    "jdbc:postgresql:": "(HASHTEXT({col}) & 2147483647)",
    "jdbc:mysql:": "CRC32({col})",
    "jdbc:sqlserver:": "(CHECKSUM({col}) & 2147483647)",
}
PORTABLE_HASH_SQL = "(LENGTH({col}) + ASCII({col}))"


def hash_sql_for(url: str) -> str:
    """The hash expression template for a JDBC URL's database."""
    for prefix, template in HASH_SQL.items():
        if url.startswith(prefix):
            return template
    return PORTABLE_HASH_SQL


def split_predicates(column: str, splits: int, hash_sql: str = PORTABLE_HASH_SQL) -> list[str]:
    """``splits`` disjoint predicates covering every row of a table.

    Rows are spread by the remainder of a hash of the column, computed in the
    database and written without ``MOD``, which some lack (``hash_sql`` is a template with
    ``{col}``; ``hash_sql_for`` picks the database's own hash). A null value gets its own predicate, so
    no row is lost or read twice.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    code = f"COALESCE({hash_sql.format(col=column)}, 0)"
    bucket = f"({code} - {splits} * FLOOR({code} / {splits}))"
    preds = [f"{column} IS NOT NULL AND {bucket} = {i}" for i in range(splits)]
    preds.append(f"{column} IS NULL")
    return preds


def range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Disjoint ranges of a column without nulls that together cover a table, one
    more than there are ``bounds``, which are SQL expressions in rising order.

    Ranges of a physical row address let each connection read only its own part
    of the table, where a hash makes each scan all of it: ``ctid`` with
    ``page_bounds`` in PostgreSQL, ``ROWID`` with ``CHARTOROWID('...')`` in Oracle.
    """
    if not bounds:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]}", *middle, f"{column} >= {bounds[-1]}"]


def page_bounds(pages: int, splits: int) -> list[str]:
    """Bounds of ``splits`` equal ranges of a PostgreSQL table's pages, whose number
    is ``relpages`` in ``pg_class``. Pages added since fall in the last range."""
    if splits < 1:
        raise ValueError("splits must be at least 1")
    return [f"'({page},0)'::tid" for page in sorted({pages * i // splits for i in range(1, splits)} - {0})]


def read_table_split(spark: SparkSession, conn: "Connection", table: str, column: str,
                     splits: int, **options) -> DataFrame:
    """Read a whole table over ``splits + 1`` parallel connections, spreading
    rows by a hash of a text column (the extra split reads its nulls)."""
    preds = split_predicates(column, splits, hash_sql_for(conn.url))
    return read_table(spark, conn, table, predicates=preds, **options)


def read_table(spark: SparkSession, conn: Connection, table: str, *,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               predicates: list[str] | None = None, fetch_size: int = 10000,
               push_down_predicate: bool = True) -> DataFrame:
    """Read a whole database table, in parallel when told how to split it.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries; the first and last ranges are open-ended and nulls go to
    the first, so no row is lost at the bounds. With ``predicates``, one task
    runs per predicate; they must be disjoint and cover the table.
    """
    props = {**conn.properties, "fetchsize": str(fetch_size),
             "pushDownPredicate": str(push_down_predicate).lower()}
    if predicates:
        return spark.read.jdbc(conn.url, table, predicates=predicates, properties=props)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partition_column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(conn.url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(conn.url, table, properties=props)


def write_table(df: DataFrame, conn: Connection, table: str, mode: str = "overwrite",
                batch_size: int = 10000, num_partitions: int | None = None,
                truncate: bool = False) -> None:
    """Write ``df`` to a database table, replacing it by default.

    ``num_partitions`` caps the number of concurrent connections, which a
    database usually needs far more than Spark does. ``truncate`` keeps the
    existing table definition on overwrite.
    """
    props = {**conn.properties, "batchsize": str(batch_size),
             "truncate": str(truncate).lower()}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.mode(mode).jdbc(conn.url, table, properties=props)


def swap_statements(url: str, table: str, new: str, old: str) -> list[str]:
    """SQL that puts the table ``new`` in the place of ``table`` and drops what was
    there, by way of the name ``old``. Names are without schema."""
    if url.startswith("jdbc:mysql:"):  # one statement, as MySQL commits after each
        renames = [f"RENAME TABLE {table} TO {old}, {new} TO {table}"]
    elif url.startswith("jdbc:sqlserver:"):
        renames = [f"EXEC sp_rename '{table}', '{old}'", f"EXEC sp_rename '{new}', '{table}'"]
    else:
        renames = [f"ALTER TABLE {table} RENAME TO {old}", f"ALTER TABLE {new} RENAME TO {table}"]
    return [*renames, f"DROP TABLE {old}"]


def _execute(spark: SparkSession, conn: Connection, statements: list[str]) -> None:
    """Run the statements in one transaction, where the database can."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in conn.properties.items():
        props.setProperty(key, value)
    if "driver" in conn.properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(conn.properties["driver"])
    link = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        link.setAutoCommit(False)
        for statement in statements:
            link.createStatement().execute(statement)
        link.commit()
    finally:
        link.close()


def replace_table(df: DataFrame, conn: Connection, table: str, **options) -> None:
    """Replace an existing table only when all of ``df`` is in the database.

    The rows go to a new table first, which then takes the other's name. If writing
    fails, the old table is still whole. ``table`` is a name without schema.
    """
    new, old = f"{table}_new", f"{table}_old"
    write_table(df, conn, new, **options)
    _execute(df.sparkSession, conn, swap_statements(conn.url, table, new, old))


def _plain(table: str) -> str:
    """A table's name without its schema, quotes and letter case."""
    return table.rpartition(".")[2].strip('"`[]').lower()


def copy_table(spark: SparkSession, src: Connection, dst: Connection, table: str,
               target_table: str | None = None, **read_options) -> DataFrame:
    """Copy a table unchanged from one database to another, replacing the
    target. Returns the source DataFrame that was written.

    Reads are lazy and an overwrite drops the target first, so copying a
    table onto itself would destroy it before it is read: that is refused,
    also for tables of the same name in two schemas of one database.
    """
    target = target_table or table
    if src.same_database(dst) and _plain(table) == _plain(target):
        raise ValueError(f"refusing to copy {table} onto itself")
    df = read_table(spark, src, table, **read_options)
    write_table(df, dst, target, mode="overwrite")
    return df
