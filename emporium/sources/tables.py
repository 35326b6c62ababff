"""Typed access to the eleven commerce tables stored as Parquet.

`Tables` opens each table lazily with its declared schema, so a job reads
only the tables and columns it uses and Catalyst prunes the rest at the
scan. It also offers the de-duplicated views the reports use: tables whose
stored rows may repeat as exact copies are collapsed on their key, with the
fact tables shuffled once by `order_id` so the joins that follow on
`order_id` reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.joins import hot_keys
from emporium.schema import CANCELLED, LOAD_ORDER, READABLE, TABLES, Table


# Tables with more rows than `MANY_ROWS` are dealt over tasks of about `ROWS_EACH` rows.
MANY_ROWS = 2_000_000
ROWS_EACH = 200_000


def spread(df: DataFrame, by: str, rows: int, each: int) -> DataFrame:
    """`df` hash-partitioned by `by` into a fixed number of partitions: one for `each` of `rows`, at least the session's number.

    Adaptive execution merges partitions by their compressed size, which can be
    many millions of rows for one task, but leaves a given number as it is.
    """
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // each)), by)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Fail when the stored file lacks a declared column or types it differently."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(path, table.name)).schema}
    problems = []
    for name, dtype in table.columns:
        if name not in stored:
            problems.append(f"missing column {name}")
        elif stored[name] != dtype:
            problems.append(f"{name} is {stored[name].simpleString()}, declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    table = READABLE[name]
    return spark.read.schema(table.struct).parquet(table_path(path, name))


class Tables:
    """The eleven tables of one store directory, opened lazily.

    `raw(name)` is the table as stored, copies included. The other accessors
    are the de-duplicated views shared by the reports.
    """

    def __init__(self, spark: SparkSession, path: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})
        self._hot: dict[tuple[str, str], list] = {}
        self._rows: dict[str, int] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw(name)

    def stored(self, name: str) -> DataFrame:
        """A table with the columns and types of its files, whatever is declared."""
        return self._frames[name] if name in self._frames else self.spark.read.parquet(table_path(self.path, name))

    def register_views(self) -> None:
        """Make every table known to `spark.sql` under its file's name and its business name, such as `order_items` and `OrderItems`."""
        for name, table in TABLES.items():
            for view in {name, table.label}:
                self.stored(name).createOrReplaceTempView(view)

    # De-duplicated views. Rows sharing the first column of a repeating table
    # are exact copies, so one row per key equals a full-row distinct. Given the
    # columns a job needs, a view projects them, shuffles once by `order_id`
    # and drops copies with a hash aggregate over the projected columns; that
    # shuffle also serves every later join or aggregate on `order_id`. Filters
    # on a view's own columns run before the copies are dropped, in the scan.
    # Tables whose key never repeats are returned as stored.

    def distinct(self, name: str, *columns: str, by: str | None = None) -> DataFrame:
        return self._distinct(self.raw(name), name, columns, by)

    def _distinct(self, df: DataFrame, name: str, columns: tuple[str, ...], by: str | None = None) -> DataFrame:
        """Distinct rows of `columns`, hash-partitioned by `by` (default `order_id` where present)."""
        table = READABLE[name]
        if not table.repeats:
            return df.select(*columns) if columns else df
        partition = by or ("order_id" if "order_id" in table.column_names else table.key)
        if columns:
            keep = list(dict.fromkeys([table.key, partition, *columns]))
            return self.dealt(df.select(*keep), name, partition).distinct().select(*columns)
        return self.dealt(df, name, partition).dropDuplicates(["order_id", table.key]) if partition == "order_id" else df.dropDuplicates([table.key])

    def dealt(self, df: DataFrame, name: str, by: str) -> DataFrame:
        """Rows of table `name`, with columns joined to them or not, hash-partitioned by `by`.

        A task holds its rows in several sorts and aggregates at once, so the
        number of partitions of a large table is fixed and grows with its rows.
        """
        rows = self.rows(name)
        return df.repartition(by) if rows <= MANY_ROWS else spread(df, by, rows, ROWS_EACH)

    def rows(self, name: str) -> int:
        """Stored rows of a table, counted once."""
        if name not in self._rows:
            self._rows[name] = self.raw(name).count()
        return self._rows[name]

    def orders(self, *columns: str, where: Column | None = None) -> DataFrame:
        raw = self.raw("shop_orders")
        return self._distinct(raw if where is None else raw.where(where), "shop_orders", columns)

    def live_orders(self, *columns: str) -> DataFrame:
        live = self.raw("shop_orders").where(F.col("order_status") != F.lit(CANCELLED))
        return self._distinct(live, "shop_orders", columns)

    def lines(self, *columns: str, by: str | None = None) -> DataFrame:
        return self.distinct("order_items", *columns, by=by)

    def applied_promotions(self, *columns: str) -> DataFrame:
        return self.distinct("order_promotions", *columns)

    def hot_keys(self, name: str, column: str) -> list:
        """Values of `column` on more than 1% of the stored rows of `name`, found once per table set."""
        if (name, column) not in self._hot:
            self._hot[(name, column)] = hot_keys(self.raw(name).select(column), column)
        return self._hot[(name, column)]


def open_tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


# Conforming and writing -------------------------------------------------------------------

# Values a column takes when a load omits it altogether; an explicit NULL stays NULL.
DEFAULTS = {
    ("customers", "marketing_opt_in"): 0,
    ("products", "is_active"): 1,
    ("shop_orders", "shipping_fee"): 0,
    ("shop_orders", "tax_amount"): 0,
    ("shop_orders", "discount_total"): 0,
    ("order_items", "line_discount"): 0,
    ("payments", "currency"): "GBP",
    ("promotions", "min_spend"): 0,
    ("return_requests", "refund_total"): 0,
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw table to its declared types in one projection.

    ISO text dates and times are parsed, omitted columns with a default take
    it, and other omitted columns are NULL.
    """
    table = TABLES[name]
    present = set(df.columns)
    columns = []
    for column, dtype in table.columns:
        if column in present:
            value = F.col(column)
            if dtype.typeName() == "date":
                value = F.to_date(value.cast("string")) if dict(df.dtypes)[column] == "string" else value.cast("date")
            elif dtype.typeName() == "timestamp_ntz":
                value = (
                    F.to_timestamp_ntz(value.cast("string"))
                    if dict(df.dtypes)[column] == "string"
                    else value.cast("timestamp_ntz")
                )
            else:
                value = value.cast(dtype)
        elif (name, column) in DEFAULTS:
            value = F.lit(DEFAULTS[(name, column)]).cast(dtype)
        else:
            value = F.lit(None).cast(dtype)
        columns.append(value.alias(column))
    return df.select(*columns)


def write_tables(tables: dict[str, DataFrame], path: str, mode: str = "overwrite") -> None:
    """Write tables as `<path>/<name>.parquet`, parents before children; `mode` is overwrite or append."""
    for name in LOAD_ORDER:
        if name in tables:
            conform(tables[name], name).write.mode(mode).parquet(table_path(path, name))
