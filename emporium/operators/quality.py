"""Data-quality checks: the post-load checks and the schema's constraint audits.

The eleven post-load checks each return one count (zero means pass) and work
on the tables as stored, copies included. The constraint audits return one
row per rule, zeros included, and `tag_constraint_violations` names the rules
each distinct row breaks so a load can fail or quarantine it.

Orphan checks are anti joins against the parent's keys; adaptive execution
broadcasts the parent side when its measured size allows. Keys of large tables
are dealt over tasks by their number, so a task's memory doesn't grow. Audits
of one table share one scan: all of a table's null and range counts are one
aggregate, unpivoted into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.schema import LOAD_ORDER, TABLES
from emporium.session import stored
from emporium.sources import tables
from emporium.sources.tables import Tables

# Keys of large tables that one task holds at once: about 200 MB.
KEYS_EACH = 1_000_000


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col(name).cast("bigint").alias(name))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(db: Tables) -> DataFrame:
    """Stored row count of each table, labelled as the project labels them."""
    return _union(
        [
            db.raw(name).agg(F.count("*").alias("row_count")).select(
                F.lit(TABLES[name].label).alias("table_name"), F.col("row_count").cast("bigint")
            )
            for name in LOAD_ORDER
        ]
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, parent_rows: int) -> DataFrame:
    """Values of the child's `column` that match no parent key, with their number of `_rows`; NULL never matches.

    Rows are counted by value before the join. With few parents that happens
    before the shuffle too, so that a hot value is a few rows there.
    """
    values, keys = child.select(column), parent.select(F.col(parent_column).alias("_k"))
    if parent_rows > tables.MANY_ROWS:
        values, keys = (tables.spread(df, df.columns[0], parent_rows, KEYS_EACH) for df in (values, keys))
    by_value = values.groupBy(column).agg(F.count("*").alias("_rows"))
    return by_value.join(keys, by_value[column] == keys["_k"], "left_anti")


def _orphan_count(db: Tables, child: str, column: str, parent: str, name: str) -> DataFrame:
    found = orphans(db.raw(child), column, db.raw(parent), column, db.rows(parent))
    return _one(found.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias(name)), name)


def orphan_products_stores(db: Tables) -> DataFrame:
    return _orphan_count(db, "products", "store_id", "stores", "orphan_products_stores")


def orphan_orders_customers(db: Tables) -> DataFrame:
    return _orphan_count(db, "shop_orders", "customer_id", "customers", "orphan_orders_customers")


def orphan_orders_stores(db: Tables) -> DataFrame:
    return _orphan_count(db, "shop_orders", "store_id", "stores", "orphan_orders_stores")


def orphan_orderitems_orders(db: Tables) -> DataFrame:
    return _orphan_count(db, "order_items", "order_id", "shop_orders", "orphan_orderitems_orders")


def orphan_orderitems_products(db: Tables) -> DataFrame:
    return _orphan_count(db, "order_items", "product_id", "products", "orphan_orderitems_products")


def orders_without_payment(db: Tables) -> DataFrame:
    return _orphan_count(db, "shop_orders", "order_id", "payments", "orders_without_payment")


def surplus_rows(df: DataFrame, column: str, name: str) -> DataFrame:
    """Stored rows minus distinct non-NULL values: every NULL and every extra row counts."""
    return _one(df.agg((F.count("*") - F.countDistinct(column)).alias(name)), name)


def duplicate_payment_order_ids(db: Tables) -> DataFrame:
    return surplus_rows(db.raw("payments"), "order_id", "duplicate_payment_order_ids")


def duplicate_customer_emails(db: Tables) -> DataFrame:
    return surplus_rows(db.raw("customers"), "email", "duplicate_customer_emails")


def refund_header_vs_items(db: Tables) -> DataFrame:
    """Each return's header refund beside the sum of its stored item refunds (0 without items)."""
    items = db.raw("return_items").groupBy("return_id").agg(F.sum("refund_amount").alias("items"))
    headers = db.raw("return_requests").select("return_id", "order_id", "refund_total").dropDuplicates(["return_id"])
    return headers.join(items, "return_id", "left").withColumn(
        "items", F.coalesce(F.col("items"), F.lit(0).cast("decimal(28,2)"))
    )


def refund_total_mismatches(db: Tables, tolerance: str = "0.01") -> DataFrame:
    """Returns whose header differs from their item sum by more than `tolerance`."""
    gap = F.abs(F.col("refund_total") - F.col("items"))
    return _one(
        refund_header_vs_items(db)
        .where(gap > F.lit(tolerance).cast("decimal(10,2)"))
        .agg(F.count("*").alias("refund_total_mismatches")),
        "refund_total_mismatches",
    )


def refunds_exceeding_amount_paid(db: Tables) -> DataFrame:
    """Return and payment pairs of one order where the refund exceeds the payment."""
    returns = db.raw("return_requests").select("order_id", "refund_total")
    payments = db.raw("payments").select("order_id", "amount_paid")
    return _one(
        returns.join(payments, "order_id")
        .where(F.col("refund_total") > F.col("amount_paid"))
        .agg(F.count("*").alias("refunds_exceeding_amount_paid")),
        "refunds_exceeding_amount_paid",
    )


POST_LOAD_CHECKS = (
    "orphan_products_stores",
    "orphan_orders_customers",
    "orphan_orders_stores",
    "orphan_orderitems_orders",
    "orphan_orderitems_products",
    "orders_without_payment",
    "duplicate_payment_order_ids",
    "refund_total_mismatches",
    "refunds_exceeding_amount_paid",
    "duplicate_customer_emails",
)


def validation_suite(db: Tables) -> DataFrame:
    """All eleven post-load checks as one result of 21 rows: check_name, item, value."""
    counts = table_row_counts(db).select(
        F.lit("table_row_counts").alias("check_name"),
        F.col("table_name").alias("item"),
        F.col("row_count").alias("value"),
    )
    checks = [
        globals()[name](db).select(
            F.lit(name).alias("check_name"), F.lit(None).cast("string").alias("item"), F.col(name).alias("value")
        )
        for name in POST_LOAD_CHECKS
    ]
    return _union([counts, *checks])


# Constraint audits -------------------------------------------------------------------------


def _rule_rows(table: str, counts: dict[str, Column], df: DataFrame) -> DataFrame:
    """One aggregate over a table, unpivoted into (table_name, rule, violations) rows."""
    agg = df.agg(*[c.cast("bigint").alias(rule) for rule, c in counts.items()])
    return agg.unpivot([], list(counts), "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", "violations"
    )


def not_null_violations(db: Tables) -> DataFrame:
    """NULL count of every required column of every table, zeros included."""
    return _union(
        [
            _rule_rows(name, {c: F.count_if(F.col(c).isNull()) for c in TABLES[name].required}, db.raw(name))
            for name in LOAD_ORDER
        ]
    )


def range_rules(table: str) -> dict[str, Column]:
    """rule name -> condition a value breaks; NULL passes."""
    t = TABLES[table]
    rules = {c: F.col(c) <= 0 for c in t.positive}
    rules.update({c: F.col(c) < 0 for c in t.non_negative})
    return rules


def check_violations(db: Tables) -> DataFrame:
    """Rows breaking each range rule on amounts and quantities, zeros included."""
    frames = []
    for name in LOAD_ORDER:
        rules = range_rules(name)
        if rules:
            frames.append(
                _rule_rows(name, {rule: F.count_if(F.coalesce(c, F.lit(False))) for rule, c in rules.items()}, db.raw(name))
            )
    return _union(frames)


def unique_violations(db: Tables) -> DataFrame:
    """Surplus rows on every primary and unique key; rows with a NULL key part are skipped."""
    frames = []
    for name in LOAD_ORDER:
        for key in TABLES[name].unique_keys:
            present = db.raw(name).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            frames.append(
                present.agg((F.count("*") - F.countDistinct(*key)).cast("bigint").alias("violations")).select(
                    F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("rule"), "violations"
                )
            )
    return _union(frames)


def foreign_key_violations(db: Tables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row, for every foreign key."""
    frames = []
    for name in LOAD_ORDER:
        for column, parent in TABLES[name].foreign:
            frames.append(
                orphans(db.raw(name).where(F.col(column).isNotNull()), column, db.raw(parent), TABLES[parent].key, db.rows(parent))
                .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit(column).alias("rule"), "violations")
            )
    return _union(frames)


# Key values up to this number go to every task: about 10 MB. More are joined by shuffle.
MOST_SENT_KEYS = 200_000
REPEATED = "repeated"


def key_text(columns: tuple[str, ...]) -> Column:
    """The key as one text, null when a part is null."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return F.when(complete, F.concat_ws("\x1f", *[F.col(c).cast("string") for c in columns]))


def suspect_keys(df: DataFrame, name: str, parents: dict[str, DataFrame], rows: dict[str, int]) -> DataFrame:
    """`table_name`, `rule` and `key` of the key values that need a closer look, from key columns alone.

    `repeated` are primary keys on several stored rows, which may be copies;
    `unique:...` are keys of rows that differ, told by a 64-bit hash of the row;
    `foreign_key:...` are values that no parent has. `rows` has the number of
    rows of the table and of its parents.
    """
    table = TABLES[name]
    found = []
    row = F.xxhash64(*table.column_names)
    for key in table.unique_keys:
        keyed = df.select(key_text(key).alias("key"), row.alias("row")).where("key is not null")
        if rows[name] > tables.MANY_ROWS:
            keyed = tables.spread(keyed, "key", rows[name], KEYS_EACH)
        by_key = keyed.groupBy("key").agg(F.count("*").alias("rows"), F.min("row").alias("least"), F.max("row").alias("most")).where("rows > 1")
        rules = F.array(F.when(F.col("least") != F.col("most"), F.lit("unique:" + ",".join(key))), F.lit(REPEATED if key == (table.key,) else None))
        found.append(by_key.select(F.explode(F.array_compact(rules)).alias("rule"), "key"))
    for column, parent in table.foreign:
        missing = orphans(df.where(F.col(column).isNotNull()), column, parents[parent], TABLES[parent].key, rows[parent])
        found.append(missing.select(F.lit(f"foreign_key:{column}").alias("rule"), F.col(column).cast("string").alias("key")))
    return _union(found).select(F.lit(name).alias("table_name"), "rule", "key")


class SuspectKeys:
    """Stored `suspect_keys` of some tables, with their number for each table and rule."""

    def __init__(self, keys: DataFrame) -> None:
        self.keys = stored(keys, "suspect-keys")
        self.counts = {(r.table_name, r.rule): r.n for r in self.keys.groupBy("table_name", "rule").agg(F.count("*").alias("n")).collect()}

    def mark(self, df: DataFrame, name: str, rule: str, columns: tuple[str, ...], flag: str) -> DataFrame:
        """Add `flag`, true where the row's key is suspect; rows are shuffled only if very many keys are."""
        count = self.counts.get((name, rule), 0)
        if not count:
            return df.withColumn(flag, F.lit(False))
        keys = self.keys.where((F.col("table_name") == name) & (F.col("rule") == rule)).select(F.col("key").alias("_key"), F.lit(True).alias("_hit"))
        keys = F.broadcast(keys) if count <= MOST_SENT_KEYS else keys
        return df.join(keys, key_text(columns) == keys["_key"], "left").withColumn(flag, F.coalesce("_hit", F.lit(False))).drop("_key", "_hit")


def enforce_constraints(df: DataFrame, name: str, suspects: SuspectKeys) -> DataFrame:
    """The distinct rows of table `name` with `broken_rules`, the sorted names of every schema rule each breaks.

    `suspects` comes from the same rows. Whole rows move between tasks only
    where their primary key is on several of them. A unique key held by two
    distinct rows breaks the rule for both.
    """
    table = TABLES[name]
    marked = suspects.mark(df, name, REPEATED, (table.key,), "_repeated")
    check = F.col("_repeated") | F.col(table.key).isNull()
    rows = marked.where(~check).drop("_repeated").unionByName(marked.where(check).drop("_repeated").distinct())
    tags: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in table.required]
    tags += [F.when(F.coalesce(cond, F.lit(False)), F.lit(f"check:{rule}")) for rule, cond in range_rules(name).items()]
    keys = [("unique:" + ",".join(key), key) for key in table.unique_keys] + [(f"foreign_key:{c}", (c,)) for c, _ in table.foreign]
    for i, (rule, columns) in enumerate(keys):
        rows = suspects.mark(rows, name, rule, columns, f"_suspect{i}")
        tags.append(F.when(F.col(f"_suspect{i}"), F.lit(rule)))
    broken = F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda t: t.isNotNull())))
    return rows.select(*table.column_names, broken.alias("broken_rules"))


def tag_constraint_violations(db: Tables) -> DataFrame:
    """Every distinct stored row that breaks a schema rule, with the rules it breaks.

    Rules are tested against the stored tables, with no cascade from rejected parents.
    """
    stored_tables, rows = ({name: of(name) for name in LOAD_ORDER} for of in (db.raw, db.rows))
    suspects = SuspectKeys(_union([suspect_keys(stored_tables[name], name, stored_tables, rows) for name in LOAD_ORDER]))
    frames = []
    for name in LOAD_ORDER:
        tagged = enforce_constraints(db.raw(name), name, suspects)
        frames.append(
            tagged.where(F.size("broken_rules") > 0).select(
                F.lit(name).alias("table_name"), F.col(TABLES[name].key).cast("bigint").alias("row_key"), "broken_rules"
            )
        )
    return _union(frames)
