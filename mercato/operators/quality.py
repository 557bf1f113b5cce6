"""Data-quality checks and declared-constraint validation.

A check returns (check_name, affected_count): one row when it fails, none when it
passes. Checks over the same table are computed in one aggregate pass, so a full
report scans each table once however many checks read it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.concurrency import run_all
from mercato.operators.model import MAX_BROADCAST_MISSING_KEYS, missing_keys


def _failing(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, affected_count) failures."""
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("affected_count"))
        for n in names])).alias("c")).select("c.*")
    return stacked.where(F.col("affected_count") > 0)


# Per-row conditions of the fact checks.
def _null_amount() -> Column:
    return F.col("price").isNull() | F.col("freight_value").isNull()


def _negative_amount() -> Column:
    return (F.col("price") < 0) | (F.col("freight_value") < 0)


def _review_out_of_range(low: int, high: int) -> Column:
    return F.col("review_score").isNotNull() & ~F.col("review_score").between(low, high)


def _late_flag_contradiction() -> Column:
    late_by_dates = F.col("delivered_date") > F.col("estimated_delivery_date")
    known = (F.col("is_late").isNotNull() & F.col("delivered_date").isNotNull()
             & F.col("estimated_delivery_date").isNotNull())
    return known & (F.col("is_late") != late_by_dates)


def fact_check_counts(fact: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """One pass over the fact computing every fact-level check count.

    The duplicate count is rows minus distinct (order_id, order_item_id) pairs, a
    pair holding a NULL counting as a value (struct wrapping keeps it).
    """
    return fact.agg(
        F.count(F.lit(1)).alias("__rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("order_id", "order_item_id"))).alias("check_duplicate_items"),
        F.count_if(_null_amount()).alias("check_null_amounts"),
        F.count_if(_negative_amount()).alias("check_negative_amounts"),
        F.count_if(_review_out_of_range(low, high)).alias("check_review_range"),
        F.count_if(_late_flag_contradiction()).alias("check_late_flag"),
    )


def check_row_parity(items: DataFrame, fact: DataFrame) -> DataFrame:
    """|distinct staged items - fact rows|: items lost (or gained) between staging and the fact."""
    staged = items.distinct().agg(F.count(F.lit(1)).alias("s"))
    built = fact.agg(F.count(F.lit(1)).alias("b"))
    return _failing(staged.crossJoin(built).select(F.abs(F.col("s") - F.col("b")).alias("check_row_parity")),
                    ["check_row_parity"])


def check_duplicate_items(fact: DataFrame) -> DataFrame:
    """Surplus fact rows per (order_id, order_item_id), a NULL part counting as a value."""
    return _failing(fact.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("order_id", "order_item_id"))).alias("check_duplicate_items")),
        ["check_duplicate_items"])


def check_null_amounts(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL price or freight value."""
    return _failing(fact.agg(F.count_if(_null_amount()).alias("check_null_amounts")), ["check_null_amounts"])


def check_negative_amounts(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative price or freight value (zero passes)."""
    return _failing(fact.agg(F.count_if(_negative_amount()).alias("check_negative_amounts")),
                    ["check_negative_amounts"])


def check_review_range(fact: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Fact rows whose non-NULL review score lies outside [low, high]."""
    return _failing(fact.agg(F.count_if(_review_out_of_range(low, high)).alias("check_review_range")),
                    ["check_review_range"])


def check_late_flag(fact: DataFrame) -> DataFrame:
    """Fact rows whose late flag contradicts their two dates (NULLs ignored)."""
    return _failing(fact.agg(F.count_if(_late_flag_contradiction()).alias("check_late_flag")),
                    ["check_late_flag"])


def check_null_category(dim_product: DataFrame) -> DataFrame:
    """Products whose dimension row has no category."""
    return _failing(dim_product.agg(F.count_if(F.col("category_english").isNull()).alias("check_null_category")),
                    ["check_null_category"])


def check_duplicate_customers(dim_customer: DataFrame) -> DataFrame:
    """Rows minus distinct non-NULL customer ids, so every NULL id is also surplus."""
    return _failing(dim_customer.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("check_duplicate_customers")),
        ["check_duplicate_customers"])


QUALITY_CHECKS: tuple[str, ...] = (
    "check_row_parity", "check_duplicate_items", "check_null_amounts", "check_negative_amounts",
    "check_null_category", "check_duplicate_customers", "check_review_range", "check_late_flag",
)


def quality_report(items: DataFrame, fact: DataFrame, dim_product: DataFrame,
                   dim_customer: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Every failing check in one result, sorted by name; passing checks give no row.

    The fact is read once for its five checks; each count is computed on its own,
    so faults of different checks never cancel.
    """
    staged = items.distinct().agg(F.count(F.lit(1)).alias("__staged"))
    fact_counts = fact_check_counts(fact, low, high)
    product_counts = dim_product.agg(F.count_if(F.col("category_english").isNull()).alias("check_null_category"))
    customer_counts = dim_customer.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("check_duplicate_customers"))
    one_row = (fact_counts.crossJoin(staged).crossJoin(product_counts).crossJoin(customer_counts)
               .withColumn("check_row_parity", F.abs(F.col("__staged") - F.col("__rows"))))
    return _failing(one_row, list(QUALITY_CHECKS)).orderBy("check_name")


@dataclass
class TableConstraints:
    """Declared constraints of one table: unique keys, required columns, references."""
    name: str
    df: DataFrame
    unique: Sequence[Sequence[str]] = ()
    not_null: Sequence[str] = ()
    references: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)


def constraint_parts(tables: Iterable[TableConstraints]) -> list[DataFrame]:
    """The independent pieces of `check_constraints`, one small result each."""
    parts: list[DataFrame] = []
    for t in tables:
        metrics: list[Column] = []
        names: list[str] = []
        for col in t.not_null:
            metrics.append(F.count_if(F.col(col).isNull()))
            names.append(f"not_null:{col}")
        for key in t.unique:
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
            value = F.struct(*key) if len(key) > 1 else F.col(key[0])
            metrics.append(F.count_if(complete) - F.count_distinct(F.when(complete, value)))
            names.append(f"unique:{','.join(key)}")
        if metrics:
            cols = [f"__m{i}" for i in range(len(metrics))]
            counts = t.df.agg(*[m.alias(c) for m, c in zip(metrics, cols)])
            parts.append(_named_counts(counts, t.name, names, cols))
        for col, (parent, parent_col) in t.references.items():
            per_key = t.df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__k")).agg(
                F.count(F.lit(1)).alias("__n"))
            orphans = (per_key.join(parent.select(F.col(parent_col).alias("__k")), "__k", "left_anti")
                       .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__r")))
            parts.append(_named_counts(orphans, t.name, [f"references:{col}"], ["__r"]))
    if not parts:
        raise ValueError("no constraints given")
    return parts


def check_constraints(tables: Iterable[TableConstraints]) -> DataFrame:
    """Violations of declared constraints as (table_name, constraint_name, affected_count).

    - unique:a,b: among rows whose key has no NULL, rows beyond the first per value,
      i.e. rows with a complete key minus distinct complete keys.
    - not_null:c: rows with a NULL in c.
    - references:c: rows whose non-NULL c has no parent row.
    Each table's NOT NULL and unique counts come from one aggregate pass. A reference
    check first counts rows per key value (a partial aggregate), then anti-joins the
    distinct keys with the parent, so the join reads keys rather than rows.
    """
    return reduce(DataFrame.unionByName, constraint_parts(tables)).where(F.col("affected_count") > 0)


def constraint_violations(tables: Iterable[TableConstraints]) -> list[tuple[str, str, int]]:
    """`check_constraints` evaluated with its pieces submitted as concurrent jobs."""
    parts = constraint_parts(tables)
    results = run_all({str(i): (lambda p=p: p.collect()) for i, p in enumerate(parts)})
    rows = [r for i in range(len(parts)) for r in results[str(i)]]
    return [(r[0], r[1], int(r[2])) for r in rows if r[2] > 0]


def _named_counts(counts: DataFrame, table: str, names: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("constraint_name"),
                 F.col(c).cast("long").alias("affected_count"))
        for n, c in zip(names, cols)])).alias("c")).select("c.*")


def warehouse_constraints(dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                          dim_seller: DataFrame, fact: DataFrame) -> list[TableConstraints]:
    """The constraints of the star schema: keys, required columns and fact references."""
    return [
        TableConstraints("dim_date", dim_date, unique=[("date_key",)]),
        TableConstraints("dim_customer", dim_customer, unique=[("customer_id",)],
                         not_null=["customer_id", "customer_unique_id"]),
        TableConstraints("dim_product", dim_product, unique=[("product_id",)], not_null=["product_id"]),
        TableConstraints("dim_seller", dim_seller, unique=[("seller_id",)], not_null=["seller_id"]),
        TableConstraints("fact_order_items", fact, unique=[("order_id", "order_item_id")],
                         not_null=["order_id", "order_item_id"],
                         references={"date_key": (dim_date, "date_key"),
                                     "customer_id": (dim_customer, "customer_id"),
                                     "product_id": (dim_product, "product_id"),
                                     "seller_id": (dim_seller, "seller_id")}),
    ]


def orphan_items(items: DataFrame, headers: DataFrame, customers: DataFrame,
                 products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Staged items the fact drops, each with the first reason that applies:
    no_order, no_customer, no_product, no_seller.

    Unknown product, seller and customer ids are found at key level (distinct ids
    anti-joined with their table), so items are joined only to their order; the
    small sets of unknown ids are matched by broadcast when their size allows.
    """
    found = run_all({
        "product_id": lambda: missing_keys(items, "product_id", products),
        "seller_id": lambda: missing_keys(items, "seller_id", sellers),
        "customer_id": lambda: missing_keys(headers, "customer_id", customers),
    })

    def flag(df: DataFrame, key: str, marker: str) -> DataFrame:
        stored, count = found[key]
        unknown = stored.withColumn(marker, F.lit(True))
        if count <= MAX_BROADCAST_MISSING_KEYS:
            unknown = F.broadcast(unknown)
        return df.join(unknown, key, "left")

    orders = flag(headers.dropDuplicates(["order_id"]).select("order_id", "customer_id", F.lit(True).alias("__o")),
                  "customer_id", "__no_c").select("order_id", "__o", "__no_c", "customer_id")
    tested = flag(flag(items.select("order_id", "order_item_id", "product_id", "seller_id")
                       .dropDuplicates(["order_id", "order_item_id"]),
                       "product_id", "__no_p"), "seller_id", "__no_s").join(orders, "order_id", "left")
    reason = (F.when(F.col("__o").isNull(), F.lit("no_order"))
              .when(F.col("customer_id").isNull() | F.col("__no_c").isNotNull(), F.lit("no_customer"))
              .when(F.col("product_id").isNull() | F.col("__no_p").isNotNull(), F.lit("no_product"))
              .when(F.col("seller_id").isNull() | F.col("__no_s").isNotNull(), F.lit("no_seller")))
    return (tested.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "order_item_id", "reason"))


def staging_key_check(raw_tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Key duplicates and NULL key columns in raw extracts, counting every delivered row.

    duplicate_key: over rows with a complete key, rows beyond the first per key.
    null_key: rows with any key column NULL. Each table is read once.
    """
    parts = []
    for name, df in raw_tables.items():
        key = list(keys.get(name, ()))
        if not key:
            continue
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).alias("__d"),
            F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).alias("__n"))
        parts.append(counts.select(F.explode(F.array(
            F.struct(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                     F.col("__d").cast("long").alias("affected_count")),
            F.struct(F.lit(name).alias("table_name"), F.lit("null_key").alias("check_name"),
                     F.col("__n").cast("long").alias("affected_count")))).alias("c")).select("c.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("affected_count") > 0)
