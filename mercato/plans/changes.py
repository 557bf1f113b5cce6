"""What changed between two stored versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.store import StoreError, VersionedTable


def compare_versions(table: VersionedTable, older: int, newer: int, key: Sequence[str]) -> DataFrame:
    """Rows that version `newer` of `table` added, removed or changed against version `older`.

    Returns the key columns, change ('added', 'removed' or 'changed') and changed_columns (names in
    table order, joined by commas; NULL unless 'changed'). `key` is unique within a version; NULLs
    equal each other. Data folders that both versions name hold the same rows and are not read,
    so after a merge only the rewritten part is compared. Versions with runs of changes still to
    be merged are read whole, because a run replaces rows of folders that both have.
    """
    before, after = table.version(older), table.version(newer)
    merged = not any(v["meta"].get("runs") for v in (before, after))
    shared = set(before["paths"]) & set(after["paths"]) if merged else set()
    old, new = (table.read({**v, "paths": [p for p in v["paths"] if p not in shared]}) for v in (before, after))
    if old.columns != new.columns:
        raise StoreError(f"{table.root}: versions {older} and {newer} have different columns")
    values = [c for c in new.columns if c not in key]
    old, new = (df.select(*key, *values, F.lit(True).alias("there")).alias(side) for df, side in ((old, "old"), (new, "new")))
    both = old.join(new, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key], "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values])
    change = (F.when(F.col("old.there").isNull(), "added").when(F.col("new.there").isNull(), "removed")
              .when(differing != "", "changed"))
    return (both.select(*[F.when(F.col("new.there"), F.col(f"new.{k}")).otherwise(F.col(f"old.{k}")).alias(k) for k in key],
                        change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
            .where("change IS NOT NULL"))
