"""The warehouse built from a folder of raw extracts.

`Warehouse` reads the eight raw tables and exposes the staged tables, the four
dimensions and the item fact as lazily built DataFrames. Nothing is computed until
a job asks for a result; every report composes onto the same logical plan, so
Catalyst prunes the columns and pushes the filters each report needs down to the
Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from mercato.functions.columns import is_valid_status
from mercato.operators import model
from mercato.sources.raw import read_raw, staged


class Warehouse:
    """Staged tables, dimensions and the fact of one folder of raw extracts, built lazily."""

    def __init__(self, spark: SparkSession, raw_dir: str,
                 calendar_start: str = model.DEFAULT_CALENDAR_START,
                 calendar_end: str = model.DEFAULT_CALENDAR_END,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._overrides = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        """A raw extract as delivered (repeated rows included)."""
        if name in self._overrides:
            return self._overrides[name]
        return read_raw(self.spark, self.raw_dir, name)

    def staged(self, name: str) -> DataFrame:
        """A raw extract with each distinct row once."""
        return staged(self.raw(name), name)

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.dim_customer(self.raw("customers"), strict=True)

    @cached_property
    def customer_lookup(self) -> DataFrame:
        """customer_id to person and state, for reports (no NULL-person guard)."""
        return model.dim_customer(self.raw("customers"), strict=False)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.dim_product(self.raw("products"), self.raw("category_translation"))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return model.dim_seller(self.raw("sellers"))

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_where(None)

    @cached_property
    def valid_fact(self) -> DataFrame:
        """Fact rows of valid orders only (status known, not canceled or unavailable),
        with the status test applied at the order header scan."""
        return self.fact_where(is_valid_status("order_status"))

    def fact_where(self, header_filter: Column | None) -> DataFrame:
        """The fact restricted to orders whose header passes `header_filter`."""
        return model.fact_order_items(
            self.raw("order_items"), self.raw("order_headers"), self.raw("customers"),
            self.raw("products"), self.raw("sellers"), self.raw("order_payments"),
            self.raw("order_reviews"), header_filter)

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        """A warehouse whose raw table `name` is replaced by `df`."""
        overrides = dict(self._overrides)
        overrides[name] = df
        return Warehouse(self.spark, self.raw_dir, self.calendar_start, self.calendar_end, overrides)
