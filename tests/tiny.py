"""Builder for small hand-made raw tables used by edge-case tests.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.plans.warehouse import Warehouse
from mercato.sources.schemas import RAW_SCHEMAS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


class Tiny:
    def __init__(self):
        self.rows = {name: [] for name in RAW_SCHEMAS}

    def customer(self, customer_id, person, state="SP", city="sao paulo"):
        self.rows["customers"].append((customer_id, person, "01234", city, state))
        return self

    def order(self, order_id, customer_id, status="delivered", purchase="2017-01-10 10:00:00",
              delivered="2017-01-15 12:00:00", estimated="2017-01-20 00:00:00"):
        self.rows["order_headers"].append((order_id, customer_id, status, ts(purchase), ts(purchase),
                                           ts(purchase), ts(delivered), ts(estimated)))
        return self

    def item(self, order_id, item_id, product="p1", seller="s1", price="10.00", freight="1.00"):
        self.rows["order_items"].append((order_id, item_id, product, seller, ts("2017-01-12 00:00:00"),
                                         money(price), money(freight)))
        return self

    def product(self, product_id, category="cat"):
        d = Decimal("1.0000")
        self.rows["products"].append((product_id, category, d, d, d, d, d, d, d))
        return self

    def seller(self, seller_id, state="SP"):
        self.rows["sellers"].append((seller_id, "01001", "city", state))
        return self

    def payment(self, order_id, seq, value, kind="credit_card"):
        self.rows["order_payments"].append((order_id, seq, kind, 1, money(value)))
        return self

    def review(self, review_id, order_id, score, created, answered=None):
        self.rows["order_reviews"].append((review_id, order_id, score, None, None, ts(created), ts(answered)))
        return self

    def translation(self, source, english):
        self.rows["category_translation"].append((source, english))
        return self

    def frames(self, spark):
        return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in self.rows.items()}

    def warehouse(self, spark, **kw) -> Warehouse:
        return Warehouse(spark, None, overrides=self.frames(spark), **kw)


def basic(n_orders=1, status="delivered") -> Tiny:
    """A product, a seller and one customer record per order."""
    t = Tiny().product("p1").seller("s1")
    for i in range(n_orders):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", status=status)
    return t
