"""Declared schemas and keys of the raw extracts.

Schemas are declared, never inferred: a CSV extract is read with these types and
its header is checked against these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_MEASURE = T.DecimalType(18, 4)
_DEGREES = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_headers": _struct(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _struct(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "products": _struct(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _MEASURE),
        ("product_description_lenght", _MEASURE),
        ("product_photos_qty", _MEASURE),
        ("product_weight_g", _MEASURE),
        ("product_length_cm", _MEASURE),
        ("product_height_cm", _MEASURE),
        ("product_width_cm", _MEASURE),
    ),
    "sellers": _struct(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "order_payments": _struct(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "category_translation": _struct(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _DEGREES),
        ("geolocation_lng", _DEGREES),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
}

# Primary keys of the staged tables; reviews and postal coordinates have none.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": (),
    "category_translation": ("product_category_name",),
    "geolocation": (),
}

#: The eight extracts that the warehouse is built from; postal coordinates are loaded on their own.
RAW_TABLES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "geolocation")

TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType))
    for name, schema in RAW_SCHEMAS.items()
}
