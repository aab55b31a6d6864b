"""Declared schemas of the six landing tables and what each entity is keyed on.

Every landing table carries the source columns, then ``created_timestamp``,
``updated_timestamp`` (the change cursor), ``is_active`` and ``synced_at`` (the
sync run that landed the row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CURSOR = "updated_timestamp"
RUN = "synced_at"
ACTIVE = "is_active"
AUDIT = ["created_timestamp", CURSOR, ACTIVE]


def _table(*columns: tuple[str, object]) -> StructType:
    fields = [StructField(name, dtype, True) for name, dtype in columns]
    fields += [
        StructField("created_timestamp", TimestampType(), True),
        StructField(CURSOR, TimestampType(), True),
        StructField(ACTIVE, StringType(), True),
        StructField(RUN, TimestampType(), True),
    ]
    return StructType(fields)


@dataclass(frozen=True)
class Entity:
    """One operational table: its name, record key and landing schema."""

    name: str
    key: str
    prefix: str
    schema: StructType
    # How many neighbouring keys share a bucket of the stored table.
    bucket_ids: int = 1_000_000

    @property
    def landing(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def source_columns(self) -> list[str]:
        """Columns of the operational table, without the sync column."""
        return [c for c in self.columns if c != RUN]


CUSTOMERS = Entity(
    "customers",
    "customer_id",
    "customer",
    _table(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("city", StringType()),
        ("province", StringType()),
        ("country", StringType()),
    ),
)

STORES = Entity(
    "stores",
    "store_id",
    "store",
    _table(
        ("store_id", LongType()),
        ("store_name", StringType()),
        ("city", StringType()),
        ("province", StringType()),
        ("country", StringType()),
    ),
)

PRODUCTS = Entity(
    "products",
    "product_id",
    "product",
    _table(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("brand", StringType()),
        ("price", DecimalType(10, 2)),
    ),
)

EMPLOYEES = Entity(
    "employees",
    "employee_id",
    "employee",
    _table(
        ("employee_id", LongType()),
        ("store_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("job_title", StringType()),
        ("salary", DecimalType(10, 2)),
    ),
)

ORDERS = Entity(
    "orders",
    "order_id",
    "order",
    _table(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("store_id", LongType()),
        ("order_timestamp", TimestampType()),
        ("payment_method", StringType()),
        ("order_status", StringType()),
        ("total_amount", DecimalType(12, 2)),
    ),
)

ORDER_ITEMS = Entity(
    "order_items",
    "order_item_id",
    "order_item",
    _table(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", DecimalType(10, 2)),
        ("line_amount", DecimalType(12, 2)),
    ),
    bucket_ids=100_000_000,  # a line's id is its order's id times 100 plus its number
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
}

# References between the operational tables: (child, column, parent).
REFERENCES = [
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDERS, "store_id", STORES),
    (EMPLOYEES, "store_id", STORES),
    (ORDER_ITEMS, "order_id", ORDERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
]
