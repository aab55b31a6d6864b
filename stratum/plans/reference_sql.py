"""Plain SQL statements of the retail queries, for checking the Spark plans.

The statements in ``sql/`` state what each query returns in straightforward
SQL (window functions, joins, ``NOT EXISTS``) over the landing tables
registered as views under their table names. They are written for DuckDB and
are used by the test suite as an independent second implementation; the
pipeline itself never runs them.
"""

from __future__ import annotations

from pathlib import Path

from stratum.schemas import CURSOR, CUSTOMERS, ENTITIES, ORDERS, RUN, Entity

SQL_DIR = Path(__file__).parent / "sql"

HISTORY_ENTITIES = ("customers", "stores", "products", "employees")


def load(name: str) -> str:
    """A statement file without its comment lines."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def ties(entity: Entity, exclude: tuple[str, ...], alias: str = "") -> str:
    """Ascending, NULLS FIRST ordering on the entity's columns not in ``exclude``."""
    cols = [c for c in entity.columns if c not in exclude]
    return ", ".join(f"{alias}{c} ASC NULLS FIRST" for c in cols)


def build_clock(*entities: Entity) -> str:
    """Logical build time: the latest sync among the given landing tables."""
    entities = entities or tuple(ENTITIES.values())
    union = " UNION ALL ".join(f"SELECT synced_at FROM {e.landing}" for e in entities)
    return f"(SELECT max(synced_at) FROM ({union}))"


def _clocks() -> dict[str, str]:
    return {
        "build_all": build_clock(),
        "build_items": build_clock(ENTITIES["order_items"]),
        "build_orders": build_clock(ORDERS),
        "build_stores": build_clock(ENTITIES["stores"]),
    }


# Sync runs before this moment are the previous state of the two-step queries.
SPLIT_SQL = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def silver_sql(entity: Entity, landing: str | None = None) -> str:
    return load("silver_upsert_replay").format(
        landing=landing or entity.landing,
        key=entity.key,
        columns=", ".join(entity.columns),
        ties=ties(entity, (entity.key, CURSOR, RUN), "l."),
    )


def snapshot_sql(entity: Entity) -> str:
    cols = [c for c in entity.columns if c != RUN]
    return load("snapshot_replay").format(
        landing=entity.landing,
        key=entity.key,
        columns=", ".join(cols),
        ties=ties(entity, (entity.key, CURSOR, RUN), "l."),
    )


def dimension_sql(entity: Entity) -> str:
    silver_cols = [c for c in entity.columns if c != RUN] + ["processed_at"]
    tie_cols = [c for c in silver_cols if c not in (entity.key, CURSOR)]
    return load("dimension").format(
        silver=entity.silver,
        key=entity.key,
        ties=", ".join(f"{c} ASC NULLS FIRST" for c in tie_cols),
        stamp_name=f"{entity.prefix}_gold_processed_at",
        build=build_clock(entity),
    )


# Columns that several entities have; the wide table puts the entity's name before them.
SHARED_COLUMNS = {
    "first_name", "last_name", "email", "phone", "city", "province", "country",
    "created_timestamp", "updated_timestamp", "is_active", "processed_at",
}
# Ids that the wide table takes from another entity.
FOREIGN_IDS = {
    "orders": {"customer_id"}, "order_items": {"order_id", "product_id"},
    "employees": {"store_id"}, "stores": {"store_id"},
}


def _wide_columns(name: str) -> list[str]:
    entity = ENTITIES[name]
    singular = entity.key.removesuffix("_id")
    columns = [c for c in [*entity.columns, "processed_at"] if c != RUN and c not in FOREIGN_IDS.get(name, ())]
    return [f"{name}.{c} AS {singular}_{c}" if c in SHARED_COLUMNS else f"{name}.{c}" for c in columns]


def wide_sql(silver: str = "silver") -> str:
    """Every order with its customer, lines, products, store and all staff of that store."""
    columns = [*_wide_columns("orders"), f"{build_clock()} AS obt_b_processed_at"]
    for name in ("customers", "order_items", "products", "employees", "stores"):
        columns += _wide_columns(name)
    return f"""
        SELECT {", ".join(columns)}
        FROM {silver}_orders AS orders
        LEFT JOIN {silver}_customers AS customers ON orders.customer_id = customers.customer_id
        LEFT JOIN {silver}_order_items AS order_items ON orders.order_id = order_items.order_id
        LEFT JOIN {silver}_products AS products ON order_items.product_id = products.product_id
        LEFT JOIN {silver}_stores AS stores ON orders.store_id = stores.store_id
        LEFT JOIN {silver}_employees AS employees ON orders.store_id = employees.store_id
    """


def warehouse_ctes() -> list[str]:
    """Named statements of every warehouse table, in dependency order."""
    parts = [f"{e.silver} AS ({silver_sql(e)})" for e in ENTITIES.values()]
    parts += [f"snapshot_{n} AS ({snapshot_sql(ENTITIES[n])})" for n in HISTORY_ENTITIES]
    parts.append(f"wide_orders AS ({wide_sql()})")
    parts += [f"dim_{n} AS ({dimension_sql(ENTITIES[n])})" for n in HISTORY_ENTITIES]
    parts.append(load("gold_tables").format(**_clocks()))
    for name, entity in (("orders_before_split", ORDERS), ("customers_before_split", CUSTOMERS)):
        early = f"(SELECT * FROM {entity.landing} WHERE synced_at < {SPLIT_SQL})"
        parts.append(load(name).format(replay=silver_sql(entity, early)))
    return parts


def with_warehouse(body: str) -> str:
    """``body`` preceded by the warehouse tables as common table expressions."""
    ctes = warehouse_ctes()
    text = body.strip()
    if text.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + text[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + text


def _per_table(template: str, **extra: str) -> str:
    parts = []
    for name, e in ENTITIES.items():
        runs = load("sync_runs").format(landing=e.landing)
        parts.append(
            "(" + load(template).format(
                landing=e.landing,
                key=e.key,
                name=name,
                runs=runs,
                ties=ties(e, (e.key, CURSOR, RUN)),
                columns_wo_sync=", ".join(c for c in e.columns if c != RUN),
                **extra,
            ) + ")"
        )
    return "\nUNION ALL\n".join(parts)


def wide_update_sql() -> str:
    """Orders whose wide rows differ before and after the latest sync."""
    earlier = [
        f"earlier_{n} AS ({silver_sql(e, f'(SELECT * FROM {e.landing} WHERE synced_at < {build_clock()})')})"
        for n, e in ENTITIES.items()
    ]
    return with_warehouse(load("wide_orders_incremental").format(
        earlier=",\n".join(earlier), wide=wide_sql("earlier"),
    ))


def recovery_sql() -> str:
    """Records that a full refresh adds to silver or moves to another change time."""
    parts = [
        load("silver_full_refresh_recovery").format(name=n, key=e.key, landing=e.landing, silver=e.silver)
        for n, e in ENTITIES.items()
    ]
    return with_warehouse("\nUNION ALL\n".join(parts))


# Statements that need no warehouse tables, or that are built per landing table.
_STANDALONE = {
    "source_scan",
    "bronze_duplicate_keys",
    "bronze_high_water_marks",
    "bronze_cdc_extract",
    "missed_sync_days",
    "order_lifecycle",
}


def statement(query: str) -> str | None:
    """The full SQL of ``query``, or ``None`` when it has no plain-SQL statement."""
    if query == "silver_skipped_rows":
        return _per_table("skipped_rows")
    if query == "silver_run_metrics":
        return _per_table("run_metrics")
    if query == "bronze_replayed_rows":
        return _per_table("replayed_rows")
    if query == "silver_resume_after_stop":
        return statement("silver_order_items")
    if query == "gated_refresh":
        return with_warehouse(load("gated_refresh").format(
            silver=load("silver_layer_tests"),
            wide=load("wide_layer_tests"),
            gold=load("gold_layer_tests"),
        ))
    if query == "wide_orders_incremental":
        return wide_update_sql()
    if query == "silver_full_refresh_recovery":
        return recovery_sql()
    if query == "wide_orders":
        return with_warehouse("SELECT * FROM wide_orders")
    if not (SQL_DIR / f"{query}.sql").exists():
        return None
    body = load(query)
    fields = dict(_clocks())
    if query == "customers_full_history":
        fields["ties"] = ties(CUSTOMERS, (CUSTOMERS.key, CURSOR, RUN))
    if query in ("silver_orders_full_refresh", "incremental_upsert"):
        fields["ties"] = ties(ORDERS, (ORDERS.key, CURSOR, RUN))
    body = body.format(**fields) if "{" in body else body
    if query in _STANDALONE or query == "customers_full_history" or query == "silver_orders_full_refresh":
        return body
    return with_warehouse(body)


def statements(queries: list[str]) -> dict[str, str]:
    out = {}
    for q in queries:
        sql = statement(q)
        if sql is not None:
            out[q] = sql
    return out
