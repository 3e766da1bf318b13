"""Schemas for the source exports and warehouse tables."""

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# Exports may store order dates as one of these types instead of as strings.
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")

# Natural keys for customers and products, compared with null-safe equality.
CUSTOMER_ATTRIBUTES = ("customer_name", "state", "city")
PRODUCT_ATTRIBUTES = ("category", "sub_category")
MEASURES = ("quantity", "amount", "profit")

COLUMNS: dict[str, dict[str, str]] = {
    "raw_orders": {
        "src_pos": "bigint",
        "order_id": "string",
        "order_date": "string",
        "customer_name": "string",
        "state": "string",
        "city": "string",
        "arrived_at": "timestamp_ntz",
    },
    "raw_order_details": {
        "src_pos": "bigint",
        "order_id": "string",
        "amount": MONEY,
        "profit": MONEY,
        "quantity": "int",
        "category": "string",
        "sub_category": "string",
        "arrived_at": "timestamp_ntz",
    },
    "raw_sales_targets": {
        "src_pos": "bigint",
        "month_label": "string",
        "category": "string",
        "target": MONEY,
    },
    "landing_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
    "dim_customers": {
        "customer_id": "bigint",
        "customer_name": "string",
        "state": "string",
        "city": "string",
    },
    "dim_products": {
        "product_id": "bigint",
        "category": "string",
        "sub_category": "string",
    },
    "dim_date": {"date": "date", "month": "int", "year": "int"},
    "fact_sales_targets": {
        "month": "int",
        "year": "int",
        "category": "string",
        "target": MONEY,
    },
    "fact_orders": {
        "order_id": "string",
        "order_date": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "amount": MONEY,
        "profit": MONEY,
    },
    "load_tracker": {"id": "bigint", "last_load_date": "timestamp_ntz"},
}

FACT_COLUMNS = tuple(COLUMNS["fact_orders"])

# In load order: dimensions come before the fact tables that reference them.
STAR_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_date",
    "fact_sales_targets",
    "fact_orders",
)
WAREHOUSE_TABLES = (*STAR_TABLES, "load_tracker")


def to_ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
