"""Schema definitions for the six source exports and the two warehouse models."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

# Unique row position within an export. Determines the "first" or "last" row for a key.
POSITION = "row_pos"

# Row weight in a summary table: the number of original rows that the row represents.
COPIES = "copies"

# The columns of each export. Names keep the source system's spelling.
EXPORT_COLUMNS: dict[str, dict[str, DataType]] = {
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": INTEGER,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "payments": {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": INTEGER,
        "product_length_cm": INTEGER,
        "product_height_cm": INTEGER,
        "product_width_cm": INTEGER,
    },
    "reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
}

# A table of unparsed CSV files, one file per row.
CSV_FILE_COLUMNS = {
    "file_id": LONG,
    "source_name": TEXT,
    "received_at": TIME,
    "body": TEXT,
}

# A row quarantined during a load: its target table, rejection reason and values as JSON.
QUARANTINE_COLUMNS = {"table_name": TEXT, "reason": TEXT, "row": TEXT}

# Reviews at or below this score count as negative.
LOW_SCORE = 2

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
MEASUREMENTS = [
    name for name, dtype in EXPORT_COLUMNS["products"].items() if dtype == INTEGER
]


def struct_of(columns: dict[str, DataType]) -> StructType:
    """Build a Spark schema from the given columns, all nullable."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def export_schema(source: str) -> StructType:
    """Return the schema of a typed export: the row position followed by the source columns."""
    return struct_of({POSITION: LONG, **EXPORT_COLUMNS[source]})


_DERIVED_COLUMN_TYPES = {
    "payment_installments": INTEGER,
    "review_score": INTEGER,
    "value_type_payment": MONEY_TOTAL,
    "price_total": MONEY_TOTAL,
    "freight_total": MONEY_TOTAL,
    "paid_value": MONEY_TOTAL,
}


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: stored column types and key constraints.

    ``foreign_keys`` maps a column to the dimension it references. The referenced column has the
    same name unless overridden in ``parent_columns``.
    ``amount`` names the monetary column that load reports sum as a control total.
    """

    name: str
    columns: dict[str, DataType]
    primary_key: tuple[str, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)
    surrogate_id: str | None = None
    amount: str | None = None
    parent_columns: dict[str, str] = field(default_factory=dict)

    @property
    def data_columns(self) -> list[str]:
        """All columns except the surrogate id."""
        return [name for name in self.columns if name != self.surrogate_id]

    @property
    def stored_types(self) -> dict[str, DataType]:
        """The declared types as DataFrame types, with varchar mapped to string."""
        return {
            name: TEXT if isinstance(dtype, VarcharType) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def built_types(self) -> dict[str, DataType]:
        """The pre-load types, before numbers are cast to strings and decimal totals narrowed."""
        overrides = {self.surrogate_id: LONG, **_DERIVED_COLUMN_TYPES}
        return {
            name: overrides.get(name, dtype)
            for name, dtype in self.stored_types.items()
        }


@dataclass(frozen=True)
class Model:
    """A set of tables that are validated and loaded together."""

    dimensions: tuple[Table, ...]
    facts: tuple[Table, ...]
    rejects: tuple[Table, ...] = ()

    @property
    def tiers(self) -> tuple[tuple[Table, ...], ...]:
        """Table groups in load order, with dimensions before the facts that reference them."""
        return self.dimensions, self.facts, self.rejects

    @property
    def tables(self) -> dict[str, Table]:
        """All tables by name."""
        return {table.name: table for tier in self.tiers for table in tier}

    @property
    def references(self) -> dict[str, tuple[str, str]]:
        """A mapping from each fact foreign key to the dimension and column it references."""
        return {
            column: (dimension, fact.parent_columns.get(column, column))
            for fact in self.facts
            for column, dimension in fact.foreign_keys.items()
        }


# Stored varchar lengths. Surrogate ids, installments and scores are integers stored as strings.
_ID = VarcharType(33)
_LABEL = VarcharType(50)
_SHORT_NUMBER = VarcharType(10)

_DIMENSION_KEYS = {
    "customer_unique_id": "dim_customers",
    "customer_id": "dim_orders",
    "product_id": "dim_products",
}

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_unique_id": _ID,
        "customer_zip_code_prefix": INTEGER,
        "customer_city": _LABEL,
        "customer_state": VarcharType(5),
    },
    primary_key=("customer_unique_id",),
)

DIM_ORDERS = Table(
    "dim_orders",
    {"customer_id": _ID, "order_purchase_timestamp": TIME},
    primary_key=("customer_id",),
)

DIM_PRODUCTS = Table(
    "dim_products",
    {"product_id": _ID, "product_category_name": _LABEL},
    primary_key=("product_id",),
)

FATO_PAYMENTS = Table(
    "fato_payments",
    {
        "payments_id": _SHORT_NUMBER,
        "order_id": _ID,
        "customer_unique_id": _ID,
        "customer_id": _ID,
        "product_id": _ID,
        "payment_type": _LABEL,
        "value_type_payment": MONEY,
        "payment_installments": _SHORT_NUMBER,
        "payment_sequential_per_type": INTEGER,
    },
    primary_key=("payments_id", "order_id"),
    foreign_keys=_DIMENSION_KEYS,
    surrogate_id="payments_id",
    amount="value_type_payment",
)

FATO_SALES = Table(
    "fato_sales",
    {
        "sales_id": _ID,
        "order_id": _ID,
        "review_id": _ID,
        "customer_id": _ID,
        "customer_unique_id": _ID,
        "product_id": _ID,
        "price": MONEY,
        "freight_value": MONEY,
        "itens_per_order": INTEGER,
        "price_total": MONEY,
        "freight_total": MONEY,
        "paid_value": MONEY,
        "review_score": _SHORT_NUMBER,
    },
    primary_key=("sales_id", "order_id", "review_id"),
    foreign_keys=_DIMENSION_KEYS,
    surrogate_id="sales_id",
    amount="price_total",
)

PRODUCTS_NULL = Table(
    "products_null",
    {"products_null_id": _ID, "product_id": _ID, "product_category_name": _LABEL},
    primary_key=("products_null_id",),
    surrogate_id="products_null_id",
)

SALES_NULL = Table(
    "sales_null",
    {
        "sales_null_id": _ID,
        "order_id": _ID,
        "review_id": _ID,
        "customer_id": _ID,
        "customer_unique_id": _ID,
        "product_id": _ID,
        "price": MONEY,
        "freight_value": MONEY,
        "price_total": MONEY,
        "freight_total": MONEY,
        "itens_per_order": INTEGER,
        "paid_value": MONEY,
        "review_score": _SHORT_NUMBER,
        "product_category_name": _LABEL,
    },
    primary_key=("sales_null_id",),
    surrogate_id="sales_null_id",
    amount="price_total",
)

PAYMENTS_NULL = Table(
    "payments_null",
    {
        "payments_null_id": _ID,
        "order_id": _ID,
        "customer_id": _ID,
        "customer_unique_id": _ID,
        "product_id": _ID,
        "payment_installments": _SHORT_NUMBER,
        "payment_type": VarcharType(33),
        "value_type_payment": MONEY,
        "product_category_name": _LABEL,
        "payment_sequential_per_type": INTEGER,
    },
    primary_key=("payments_null_id",),
    surrogate_id="payments_null_id",
    amount="value_type_payment",
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_ORDERS, DIM_PRODUCTS)
FACTS = (FATO_PAYMENTS, FATO_SALES)
REJECTS = (PRODUCTS_NULL, SALES_NULL, PAYMENTS_NULL)

STAR = Model(DIMENSIONS, FACTS, REJECTS)
TABLES = STAR.tables

_ORDER_KEYS = {
    "order_id": "dim_payments",
    "customer_id": "dim_order_customers",
    "product_id": "dim_products",
}

ORDER_MODEL = Model(
    dimensions=(
        Table(
            "dim_payments",
            {
                "order_id": _ID,
                "payment_type": _LABEL,
                "value_type_payment": MONEY,
                "payment_sequential_per_type": INTEGER,
            },
            primary_key=("order_id", "payment_type"),
            amount="value_type_payment",
        ),
        Table(
            "dim_order_customers",
            {"customer_id": _ID, **DIM_CUSTOMERS.columns},
            primary_key=("customer_id", "customer_unique_id"),
        ),
        Table(
            "dim_review",
            {"id_review": _ID, "review_score": _SHORT_NUMBER},
            primary_key=("id_review",),
        ),
        DIM_PRODUCTS,
        Table(
            "dim_order_times",
            {"order_id": _ID, **DIM_ORDERS.columns},
            primary_key=("order_id",),
        ),
        Table(
            "dim_calendar_hour",
            {
                "id_calendar": LONG,
                "date": DateType(),
                "month": INTEGER,
                "year": INTEGER,
                "time_hour": INTEGER,
            },
            primary_key=("id_calendar",),
        ),
    ),
    facts=(
        Table(
            "fato_orders",
            {
                "order_id": _ID,
                "customer_id": _ID,
                "review_id": _ID,
                "product_id": _ID,
                "payment_installments": _SHORT_NUMBER,
                "price_total": MONEY,
                "freight_total": MONEY,
                "paid_value": MONEY,
            },
            primary_key=("order_id", "customer_id", "review_id", "product_id"),
            foreign_keys=_ORDER_KEYS | {"review_id": "dim_review"},
            parent_columns={"review_id": "id_review"},
            amount="price_total",
        ),
        Table(
            "fato_itens_orders",
            {
                "order_id": _ID,
                "product_id": _ID,
                "customer_id": _ID,
                "id_review": _ID,
                "price": MONEY,
                "freight_value": MONEY,
                "itens_per_order": INTEGER,
                "mean_product_score": DoubleType(),
            },
            primary_key=("order_id", "product_id", "customer_id", "id_review"),
            foreign_keys=_ORDER_KEYS | {"id_review": "dim_review"},
            amount="price",
        ),
    ),
)
