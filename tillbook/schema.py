"""Table names and schemas for the retail data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RETAIL_DATABASE = "retail_sales_db"
ORDERS_DATABASE = "insights_db"
RAW_TABLE = "raw_zone"
PROCESSED_TABLE = "processed_zone"
ORDERS_TABLE = "sales_data"

# Placeholder customer ID that the point-of-sale system uses for anonymous sales.
WALK_IN_CUSTOMER = "CUST-00000000"
GENDERS = ("Male", "Female")

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


TRANSACTION = StructType(
    _struct_fields(
        transaction_id=StringType(),
        date=DateType(),
        customer_id=StringType(),
        gender=StringType(),
        age=IntegerType(),
        product_category=StringType(),
        quantity=IntegerType(),
        price_per_unit=MONEY,
        total_amount=MONEY,
    )
)
DATE_PARTS = StructType(
    _struct_fields(year=IntegerType(), month=IntegerType(), day=IntegerType())
)
LINEAGE = StructType(
    _struct_fields(processed_date=DateType(), data_source=StringType())
)

TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
PARTITION_KEYS = tuple(DATE_PARTS.names)
STORED_COLUMNS = TRANSACTION_COLUMNS + PARTITION_KEYS
# All transaction columns except the ID, in tie-breaking order for deduplication.
NON_KEY_COLUMNS = TRANSACTION_COLUMNS[1:]
# A row missing any of these values cannot be loaded.
REQUIRED_COLUMNS = (
    "transaction_id",
    "date",
    "customer_id",
    "product_category",
    "total_amount",
)
# Zero or negative values in these columns are treated as unknown.
POSITIVE_MEASURES = ("quantity", "price_per_unit", "total_amount")

PROCESSED_SCHEMA = StructType([*TRANSACTION, *DATE_PARTS, *LINEAGE])
RAW_TRANSACTION_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TRANSACTION_COLUMNS]
)
RAW_SCHEMA = StructType(
    [
        *RAW_TRANSACTION_SCHEMA,
        *_struct_fields(source_file=StringType(), delivery_date=DateType()),
    ]
)
RAW_LINES_SCHEMA = StructType(
    _struct_fields(file_path=StringType(), line_no=LongType(), line_text=StringType())
)
ORDER_LINES_SCHEMA = StructType(
    _struct_fields(
        order_id=LongType(),
        date=DateType(),
        region=StringType(),
        product_category=StringType(),
        sales_amount=MONEY,
        customer_id=StringType(),
        year=IntegerType(),
        month=IntegerType(),
    )
)
REQUESTS_SCHEMA = StructType(
    _struct_fields(
        request_id=LongType(),
        submitted_at=TimestampNTZType(),
        request_text=StringType(),
        stakeholder_email=StringType(),
        label_dimension=StringType(),
        label_period=StringType(),
    )
)
DETAILED_REQUESTS_SCHEMA = StructType(
    _struct_fields(
        request_id=LongType(),
        submitted_at=TimestampNTZType(),
        request_text=StringType(),
        stakeholder_email=StringType(),
        label_answerable=BooleanType(),
        label_table=StringType(),
        label_measures=StringType(),
        label_dimension=StringType(),
        label_split=StringType(),
        label_filter=StringType(),
        label_first_day=DateType(),
        label_last_day=DateType(),
        label_top=IntegerType(),
    )
)
QUERY_RUNS_SCHEMA = StructType(
    _struct_fields(
        run_id=LongType(),
        request_id=LongType(),
        started_at=TimestampNTZType(),
        db=StringType(),
        statement_hash=StringType(),
        state=StringType(),
        duration_ms=LongType(),
        scanned_bytes=LongType(),
        rows_returned=LongType(),
    )
)
SAVED_QUERIES_SCHEMA = StructType(
    _struct_fields(query_id=LongType(), db=StringType(), query_text=StringType())
)
VOCABULARY_SCHEMA = StructType(_struct_fields(product_category=StringType()))


class SchemaError(ValueError):
    """Raised when a table or folder does not have the columns or types that a job requires."""


class IntegrityError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""
