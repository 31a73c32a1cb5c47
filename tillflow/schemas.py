"""Sale record schemas: fields, accepted values and column types for each store.

Timestamps are UTC and stored without a time zone. The hot store uses exact two-place decimals for
amounts; the cold store preserves the doubles from the source messages.
"""

SALE_FIELDS = (
    "transaction_id",
    "pos_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "region",
    "store_type",
    "timestamp",
)
AMOUNT_FIELDS = ("unit_price", "total_amount")
TEXT_FIELDS = tuple(
    name
    for name in SALE_FIELDS
    if name not in ("quantity", "timestamp", *AMOUNT_FIELDS)
)

# Accepted values for the three categorical fields of a submitted sale.
CATEGORIES = ("dairy", "yogurt", "drinking_yogurt", "juice", "condensed_milk")
REGIONS = ("HN", "HCM", "DN", "CT", "HP", "BD")
STORE_TYPES = ("supermarket", "convenience", "wet_market", "mini_mart")
ACCEPTED_VALUES = {"category": CATEGORIES, "region": REGIONS, "store_type": STORE_TYPES}

INT32_RANGE = (-(2**31), 2**31 - 1)
MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(20,2)"


def sale_columns(
    *,
    quantity: str,
    amount: str,
    text: str = "string",
    timestamp: str = "timestamp_ntz",
    fields: tuple[str, ...] = SALE_FIELDS,
) -> str:
    """Build a DDL schema string for the sale fields, with the given type for each kind of field."""
    types = {
        "quantity": quantity,
        "timestamp": timestamp,
        **dict.fromkeys(AMOUNT_FIELDS, amount),
    }
    return ", ".join(f"{name} {types.get(name, text)}" for name in fields)


HOT_SALE = sale_columns(quantity="smallint", amount=MONEY)
COLD_SALE = sale_columns(quantity="int", amount="double")
UPLOADED_SALE = sale_columns(quantity="int", amount=MONEY)

HOT_ROW = f"{HOT_SALE}, insert_time timestamp_ntz"
MESSAGE_POSITION = "topic_partition bigint, topic_offset bigint"
MESSAGE = f"{MESSAGE_POSITION}, broker_time timestamp_ntz, raw string"
LANDED_ROW = (
    "file_id bigint, row_no bigint, landed_at timestamp_ntz, schema_version int, "
    f"{COLD_SALE}, promo_code string"
)
OFFSET_SAMPLE = (
    "topic_partition bigint, consumer_group string, sample_time timestamp_ntz, "
    "end_offset bigint, committed_offset bigint"
)
REQUEST = "request_id bigint, received_at timestamp_ntz, body string"
UPLOAD = f"upload_row_id bigint, upload_id bigint, uploaded_at timestamp_ntz, {UPLOADED_SALE}"
CHANGE = (
    "change_seq bigint, op string, change_time timestamp_ntz, transaction_id string, "
    f"after_row struct<{sale_columns(quantity='int', amount='double', fields=SALE_FIELDS[1:])}>"
)
PRODUCT = f"product_id string, product_name string, category string, min_price {MONEY}, max_price {MONEY}"
