"""Data model of the pet-shop sales feed and of the star schema it loads.

Everything here is plain data: column lists, message field types, dimension
descriptions and the column limits of the star tables.  Operators read these
descriptions so that one implementation serves all five dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 45 business fields of a sales CSV line, in file order.
CUSTOMER_FIELDS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_FIELDS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_FIELDS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight",
    "product_color", "product_size", "product_brand", "product_material", "product_rating",
    "product_reviews", "product_release_date", "product_expiry_date",
]
STORE_FIELDS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_FIELDS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]
SALE_FIELDS = ["sale_date", "sale_quantity", "sale_total_price"]

BUSINESS_FIELDS = (
    ["id"] + CUSTOMER_FIELDS + SELLER_FIELDS + PRODUCT_FIELDS + STORE_FIELDS
    + SUPPLIER_FIELDS + SALE_FIELDS
)

# Numeric text fields, in the order the loader converts them; the first
# unparsable one names the rejected line.
NUMBER_FIELDS = [
    ("product_price", "double"),
    ("product_quantity", "int"),
    ("product_weight", "double"),
    ("product_rating", "double"),
    ("product_reviews", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "double"),
]
DOUBLE_FIELDS = [n for n, t in NUMBER_FIELDS if t == "double"]
INT_FIELDS = [n for n, t in NUMBER_FIELDS if t == "int"]

# Month/day/year text dates and the ISO fields derived from them.
DATE_FIELDS = [
    ("sale_date", "sale_date_sql"),
    ("product_release_date", "product_release_date_sql"),
    ("product_expiry_date", "product_expiry_date_sql"),
]

MATCHING_FILE_PATTERN = "MOCK_DATA*.csv"
DEFAULT_TOPIC = "mock_data"

# Kafka source layout of one topic record.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The record header that carries a line's position, as decimal text.
POSITION_HEADER = "position"
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))

_BIG = T.LongType()
_INT = T.IntegerType()
_DBL = T.DoubleType()
_STR = T.StringType()

# The 50 typed fields a message decodes to, in declaration order.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = (
    [("id", _INT), ("customer_id", _BIG)]
    + [(c, _INT if c == "customer_age" else _STR) for c in CUSTOMER_FIELDS]
    + [("seller_id", _BIG)] + [(c, _STR) for c in SELLER_FIELDS]
    + [("product_id", _BIG), ("product_name", _STR), ("product_category", _STR),
       ("product_price", _DBL), ("product_quantity", _INT), ("product_weight", _DBL),
       ("product_color", _STR), ("product_size", _STR), ("product_brand", _STR),
       ("product_material", _STR), ("product_rating", _DBL), ("product_reviews", _INT),
       ("product_release_date_sql", _STR), ("product_expiry_date_sql", _STR)]
    + [("store_id", _BIG)] + [(c, _STR) for c in STORE_FIELDS]
    + [("supplier_id", _BIG)] + [(c, _STR) for c in SUPPLIER_FIELDS]
    + [("sale_date_sql", _STR), ("sale_quantity", _INT), ("sale_total_price", _DBL)]
)
MESSAGE_FIELD_NAMES = [n for n, _ in MESSAGE_FIELDS]


@dataclass(frozen=True)
class Dimension:
    """One entity dimension of the star.

    ``natural_key`` lists the line fields whose normalised values, joined by a
    pipe, identify an entity.  ``blank_is_zero`` marks the e-mail keyed
    dimensions, where a blank key maps to id 0 but still uses up a number.
    ``attributes`` maps stored column name to the line or message field.
    """

    name: str
    table: str
    id_column: str
    natural_key: tuple[str, ...]
    blank_is_zero: bool
    attributes: tuple[tuple[str, str], ...]
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.id_column] + [a for a, _ in self.attributes]


CUSTOMER = Dimension(
    "customer", "dim_customer", "customer_id", ("customer_email",), True,
    (("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
     ("age", "customer_age"), ("email", "customer_email"), ("country", "customer_country"),
     ("postal_code", "customer_postal_code"), ("pet_type", "customer_pet_type"),
     ("pet_name", "customer_pet_name"), ("pet_breed", "customer_pet_breed")),
    {"postal_code": 20, "pet_type": 100},
)
SELLER = Dimension(
    "seller", "dim_seller", "seller_id", ("seller_email",), True,
    (("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
     ("email", "seller_email"), ("country", "seller_country"),
     ("postal_code", "seller_postal_code")),
    {"postal_code": 20},
)
PRODUCT = Dimension(
    "product", "dim_product", "product_id",
    ("product_name", "product_brand", "product_category"), False,
    (("name", "product_name"), ("category", "product_category"), ("price", "product_price"),
     ("weight", "product_weight"), ("color", "product_color"), ("size", "product_size"),
     ("brand", "product_brand"), ("material", "product_material"),
     ("rating", "product_rating"), ("reviews", "product_reviews"),
     ("release_date", "product_release_date_sql"),
     ("expiry_date", "product_expiry_date_sql")),
    {"category": 100, "color": 100, "size": 50},
)
STORE = Dimension(
    "store", "dim_store", "store_id", ("store_name", "store_city"), False,
    (("name", "store_name"), ("location", "store_location"), ("city", "store_city"),
     ("state", "store_state"), ("country", "store_country"), ("phone", "store_phone"),
     ("email", "store_email")),
    {"state": 100, "phone": 20},
)
SUPPLIER = Dimension(
    "supplier", "dim_supplier", "supplier_id", ("supplier_email",), True,
    (("name", "supplier_name"), ("contact", "supplier_contact"), ("email", "supplier_email"),
     ("phone", "supplier_phone"), ("address", "supplier_address"), ("city", "supplier_city"),
     ("country", "supplier_country")),
    {"phone": 20},
)

# Order used by reports that list the five entity dimensions.
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

# Default length of a text column of the star; the dimension overrides it.
DEFAULT_TEXT_LIMIT = 255
# Decimal columns of dim_product: (precision, scale) in the stored table.
PRODUCT_DECIMALS = {"price": (10, 2), "weight": (8, 2), "rating": (3, 1)}
# Largest value of a 32-bit SERIAL key.
MAX_SERIAL_KEY = 2147483647
