"""Declared schemas of the raw inputs and of the typed retail tables.

Readers pass these schemas instead of inferring them, so a job never pays
for an inference pass and a drifting input fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money after loading: exact cents.
MONEY = T.DecimalType(18, 2)
# Sums of money: the widest exact decimal with cents.
MONEY_SUM = T.DecimalType(38, 2)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product_size", T.StringType()),
        T.StructField("list_price", T.FloatType()),
        T.StructField("standard_cost", T.FloatType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("DOB", T.DateType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_industry_category", T.StringType()),
        T.StructField("wealth_segment", T.StringType()),
        T.StructField("deceased_indicator", T.StringType()),
        T.StructField("owns_car", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("property_valuation", T.IntegerType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("online_order", T.BooleanType()),
        T.StructField("order_status", T.StringType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("item_list_price_at_sale", T.FloatType()),
        T.StructField("item_standard_cost_at_sale", T.FloatType()),
    ]
)

FLAT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("online_order", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product_size", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("standard_cost", T.DoubleType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("cast", T.ArrayType(T.StringType())),
        T.StructField("plot", T.StringType()),
        T.StructField(
            "imdb",
            T.StructType(
                [
                    T.StructField("rating", T.DoubleType()),
                    T.StructField("votes", T.LongType()),
                    T.StructField("id", T.LongType()),
                ]
            ),
        ),
        T.StructField("type", T.StringType()),
        T.StructField("released", T.TimestampNTZType()),
    ]
)

FILM_COMMENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

CINEMAS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("theaterId", T.LongType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField(
                        "address",
                        T.StructType(
                            [
                                T.StructField("street1", T.StringType()),
                                T.StructField("city", T.StringType()),
                                T.StructField("state", T.StringType()),
                                T.StructField("zipcode", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "geo",
                        T.StructType(
                            [
                                T.StructField("type", T.StringType()),
                                T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

STAY_BOOKINGS = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("n_adults", T.IntegerType()),
        T.StructField("n_children", T.IntegerType()),
        T.StructField("weekend_nights", T.IntegerType()),
        T.StructField("week_nights", T.IntegerType()),
        T.StructField("meal_plan", T.StringType()),
        T.StructField("car_parking_space", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("lead_time", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("market_segment", T.StringType()),
        T.StructField("repeated_guest", T.IntegerType()),
        T.StructField("previous_cancellations", T.IntegerType()),
        T.StructField("previous_bookings_not_canceled", T.IntegerType()),
        T.StructField("avg_room_price", T.DoubleType()),
        T.StructField("special_requests", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "flat_transactions": FLAT_TRANSACTIONS,
    "films": FILMS,
    "film_comments": FILM_COMMENTS,
    "cinemas": CINEMAS,
    "stay_bookings": STAY_BOOKINGS,
}

# Typed retail tables written by the loader: text as given (missing-value
# markers cleared), money as exact cents, quantity as a whole number.
RETAIL_CUSTOMER = SHOPPERS
RETAIL_ORDERS = ORDER_HEADERS
RETAIL_ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_list_price_at_sale", MONEY),
        T.StructField("item_standard_cost_at_sale", MONEY),
    ]
)
RETAIL_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product_size", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("standard_cost", MONEY),
    ]
)

# Constraints of the retail model: required columns, the length limit of
# every text column, and each table's key.
TEXT_LIMIT = 128
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "shoppers": [
        c for c in SHOPPERS.fieldNames()
        if c not in ("last_name", "DOB", "job_title", "job_industry_category")
    ],
    "order_headers": [c for c in ORDER_HEADERS.fieldNames() if c != "online_order"],
    "order_lines": [c for c in ORDER_LINES.fieldNames() if c != "item_standard_cost_at_sale"],
    "product_catalog": ["product_id", "list_price"],
}
RETAIL_KEYS: dict[str, str] = {
    "shoppers": "customer_id",
    "order_headers": "order_id",
    "order_lines": "order_item_id",
}
