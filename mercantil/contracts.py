"""Table contracts: source column lists, Silver types, keys, ranges and labels.

The raw feed is nine CSV exports whose every column is text.  The lists
below name the columns each table must carry; the typed Silver contracts
say which type each column takes.  Everything else in the package is
parameterised by these structures, so a different feed is a different
configuration rather than different code.
"""

from __future__ import annotations

# Source tables and their columns, in file order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "src_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "src_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "src_order_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "src_order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "src_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "src_products": [
        "product_id", "product_category_name", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "src_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "src_geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ],
    "src_category_translation": ["product_category_name", "product_category_name_english"],
}

# The four dated feeds and the five undated snapshots.
DATED_TABLES = ["src_orders", "src_order_items", "src_order_payments", "src_order_reviews"]
SNAPSHOT_TABLES = [
    "src_customers", "src_products", "src_sellers", "src_geolocation",
    "src_category_translation",
]

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

# Milestones of an order, in stage order, with the timestamp that marks each.
MILESTONES: list[tuple[str, str]] = [
    ("creado", "order_purchase_timestamp"),
    ("aprobado", "order_approved_at"),
    ("despachado", "order_delivered_carrier_date"),
    ("entregado", "order_delivered_customer_date"),
]
MILESTONE_LABELS = [m for m, _ in MILESTONES]

# Silver contracts: column -> type.  "timestamp" means the strict text
# timestamp, "int" an optional sign and digits, "double" a decimal number.
SILVER_TYPES: dict[str, dict[str, str]] = {
    "silver_orders": {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        **{c: "timestamp" for c in ORDER_TIMESTAMPS},
    },
    "silver_order_items": {
        "order_id": "string", "order_item_id": "int", "product_id": "string",
        "seller_id": "string", "shipping_limit_date": "timestamp",
        "price": "double", "freight_value": "double",
    },
    "silver_order_payments": {
        "order_id": "string", "payment_sequential": "int", "payment_type": "string",
        "payment_installments": "int", "payment_value": "double",
    },
    "silver_order_reviews": {
        "review_id": "string", "order_id": "string", "review_score": "int",
        "review_comment_title": "string", "review_comment_message": "string",
        "review_creation_date": "timestamp", "review_answer_timestamp": "timestamp",
    },
    "silver_customers": {
        "customer_id": "string", "customer_unique_id": "string",
        "customer_zip_code_prefix": "int", "customer_city": "string",
        "customer_state": "string",
    },
    "silver_products": {
        "product_id": "string", "product_category_name": "string",
        "product_name_length": "int", "product_description_length": "int",
        "product_photos_qty": "int", "product_weight_g": "int",
        "product_length_cm": "int", "product_height_cm": "int", "product_width_cm": "int",
    },
    "silver_sellers": {
        "seller_id": "string", "seller_zip_code_prefix": "int",
        "seller_city": "string", "seller_state": "string",
    },
    "silver_geolocation": {
        "geolocation_zip_code_prefix": "int", "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "silver_category_translation": {
        "product_category_name": "string", "product_category_name_english": "string",
    },
}

# Primary keys after the documented dedup.
PRIMARY_KEYS: dict[str, list[str]] = {
    "silver_orders": ["order_id"],
    "silver_order_items": ["order_id", "order_item_id"],
    "silver_order_payments": ["order_id", "payment_sequential"],
    "silver_order_reviews": ["review_id"],
    "silver_customers": ["customer_id"],
    "silver_products": ["product_id"],
    "silver_sellers": ["seller_id"],
    "silver_geolocation_agg": ["geolocation_zip_code_prefix"],
    "silver_category_translation": ["product_category_name"],
}

# Silver table judged for each source table by the quality checks.
JUDGED_TABLE = {
    "src_orders": "silver_orders",
    "src_order_items": "silver_order_items",
    "src_order_payments": "silver_order_payments",
    "src_order_reviews": "silver_order_reviews",
    "src_customers": "silver_customers",
    "src_products": "silver_products",
    "src_sellers": "silver_sellers",
    "src_geolocation": "silver_geolocation_agg",
    "src_category_translation": "silver_category_translation",
}

# Columns each incoming batch must carry (extra columns are allowed).
CONTRACT_COLUMNS: dict[str, list[str]] = {
    **{t: SOURCE_COLUMNS[t] for t in [
        "src_orders", "src_order_items", "src_order_payments", "src_order_reviews",
        "src_customers", "src_sellers", "src_category_translation",
    ]},
    "src_products": [
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty",
    ],
    "src_geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
}

# Raw columns that must not be null.  Milestones that a status explains
# are nullable and judged by the status rule; review comments are optional.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "src_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_estimated_delivery_date",
    ],
    "src_order_items": SOURCE_COLUMNS["src_order_items"],
    "src_order_payments": SOURCE_COLUMNS["src_order_payments"],
    "src_order_reviews": [
        "review_id", "order_id", "review_score", "review_creation_date",
        "review_answer_timestamp",
    ],
    "src_customers": ["customer_id", "customer_unique_id"],
    "src_products": ["product_id"],
    "src_sellers": ["seller_id"],
    "src_geolocation": ["geolocation_zip_code_prefix"],
    "src_category_translation": ["product_category_name"],
}

# Raw columns whose text must parse to the contract type.  The three later
# order milestones are excluded: bad text there becomes null and the status
# rule judges it.
PARSED_COLUMNS: dict[str, dict[str, str]] = {
    "src_orders": {
        "order_purchase_timestamp": "timestamp", "order_estimated_delivery_date": "timestamp",
    },
    "src_order_items": {
        "order_item_id": "int", "shipping_limit_date": "timestamp",
        "price": "double", "freight_value": "double",
    },
    "src_order_payments": {
        "payment_sequential": "int", "payment_installments": "int", "payment_value": "double",
    },
    "src_order_reviews": {
        "review_score": "int", "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    "src_customers": {"customer_zip_code_prefix": "int"},
    "src_sellers": {"seller_zip_code_prefix": "int"},
    "src_products": {
        c: "int" for c in SOURCE_COLUMNS["src_products"]
        if c not in ("product_id", "product_category_name")
    },
    "src_geolocation": {
        "geolocation_zip_code_prefix": "int", "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
}

# Enforced foreign keys between Silver tables: (child, column, parent, column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("silver_order_items", "order_id", "silver_orders", "order_id"),
    ("silver_order_items", "product_id", "silver_products", "product_id"),
    ("silver_order_items", "seller_id", "silver_sellers", "seller_id"),
    ("silver_order_payments", "order_id", "silver_orders", "order_id"),
    ("silver_order_reviews", "order_id", "silver_orders", "order_id"),
    ("silver_orders", "customer_id", "silver_customers", "customer_id"),
]

# Allowed measure ranges: (table, column, low, high, finite); None means
# unbounded; ``finite`` also rejects NaN and infinities (money amounts).
MEASURE_RANGES: list[tuple[str, str, float | None, float | None, bool]] = [
    ("silver_order_items", "price", 0, None, True),
    ("silver_order_items", "freight_value", 0, None, True),
    ("silver_order_payments", "payment_value", 0, None, True),
    ("silver_order_payments", "payment_installments", 1, None, False),
    ("silver_order_reviews", "review_score", 1, 5, False),
]

# Milestones a raw status implies have happened (a null there is a defect).
STATUS_REQUIRES: dict[str, list[str]] = {
    "delivered": [
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    ],
    "shipped": ["order_approved_at", "order_delivered_carrier_date"],
    "approved": ["order_approved_at"],
}

DEFAULT_CATEGORY = "sem_categoria"
