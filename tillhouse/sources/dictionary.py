"""The data dictionary: the tables of the daily build, their columns, lineage and layout policy."""

from tillhouse.sources.feeds import CLIENTS, FEEDS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.sources.warehouse import TableSpec

# Common filter columns for sales line tables.
LINE_FILTER_COLUMNS = ("transaction_date", "client_id", "store_id")

_DROP_ID = {"drop_id": "The file that the record came in."}
_LINE_NO = {"line_no": "The record's position in that file, from 1."}
_DROPPED_AT = {"dropped_at": "When that file was deposited."}
_STORE_DETAILS = {
    "store_type": "The store's current type; null for an unknown store.",
    "latitude": "The store's current latitude in degrees.",
    "longitude": "The store's current longitude in degrees.",
    "opening": "The store's current opening time, as delivered.",
    "closing": "The store's current closing time, as delivered.",
}

BRONZE_TRANSACTIONS = TableSpec.of(
    "bronze",
    "transactions",
    "One row per usable sales line. Repeated lines stay.",
    upstream=("raw_transactions",),
    columns={
        "transaction_id": "Receipt number, shared by the lines of a basket.",
        "client_id": "The buyer; null for an anonymous sale.",
        "transaction_date": "Day of the sale; null if it could not be read.",
        "hour": "Hour of the sale.",
        "minute": "Minute of the sale.",
        "product_id": "What was sold.",
        "quantity": "Units or weight; negative for a return, never zero.",
        "spend": "Amount for the line, with the sign of the quantity.",
        "store_id": "Where it was sold.",
        "is_sign_corrected": "Whether the spend came with another sign than the quantity.",
        **_DROP_ID,
        **_DROPPED_AT,
    },
)
BRONZE_CLIENTS = TableSpec.of(
    "bronze",
    "clients",
    "Every delivered client record with a readable id. An id's last record is its current one.",
    upstream=("raw_clients",),
    columns={
        "client_id": "Client number.",
        "name": "Full name, trimmed; null if blank.",
        "job": "Occupation, trimmed; null if blank.",
        "email": "Email address, trimmed; null if blank.",
        "account_id": "Fidelity card number; null if missing or unreadable.",
        **_DROP_ID,
        **_LINE_NO,
        **_DROPPED_AT,
    },
)
BRONZE_STORES = TableSpec.of(
    "bronze",
    "stores",
    "Every delivered store record with a readable id. An id's last record is its current one.",
    upstream=("raw_stores",),
    columns={
        "store_id": "Store number.",
        "latlng": "Both coordinates in one text, as delivered.",
        "opening": "Opening time, as delivered.",
        "closing": "Closing time, as delivered.",
        "store_type": "Store format, trimmed and in lower case.",
        "latitude": "Degrees north, from its own column or else from latlng.",
        "longitude": "Degrees east, from its own column or else from latlng.",
        **_DROP_ID,
        **_LINE_NO,
        **_DROPPED_AT,
    },
)
BRONZE_PRODUCTS = TableSpec.of(
    "bronze",
    "products",
    "Every delivered product record with a readable id. An id's last record is its current one.",
    upstream=("raw_products", "brand_mapping"),
    columns={
        "product_id": "Product number.",
        "ean": "Barcode as text, leading zeros included.",
        "brand": "Canonical brand, or the lower-case spelling if the lookup lacks it.",
        "description": "Free text, trimmed; null if blank.",
        **_DROP_ID,
        **_LINE_NO,
        **_DROPPED_AT,
    },
)

SILVER_CUSTOMER = TableSpec.of(
    "silver",
    "customer",
    "One row per client with sales, and one for all anonymous sales.",
    upstream=("bronze_transactions", "bronze_clients", "bronze_stores"),
    stamps=("created_at", "updated_at"),
    cluster_by=("client_id", "rfm_segment", "customer_status"),
    columns={
        "client_id": "Client number; null for the anonymous sales.",
        "client_name": "The client's current name.",
        "client_job": "The client's current occupation.",
        "client_email": "The client's current email address.",
        "account_id": "The client's current fidelity card.",
        "recency_days": "Days from the last purchase to the as-of date.",
        "frequency": "Number of distinct receipts.",
        "monetary_value": "All spend, net of returns.",
        "recency_score": "From 1 (long ago or undated) to 5 (within 30 days).",
        "frequency_score": "From 1 (a single receipt) to 5 (20 or more).",
        "monetary_score": "From 1 (under 40) to 5 (200 or more).",
        "rfm_segment": "Marketing segment that follows from the three scores.",
        "customer_status": "Active within 30 days, Inactive within 90, otherwise Churned.",
        "customer_lifecycle_stage": "New with one receipt; otherwise Active, Lapsed or Churned.",
        "is_repeat_customer": "Whether the client has more than one receipt.",
        "first_purchase_date": "Earliest day with a line.",
        "last_purchase_date": "Latest day with a line.",
        "avg_quantity_per_transaction": "Mean quantity per line.",
        "primary_store_id": "The store with most of the client's lines.",
        "primary_store_type": "That store's current type.",
        "primary_store_transaction_count": "The client's lines at that store.",
        "store_loyalty_score": "Percentage of the client's lines at that store.",
        "total_transactions": "The same as frequency.",
    },
)

GOLD_BASKET_ANALYSIS = TableSpec(
    "gold_basket_analysis",
    "gold",
    "basket_analysis_per_store",
    "Basket size statistics, one row per store with sales.",
    upstream=("bronze_transactions", "bronze_stores"),
    stamps=("created_at",),
    cluster_by=("store_id", "store_type"),
    columns={
        "store_id": "Store number; null for lines without one.",
        "avg_basket_size": "Mean quantity per basket.",
        "avg_basket_item_count": "Mean number of different products per basket.",
        "stddev_basket_size": "Sample standard deviation of basket quantity; null for one basket.",
        "min_basket_size": "Smallest basket quantity; returns can make it negative.",
        "max_basket_size": "Largest basket quantity.",
        "total_transactions": "Number of baskets.",
        **_STORE_DETAILS,
    },
)
GOLD_PRODUCT_TREND = TableSpec(
    "gold_product_trend",
    "gold",
    "product_trend_per_store",
    "Recent sales and their trend, one row per store and product with sales.",
    upstream=("bronze_transactions", "bronze_products", "bronze_stores"),
    stamps=("created_at",),
    cluster_by=("store_id", "product_id", "trend_direction"),
    columns={
        "store_id": "Store number; null for lines without one.",
        "product_id": "Product number; null for lines without one.",
        "sales_30d": "Quantity in lines at most 30 days old.",
        "sales_60d": "Quantity in lines at most 60 days old.",
        "sales_90d": "Quantity in lines at most 90 days old.",
        "total_sales_all_time": "Quantity in all lines, undated ones included.",
        "transaction_count": "Number of lines.",
        "trend_direction": "The last 30 days against the 30 before; Stable if those sold nothing.",
        "trend_30d_vs_60d_pct": "That change as a percentage of the earlier period.",
        "sales_velocity_30d": "Quantity per day over the last 30 days.",
        "brand": "The product's current brand; null for an unknown product.",
        "ean": "The product's current barcode.",
        "store_type": _STORE_DETAILS["store_type"],
    },
)
GOLD_STORE_CLIENTS = TableSpec(
    "gold_store_clients",
    "gold",
    "nb_clients_per_store",
    "Clients, receipts and quantities, one row per store with sales.",
    upstream=("bronze_transactions", "bronze_stores"),
    stamps=("created_at",),
    cluster_by=("store_id", "store_type"),
    columns={
        "store_id": "Store number; null for lines without one.",
        "nb_clients": "Number of distinct known clients.",
        "total_transactions": "Number of distinct receipts.",
        "total_quantity": "Quantity sold, net of returns.",
        "avg_quantity": "Mean quantity per line.",
        "avg_transactions_per_client": "Receipts per client; null without clients.",
        **_STORE_DETAILS,
    },
)

BRONZE = {
    TRANSACTIONS: BRONZE_TRANSACTIONS,
    CLIENTS: BRONZE_CLIENTS,
    STORES: BRONZE_STORES,
    PRODUCTS: BRONZE_PRODUCTS,
}
QUARANTINE = {
    feed: TableSpec.of(
        "quarantine", feed.entity, "Rejected raw rows, each with the reason."
    )
    for feed in FEEDS
}
GOLD_TABLES = (GOLD_BASKET_ANALYSIS, GOLD_PRODUCT_TREND, GOLD_STORE_CLIENTS)
BUSINESS_TABLES = (SILVER_CUSTOMER, *GOLD_TABLES)
DAILY_TABLES = (*BRONZE.values(), *BUSINESS_TABLES)
