"""Bronze layer: parse raw text into typed rows and determine rejection reasons.

Cleaning is row-level, so it works for both batch and streaming DataFrames. Columns outside the
feed schema, such as ``drop_id``, pass through, and rows are not deduplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tillhouse.functions.parsing import (
    blank_to_null,
    is_missing,
    prevent_filter_pushdown,
    read_date,
    read_integer,
    read_number,
    read_numeric,
    read_stored,
    spelling,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import CLIENTS, PRODUCTS, STORES, TRANSACTIONS, Feed

LINE_COLUMNS = (
    "transaction_id",
    "client_id",
    "transaction_date",
    "hour",
    "minute",
    "product_id",
    "quantity",
    "spend",
    "store_id",
    "is_sign_corrected",
)


def cast_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's numeric columns and rename columns to match the cleaned table."""
    numeric_casts = {
        name: (read_stored if (name, data_type) in raw.dtypes else read_numeric)(
            name, data_type
        )
        for name, data_type in feed.numeric_columns.items()
    }
    return raw.withColumns(numeric_casts).toDF(*map(feed.cleaned_name, raw.columns))


def cast_and_filter_valid_ids(raw: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`cast_columns` and keep rows with a parseable id. Text values are unchanged."""
    return cast_columns(raw, feed).where(col(feed.key).isNotNull())


def parse_sales_lines(
    raw: DataFrame, date_parser: Callable[[str], Column] = read_date
) -> DataFrame:
    """Parse raw sales rows into typed columns without filtering or correcting them.

    To read a subset of drops, filter ``raw`` so that the predicate is pushed down to the scan.
    """
    lines = cast_columns(raw, TRANSACTIONS)
    column = "transaction_date"
    parsed_date = (
        read_stored(column, "date")
        if (column, "date") in lines.dtypes
        else date_parser(column)
    )
    return prevent_filter_pushdown(lines.withColumn(column, parsed_date))


def with_parsed_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse numbers and dates in place. Cleaning the result is equivalent to cleaning ``raw``."""
    return (
        parse_sales_lines(raw) if feed is TRANSACTIONS else cast_columns(raw, feed)
    ).toDF(*raw.columns)


def is_valid_line() -> Column:
    """Check that a parsed sales line has a transaction id and a non-zero quantity."""
    return expr("transaction_id IS NOT NULL AND quantity != 0")


def has_wrong_sign() -> Column:
    """Check whether spend and quantity differ in sign, treating zero as a separate sign."""
    return expr("coalesce(sign(spend) != sign(quantity), false)")


def corrected_spend() -> Column:
    """Return the spend with the sign of the quantity. Adding zero normalizes -0.0 to 0.0."""
    return expr("abs(spend) * sign(quantity) + 0")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Return valid sales lines, using the quantity's sign to distinguish purchases from returns."""
    passthrough_columns = [
        name for name in raw.columns if name not in TRANSACTIONS.columns
    ]
    return (
        parse_sales_lines(raw)
        .where(is_valid_line())
        .withColumns(
            {"is_sign_corrected": has_wrong_sign(), "spend": corrected_spend()}
        )
        .select(*LINE_COLUMNS, *passthrough_columns)
    )


def clean_clients(raw: DataFrame) -> DataFrame:
    """Cast and trim client records. An unparseable card number becomes null; the row is kept."""
    trimmed = {name: blank_to_null(name) for name in ("name", "job", "email")}
    return cast_and_filter_valid_ids(raw, CLIENTS).withColumns(trimmed)


def parse_latlng() -> dict[str, Column]:
    """Parse latitude and longitude from the first two comma-separated fields of ``latlng``."""
    return {
        name: read_number(f"split_part(latlng, ',', {position})")
        for position, name in enumerate(("latitude", "longitude"), 1)
    }


def clean_stores(raw: DataFrame) -> DataFrame:
    """Cast store records, normalize store types and fill missing coordinates from ``latlng``."""
    coordinates = {
        name: coalesce(name, value) for name, value in parse_latlng().items()
    }
    stores = cast_and_filter_valid_ids(raw, STORES)
    return stores.withColumns({"store_type": spelling("store_type"), **coordinates})


def clean_products(raw: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Clean products and canonicalize brands with a non-recursive lookup. Barcodes stay strings."""
    products = cast_and_filter_valid_ids(raw, PRODUCTS).withColumns(
        {"brand_alias": spelling("brand"), "description": blank_to_null("description")}
    )
    return (
        lookup_join(products, brand_mapping, "brand_alias")
        .withColumn("brand", coalesce("canonical_brand", "brand_alias"))
        .drop("brand_alias", "canonical_brand")
    )


def clean(
    raw: DataFrame, feed: Feed, brand_mapping: DataFrame | None = None
) -> DataFrame:
    """Clean the rows of any feed. ``brand_mapping`` is required only for products."""
    if feed is PRODUCTS:
        if brand_mapping is None:
            raise ValueError("products cannot be cleaned without a brand mapping")
        return clean_products(raw, brand_mapping)
    cleaners = {
        TRANSACTIONS: clean_transactions,
        CLIENTS: clean_clients,
        STORES: clean_stores,
    }
    return cleaners[feed](raw)


def rejection_reason(feed: Feed) -> Column:
    """Return the first applicable rejection reason for a raw row, or null if the row is valid."""
    id_column = feed.id_column
    reason = when(
        read_integer(id_column).isNull(),
        when(is_missing(id_column), "missing_id").otherwise("unreadable_id"),
    )
    if feed is not TRANSACTIONS:
        return reason
    quantity = read_number("quantity")
    return (
        reason.when(quantity != 0, None)
        .when(is_missing("quantity"), "missing_quantity")
        .when(quantity.isNull(), "unreadable_quantity")
        .otherwise("zero_quantity")
    )


def rejected(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows that :func:`clean` rejects, unchanged except for an added ``reason``."""
    return raw.withColumn("reason", rejection_reason(feed)).where(
        col("reason").isNotNull()
    )
