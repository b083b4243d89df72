"""Data quality audits for master records that pass cleaning but contain invalid values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    length,
    struct,
    trim,
    when,
)

from tillhouse.functions.geo import great_circle_km, is_valid_location
from tillhouse.functions.parsing import prevent_filter_pushdown
from tillhouse.operators.cleaning import parse_latlng
from tillhouse.operators.joins import lookup_join

BARCODE_DIGITS = 13


def _has_valid_check_digit(column: str) -> Column:
    """Validate the EAN-13 checksum: digits weighted alternately 1 and 3 sum to a multiple of 10."""
    terms = (
        f"{(3, 1)[position % 2]} * (ascii(substr({column}, {position}, 1)) - ascii('0'))"
        for position in range(1, BARCODE_DIGITS + 1)
    )
    return expr(f"({' + '.join(terms)}) % 10 = 0")


def find_barcode_issues(products: DataFrame) -> DataFrame:
    """Find current products with a missing, invalid or duplicate barcode.

    ``problem`` is the first failed check. ``product_count`` counts products with the same barcode.
    """
    barcodes = products.select("product_id", "ean", trim("ean").alias("barcode"))
    barcode_counts = barcodes.where("barcode != ''").groupBy("barcode").count()
    barcode = col("barcode")
    problem = (
        when(isnull("count"), "missing")
        .when(barcode.rlike(r"\A[\d.,]+[eE]\+?\d+\z"), "exponent_form")
        .when(barcode.rlike(r"\D"), "not_digits")
        .when(length(barcode) != BARCODE_DIGITS, "wrong_length")
        .when(~_has_valid_check_digit("barcode"), "wrong_check_digit")
        .when(col("count") > 1, "shared")
        .when(barcode != col("ean"), "padded")
    )
    return (
        lookup_join(barcodes, barcode_counts, "barcode")
        .select("product_id", "ean", problem.alias("problem"), "count")
        .withColumnRenamed("count", "product_count")
        .where(isnotnull("problem"))
    )


def find_location_issues(stores: DataFrame, tolerance_km: float = 1.0) -> DataFrame:
    """Find current stores whose coordinates are missing, invalid or inconsistent with ``latlng``.

    ``apart_km`` is the distance between the coordinates and ``latlng``, if both are valid.
    """
    location = struct("latitude", "longitude")
    parsed_latlng = struct(
        *(value.alias(name) for name, value in parse_latlng().items())
    )
    both_valid = is_valid_location(location) & is_valid_location(col("in_text"))
    problem = (
        when(isnull("latitude") | isnull("longitude"), "missing")
        .when(expr("latitude = 0 AND longitude = 0"), "placeholder")
        .when(~is_valid_location(location), "out_of_range")
        .when(col("apart_km") > tolerance_km, "contradicts_latlng")
    )
    distance_km = F.round(great_circle_km(location, col("in_text")), 3)
    return (
        prevent_filter_pushdown(stores.withColumn("in_text", parsed_latlng))
        .withColumn("apart_km", when(both_valid, distance_km))
        .select(
            "store_id",
            "latitude",
            "longitude",
            "latlng",
            problem.alias("problem"),
            "apart_km",
        )
        .where(isnotnull("problem"))
    )
