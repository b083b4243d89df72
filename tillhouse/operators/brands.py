"""Fuzzy matching of unmapped brand spellings, merger resolution and product brand history."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    floor,
    inline,
    lag,
    last,
    lead,
    length,
    levenshtein,
    lit,
    row_number,
    struct,
    substr,
    to_date,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.literals import struct_array
from tillhouse.functions.measures import sales_totals
from tillhouse.functions.parsing import spelling
from tillhouse.operators.cleaning import cast_and_filter_valid_ids
from tillhouse.operators.graphs import resolve_chains
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.masters import get_latest_records
from tillhouse.sources.feeds import PRODUCTS


def _name_segment(col_name: str, shift: Column, num_segments: int) -> Column:
    """Slice ``col_name`` at segment ``index`` of a name of ``length``, offset by ``shift``."""
    start, end = (
        floor((col("index") + n) * col("length") / num_segments) for n in (0, 1)
    )
    return when(start + shift >= 0, substr(col_name, start + shift + 1, end - start))


def fuzzy_match_names(
    spellings: DataFrame, names: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``spelling`` and ``name`` pairs within ``max_edits``, with their ``edit_distance``.

    Each name is split into ``max_edits + 1`` segments, so at least one is unchanged and candidates
    can be found with an equi-join on segments (Li et al., "Pass-Join", 2011). A pair appears once
    per matching segment.
    """
    num_segments = max_edits + 1
    segment_index = (
        names.withColumn("length", length("name"))
        .withColumn("index", explode(lit(list(range(num_segments)))))
        .withColumn("piece", _name_segment("name", lit(0), num_segments))
    )
    # The unchanged segment has at most one edit per segment on either side, which bounds its shift.
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        (length_diff, index, shift)
        for length_diff, index, shift in product(offsets, range(num_segments), offsets)
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    alignment_cols = inline(
        struct_array(alignments, "growth int, index int, shift int")
    )
    probes = (
        spellings.select("spelling", alignment_cols)
        .withColumn("length", length("spelling") - col("growth"))
        .withColumn("piece", _name_segment("spelling", col("shift"), num_segments))
    )
    distance = levenshtein("spelling", "name", max_edits)
    return (
        lookup_join(probes, segment_index, "length", "index", "piece", how="inner")
        .select("spelling", *names.columns, distance.alias("edit_distance"))
        .where(col("edit_distance") >= 0)
    )


def suggest_aliases(
    raw_products: DataFrame, brand_mapping: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmapped brand spellings, each with the closest known name and its brand."""
    aliases = brand_mapping.select(col("brand_alias").alias("name"), "canonical_brand")
    canonical = brand_mapping.select(col("canonical_brand").alias("name"))
    known_names = (
        aliases.unionByName(canonical, allowMissingColumns=True)
        .groupBy("name")
        .agg(coalesce(F.max("canonical_brand"), "name").alias("brand"))
    )
    unmapped = (
        cast_and_filter_valid_ids(raw_products, PRODUCTS)
        .groupBy(spelling("brand").alias("spelling"))
        .agg(count_distinct("product_id").alias("product_count"))
        .where(col("spelling") != "")
        .join(known_names, col("spelling") == col("name"), "left_anti")
    )
    best_matches = (
        fuzzy_match_names(unmapped, known_names, max_edits)
        .groupBy("spelling")
        .agg(F.min(struct("edit_distance", "name", "brand")).alias("nearest"))
    )
    return unmapped.join(best_matches, "spelling", "left").select(
        "spelling",
        "product_count",
        col("nearest.name").alias("nearest_name"),
        "nearest.edit_distance",
        col("nearest.brand").alias("suggested_brand"),
    )


def resolve_mergers(products: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Resolve each current product's final brand by following renames, and flag cycles."""
    edges = brand_mapping.select(
        col("brand_alias").alias("source"), col("canonical_brand").alias("target")
    ).where("source != target")
    resolved = resolve_chains(edges).withColumn("brand", col("source"))
    is_renamed = col("source").isNotNull()
    return lookup_join(products, resolved, "brand").select(
        "product_id",
        "brand",
        when(is_renamed, col("end")).otherwise(col("brand")).alias("final_brand"),
        when(is_renamed, col("hops")).otherwise(0).alias("extra_hops"),
        (is_renamed & col("end").isNull()).alias("in_cycle"),
    )


def brand_history(product_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 brand history for each product from all its cleaned records.

    Records are first deduplicated by product and ``dropped_at``, so a product's window partition
    holds one row per delivery regardless of how often the product is repeated.
    """
    product_window = Window.partitionBy("product_id").orderBy("dropped_at")
    is_first = lag("dropped_at").over(product_window).isNull()
    is_change = ~col("brand").eqNullSafe(lag("brand").over(product_window))
    valid_to = lead("dropped_at").over(product_window)
    return (
        get_latest_records(product_records, "product_id", "dropped_at")
        .withColumn("starts_period", is_first | is_change)
        .where("starts_period")
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            "brand",
            col("dropped_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def aggregate_sales_by_historical_brand(
    lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each product's brand on the sale date and its current brand.

    A validity period covers its entire start date, and the first one also covers all earlier dates.
    Lines and periods are each reduced to at most one row per product and day, then unioned, and
    brands are forward-filled onto the sales rows. This as-of join avoids pairing each day with
    every period, and bounds window partitions by the number of days, even for skewed products.
    """
    date_col = col("transaction_date")
    latest_version_window = Window.partitionBy("product_id").orderBy(desc("version_no"))
    brands = struct(
        col("brand").alias("brand_at_sale"),
        first("brand").over(latest_version_window).alias("current_brand"),
    )
    periods = history.select(
        "product_id",
        when(col("version_no") > 1, to_date("valid_from")).alias("transaction_date"),
        to_date("valid_to").alias("until_day"),
        brands.alias("brands"),
    )
    periods = periods.where(coalesce(date_col < col("until_day"), lit(True))).drop(
        "until_day"
    )
    daily_sales = (
        lines.where(date_col.isNotNull())
        .groupBy("product_id", date_col)
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("spend").alias("spend"),
        )
    )
    # Nulls sort first, so the first period precedes all dates and others precede same-day sales.
    product_window = Window.partitionBy("product_id").orderBy(date_col, "lines")
    running_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_sales.unionByName(periods, allowMissingColumns=True)
        .withColumn("brands", last("brands", ignorenulls=True).over(running_window))
        .where("lines IS NOT NULL AND brands IS NOT NULL")
        .groupBy(
            month_start(date_col).alias("sale_month"),
            "brands.brand_at_sale",
            "brands.current_brand",
        )
        .agg(F.sum("lines").alias("line_count"), *sales_totals())
    )
