"""Repair sales values affected by type drift between drops, e.g. ``ST12``, ``12.0``, ``3,49``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.parsing import prevent_filter_pushdown, read_numeric
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import TRANSACTIONS

REPAIRABLE_COLUMNS = (
    "client_id",
    "product_id",
    "quantity",
    "spend",
    "store_id",
    "transaction_id",
)

# Matches an id's alphabetic prefix with an optional hyphen, or a trailing ".0", ".00", etc.
_ID_AFFIX_PATTERN = r"\A\s*+[A-Za-z]++-?|\.0++\s*+\z"


def _repair(column: str) -> Column:
    """Return the repaired numeric value, or null if the input is valid or cannot be repaired."""
    data_type = TRANSACTIONS.columns[column]
    if data_type == "double":
        repair_expr = f"replace({column}, ',', '.')"
    else:
        repair_expr = f"regexp_replace({column}, r'{_ID_AFFIX_PATTERN}', '')"
    return when(
        read_numeric(column, data_type).isNull(), read_numeric(repair_expr, data_type)
    )


def has_unparseable_value() -> Column:
    """Flag raw sales rows with an unparseable value that :func:`repaired` would try to fix."""
    return greatest(
        *(
            isnotnull(c) & read_numeric(c, TRANSACTIONS.columns[c]).isNull()
            for c in REPAIRABLE_COLUMNS
        )
    )


def repaired(raw_df: DataFrame, master_records: Mapping[str, DataFrame]) -> DataFrame:
    """Return all raw sales rows with repairs applied and listed in ``repaired_columns``.

    ``master_records`` maps key columns to master tables. A repaired id in one of these columns is
    accepted only if it exists in its master table. Only the few repairable rows are joined.
    """
    repair_cols = {column: f"{column}_repair" for column in REPAIRABLE_COLUMNS}
    df = prevent_filter_pushdown(
        raw_df.withColumns({name: _repair(c) for c, name in repair_cols.items()})
    )
    is_repairable = greatest(*map(isnotnull, repair_cols.values()))

    repairable_df = df.where(is_repairable)
    for key, master_df in master_records.items():
        master_keys = master_df.select(
            col(key).alias(repair_cols[key]), lit(True).alias("is_known")
        )
        repairable_df = (
            lookup_join(repairable_df, master_keys.distinct(), repair_cols[key])
            .withColumn(repair_cols[key], when(col("is_known"), col(repair_cols[key])))
            .drop("is_known")
        )
    updates = {
        c: coalesce(col(name).cast("string"), c) for c, name in repair_cols.items()
    }
    repaired_names = concat_ws(
        ",", *(when(isnotnull(name), c) for c, name in repair_cols.items())
    )
    combined_df = repairable_df.unionByName(df.where(~is_repairable))
    return combined_df.withColumns(
        {**updates, "repaired_columns": repaired_names}
    ).drop(*repair_cols.values())
