"""Sales trends for the last 30 days versus the prior 30, from ``sales_30d`` and ``sales_60d``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from tillhouse.functions.measures import round_to_sum_precision, rounded_ratio

WINDOW_DAYS = {"sales_30d": 30, "sales_60d": 60, "sales_90d": 90}
DIRECTIONS = ("Increasing", "Decreasing", "Stable")


def prior_sales() -> Column:
    """Return sales for the prior period, 31 to 60 days ago."""
    return round_to_sum_precision(expr("sales_60d - sales_30d"))


def direction(change: Column) -> Column:
    """Map the sign of a change to a trend direction, treating null as Stable."""
    return (
        when(change > 0, "Increasing")
        .when(change < 0, "Decreasing")
        .otherwise("Stable")
    )


def trend_columns() -> dict[str, Column]:
    """Return trend direction and percent change, or Stable and 0 if there are no prior sales."""
    baseline = nullif(prior_sales(), lit(0.0))
    change = col("sales_30d") - baseline
    return {
        "trend_direction": direction(change),
        "trend_30d_vs_60d_pct": coalesce(
            rounded_ratio(change * 100, baseline, 2), lit(0.0)
        ),
    }
