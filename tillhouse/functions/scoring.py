"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

ScoreRange = tuple[int, int]
ScoreThresholds = tuple[float, float, float, float]

SCORES = (5, 4, 3, 2, 1)
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
ANY_SCORE = (1, 5)

ACTIVE_DAYS = 30
CHURN_DAYS = 90
STATUSES = ("Active", "Inactive", "Churned")
LIFECYCLE_STAGES = ("New", "Active", "Lapsed", "Churned")


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression returning the first matching case's value, or ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


@dataclass(frozen=True)
class Segment:
    """A marketing segment defined by an inclusive range for each RFM score."""

    label: str
    recency: ScoreRange = ANY_SCORE
    frequency: ScoreRange = ANY_SCORE
    monetary: ScoreRange = ANY_SCORE

    def applies(self) -> Column:
        ranges = zip(SCORE_COLUMNS, (self.recency, self.frequency, self.monetary))
        predicates = (
            f"{column} BETWEEN {lower} AND {upper}" for column, (lower, upper) in ranges
        )
        return expr(" AND ".join(predicates))


@dataclass(frozen=True)
class RfmRules:
    """Thresholds for scores 5, 4, 3 and 2, and the segments in order of precedence."""

    recency_at_most: ScoreThresholds
    frequency_at_least: ScoreThresholds
    monetary_at_least: ScoreThresholds
    segments: tuple[Segment, ...]
    fallback_segment: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(segment.label for segment in self.segments), self.fallback_segment)

    def scores(self) -> dict[str, Column]:
        """Return the score columns for ``recency_days``, ``frequency`` and ``monetary_value``.

        A null metric meets no threshold and scores 1.
        """
        conditions_by_metric = (
            [
                expr(f"recency_days <= {threshold}")
                for threshold in self.recency_at_most
            ],
            [
                expr(f"frequency >= {threshold}")
                for threshold in self.frequency_at_least
            ],
            [
                expr(f"monetary_value >= {threshold}")
                for threshold in self.monetary_at_least
            ],
        )
        return {
            name: first_match(zip(conditions, SCORES), SCORES[-1])
            for name, conditions in zip(SCORE_COLUMNS, conditions_by_metric)
        }

    def segment(self) -> Column:
        """Return the segment label based on the three score columns."""
        cases = [(segment.applies(), segment.label) for segment in self.segments]
        return first_match(cases, self.fallback_segment)


# The retailer's current thresholds (days, receipts, spend) and marketing segments.
CURRENT_RULES = RfmRules(
    recency_at_most=(30, 60, 90, 180),
    frequency_at_least=(20, 10, 5, 2),
    monetary_at_least=(200, 130, 80, 40),
    segments=(
        Segment("Champion", recency=(4, 5), frequency=(4, 5), monetary=(4, 5)),
        Segment("Loyal Customer", recency=(3, 5), frequency=(3, 5), monetary=(3, 5)),
        Segment("At Risk", recency=(1, 2), frequency=(3, 5), monetary=(3, 5)),
        Segment("Lost", recency=(1, 2), frequency=(1, 2), monetary=(1, 2)),
        Segment("Hibernating", recency=(1, 2), frequency=(2, 5)),
        Segment("Need Attention", recency=(3, 5), frequency=(1, 2)),
        Segment("About to Sleep", recency=(2, 3), frequency=(1, 2)),
    ),
    fallback_segment="Potential Loyalist",
)

# Legacy jobs measure monetary value in units purchased and define the same segments differently.
LEGACY_RULES = replace(
    CURRENT_RULES,
    monetary_at_least=(100, 50, 25, 10),
    segments=(
        Segment("Champion", recency=(4, 5), frequency=(4, 5), monetary=(4, 5)),
        Segment("Loyal Customer", recency=(3, 5), frequency=(3, 5), monetary=(3, 5)),
        Segment("At Risk", recency=(4, 5), frequency=(1, 2)),
        Segment("Hibernating", recency=(1, 2), frequency=(3, 5)),
        Segment("Lost", recency=(1, 2), frequency=(1, 2)),
        Segment("Need Attention", recency=(3, 5), frequency=(1, 2)),
        Segment("About to Sleep", recency=(1, 3), frequency=(3, 5)),
    ),
)


def customer_status(recency_days: Column) -> Column:
    """Classify a customer as Active, Inactive or Churned; no dated purchase counts as Churned."""
    return (
        when(recency_days <= ACTIVE_DAYS, "Active")
        .when(recency_days <= CHURN_DAYS, "Inactive")
        .otherwise("Churned")
    )


def lifecycle_stage(status: Column, is_one_time_buyer: Column) -> Column:
    """Map customer status to a lifecycle stage; one-time buyers are New regardless of recency."""
    return (
        when(is_one_time_buyer, "New")
        .when(status == "Inactive", "Lapsed")
        .otherwise(status)
    )
