"""Derive sales lines, current records, customers and trends from raw rows. Amounts are decimals."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

AS_OF = date(2026, 4, 15)
ASCII_WHITESPACE = " \t\n\v\f\r"
SALES_COLUMNS = (
    "transaction_id client_id date hour minute product_id quantity spend store_id"
).split()
DATE_FORMATS = {
    "ymd": "%Y-%m-%d",
    "dmy": "%d/%m/%Y",
    "mdy": "%m-%d-%Y",
    "iso_timestamp": "%Y-%m-%dT%H:%M:%S",
}


class Row(SimpleNamespace):
    """A record that returns None for missing attributes."""

    def __getattr__(self, name):
        return None

    def __call__(self, columns):
        return tuple(getattr(self, name) for name in columns.split())

    def but(self, **overrides):
        return Row(**{**vars(self), **overrides})


def integer(text, bits=64):
    text = (text or "").strip(ASCII_WHITESPACE)
    is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def number(text):
    text = (text or "").strip(ASCII_WHITESPACE)
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.A)
    return Decimal(text) if match and math.isfinite(float(text)) else None


def parse_date_with_format(text):
    """Return the name of the matching date format and the parsed date."""
    text = (text or "").strip(" ")
    for name, date_format in DATE_FORMATS.items():
        try:
            return name, datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return "unreadable" if text else "missing", None


def month(day):
    return day and date(day.year, day.month, 1)


def group_by(rows, key):
    """Group rows by a key function, or by the value tuple of space-separated columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[row(key) if isinstance(key, str) else key(row)].append(row)
    return groups.items()


def non_null_values(rows, name):
    return [getattr(row, name) for row in rows if getattr(row, name) is not None]


def distinct(rows, name):
    return len(set(non_null_values(rows, name)))


def total(rows, name):
    return sum(non_null_values(rows, name)) if non_null_values(rows, name) else None


def safe_divide(numerator, denominator):
    return (
        Decimal(numerator) / denominator
        if numerator is not None and denominator
        else None
    )


def mean(rows, name):
    return safe_divide(total(rows, name), len(non_null_values(rows, name)))


def min_max(rows, name):
    return min(non_null_values(rows, name), default=None), max(
        non_null_values(rows, name), default=None
    )


def sum_quantity_and_spend(rows):
    return total(rows, "quantity"), total(rows, "spend")


def round_half_up(value, decimals=2):
    return (
        None
        if value is None
        else value.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)
    )


def typed(raw):
    """Parse a raw sales row into typed values, without rejecting or correcting it."""
    return raw.but(
        **{
            name: integer(getattr(raw, name))
            for name in SALES_COLUMNS
            if name.endswith("_id")
        },
        hour=integer(raw.hour, 32),
        minute=integer(raw.minute, 32),
        quantity=number(raw.quantity),
        spend=number(raw.spend),
        day=parse_date_with_format(raw.date)[1],
    )


def cleaned(rows):
    def correct_spend_sign(row):
        spend = None if row.spend is None else row.spend.copy_sign(row.quantity)
        has_sign_mismatch = row.spend is not None and row.spend * row.quantity <= 0
        return row.but(spend=spend, raw_spend=row.spend, corrected=has_sign_mismatch)

    return [
        correct_spend_sign(row)
        for row in rows
        if row.transaction_id is not None and row.quantity
    ]


def current_segment(r, f, m):
    rules = {
        "Champion": min(r, f, m) >= 4,
        "Loyal Customer": min(r, f, m) >= 3,
        "At Risk": r <= 2 and f >= 3 and m >= 3,
        "Lost": max(r, f, m) <= 2,
        "Hibernating": r <= 2 and f >= 2,
        "Need Attention": r >= 3 and f <= 2,
        "About to Sleep": r in (2, 3) and f <= 2,
    }
    return next(
        (name for name, applies in rules.items() if applies), "Potential Loyalist"
    )


def build_customer_profile(
    lines, as_of, frequency, value, value_thresholds, segment_fn
):
    """Compute one client's RFM metrics, segment, status, lifecycle stage and primary store."""
    first_date, last_date = min_max(lines, "day")
    recency_days = (as_of - last_date).days if last_date else math.inf
    scores = (
        1 + sum(recency_days <= threshold for threshold in (30, 60, 90, 180)),
        1 + sum(frequency >= threshold for threshold in (20, 10, 5, 2)),
        1
        + sum(
            value is not None and value >= threshold for threshold in value_thresholds
        ),
    )
    status = (
        "Active"
        if recency_days <= 30
        else "Inactive" if recency_days <= 90 else "Churned"
    )
    client = Row(
        client_id=lines[0].client_id,
        recency=recency_days if last_date else None,
        frequency=frequency,
        value=value,
        scores=scores,
        segment=segment_fn(*scores),
        status=status,
        stage="New" if frequency == 1 else status.replace("Inactive", "Lapsed"),
        dates=(first_date, last_date),
        lines=lines,
    )
    if client.client_id is None:
        return client

    def get_store_rank_key(store_lines):
        units = total(store_lines, "quantity")
        store_id = store_lines[0].store_id
        count = len(non_null_values(store_lines, "transaction_id"))
        return (
            count,
            units is not None,
            units or 0,
            store_id is not None,
            -(store_id or 0),
        )

    primary_store_lines = max(
        (store_lines for _, store_lines in group_by(lines, "store_id")),
        key=get_store_rank_key,
    )
    count = get_store_rank_key(primary_store_lines)[0]
    loyalty = round_half_up(
        safe_divide(100 * count, len(non_null_values(lines, "transaction_id")))
    )
    return client.but(
        store=primary_store_lines[0].store_id,
        type=primary_store_lines[0].type,
        count=count,
        loyalty=loyalty,
    )


def customers(lines, as_of=AS_OF):
    value_thresholds = (200, 130, 80, 40)
    return [
        build_customer_profile(
            group,
            as_of,
            distinct(group, "transaction_id"),
            total(group, "spend"),
            value_thresholds,
            current_segment,
        )
        for _, group in group_by(lines, "client_id")
    ]


def compute_trend(sales_30d, sales_60d):
    """Return the direction and percentage change of the last 30 days versus the previous 30."""
    prior_30d = sales_60d - sales_30d
    if not prior_30d or sales_30d == prior_30d:
        return "Stable", Decimal(0)
    return "Increasing" if sales_30d > prior_30d else "Decreasing", round_half_up(
        (sales_30d - prior_30d) * 100 / prior_30d
    )


class ReferenceDataset:
    """``records`` holds each master table's cleaned rows in delivery order, and ``current`` the
    latest per id. ``lines`` are sales lines enriched with current ``brand`` and store ``type``.
    """

    def __init__(self, tables):
        self.raw = {
            name.removeprefix("raw_"): [
                Row(line_no=n, **row) for n, row in enumerate(rows, 1)
            ]
            for name, rows in tables.items()
            if name.startswith("raw_")
        }
        self._brands = dict(tables["brand_mapping"])
        self.records = {
            name: self._records(name) for name in ("clients", "stores", "products")
        }
        self.current = {
            name: {row.key: row for row in rows} for name, rows in self.records.items()
        }
        self.lines = [
            line.but(
                brand=self.master("product", line).brand,
                type=self.master("store", line).type,
            )
            for line in cleaned(map(typed, self.raw["transactions"]))
        ]

    def master(self, entity, row):
        """Look up a row's current client, store or product; return an empty row if unmatched."""
        return self.current[f"{entity}s"].get(getattr(row, f"{entity}_id"), Row())

    def trends(self):
        def sum_recent_quantity(lines, days):
            recent_lines = [
                line for line in lines if line.day and (AS_OF - line.day).days <= days
            ]
            return total(recent_lines, "quantity") or Decimal(0)

        store_products = [
            group[0].but(
                s30=sum_recent_quantity(group, 30),
                s60=sum_recent_quantity(group, 60),
                s90=sum_recent_quantity(group, 90),
            )
            for _, group in group_by(self.lines, "store_id product_id")
        ]
        return [
            row.but(direction=compute_trend(row.s30, row.s60)[0])
            for row in store_products
        ]

    def _records(self, name):
        def normalise_text(text):
            return text and text.strip(" ").lower()

        def parse_coordinate(text, raw, latlng_index):
            fallback = number(f"{raw.latlng or ''},".split(",")[latlng_index])
            return fallback if number(text) is None else number(text)

        text_columns = ("name", "job", "email", "description")
        rows = [
            raw.but(
                **{
                    column: (getattr(raw, column) or "").strip(" ") or None
                    for column in text_columns
                },
                key=integer(raw.id),
                account_id=integer(raw.account_id),
                type=normalise_text(raw.type),
                latitude=parse_coordinate(raw.latitude, raw, 0),
                longitude=parse_coordinate(raw.longitude, raw, 1),
                brand=self._brands.get(
                    normalise_text(raw.brand), normalise_text(raw.brand)
                ),
                raw=raw,
            )
            for raw in self.raw[name]
            if integer(raw.id) is not None
        ]
        return sorted(rows, key=lambda row: row("dropped_at drop_id line_no"))
