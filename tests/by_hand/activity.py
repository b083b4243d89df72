import re
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

from tests.by_hand.books import (
    AS_OF,
    Row,
    customers,
    distinct,
    group_by,
    non_null_values,
    month,
    safe_divide,
    total,
    sum_quantity_and_spend,
)


def _lines_with_non_null(dataset, columns):
    return [line for line in dataset.lines if None not in line(columns)]


def _customers_as_of(dataset, day):
    return customers(
        [
            line
            for line in _lines_with_non_null(dataset, "client_id day")
            if line.day <= day
        ],
        day,
    )


def _minutes(clock):
    match = re.fullmatch("([0-9]{1,2}):([0-5][0-9])", clock or "")
    minutes = match and 60 * int(match[1]) + int(match[2])
    return minutes if match and minutes <= 24 * 60 else None


def _build_brand_periods(dataset):
    periods = {}
    for (product_id,), versions in group_by(dataset.records["products"], "key"):
        latest_per_timestamp = {row.dropped_at: row for row in versions}.values()
        periods[product_id] = [
            next(run) for _, run in groupby(latest_per_timestamp, lambda row: row.brand)
        ]
    return periods


def segment_transitions(dataset):
    previous_segments = {
        row.client_id: row.segment
        for row in _customers_as_of(dataset, date(2026, 1, 15))
    }
    transitions = [
        (previous_segments.get(row.client_id, "none"), row.segment)
        for row in _customers_as_of(dataset, AS_OF)
    ]
    source_counts = Counter(source for source, _ in transitions)
    return [
        (*transition, count, safe_divide(count, source_counts[transition[0]]))
        for transition, count in Counter(transitions).items()
    ]


def customer_status_backfill(dataset):
    for month_offset in range(1, 16):
        month_end = date(
            2025 + month_offset // 12, month_offset % 12 + 1, 1
        ) - timedelta(1)
        for key, group in group_by(
            _customers_as_of(dataset, month_end), "status stage"
        ):
            yield month_end, *key, len(group), total(group, "value")


def cohort_retention(dataset):
    lines = _lines_with_non_null(dataset, "client_id day")
    lines = [
        line
        for line in lines
        if line.quantity > 0 and date(2020, 1, 1) <= line.day <= AS_OF
    ]
    cohorts = {
        client_id: month(min(non_null_values(group, "day")))
        for (client_id,), group in group_by(lines, "client_id")
    }
    for (cohort, activity_month), group in group_by(
        lines, lambda x: (cohorts[x.client_id], month(x.day))
    ):
        month_offset = (
            12 * (activity_month.year - cohort.year)
            + activity_month.month
            - cohort.month
        )
        cohort_size = list(cohorts.values()).count(cohort)
        active_count = distinct(group, "client_id")
        yield cohort, month_offset, cohort_size, active_count, safe_divide(
            active_count, cohort_size
        ), total(group, "spend")


def store_hourly_traffic(dataset):
    valid_lines = [
        x
        for x in _lines_with_non_null(dataset, "store_id")
        if x.hour in range(24) and x.minute in range(60)
    ]
    for key, group in group_by(valid_lines, "store_id hour"):
        opening, closing = map(
            _minutes, dataset.master("store", group[0])("opening closing")
        )
        out_of_hours_count = None
        if None not in (opening, closing):
            open_range = range(
                opening, closing if closing > opening else closing + 24 * 60
            )
            open_minutes = {minute % (24 * 60) for minute in open_range}
            out_of_hours_count = sum(
                60 * line.hour + line.minute not in open_minutes for line in group
            )
        yield *key, len(group), distinct(group, "transaction_id"), total(
            group, "spend"
        ), out_of_hours_count


def store_rolling_30d(dataset):
    for (store_id,), group in group_by(
        _lines_with_non_null(dataset, "store_id day"), "store_id"
    ):
        for day in set(non_null_values(group, "day")):
            window_lines = [line for line in group if 0 <= (day - line.day).days <= 30]
            counts = (
                distinct(window_lines, "client_id"),
                distinct(window_lines, "transaction_id"),
            )
            yield store_id, day, *counts, *sum_quantity_and_spend(window_lines)


def store_cross_shopping(dataset):
    for (primary_store,), clients in group_by(customers(dataset.lines), "store"):
        cross_store_lines = [
            line
            for row in clients
            for line in row.lines
            if line.store_id not in (None, primary_store)
        ]
        for (other_store,), group in group_by(
            cross_store_lines if primary_store is not None else [], "store_id"
        ):
            count = distinct(group, "client_id")
            yield primary_store, other_store, count, len(group), total(
                group, "spend"
            ), safe_divide(count, len(clients))


def basket_contents(dataset):
    for key, group in group_by(dataset.lines, "store_id transaction_id day"):
        product_ids = sorted(set(non_null_values(group, "product_id")))
        yield *key, len(group), *sum_quantity_and_spend(group), len(
            product_ids
        ), ",".join(map(str, product_ids))


def returns_matched_to_purchases(dataset):
    purchases = [
        line
        for line in _lines_with_non_null(dataset, "client_id product_id day")
        if line.quantity > 0
    ]
    for line in (line for line in dataset.lines if line.quantity < 0):
        candidates = [
            x
            for x in purchases
            if x("client_id product_id") == line("client_id product_id")
        ]
        prior_purchases = [x for x in candidates if line.day and x.day <= line.day]
        match = max(
            prior_purchases, key=lambda x: x("day transaction_id"), default=Row()
        )
        line_values = line(
            "transaction_id client_id product_id store_id day quantity spend"
        )
        yield *line_values, *match("transaction_id day"), match.day and (
            line.day - match.day
        ).days


def product_brand_history(dataset):
    for product_id, periods in _build_brand_periods(dataset).items():
        for version, (period, next_period) in enumerate(
            zip(periods, [*periods[1:], Row()]), 1
        ):
            yield product_id, version, *period(
                "brand dropped_at"
            ), next_period.dropped_at, version == len(periods)


def brand_sales_at_sale_time(dataset):
    periods = _build_brand_periods(dataset)

    def get_group_key(line):
        product_periods = periods[line.product_id]
        started_periods = [
            period for period in product_periods if period.dropped_at.date() <= line.day
        ] or product_periods[:1]
        return month(line.day), started_periods[-1].brand, product_periods[-1].brand

    lines = [line for line in dataset.lines if line.day and line.product_id in periods]
    return [
        (*key, len(group), *sum_quantity_and_spend(group))
        for key, group in group_by(lines, get_group_key)
    ]
