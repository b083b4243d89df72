from collections import Counter

from tests.by_hand.books import (
    customers,
    distinct,
    min_max,
    group_by,
    mean,
    month,
    safe_divide,
    round_half_up,
    total,
    sum_quantity_and_spend,
    compute_trend,
)


def _lines_with_master_records(dataset, *entities):
    return [
        line
        for line in dataset.lines
        if all(dataset.master(e, line).raw for e in entities)
    ]


def _build_baskets(lines, key="store_id transaction_id day"):
    def build_basket(group):
        size, value = sum_quantity_and_spend(group)
        return group[0].but(size=size, value=value, items=distinct(group, "product_id"))

    return [build_basket(group) for _, group in group_by(lines, key)]


def product_sales_by_day(dataset):
    for key, group in group_by(
        _lines_with_master_records(dataset, "product", "store"), "day brand type"
    ):
        yield *key, distinct(group, "transaction_id"), *sum_quantity_and_spend(
            group
        ), distinct(group, "client_id")


def store_revenue(dataset):
    for _, group in group_by(_lines_with_master_records(dataset, "store"), "store_id"):
        client_count, (quantity, revenue) = distinct(
            group, "client_id"
        ), sum_quantity_and_spend(group)
        metrics = (
            revenue,
            mean(group, "spend"),
            quantity,
            safe_divide(revenue, client_count),
        )
        store_details = dataset.master("store", group[0])("key type latitude longitude")
        yield *store_details, distinct(group, "transaction_id"), client_count, *metrics


def top_client_baskets(dataset):
    lines = _lines_with_master_records(dataset, "client", "store")
    baskets = _build_baskets(lines, "client_id transaction_id store_id day")
    for (_, store_type), group in group_by(baskets, "client_id type"):
        if (count := distinct(group, "transaction_id")) >= 2:
            value_metrics = (mean(group, "value"), min_max(group, "value")[1])
            client_details = dataset.master("client", group[0])("key name job")
            yield *client_details, store_type, count, mean(
                group, "size"
            ), *value_metrics, mean(group, "items")


def rfm_by_store_type(dataset):
    for key, group in group_by(customers(dataset.lines), "segment type status"):
        yield *key, len(group), *(
            mean(group, name) for name in ("frequency", "value", "recency", "loyalty")
        )


def sales_subtotals(dataset):
    def add_cube_key(line, grouping_id):
        dimensions = zip((month(line.day), line.type, line.brand), (4, 2, 1))
        return line.but(
            cell=(
                grouping_id,
                *(None if grouping_id & bit else value for value, bit in dimensions),
            )
        )

    cube_rows = [
        add_cube_key(line, grouping_id)
        for line in dataset.lines
        for grouping_id in range(8)
    ]
    for (key,), group in group_by(cube_rows, "cell"):
        yield *key, distinct(group, "transaction_id"), distinct(
            group, "client_id"
        ), *sum_quantity_and_spend(group)


def top_stores_by_clients(dataset):
    rows = []
    for (store_id,), group in group_by(dataset.lines, "store_id"):
        client_count = distinct(group, "client_id")
        transaction_count = distinct(group, "transaction_id")
        averages = (
            round_half_up(mean(group, "quantity")),
            round_half_up(safe_divide(transaction_count, client_count)),
        )
        store_details = dataset.master("store", group[0])(
            "type latitude longitude opening closing"
        )
        rows.append(
            (
                store_id,
                client_count,
                transaction_count,
                total(group, "quantity"),
                *averages,
                *store_details,
            )
        )
    return sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0]))[:10]


def customer_distributions(dataset):
    dimensions = ("rfm_segment", "customer_status", "primary_store_type")
    dimension_values = (
        pair
        for row in customers(dataset.lines)
        for pair in zip(dimensions, row("segment status type"))
    )
    return [(*pair, count) for pair, count in Counter(dimension_values).items()]


def basket_summary_by_store_type(dataset):
    store_summaries = [
        group[0].but(
            size=round_half_up(mean(group, "size")),
            items=round_half_up(mean(group, "items")),
            n=len(group),
        )
        for _, group in group_by(_build_baskets(dataset.lines), "store_id")
    ]
    for key, group in group_by(store_summaries, "type"):
        yield *key, mean(group, "size"), mean(group, "items"), total(group, "n")


def trend_distribution(dataset):
    return Counter(trend.direction for trend in dataset.trends()).items()


def brand_trend_by_store_type(dataset):
    for key, group in group_by(dataset.trends(), "brand type"):
        sales = [total(group, name) for name in ("s30", "s60", "s90")]
        direction_counts = Counter(trend.direction for trend in group)
        counts = (distinct(group, "product_id"), distinct(group, "store_id"))
        yield *key, *sales, *compute_trend(*sales[:2]), *counts, direction_counts[
            "Increasing"
        ], direction_counts["Decreasing"]


def reorder_candidates(dataset):
    candidates = [
        trend
        for trend in dataset.trends()
        if trend.s30 > 0 and trend.direction != "Decreasing"
    ]
    for _, group in group_by(
        [t for t in candidates if None not in t("store_id product_id")], "store_id"
    ):
        for rank, trend in enumerate(
            sorted(group, key=lambda t: (-t.s30, t.product_id))[:10], 1
        ):
            velocity_metrics = (
                trend.s30,
                round_half_up(trend.s30 / 30, 4),
                trend.direction,
            )
            product = dataset.master("product", trend)
            yield *trend("store_id product_id"), rank, *velocity_metrics, *product(
                "brand ean"
            )
