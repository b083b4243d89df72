import statistics

from tests.by_hand.books import (
    AS_OF,
    Row,
    customers,
    distinct,
    min_max,
    group_by,
    non_null_values,
    mean,
    number,
    build_customer_profile,
    safe_divide,
    total,
    typed,
)


def _get_raw_master_record(dataset, entity, row):
    return dataset.master(entity, row).raw or Row()


def _lines(dataset):
    return [
        row.but(
            day=row.day if str(row.day) == row.date else None,
            type=_get_raw_master_record(dataset, "store", row).type,
        )
        for row in map(typed, dataset.raw["transactions"])
    ]


def _segment(r, f, m):
    rules = {
        "Champion": min(r, f, m) >= 4,
        "Loyal Customer": min(r, f, m) >= 3,
        "At Risk": r >= 4 and f <= 2,
        "Hibernating": r <= 2 and f >= 3,
        "Lost": r <= 2 and f <= 2,
        "Need Attention": r >= 3 and f <= 2,
        "About to Sleep": r <= 3 and f >= 3,
    }
    return next(
        (name for name, applies in rules.items() if applies), "Potential Loyalist"
    )


def _build_customer_profiles(dataset):
    for _, group in group_by(_lines(dataset), "client_id"):
        frequency = len(non_null_values(group, "transaction_id"))
        value = total(group, "quantity")
        yield build_customer_profile(
            group, AS_OF, frequency, value, (100, 50, 25, 10), _segment
        )


def _get_store_details(dataset, line):
    raw = _get_raw_master_record(dataset, "store", line)
    return (
        line.store_id,
        raw.type,
        *map(number, raw("latitude longitude")),
        *raw("opening closing"),
    )


def legacy_silver_customer(dataset):
    for row in _build_customer_profiles(dataset):
        yield (
            row.client_id,
            *_get_raw_master_record(dataset, "client", row)("name job email"),
            dataset.master("client", row).account_id,
            *row("recency frequency value"),
            *row.scores,
            *row("segment status stage"),
            row.frequency > 1,
            *row.dates,
            mean(row.lines, "quantity"),
            *row("store type count loyalty"),
            None if row.client_id is None else row.frequency,
        )


def legacy_basket_analysis(dataset):
    for _, lines in group_by(_lines(dataset), "store_id"):
        baskets = [
            group[0].but(
                size=total(group, "quantity"),
                items=len(non_null_values(group, "product_id")),
            )
            for _, group in group_by(lines, "transaction_id day")
        ]
        sizes = non_null_values(baskets, "size")
        avg_items = mean(baskets, "items")
        size_stddev = statistics.stdev(sizes) if len(sizes) > 1 else None
        metrics = (
            mean(baskets, "size"),
            avg_items,
            size_stddev,
            *min_max(baskets, "size"),
        )
        yield *_get_store_details(dataset, lines[0]), *metrics, len(
            non_null_values(baskets, "transaction_id")
        ), avg_items


def legacy_store_clients(dataset):
    for _, group in group_by(_lines(dataset), "store_id"):
        client_count = distinct(group, "client_id")
        line_count = len(non_null_values(group, "transaction_id"))
        quantity_metrics = (total(group, "quantity"), mean(group, "quantity"))
        yield *_get_store_details(
            dataset, group[0]
        ), client_count, line_count, *quantity_metrics, safe_divide(
            line_count, client_count
        )


def migration_customer_diff(dataset):
    legacy, current = (
        {row.client_id: row for row in profiles}
        for profiles in (_build_customer_profiles(dataset), customers(dataset.lines))
    )
    absent = Row(segment="absent")
    pairs = [
        (legacy.get(key, absent), current.get(key, absent))
        for key in (legacy | current).keys() - {None}
    ]
    for key, group in group_by(pairs, lambda pair: (pair[0].segment, pair[1].segment)):
        matched_pairs = [] if "absent" in key else group
        change_counts = (
            sum(old(name) != new(name) for old, new in matched_pairs)
            for name in ("status", "store")
        )
        yield *key, len(group), *change_counts
