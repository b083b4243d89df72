import math
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

from tests.by_hand.books import (
    SALES_COLUMNS,
    ASCII_WHITESPACE,
    cleaned,
    parse_date_with_format,
    distinct,
    min_max,
    group_by,
    integer,
    non_null_values,
    month,
    number,
    safe_divide,
    total,
    typed,
)

_ENTITIES = ("client", "product", "store")
_SALE = "transaction_id client_id day hour minute product_id quantity spend store_id corrected"
_HOUR = timedelta(hours=1)


def _first_matching_condition(conditions):
    return next((name for name, applies in conditions.items() if applies), None)


def type_drift_by_drop(dataset):
    numeric_columns = {
        "transactions": [name for name in SALES_COLUMNS if name != "date"],
        "clients": ["id", "account_id"],
        "stores": ["id", "latitude", "longitude"],
        "products": ["id"],
    }

    def parse_value(column, text):
        if column in ("quantity", "spend", "latitude", "longitude"):
            return number(text)
        return integer(text, 32 if column in ("hour", "minute") else 64)

    for table, columns in numeric_columns.items():
        for (drop_id,), group in group_by(dataset.raw[table], "drop_id"):
            for column in columns:
                non_blank = [
                    text
                    for text in non_null_values(group, column)
                    if text.strip(ASCII_WHITESPACE)
                ]
                if unparseable := [
                    text for text in non_blank if parse_value(column, text) is None
                ]:
                    counts = (len(group), len(group) - len(non_blank), len(unparseable))
                    yield f"raw_{table}", drop_id, column, *counts, min(
                        unparseable
                    ), unparseable == non_blank


def date_format_census(dataset):
    rows = map(typed, dataset.raw["transactions"])
    for key, group in group_by(
        rows, lambda row: (month(row.dropped_at), parse_date_with_format(row.date)[0])
    ):
        yield *key, len(group), distinct(group, "drop_id"), *min_max(group, "day")


def sign_correction_audit(dataset):
    for key, group in group_by(
        dataset.lines, lambda line: (line.store_id, month(line.day))
    ):
        raw_spends = [line.raw_spend for line in group if line.corrected]
        sign_counts = (
            sum(s < 0 for s in raw_spends),
            sum(s > 0 for s in raw_spends),
            raw_spends.count(0),
        )
        yield *key, len(group), *sign_counts, total(group, "raw_spend"), total(
            group, "spend"
        )


def redelivered_drops(dataset):
    drops = [
        (
            min(non_null_values(group, "dropped_at")),
            drop_id,
            Counter(row(" ".join(SALES_COLUMNS)) for row in group),
        )
        for (drop_id,), group in group_by(dataset.raw["transactions"], "drop_id")
    ]
    for _, drop_id, row_counts in drops:
        _, original_drop_id = min(
            other[:2] for other in drops if other[2] == row_counts
        )
        if original_drop_id != drop_id:
            yield drop_id, original_drop_id, row_counts.total()


def drop_arrival_gaps(dataset):
    def get_arrival_hour(row):
        return row.dropped_at.replace(minute=0, second=0, microsecond=0)

    rows_by_hour = dict(group_by(dataset.raw["transactions"], get_arrival_hour))
    for previous_hour, next_hour in pairwise(sorted(rows_by_hour)):
        if missing_hours := (next_hour - previous_hour) // _HOUR - 1:
            backlog = rows_by_hour[next_hour]
            yield previous_hour + _HOUR, next_hour, missing_hours, len(
                backlog
            ), distinct(backlog, "drop_id")


def store_type_variants(dataset):
    for key, group in group_by(
        dataset.records["stores"], lambda row: (row.raw.type, row.type)
    ):
        is_accepted = (
            None
            if key[1] is None
            else key[1]
            in (
                "express",
                "hyper",
                "super",
                "supermarket",
            )
        )
        yield *key, is_accepted, len(group), distinct(group, "key"), *min_max(
            group, "dropped_at"
        )


def duplicate_keys(dataset):
    compared_columns = {
        "clients": "name job email account_id",
        "stores": "latlng opening closing type latitude longitude",
        "products": "ean brand description",
        "transactions": "client_id store_id day",
    }
    tables = {
        **dataset.records,
        "transactions": [x.but(key=x.transaction_id) for x in dataset.lines],
    }
    for table, columns in compared_columns.items():
        for (key,), group in group_by(tables[table], "key"):
            if len(group) > 1:
                yield f"bronze_{table}", key, len(group), len(group_by(group, columns))


def orphan_keys(dataset):
    for entity in _ENTITIES:
        for (key,), group in group_by(dataset.lines, f"{entity}_id"):
            if key is not None and not dataset.master(entity, group[0]).raw:
                yield f"{entity}_id", key, len(group), total(group, "spend"), *min_max(
                    group, "day"
                )


def line_violations(dataset):
    required_columns = (
        "client_id transaction_date hour minute product_id spend store_id".split()
    )
    range_rules = {
        "valid_date_range:transaction_date": (date(2020, 1, 1), date(2026, 4, 16)),
        "within_bounds:hour": (0, 23),
        "within_bounds:minute": (0, 59),
    }
    for line in (line.but(transaction_date=line.day) for line in dataset.lines):
        violations = [
            f"not_null:{name}"
            for name in required_columns
            if getattr(line, name) is None
        ]
        for rule, (low, high) in range_rules.items():
            value = getattr(line, rule.partition(":")[2])
            violations += (
                [rule] if value is not None and not low <= value <= high else []
            )
        if violations:
            yield *line(_SALE), line.drop_id, ",".join(sorted(violations))


def late_master_records(dataset):
    for entity in _ENTITIES:
        for (key,), (first_record, *_) in group_by(
            dataset.records[f"{entity}s"], "key"
        ):
            line_arrivals = [
                x.dropped_at for x in dataset.lines if getattr(x, f"{entity}_id") == key
            ]
            if early_arrivals := [
                time for time in line_arrivals if time < first_record.dropped_at
            ]:
                yield f"{entity}_id", key, first_record.dropped_at, min(
                    early_arrivals
                ), len(early_arrivals)


def drop_overlaps(dataset):
    duplicates = []
    for _, group in group_by(dataset.lines, _SALE):
        _, first_drop_id = min(line("dropped_at drop_id") for line in group)
        duplicates += [
            line.but(first=first_drop_id)
            for line in group
            if line.drop_id != first_drop_id
        ]
    return [
        (*key, len(group), total(group, "spend"))
        for key, group in group_by(duplicates, "drop_id first")
    ]


def late_arrival_profile(dataset):
    max_delay_days = {
        "before_sale": -1,
        "same_day": 0,
        "next_day": 1,
        "within_7d": 7,
        "within_30d": 30,
    }

    def get_delay_bucket(line):
        if line.day is None:
            return "undated"
        delay = (line.dropped_at.date() - line.day).days
        return (
            _first_matching_condition(
                {name: delay <= days for name, days in max_delay_days.items()}
            )
            or "later"
        )

    for arrival_month, lines in group_by(
        dataset.lines, lambda line: month(line.dropped_at)
    ):
        for bucket, group in group_by(lines, get_delay_bucket):
            yield arrival_month, bucket, len(group), total(group, "spend"), safe_divide(
                len(group), len(lines)
            )


def barcode_audit(dataset):
    products = dataset.current["products"].values()
    barcode_counts = Counter((product.ean or "").strip(" ") for product in products)
    for product in products:
        barcode = (product.ean or "").strip(" ")
        digits = [int(char) for char in barcode if char.isdigit()]
        problems = {
            "missing": not barcode,
            "exponent_form": re.fullmatch(r"[\d.,]+[eE]\+?\d+", barcode),
            "not_digits": len(digits) != len(barcode),
            "wrong_length": len(barcode) != 13,
            "wrong_check_digit": (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10,
            "shared": barcode_counts[barcode] > 1,
            "padded": barcode != product.ean,
        }
        if problem := _first_matching_condition(problems):
            yield product.key, product.ean, problem, (
                barcode_counts[barcode] if barcode else None
            )


def store_location_audit(dataset):
    def to_unit_vector(latitude, longitude):
        if None in (latitude, longitude) or latitude == longitude == 0:
            return None
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        vector = (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )
        return vector if abs(latitude) <= 90 and abs(longitude) <= 180 else None

    for store in dataset.current["stores"].values():
        coordinates = store("latitude longitude")
        store_vector = to_unit_vector(*coordinates)
        latlng_vector = to_unit_vector(*map(number, f"{store.latlng},".split(",")[:2]))
        distance_km = (
            store_vector
            and latlng_vector
            and round(
                2 * 6371 * math.asin(math.dist(store_vector, latlng_vector) / 2), 3
            )
        )
        problems = {
            "missing": None in coordinates,
            "placeholder": coordinates == (0, 0),
            "out_of_range": not store_vector,
            "contradicts_latlng": distance_km and distance_km > 1,
        }
        if problem := _first_matching_condition(problems):
            yield store.key, *coordinates, store.latlng, problem, distance_km


def type_drift_repair(dataset):
    def repair_row(raw):
        row, repairs = typed(raw), {}
        for column in ("quantity", "spend"):
            repairs[column] = number((getattr(raw, column) or "").replace(",", "."))
        for entity in ("transaction", *_ENTITIES):
            text = (getattr(raw, f"{entity}_id") or "").strip(ASCII_WHITESPACE)
            value = integer(
                re.fullmatch(r"(?s)(?:[A-Za-z]+-?)?(.*?)(?:\.0+)?", text)[1]
            )
            if entity == "transaction" or value in dataset.current[f"{entity}s"]:
                repairs[f"{entity}_id"] = value
        repairs = {
            c: v
            for c, v in repairs.items()
            if v is not None and getattr(row, c) is None
        }
        return row.but(
            **repairs, mended=",".join(sorted(repairs)), was_rejected=not cleaned([row])
        )

    lines = cleaned(map(repair_row, dataset.raw["transactions"]))
    return [line(f"{_SALE} drop_id mended was_rejected") for line in lines]
