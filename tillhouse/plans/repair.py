"""Repair format drift in sales drops and replay them into the stored bronze table."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tillhouse.operators.cleaning import clean_transactions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.repairs import has_unparseable_value, repaired
from tillhouse.plans.intake import quarantine_reason
from tillhouse.session import materialize, materialize_all
from tillhouse.sources.dictionary import BRONZE_TRANSACTIONS, QUARANTINE
from tillhouse.sources.feeds import TRANSACTIONS
from tillhouse.sources.warehouse import TableSpec, Warehouse

REPAIRED_TRANSACTIONS = replace(
    BRONZE_TRANSACTIONS,
    columns={
        **BRONZE_TRANSACTIONS.columns,
        "repaired_columns": "The columns whose values were repaired, joined by commas.",
        "was_rejected": "Whether the line was in the quarantine before its repair.",
    },
)


def repair_lines(
    warehouse: Warehouse, records: DataFrame, master_records: Mapping[str, DataFrame]
) -> DataFrame:
    """Rewrite the bronze and quarantine rows of the drops in ``records`` and read the lines back.

    Sales lines have no key, so each drop is replaced in full and must be supplied in full. Other
    drops are unchanged, and reruns are idempotent. Lines are committed before the quarantine, so a
    failure between the commits loses no data. Records that are still rejected keep their raw text.

    Only records with an unparseable value or a rejection reason are staged in scratch storage.
    """
    needs_repair = has_unparseable_value() | quarantine_reason(TRANSACTIONS).isNotNull()
    candidates_df, drop_ids_df = materialize_all(
        suspects=records.where(needs_repair), drops=records.select("drop_id").distinct()
    )
    pre_repair_columns = {
        "delivered": struct(*records.drop("is_malformed", "absent_columns").columns),
        "was_rejected": quarantine_reason(TRANSACTIONS).isNotNull(),
    }
    flagged_df = (
        repaired(candidates_df.withColumns(pre_repair_columns), master_records)
        .withColumn("reason", quarantine_reason(TRANSACTIONS))
        .withColumn("delivered", when(isnotnull("reason"), col("delivered")))
        .drop("record")
    )
    flagged_df = materialize(flagged_df, "repaired", partition_by=["reason"])

    def replace_drops(spec: TableSpec, new_df: DataFrame, defaults: dict) -> None:
        def replace_rows(existing_df: DataFrame) -> DataFrame:
            missing_columns = {
                c: lit(value)
                for c, value in defaults.items()
                if c not in existing_df.columns
            }
            unaffected_df = lookup_join(
                existing_df, drop_ids_df, "drop_id", how="left_anti"
            ).withColumns(missing_columns)
            return spec.described(
                unaffected_df.unionByName(new_df, allowMissingColumns=True)
            )

        warehouse.table(spec).rewrite(replace_rows)
        warehouse.register(spec)

    repair_defaults = {"repaired_columns": "", "was_rejected": False}
    unchanged_df = records.where(~needs_repair).withColumns(
        {c: lit(v) for c, v in repair_defaults.items()}
    )
    valid_df = unchanged_df.unionByName(
        flagged_df.where(isnull("reason")), allowMissingColumns=True
    )
    replace_drops(REPAIRED_TRANSACTIONS, clean_transactions(valid_df), repair_defaults)
    rejected_df = flagged_df.where(isnotnull("reason")).select("delivered.*", "reason")
    replace_drops(QUARANTINE[TRANSACTIONS], rejected_df, {})
    return warehouse.read(REPAIRED_TRANSACTIONS)
