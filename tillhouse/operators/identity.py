"""Identity resolution: group client ids that belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def _links(clients: DataFrame, match_key: str) -> DataFrame:
    """Link clients sharing a ``match_key`` to their lowest id: one edge per client, not per pair."""
    client_keys = clients.select("client_id", match_key).dropna()
    shared_keys = (
        client_keys.groupBy(match_key)
        .agg(F.min("client_id").alias("first_holder"), count("*").alias("holders"))
        .where("holders > 1")
    )
    return lookup_join(client_keys, shared_keys, match_key, how="inner").select(
        "client_id", "first_holder"
    )


def resolve_identities(clients: DataFrame) -> DataFrame:
    """Group current clients that are transitively linked by card number or email address.

    Email matching is case-insensitive. Placeholders without an ``@``, such as ``none``, are ignored.
    """
    normalized_email = when(col("email").contains("@"), lower("email")).alias("address")
    clients = materialize(
        clients.select("client_id", "account_id", normalized_email), "identities"
    )
    components = connected_components(
        _links(clients, "account_id").union(_links(clients, "address"))
    )
    members = clients.join(components, col("client_id") == col("node"), "left").select(
        "client_id", coalesce("root", "client_id").alias("group_id")
    )
    non_root_counts = components.groupBy(col("root").alias("group_id")).count()
    return lookup_join(members, non_root_counts, "group_id").select(
        "client_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )
