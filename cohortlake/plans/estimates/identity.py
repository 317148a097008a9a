"""Identity resolution across accounts, so that repeat registrations don't inflate new-customer counts."""

from pyspark.sql import DataFrame

from cohortlake.catalog import CUSTOMERS
from cohortlake.functions.expressions import aliased_columns
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import lookup_join
from cohortlake.plans.model.tables import Model
from cohortlake.sources.scratch import materialize

IDENTIFIERS = ("prospect_key", "email")


def build_identity_clusters(model: Model) -> DataFrame:
    """Cluster customers by shared identifiers, returning each customer's cluster and its earliest registrant."""
    customers = materialize(
        model.rows(CUSTOMERS, "customer_id", "signup_timestamp", *IDENTIFIERS),
        "customers",
    )
    identifiers = customers.selectExpr(
        "customer_id",
        f"posexplode(array({', '.join(IDENTIFIERS)})) AS (kind, identifier)",
    )
    identifiers = identifiers.filter("identifier IS NOT NULL")

    # Link customers that share an identifier to their minimum customer_id to avoid generating all pairs.
    identifier_stats = identifiers.groupBy("kind", "identifier").agg(
        *aliased_columns(anchor="min(customer_id)", holders="count(*)")
    )
    edges = lookup_join(
        identifiers, identifier_stats.filter("holders > 1"), "kind", "identifier"
    ).select("customer_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    members = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "signup_timestamp",
        "coalesce(component, customer_id) AS cluster_id",
    )
    clusters = members.groupBy("cluster_id").agg(
        *aliased_columns(
            size="count(*)",
            first="min(struct(signup_timestamp IS NULL, signup_timestamp, customer_id)).customer_id",
        )
    )
    return lookup_join(members, clusters.filter("size > 1"), "cluster_id").selectExpr(
        "customer_id",
        "cluster_id",
        "coalesce(size, 1) AS cluster_size",
        "coalesce(first, customer_id) AS first_customer_id",
        "first_customer_id != customer_id AS is_repeat_registration",
    )
