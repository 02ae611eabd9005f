"""Group customer accounts into firms."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import fold_case_and_spaces, qualified_id
from starmart.linkage.components import connected_components
from starmart.operators.columns import drop_nulls, union_with_label
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import leader
from starmart.operators.summary import measure_aggregates
from starmart.runtime.scratch import materialize


def link_customers(customers_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Assign each account a `firm_id` (the smallest `source:id` in its firm) and a `firm_size`.

    Two accounts are linked when they share a city and either a company or a contact, ignoring
    case and spacing. A firm is a connected component of these links.

    To avoid pairwise comparisons, accounts with the same match key are represented by their
    smallest account id, and only accounts that bridge two groups become edges of the graph.
    """
    by_source = {
        source: _prepare_accounts(source, df)
        for source, df in customers_by_source.items()
    }
    accounts = materialize(union_with_label(by_source, "source"))
    representatives = {
        key: _group_representatives(accounts, key) for key in ("company", "contact")
    }
    grouped = materialize(lookup_join(accounts, representatives).drop(*representatives))

    roots = connected_components(grouped.select("company_head", "contact_head"))
    with_nodes = grouped.withColumn(
        "node", F.least("account", "company_head", "contact_head")
    )
    firms = lookup_join(with_nodes, {"node": roots}).withColumn(
        "firm_id", F.coalesce("root", "node")
    )
    sizes = firms.groupBy("firm_id").agg(F.count("*").alias("firm_size"))
    with_sizes = lookup_join(
        firms, {"firm_id": sizes.filter(F.col("firm_size") > 1)}
    ).fillna({"firm_size": 1})
    return with_sizes.select("source", "customer_id", "firm_id", "firm_size")


def _prepare_accounts(source: str, customers: DataFrame) -> DataFrame:
    def build_match_key(name_col: str) -> Column:
        # Normalised text never contains consecutive spaces, so two spaces are a safe delimiter.
        city = fold_case_and_spaces(F.col("city"))
        return F.concat(city, F.lit("  "), fold_case_and_spaces(F.col(name_col)))

    return customers.select(
        F.col("customer_id").cast("string"),
        qualified_id(F.lit(source), F.col("customer_id")).alias("account"),
        build_match_key("company_name").alias("company"),
        build_match_key("contact_name").alias("contact"),
    )


def _group_representatives(accounts: DataFrame, key_col: str) -> DataFrame:
    """Return the smallest account id for each `key_col` value shared by multiple accounts."""
    groups = drop_nulls(accounts, [key_col]).groupBy(key_col)
    representatives = groups.agg(
        F.min("account").alias(f"{key_col}_head"), F.count("*").alias("accounts")
    )
    return representatives.filter(F.col("accounts") > 1).drop("accounts")


def firm_revenue(firms: DataFrame, account_revenue: DataFrame) -> DataFrame:
    """Aggregate the customer sales report by firm, naming each after its top-revenue account."""
    accounts = firms.join(account_revenue, ["source", "customer_id"])
    return accounts.groupBy("firm_id", "firm_size").agg(
        leader("company_name")["name"].alias("company_name"),
        *measure_aggregates(account_revenue),
    )
