"""Graph analytics on postings, with edges directed from the debit to the credit account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import date_literal
from tallyhouse.ledger.accounts import get_customer_accounts
from tallyhouse.operators import graph
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.scratch import materialize


def build_payment_edges(postings: DataFrame) -> DataFrame:
    """Return one (``src``, ``dst``, ``day``) edge per posting, excluding self-loops."""
    edges = postings.select("debet_account_rk", "credit_account_rk", "oper_date")
    return edges.toDF("src", "dst", "day").where("src != dst")


def find_circular_flows(postings: DataFrame) -> DataFrame:
    """Find same-day payment cycles of three accounts, with their posting counts."""
    edges = (
        build_payment_edges(postings)
        .groupBy("day", "src", "dst")
        .agg(count("*").alias("weight"))
    )
    cycles = graph.directed_triangles(edges, within="day")
    return cycles.toDF("oper_date", "account_a", "account_b", "account_c", "postings")


def compute_pagerank(
    postings: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count."""
    edges = (
        build_payment_edges(postings)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return graph.page_rank(edges, damping, iterations).withColumnRenamed(
        "node", "account_rk"
    )


def find_customer_components(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label each customer account with the minimum key and size of its connected component."""
    customers = materialize(get_customer_accounts(accounts))
    components = graph.connected_components(
        _filter_edges_by_accounts(build_payment_edges(postings), customers)
    )
    components = components.withColumnRenamed("node", "account_rk")
    component_stats = components.groupBy("component").agg(
        F.min("account_rk").alias("group_rk"), count("*").alias("group_size")
    )
    isolated = customers.join(components, "account_rk", "anti").selectExpr(
        "account_rk", "account_rk AS group_rk", "1L AS group_size"
    )
    return (
        salted_join(components, component_stats, ["component"], "inner")
        .drop("component")
        .unionByName(isolated)
    )


def trace_loan_funds(
    postings: DataFrame, accounts: DataFrame, deals: DataFrame, since: date
) -> DataFrame:
    """Find the earliest date that loans disbursed since a day could reach each customer account."""
    customers = materialize(get_customer_accounts(accounts))
    borrowers = (
        deals.where(col("deal_start_date") >= date_literal(since))
        .groupBy("account_rk")
        .agg(F.min("deal_start_date").alias("paid_out_on"))
        .join(customers, "account_rk", "semi")
    )
    edges = _filter_edges_by_accounts(
        build_payment_edges(postings.where("debet_amount > 0")), customers
    ).distinct()
    return (
        graph.earliest_arrivals(edges, borrowers.toDF("node", "day"))
        .toDF("account_rk", "reached_on")
        .join(borrowers, "account_rk", "left")
        .selectExpr(
            "account_rk", "reached_on", "paid_out_on IS NOT NULL AS is_borrower"
        )
    )


def _filter_edges_by_accounts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    filtered = edges
    for endpoint in ("src", "dst"):
        filtered = salted_join(
            filtered,
            accounts.toDF(endpoint),
            [endpoint],
            "semi",
            hot=HotKeys.find(edges, [endpoint]),
        )
    return filtered
