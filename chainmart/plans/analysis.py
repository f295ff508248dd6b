"""Analyst jobs: fetch coverage, gas fees, the network of transfers and wallet behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart.operators import behaviour as B
from chainmart.operators import circles
from chainmart.operators import coverage as C
from chainmart.operators import gas as G
from chainmart.operators import influence, partners
from chainmart.operators import tracing as T
from chainmart.plans import inputs as I
from chainmart.plans.marts import wallet_activity_mart
from chainmart.session import new_output_dir
from chainmart.sources.explorer import with_envelope
from chainmart.sources.warehouse import write_table


def fetch_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Block ranges per wallet and action that no reply covered, to be refetched."""
    ranges = C.reply_ranges(with_envelope(I.responses(spark, base)))
    return C.coverage_gaps(write_table(ranges, f"{new_output_dir(spark, 'fetch_coverage_gaps')}/ranges"))


def gas_fee_report(spark: SparkSession, base: str) -> DataFrame:
    """Gas fees per sender and month, with the part lost on failed transactions."""
    totals = G.gas_price_totals(I.stg_transactions(spark, base))
    return G.gas_fee_report(write_table(totals, f"{new_output_dir(spark, 'gas_fee_report')}/price_totals"))


def trace_funds(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Addresses reached by funds of ``source`` (default: the busiest sender)."""
    moves = write_table(T.transfers(I.stg_transactions(spark, base)), f"{new_output_dir(spark, 'trace_funds')}/transfers")
    return T.trace_funds(moves, source.lower() if source else T.busiest_sender(moves))


def address_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every address with its place in the transfer network as a score."""
    links = influence.links(T.payments(I.stg_transactions(spark, base)))
    return influence.address_influence(write_table(links, f"{new_output_dir(spark, 'address_influence')}/links"))


def circular_transfers(spark: SparkSession, base: str, days: int = 7, min_share: float = 0.5) -> DataFrame:
    """Money that comes back to its sender within days through one or two others."""
    moves = write_table(T.transfers(I.stg_transactions(spark, base)), f"{new_output_dir(spark, 'circular_transfers')}/transfers")
    return circles.circular_transfers(moves, days, min_share)


def related_wallets(spark: SparkSession, base: str, min_shared: int = 3, min_similarity: float = 0.2) -> DataFrame:
    """Pairs of wallets that deal with largely the same counterparties."""
    known = write_table(partners.wallet_partners(I.stg_transactions(spark, base)), f"{new_output_dir(spark, 'related_wallets')}/partners")
    return partners.related_wallets(known, min_shared, min_similarity)


def wallet_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly retention of wallets by the week of their first transaction."""
    return B.wallet_retention(I.stg_transactions(spark, base))


def wallet_segments(spark: SparkSession, base: str) -> DataFrame:
    """Active wallets grouped into five segments of similar activity."""
    return B.wallet_segments(wallet_activity_mart(spark, base))
