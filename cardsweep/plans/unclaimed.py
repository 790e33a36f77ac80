"""Unclaimed balances by where card holders last lived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.functions.money import MONEY_TYPE
from cardsweep.functions.text import normalized_code
from cardsweep.plans.card_detail import cards_with_currency
from cardsweep.sources.tables import Tables


def _region(col: Column) -> Column:
    return F.nullif(normalized_code(col), F.lit(""))


def unclaimed_balances_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances left on expired cards per month, currency, country and state, as unclaimed-property filings need them.

    The address is that of the holder's latest profile at expiry, or the
    card's own if there is none.  Profiles and cards are sorted together per
    card number and one running maximum finds each card's profile, so no pairs
    are formed.  Cards without a number or expiry time skip that step.
    """
    t = Tables(spark, source_dir)
    cards = cards_with_currency(t, None).select(
        F.col("card_proxy").alias("proxy"), F.col("expires_at").alias("at"), F.lit(True).alias("is_card"), "month_year",
        "currency", "breakage", "state", "country_code")
    profile = F.struct("changed_at", "record_id", "state", "country_code")
    profiles = t["profile_records"].where(F.col("proxy_number").isNotNull() & F.col("changed_at").isNotNull()).select(
        F.col("proxy_number").alias("proxy"), F.col("changed_at").alias("at"), F.lit(False).alias("is_card"),
        profile.alias("profile"))
    dated = F.col("proxy").isNotNull() & F.col("at").isNotNull()
    upto = Window.partitionBy("proxy").orderBy("at", "is_card").rowsBetween(Window.unboundedPreceding, 0)
    found = (cards.where(dated).unionByName(profiles, allowMissingColumns=True)
             .withColumn("profile", F.max("profile").over(upto)).where("is_card")
             .unionByName(cards.where(~dated), allowMissingColumns=True))
    registered = F.col("profile").isNotNull()
    return (found.groupBy(
        "month_year", "currency",
        _region(F.when(registered, F.col("profile.country_code")).otherwise(F.col("country_code"))).alias("country_code"),
        _region(F.when(registered, F.col("profile.state")).otherwise(F.col("state"))).alias("state"))
        .agg(F.count(F.lit(1)).alias("cards"), F.count_if(registered).alias("registered_cards"),
             F.sum("breakage").cast(MONEY_TYPE).alias("unclaimed")))
