"""Parties: companies and persons that are billed, served or author orders.

A party row carries a ``company`` struct, a ``person`` struct, or (dirty data)
both or neither. The profile merges them once, so the three roles an order
gives to parties (served, billed, author) all join the same projection and
Spark can reuse one shuffle of the party table for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.codes import CODES, Codes
from ordercash.functions.expressions import code_and_label
from ordercash.operators.attributes import order_docs
from ordercash.sources.tables import Tables


def party_profile(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Each party with kind, name, registration number, category label and person name.

    ``category`` is the default category when there is no company or it has no
    registration number (so such companies get it too); otherwise the
    "code - label" of its category, NULL when the id is NULL or unknown.
    """
    categories = t.dim("code_list").select(
        F.col("code_id").alias("category_id"), code_and_label(F.col("code"), F.col("label")).alias("category_label")
    )
    company, person = F.col("company"), F.col("person")
    base = t.party.select(
        "party_id",
        F.when(company.isNotNull(), F.lit("company")).when(person.isNotNull(), F.lit("person")).alias("kind"),
        F.coalesce(company["name"], person["name"]).alias("name"),
        company["siret"].alias("company_siret"),
        company["category_id"].alias("category_id"),
        person["name"].alias("person_name"),
    )
    return base.join(categories, "category_id", "left").select(
        "party_id",
        "kind",
        "name",
        F.coalesce(F.col("company_siret"), F.lit("")).alias("siret"),
        F.when(F.col("company_siret").isNull(), F.lit(codes.default_category))
        .otherwise(F.col("category_label"))
        .alias("category"),
        "person_name",
    )


def _role(profile: DataFrame, prefix: str, key: str) -> DataFrame:
    return profile.select(
        F.col("party_id").alias(key),
        F.col("category").alias(f"{prefix}_CAT"),
        F.col("siret").alias(f"{prefix}_SIRET"),
        F.col("name").alias(f"{prefix}_NOM"),
    )


def attach_parties(orders: DataFrame, t: Tables, codes: Codes = CODES) -> DataFrame:
    """Inner-join the served (CLIENT_) and billed (TIERS_) party columns and SUBRO to orders.

    ``orders`` needs ``served_id`` and ``billed_id``; orders whose either party
    is missing are dropped.
    """
    profile = party_profile(t, codes)
    subro = F.when(F.col("billed_id") != F.col("served_id"), F.lit("Oui")).otherwise(F.lit("Non"))
    return (
        orders.join(_role(profile, "CLIENT", "served_id"), "served_id")
        .join(_role(profile, "TIERS", "billed_id"), "billed_id")
        .withColumn("SUBRO", subro)
    )


def resolve_parties(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Served and billed party columns of every order whose two parties exist."""
    orders = order_docs(t, codes).select("order_id", "billed_id", "served_id")
    return attach_parties(orders, t, codes).select(
        "order_id", "CLIENT_CAT", "CLIENT_SIRET", "CLIENT_NOM", "SUBRO", "TIERS_CAT", "TIERS_SIRET", "TIERS_NOM"
    )


def author_names(t: Tables, codes: Codes = CODES) -> DataFrame:
    """(author_id, AUTEUR): the person name of a party; NULL for companies."""
    return party_profile(t, codes).select(F.col("party_id").alias("author_id"), F.col("person_name").alias("AUTEUR"))


def orders_with_known_parties(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Orders whose main product and both parties exist, with the product code."""
    products = t.dim("product").select(F.col("product_id"), F.col("code").alias("product_code"))
    parties = t.party.select("party_id")
    return (
        order_docs(t, codes)
        .select("order_id", "product_id", "billed_id", "served_id")
        .join(products, "product_id")
        .join(parties.withColumnRenamed("party_id", "billed_id"), "billed_id", "left_semi")
        .join(parties.withColumnRenamed("party_id", "served_id"), "served_id", "left_semi")
        .select("order_id", "product_code", "billed_id", "served_id")
    )
