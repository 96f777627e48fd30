"""Products, their families and their main theme.

Products and families are reference tables of bounded size, so these joins are
broadcast; ``classify_products`` stays small enough to broadcast into the
order report, where one product may carry a tenth of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.sources.tables import Tables

CLASS_COLUMNS = ("CODE_FAMILLE", "LIB_FAMILLE", "CODE_SS_FAM", "LIB_SS_FAMILLE")


def family_links(t: Tables) -> DataFrame:
    """One row per element of ``family_ids`` (repeats kept); one NULL row for a NULL or empty list."""
    return t.product.select("product_id", F.explode_outer("family_ids").alias("family_id"))


def product_family_links(t: Tables) -> DataFrame:
    """Products through their family links, with the linked family's code and label."""
    families = t.dim("family").select(
        "family_id", F.col("code").alias("family_code"), F.col("label").alias("family_label")
    )
    return family_links(t).join(families, "family_id", "left").select(
        "product_id", "family_id", "family_code", "family_label"
    )


def family_with_parent(t: Tables) -> DataFrame:
    """Each family with its parent's code and label, one step up."""
    parents = t.dim("family").select(
        F.col("family_id").alias("parent_id"), F.col("code").alias("parent_code"), F.col("label").alias("parent_label")
    )
    return t.family.join(parents, "parent_id", "left").select(
        "family_id", "code", "label", "parent_id", "parent_code", "parent_label"
    )


def product_theme(t: Tables) -> DataFrame:
    """Each product with the code and label of its main theme."""
    themes = t.dim("code_list").select(
        F.col("code_id").alias("theme_id"),
        F.col("code").alias("CODE_TYPOLOGIE_PRODUIT"),
        F.col("label").alias("TYPOLOGIE_PRODUIT"),
    )
    return t.product.join(themes, "theme_id", "left").select(
        "product_id", "theme_id", "CODE_TYPOLOGIE_PRODUIT", "TYPOLOGIE_PRODUIT"
    )


def classify_products(t: Tables) -> DataFrame:
    """Family, sub-family and theme per product, one row per distinct classification.

    The linked family is the sub-family; its parent is the family. Identical
    links merge into one row whose ``link_count`` says how many links gave it,
    which the report multiplies its amounts by.
    """
    sub = t.dim("family").select(
        "family_id",
        F.col("parent_id"),
        F.col("code").alias("CODE_SS_FAM"),
        F.col("label").alias("LIB_SS_FAMILLE"),
    )
    top = t.dim("family").select(
        F.col("family_id").alias("parent_id"), F.col("code").alias("CODE_FAMILLE"), F.col("label").alias("LIB_FAMILLE")
    )
    themes = t.dim("code_list").select(
        F.col("code_id").alias("theme_id"),
        F.col("code").alias("CODE_TYPOLOGIE_PRODUIT"),
        F.col("label").alias("TYPOLOGIE_PRODUIT"),
    )
    links = t.product.select(
        "product_id", F.col("code").alias("CODE_PRODUIT"), "theme_id", F.explode_outer("family_ids").alias("family_id")
    )
    classes = (
        links.join(sub, "family_id", "left")
        .join(top, "parent_id", "left")
        .groupBy("product_id", "CODE_PRODUIT", "theme_id", *CLASS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("link_count"))
    )
    return classes.join(themes, "theme_id", "left").select(
        "product_id", *CLASS_COLUMNS, "CODE_PRODUIT", "CODE_TYPOLOGIE_PRODUIT", "TYPOLOGIE_PRODUIT", "link_count"
    )
