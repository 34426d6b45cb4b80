"""Reconcile the product catalogue with sales: cross-channel prices and gaps in the SKU mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import CHANNELS, Channel
from tallyhouse.functions import money
from tallyhouse.functions.text import fold_lower
from tallyhouse.operators.frames import drop_null_rows, union_by_name
from tallyhouse.operators.fuzzy import edit_distance_join
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.star import SOURCE_SKU
from tallyhouse.session import materialize


def unpivot_sku_mapping(products: DataFrame) -> DataFrame:
    """Unpivot the SKU mapping to one ``(product_id, platform, sku)`` row per non-null SKU."""
    skus = [
        F.struct(F.lit(c.platform).alias("platform"), F.col(c.master_sku).alias("sku"))
        for c in CHANNELS
    ]
    return drop_null_rows(
        products.select("product_id", F.inline(F.array(*skus))), "sku"
    )


def _count_products_per_sku(listings: DataFrame, sku: Column) -> DataFrame:
    return listings.groupBy("platform", sku).agg(
        F.count("*").alias("products"), F.min("product_id").alias("mapped_product_id")
    )


def find_ambiguous_skus(products: DataFrame) -> DataFrame:
    """Return the SKUs listed under multiple products, with the product their sales are attributed to."""
    return _count_products_per_sku(unpivot_sku_mapping(products), F.col("sku")).filter(
        "products > 1 AND sku != ''"
    )


def _affected_sales_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        money.sum_or_zero("gross_sales").alias("gmv"),
    ]


def sku_mapping_review(
    clean_by_channel: Mapping[Channel, DataFrame], products: DataFrame
) -> DataFrame:
    """Report sold SKUs that do not map to exactly one product, with their sales and a suggested product.

    The ``issue`` is ``missing`` (blank), ``ambiguous`` (listed more than once), ``variant`` (listed with
    different case or padding) or ``unknown``.
    """
    lines = union_by_name(
        df.select(
            F.lit(channel.platform).alias("platform"),
            F.coalesce(channel.sku, F.lit("")).alias("sku"),
            F.col(channel.gross_sales).alias("gross_sales"),
        )
        for channel, df in clean_by_channel.items()
    )
    sku_sales = (
        lines.groupBy("platform", "sku")
        .agg(*_affected_sales_aggregates())
        .withColumn("folded", fold_lower("sku"))
    )
    listings = unpivot_sku_mapping(products)
    exact_lookup = _count_products_per_sku(listings, F.col("sku"))
    normalized_lookup = _count_products_per_sku(
        listings, fold_lower("sku").alias("folded")
    ).select(
        "platform", "folded", F.col("mapped_product_id").alias("similar_product_id")
    )
    suggestion = F.when(
        F.col("sku") != "", F.coalesce("mapped_product_id", "similar_product_id")
    )
    issue = (
        F.when(F.col("sku") == "", "missing")
        .when(F.col("products") == 1, None)
        .when(F.col("products") > 1, "ambiguous")
        .when(F.isnotnull("similar_product_id"), "variant")
        .otherwise("unknown")
    )
    joined = look_up(
        look_up(sku_sales, exact_lookup, ["platform", "sku"]),
        normalized_lookup,
        ["platform", "folded"],
    )
    return joined.select(
        "platform",
        "sku",
        issue.alias("issue"),
        suggestion.alias("suggested_product_id"),
        "line_count",
        "gmv",
    ).filter(F.isnotnull("issue"))


def product_title_match(
    lines: DataFrame, products: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each title on unmapped lines to the closest product name within ``max_distance`` edits."""
    unmapped = lines.filter(F.isnull("product_id")).withColumn(
        "title", fold_lower("product_name")
    )
    titles = materialize(
        unmapped.filter("title != ''")
        .groupBy("title")
        .agg(*_affected_sales_aggregates()),
        "unmapped-titles",
    )
    product_names = products.select(
        fold_lower("product_name").alias("name"), "product_id"
    ).filter(F.col("name") != "")
    best_matches = (
        edit_distance_join(
            titles.select("title"), "title", product_names, "name", max_distance
        )
        .groupBy("title", "distance")
        .agg(F.min("product_id").alias("product_id"), F.count("*").alias("candidates"))
        .groupBy("title")
        .agg(F.min(F.struct("distance", "product_id", "candidates")).alias("best"))
    )
    return titles.join(best_matches, "title", "left").select(
        "title",
        "line_count",
        "gmv",
        "best.product_id",
        "best.distance",
        F.zeroifnull("best.candidates").alias("candidates"),
    )


def repair_unmapped_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fill in ``product_id`` on unmapped lines by matching ``source_sku``, ignoring case and padding.

    Falls back to ``product_title_match`` when it finds exactly one candidate. On repaired lines, ``matched_by`` is
    ``sku`` or ``title`` and ``matched_text`` holds the matched value; both are null on all other lines.
    """
    sku_lookup = _count_products_per_sku(
        unpivot_sku_mapping(products), fold_lower("sku").alias("folded")
    )
    unambiguous_titles = product_title_match(lines, products).filter("candidates = 1")
    title_lookup = unambiguous_titles.selectExpr("title", "product_id AS by_title")
    is_unmapped = F.isnull("product_id")
    sku = F.col(SOURCE_SKU)
    join_keys = {
        "folded": F.when(is_unmapped & (sku != ""), fold_lower(SOURCE_SKU)),
        "title": F.when(is_unmapped, fold_lower("product_name")),
    }
    joined = look_up(lines.withColumns(join_keys), sku_lookup, ["platform", "folded"])
    joined = look_up(joined, materialize(title_lookup, "title-matches"), ["title"])
    has_sku_match = F.isnotnull("mapped_product_id")
    has_title_match = F.isnotnull("by_title")
    return joined.withColumn(
        "product_id", F.coalesce("product_id", "mapped_product_id", "by_title")
    ).select(
        *lines.columns,
        F.when(has_sku_match, "sku").when(has_title_match, "title").alias("matched_by"),
        F.when(has_sku_match, sku)
        .when(has_title_match, F.col("title"))
        .alias("matched_text"),
    )


def cross_channel_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's units and realised unit price per platform, price spread and top platform by units."""
    platforms = [channel.platform for channel in CHANNELS]
    units_columns = {platform: f"{platform.lower()}_units" for platform in platforms}
    price_columns = {platform: f"{platform.lower()}_price" for platform in platforms}
    aggregates = []
    for platform in platforms:
        platform_filter = f"platform = '{platform}'"
        quantity = F.expr(f"sum(quantity) FILTER (WHERE {platform_filter})")
        price = money.per_unit(
            money.total("gross_sales", where=platform_filter), quantity
        )
        aggregates += [
            quantity.alias(units_columns[platform]),
            price.alias(price_columns[platform]),
        ]
    priced_lines = drop_null_rows(lines, "product_id", "gross_sales").filter(
        F.col("quantity") > 0
    )
    product_sales = priced_lines.groupBy("product_id").agg(*aggregates)
    non_null_prices = F.array_compact(F.array(*price_columns.values()))
    spread = F.when(
        F.size(non_null_prices) > 1,
        F.array_max(non_null_prices) - F.array_min(non_null_prices),
    )
    top_platforms = [
        F.when(F.col(units_columns[p]) == F.greatest(*units_columns.values()), p)
        for p in sorted(platforms)
    ]
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        "base_price_usd",
        *(F.zeroifnull(name).alias(name) for name in units_columns.values()),
        *price_columns.values(),
        money.round_to_cents(spread).alias("price_spread"),
        F.coalesce(*top_platforms).alias("lead_platform"),
    )
