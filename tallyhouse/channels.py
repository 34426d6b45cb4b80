"""Sales channel definitions, mapping common order fields to each feed's column names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Channel:
    """A channel's platform name in the fact tables, its order feed, and its feed and product master column names."""

    platform: str
    feed: str
    order_id: str
    date_text: str
    sku: str
    gross_sales: str
    master_sku: str


SHOPIFY = Channel(
    "Shopify",
    "shopify_orders",
    "order_name",
    "paid_at",
    "lineitem_sku",
    "subtotal",
    "shopify_sku",
)
AMAZON = Channel(
    "Amazon",
    "amazon_orders",
    "amazon_order_id",
    "purchase_date",
    "sku",
    "item_price",
    "amazon_sku",
)
TIKTOK = Channel(
    "TikTok",
    "tiktok_orders",
    "order_id",
    "order_date",
    "sku_id",
    "gross_sales",
    "tiktok_sku",
)
CHANNELS = (SHOPIFY, AMAZON, TIKTOK)

ALL_PLATFORMS = "All"
