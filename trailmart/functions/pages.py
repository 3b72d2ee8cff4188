"""Column expressions for classifying the shop's pages and normalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

# Values of page_url_path. A view of the confirmation page counts as a purchase.
PRODUCT_PREFIX = "/product_"
CART_PATH = "/cart"
PAYMENT_PATH = "/payment"
PURCHASE_PATH = "/confirmation"


def is_purchase(column: str = "page_url_path") -> Column:
    return expr(f"{column} = '{PURCHASE_PATH}'")


def is_product_page(column: str = "page_url_path") -> Column:
    return expr(f"startswith({column}, '{PRODUCT_PREFIX}')")


def strip_query_and_fragment(column: str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(column, "?", 1), "#", 1)
