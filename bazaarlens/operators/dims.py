"""Vendor and product dimensions.

Who is a vendor is decided from the user's serialized role set (usermeta key
``<prefix>capabilities``).  The reports use a loose test, the role text
*contains* ``vendor`` in any case, so pending vendors count too; the page's
vendor picker uses the exact role name in quotes.  Both tests are kept, and
``vendor_role_mismatch`` lists the users on which they disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.sources.shop import PRODUCT, Shop

SKU = "_sku"


def _capabilities(shop: Shop) -> DataFrame:
    return shop.usermeta.where(F.col("meta_key") == shop.capabilities_key)


def mentions_vendor(role_text: Column) -> Column:
    """Report test: the role text contains 'vendor' in any letter case."""
    return role_text.ilike("%vendor%")


def holds_vendor_role(role_text: Column) -> Column:
    """Picker test: the role set holds exactly the role "vendor" (quoted), any case."""
    return role_text.ilike('%"vendor"%')


def vendor_dim(shop: Shop, vendor: int | None = None) -> DataFrame:
    """(vendor_id, vendor_name): one row per user and matching role row.

    A user with two matching role rows appears twice; that doubles the sums of
    that vendor's products in the product report, as in the shop's database.
    ``vendor`` (a user id; None or 0 means all) keeps only that user.
    """
    caps = _capabilities(shop).where(mentions_vendor(F.col("meta_value"))).select("user_id")
    users = shop.users.select(F.col("ID").alias("vendor_id"), F.col("display_name").alias("vendor_name"))
    dim = users.join(caps, users.vendor_id == caps.user_id).select("vendor_id", "vendor_name")
    chosen = vendor_id_param(vendor)
    if chosen is not None:
        dim = dim.where(F.col("vendor_id") == F.lit(chosen))
    return dim


def vendor_id_param(vendor: int | str | None) -> int | None:
    """The vendor filter's value: None, 0 or blank mean every vendor."""
    if vendor is None:
        return None
    text = str(vendor).strip()
    if not text or text == "0":
        return None
    try:
        return int(text)
    except ValueError as exc:
        raise ValueError(f"vendor {vendor!r} is not a user id") from exc


def vendor_filter_choices(shop: Shop) -> DataFrame:
    """Users holding exactly the vendor role, each once: (vendor_id, display_name)."""
    caps = _capabilities(shop).where(holds_vendor_role(F.col("meta_value"))).select(F.col("user_id").alias("ID"))
    return shop.users.join(caps, "ID", "left_semi").select(F.col("ID").alias("vendor_id"), "display_name")


def vendor_role_mismatch(shop: Shop) -> DataFrame:
    """Users on whom the report test and the picker test disagree."""
    role = F.col("meta_value")
    flags = _capabilities(shop).groupBy("user_id").agg(
        F.coalesce(F.max(mentions_vendor(role)), F.lit(False)).alias("in_reports"),
        F.coalesce(F.max(holds_vendor_role(role)), F.lit(False)).alias("in_filter"),
    )
    users = shop.users.select(F.col("ID").alias("vendor_id"), "display_name")
    return (
        users.join(flags, users.vendor_id == flags.user_id)
        .where(F.col("in_reports") != F.col("in_filter"))
        .select("vendor_id", "display_name", "in_reports", "in_filter")
    )


def _products(shop: Shop) -> DataFrame:
    return shop.posts.where(F.col("post_type") == PRODUCT).select(
        F.col("ID").alias("product_id"), F.col("post_title").alias("product_name"), "post_author"
    )


def product_dim(shop: Shop, vendor: int | None = None) -> DataFrame:
    """Every product owned by a vendor, one row per SKU row and vendor row.

    Products without a SKU row get one row with a NULL SKU; products whose
    owner is not a vendor are absent.
    """
    skus = shop.postmeta.where(F.col("meta_key") == SKU).select(
        F.col("post_id").alias("product_id"), F.col("meta_value").alias("product_sku")
    )
    vendors = vendor_dim(shop, vendor)
    return (
        _products(shop)
        .join(skus, "product_id", "left")
        .join(vendors, F.col("post_author") == F.col("vendor_id"))
        .select("product_id", "product_name", "product_sku", "vendor_id", "vendor_name")
    )


def product_owner(shop: Shop) -> DataFrame:
    """(product_id, vendor_id): the owner of every product post, no role test."""
    return _products(shop).select("product_id", F.col("post_author").alias("vendor_id"))


def product_report_dim(shop: Shop, vendor: int | None = None) -> DataFrame:
    """One row per product owned by a vendor, with the report's row multiplier.

    Columns: product_id, product_name, product_sku (one of its SKU values, the
    smallest, or NULL), vendor_id, vendor_name and ``multiplier`` =
    max(1, SKU rows) x vendor role rows: the shop's database joins every SKU row
    and every matching role row to the product's sums, multiplying them.
    """
    skus = (
        shop.postmeta.where(F.col("meta_key") == SKU)
        .groupBy(F.col("post_id").alias("product_id"))
        .agg(F.min("meta_value").alias("product_sku"), F.count(F.lit(1)).alias("sku_rows"))
    )
    vendors = (
        vendor_dim(shop, vendor)
        .groupBy("vendor_id", "vendor_name")
        .agg(F.count(F.lit(1)).alias("vendor_rows"))
    )
    return (
        _products(shop)
        .join(skus, "product_id", "left")
        .join(vendors, F.col("post_author") == F.col("vendor_id"))
        .select(
            "product_id",
            "product_name",
            "product_sku",
            "vendor_id",
            "vendor_name",
            (F.greatest(F.coalesce(F.col("sku_rows"), F.lit(0)), F.lit(1)) * F.col("vendor_rows")).alias("multiplier"),
        )
    )
