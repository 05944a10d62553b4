"""Dimension builds.

Each build turns one source extract into a conformed dimension: a surrogate
key (``100`` followed by the id), decoded status text, hierarchy titles and a
company label passed in by the caller.  Dimensions are small enough to rebuild
in full on every run.  All work is per row or a grouped aggregate; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import norm, surrogate_key

# Company label stamped on every dimension row unless the caller passes one.
DEFAULT_COMPANY = "Distribution Company"


def decode_status(flag: Column | str) -> Column:
    """Flag 1 is 'Active'; anything else, NULL included, is 'InActive'."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.when(f == 1, F.lit("Active")).otherwise(F.lit("InActive"))


def dim_product(product_master: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Products with a principal, hierarchy titles and key.  Inactive products
    stay; products without a principal are dropped."""
    return product_master.where(F.col("principal_id").isNotNull()).select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        F.lit(company_name).alias("company_name"),
        F.col("type_title").alias("type"),
        F.col("category_title").alias("category"),
        F.col("brand_title").alias("brand"),
        F.col("segment_title").alias("segment"),
        F.col("variant_name").alias("variant"),
        "product_code",
        F.col("company_code").alias("product_company_code"),
        "product_name",
        "display_name",
        "uom",
        "packaging_type",
        "main_code",
        F.col("unit_per_carton").cast("int").alias("unit_per_carton"),
        F.col("unit_weight").cast("decimal(18,4)").alias("unit_weight"),
        F.col("tonnage_factor").cast("int").alias("tonnage_factor"),
        F.col("active").cast("boolean").alias("active"),
    )


def _unit(case_price: Column, pack: Column) -> Column:
    """Case price / pack rounded to 8 decimals, halves away from zero."""
    return F.round(case_price.cast("decimal(18,4)") / pack.cast("decimal(10,0)"), 8).cast("decimal(18,8)")


def dim_batch(batch_prices: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per-unit prices of each batch and tax line.

    Only MRP and GST tax lines are priced (other or NULL tax text drops the
    row); a batch with two such lines gives two rows.  Invoice price comes from
    the distribution case price and trade price from the retail case price;
    the retail price is the consumer price for MRP taxes and the retail price
    for GST taxes.  With r = percent / 100, tax = retail / (1 + r) x r, taken
    exactly from the rounded retail price and rounded to cents.
    """
    pack = F.nullif(F.col("unit_per_carton"), F.lit(0))
    tax_text = norm("tax_description")
    is_mrp, is_gst = tax_text.startswith("mrp"), tax_text.startswith("gst")
    priced = (
        batch_prices.where(is_mrp | is_gst)
        .join(product_master.select("product_id", "unit_per_carton"), "product_id", "inner")
        .withColumns(
            {
                "invoice_price": _unit(F.col("distribution_case_price"), pack),
                "trade_price": _unit(F.col("retail_case_price"), pack),
                "retail_price": F.when(is_mrp, _unit(F.col("consumer_case_price"), pack)).otherwise(
                    _unit(F.col("retail_case_price"), pack)
                ),
            }
        )
    )
    pct = F.col("tax_percentage").cast("decimal(18,4)")
    # retail x p / (100 + p) equals retail / (1 + r) x r; one exact product
    # and one division keep the cents rounding faithful.
    tax = F.round(F.col("retail_price") * pct / (F.lit(100).cast("decimal(3,0)") + pct), 2).cast("decimal(18,8)")
    return priced.withColumn("tax", tax).select(
        F.col("batch_code_id").cast("long").alias("batch_key"),
        "batch_code_name",
        "product_id",
        "product_detail_id",
        "tax_id",
        "tax_description",
        "tax_percentage",
        "expiry_date",
        "invoice_price",
        "trade_price",
        "retail_price",
        "tax",
        (F.col("invoice_price") - F.col("tax")).cast("decimal(18,8)").alias("invoice_price_without_tax"),
    )


def dim_outlet(outlets: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Outlets with keys and their channel, locality and address attributes;
    missing attributes stay NULL and no outlet is dropped."""
    return outlets.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        surrogate_key("distribution_id").alias("distribution_key"),
        F.lit(company_name).alias("company_name"),
        F.col("code").alias("customer_code"),
        F.col("main_code").alias("company_customer_code"),
        "customer_name",
        F.col("channel").alias("channel_name"),
        "sub_channel",
        "element",
        F.col("locality").alias("locality_name"),
        F.col("sub_locality").alias("sub_locality_name"),
        "town",
        "address",
        "status",
        F.col("active").alias("active_status"),
        "latitude",
        "longitude",
        "owner_name",
        "mobile",
        "sales_tax_status",
    )


def dim_distributor(distributors: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Distributors with class, four territory levels, zone and status."""
    return distributors.select(
        surrogate_key("distribution_id").alias("distribution_key"),
        "distribution_id",
        F.lit(company_name).alias("company_name"),
        F.col("code").alias("distribution_code"),
        F.col("display_name").alias("distribution_name"),
        "legal_name",
        "address",
        "province",
        decode_status("active_flag").alias("status"),
        F.col("level1_attribute").alias("zone"),
        F.col("level1_name").alias("level1"),
        F.col("level2_name").alias("level2"),
        F.col("level3_name").alias("level3"),
        F.col("level4_name").alias("level4"),
        "distribution_type",
        "class_name",
        "owner_name",
        "owner_email",
        "phone",
    )


def bookers(field_staff: DataFrame) -> DataFrame:
    """Order bookers proper: role OrderBooker, designation 1, with a user id."""
    return field_staff.where(
        (F.col("role") == "OrderBooker") & (F.col("designation_id") == 1) & F.col("user_id").isNotNull()
    )


def salesmen(field_staff: DataFrame) -> DataFrame:
    """Salesmen with a user id; there is no designation filter."""
    return field_staff.where((F.col("role") == "Salesman") & F.col("user_id").isNotNull())


def joined_names(names: Column | str) -> Column:
    """Distinct non-NULL names sorted by code point and joined with ', ';
    NULL when there are none."""
    arr = F.col(names) if isinstance(names, str) else names
    kept = F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", "))


def dim_booker(field_staff: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Order bookers with decoded status and their localities and
    sub-localities collapsed into text."""
    return bookers(field_staff).select(
        surrogate_key("staff_id").alias("order_booker_key"),
        F.col("staff_id").alias("order_booker_id"),
        "distribution_id",
        F.lit(company_name).alias("company_name"),
        "code",
        F.col("staff_name").alias("order_booker_name"),
        decode_status("status_flag").alias("status"),
        "user_id",
        "email",
        "phone",
        "designation",
        joined_names("localities").alias("locality"),
        joined_names("sub_localities").alias("sub_locality"),
    )


def dim_salesman(field_staff: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Salesmen with contact details, designation and decoded status."""
    return salesmen(field_staff).select(
        surrogate_key("staff_id").alias("salesman_key"),
        F.col("staff_id").alias("salesman_id"),
        "distribution_id",
        F.lit(company_name).alias("company_name"),
        F.col("code").alias("salesman_code"),
        F.col("staff_name").alias("salesman_name"),
        decode_status("status_flag").alias("status"),
        "user_id",
        "email",
        "phone",
        "designation",
    )


def dim_van(vans: DataFrame, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """Delivery vans with vehicle type and decoded status."""
    return vans.select(
        surrogate_key("van_id").alias("van_key"),
        "van_id",
        F.lit(company_name).alias("company_name"),
        F.col("code").alias("van_code"),
        "van_name",
        "registration_number",
        "vehicle_type",
        decode_status("status_flag").alias("status"),
    )


def link_booker_salesman(field_staff: DataFrame) -> DataFrame:
    """Pair each booker with the salesman sharing its distributor and user id,
    only where the pairing is one-to-one; otherwise NULL."""
    key = ["distribution_id", "user_id"]
    booker_counts = bookers(field_staff).groupBy(*key).agg(F.count("*").alias("_bookers"))
    salesman_counts = salesmen(field_staff).groupBy(*key).agg(
        F.count("*").alias("_salesmen"), F.min("staff_id").alias("_salesman_id")
    )
    paired = (
        bookers(field_staff)
        .select(F.col("staff_id").alias("order_booker_id"), *key)
        .join(booker_counts, key, "left")
        .join(salesman_counts, key, "left")
    )
    sid = F.when((F.col("_bookers") == 1) & (F.col("_salesmen") == 1), F.col("_salesman_id"))
    return paired.select(
        "order_booker_id",
        "distribution_id",
        sid.alias("salesman_id"),
        surrogate_key(sid, null_gives_prefix=False).alias("salesman_key"),
    )


def batch_lookup(batch_prices: DataFrame) -> DataFrame:
    """One batch id per product and batch code (trimmed, case-blind).  Tax
    lines of one batch share its id, so the lookup never multiplies rows."""
    return batch_prices.groupBy("product_id", norm("batch_code_name").alias("_code")).agg(
        F.min("batch_code_id").alias("batch_key")
    )


def attach_batch_key(fact: DataFrame, batch_prices: DataFrame, code_col: str = "batch_code") -> DataFrame:
    """Resolve a fact's batch code to the batch key on product and code."""
    lookup = batch_lookup(batch_prices)
    return fact.withColumn("_code", norm(code_col)).join(lookup, ["product_id", "_code"], "left").drop("_code")
