"""Dimension refresh jobs, the key audit, and the lookups between dimensions.

A refresh writes the dimension to ``target`` (a fresh folder under the
session's checkpoint folder when none is given), replacing it in full, and
returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions import is_text
from salesgrid.functions.text import DISTRIBUTOR_LEVEL
from salesgrid.operators import dimensions as D
from salesgrid.operators import loads as L
from salesgrid.operators import sales as S
from salesgrid.operators.conform import conform
from salesgrid.operators.references import missing_members
from salesgrid.operators.versions import replace_table
from salesgrid.session import work_dir
from salesgrid.sources import Sources

DIM_PRODUCT = (
    "product_key bigint, product_id bigint, company_name string, type string, category string, brand string, "
    "segment string, variant string, product_code string, product_company_code string, product_name string, "
    "display_name string, uom string, packaging_type string, main_code string, unit_per_carton int, "
    "unit_weight decimal(18,4), tonnage_factor int, active boolean"
)
DIM_BATCH = (
    "batch_key bigint, batch_code_name string, product_id bigint, product_detail_id bigint, tax_id int, "
    "tax_description string, tax_percentage decimal(18,4), expiry_date date, invoice_price decimal(18,8), "
    "trade_price decimal(18,8), retail_price decimal(18,8), tax decimal(18,8), invoice_price_without_tax decimal(18,8)"
)
DIM_OUTLET = (
    "customer_key bigint, customer_id bigint, distribution_key bigint, company_name string, customer_code string, "
    "company_customer_code string, customer_name string, channel_name string, sub_channel string, element string, "
    "locality_name string, sub_locality_name string, town string, address string, status string, "
    "active_status boolean, latitude string, longitude string, owner_name string, mobile string, "
    "sales_tax_status string"
)
DIM_DISTRIBUTOR = (
    "distribution_key bigint, distribution_id bigint, company_name string, distribution_code string, "
    "distribution_name string, legal_name string, address string, province string, status string, zone string, "
    "level1 string, level2 string, level3 string, level4 string, distribution_type string, class_name string, "
    "owner_name string, owner_email string, phone string"
)
DIM_BOOKER = (
    "order_booker_key bigint, order_booker_id bigint, distribution_id bigint, company_name string, code string, "
    "order_booker_name string, status string, user_id string, email string, phone string, designation string, "
    "locality string, sub_locality string"
)
DIM_SALESMAN = (
    "salesman_key bigint, salesman_id bigint, distribution_id bigint, company_name string, salesman_code string, "
    "salesman_name string, status string, user_id string, email string, phone string, designation string"
)
DIM_VAN = (
    "van_key bigint, van_id bigint, company_name string, van_code string, van_name string, "
    "registration_number string, vehicle_type string, status string"
)


def _refresh(df: DataFrame, ddl: str, target: str, key: str | None) -> DataFrame:
    shaped = conform(df, ddl)
    if key is not None:
        L.require_unique(shaped, [key], target)
    return conform(replace_table(shaped, target), ddl)


def dim_product_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the product dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_product(src.product_master, company_name)
    return _refresh(out, DIM_PRODUCT, target or work_dir(spark, "dim_product"), "product_key")


def dim_batch_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the batch dimension with unit prices and unit tax.  Batch keys
    that occur more than once (a batch with two tax lines) are written to a
    key report beside the table."""
    src = Sources(spark, source_dir)
    target = target or work_dir(spark, "dim_batch")
    out = conform(D.dim_batch(src.batch_prices, src.product_master), DIM_BATCH)
    table = replace_table(out, target)
    L.key_problems(table, ["batch_key"]).write.mode("overwrite").parquet(f"{target.rstrip('/')}_key_report")
    return conform(table, DIM_BATCH)


def dim_outlet_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the outlet dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_outlet(src.outlets, company_name)
    return _refresh(out, DIM_OUTLET, target or work_dir(spark, "dim_outlet"), "customer_key")


def dim_distributor_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the distributor dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_distributor(src.distributors, company_name)
    return _refresh(out, DIM_DISTRIBUTOR, target or work_dir(spark, "dim_distributor"), "distribution_key")


def dim_booker_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the order-booker dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_booker(src.field_staff, company_name)
    return _refresh(out, DIM_BOOKER, target or work_dir(spark, "dim_booker"), "order_booker_key")


def dim_salesman_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the salesman dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_salesman(src.field_staff, company_name)
    return _refresh(out, DIM_SALESMAN, target or work_dir(spark, "dim_salesman"), "salesman_key")


def dim_van_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, company_name: str = D.DEFAULT_COMPANY
) -> DataFrame:
    """Rebuild the delivery-van dimension in full."""
    src = Sources(spark, source_dir)
    out = D.dim_van(src.vans, company_name)
    return _refresh(out, DIM_VAN, target or work_dir(spark, "dim_van"), "van_key")


def booker_salesman_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booker-to-salesman cross keys where the roles pair one-to-one."""
    src = Sources(spark, source_dir)
    return conform(
        D.link_booker_salesman(src.field_staff),
        "order_booker_id bigint, distribution_id bigint, salesman_id bigint, salesman_key bigint",
    )


def batch_key_attach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with its batch code resolved to the batch key."""
    src = Sources(spark, source_dir)
    lines = S.sales_lines(src.sales_dump, src.product_master)
    out = D.attach_batch_key(lines, src.batch_prices)
    return conform(
        out, "invoice_code string, product_id bigint, batch_code string, delivery_date date, batch_key bigint"
    )


# Key columns each source table must hold once, checked by the key audit.
AUDITED_KEYS = (
    ("product_master", ("product_id",)),
    ("batch_prices", ("batch_code_id",)),
    ("distributors", ("distribution_id",)),
    ("outlets", ("customer_id",)),
    ("field_staff", ("staff_id",)),
    ("vans", ("van_id",)),
    ("route_plans", ("customers_route_id",)),
    ("visit_log", ("visit_id",)),
    ("sales_dump", ("invoice_code", "product_id")),
)


def warehouse_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and duplicate keys of every source table with a declared key."""
    src = Sources(spark, source_dir)
    parts = []
    for table, keys in AUDITED_KEYS:
        problems = L.key_problems(src.table(table).select(*keys), keys)
        parts.append(problems.select(F.lit(table).alias("table_name"), "key_value", "reason", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, key_value string, reason string, row_count bigint")


def dimension_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in the source tables without a member in their dimension.

    Reports that slice by such a dimension leave these rows out, so ``row_count`` says
    how much each missing member costs.  Members are those that the refresh of each
    dimension would load today.
    """
    src = Sources(spark, source_dir)
    booked = ~F.coalesce(is_text("target_level", DISTRIBUTOR_LEVEL), F.lit(False))
    everywhere = {"distribution_id": "distributor", "product_id": "product"}
    route = {"distribution_id": "distributor", "order_booker_id": "booker"}
    sold_by = {"customer_id": "outlet", "salesman_id": "salesman", "van_id": "van"}
    tables = {
        "sales_dump": everywhere | route | sold_by,
        "primary_lines": everywhere,
        "stock_snapshots": everywhere,
        # Distributor targets name no booker.
        "monthly_targets": everywhere | {"order_booker_id": ("booker", booked)},
        "route_plans": route | {"customer_id": "outlet"},
        "visit_log": route,
    }
    members = {
        "distributor": D.dim_distributor(src.distributors).select("distribution_id"),
        "product": D.dim_product(src.product_master).select("product_id"),
        "booker": D.dim_booker(src.field_staff).select("order_booker_id"),
        "outlet": D.dim_outlet(src.outlets).select("customer_id"),
        "salesman": D.dim_salesman(src.field_staff).select("salesman_id"),
        "van": D.dim_van(src.vans).select("van_id"),
    }
    out = missing_members({name: (src.table(name), ids) for name, ids in tables.items()}, members)
    return conform(out, "table_name string, column_name string, missing_id bigint, row_count bigint")
