"""Fact builds: the rows each load writes, derived from the source extracts.

Every derivation is row-wise or one grouped sum, so it runs as a single
pass with map-side partial aggregation.  Products are looked up through an
inner join, which also drops unknown products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import cases, day_key, is_text, kilograms, loose_pieces, month_key_of, norm, surrogate_key, tons
from salesgrid.functions.text import BOOKER_LEVEL, DISTRIBUTOR_LEVEL, NON_PRODUCTIVE
from salesgrid.functions.units import tonnage_factor

SALES_FACT_COLUMNS = (
    "invoice_code string, distribution_id bigint, customer_id bigint, order_booker_id bigint, product_id bigint, "
    "delivery_date date, status string, type string, pieces_delivered int, cases int, loose_pieces int, "
    "total_kg double, total_tons double, net_amount decimal(18,4), discount_value decimal(18,4), "
    "discount_reversal decimal(18,4), customer_key bigint, date_key string"
)
SALES_FACT_KEY = ("invoice_code", "product_id")


def secondary_sales_fact(sales_dump: DataFrame, product_master: DataFrame) -> DataFrame:
    """Invoice lines with units derived from delivered pieces, zero-filled
    discount value and reversal, the outlet key and the day key.  Lines without
    a delivery date or with an unknown product are dropped; repeats stay."""
    product = product_master.select("product_id", "unit_per_carton", "unit_weight", "tonnage_factor")
    lines = sales_dump.where(F.col("delivery_date").isNotNull()).join(product, "product_id", "inner")
    pieces = F.col("total_pieces_delivered")
    return lines.select(
        "invoice_code",
        "distribution_id",
        "customer_id",
        "order_booker_id",
        "product_id",
        "delivery_date",
        "status",
        "type",
        pieces.cast("int").alias("pieces_delivered"),
        cases(pieces, "unit_per_carton").cast("int").alias("cases"),
        loose_pieces(pieces, "unit_per_carton").cast("int").alias("loose_pieces"),
        kilograms(pieces, "unit_weight").alias("total_kg"),
        tons(pieces, "unit_weight", "tonnage_factor").alias("total_tons"),
        "net_amount",
        F.coalesce(F.col("discount_value"), F.lit(0).cast("decimal(18,4)")).cast("decimal(18,4)").alias("discount_value"),
        F.coalesce(F.col("discount_reversal"), F.lit(0).cast("decimal(18,4)")).cast("decimal(18,4)").alias("discount_reversal"),
        surrogate_key("customer_id").alias("customer_key"),
        day_key("delivery_date").alias("date_key"),
    )


PRIMARY_GROUP = (
    "distribution_id",
    "invoice_date",
    "return_date",
    "stock_type",
    "stock_status",
    "manufacturer_invoice_number",
    "invoice_number",
    "product_id",
    "batch_code",
    "expiry_date",
    "created_date",
    "gst_rate",
    "invoice_price_case",
    "retail_price_case",
    "consumer_price_case",
    "type",
)
PRIMARY_COLUMNS = (
    "distribution_id bigint, invoice_date date, return_date date, stock_type string, stock_status string, "
    "manufacturer_invoice_number string, invoice_number string, product_id bigint, batch_code string, "
    "expiry_date date, created_date date, gst_rate decimal(18,4), invoice_price_case decimal(18,4), "
    "retail_price_case decimal(18,4), consumer_price_case decimal(18,4), type string, total_pieces bigint, "
    "cases bigint, total_kg double, total_tons double, net_amount decimal(38,4), to_amount decimal(38,4)"
)


def counted_primary_lines(primary_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order and return lines that count, of known products, with ``invoice_date``,
    ``type`` and ``_sign`` (-1 for returns).

    Orders count when auto-dispatched and neither Rejected nor InTransit, or
    when manual and still PO; a NULL flag or status drops the line.  Returns all
    count; their invoice date falls back to the return date.
    """
    status = norm("stock_status")
    is_return = F.col("doc_kind") == "Return"
    auto = F.col("is_auto_da")
    keep_order = (F.col("doc_kind") == "Order") & (
        (auto & ~status.isin("rejected", "intransit")) | (~auto & (status == "po"))
    )
    lines = primary_lines.where(F.coalesce(keep_order, F.lit(False)) | is_return).join(products, "product_id", "inner")
    return lines.withColumns(
        {
            "invoice_date": F.when(is_return, F.coalesce("manufacturer_invoice_date", "return_date")).otherwise(
                F.col("manufacturer_invoice_date")
            ),
            "type": F.when(is_return, F.lit("Return")).otherwise(F.lit("Sales")),
            "_sign": F.when(is_return, F.lit(-1)).otherwise(F.lit(1)),
        }
    )


PRIMARY_AMOUNTS = ("value_without_tax", "gst_value", "total_tax", "total_value_with_tax")


def primary_tax_and_value(primary_lines: DataFrame, product_master: DataFrame) -> DataFrame:
    """Value and tax sums of the counted lines per distributor, invoice month and
    movement type, returns negated."""
    lines = counted_primary_lines(primary_lines, product_master.select("product_id"))
    return lines.groupBy(
        "distribution_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "type"
    ).agg(
        *[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in PRIMARY_AMOUNTS],
        F.sum(F.coalesce("to_percentage_value", F.lit(0)) * F.col("_sign")).alias("to_percentage_value"),
    )


def primary_ledger(primary_lines: DataFrame, product_master: DataFrame) -> DataFrame:
    """One signed movement ledger of manufacturer orders and returns.

    Returns have every sum negated.  Lines are summed per distinct combination
    of the descriptive columns.
    """
    product = product_master.select("product_id", "unit_per_carton", "unit_weight", "tonnage_factor")
    lines = counted_primary_lines(primary_lines, product)
    pack0 = F.coalesce(F.col("unit_per_carton"), F.lit(0))
    pieces = F.coalesce(F.col("cartons"), F.lit(0)) * pack0 + F.coalesce(F.col("pieces"), F.lit(0))
    kg = pieces.cast("double") * F.coalesce(F.col("unit_weight"), F.lit(0)).cast("double") / F.lit(1000.0)
    shaped = lines.select(
        "distribution_id",
        "invoice_date",
        "return_date",
        "stock_type",
        "stock_status",
        "manufacturer_invoice_number",
        "invoice_number",
        "product_id",
        "batch_code",
        "expiry_date",
        F.to_date("created_on").alias("created_date"),
        "gst_rate",
        "invoice_price_case",
        "retail_price_case",
        "consumer_price_case",
        "type",
        "_sign",
        pieces.cast("long").alias("_pieces"),
        cases(pieces, "unit_per_carton").alias("_cases"),
        kg.alias("_kg"),
        (kg / tonnage_factor("tonnage_factor").cast("double")).alias("_tons"),
        F.col("net_amount").alias("_net"),
        F.coalesce(F.col("to_amount"), F.lit(0).cast("decimal(18,4)")).alias("_to"),
    )
    summed = shaped.groupBy(*PRIMARY_GROUP, "_sign").agg(
        F.sum("_pieces").alias("total_pieces"),
        F.sum("_cases").alias("cases"),
        F.sum("_kg").alias("total_kg"),
        F.sum("_tons").alias("total_tons"),
        F.sum("_net").alias("net_amount"),
        F.sum("_to").alias("to_amount"),
    )
    s = F.col("_sign")
    return summed.select(
        *PRIMARY_GROUP,
        (F.col("total_pieces") * s).alias("total_pieces"),
        (F.col("cases") * s).alias("cases"),
        (F.col("total_kg") * s).alias("total_kg"),
        (F.col("total_tons") * s).alias("total_tons"),
        (F.col("net_amount") * s).cast("decimal(38,4)").alias("net_amount"),
        (F.col("to_amount") * s).cast("decimal(38,4)").alias("to_amount"),
    )


STOCK_COLUMNS = (
    "distribution_id bigint, product_id bigint, batch_code string, stock_type string, snapshot_date date, "
    "total_pieces bigint, hold_pieces bigint, total_kg double, total_tons double, cases bigint, "
    "loose_pieces bigint, date_key string"
)
STOCK_GROUP = ("distribution_id", "product_id", "batch_code", "stock_type", "snapshot_date")


def stock_fact(stock_snapshots: DataFrame, product_master: DataFrame) -> DataFrame:
    """Daily stock per distributor, product, batch and stock type: pieces and
    held pieces summed (held pieces are not subtracted), kilograms, tons and
    per-row whole cases and remainders summed.  Repeated rows are summed."""
    product = product_master.select("product_id", "unit_per_carton", "unit_weight", "tonnage_factor")
    rows = stock_snapshots.join(product, "product_id", "inner").withColumn("snapshot_date", F.to_date("snapshot_at"))
    p = F.col("total_pieces")
    summed = rows.groupBy(*STOCK_GROUP).agg(
        F.sum(F.coalesce(p, F.lit(0)).cast("long")).alias("total_pieces"),
        F.sum(F.coalesce(F.col("hold_pieces"), F.lit(0)).cast("long")).alias("hold_pieces"),
        F.sum(kilograms(p, "unit_weight")).alias("total_kg"),
        F.sum(tons(p, "unit_weight", "tonnage_factor")).alias("total_tons"),
        F.sum(cases(p, "unit_per_carton")).alias("cases"),
        F.sum(loose_pieces(p, "unit_per_carton")).alias("loose_pieces"),
    )
    return summed.withColumn("date_key", day_key("snapshot_date"))


def booker_targets(monthly_targets: DataFrame, product_master: DataFrame, batch_prices: DataFrame) -> DataFrame:
    """Booker-level target rows whose product is known and has an active
    price (a semi-join, so several active prices never multiply a row)."""
    priced = batch_prices.where(F.col("price_active")).select("product_id")
    return (
        monthly_targets.where(is_text("target_level", BOOKER_LEVEL))
        .join(product_master.select("product_id"), "product_id", "left_semi")
        .join(priced, "product_id", "left_semi")
    )


def distributor_targets(monthly_targets: DataFrame, product_master: DataFrame) -> DataFrame:
    """Distributor-level target rows whose product is known."""
    return monthly_targets.where(is_text("target_level", DISTRIBUTOR_LEVEL)).join(
        product_master.select("product_id"), "product_id", "left_semi"
    )


BOOKER_TARGET_COLUMNS = (
    "distribution_id bigint, order_booker_id bigint, product_id bigint, target_month int, target_year int, "
    "target_pieces double, target_cases double, target_kg double, target_tons double, target_value double, "
    "date_target_key string"
)


def booker_target_fact(targets: DataFrame, product_master: DataFrame) -> DataFrame:
    """Monthly booker targets per distributor, booker and product: pieces,
    fractional cases, kilograms, tons from the source and value."""
    product = product_master.select("product_id", "unit_per_carton", "unit_weight")
    summed = targets.groupBy("distribution_id", "order_booker_id", "product_id", "target_year", "target_month").agg(
        F.sum(F.coalesce(F.col("target_pieces"), F.lit(0)).cast("long")).alias("target_pieces"),
        F.sum("target_tonnage").alias("target_tons"),
        F.sum(F.coalesce(F.col("target_value"), F.lit(0))).alias("target_value"),
    )
    t = summed.join(product, "product_id", "inner")
    pieces = F.col("target_pieces").cast("double")
    return t.select(
        "distribution_id",
        "order_booker_id",
        "product_id",
        "target_month",
        "target_year",
        pieces.alias("target_pieces"),
        (pieces / F.nullif(F.col("unit_per_carton"), F.lit(0)).cast("double")).alias("target_cases"),
        kilograms(F.col("target_pieces"), "unit_weight").alias("target_kg"),
        F.col("target_tons").cast("double").alias("target_tons"),
        F.col("target_value").cast("double").alias("target_value"),
        month_key_of("target_year", "target_month").alias("date_target_key"),
    )


PRIMARY_TARGET_COLUMNS = (
    "distribution_id bigint, product_id bigint, target_month int, target_year int, days_in_month int, "
    "target_pieces double, target_tons double, target_value double, target_kg double, target_cases double, "
    "per_day_pieces double, per_day_tons double, per_day_value double, per_day_kg double, per_day_cases double, "
    "month_year_key string"
)


def days_in_month(year, month):
    """Days of the calendar month."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))


def primary_target_fact(targets: DataFrame, product_master: DataFrame) -> DataFrame:
    """Monthly distributor targets per product with per-day figures: each
    monthly figure divided by the days of its month."""
    product = product_master.select("product_id", "unit_per_carton", "unit_weight")
    summed = targets.groupBy("distribution_id", "product_id", "target_year", "target_month").agg(
        F.sum(F.coalesce(F.col("target_pieces"), F.lit(0)).cast("long")).alias("_pieces"),
        F.sum(F.coalesce(F.col("target_tonnage"), F.lit(0.0))).alias("_tons"),
        F.sum(F.coalesce(F.col("target_value"), F.lit(0))).alias("_value"),
    )
    t = summed.join(product, "product_id", "inner").withColumn(
        "days_in_month", days_in_month("target_year", "target_month")
    )
    pieces = F.col("_pieces").cast("double")
    figures = {
        "pieces": pieces,
        "tons": F.col("_tons").cast("double"),
        "value": F.col("_value").cast("double"),
        "kg": kilograms(F.col("_pieces"), "unit_weight"),
        "cases": pieces / F.nullif(F.col("unit_per_carton"), F.lit(0)).cast("double"),
    }
    days = F.col("days_in_month").cast("double")
    return t.select(
        "distribution_id",
        "product_id",
        "target_month",
        "target_year",
        "days_in_month",
        *[figures[k].alias(f"target_{k}") for k in ("pieces", "tons", "value", "kg", "cases")],
        *[(figures[k] / days).alias(f"per_day_{k}") for k in ("pieces", "tons", "value", "kg", "cases")],
        month_key_of("target_year", "target_month").alias("month_year_key"),
    )


ROUTE_PLAN_COLUMNS = (
    "customers_route_id bigint, distribution_id bigint, order_booker_id bigint, customer_id bigint, weeks string, "
    "day_name string, is_route boolean, visit_date date, route_name string, route_created_on timestamp_ntz, "
    "distribution_key bigint, order_booker_key bigint, customer_key bigint, customers_route_key bigint, "
    "date_key string"
)


def route_plan_fact(route_plans: DataFrame) -> DataFrame:
    """Planned visits with keys; the day key is the visit date."""
    return route_plans.select(
        "customers_route_id",
        "distribution_id",
        "order_booker_id",
        "customer_id",
        "weeks",
        "day_name",
        "is_route",
        "visit_date",
        "route_name",
        F.col("created_on").cast("timestamp_ntz").alias("route_created_on"),
        surrogate_key("distribution_id").alias("distribution_key"),
        surrogate_key("order_booker_id").alias("order_booker_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("customers_route_id").alias("customers_route_key"),
        day_key("visit_date").alias("date_key"),
        F.to_date("created_on").alias("created_date"),
    )


FAILED_VISIT_COLUMNS = (
    "visit_id bigint, distribution_id bigint, order_booker_id bigint, customer_id bigint, customers_route_id bigint, "
    "reason_code_id int, reason string, latitude string, longitude string, synchronized boolean, "
    "created_on timestamp_ntz, distribution_key bigint, order_booker_key bigint, customer_key bigint, "
    "customers_route_key bigint, date_key string"
)


def is_failed_visit() -> Column:
    return is_text("outcome", NON_PRODUCTIVE)


def failed_visit_rows(visit_log: DataFrame) -> DataFrame:
    """No-sale visits, resent copies collapsed to one row per visit id."""
    return visit_log.where(is_failed_visit()).dropDuplicates(["visit_id"])


def failed_visit_fact(visits: DataFrame) -> DataFrame:
    """No-sale visits with reason, coordinates and keys; a NULL id gives the
    bare key prefix (an unplanned visit has no route)."""
    return visits.select(
        "visit_id",
        "distribution_id",
        "order_booker_id",
        "customer_id",
        "customers_route_id",
        "reason_code_id",
        "reason",
        "latitude",
        "longitude",
        "synchronized",
        F.col("visited_at").cast("timestamp_ntz").alias("created_on"),
        surrogate_key("distribution_id").alias("distribution_key"),
        surrogate_key("order_booker_id").alias("order_booker_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("customers_route_id").alias("customers_route_key"),
        day_key(F.to_date("visited_at")).alias("date_key"),
        F.to_date("visited_at").alias("created_date"),
    )
