"""Reference SQL for the secondary-sales reports, written directly from their
definitions for an independent engine (DuckDB) over the same source tables.
The tests compare each job with its statement."""

# Sales lines: known product, delivery date set, labels normalised.
SALES_LINES = """
lines AS (
  SELECT s.*, p.unit_weight, p.tonnage_factor, p.unit_per_carton, p.brand_title, p.category_title,
         lower(trim(s.status)) = 'settled' AS is_settled,
         lower(trim(s.status)) IN ('open', 'pending', 'settled') AS is_booked,
         lower(trim(s.type)) = 'sales' AS is_sales,
         CAST(s.total_pieces_delivered AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0 AS line_kg,
         CAST(s.total_pieces_delivered AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0
           / CAST(CASE WHEN p.tonnage_factor IS NULL OR p.tonnage_factor = 0 THEN 1000 ELSE p.tonnage_factor END AS DOUBLE) AS line_tons,
         CAST(year(s.delivery_date) AS INTEGER) AS year,
         CAST(month(s.delivery_date) AS INTEGER) AS month
  FROM sales_dump s JOIN product_master p ON s.product_id = p.product_id
  WHERE s.delivery_date IS NOT NULL
)"""

BOOKED_VS_DELIVERED_MONTHLY = f"""
WITH {SALES_LINES}
SELECT distribution_id, year, month,
  CAST(SUM(CASE WHEN is_booked THEN total_pieces_ordered END) AS BIGINT) AS booked_pieces_ordered,
  CAST(SUM(CASE WHEN is_booked THEN total_pieces_delivered END) AS BIGINT) AS booked_pieces,
  CAST(SUM(CASE WHEN is_booked THEN net_amount END) AS DECIMAL(38,4)) AS booked_value,
  CAST(SUM(CASE WHEN is_settled THEN total_pieces_delivered END) AS BIGINT) AS delivered_pieces,
  CAST(SUM(CASE WHEN is_settled THEN net_amount END) AS DECIMAL(38,4)) AS delivered_value,
  SUM(CASE WHEN is_settled THEN line_tons END) AS delivered_tons
FROM lines GROUP BY distribution_id, year, month
"""

DELIVERED_SALES = f"""
WITH {SALES_LINES}
SELECT distribution_id, year, month,
  CAST(SUM(CASE WHEN is_settled THEN net_amount END) AS DECIMAL(38,4)) AS net_sales_amount,
  CAST(SUM(CASE WHEN is_settled THEN total_pieces_delivered END) AS BIGINT) AS pieces,
  SUM(CASE WHEN is_settled THEN line_kg END) AS kg,
  SUM(CASE WHEN is_settled THEN line_tons END) AS tons,
  SUM(CASE WHEN is_settled THEN CAST(total_pieces_delivered AS DOUBLE) / CAST(NULLIF(unit_per_carton, 0) AS DOUBLE) END) AS cartons
FROM lines GROUP BY distribution_id, year, month
"""

GROSS_AND_NET_AMOUNTS = f"""
WITH {SALES_LINES},
sums AS (
  SELECT distribution_id, year, month,
    SUM(CASE WHEN is_settled THEN total_value_with_tax END) AS tvwt,
    SUM(CASE WHEN is_settled THEN total_tax END) AS tax,
    SUM(CASE WHEN is_settled THEN advance_tax_value END) AS adv,
    SUM(CASE WHEN is_settled THEN further_tax_value END) AS fur,
    SUM(CASE WHEN is_settled THEN net_amount END) AS net,
    SUM(CASE WHEN is_settled THEN total_bill_discount END) AS bill
  FROM lines GROUP BY distribution_id, year, month)
SELECT distribution_id, year, month,
  CAST(CASE WHEN tvwt IS NULL AND tax IS NULL THEN NULL ELSE coalesce(tvwt, 0) - coalesce(tax, 0) END AS DECIMAL(38,4)) AS gross_amount_without_tax,
  CAST(CASE WHEN tvwt IS NULL AND adv IS NULL AND fur IS NULL THEN NULL
       ELSE coalesce(tvwt, 0) - coalesce(adv, 0) - coalesce(fur, 0) END AS DECIMAL(38,4)) AS gross_amount_with_tax,
  CAST(CASE WHEN net IS NULL AND bill IS NULL THEN NULL ELSE coalesce(net, 0) - coalesce(bill, 0) END AS DECIMAL(38,4)) AS total_net_amount
FROM sums
"""

SECONDARY_COMPONENTS = f"""
WITH {SALES_LINES}
SELECT distribution_id, year, month,
  CAST(SUM(gst_value) AS DECIMAL(38,4)) AS gst_value_sum,
  CAST(SUM(advance_tax_value) AS DECIMAL(38,4)) AS advance_tax_value_sum,
  CAST(SUM(further_tax_value) AS DECIMAL(38,4)) AS further_tax_value_sum,
  CAST(SUM(total_tax) AS DECIMAL(38,4)) AS total_tax_sum,
  CAST(SUM(total_value_with_tax) AS DECIMAL(38,4)) AS total_value_with_tax_sum,
  CAST(SUM(to_amount) AS DECIMAL(38,4)) AS to_amount_sum,
  CAST(SUM(total_bill_discount) AS DECIMAL(38,4)) AS total_bill_discount_sum,
  CAST(SUM(other_discount) AS DECIMAL(38,4)) AS other_discount_sum,
  CAST(SUM(free_sku_quantity) AS BIGINT) AS free_sku_quantity_sum,
  CAST(SUM(total_pieces_ordered) AS BIGINT) AS total_pieces_ordered_sum,
  CAST(SUM(total_pieces_delivered) AS BIGINT) AS total_pieces_delivered_sum,
  CAST(SUM(gst_rate) AS DECIMAL(38,4)) AS gst_rate_sum,
  CAST(SUM(invoice_price_case) AS DECIMAL(38,4)) AS invoice_price_case_sum,
  CAST(SUM(retail_price_case) AS DECIMAL(38,4)) AS retail_price_case_sum,
  CAST(SUM(consumer_price_case) AS DECIMAL(38,4)) AS consumer_price_case_sum
FROM lines GROUP BY distribution_id, year, month
"""

TAX_AMOUNT = f"""
WITH {SALES_LINES},
sums AS (SELECT distribution_id, year, month, SUM(total_tax) AS tax, SUM(advance_tax_value) AS adv,
                SUM(further_tax_value) AS fur
         FROM lines GROUP BY distribution_id, year, month)
SELECT distribution_id, year, month,
  CAST(CASE WHEN tax IS NULL AND adv IS NULL AND fur IS NULL THEN NULL
       ELSE coalesce(tax, 0) - coalesce(adv, 0) - coalesce(fur, 0) END AS DECIMAL(38,4)) AS tax_amount
FROM sums
"""

DISCOUNT_TOTALS = f"""
WITH {SALES_LINES},
sums AS (SELECT distribution_id, year, month,
           coalesce(SUM(other_discount), 0) AS other, coalesce(SUM(to_amount), 0) AS to_amt,
           coalesce(SUM(total_bill_discount), 0) AS bill, coalesce(SUM(coalesce(discount_reversal, 0)), 0) AS rev
         FROM lines GROUP BY distribution_id, year, month)
SELECT distribution_id, year, month,
  CAST(other + to_amt AS DECIMAL(38,4)) AS discount_amount,
  CAST(other + to_amt + bill AS DECIMAL(38,4)) AS total_discount_amount,
  CAST(rev AS DECIMAL(38,4)) AS discount_reversal,
  CAST(other + to_amt + bill - rev AS DECIMAL(38,4)) AS net_discount_amount
FROM sums
"""

PRODUCTIVE_COUNTS = f"""
WITH {SALES_LINES}
SELECT distribution_id, order_booker_id, year, month,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS productive_calls,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN customer_id END) AS unique_productive_outlets,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN product_id END) AS unique_sku_sold,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN (invoice_code, product_id) END) AS total_sku_sold,
  COUNT(*) FILTER (WHERE is_settled AND is_sales) AS sku_lines
FROM lines GROUP BY distribution_id, order_booker_id, year, month
"""

SKU_RATIOS = f"""
WITH {SALES_LINES},
c AS (
  SELECT distribution_id, order_booker_id, year, month,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS calls,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN customer_id END) AS outlets,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN (invoice_code, product_id) END) AS pairs
  FROM lines GROUP BY distribution_id, order_booker_id, year, month)
SELECT distribution_id, order_booker_id, year, month,
  CASE WHEN outlets = 0 THEN 0.0 ELSE pairs / outlets END AS sku_per_outlet,
  CASE WHEN calls = 0 THEN 0.0 ELSE pairs / calls END AS sku_per_bill
FROM c
"""

OUTLETS_BY_ROUTE_PLAN = f"""
WITH {SALES_LINES},
l AS (SELECT *, (route_name IS NULL OR trim(route_name) = '' OR lower(trim(route_name)) = 'unplaned route') AS unplanned
      FROM lines)
SELECT distribution_id, order_booker_id, year, month,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales AND NOT unplanned THEN customer_id END) AS planned_productive_outlets,
  COUNT(DISTINCT CASE WHEN is_settled AND is_sales AND unplanned THEN customer_id END) AS unplanned_productive_outlets
FROM l GROUP BY distribution_id, order_booker_id, year, month
"""

DROP_SIZE = f"""
WITH {SALES_LINES},
sums AS (
  SELECT distribution_id, order_booker_id, year, month,
    SUM(CASE WHEN is_settled THEN line_kg END) AS kg,
    SUM(CASE WHEN is_settled THEN line_tons END) AS tons,
    SUM(CASE WHEN is_settled THEN total_value_with_tax END) AS tvwt,
    SUM(CASE WHEN is_settled THEN advance_tax_value END) AS adv,
    SUM(CASE WHEN is_settled THEN further_tax_value END) AS fur,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN customer_id END) AS outlets
  FROM lines GROUP BY distribution_id, order_booker_id, year, month),
v AS (SELECT *, CASE WHEN tvwt IS NULL AND adv IS NULL AND fur IS NULL THEN NULL
                     ELSE coalesce(tvwt, 0) - coalesce(adv, 0) - coalesce(fur, 0) END AS value FROM sums)
SELECT distribution_id, order_booker_id, year, month,
  CASE WHEN outlets = 0 THEN 0.0 ELSE kg / outlets END AS drop_size_kg,
  CASE WHEN outlets = 0 THEN 0.0 ELSE tons / outlets END AS drop_size_tons,
  CASE WHEN outlets = 0 THEN 0.0 ELSE CAST(value AS DOUBLE) / outlets END AS drop_size_value
FROM v
"""
