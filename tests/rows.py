"""Builders of small source tables for hand-worked cases.  All names, ids and
amounts in them are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SALES_DUMP = (
    "invoice_code string, distribution_id long, customer_id long, order_booker_id long, salesman_id long, "
    "van_id long, product_id long, batch_code string, invoice_date date, delivery_date date, status string, "
    "type string, route_name string, total_pieces_ordered int, total_pieces_delivered int, free_sku_quantity int, "
    "gst_rate decimal(18,4), gst_value decimal(18,4), advance_tax_value decimal(18,4), further_tax_value decimal(18,4), "
    "invoice_price_case decimal(18,4), retail_price_case decimal(18,4), consumer_price_case decimal(18,4), "
    "value_without_tax decimal(18,4), total_tax decimal(18,4), total_value_with_tax decimal(18,4), "
    "net_amount decimal(18,4), to_amount decimal(18,4), total_bill_discount decimal(18,4), "
    "other_discount decimal(18,4), discount_value decimal(18,4), discount_reversal decimal(18,4)"
)

PRODUCT_MASTER = (
    "product_id long, product_code string, company_code string, main_code string, product_name string, "
    "display_name string, type_title string, category_title string, brand_title string, segment_title string, "
    "variant_name string, principal_id int, unit_per_carton int, unit_weight decimal(18,4), tonnage_factor int, "
    "uom string, packaging_type string, active boolean"
)


def product(pid, pack, weight, factor, brand="B1", category="C1"):
    w = None if weight is None else Decimal(str(weight))
    return (pid, f"P{pid}", f"CP{pid}", f"M{pid}", f"Product {pid}", f"Product {pid}", "T", category, brand, "S",
            None, 1, pack, w, factor, "PCS", "Box", True)


def sale(invoice, outlet, pid, status, type_, route, net, pieces=10, booker=1, day=dt.date(2026, 2, 3),
         distributor=1, invoice_day=None, batch=None):
    d = Decimal(str(net))
    return (invoice, distributor, outlet, booker, None, None, pid, batch, invoice_day or day, day, status, type_,
            route, pieces, pieces, 0, None, None, Decimal(0), Decimal(0), None, None, None, d, Decimal(0), d, d,
            None, None, None, None, None)
