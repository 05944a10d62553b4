"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import coverage as C
from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import sales as S
from salesgrid.operators import stock as ST
from salesgrid.operators import targets as T
from salesgrid.operators.calendar import dim_date, selected_months
from tests.rows import PRODUCT_MASTER, SALES_DUMP, product, sale


def test_keys_and_units(spark):
    products = spark.createDataFrame(
        [product(1, 12, 250, None), product(2, 24, 500, 0), product(3, 6, 1000, 800), product(4, 0, 100, 1000)],
        PRODUCT_MASTER,
    )
    day = dt.date(2026, 7, 6)
    rows = [
        sale("I1", 7, 1, "Settled", "Sales", "R", 1, pieces=30, day=day),
        sale("I2", 7, 1, "Settled", "Return", "R", -1, pieces=-30, day=day),
        sale("I3", 7, 2, "Settled", "Sales", "R", 1, pieces=48, day=day),
        sale("I4", 7, 3, "Settled", "Sales", "R", 1, pieces=10, day=day),
        sale("I5", 7, 4, "Settled", "Sales", "R", 1, pieces=5, day=day),
        sale("I6", 7, 99, "Settled", "Sales", "R", 1, pieces=5, day=day),  # unknown product: dropped
        sale("I7", 7, 1, "Settled", "Sales", "R", 1, pieces=5, day=None),  # no delivery date: dropped
    ]
    fact = FX.secondary_sales_fact(spark.createDataFrame(rows, SALES_DUMP), products)
    got = {r.invoice_code: r for r in fact.collect()}
    assert set(got) == {"I1", "I2", "I3", "I4", "I5"}
    assert (got["I1"].cases, got["I1"].loose_pieces) == (2, 6)
    assert (got["I2"].cases, got["I2"].loose_pieces) == (-2, -6)
    assert got["I1"].total_kg == pytest.approx(7.5) and got["I1"].total_tons == pytest.approx(0.0075)
    assert got["I2"].total_tons == pytest.approx(-0.0075)
    assert (got["I3"].cases, got["I3"].loose_pieces, got["I3"].total_tons) == (2, 0, pytest.approx(0.024))
    assert (got["I4"].cases, got["I4"].loose_pieces, got["I4"].total_tons) == (1, 4, pytest.approx(0.0125))
    assert (got["I5"].cases, got["I5"].loose_pieces) == (None, None)
    assert got["I5"].total_kg == pytest.approx(0.5)
    assert got["I1"].customer_key == 1007 and got["I1"].date_key == "06072026"
    assert got["I1"].discount_value == Decimal("0.0000")


BATCH_PRICES = (
    "batch_code_id long, batch_code_name string, product_id long, product_detail_id long, expiry_date date, "
    "distribution_case_price decimal(18,4), retail_case_price decimal(18,4), consumer_case_price decimal(18,4), "
    "price_active boolean, tax_id int, tax_description string, tax_percentage decimal(18,4)"
)


def test_batch_unit_prices_and_tax(spark):
    products = spark.createDataFrame([product(1, 12, 250, None), product(2, 0, 250, None)], PRODUCT_MASTER)
    p = [Decimal(1080), Decimal(1200), Decimal(1416)]
    rows = [
        (10, "B-10", 1, 5, None, *p, True, 1, "MRP 18%", Decimal(18)),
        (10, "B-10", 1, 5, None, *p, True, 2, " gst 17% ", Decimal(17)),
        (11, "B-11", 1, 5, None, *p, True, 3, "Exempt Goods", Decimal(0)),
        (12, "B-12", 1, 5, None, *p, True, 4, None, Decimal(0)),
        (13, "B-13", 2, 6, None, *p, True, 1, "MRP 18%", Decimal(18)),  # pack 0: prices NULL
    ]
    dim = D.dim_batch(spark.createDataFrame(rows, BATCH_PRICES), products)
    got = {(r.batch_key, r.tax_id): r for r in dim.collect()}
    assert set(got) == {(10, 1), (10, 2), (13, 1)}
    mrp, gst = got[(10, 1)], got[(10, 2)]
    assert (mrp.invoice_price, mrp.trade_price, mrp.retail_price) == (Decimal(90), Decimal(100), Decimal(118))
    assert (mrp.tax, mrp.invoice_price_without_tax) == (Decimal(18), Decimal(72))
    assert (gst.retail_price, gst.tax, gst.invoice_price_without_tax) == (Decimal(100), Decimal("14.53"), Decimal("75.47"))
    assert got[(13, 1)].invoice_price is None
    from salesgrid.operators.loads import key_problems

    problems = key_problems(dim, ["batch_key"]).collect()
    assert [(r.key_value, r.reason, r.row_count) for r in problems] == [("10", "duplicate", 2)]


STAFF = (
    "staff_id long, role string, distribution_id long, code string, staff_name string, status_flag int, "
    "user_id string, designation_id int, designation string, email string, phone string, "
    "localities array<string>, sub_localities array<string>"
)


def test_booker_localities_and_link(spark):
    staff = spark.createDataFrame(
        [
            (1, "OrderBooker", 1, "OB1", "Booker One", 1, "u1", 1, "Order Booker", None, None, ["North", "East", "North", None], []),
            (2, "OrderBooker", 1, "OB2", "Booker Two", None, "u2", 1, "Order Booker", None, None, [], [None]),
            (3, "OrderBooker", 1, "SV", "Supervisor", 1, "u3", 2, "Supervisor", None, None, ["West"], []),
            (4, "Salesman", 1, "S1", "Salesman One", 1, "u1", 3, "Salesman", None, None, [], []),
            (5, "Salesman", 1, "S2", "Salesman Two", 1, "u2", 3, "Salesman", None, None, [], []),
            (6, "Salesman", 1, "S3", "Salesman Three", 1, "u2", 3, "Salesman", None, None, [], []),
        ],
        STAFF,
    )
    dim = {r.order_booker_id: r for r in D.dim_booker(staff).collect()}
    assert set(dim) == {1, 2}
    assert dim[1].locality == "East, North" and dim[1].sub_locality is None
    assert dim[1].status == "Active" and dim[2].status == "InActive"
    link = {r.order_booker_id: (r.salesman_id, r.salesman_key) for r in D.link_booker_salesman(staff).collect()}
    assert link == {1: (4, 1004), 2: (None, None)}


PRIMARY = (
    "doc_id long, doc_kind string, distribution_id long, manufacturer_invoice_date date, return_date date, "
    "manufacturer_invoice_number string, invoice_number string, stock_type string, stock_status string, "
    "is_auto_da boolean, created_on timestamp_ntz, line_no int, product_id long, batch_code string, "
    "expiry_date date, cartons int, pieces int, gst_rate decimal(18,4), gst_value decimal(18,4), "
    "invoice_price_case decimal(18,4), retail_price_case decimal(18,4), consumer_price_case decimal(18,4), "
    "value_without_tax decimal(18,4), total_tax decimal(18,4), total_value_with_tax decimal(18,4), "
    "net_amount decimal(18,4), to_amount decimal(18,4), to_percentage_value decimal(18,4)"
)


def _primary(kind, status, auto, line, cartons, pieces):
    ts = dt.datetime(2026, 2, 1, 10)
    return (1, kind, 1, dt.date(2026, 2, 1), dt.date(2026, 2, 2) if kind == "Return" else None, "M1", "N1", "Saleable",
            status, auto, ts, line, 1, "B", None, cartons, pieces, None, None, None, None, None, None, None, None,
            Decimal(10), None, None)


def test_primary_ledger_groups_and_signs(spark):
    products = spark.createDataFrame([product(1, 12, 250, None)], PRODUCT_MASTER)
    lines = [_primary("Order", "PO", False, 1, 2, 7), _primary("Order", "PO", False, 2, None, 7)]
    ledger = FX.primary_ledger(spark.createDataFrame(lines, PRIMARY), products).collect()
    assert len(ledger) == 1
    assert (ledger[0].total_pieces, ledger[0].cases, ledger[0].total_kg) == (38, 2, pytest.approx(9.5))
    assert ledger[0].to_amount == 0
    rejected = [_primary("Order", "Rejected", True, 1, 2, 7), _primary("Order", None, True, 2, 2, 7)]
    assert FX.primary_ledger(spark.createDataFrame(rejected, PRIMARY), products).count() == 0
    returns = [_primary("Return", "Rejected", None, 1, 2, 7), _primary("Return", "Rejected", None, 2, None, 7)]
    r = FX.primary_ledger(spark.createDataFrame(returns, PRIMARY), products).collect()[0]
    assert (r.type, r.total_pieces, r.cases, r.total_kg, r.net_amount) == ("Return", -38, -2, pytest.approx(-9.5), -20)


ROUTES = (
    "customers_route_id long, distribution_id long, order_booker_id long, customer_id long, weeks string, "
    "day_name string, is_route boolean, visit_date date, route_name string, created_on timestamp_ntz"
)
OUTLETS = "customer_id long, active boolean"
VISITS = (
    "visit_id long, distribution_id long, order_booker_id long, customer_id long, customers_route_id long, "
    "visited_at timestamp_ntz, outcome string"
)


def _coverage_case(spark):
    day = dt.date(2026, 2, 3)
    products = spark.createDataFrame(
        [product(1, 12, 250, None, brand="B1"), product(2, 12, 250, None, brand="B2")], PRODUCT_MASTER
    )
    sales = spark.createDataFrame(
        [
            sale("I1", 1, 1, "Settled", "Sales", "North", 100),
            sale("I1", 1, 2, "Settled", "Sales", "North", 50),
            sale("I2", 2, 1, "Settled", "Sales", "Unplaned Route", 40),
            sale("I3", 2, 1, " settled", "SALES ", "  ", 10),
            sale("I4", 3, 2, "Settled", "Sales", None, 20),
            sale("I5", 1, 1, "Settled", "Return", "North", -30),
            sale("I6", 4, 1, "Pending", "Sales", "North", 70),
        ],
        SALES_DUMP,
    )
    created = dt.datetime(2026, 1, 27)
    routes = spark.createDataFrame(
        [
            (1, 1, 1, 1, "1", "Tue", True, day, "North", created),
            (2, 1, 1, 4, "1", "Tue", True, day, "North", created),
            (3, 1, 1, 5, "1", "Tue", True, day, "North", created),
            (4, 1, 1, 6, "1", "Tue", False, day, "North", created),
        ],
        ROUTES,
    )
    outlets = spark.createDataFrame([(1, True), (4, True), (5, False), (6, True)], OUTLETS)
    staff = spark.createDataFrame(
        [(1, "OrderBooker", 1, "OB1", "Booker", 1, "u1", 1, "Order Booker", None, None, [], [])], STAFF
    )
    at = dt.datetime(2026, 2, 3, 11)
    visits = spark.createDataFrame(
        [
            (1, 1, 1, 8, None, at, "NonProductive"),
            (2, 1, 1, 8, None, at, "nonproductive "),
            (3, 1, 1, 4, 2, at, "NonProductive"),
        ],
        VISITS,
    )
    lines = S.sales_lines(sales, products)
    cov = C.assigned_shops(
        C.planned_shops(routes, outlets, staff), C.unplanned_sale_shops(lines), C.unplanned_failed_shops(visits)
    )
    return lines, cov


def test_coverage_and_productivity(spark):
    lines, cov = _coverage_case(spark)
    got = sorted((r.customer_id, r.src) for r in cov.collect())
    assert got == [(1, "PJP"), (2, "UnplannedProductiveShops"), (2, "UnplannedProductiveShops"), (4, "PJP"),
                   (8, "Unplanned_NonProductiveShops")]
    booked = S.booked_vs_delivered(lines).first()
    assert booked.booked_value == 260 and booked.delivered_value == 190
    counts = S.productive_counts(lines).first()
    assert (counts.productive_calls, counts.unique_productive_outlets, counts.unique_sku_sold, counts.total_sku_sold) == (4, 3, 2, 5)
    split = S.outlets_by_route_plan(lines).first()
    assert (split.planned_productive_outlets, split.unplanned_productive_outlets) == (1, 2)
    assigned = C.assigned_counts(cov).first()
    assert (assigned.assigned_unique, assigned.assigned_scheduled) == (4, 5)
    rates = C.productivity_rates(lines, cov).first()
    assert (rates.unique_productivity, rates.scheduled_productivity) == (pytest.approx(0.75), pytest.approx(0.8))
    brand = C.productivity_rates(lines, cov, "B2").first()
    assert (brand.unique_productivity, brand.scheduled_productivity) == (pytest.approx(0.5), pytest.approx(0.4))


TARGETS = (
    "distribution_id long, target_level string, order_booker_id long, product_id long, target_month int, "
    "target_year int, target_pieces int, target_tonnage double, target_value decimal(18,4)"
)


def test_targets_by_day_and_selection(spark):
    rows = spark.createDataFrame(
        [(1, "Booker", 1, 1, 2, 2024, 10, 200.0, None), (1, "Booker", 2, 1, 2, 2024, None, 90.0, None),
         (1, "Booker", 2, 1, 2, 2024, None, None, None)],
        TARGETS,
    )
    by_day = T.targets_by_day(rows, dim_date(spark, "2024-02-01", "2024-02-29"))
    days = by_day.collect()
    assert len(days) == 29 and all(r.target_tons == pytest.approx(10.0) for r in days)
    assert by_day.agg(F.sum("target_tons")).first()[0] == pytest.approx(290.0)
    week = selected_months(spark, "2024-02-05", "2024-02-11")
    sel = T.target_for_selected_days(rows, week).first()
    assert (sel.selected_days, sel.days_in_month, sel.target_tons_selected) == (7, 29, pytest.approx(70.0))
    whole = T.targets_for_selection(rows, week).first()
    assert (whole.months, whole.target_tons) == (1, pytest.approx(290.0))


SNAPSHOTS = "distribution_id long, product_id long, batch_code string, stock_type string, snapshot_at timestamp_ntz, total_pieces int, hold_pieces int"


@pytest.mark.parametrize(
    "lo,hi,opening,closing",
    [("2026-02-01", "2026-02-03", 5, 9), ("2026-02-02", "2026-02-02", 7, None), ("2026-02-03", "2026-02-03", None, 9),
     ("2026-02-01", "2026-02-28", 5, None)],
)
def test_opening_and_closing_stock(spark, lo, hi, opening, closing):
    products = spark.createDataFrame([product(1, 12, 250, None)], PRODUCT_MASTER)
    snaps = spark.createDataFrame(
        [(1, 1, "B", "Saleable", dt.datetime(2026, 1, 31, 22), 5, 0),
         (1, 1, "B", "Saleable", dt.datetime(2026, 2, 1, 22), 4, 0),
         (1, 1, "B", "Damaged", dt.datetime(2026, 2, 1, 23), 3, 0),
         (1, 1, "B", "Saleable", dt.datetime(2026, 2, 3, 22), 9, 0)],
        SNAPSHOTS,
    )
    rows = ST.stock_rows(snaps, products)
    o = {(r.year, r.month): r.opening_pieces for r in ST.opening_stock(rows, lo, hi).collect()}
    c = {(r.year, r.month): r.closing_pieces for r in ST.closing_stock(rows, lo, hi).collect()}
    assert o == {(2026, 2): opening} and c == {(2026, 2): closing}
