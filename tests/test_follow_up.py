import datetime as dt

import pytest

from salesgrid.operators import follow_up as U
from salesgrid.operators import sales as S
from salesgrid.plans import follow_up as jobs
from salesgrid.plans import follow_up_sql as sql
from tests.compare import assert_same
from tests.rows import PRODUCT_MASTER, SALES_DUMP, product, sale

CASES = [
    (jobs.booker_daily_sales, sql.BOOKER_DAILY_SALES),
    (jobs.outlet_channel_rollup, sql.OUTLET_CHANNEL_ROLLUP),
    (jobs.undelivered_order_backlog, sql.UNDELIVERED_ORDER_BACKLOG),
    (jobs.outlet_last_activity, sql.OUTLET_LAST_ACTIVITY),
    (jobs.stock_by_batch_expiry, sql.STOCK_BY_BATCH_EXPIRY),
    (jobs.primary_tax_and_value, sql.PRIMARY_TAX_AND_VALUE),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, statement):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), source, statement)


def test_daily_sheet_compares_with_the_day_before(spark):
    first = dt.date(2026, 2, 3)
    lines = S.sales_lines(
        spark.createDataFrame(
            [
                sale("I1", 1, 1, "Settled", "Sales", "R", 100, day=first),
                sale("I2", 1, 1, "Open", "Sales", "R", 40, day=first),
                sale("I3", 1, 1, "Settled", "Return", "R", -30, pieces=-3, day=first + dt.timedelta(days=2)),
            ],
            SALES_DUMP,
        ),
        spark.createDataFrame([product(1, 12, 250, None)], PRODUCT_MASTER),
    )
    bookers = spark.createDataFrame([(1, 7), (2, 7)], "staff_id long, distribution_id long")
    rows = {(r.order_booker_id, r.date.day): r for r in U.booker_daily_sales(bookers, lines).collect()}
    assert len(rows) == 6
    got = {k: (r.booked_value, r.delivered_value, r.previous_value, r.change) for k, r in rows.items()}
    assert got[1, 3] == (140, 100, 0, 100)
    assert got[1, 4] == (0, 0, 100, -100)
    assert got[1, 5] == (-30, -30, 0, -30)
    assert got[2, 4] == (0, 0, 0, 0)
    later = U.booker_daily_sales(bookers, lines, lo="2026-02-04", hi="2026-02-04").where("order_booker_id = 1").first()
    assert later.previous_value == 100
