"""The scorecard and the backtest against SQL, also on odd rows."""

import pytest

from tests.helpers import assert_same, duck
from tokomart.plans import sales, scorecard


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scorecard_and_backtest_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    card = scorecard.monthly_scorecard(spark, data_dir).toPandas()
    assert_same(card, duck(data_dir, scorecard.MONTHLY_SCORECARD_SQL))
    errors = sales.sales_forecast_backtest(spark, data_dir).toPandas()
    assert_same(errors, duck(data_dir, sales.SALES_FORECAST_BACKTEST_SQL))


def test_backtest_on_a_straight_line(spark):
    """A city that grows by 10 a month is predicted exactly; a missing month is not counted."""
    months = [m for m in range(1, 10) if m != 8]
    rows = spark.createDataFrame([("A", f"2024-{m:02d}-03", 10.0 * m) for m in months], "city string, d string, total_amount double")
    got = sales.backtest(rows.selectExpr("city", "cast(d as date) as transaction_date", "total_amount")).collect()
    # origins are June, July and September; July is one month after June, September three and two after them
    assert {(r.horizon, r.forecasts, round(r.trend_error, 6), r.repeat_error) for r in got} == {
        (1, 1, 0.0, 10.0), (2, 1, 0.0, 20.0), (3, 1, 0.0, 30.0)
    }
