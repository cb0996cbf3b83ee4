"""Sales forecasts: their error, what they learn from, and the stored model."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import oracle
from storewright import jobs
from storewright.plans import forecast
from storewright.sinks.store import TableStore

UNTIL = dt.date(2025, 6, 16)


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_error_against_repeating_the_recent_mean(spark, scratch_dir, export):
    root = oracle.export_dir(export)
    found = jobs.forecast_product_sales(spark, root, work=scratch_dir).toPandas()
    units = TableStore(spark, scratch_dir).read("daily_units").toPandas()
    assert len(found) == 14 * jobs.silver_products(spark, root).count()
    assert found.forecast_units.notna().all() and (found.forecast_units >= 0).all()

    sold = units.set_index(["product_id", "order_date"]).units.to_dict()
    assert [sold.get(k, 0) for k in zip(found.product_id, found.forecast_date)] == found.units_sold.tolist()
    recent = units[(units.order_date > UNTIL - dt.timedelta(28)) & (units.order_date <= UNTIL)]
    plain = found.product_id.map(recent.groupby("product_id").units.sum() / 28).fillna(0)
    error = lambda guess: ((guess - found.units_sold) ** 2).sum()
    assert error(found.forecast_units) < error(plain)


def _units(spark, later=0):
    """Made-up sales: product 1 sells 10 a day and 30 on Saturdays, 2 a tenth of it; on one day all sell tenfold."""
    rows = []
    for n in range(140):
        day = UNTIL - dt.timedelta(n)
        units = (30 if day.weekday() == 5 else 10) * (10 if n == 9 else 1)
        rows += [(1, day, 10 * units), (2, day, units)]
    rows += [(1, UNTIL + dt.timedelta(1), later), (3, UNTIL + dt.timedelta(1), later), (4, UNTIL, -5)]
    return spark.createDataFrame(rows, "product_id long, order_date date, units long")


def test_levels_follow_the_week_and_not_the_future(spark, scratch_dir):
    products = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "product_id long")
    found = []
    for later in (0, 1000):
        store = TableStore(spark, f"{scratch_dir}/{later}")
        assert not forecast.is_trained(store, UNTIL)
        forecast.train(store, _units(spark, later), UNTIL)
        assert forecast.is_trained(store, UNTIL) and not forecast.is_trained(store, UNTIL + dt.timedelta(1))
        found.append(forecast.forecast(store, products, UNTIL + dt.timedelta(1), UNTIL + dt.timedelta(7)).toPandas())
    both = [f.sort_values(["product_id", "forecast_date"]).reset_index(drop=True) for f in found]
    pd.testing.assert_frame_equal(*both)
    for r in both[0].itertuples():
        day = 30 if r.forecast_date.weekday() == 5 else 10
        assert r.forecast_units == pytest.approx({1: 10 * day, 2: day}.get(r.product_id, 0), rel=0.02)


def test_without_any_sales_all_forecasts_are_zero(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    forecast.train(store, _units(spark).limit(0), UNTIL)
    found = forecast.forecast(store, spark.createDataFrame([(1,)], "product_id long"), UNTIL, UNTIL)
    assert [r.forecast_units for r in found.collect()] == [0.0]
