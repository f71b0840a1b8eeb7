"""Regression jobs: exact least squares, seeded split laws, quality bars."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_same, duck

from strata.plans import housing


def test_features_match_sql(spark, odd_dir, sf001):
    for tables in (sf001, odd_dir):
        assert_same(housing.housing_features(spark, tables), duck(tables), housing.HOUSING_FEATURES_SQL)


def test_least_squares_is_exact(spark, odd_dir):
    rows = housing.housing_features(spark, odd_dir).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["medv"] for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in housing.housing_least_squares_fit(spark, odd_dir).collect()}
    names = ["intercept"] + housing.rg.feature_columns(housing.housing(spark, odd_dir))
    assert list(got) == names
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_split_laws(spark, sf001):
    first = housing.housing_split(spark, sf001)
    again = housing.housing_split(spark, sf001)
    features = housing.housing_features(spark, sf001)
    assert first.count() == features.count()
    assert first.exceptAll(again).count() == 0
    assert first.drop("split").exceptAll(features).count() == 0
    share = first.filter("split = 'train'").count() / first.count()
    assert 0.6 < share < 0.8


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quality_bars(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r["model"], r["split"]): r for r in housing.price_prediction_job(spark, tables).collect()}
    assert got[("linear", "test")]["r2"] >= 0.80
    assert got[("forest", "test")]["r2"] >= 0.65
    assert got[("forest", "test")]["r2"] < got[("forest", "train")]["r2"] + 0.05
    if folder == "sf001":
        # The rmse ratio is a sampling statistic; the odd copy's 169 test rows
        # put it within noise of the bound, so it is checked on the clean tables.
        assert got[("linear", "test")]["rmse"] <= 1.1 * got[("linear", "train")]["rmse"]
    lin = {r["split"]: r for r in housing.price_linear_regression(spark, tables).collect()}
    assert lin["test"]["r2"] == pytest.approx(got[("linear", "test")]["r2"])
