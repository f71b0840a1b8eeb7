"""Price regression jobs over the housing records table ``housing``.

Features are every column but the label ``medv``, in table order; rows with a
null anywhere are left out.  Splits are seeded (seed 11, 70/30).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import regression as rg
from strata.session import cut_lineage, read_table
from strata.sources import formats

SEED = 11


def housing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "housing")


def housing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays and labels of the complete housing rows."""
    return rg.assemble(housing(spark, tables_dir))


HOUSING_FEATURES_SQL = """
SELECT [crime_rate, zoned_pct, industry_pct, by_river, nox, rooms, age_pct, dist_jobs,
        highway_idx, tax_rate, pupil_teacher, low_status_pct]::DOUBLE[] AS features,
       CAST(medv AS DOUBLE) AS medv
FROM housing
WHERE COLUMNS(*) IS NOT NULL
"""


def _split(spark: SparkSession, tables_dir: str):
    raw = housing(spark, tables_dir)
    size = len(rg.feature_columns(raw))
    return cut_lineage(rg.split(rg.assemble(raw), SEED)), size, rg.feature_columns(raw)


def housing_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with their seeded 70/30 split."""
    data, _size, _names = _split(spark, tables_dir)
    return data


def housing_least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact least-squares coefficients of price on all features, all complete rows."""
    raw = housing(spark, tables_dir)
    names = rg.feature_columns(raw)
    model = rg.fit_linear(rg.assemble(raw), len(names))
    return rg.coefficients(spark, model, names)


def price_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares fitted on train; errors on both splits."""
    data, size, _names = _split(spark, tables_dir)
    model = rg.fit_linear(data.filter(F.col("split") == "train"), size)
    return rg.evaluate(model, data, size)


def linear_model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each training price lies from the fitted least squares price."""
    data, size, _names = _split(spark, tables_dir)
    train = data.filter(F.col("split") == "train")
    fitted = rg.residuals(rg.fit_linear(train, size), train, size)
    return fitted.select("features", rg.LABEL, "prediction", "residual")


def price_forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest fitted on train; errors on both splits."""
    data, size, _names = _split(spark, tables_dir)
    model = rg.fit_forest(data.filter(F.col("split") == "train"), size, seed=SEED)
    return rg.evaluate(model, data, size)


def fit_both(spark: SparkSession, raw: DataFrame):
    """Assemble, split and fit both models; returns the error table and the linear model."""
    names = rg.feature_columns(raw)
    size = len(names)
    data = cut_lineage(rg.split(rg.assemble(raw), SEED))
    train = data.filter(F.col("split") == "train")
    linear = rg.fit_linear(train, size)
    forest = rg.fit_forest(train, size, seed=SEED)
    errors = rg.evaluate(linear, data, size).select(F.lit("linear").alias("model"), "*").unionByName(
        rg.evaluate(forest, data, size).select(F.lit("forest").alias("model"), "*")
    )
    return errors, linear, names


def price_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models, both splits: rows, R^2 and RMSE."""
    errors, _linear, _names = fit_both(spark, housing(spark, tables_dir))
    return errors


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Housing price regression")
    parser.add_argument("csv", help="housing CSV with a header; the label is the last column")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("price-prediction").getOrCreate()
    raw = formats.read_csv(spark, args.csv, infer=True)
    label = raw.columns[-1]
    raw = raw.withColumnRenamed(label, rg.LABEL) if label != rg.LABEL else raw
    errors, linear, names = fit_both(spark, raw)
    rg.coefficients(spark, linear, names).show(truncate=False)
    errors.show(truncate=False)


if __name__ == "__main__":
    main()
