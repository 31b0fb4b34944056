"""The closed-form trends agree with MLlib's elastic-net linear regression."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from salesdeck.operators.forecast import ELASTIC_NET, REG_PARAM
from salesdeck.plans import serving
from tests.conftest import tables_dir


@pytest.mark.parametrize("target", ["num_customers", "overall_sales", "overall_profit"])
def test_closed_form_matches_mllib(spark, target):
    root = tables_dir("sf0.01")
    series = serving.filled_daily_metrics(spark, root)
    data = VectorAssembler(inputCols=["day_index"], outputCol="features").transform(
        series.select("day_index", F.col(target).cast("double").alias("label")))
    model = LinearRegression(maxIter=10, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET).fit(data)
    ours = {r.target: r for r in serving.trend_models(spark, root).collect()}[target]
    assert ours.slope == pytest.approx(model.coefficients[0], rel=1e-6, abs=1e-9)
    assert ours.intercept == pytest.approx(model.intercept, rel=1e-6, abs=1e-9)
