from pyspark.sql import functions as F

from tallyfield.ml.intervals import ResidualInterval


def test_interval_fit_computes_each_prediction_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    predict_udf = F.udf(lambda x: call_count.add(1) or x / 2, "double")
    df = spark.range(0, 40, numPartitions=2).withColumns(
        {"label": F.col("id"), "prediction": predict_udf("id")}
    )
    sampled_residuals = ResidualInterval(keyCols=["id"], nDraws=30).fit(df)["draws"]
    assert call_count.value == 40
    assert len(sampled_residuals) == 30 and set(sampled_residuals) <= {
        x / 2 for x in range(40)
    }
