"""Table-agnostic estimators and metrics.

MLlib is used where it provides the model. The rest (negative binomial regression, Poisson boosting, a lasso path
and Shapley values) is fitted from distributed aggregates computed by Spark. ``stages`` and ``search`` expose the
count models and their preprocessing to ``pyspark.ml`` pipelines.
"""
