"""headway: transit delay analytics and forecasting on Spark.

Turns landed status, crowding and weather feeds into a validated panel of
(timestamp, line) observations, builds past-only features, trains and
evaluates delay regressors, explains them, scores forecast requests and
produces operational reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function, so the same code runs on a laptop and on
a cluster.
"""

__version__ = "0.1.0"
