"""Forecast how many days an order takes to be delivered.

A ridge regression predicts the delay relative to the promised delivery date. It uses the normal
equation solver, so training takes a single pass over the orders regardless of data size.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.operators.joins import union_all

MAX_PLAUSIBLE_DAYS = 365

# Use only features available at order time to avoid data leakage.
_CATEGORICAL_FEATURES = ("territory", "currency", "company")
_NUMERIC_FEATURES = {
    "promise": "zeroifnull(promised_days)",
    "no_promise": "int(promised_days IS NULL)",
    "log_qty": "log1p(greatest(ordered_qty, 0))",
    "log_lines": "log1p(zeroifnull(line_count))",
}
_CATEGORY_HASH_BUCKETS = 256
_RIDGE_PENALTY = 0.01


def build_order_history(
    orders: DataFrame, order_lines: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Return one row per dated order with its order-time features and actual delivery date.

    The delivery date is the date of the first sales invoice that bills any of the order's lines.
    """
    invoices_by_line = invoice_lines.filter("NOT is_return").groupBy(
        F.col("order_line_id").alias("item_id")
    )
    lines = order_lines.join(
        invoices_by_line.agg(F.min("invoice_date").alias("billed_on")),
        "item_id",
        "left",
    )
    order_stats = lines.groupBy("order_id").agg(
        *alias_columns(
            line_count=F.count("*"),
            ordered_qty=F.sum("qty"),
            first_line_due=F.min("delivery_date"),
            delivered_on=F.min("billed_on"),
        )
    )
    dated_orders = orders.withColumnRenamed("transaction_date", "order_date").filter(
        "order_date IS NOT NULL"
    )
    lead_time_cols = alias_columns(
        promised_days=F.coalesce(
            _days_until("delivery_date"), _days_until("first_line_due")
        ),
        actual_days=_days_until("delivered_on"),
    )
    order_cols = (
        "order_id",
        "order_date",
        *_CATEGORICAL_FEATURES,
        "line_count",
        "ordered_qty",
    )
    return dated_orders.join(order_stats, "order_id", "left").select(
        *order_cols, "delivered_on", *lead_time_cols
    )


def select_training_orders(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the orders with a valid lead time that were delivered before ``cutoff``."""
    return history.filter("actual_days IS NOT NULL").filter(
        F.col("delivered_on") < cutoff
    )


def train_delivery_model(train_df: DataFrame) -> LinearRegressionModel:
    """Fit the model. A low-weight, zero-delay prior makes it predict the promised date when there is no history."""
    examples = train_df.selectExpr(
        "*", "double(actual_days - zeroifnull(promised_days)) AS slip", "1D AS weight"
    )
    prior = train_df.sparkSession.sql("SELECT 0D AS slip, 1E-6 AS weight")
    regression = LinearRegression(
        labelCol="slip", weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(_with_features(union_all([examples, prior])))


def forecast_delivery(orders: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return ``predicted_days`` and, where known, ``actual_days`` for rows from ``build_order_history``."""
    lead_time_exprs = (
        "actual_days",
        "greatest(promise + prediction, 0) AS predicted_days",
    )
    return model.transform(_with_features(orders)).selectExpr(
        "order_id", "order_date", *lead_time_exprs
    )


def evaluate_forecast(forecast: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a baseline that predicts the training median."""
    actual = F.col("actual_days")
    median = train_df.agg(F.median("actual_days")).scalar()
    errors = forecast.select(
        *alias_columns(
            model=F.abs(F.col("predicted_days") - actual),
            baseline=F.abs(median - actual),
        )
    )
    return errors.selectExpr(
        "count(model) AS orders",
        "avg(model) AS model_mae",
        "avg(baseline) AS baseline_mae",
    )


def _days_until(date_col: str) -> Column:
    """Return the days from the order date to ``date_col``, or null if negative or large enough to imply a typo."""
    days = F.datediff(date_col, "order_date")
    return F.when(days.between(0, MAX_PLAUSIBLE_DAYS), days)


def _with_features(orders: DataFrame) -> DataFrame:
    """Add the feature vector. Hashing needs no fitted vocabulary, so it tolerates unseen and misspelt categories."""
    feature_cols = {
        name: F.expr(expression) for name, expression in _NUMERIC_FEATURES.items()
    }
    feature_cols |= {name: F.lower(F.trim(name)) for name in _CATEGORICAL_FEATURES}
    hasher = FeatureHasher(
        numFeatures=_CATEGORY_HASH_BUCKETS,
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(orders.withColumns(feature_cols)))
