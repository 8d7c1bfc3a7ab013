"""Train, save and apply the models on the export or stored warehouse at ``path``.

Models are saved under ``target``, by default a new folder in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models import delivery, segments
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.scratch import materialize, resolve_output_folder
from tallyloom.warehouse.storage import open_mart
from tallyloom.warehouse.tables import INVOICE_LINES

log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession, path: str, target: str | None = None, as_of: date | None = None
) -> DataFrame:
    """Train and save a five-segment model, then assign a segment to every customer with a purchase."""
    mart = open_mart(spark, path, as_of)
    folder = TableFolder(spark, resolve_output_folder(spark, target))
    invoices = mart.staging.read("stg_sales_invoice")
    profiles = materialize(
        segments.buying_profiles(invoices, mart.customers(), mart.as_of)
    )
    folder.replace(segments.SEGMENT_MODEL, segments.train_segment_model(profiles))
    return segments.assign_segments(profiles, folder.read(segments.SEGMENT_MODEL))


def delivery_date_forecast(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on deliveries before ``cutoff`` and forecast lead times for orders placed on or after it.

    The forecast uses the saved model. The model and baseline errors are logged and stored.
    """
    mart = open_mart(spark, path)
    folder = TableFolder(spark, resolve_output_folder(spark, target))
    orders, order_lines = map(
        mart.staging.whatever_owner, ("stg_sales_order", "stg_sales_order_item")
    )
    history = materialize(
        delivery.build_order_history(orders, order_lines, mart.rows(INVOICE_LINES))
    )
    train_df = delivery.select_training_orders(history, cutoff)
    test_df = history.filter(F.col("order_date") >= cutoff)

    model_path = folder.location(f"delivery_model-{uuid4().hex}")
    delivery.train_delivery_model(train_df).save(model_path)
    forecast = delivery.forecast_delivery(
        test_df, LinearRegressionModel.load(model_path)
    )

    folder.replace(
        "delivery_model",
        delivery.evaluate_forecast(forecast, train_df).withColumn(
            "path", F.lit(model_path)
        ),
    )
    log.info("delivery model: %s", folder.read("delivery_model").first().asDict())
    return forecast
