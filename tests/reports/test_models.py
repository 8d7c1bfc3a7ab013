from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.regression import LinearRegressionModel

from tallyloom.definitions import sql_definition
from tallyloom.models.queries import customer_clusters, delivery_date_forecast
from tallyloom.models.segments import PROFILE_COLUMNS, SEGMENT_MODEL, assign_segments
from tallyloom.sources.folder import TableFolder
from tests.support.compare import assert_same_table, run_sql
from tests.support.exports import customer, invoice, order, read_file, write_export
from tests.support.spark import collect_by_key, values

CUTOFF = date(2025, 7, 1)


def delivery_times(path, condition):
    return run_sql(
        sql_definition(delivery_date_forecast, "delivery_times"), path
    ).filter(condition)


@pytest.mark.parametrize("data", ["sample_export", "messy_export", "empty_export"])
def test_every_buyer_has_profile_and_segment(request, spark, data):
    path = request.getfixturevalue(data)
    result = customer_clusters(spark, path).toArrow()
    profiles = run_sql(sql_definition(customer_clusters, "buying_profiles"), path)
    assert_same_table(result.drop_columns("segment"), profiles)
    assert set(result["segment"].to_pylist()) <= set(range(5))


@pytest.mark.parametrize("data", ["sample_export", "large_export"])
def test_clusters_are_compact_and_non_empty(request, spark, data):
    customers_pdf = customer_clusters(spark, request.getfixturevalue(data)).toPandas()
    features = np.log1p(
        customers_pdf[list(PROFILE_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), customers_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_saved_model_assigns_segments_to_new_customers(spark, sample_export, target):
    clustered_df = customer_clusters(spark, sample_export, target)
    new_customers_df = clustered_df.withColumnRenamed("segment", "twin_segment").where(
        "invoice_count > 1"
    )
    predictions_df = assign_segments(
        new_customers_df, TableFolder(spark, target).read(SEGMENT_MODEL)
    )
    assert values(predictions_df, "segment") == values(predictions_df, "twin_segment")


def test_identical_profiles_form_one_segment(spark, export):
    customer_ids = ["C1", "C2", "C3"]
    invoices = [invoice(name, customer=name) for name in customer_ids]
    path = export(
        customer_master=[customer(name) for name in customer_ids],
        sales_invoice=invoices,
    )
    assert values(customer_clusters(spark, path), "segment") == [0, 0, 0]


@pytest.mark.parametrize("data", ["messy_export", "empty_export"])
def test_every_recent_order_has_forecast(request, spark, data):
    path = request.getfixturevalue(data)
    result = delivery_date_forecast(spark, path).toArrow()
    recent_orders = delivery_times(path, pc.field("order_date") >= CUTOFF)
    assert_same_table(
        result.drop_columns("predicted_days"),
        recent_orders.drop_columns("delivered_on"),
    )
    assert all(0 <= days < np.inf for days in result["predicted_days"].to_pylist())


@pytest.mark.parametrize("data", ["sample_export", "large_export"])
def test_forecast_beats_median_baseline_on_holdout_set(request, spark, data, target):
    path = request.getfixturevalue(data)
    holdout_pdf = delivery_date_forecast(spark, path, target).toPandas().dropna()
    train_pdf = delivery_times(path, pc.field("delivered_on") < CUTOFF).to_pandas()
    mae = (holdout_pdf.predicted_days - holdout_pdf.actual_days).abs().mean()
    baseline_mae = (
        (train_pdf.actual_days.median() - holdout_pdf.actual_days).abs().mean()
    )
    assert mae <= 0.75 * baseline_mae
    report = TableFolder(spark, target).read("delivery_model").first()
    assert (report.orders, report.model_mae, report.baseline_mae) == pytest.approx(
        (len(holdout_pdf), mae, baseline_mae)
    )
    assert LinearRegressionModel.load(report.path).numFeatures > 0


def test_forecast_has_no_leakage_from_post_cutoff_data(spark, sample_export, tmp_path):
    tables = {
        name: read_file(sample_export, name)
        for name in ("sales_order_item", "sales_invoice_item")
    }
    orders = [
        row | {"status": None, "modified": None}
        for row in read_file(sample_export, "sales_order")
    ]
    invoices = read_file(sample_export, "sales_invoice")
    pre_cutoff_invoices = [
        row for row in invoices if (row["posting_date"] or date.max) < CUTOFF
    ]
    censored_export = write_export(
        tmp_path, sales_order=orders, sales_invoice=pre_cutoff_invoices, **tables
    )
    full_forecast, censored_forecast = (
        collect_by_key(
            delivery_date_forecast(spark, path), "order_id", "predicted_days"
        )
        for path in (sample_export, censored_export)
    )
    assert full_forecast == pytest.approx(censored_forecast, abs=1e-3)


def test_forecast_falls_back_to_promised_lead_time_without_history(spark, export):
    path = export(
        sales_order=[order("promised", delivery_date="2026-03-11"), order("open-ended")]
    )
    forecast = collect_by_key(
        delivery_date_forecast(spark, path), "order_id", "predicted_days"
    )
    assert forecast == {"promised": 10, "open-ended": 0}
