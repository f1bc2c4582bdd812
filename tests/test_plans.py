import pytest

from starmart.operators.cleaning import silver_invoices
from starmart.operators.quality import quality_counts
from starmart.plans import analytics, warehouse
from starmart.sources.tables import invoice_lines
from tests.compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_run_without_python(spark):
    folder = data_dir("sf0.001")
    for df in (silver_invoices(invoice_lines(spark, folder)), warehouse.best_sellers(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = invoice_lines(spark, data_dir("sf0.001")).select("line_id", "quantity")
    plan = _plan(df)
    assert "ReadSchema: struct<line_id:bigint,quantity:string>" in plan


def test_calendar_join_is_broadcast(spark):
    plan = _plan(warehouse.grouped_sum(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job, unused", [
    ("frequent_itemsets", {"description", "customer_id", "country"}), ("similar_products", {"invoice", "customer_id", "country"}),
    ("approx_customers_by_level", {"invoice", "description"})])
def test_jobs_clean_only_the_columns_they_use(spark, monkeypatch, job, unused):
    cleaned = []

    def noted(*args, **kwargs):
        cleaned.append(silver_invoices(*args, **kwargs))
        return cleaned[-1]

    monkeypatch.setattr(analytics, "silver_invoices", noted)
    assert getattr(analytics, job)(spark, data_dir("sf0.001")).count() > 0
    assert len(cleaned) == 1 and not unused & set(cleaned[0].columns)


def test_quality_counts_shuffle_only_the_invoice(spark):
    plan = quality_counts(invoice_lines(spark, data_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert "_compared" in plan and "Aggregate [load_date" in plan
    assert not any("description" in line for line in plan.splitlines() if "Aggregate [" in line)
