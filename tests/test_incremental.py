"""Adding days to a stored warehouse gives the tables of a full rebuild, also after a stop."""

import pytest
from pyspark.sql import functions as F

from starmart.operators.cleaning import silver_invoices
from starmart.plans import incremental
from starmart.plans.warehouse import Warehouse
from starmart.sources import commits, csv_files
from starmart.sources.tables import csv_lines, invoice_lines
from tests.compare import data_dir


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_stopped_loads_resume_to_the_tables_of_a_rebuild(spark, workdir, monkeypatch):
    folder = data_dir("sf0.001")
    landed, delivered = invoice_lines(spark, folder), csv_lines(spark, folder)
    incremental.store_first_load(spark, landed, workdir)
    before = commits.latest(spark, workdir)
    written, steps = commits.stage, []

    def breaks_off(df, base, name):
        steps.append(name)
        if len(steps) == 5:  # the second commit's products
            raise RuntimeError("stopped")
        return written(df, base, name)

    monkeypatch.setattr(commits, "stage", breaks_off)
    with pytest.raises(RuntimeError):
        incremental.load_deliveries(spark, delivered, workdir, dates_per_commit=30)
    partly = commits.latest(spark, workdir)
    assert partly.number == before.number + 1 and len(partly.loaded) == len(before.loaded) + 30
    found = incremental.incremental_warehouse_load(spark, folder, workdir, dates_per_commit=50)
    state = commits.latest(spark, workdir)

    columns = ["line_id", "load_date", *csv_files.SOURCE_COLUMNS]
    whole = Warehouse(silver_invoices(landed.select(*columns).unionByName(csv_files.csv_records(delivered).select(*columns))))
    for name, expected in {"Dim_Customer": whole.dim_customer, "Dim_Product": whole.dim_product, "Fact_Invoice": whole.fact_with(carry=["load_date"])}.items():
        assert rows(commits.read(spark, state, name), *expected.columns) == rows(expected, *expected.columns)
    added = whole.fact_with(carry=["load_date"]).where(F.col("load_date") >= delivered.agg(F.min("load_date")).first()[0])
    assert rows(found, *found.columns) == rows(added, *found.columns)
    assert incremental.load_deliveries(spark, delivered, workdir) == state


def test_a_second_loader_cannot_overwrite_a_commit(spark, workdir):
    first = commits.latest(spark, workdir)
    commits.commit(spark, workdir, first, {"T": commits.stage(spark.range(3), workdir, "T")}, ["a"])
    with pytest.raises(Exception, match="(?i)exists"):
        commits.commit(spark, workdir, first, {}, ["b"])
    state = commits.latest(spark, workdir)
    assert state.loaded == ["a"] and commits.read(spark, state, "T").count() == 3
