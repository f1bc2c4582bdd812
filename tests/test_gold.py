import pytest

from starmart.errors import MissingInputError, SchemaSpecError
from starmart.plans import gold_jobs, gold_sql
from starmart.sources import gold
from starmart.sources.tables import schema_spec
from tests.compare import assert_same_rows, data_dir

SPEC = "table_name string, ordinal int, column_name string, type_name string"


def test_create_empty_tables_writes_typed_tables(spark, workdir):
    folder = data_dir("odd")
    resolved = gold_jobs.create_empty_tables(spark, folder, workdir)
    assert_same_rows(resolved, gold_sql.CREATE_EMPTY_TABLES_SQL, folder)
    stored = gold.read_stored(spark, workdir, "Dim_Date")
    assert stored.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in stored.schema.fields] == [
        ("DateKey", "int"), ("Year", "smallint"), ("Month", "tinyint"), ("Day", "tinyint")]


def test_unknown_type_fails_before_any_write(spark, workdir):
    spec = spark.createDataFrame([("T1", 1, "a", "int32"), ("T2", 1, "b", "uuid")], SPEC)
    with pytest.raises(SchemaSpecError):
        gold.create_empty_tables(spark, spec, workdir)
    assert gold.snapshots(spark, workdir, "T1") == []


def test_empty_spec_fails(spark, workdir):
    with pytest.raises(SchemaSpecError):
        gold.create_empty_tables(spark, spark.createDataFrame([], SPEC), workdir)


def test_overwrite_replaces_whole_table(spark, workdir):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    assert gold.write_table(first, workdir, "T") == 2
    assert gold.write_table(second, workdir, "T") == 1
    assert [tuple(r) for r in gold.read_table(spark, workdir, "T").collect()] == [(3, "c")]
    assert gold.write_table(second, workdir, "T") == 1
    assert [tuple(r) for r in gold.read_table(spark, workdir, "T").collect()] == [(3, "c")]


def test_missing_table_fails_naming_it(spark, workdir):
    with pytest.raises(MissingInputError, match="Fact_Invoice"):
        gold.read_table(spark, workdir, "Fact_Invoice")


@pytest.mark.parametrize("job,sql", [
    (gold_jobs.gold_overwrite, gold_sql.GOLD_OVERWRITE_SQL),
    (gold_jobs.gold_multi_day_load, gold_sql.GOLD_TABLE_COUNTS_SQL),
    (gold_jobs.gold_schema_conformance, gold_sql.GOLD_SCHEMA_CONFORMANCE_SQL),
    (gold_jobs.fact_day_replace, gold_sql.FACT_DAY_REPLACE_SQL),
])
def test_gold_jobs_match_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_rows(job(spark, folder), sql, folder)


def test_gold_scan_reads_stored_fact(spark, workdir):
    from starmart.plans import warehouse_sql
    folder = data_dir("sf0.001")
    assert_same_rows(gold_jobs.gold_scan(spark, folder, workdir), warehouse_sql.FACT_INVOICE_SQL, folder)
    assert len(gold.snapshots(spark, workdir, "Dim_Customer")) == 2


def test_stored_warehouse_answers_sql(spark, workdir):
    from starmart.plans import warehouse
    folder = data_dir("sf0.001")
    gold_jobs.gold_scan(spark, folder, workdir)
    gold.register_views(spark, workdir)
    units = spark.sql("""SELECT ProductID, sum(Quantity) AS units FROM Fact_Invoice JOIN Dim_Product USING (ProductKey)
                         GROUP BY ProductID ORDER BY units DESC, ProductID LIMIT 10""")
    assert sorted(r["units"] for r in units.collect()) == sorted(r["TotalUnitsSold"] for r in warehouse.best_sellers(spark, folder).collect())
    months = spark.sql("""SELECT Year, Month, sum(LineTotal) AS revenue FROM Fact_Invoice JOIN Dim_Date USING (DateKey)
                          GROUP BY Year, Month ORDER BY revenue DESC LIMIT 3""")
    expected = warehouse.top_revenue_months(spark, folder).collect()
    assert [(r["Year"], r["Month"]) for r in months.collect()] == [(r["Year"], r["Month"]) for r in expected]


def test_spec_resolution(spark):
    schemas = gold.declared_schemas(schema_spec(spark, data_dir("odd")))
    assert [f.name for f in schemas["Fact_Invoice"].fields] == [
        "DateKey", "CustomerKey", "ProductKey", "Quantity", "LineTotal"]
