import datetime as dt

import pytest

from starmart.functions.measures import revenue, units
from starmart.operators import analytics
from starmart.sources import gold


@pytest.mark.parametrize("parts", [1, 7])
def test_very_large_and_very_small_values_count_in_full(spark, parts):
    rows = [(1e15, 2.0), (1e6, 0.00004), (3.0, 0.1), (1e300, 0.0)]
    df = spark.createDataFrame(rows, "quantity double, price double").repartition(parts)
    found = df.where("quantity < 1e300").agg(revenue(), units()).first()
    assert found[0] == pytest.approx(2e15 + 40.3, rel=1e-15) and found[1] == 1e15 + 1e6 + 3
    assert df.where("price = 0.00004").agg(revenue()).first()[0] == pytest.approx(40)


def test_customer_value_has_no_limit(spark):
    day = dt.datetime(2011, 5, 1)
    rows = [("1", "a", day, 1e15, 1.0), ("1", "b", day, 1e6, 0.00004)]
    silver = spark.createDataFrame(rows, "customer_id string, invoice string, invoice_date timestamp_ntz, quantity double, price double")
    assert analytics.customer_rfm(silver).first()["monetary"] == 1e15 + 40


def test_snapshot_without_success_marker_is_ignored(spark, workdir):
    gold.write_table(spark.range(5), workdir, "Sizes")
    later = gold.snapshots(spark, workdir, "Sizes")[-1] + 1
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/Sizes/version={later}")
    assert gold.read_stored(spark, workdir, "Sizes").count() == 5
