"""Customer segmentation and cancellation matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.analytics import time_block
from starmart.operators.sequence import neighbour_values

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Recency in years, log frequency and log spend, each standardised to
    mean 0 and (population) standard deviation 1 over all customers."""
    raw = rfm.select(
        "customer_id",
        (F.col("recency_days") / 365.0).alias("f_recency"),
        F.log1p("frequency").alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_monetary"),
    )
    stats = raw.agg(*[x for f in FEATURES for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))]).first()
    scaled = {}
    for f in FEATURES:
        sd = stats[f"s_{f}"] or 1.0
        scaled[f] = (F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(sd if sd > 0 else 1.0)
    return raw.withColumns(scaled)


def _nearest(centroids) -> tuple:
    """Columns for the index of the nearest centroid (ties to the lower
    index) and the distance to it."""
    dists = [F.sqrt(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES))) for c in centroids]
    best, best_d = F.lit(0), dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best, best_d


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers with Spark ML k-means, then run Lloyd rounds until no
    customer changes segment, so each centroid is exactly its members' mean
    and each customer sits in its nearest segment. Every such round lowers the
    summed squared distance, and there are finitely many assignments, so the
    rounds end."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = features.persist()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(assembled)
    centroids = [list(c) for c in model.clusterCenters()]
    assigned = before = None
    while True:
        seg, dist = _nearest(centroids)
        if assigned is not None:
            assigned.unpersist()
        assigned = features.withColumns({"segment": seg, "distance": dist}).persist()
        members = F.bit_xor(F.xxhash64("customer_id", "segment"))
        rows = assigned.groupBy("segment").agg(members.alias("members"), *[F.avg(f).alias(f) for f in FEATURES]).collect()
        now = {r["segment"]: r["members"] for r in rows}
        if now == before:
            break
        means = {r["segment"]: [r[f] for f in FEATURES] for r in rows}
        before, centroids = now, [means.get(j, c) for j, c in enumerate(centroids)]
    return assigned.select("customer_id", F.col("segment").cast("int").alias("segment"), "distance")


def cancellation_matches(typed: DataFrame) -> DataFrame:
    """Link each cancellation line (invoice starting with C, negative
    quantity) to the latest earlier purchase of the same product by the same
    named customer; cancellations without one keep null purchase fields.

    Purchases and cancellations are merged into one time-ordered sequence per
    (customer, product) and each cancellation looks back for the nearest
    purchase, in hourly blocks, so no pairs are formed.
    """
    named = typed.where(F.col("customer_id").isNotNull())
    purchases = named.where("ok_measures").withColumn("is_cancel", F.lit(False))
    cancels = named.where(F.col("invoice").startswith("C") & (F.col("quantity") < 0)).withColumn(
        "is_cancel", F.lit(True))
    cols = ["line_id", "invoice", "customer_id", "stock_code", "quantity", "invoice_date", "is_cancel"]
    events = purchases.select(*cols).unionByName(cancels.select(*cols))
    order = ["invoice_date", "is_cancel", "line_id"]
    looked = neighbour_values(
        events, ["customer_id", "stock_code"], order, ["line_id", "invoice", "invoice_date", "quantity"],
        time_block(), direction="previous", prefix="purchase_", among=~F.col("is_cancel"),
    )
    return looked.where("is_cancel").select(
        F.col("line_id").alias("cancel_line_id"), F.col("invoice").alias("cancel_invoice"),
        "customer_id", "stock_code", F.col("quantity").alias("cancel_quantity"),
        F.col("invoice_date").alias("cancel_time"),
        "purchase_line_id", "purchase_invoice", F.col("purchase_invoice_date").alias("purchase_time"),
        "purchase_quantity", F.col("purchase_exists").alias("matched"),
    )
