"""Delay models on MLlib: lateness risk, expected delay, cause category, city profiles.

Features are limited to facts known when an order is placed - place,
priority, type, size and the order and promised dates - so a model trained
on delivered orders can score orders still on the road.  Everything is an
MLlib ``Pipeline`` fitted and applied on DataFrames; evaluation metrics are
computed with grouped aggregates, not on the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.text import strip_outer
from ontime.operators.joins import broadcast_if_small
from ontime.session import checkpoint_root

ORDER_TIME_CATEGORIES = ["city_norm", "region", "zone", "priority", "order_type"]
ORDER_TIME_NUMBERS = ["size", "size_missing", "lead_days", "expected_weekday", "expected_month",
                      "order_weekday"]
MISSING = "(missing)"
CITY_WIDTH = 4096


def _category(c):
    """Category text for encoding; NULL and empty text become one ``(missing)`` value."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(MISSING))


def order_time_features(df: DataFrame) -> DataFrame:
    """Add the order-time feature columns (no delivery facts, carrier or reason)."""
    out = df.withColumn("city_norm", _category(F.lower(strip_outer("city"))))
    for c in ORDER_TIME_CATEGORIES[1:]:
        out = out.withColumn(c, _category(F.col(c)))
    return (out.withColumn("size", F.coalesce(F.col("order_size").cast("double"), F.lit(0.0)))
            .withColumn("size_missing", F.col("order_size").isNull().cast("double"))
            .withColumn("lead_days", F.datediff("expected_date", "order_date").cast("double"))
            .withColumn("expected_weekday", F.weekday("expected_date").cast("double"))
            .withColumn("expected_month", F.month("expected_date").cast("double"))
            .withColumn("order_weekday", F.weekday("order_date").cast("double")))


def _encoder_stages(categories, numbers):
    """One column per category value; cities, whose number grows with the data, share ``CITY_WIDTH`` hashed columns."""
    listed = [c for c in categories if c != "city_norm"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in listed]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in listed], outputCols=[f"{c}_vec" for c in listed], handleInvalid="keep")
    city = FeatureHasher(inputCols=["city_norm"], outputCol="city_norm_vec", numFeatures=CITY_WIDTH)
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in categories] + numbers,
                          outputCol="features", handleInvalid="keep")
    return idx + [ohe, city, vec]


def late_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (dl.delay_days() > 0).cast("double"))


PART_ROWS = 500_000


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows evenly over parts of at most about ``PART_ROWS``, however the input files are cut.

    A fit reads its part of the encoded rows in every iteration, and they take far more room than the
    files.  Fewer rows still go to all cores.
    """
    n = rows.count()
    parts = max(-(-n // PART_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // 50_000)), 1)
    return rows.withColumn("_row", F.monotonically_increasing_id()).repartition(parts, "_row").drop("_row")


def fit_risk_model(history: DataFrame, reg: float = 0.001, max_iter: int = 100):
    """Logistic regression of lateness on order-time features, fitted on delivered orders."""
    train = late_label(order_time_features(history.where(F.col("delivery_date").isNotNull())))
    encoder = Pipeline(stages=_encoder_stages(ORDER_TIME_CATEGORIES, ORDER_TIME_NUMBERS)).fit(train)
    facts = train.select(*ORDER_TIME_CATEGORIES, *ORDER_TIME_NUMBERS, "label")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label")
    return PipelineModel([*encoder.stages, lr.fit(encoder.transform(spread(facts)))])


def score_risk(model, orders: DataFrame, name: str = "late_probability") -> DataFrame:
    """Probability of lateness for each order, from a fitted risk model."""
    scored = model.transform(order_time_features(orders))
    return scored.withColumn(name, vector_to_array("probability")[1])


def predict_delay_risk(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Fit on delivered ``history``; return ``pending`` orders with ``late_probability``."""
    return score_risk(fit_risk_model(history), pending)


def risk_holdout(history: DataFrame, days: int = 90) -> DataFrame:
    """How well a risk model ranks orders that it has not seen: one row with ``held_out_orders`` and ``auc``.

    The model learns from delivered orders without those placed in the last ``days`` days, which it
    then scores.  0.5 is no better than chance; NULL if the held-out orders are all late or all on time.
    """
    train, held_out = holdout_split(history.where(F.col("delivery_date").isNotNull()), days)
    if held_out.isEmpty() or train.select(dl.delay_days() > 0).distinct().count() < 2:
        return held_out.agg(F.count(F.lit(1)).alias("held_out_orders"), F.lit(None).cast("double").alias("auc"))
    scored = score_risk(fit_risk_model(train), late_label(held_out), "score").select(F.lit(1).alias("_all"), "score", "label")
    counted = scored.groupBy("_all").agg(F.count(F.lit(1)).alias("held_out_orders"))
    return counted.join(ranking_auc(scored, ["_all"]), "_all").drop("_all")


DAYS_LEVELS = (("priority", "order_type", "city_norm"), ("priority", "order_type", "zone"),
               ("priority", "order_type"), ("priority",))


class MedianDelayModel:
    """Median delay of the most specific group of order-time facts with enough history.

    The median minimises absolute error, and delay is driven mostly by group
    effects (priority, order type, zone, city), so each level of ``levels``
    is a table of group medians over delivered orders; a prediction takes
    the first level whose group has at least ``min_rows`` orders, then the
    overall median.  Fitting is one grouped aggregate per level; predicting
    is a join of each (small) table, broadcast when its size allows.
    """

    def __init__(self, tables, levels, overall):
        self.tables, self.levels, self.overall = tables, levels, overall

    def transform(self, orders: DataFrame, name: str = "prediction") -> DataFrame:
        out = order_time_features(orders)
        for i, (level, table) in enumerate(zip(self.levels, self.tables)):
            out = out.join(broadcast_if_small(table), list(level), "left")
        guess = F.coalesce(*[F.col(f"_m{i}") for i in range(len(self.tables))], F.lit(self.overall))
        return out.withColumn(name, guess.cast("double")).drop(*[f"_m{i}" for i in range(len(self.tables))])


def fit_days_model(history: DataFrame, levels=DAYS_LEVELS, min_rows: int = 30) -> MedianDelayModel:
    """Fit the backed-off median model on all delivered orders of ``history``."""
    delivered = history.where(F.col("delivery_date").isNotNull())
    train = order_time_features(delivered).withColumn("_d", dl.delay_days())
    tables = []
    for i, level in enumerate(levels):
        t = (train.groupBy(*level).agg(F.percentile("_d", 0.5).alias(f"_m{i}"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= min_rows).drop("_n"))
        tables.append(t)
    overall = train.agg(F.percentile("_d", 0.5)).first()[0]
    return MedianDelayModel(tables, levels, 0.0 if overall is None else float(overall))


def predict_delay_days(history: DataFrame, pending: DataFrame) -> DataFrame:
    """Fit on delivered ``history``; return ``pending`` orders with ``predicted_delay_days``."""
    return fit_days_model(history).transform(pending, "predicted_delay_days")


def holdout_split(df: DataFrame, days: int = 90, on: str = "order_date"):
    """Split rows by time: those ordered in the last ``days`` days of order dates are held out.

    The cutoff is one scalar (the latest order date less ``days``), read back
    as a model parameter; the rows themselves stay distributed.
    Returns (training rows, held-out rows).
    """
    latest = df.agg(F.max(on)).first()[0]
    cutoff = F.date_sub(F.lit(latest), days)
    return df.where(F.col(on) <= cutoff), df.where(F.col(on) > cutoff)


AUC_BUCKETS = 1 << 20


def ranking_auc(scored: DataFrame, by: list[str], score: str = "score",
                label: str = "label", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group (ties count half) for scores in [0, 1].

    The Mann-Whitney statistic needs, for every positive, the negatives with
    a lower score.  Rows are reduced to counts per (group, score); scores
    fall into ``buckets`` fixed-width buckets.  Negatives in lower buckets
    come from a running sum over the per-bucket totals (at most ``buckets``
    rows per group); negatives lower in the same bucket from a window
    partitioned by (group, bucket), so no task sorts all distinct scores.
    NULL when a group has a single class.
    """
    per = scored.groupBy(*by, score).agg(F.sum(label).alias("_p"),
                                         (F.count(F.lit(1)) - F.sum(label)).alias("_n"))
    per = per.withColumn("_b", F.least(F.floor(F.col(score) * buckets), F.lit(buckets - 1)))
    tot = per.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    lower = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.withColumn("_off", F.coalesce(F.sum("_bn").over(lower), F.lit(0.0))).drop("_bn")
    inner = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = per.withColumn("_in", F.coalesce(F.sum("_n").over(inner), F.lit(0.0)))
    joined = within.join(tot, [*by, "_b"]) if not by else within.join(
        tot, [within[c].eqNullSafe(tot[c]) for c in by] + [within["_b"] == tot["_b"]])
    keys = [within[c] for c in by]
    contrib = F.col("_p") * (F.col("_off") + F.col("_in") + F.col("_n") * 0.5)
    agg = joined.groupBy(*keys).agg(F.sum(contrib).alias("_u"), F.sum("_p").alias("_pos"),
                                    F.sum("_n").alias("_neg"))
    return agg.select(*by, F.when((F.col("_pos") > 0) & (F.col("_neg") > 0),
                                  F.col("_u") / (F.col("_pos") * F.col("_neg"))).alias("auc"))


def risk_evaluation(history: DataFrame, split_date: str, segment: str = "priority") -> DataFrame:
    """Train on orders placed before ``split_date`` and evaluate on those placed from it.

    One row per segment value (NULL a value) and one row ``all``: rows,
    actual late rate, mean predicted risk (both in percent) and ranking AUC.
    """
    delivered = history.where(F.col("delivery_date").isNotNull())
    cut = F.lit(split_date).cast("date")
    model = fit_risk_model(delivered.where(F.col("order_date") < cut))
    evaluated = delivered.where(F.col("order_date") >= cut).withColumn("_seg", F.col(segment))
    scored = score_risk(model, late_label(evaluated), "score")
    both = scored.select(
        F.inline(F.array(F.struct(F.col("_seg").cast("string").alias("segment")),
                         F.struct(F.lit("all").alias("segment")))), "label", "score")
    stats = both.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg("label") * 100).alias("actual_rate"),
        (F.avg("score") * 100).alias("mean_risk"))
    auc = ranking_auc(both, ["segment"]).withColumnRenamed("segment", "_s")
    return (stats.join(auc, stats["segment"].eqNullSafe(auc["_s"]), "left")
            .select("segment", "rows", "actual_rate", "mean_risk", "auc"))


REASON_CATEGORIES = ["carrier_norm", "city_norm", "region", "zone", "priority", "order_type", "month_name"]
REASON_NUMBERS = ["size", "size_missing", "delay", "expected_weekday", "expected_month"]


def reason_features(df: DataFrame) -> DataFrame:
    """Features of a late delivery for guessing its cause (delivery facts allowed here).

    The promised month is also a category: causes are seasonal (weather in
    winter), which a linear term in the month number cannot express.
    """
    return (order_time_features(df)
            .withColumn("carrier_norm", _category(F.lower(strip_outer("carrier"))))
            .withColumn("month_name", F.date_format("expected_date", "MMM"))
            .withColumn("delay", dl.delay_days().cast("double")))


def fit_reason_classifier(labelled: DataFrame, validate_from: str | None = None,
                          reg: float = 0.01):
    """Multinomial logistic regression from late-delivery features to cause category.

    When ``validate_from`` is given, the model is first fitted on rows ordered
    before it and compared on the later rows with always answering the most
    common category; if it does not beat that, the constant answer is used.
    Returns a function mapping a DataFrame to one with ``predicted_category``.

    The feature rows are computed once, dealt evenly and persisted (memory, then disk) for
    the passes that follow: encoder fit and category counts.  So are their vectors, for both fits.  The
    encoders are fitted once on all rows; they learn category vocabularies,
    not labels, so the time-split check stays honest.
    """
    facts = reason_features(labelled).select(*REASON_CATEGORIES, *REASON_NUMBERS, "category", "order_date")
    data = spread(facts).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = None
    try:
        label_idx = StringIndexer(inputCol="category", outputCol="label").fit(data)
        names = label_idx.labels
        encoder = Pipeline(stages=_encoder_stages(REASON_CATEGORIES, REASON_NUMBERS)).fit(data)
        lr = LogisticRegression(maxIter=50, regParam=reg, family="multinomial", labelCol="label")

        def most_common(counts):
            # Highest count; ties go to the first category in ascending order, NULL first.
            order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
            return order[0][0] if order else None

        # One small aggregate (categories x 2 rows) gives both the training-period and the
        # overall majority category.
        train_flag = (F.col("order_date") < F.lit(validate_from).cast("date")
                      if validate_from is not None else F.lit(True))
        train_counts, all_counts, test_rows = {}, {}, 0
        for r in data.groupBy("category", train_flag.alias("_train")).count().collect():
            all_counts[r["category"]] = all_counts.get(r["category"], 0) + r["count"]
            if r["_train"] is True:
                train_counts[r["category"]] = train_counts.get(r["category"], 0) + r["count"]
            elif r["_train"] is False:
                test_rows += r["count"]

        vectors = (encoder.transform(label_idx.transform(data)).select("label", "features", "category", train_flag.alias("_train"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        use_model = True
        top = most_common(train_counts)
        if validate_from is not None and top is not None and test_rows > 0:
            pred = lr.fit(vectors.where("_train")).transform(vectors.where("NOT _train"))
            acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")),
                           F.avg((F.col("category") == F.lit(top)).cast("double"))).first()
            use_model = acc[0] >= acc[1]
        majority = most_common(all_counts)
        model = lr.fit(vectors) if use_model else None
    finally:
        data.unpersist()
        if vectors is not None:
            vectors.unpersist()
    label_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)

    def predict(rows: DataFrame) -> DataFrame:
        feats = reason_features(rows)
        if model is None:
            return feats.withColumn("predicted_category", F.lit(majority))
        return model.transform(encoder.transform(feats)).withColumn("predicted_category", label_of)

    return predict


def city_profiles(df: DataFrame, key: str = "city", min_rows: int = 30) -> DataFrame:
    """Per group with at least ``min_rows`` known delays: late share, early share, mean delay."""
    d = dl.delay_days()
    per = (df.where(F.col(key).isNotNull()).select(key, d.alias("_d")).where(F.col("_d").isNotNull())
           .groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                             F.avg((F.col("_d") > 0).cast("double")).alias("late_share"),
                             F.avg((F.col("_d") < 0).cast("double")).alias("early_share"),
                             F.avg("_d").alias("mean_delay")))
    return per.where(F.col("_n") >= min_rows).drop("_n")


def _scaled(df):
    return df.select("*", F.array("late_share", "early_share", (F.col("mean_delay") / 10)).alias("_x"))


def _nearest(centres):
    """Column: index of the nearest centre to ``_x`` (centres are k small literal points)."""
    dists = [F.aggregate(F.arrays_zip(F.col("_x"), F.array(*[F.lit(v) for v in c])),
                         F.lit(0.0), lambda acc, z: acc + (z["_x"] - z["1"]) * (z["_x"] - z["1"]))
             for c in centres]
    best = F.array(*[F.struct(dv.alias("d"), F.lit(i).alias("i")) for i, dv in enumerate(dists)])
    return F.array_min(best)["i"]


SAME_POINT = 1e-12  # squared distances below this are rounding errors of a centre among equal points


def _with_empty_refilled(points: DataFrame, centres: list, k: int) -> list:
    """Add the point farthest from every centre as a new one until there are ``k``, or no other points."""
    while len(centres) < k:
        gaps = [F.aggregate(F.zip_with("_x", F.array(*map(F.lit, c)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
                for c in centres]
        far = points.agg(F.max(F.struct(F.array_min(F.array(*gaps)).alias("gap"), "_x")).alias("far")).first().far
        if far.gap < SAME_POINT:
            break
        centres = [*centres, list(far["_x"])]
    return centres


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 11, max_rounds: int = 1000) -> DataFrame:
    """K-means on (late share, early share, mean delay / 10), numbered by centroid late share.

    MLlib's k-means gives the starting partition; Lloyd rounds then continue
    until no member changes cluster, so every group ends nearest to the mean
    of its own cluster; an error says so if that takes over ``max_rounds``.
    A cluster that runs empty starts again from the point farthest from all
    centres, so there are ``k`` clusters whenever there are ``k`` different points.
    Only the k centroids (k x 3 numbers) reach the Spark driver between rounds.
    """
    data = _scaled(profiles).cache()
    vec = VectorAssembler(inputCols=["late_share", "early_share", "_m10"], outputCol="features")
    feats = vec.transform(data.withColumn("_m10", F.col("mean_delay") / 10))
    km = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features").fit(feats)
    assigned = km.transform(feats).select(*data.columns, F.col("prediction").alias("_c"))
    for _ in range(max_rounds):
        cent = (assigned.groupBy("_c").agg(*[F.avg(F.col("_x")[j]).alias(f"m{j}") for j in range(3)])
                .orderBy("_c").collect())
        centres = _with_empty_refilled(data, [[r["m0"], r["m1"], r["m2"]] for r in cent], k)
        ids = [r["_c"] for r in cent]
        ids += [c for c in range(k) if c not in ids][:len(centres) - len(ids)]
        lookup = F.element_at(F.array(*[F.lit(i) for i in ids]), _nearest(centres) + 1)
        moved = assigned.withColumn("_n", lookup)
        if moved.where(F.col("_n") != F.col("_c")).limit(1).count() == 0:
            break
        checkpoint_root(assigned.sparkSession)
        assigned = moved.select(*data.columns, F.col("_n").alias("_c")).checkpoint(eager=True)
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    order = (assigned.groupBy("_c").agg(F.avg("late_share").alias("_ls"))
             .withColumn("cluster", (F.row_number().over(Window.orderBy("_ls", "_c")) - 1).cast("int")))
    return assigned.join(order, "_c").drop("_c", "_ls", "_x")


predict_delay = predict_delay_risk
