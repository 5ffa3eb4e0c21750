"""Latency models trained with Spark MLlib."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, log

from hopscope.operators.forms import METRICS, HOPS_BY_SECTION, unpivot_metrics
from hopscope.operators.labels import CONDITIONS, with_conditions
from hopscope.operators.quantiles import exact_median
from hopscope.operators.reports import to_ms_exprs
from hopscope.operators.skew import apply_with_skew_handling
from hopscope.path import PING_KEY
from hopscope.session import materialize

_NUM_HASHED_FEATURES = 256
_RIDGE_PENALTY = 0.02
_DEFAULT_UPLINK_SHARE = 0.5
_MAX_KMEANS_ITERATIONS = 100


def build_uplink_examples(archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each ping's latest record with an offset-corrected uplink hop, plus test conditions."""
    latest_expr = expr(
        "max(struct(ingest_ts, ue_xran_ns, offset_ns, end_ns)) as latest"
    )
    pings = (
        archive.filter("ue_xran_ns is not null and offset_ns != 0")
        .groupBy(*PING_KEY, "start_ns")
        .agg(latest_expr)
        .select(*PING_KEY, "start_ns", "latest.*")
        .selectExpr(
            "*", f"{METRICS['rtt']} as rtt", f"{METRICS['ue_xran_adjust']} as actual"
        )
        .selectExpr(*PING_KEY, "start_ns", *to_ms_exprs("rtt", "actual"))
    )
    return with_conditions(pings, runs)


def train_uplink_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a model of the uplink radio hop's share of RTT, or return None if no examples are usable.

    The label is clamped to [0, 1], which limits the influence of outliers from long stalls or clock
    errors, so one pass of ridge regression suffices. Feature hashing of the conditions keeps the
    model size fixed and supports unseen sites.
    """
    training_df = _with_log_rtt(examples.filter("rtt_ms > 0")).withColumn(
        "share", expr("least(greatest(actual_ms / rtt_ms, 0), 1)")
    )
    if training_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=["log_rtt", *CONDITIONS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        labelCol="share", solver="normal", regParam=_RIDGE_PENALTY
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def predict_uplink(pings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_ms`` using only ``rtt_ms`` and the test conditions."""
    if model is None:
        scored = pings.withColumn("prediction", lit(_DEFAULT_UPLINK_SHARE))
    else:
        scored = model.transform(_with_log_rtt(pings))
    prediction_expr = "rtt_ms * least(greatest(prediction, 0), 1) as predicted_ms"
    return scored.selectExpr(*pings.columns, prediction_expr)


def build_run_profiles(segments: DataFrame) -> DataFrame:
    """Compute median radio, core and backhaul latency, keeping runs where all three are positive.

    Each latency is the sum of an uplink and a downlink hop, so clock offsets cancel out.
    """

    def compute_medians(df: DataFrame, hot: bool) -> DataFrame:
        values = unpivot_metrics(df, list(HOPS_BY_SECTION), ["run_id"], "stretch")
        return exact_median(values, ["run_id", "stretch"], "value", hot=hot)

    complete_segments = segments.filter(
        " and ".join(f"{METRICS[name]} is not null" for name in HOPS_BY_SECTION)
    )
    return (
        apply_with_skew_handling(complete_segments, ["run_id"], compute_medians)
        .groupBy("run_id")
        .agg(
            *(
                expr(f"max(if(stretch = '{name}', median, null)) {name}")
                for name in HOPS_BY_SECTION
            )
        )
        .filter(f"least({', '.join(HOPS_BY_SECTION)}) > 0")
        .selectExpr("run_id", *to_ms_exprs(*HOPS_BY_SECTION))
    )


def with_regime(
    profiles: DataFrame, num_regimes: int, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add ``regime`` by clustering the output of :func:`build_run_profiles` on a log scale.

    Regimes are numbered by ascending backhaul latency. K-means can converge to a poor local
    optimum, so one model is fitted per seed and the one with the lowest training cost is used.
    """
    log_latencies = array(*(log(f"{name}_ms") for name in HOPS_BY_SECTION))
    features_df = materialize(
        profiles.withColumn("features", array_to_vector(log_latencies))
    )
    if features_df.select("features").distinct().limit(2).count() < 2:
        return features_df.selectExpr(*profiles.columns, "0 as regime")

    kmeans = KMeans(
        k=num_regimes, initSteps=num_regimes, maxIter=_MAX_KMEANS_ITERATIONS
    )
    models = [kmeans.setSeed(seed).fit(features_df) for seed in seeds]
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    backhaul_by_cluster = dict(
        clustered.groupBy("prediction").agg(avg(log("backhaul_ms"))).collect()
    )
    sorted_cluster_ids = lit(sorted(backhaul_by_cluster, key=backhaul_by_cluster.get))
    regime = array_position(sorted_cluster_ids, col("prediction")).cast("int") - 1
    return clustered.select(*profiles.columns, regime.alias("regime"))


def _with_log_rtt(pings: DataFrame) -> DataFrame:
    return pings.withColumn("log_rtt", expr("log1p(greatest(rtt_ms, 0))"))
