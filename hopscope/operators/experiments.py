"""Latency decomposition from round-trip times (RTTs) measured at nested points on the path.

The device RTT includes the RTT at the core's radio side (``xran``), which includes the RTT at its
server side (``epc``), which includes the server RTT (``cloudlet``). Each is measured with a single
clock, so their differences give per-section latency without clock synchronisation.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from hopscope.functions.times import ns_to_timestamp
from hopscope.operators.filters import filter_by_probes
from hopscope.operators.labels import CONDITIONS, UNKNOWN, with_conditions
from hopscope.operators.ordering import with_row_number
from hopscope.operators.probes import (
    filter_known_addresses,
    get_layers_with_role,
    pair_echoes,
)
from hopscope.operators.quantiles import MEDIAN, Quantile, exact_median, exact_quantiles
from hopscope.operators.reports import to_ms_exprs
from hopscope.operators.skew import prepare_lookup, join_summary
from hopscope.path import UPLINK_HOPS
from hopscope.session import materialize

_ROLES = ("xran", "epc", "cloudlet")
_PING_KEY = ["experiment", "data_time"]

# Join keys with more combinations than this are salted into buckets of _CELL_ROWS rows per role.
_MAX_PLAIN_COMBINATIONS = 1000
_CELL_ROWS = 32


def number_replies(replies: DataFrame) -> DataFrame:
    """Add ``reply_no``, the row number of each logged reply within its experiment.

    Logs are ordered by ``log_id``, or by ``path`` for files without one.
    """
    return with_row_number(
        replies, ["experiment"], ["path", "log_id", "line_no"], "reply_no"
    )


def compute_reply_rtts(
    packets: DataFrame, runs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute each reply's RTT at the core and the server, for runs that belong to an experiment."""
    experiments = runs.filter("experiment is not null").select("run_id", "experiment")
    probe_packets = filter_by_probes(packets, "core", "cloudlet").join(
        experiments, "run_id", "left_semi"
    )
    probe_packets = filter_known_addresses(probe_packets, nodes)
    replies = pair_echoes(probe_packets).filter(
        "response_ns is not null and data_time is not null"
    )
    server_layers = get_layers_with_role(probe_packets, nodes, "cloudlet").withColumn(
        "names_server", lit(True)
    )
    return (
        join_summary(replies, server_layers, ["ip_layers"], "left")
        .filter("probe != 'core' or names_server")
        .join(experiments, "run_id")
        .withColumns(
            {"rtt_ns": col("response_ns"), "ingest_ts": ns_to_timestamp("epoch_ns")}
        )
    )


def with_roles(rtts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``role``. At the core probe, replies sent by the core itself are radio-side (``xran``)."""
    core_addresses = nodes.filter("role in ('s1', 'epc')").selectExpr(
        "address as src", "true as by_core"
    )
    role_expr = "case probe when 'cloudlet' then probe when 'core' then if(by_core, 'xran', 'epc') end"
    return (
        rtts.join(core_addresses, "src", "left")
        .withColumn("role", F.expr(role_expr))
        .drop("by_core")
    )


def match_rtts(role_rtts: DataFrame) -> DataFrame:
    """Pivot RTTs to one column per role, matching on the ping's payload timestamp.

    Rows with the same payload timestamp are matched by arrival rank within each role.
    """
    pivot_exprs = (
        F.expr(f"max(if(role = '{role}', rtt_ns, null)) {role}_rtt_ns")
        for role in _ROLES
    )
    return (
        _with_arrival_rank(role_rtts)
        .groupBy(*_PING_KEY, "place")
        .agg(*pivot_exprs)
        .dropna()
        .drop("place")
    )


def cross_match_rtts(role_rtts: DataFrame) -> DataFrame:
    """Like :func:`match_rtts`, but return the Cartesian product of the roles per payload timestamp.

    A few input rows can produce millions of combinations, which adaptive query execution cannot
    predict. The output size is therefore computed first, and hot keys are salted across all tasks.
    """
    product_expr = " * ".join(f"double(count_if(role = '{role}'))" for role in _ROLES)
    bucket_counts = (
        F.expr(f"ceil(count_if(role = '{role}') / {_CELL_ROWS}) {role}")
        for role in _ROLES
    )
    key_sizes = role_rtts.groupBy(*_PING_KEY).agg(
        F.expr(f"{product_expr} as combinations"), *bucket_counts
    )
    hot_keys = prepare_lookup(
        key_sizes.filter(col("combinations") > _MAX_PLAIN_COMBINATIONS)
    )
    if hot_keys.isEmpty():
        return _join_roles(role_rtts, _PING_KEY)

    # Assign each row to one bucket of its own role and replicate it to all buckets of the other two.
    salted = _with_arrival_rank(role_rtts.join(hot_keys, _PING_KEY))
    for role in _ROLES:
        own_bucket = f"array((place - 1) div {_CELL_ROWS})"
        all_buckets = f"sequence(0, {role} - 1)"
        salted = salted.withColumn(
            role, explode(F.expr(f"if(role = '{role}', {own_bucket}, {all_buckets})"))
        )
    num_partitions = int(
        role_rtts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_matches = _join_roles(
        salted.repartition(num_partitions, *_PING_KEY, *_ROLES), [*_PING_KEY, *_ROLES]
    )
    unsalted_matches = _join_roles(
        role_rtts.join(hot_keys, _PING_KEY, "left_anti"), _PING_KEY
    )
    return unsalted_matches.unionByName(salted_matches.drop(*_ROLES))


def count_by_role(replies: DataFrame, role_rtts: DataFrame) -> DataFrame:
    """Count each experiment's rows by role, and the rows :func:`cross_match_rtts` would produce.

    Rows of ``replies`` with a null ``rtt_ns`` are not counted, but their experiment is still listed.
    """
    role_count_cols = [f"{role}_rows" for role in _ROLES]
    count_cols = ["device_rows", *role_count_cols, "joined_rows"]
    device_counts = replies.groupBy("experiment").agg(
        F.expr("count(rtt_ns) as device_rows")
    )
    counts_per_ping = (
        role_rtts.groupBy(*_PING_KEY)
        .agg(*(F.expr(f"count_if(role = '{role}') as {role}_rows") for role in _ROLES))
        .withColumn("joined_rows", F.expr(" * ".join(role_count_cols)))
    )
    count_cols_sql = ", ".join(count_cols)
    return (
        device_counts.unionByName(counts_per_ping, allowMissingColumns=True)
        .groupBy("experiment")
        .agg(*(F.expr(f"nvl(sum({name}), 0) as {name}") for name in count_cols))
        .withColumn(
            "consistent",
            F.expr(f"least({count_cols_sql}) = greatest({count_cols_sql})"),
        )
    )


def decompose_rtts(numbered_replies: DataFrame, role_rtts: DataFrame) -> DataFrame:
    """Compute per-section latency by joining device replies to probe pings on row number.

    The ping tool's log has no payload timestamp, so position is the only available join key. A lost
    ping misaligns all later rows; use :func:`count_by_role` to detect this.
    """
    order_by = [
        f"{role}_{column}" for column in ("ingest_ts", "rtt_ns") for role in _ROLES
    ]
    matched_rtts = materialize(cross_match_rtts(role_rtts).drop("data_time"))
    probe_rtts = with_row_number(matched_rtts, ["experiment"], order_by, "row_no")
    device_rtts = numbered_replies.selectExpr(
        "experiment", "reply_no as row_no", "rtt_ns"
    )
    return device_rtts.join(probe_rtts, ["experiment", "row_no"], "full").selectExpr(
        "experiment",
        "row_no",
        "rtt_ns - xran_rtt_ns as ue_xran_ns",
        "xran_rtt_ns - epc_rtt_ns as xran_epc_ns",
        "epc_rtt_ns - cloudlet_rtt_ns as epc_cloudlet_ns",
    )


def median_shares(replies: DataFrame, role_rtts: DataFrame) -> DataFrame:
    """Compute each experiment's per-section latency as differences between median RTTs.

    Unlike :func:`decompose_rtts`, this does not match rows, so it tolerates lost or duplicate pings.
    """
    rtts = replies.selectExpr("experiment", "'device' as role", "rtt_ns").unionByName(
        role_rtts.filter("role is not null").select("experiment", "role", "rtt_ns")
    )
    pivot_exprs = (
        f"max(if(role = '{role}', median, null)) as {role}"
        for role in ("device", *_ROLES)
    )
    latency_exprs = {
        "rtt": "device",
        "radio": "device - xran",
        "core": "xran - epc",
        "backhaul": "epc - cloudlet",
        "server": "cloudlet",
    }
    return (
        exact_median(materialize(rtts), ["experiment", "role"], "rtt_ns")
        .groupBy("experiment")
        .agg(*map(F.expr, pivot_exprs))
        .selectExpr(
            "experiment", *(f"{expr} as {name}" for name, expr in latency_exprs.items())
        )
        .selectExpr("experiment", *to_ms_exprs(*latency_exprs))
    )


def aggregate_by_condition(
    replies: DataFrame, section_latencies: DataFrame, runs: DataFrame
) -> DataFrame:
    """Aggregate RTTs and section latencies across experiments with the same test conditions.

    ``replies`` and ``section_latencies`` must include their experiment's ``counts_match`` flag.
    Each experiment takes its conditions from its first run.
    """
    id_cols = ["experiment", "counts_match"]
    group_cols = [*CONDITIONS, "metric"]
    hop_cols = [col(f"{hop}_ns").alias(hop) for hop in UPLINK_HOPS]
    values = section_latencies.unpivot(
        id_cols, hop_cols, "metric", "value"
    ).unionByName(replies.selectExpr(*id_cols, "'rtt' as metric", "rtt_ns as value"))
    first_runs = (
        runs.filter("experiment is not null").groupBy("experiment").agg(F.min("run_id"))
    )
    conditions = with_conditions(first_runs.toDF("experiment", "run_id"), runs).drop(
        "run_id"
    )
    values = join_summary(
        values.filter("value is not null"), conditions, ["experiment"], "left"
    )
    values = materialize(values.fillna(UNKNOWN, list(CONDITIONS)))

    grouped_experiments = (
        values.select(*group_cols, *id_cols).distinct().groupBy(*group_cols)
    )
    counts = grouped_experiments.agg(
        F.expr("count(*) as experiments"),
        F.expr("count_if(not counts_match) as mismatched"),
    )
    return (
        exact_quantiles(
            values, group_cols, "value", {"median": MEDIAN, "p95": Quantile(95)}
        )
        .join(counts, group_cols)
        .selectExpr(
            *group_cols,
            "samples",
            "experiments",
            "mismatched",
            *to_ms_exprs("median", "p95"),
        )
    )


def _with_arrival_rank(role_rtts: DataFrame) -> DataFrame:
    valid_rtts = role_rtts.filter("role is not null")
    return with_row_number(
        valid_rtts, [*_PING_KEY, "role"], ["ingest_ts", "rtt_ns"], "place"
    )


def _join_roles(role_rtts: DataFrame, join_keys: list[str]) -> DataFrame:
    role_dfs = (
        role_rtts.filter(col("role") == role).selectExpr(
            *join_keys, f"rtt_ns as {role}_rtt_ns", f"ingest_ts as {role}_ingest_ts"
        )
        for role in _ROLES
    )
    return reduce(lambda left, right: left.join(right, join_keys), role_dfs)
