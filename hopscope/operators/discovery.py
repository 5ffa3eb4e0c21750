"""Infer a network's topology from its traffic to bootstrap its configuration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hopscope.operators.components import both_ways, with_component
from hopscope.operators.pings import filter_path_probes
from hopscope.operators.skew import join_summary
from hopscope.path import (
    HOPS,
    LINK_KEY,
    PATH_PROBES,
    PING_KEY,
    STEP_DIRECTIONS,
    STEP_PROBES,
    STEPS,
)
from hopscope.session import materialize


def find_address_networks(sightings: DataFrame) -> DataFrame:
    """Group addresses connected by traffic or tunnels, naming each group by its minimum address."""
    edges = materialize(
        sightings.selectExpr(
            "stack(3, src, dst, src, gtp_src, dst, gtp_dst) as (one, other)"
        )
        .dropna()
        .selectExpr("least(one, other) as a", "greatest(one, other) as b")
        .distinct()
    )
    addresses = (
        both_ways(edges).groupBy("a").agg(expr("count_if(a != b) as neighbours"))
    )
    members = materialize(
        with_component(addresses, edges, "a").withColumnRenamed("a", "address")
    )
    networks = members.groupBy("component").agg(
        expr("min(address) as network"), expr("count(*) as network_size")
    )
    return join_summary(members, networks, ["component"]).select(
        "address", "network", "network_size", "neighbours"
    )


def infer_topology(sightings: DataFrame, min_confidence: float) -> DataFrame:
    """Infer each link's path step from the order of a ping's captures at each probe.

    Each probe uses a single clock, so this order is unaffected by clock skew between probes. A
    ping votes at a probe if its link count matches the probe's step count and its reply reverses
    the request's route. ``confidence`` is the fraction of a link's pings that voted for the winning
    step. Unrelated traffic gets low confidence because it rarely appears in pings eligible to vote.
    """
    probe_steps = {
        probe: [n for n in STEPS if STEP_PROBES[n] == probe] for probe in PATH_PROBES
    }
    step_cases = " ".join(
        f"when '{probe}' then array{tuple(steps)}"
        for probe, steps in probe_steps.items()
    )
    max_links = max(len(steps) for steps in probe_steps.values())
    probe_window = (
        f"partition by {', '.join(PING_KEY)}, probe order by epoch_ns, src, dst"
    )
    route_window = (
        f"{probe_window} rows between {max_links} preceding and {max_links} following"
    )
    is_symmetric = "route = reverse(arrays_zip(route.dst, route.src))"
    votes = (
        filter_path_probes(sightings)
        .groupBy(*PING_KEY, *LINK_KEY)
        .agg(expr("min(epoch_ns) as epoch_ns"))
        .selectExpr(
            *LINK_KEY,
            f"case probe {step_cases} end as steps",
            f"row_number() over ({probe_window}) as place",
            f"collect_list(struct(src, dst)) over ({route_window}) as route",
        )
        .selectExpr(
            *LINK_KEY,
            f"if(size(route) = size(steps) and {is_symmetric}, steps[place - 1], null) as step",
        )
    )
    return (
        votes.groupBy(*LINK_KEY, "step")
        .count()
        .groupBy(*LINK_KEY)
        .agg(
            expr(
                "max(struct(count as votes, step)) filter (where step is not null) as winner"
            ),
            expr("sum(count) as pings"),
        )
        .selectExpr(
            *LINK_KEY,
            "winner.step",
            f"array{STEP_DIRECTIONS}[winner.step] as direction",
            f"array{('start', *HOPS)}[winner.step] as leg",
            "pings",
            "winner.votes / pings as confidence",
        )
        .filter(col("confidence") >= min_confidence)
    )
