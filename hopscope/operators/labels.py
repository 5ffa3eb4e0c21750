"""Lookup joins against the configuration tables and the run sheet.

No broadcast hints are used. Spark automatically broadcasts tables whose files are small enough,
and otherwise falls back to a shuffle join with adaptive skew handling.
"""

from pyspark.sql import DataFrame

from hopscope.path import LINK_KEY, STEP_LEGS, STEPS

UNKNOWN = "unknown"
CONDITIONS = ("site", "mobility", "traffic")

_CORE_ROLES = ("epc", "s1", "sg1")


def with_topology(sightings: DataFrame, topology: DataFrame) -> DataFrame:
    """Add each link's ``step``, ``direction`` and ``leg``. Unmatched links get leg ``unknown``."""
    return sightings.join(topology, list(LINK_KEY), "left").fillna(UNKNOWN, ["leg"])


def with_step(
    sightings: DataFrame, topology: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``step``, which is null for a link that isn't one of the path's steps."""
    steps = topology.filter(f"step between {STEPS[0]} and {STEPS[-1]}").select(
        *LINK_KEY, "step"
    )
    return sightings.join(steps, list(LINK_KEY), how)


def with_address_names(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add role and host columns for ``src`` and ``dst``, with nulls for unknown addresses."""
    for endpoint in ("src", "dst"):
        lookup = nodes.selectExpr(
            f"address as {endpoint}",
            f"role as {endpoint}_role",
            f"host as {endpoint}_host",
        )
        df = df.join(lookup, endpoint, "left")
    return df


def with_rule_labels(sightings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Infer ``rule_direction``, ``rule_step`` and ``rule_leg`` from address roles.

    No topology is required. A server address at either endpoint determines the direction, with a
    core address as the fallback. The core captures each packet twice: on ingress, then on egress.
    """
    direction_expr = f"""case
        when dst_role = 'cloudlet' then 'uplink'
        when src_role = 'cloudlet' then 'downlink'
        when dst_role in {_CORE_ROLES} then 'uplink'
        when src_role in {_CORE_ROLES} then 'downlink' end"""

    def build_step_case(uplink_step: int, downlink_step: int) -> str:
        return f"case rule_direction when 'uplink' then {uplink_step} when 'downlink' then {downlink_step} end"

    step_expr = f"""case probe
        when 'ue' then {build_step_case(0, 7)}
        when 'cloudlet' then {build_step_case(3, 4)}
        when 'core' then {build_step_case(1, 5)} + if(dst_role in {_CORE_ROLES}, 0, 1) end"""
    return (
        with_address_names(sightings, nodes)
        .selectExpr("*", f"{direction_expr} as rule_direction")
        .selectExpr(*sightings.columns, f"{step_expr} as rule_step", "rule_direction")
        .selectExpr(
            "*", f"nvl(get(array{STEP_LEGS}, rule_step), '{UNKNOWN}') as rule_leg"
        )
    )


def with_site(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``site`` from the run sheet without normalising it, defaulting to ``unknown``."""
    return df.join(runs.select("run_id", "site"), "run_id", "left").fillna(
        UNKNOWN, ["site"]
    )


def with_conditions(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's manually entered test conditions, trimmed and lowercased, or ``unknown``."""
    normalised_exprs = (
        f"nullif(lower(trim({name})), '') as {name}" for name in CONDITIONS
    )
    joined = df.join(runs.selectExpr("run_id", *normalised_exprs), "run_id", "left")
    return joined.fillna(UNKNOWN, list(CONDITIONS))
