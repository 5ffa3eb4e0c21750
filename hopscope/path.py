"""The network path that a ping travels, and the terminology for its parts.

A device (``ue``) pings an edge server (``cloudlet``) through a radio network (``xran``) and a
mobile core (``epc``). Three probes timestamp the request and its reply eight times in total::

    step    0         1         2              3
            ue -----> core ---> core --------> cloudlet
              ue_xran   xran_epc  epc_cloudlet    | cloudlet_proc
              xran_ue   epc_xran  cloudlet_epc    v
            ue <----- core <--- core <-------- cloudlet
    step    7         6         5              4

Each timestamped observation is a *sighting*. Its probe and address pair form its *link*, and the
topology table maps each link to a step. A *hop* is the time between two consecutive steps.
"""

PING_KEY = ("run_id", "sequence")
LINK_KEY = ("probe", "src", "dst")

STEP_PROBES = ("ue", "core", "core", "cloudlet", "cloudlet", "core", "core", "ue")
STEPS = range(len(STEP_PROBES))
ALL_STEPS_MASK = 2 ** len(STEPS) - 1

PATH_PROBES = ("ue", "core", "cloudlet")
RADIO_PROBE = "xran"
ALL_PROBES = ("ue", RADIO_PROBE, "core", "cloudlet")

# Hop n ends at step n + 1.
UPLINK_HOPS = ("ue_xran", "xran_epc", "epc_cloudlet")
SERVER_HOP = "cloudlet_proc"
DOWNLINK_HOPS = ("cloudlet_epc", "epc_xran", "xran_ue")
HOPS = (*UPLINK_HOPS, SERVER_HOP, *DOWNLINK_HOPS)
HOP_COLUMNS = tuple(f"{hop}_ns" for hop in HOPS)
NETWORK_HOPS = (*UPLINK_HOPS, *DOWNLINK_HOPS)

# The two radio hops compare the device's clock with the core's, so they have a corrected form.
CORRECTED_RADIO_HOPS = ("ue_xran_adjust", "xran_ue_adjust")
CORRECTED_HOPS = ("ue_xran_adjust", *HOPS[1:-1], "xran_ue_adjust")
CORRECTED_NETWORK_HOPS = tuple(hop for hop in CORRECTED_HOPS if hop != SERVER_HOP)

# Segment columns for the measured times and the clock correction.
TIME_COLUMNS = ("start_ns", "rtt_ns", *HOP_COLUMNS)
CORRECTION_COLUMNS = ("offset_ns", "ue_xran_adjust_ns", "xran_ue_adjust_ns")

# Direction and path leg, indexed by step. A leg has the same name in both directions.
STEP_DIRECTIONS = ("uplink",) * 4 + ("downlink",) * 4
STEP_LEGS = ("start", *UPLINK_HOPS, SERVER_HOP, *reversed(UPLINK_HOPS))


def get_step(leg: str, direction: str) -> int:
    """Return the step at which ``leg`` ends in the given ``direction``."""
    for step in STEPS[1:]:
        if (STEP_LEGS[step], STEP_DIRECTIONS[step]) == (leg, direction):
            return step
    raise ValueError(f"the path has no leg {leg!r} in direction {direction!r}")
