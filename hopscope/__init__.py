"""Split ping round trips over a mobile network into per-hop latencies, on Spark."""

__version__ = "0.1.0"
