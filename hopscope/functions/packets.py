"""Column expressions for dissected packets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, when


def identifier() -> Column:
    """Return the byte-swapped ICMP sequence number."""
    return expr("shiftleft(icmp_seq & 255, 8) | (shiftright(icmp_seq, 8) & 255)")


def sequence_text() -> Column:
    """Format the ICMP sequence number in both byte orders, e.g. ``725/54530``."""
    return concat(col("icmp_seq").cast("string"), lit("/"), identifier().cast("string"))


def tunnelled_layer() -> Column:
    """Return the first IP layer whose source differs from the outer one; null if not tunnelled."""
    return expr(
        "get(filter(ip_layers, layer -> layer.src != get(ip_layers, 0).src), 0)"
    )


def protocol(tcp_off: Column | bool = False) -> Column:
    """Classify a packet as ``non_ip``, ``tcp``, ``icmp`` or ``other``, matching probe routing.

    TCP is checked first, so an ICMP error that embeds a TCP header is classified as TCP.
    """
    return (
        when(expr("ip_layers is null or size(ip_layers) = 0"), "non_ip")
        .when(col("tcp_seq").isNotNull() & ~lit(tcp_off), "tcp")
        .when(col("icmp_type").isNotNull(), "icmp")
        .otherwise("other")
    )
