"""Per-flow flags: failed connections, private destinations and well-known ports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zeek connection states that mean the connection failed, as the network and target
# lenses count them.
FAILED_STATES_NETWORK = ("REJ", "RSTO", "RSTOS0", "S0")
# The host lens also counts a reset by the responder as a failure.
FAILED_STATES_HOST = ("REJ", "RSTO", "RSTOS0", "S0", "RSTR")

# Well-known service ports: ssh, telnet, smtp, dns, http, pop3, imap, https, mysql, rdp,
# postgres.
COMMON_PORTS = (22, 23, 25, 53, 80, 110, 143, 443, 3306, 3389, 5432)

# Private IPv4 (10/8, 172.16/12, 192.168/16) under a loose test: the text has four
# dot-separated parts, only the first two are checked, and leading zeros are allowed.
PRIVATE_IPV4 = r"^(0*10\.[0-9]+|0*172\.0*(1[6-9]|2[0-9]|3[01])|0*192\.0*168)\.[^.]*\.[^.]*$"

# IANA protocol numbers that sensors write as integers, by their lower-case names.
PROTOCOL_NAMES = {6: "tcp", 17: "udp", 1: "icmp"}


def is_failed(conn_state: Column | str, states: tuple[str, ...] = FAILED_STATES_NETWORK) -> Column:
    """True when the state is one of ``states`` (exact, case-sensitive); null gives false."""
    c = F.col(conn_state) if isinstance(conn_state, str) else conn_state
    return F.coalesce(c.isin(*states), F.lit(False))


def is_internal(dst_ip: Column | str) -> Column:
    """True when the address passes the loose private IPv4 test; null and IPv6 give false."""
    c = F.col(dst_ip) if isinstance(dst_ip, str) else dst_ip
    return F.coalesce(c.rlike(PRIVATE_IPV4), F.lit(False))


def is_common_port(dst_port: Column | str) -> Column:
    """True for a well-known service port; null and junk give false."""
    c = F.col(dst_port) if isinstance(dst_port, str) else dst_port
    return F.coalesce(c.try_cast("double").isin(*[float(p) for p in COMMON_PORTS]), F.lit(False))


def protocol_name(protocol: Column | str) -> Column:
    """Map an integer protocol number to its name: 6 tcp, 17 udp, 1 icmp, others their digits."""
    c = F.col(protocol) if isinstance(protocol, str) else protocol
    expr = None
    for number, name in PROTOCOL_NAMES.items():
        expr = (F.when(c == number, F.lit(name)) if expr is None
                else expr.when(c == number, F.lit(name)))
    return expr.otherwise(c.cast("string"))
