"""Column expressions used by every lens: measures, flags and timestamp conversion."""

from flowlens.functions.classify import (
    COMMON_PORTS,
    FAILED_STATES_HOST,
    FAILED_STATES_NETWORK,
    PRIVATE_IPV4,
    is_common_port,
    is_failed,
    is_internal,
    protocol_name,
)
from flowlens.functions.measures import num

__all__ = [
    "COMMON_PORTS",
    "FAILED_STATES_HOST",
    "FAILED_STATES_NETWORK",
    "PRIVATE_IPV4",
    "is_common_port",
    "is_failed",
    "is_internal",
    "num",
    "protocol_name",
]
