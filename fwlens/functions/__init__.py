"""Column expressions for log text: field extraction and typed values."""

from fwlens.functions.fields import (
    QUOTED_TOKEN,
    TRAFFIC_KEYS,
    VPN_KEYS,
    WHITESPACE,
    extract_fields,
    spaced,
    with_field_entries,
)
from fwlens.functions.values import (
    PORT_SERVICES,
    event_time,
    floor_time,
    lenient_long,
    seconds_between,
    service_for_port,
    service_or_unknown,
    to_utc,
    zone_label,
    zone_offset_seconds,
)

__all__ = [
    "PORT_SERVICES", "QUOTED_TOKEN", "TRAFFIC_KEYS", "VPN_KEYS", "WHITESPACE",
    "event_time", "extract_fields", "floor_time", "lenient_long",
    "seconds_between", "service_for_port", "service_or_unknown",
    "spaced", "to_utc", "with_field_entries", "zone_label", "zone_offset_seconds",
]
