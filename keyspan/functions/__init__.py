"""Column helpers shared by the operators."""

from keyspan.functions.columns import epoch_ms, floor_div, join_values, payload_event_id, utc_hour

__all__ = ["epoch_ms", "floor_div", "join_values", "payload_event_id", "utc_hour"]
