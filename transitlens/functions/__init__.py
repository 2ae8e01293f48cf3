"""Column -> Column helpers shared by the operators and reports."""

from transitlens.functions.classes import (
    accessibility,
    accessibility_color,
    accessibility_severity,
    coverage_recommendation,
    edge_color,
    edge_width,
    format_fixed,
    hub_label,
    node_size,
    route_label,
    time_band,
)

__all__ = [
    "accessibility",
    "accessibility_color",
    "accessibility_severity",
    "coverage_recommendation",
    "edge_color",
    "edge_width",
    "format_fixed",
    "hub_label",
    "node_size",
    "route_label",
    "time_band",
]
