"""Classes, styles, labels and number formatting as Spark Column expressions.

Every helper returns a built-in Spark expression (``when`` chains, ``concat``,
``format_number``), so it runs inside whole-stage code generation and never calls
Python per row. Thresholds are defined once here and used by all operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accessibility classes by a stop's total connections:
# isolated 0-2, low 3, medium 4-5, high 6 or more.
ISOLATED_MAX = 2
LOW_TOTAL = 3
MEDIUM_MAX = 5
HIGH_MIN = 6

# Chart colour of each accessibility class.
HIGH_COLOR = "#E74C3C"
MEDIUM_COLOR = "#F39C12"
LOW_COLOR = "#27AE60"
ISOLATED_COLOR = "#3498DB"

# Severity word of each accessibility class.
ISOLATED_SEVERITY = "CRITICAL"
LOW_SEVERITY = "CONCERN"
MEDIUM_SEVERITY = "ACCEPTABLE"
HIGH_SEVERITY = "EXCELLENT"

# Travel-time bands in minutes: long above 30, medium above 15 up to 30, otherwise
# short (a missing time is short).
LONG_ABOVE = 30
MEDIUM_ABOVE = 15

# Edge colour and width of each travel-time band on the network map.
LONG_EDGE = ("#E74C3C", 3.0)
MEDIUM_EDGE = ("#F39C12", 2.0)
SHORT_EDGE = ("#95A5A6", 1.5)

# Node size on the map: total connections x 150 + 300.
NODE_SIZE_PER_CONNECTION = 150
NODE_SIZE_BASE = 300

# Advice by the number of isolated stops.
WELL_CONNECTED = "Network well-connected!"
ADD_ROUTES = "Add routes to isolated stops"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_class(total, high, medium, low, isolated) -> Column:
    t = _col(total)
    return (
        F.when(t >= HIGH_MIN, F.lit(high))
        .when(t > LOW_TOTAL, F.lit(medium))
        .when(t == LOW_TOTAL, F.lit(low))
        .otherwise(F.lit(isolated))
    )


def accessibility(total) -> Column:
    """'high' (6+), 'medium' (4-5), 'low' (3) or 'isolated' (0-2)."""
    return _by_class(total, "high", "medium", "low", "isolated")


def accessibility_color(total) -> Column:
    """Chart colour of the accessibility class of a total."""
    return _by_class(total, HIGH_COLOR, MEDIUM_COLOR, LOW_COLOR, ISOLATED_COLOR)


def accessibility_severity(total) -> Column:
    """Severity word of the accessibility class of a total."""
    return _by_class(total, HIGH_SEVERITY, MEDIUM_SEVERITY, LOW_SEVERITY, ISOLATED_SEVERITY)


def node_size(total) -> Column:
    """Map node size: total connections x 150 + 300."""
    return (_col(total) * NODE_SIZE_PER_CONNECTION + NODE_SIZE_BASE).cast("int")


def _by_band(travel_time, long_value, medium_value, short_value) -> Column:
    t = _col(travel_time)
    return (
        F.when(t > LONG_ABOVE, F.lit(long_value))
        .when(t > MEDIUM_ABOVE, F.lit(medium_value))
        .otherwise(F.lit(short_value))
    )


def time_band(travel_time) -> Column:
    """'long' above 30 minutes, 'medium' above 15, otherwise (NULL included) 'short'."""
    return _by_band(travel_time, "long", "medium", "short")


def edge_color(travel_time) -> Column:
    """Map edge colour of a travel time's band."""
    return _by_band(travel_time, LONG_EDGE[0], MEDIUM_EDGE[0], SHORT_EDGE[0])


def edge_width(travel_time) -> Column:
    """Map edge width of a travel time's band."""
    return _by_band(travel_time, LONG_EDGE[1], MEDIUM_EDGE[1], SHORT_EDGE[1]).cast("double")


def format_fixed(x, digits: int = 2) -> Column:
    """Fixed-point text of a double: the exact binary value rounded half-to-even,
    at least one digit before the point, no grouping; NULL stays NULL."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(x).cast("double"), F.lit(pattern))


def _text_or(value, fallback) -> Column:
    return F.coalesce(_col(value).cast("string"), fallback)


def route_label(bus_number, from_name, from_stop, to_name, to_stop, travel_time) -> Column:
    """'Bus <b>: <from> -> <to> (<t> min)'; a missing name falls back to the stop id,
    and a missing value prints as '?'."""
    q = F.lit("?")
    return F.concat(
        F.lit("Bus "),
        _text_or(bus_number, q),
        F.lit(": "),
        F.coalesce(_col(from_name), _col(from_stop).cast("string"), q),
        F.lit(" -> "),
        F.coalesce(_col(to_name), _col(to_stop).cast("string"), q),
        F.lit(" ("),
        _text_or(travel_time, q),
        F.lit(" min)"),
    )


def hub_label(stop_name, stop_id, total, outgoing, incoming) -> Column:
    """'<name> - <t> connections (Out: <o>, In: <i>)'; the stop id stands in for a
    missing name."""
    return F.concat(
        F.coalesce(_col(stop_name), _col(stop_id).cast("string")),
        F.lit(" - "),
        _col(total).cast("string"),
        F.lit(" connections (Out: "),
        _col(outgoing).cast("string"),
        F.lit(", In: "),
        _col(incoming).cast("string"),
        F.lit(")"),
    )


def coverage_recommendation(isolated_count) -> Column:
    """Network advice from the number of isolated stops (NULL stays NULL)."""
    c = _col(isolated_count)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 0, F.lit(WELL_CONNECTED)).otherwise(
        F.lit(ADD_ROUTES)
    )
