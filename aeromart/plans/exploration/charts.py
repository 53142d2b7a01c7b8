"""Layout constants for the exploration report's charts."""

# Default number of entries in a top-N chart.
MAX_BARS = 15

# Traffic volume per unit of map marker area.
PASSENGERS_PER_MARKER_UNIT = 1000
FLIGHTS_PER_MARKER_UNIT = 20
