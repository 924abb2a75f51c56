"""Delay status scales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD = "Good Service"
MINOR = "Minor Delays"
MODERATE = "Moderate Delays"
SEVERE = "Severe Delays"

# The three normalised statuses of the panel, mildest first.
PANEL_STATUSES = (GOOD, MINOR, SEVERE)
# The four-band report scale, mildest first.
FOUR_BANDS = (GOOD, MINOR, MODERATE, SEVERE)

# Band edges in minutes; a delay on an edge belongs to the higher band.
THREE_BAND_EDGES = (3.0, 10.0)
FOUR_BAND_EDGES = (2.0, 5.0, 10.0)


def band(delay: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Label ``delay`` by ascending ``edges``; NULL stays NULL."""
    expr = F.when(delay.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(delay < edge, label)
    return expr.otherwise(labels[len(edges)])


def three_band(delay: Column) -> Column:
    """< 3 Good Service, < 10 Minor Delays, else Severe Delays."""
    return band(delay, THREE_BAND_EDGES, PANEL_STATUSES)


def four_band(delay: Column) -> Column:
    """< 2 Good Service, < 5 Minor Delays, < 10 Moderate Delays, else Severe Delays."""
    return band(delay, FOUR_BAND_EDGES, FOUR_BANDS)


def is_disrupted(status: Column) -> Column:
    """1 unless the status is exactly Good Service; a NULL status counts as disrupted."""
    return F.when(status.eqNullSafe(F.lit(GOOD)), 0).otherwise(1)
