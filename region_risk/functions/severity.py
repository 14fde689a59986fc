"""The four severity bands, and how fatalities and class probabilities map onto them."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    isnan,
    lit,
    nullif,
    size,
    when,
)

from region_risk.functions.values import is_finite

# Band ids and their labels, in ascending order of severity.
BANDS = [0, 1, 2, 3]
LABELS = ["none", "low", "medium", "high"]
NONE, LOW, MEDIUM, HIGH = BANDS

# Inclusive range of weekly fatalities for each band below 'high'.
BAND_RANGES = {NONE: (0, 0), LOW: (1, 5), MEDIUM: (6, 20)}


def band_of(fatalities: Column) -> Column:
    """Return the severity band for a weekly fatality count, or null for null or NaN.

    Any count outside the lower ranges maps to 'high', so invalid values such as -1 or 5.5 stand
    out instead of being reported as low severity.
    """
    band = when(fatalities.isNull() | isnan(fatalities), lit(None).cast("int"))
    for band_id, (lower, upper) in BAND_RANGES.items():
        band = band.when(fatalities.between(lower, upper), band_id)
    return band.otherwise(HIGH)


def label_of(band: Column, keep_unknown: bool = False) -> Column:
    """Return a band's label. Unknown bands give null, or the id as text with ``keep_unknown``."""
    label = get(lit(LABELS), band)
    return coalesce(label, band.cast("string")) if keep_unknown else label


def band_of_label(label: Column) -> Column:
    """Return the band id for a label, or null if the label is unknown."""
    return nullif(array_position(lit(LABELS), label) - 1, lit(-1)).cast("int")


def has_valid_probabilities(probabilities: Column) -> Column:
    """Check that the array contains exactly one finite number per band."""
    finite_checks = (is_finite(get(probabilities, band)) for band in BANDS)
    return reduce(operator.and_, finite_checks, size(probabilities) == len(BANDS))


def argmax_probability(probabilities: Column) -> Column:
    """Return the zero-based index of the highest probability; ties go to the lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")
