"""Convert model log-odds to the probability, class, band and explanation shown to staff."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.functions.columns import to_flag

# Maps each published probability band to its inclusive upper bound.
PROBABILITY_BANDS = {
    "0-10%": 0.1,
    "10-20%": 0.2,
    "20-40%": 0.4,
    "40-60%": 0.6,
    "60-80%": 0.8,
    ">80%": 1.0,
}

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep the log loss finite.
LOG_LOSS_EPSILON = 1e-9


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return to_flag(probability > threshold)


def adjust_segment(probability: Column, in_segment: Column, factor: float) -> Column:
    """Scale the probability by ``factor`` for rows in the segment."""
    return probability * F.when(in_segment, factor).otherwise(1.0)


def probability_band(probability: Column) -> Column:
    """Return the probability's band label. Null maps to the lowest band."""
    (lowest_label, first_edge), *middle_bands, (highest_label, _) = (
        PROBABILITY_BANDS.items()
    )
    band = F.when(probability.isNull() | (probability <= first_edge), lowest_label)
    for label, edge in middle_bands:
        band = band.when(probability <= edge, label)
    return band.otherwise(highest_label)


def cross_entropy(
    positive_count: Column, negative_count: Column, probability: Column
) -> Column:
    """Return the total log loss for positive and negative rows sharing a predicted probability."""
    clipped = F.least(
        F.greatest(probability, F.lit(LOG_LOSS_EPSILON)), F.lit(1 - LOG_LOSS_EPSILON)
    )
    return -(positive_count * F.log(clipped) + negative_count * F.log(1 - clipped))


def sort_names_by_magnitude(values: Mapping[str, Column]) -> Column:
    """Return an array of the names sorted by descending absolute value. Ties keep input order."""
    entries = [
        F.struct(
            (-F.abs(value)).alias("size"),
            F.lit(i).alias("place"),
            F.lit(name).alias("name"),
        )
        for i, (name, value) in enumerate(values.items())
    ]
    return F.sort_array(F.array(*entries))["name"]
