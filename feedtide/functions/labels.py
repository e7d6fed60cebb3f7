"""Map positive-sentiment probabilities to labels, and target codes to classes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, floor, isnan, least, lit, when

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"

# Target codes in the labelled examples for the two classes that the models learn.
NEGATIVE_TARGET, POSITIVE_TARGET = 0, 4

DECISION_THRESHOLD = 0.5
PROBABILITY_BINS = 10


@dataclass(frozen=True)
class NeutralBand:
    """The probability range, strictly between ``low`` and ``high``, that is labelled neutral."""

    low: float = 0.45
    high: float = 0.55

    def __post_init__(self) -> None:
        if not 0 <= self.low <= self.high <= 1:
            raise ValueError(
                f"expected 0 <= low <= high <= 1, got {self.low} and {self.high}"
            )

    def label(self, probability: Column) -> Column:
        """Label a probability as positive, negative or neutral. Null and NaN are neutral."""
        valid_probability = nan_as_null(probability)
        polarity = when(valid_probability >= self.high, POSITIVE).when(
            valid_probability <= self.low, NEGATIVE
        )
        return polarity.otherwise(NEUTRAL)


DEFAULT_BAND = NeutralBand()


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return when(~isnan(value), value)


def binary_label(probability: Column) -> Column:
    """Return 1 above the decision threshold, 0 at or below it, and null for null or NaN."""
    return (nan_as_null(probability) > DECISION_THRESHOLD).cast("int")


def probability_bin(probability: Column) -> Column:
    """Return the probability's equal-width bin, from 0 to 9; 1.0 falls into the last bin."""
    return least(floor(probability * PROBABILITY_BINS), lit(PROBABILITY_BINS - 1)).cast(
        "int"
    )


def has_binary_target() -> Column:
    """Check whether a row's ``target`` is the negative or positive class."""
    return col("target").isin(NEGATIVE_TARGET, POSITIVE_TARGET)


def target_label() -> Column:
    """Return 1.0 for a positive ``target`` and 0.0 for a negative one."""
    return (col("target") == POSITIVE_TARGET).cast("double").alias("label")


def label_counts() -> list[Column]:
    """Return the ``n_pos``, ``n_neg`` and ``n_neu`` count aggregates over ``label_str``."""
    label_by_alias = {"n_pos": POSITIVE, "n_neg": NEGATIVE, "n_neu": NEUTRAL}
    return [
        count_if(col("label_str") == label).alias(name)
        for name, label in label_by_alias.items()
    ]
