"""Dividing labelled rows into a training and a test side, and weighting the training side."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when

from region_risk.errors import NotEnoughDataError
from region_risk.functions.severity import BANDS, label_of
from region_risk.functions.values import date_literal, map_lookup
from region_risk.operators.ordering import SortOrder, with_row_numbers
from region_risk.operators.weeks import list_weeks, build_week_index
from region_risk.schemas import REGION_WEEK_KEY, TARGET, TARGET_LABEL

# An exact fraction, so that the cut never depends on floating-point error.
TRAIN_FRACTION = Fraction(4, 5)
MIN_WEEKS = 5


def split_by_week(
    rows: DataFrame, train_share: Fraction = TRAIN_FRACTION, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Add ``split``: 'train' for the oldest share of the distinct weeks, 'test' for the rest.

    Runs a job to list the weeks, and fails if there are too few.
    """
    weeks = list_weeks(rows)
    if len(weeks) < min_weeks:
        raise NotEnoughDataError(
            f"{len(weeks)} weeks have labels; a split needs {min_weeks}"
        )
    training_weeks = weeks[: int(len(weeks) * train_share)] or weeks[:1]
    return rows.withColumn(
        "split", _split_name(col("week") <= date_literal(training_weeks[-1]))
    )


def split_by_position(
    rows: DataFrame,
    order: SortOrder = REGION_WEEK_KEY,
    train_share: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``row_position`` in the given order, and ``split``: 'train' for the first share of rows.

    In the panel's order this divides places rather than times.
    """
    position = col("row_position")
    n_rows = col("row_position_overall")
    is_training = position * train_share.denominator <= n_rows * train_share.numerator
    numbered = with_row_numbers(rows, order, "row_position")
    return numbered.select(
        *rows.columns, position, _split_name(is_training).alias("split")
    )


def get_train_split(rows: DataFrame) -> DataFrame:
    """The rows that a model may learn from."""
    return rows.filter(col("split") == "train")


def get_test_split(rows: DataFrame) -> DataFrame:
    """The rows that are held out to test a model."""
    return rows.filter(col("split") == "test")


def count_rows_per_week(rows: DataFrame) -> DataFrame:
    """Each week of a table split by week, with its number from 1, its side and its rows."""
    sizes = rows.groupBy("week", "split").agg(count("*").alias("n_rows"))
    numbered = sizes.join(broadcast(build_week_index(sizes)), "week")
    return numbered.select(
        "week", col("week_index").alias("week_number"), "split", "n_rows"
    )


def compute_label_distribution(rows: DataFrame) -> DataFrame:
    """The rows of each band on each side, and their share of that side."""
    counts = rows.groupBy("split", TARGET).agg(
        label_of(col(TARGET)).alias(TARGET_LABEL), count("*").alias("n_rows")
    )
    side_total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", col("n_rows") / side_total)


def count_rows_per_class(
    rows: DataFrame, label: str = TARGET, classes: Sequence[int] = BANDS
) -> dict[int, int]:
    """The number of rows in each of the classes that is present. Runs a job."""
    sizes = rows.agg(*(count_if(col(label) == each) for each in classes)).first()
    return {each: size for each, size in zip(classes, sizes) if size}


def compute_class_weights(sizes: dict[int, int]) -> dict[int, float]:
    """The `balanced_weight` of one row of each class."""
    return {
        each: sum(sizes.values()) / (len(sizes) * size) for each, size in sizes.items()
    }


def balanced_weight(label: Column, sizes: dict[int, int]) -> Column:
    """A row weight with a mean of 1 that gives each class of these sizes the same total."""
    return map_lookup(label, compute_class_weights(sizes), 0.0)


def _split_name(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("test")
