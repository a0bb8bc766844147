"""Feature preparation for MLlib and for fits that make multiple passes over the rides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def assemble_features(
    df: DataFrame, columns: Sequence[str], on_invalid: str = "error"
) -> DataFrame:
    """Assemble numeric columns, in order, into the ``features`` vector.

    A null or NaN fails the job, or drops its row if ``on_invalid`` is ``"skip"``.
    """
    assembler = VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=on_invalid
    )
    return assembler.transform(df)


def count_distance_fare_pairs(rides: DataFrame) -> DataFrame:
    """Count the ``rides`` for each distinct distance-fare pair.

    Meters round both values, so the number of pairs plateaus as ride volume grows. A fit weighted by
    ``rides`` is equivalent to a fit on the individual rides.
    """
    return rides.groupBy("distance_km", "fare_amount").agg(count("*").alias("rides"))
