"""Small parameter grids, for reports that include a row even for combinations with no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_parameter_grid(spark: SparkSession, **axes: Sequence[int | str]) -> DataFrame:
    """Return the Cartesian product of the given values, with one column per axis."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*axes)
