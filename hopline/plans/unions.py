"""Helper used for every DataFrame union in the library; see ``session.REQUIRED_CONF`` for the reason."""

from functools import reduce

from pyspark.sql import DataFrame

from hopline.session import adopt


def union(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    adopt(dfs[0].sparkSession)
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)
