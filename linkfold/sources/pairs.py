"""Convert edges and labels given as unnamed, loosely typed pairs to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

Pairs = DataFrame | RDD | Mapping | Iterable


def pairs_table(
    spark: SparkSession, pairs: Pairs, first_col: str, second_col: str
) -> DataFrame:
    """Convert a DataFrame, RDD, mapping or iterable of pairs to a DataFrame with the given columns.

    Python values are converted to strings, so mixed types reach id validation without data loss.
    """
    if isinstance(pairs, DataFrame):
        if len(pairs.columns) != 2:
            raise ValueError(
                f"Expected ({first_col}, {second_col}) pairs, got the columns {pairs.columns}"
            )
        return pairs.toDF(first_col, second_col)
    schema = f"{first_col} string, {second_col} string"
    if isinstance(pairs, RDD):
        return spark.createDataFrame(
            pairs.map(_pair_to_strings), schema, verifySchema=False
        )
    if isinstance(pairs, (str, bytes)) or not isinstance(pairs, Iterable):
        raise TypeError(
            f"Expected ({first_col}, {second_col}) pairs, got {type(pairs).__name__}"
        )
    items = pairs.items() if isinstance(pairs, Mapping) else pairs
    return spark.createDataFrame([_pair_to_strings(pair) for pair in items], schema)


def _pair_to_strings(pair) -> tuple[str | None, str | None]:
    if not isinstance(pair, (tuple, list)) or len(pair) != 2:
        raise ValueError(f"Expected a pair, got {pair!r}")
    return _to_optional_string(pair[0]), _to_optional_string(pair[1])


def _to_optional_string(value) -> str | None:
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**53:
        value = int(value)
    return None if value is None else str(value)
