"""Join operator for tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``left`` and ``right`` in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if no other operator shares its
    shuffles. It skips a plain join when an upstream or downstream aggregation uses the join keys,
    leaving the hot key in one task. Null-safe equality uses a partitioning that no aggregation
    shares, so the split is always allowed. A side that Spark measures as small is still broadcast.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Null keys match each other.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
