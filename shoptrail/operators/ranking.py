"""Select the top N or first N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.timeline import Timeline, cumulative_count


def top_n(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break_col: str, n: int
) -> DataFrame:
    """Keep the ``n`` rows of each group with the highest score and number them from 1 as ``rnk``.

    Ties are broken by ascending ``tie_break_col``. Spark also applies the limit before the shuffle,
    so each task emits at most ``n`` rows per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), tie_break_col)
    ranked = df.withColumn("rnk", F.row_number().over(window)).filter(F.col("rnk") <= n)
    return ranked.withColumn("rnk", F.col("rnk").cast("long"))


def first_n(
    df: DataFrame, keys: Sequence[str], n: int, order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Keep the first ``n`` rows of each key and number them from 1 as ``nth``."""
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        numbered = df.withColumn(
            "nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        counted = (
            Timeline.of(df, keys, order)
            .preceding(nth=cumulative_count(F.lit(True)))
            .rows
        )
        numbered = counted.withColumn("nth", F.col("nth") + 1)
    return numbered.filter(F.col("nth") <= n)
