"""FIFO one-to-one matching of two kinds of event (claims and offers), computed in parallel.

FIFO matching looks sequential, but the only state passed between claims is a cursor: the number of
offers that are matched or expired. If ``stale`` offers lie before a claim's range and ``reachable``
ones before its end, the claim advances the cursor to ``min(max(cursor, stale) + 1, reachable)``.
Relative to the claim's own index, this update clamps a value to a range. A composition of clamps
is itself a clamp, so a long queue can be processed as a block-wise parallel prefix scan.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import floor_div, to_micros
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.storage import materialize

# Maximum number of steps collected into a single array.
BLOCK = 64

_RANGE_START, _OFFER, _RANGE_END = -1, 0, 1


def match_in_order(
    claims: DataFrame, offers: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Match each claim, in ``(ts, seq)`` order, to the first unmatched offer with its key within ``tolerance``.

    Both sides have the same columns, and timestamps must not be null. Returns ``key`` and the other columns as the
    structs ``claim`` and ``offer``. Every input row appears once, with null on the other side if it is unmatched.
    """
    range_bounds = F.explode(F.array(F.lit(_RANGE_START), F.lit(_RANGE_END)))
    markers = claims.withColumn("mark", range_bounds).unionByName(
        offers.withColumn("mark", F.lit(_OFFER))
    )
    marker = F.col("mark")
    markers = markers.withColumn(
        "at", F.unix_micros("ts") + marker.cast("long") * to_micros(tolerance)
    )
    timeline = Timeline.of(markers, [key], ["at", "mark", "seq"])
    numbered = materialize(
        timeline.preceding(
            offers=cumulative_count(marker == _OFFER),
            claims=cumulative_count(marker == _RANGE_START),
        ).rows
    )

    index = F.col("index")
    steps = (
        numbered.filter(marker != _OFFER)
        .groupBy(*claims.columns)
        .agg(
            F.min("claims").alias("index"),
            F.min("offers").alias("stale"),
            F.max("offers").alias("reachable"),
        )
        .withColumns(
            {"low": F.col("stale") - index, "high": F.col("reachable") - index - 1}
        )
    )
    max_steps = numbered.agg(F.max("claims")).first()[0] or 0
    offer_index = F.greatest(F.col("before") + index, "stale")
    event = F.struct(*claims.drop(key).columns)
    # Unmatched claims get distinct negative numbers, which match no offer and avoid skewing the join.
    indexed_claims = _with_running_clamp(steps, [key], max_steps).select(
        key,
        event.alias("claim"),
        F.when(offer_index < F.col("reachable"), offer_index)
        .otherwise(-1 - index)
        .alias("number"),
    )
    indexed_offers = numbered.filter(marker == _OFFER).select(
        key, event.alias("offer"), F.col("offers").alias("number")
    )
    return indexed_claims.join(indexed_offers, [key, "number"], "full").drop("number")


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _apply_clamps(steps: Column | str, start: Column) -> Column:
    return F.aggregate(
        steps,
        start.cast("long"),
        lambda acc, step: _clamp(acc, step["low"], step["high"]),
    )


def _with_running_clamp(
    steps: DataFrame, keys: Sequence[str], max_steps: int
) -> DataFrame:
    """Add ``before``: the result of clamping 0 to ``[low, high]`` of each of the key's preceding steps in order.

    ``index`` numbers a key's steps from 0, and no key has more than ``max_steps`` of them.
    """
    step = F.struct("index", "low", "high")
    blocks = steps.withColumn("block", floor_div(F.col("index"), BLOCK))
    start = F.lit(0)
    if max_steps > BLOCK:
        full_blocks = (
            blocks.groupBy(*keys, "block")
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .filter(F.size("steps") == BLOCK)
            .select(
                *keys,
                F.col("block").alias("index"),
                _apply_clamps("steps", F.lit(-(2**63))).alias("low"),
                _apply_clamps("steps", F.lit(2**63 - 1)).alias("high"),
            )
        )
        block_starts = _with_running_clamp(
            full_blocks, keys, max_steps // BLOCK
        ).select(
            *keys,
            (F.col("index") + 1).alias("block"),
            _clamp(F.col("before"), F.col("low"), F.col("high")).alias("start"),
        )
        blocks = blocks.join(block_starts, [*keys, "block"], "left")
        start = F.zeroifnull("start")
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_preceding = blocks.withColumn("earlier", F.collect_list(step).over(window))
    return with_preceding.select(
        *steps.columns, _apply_clamps("earlier", start).alias("before")
    )
