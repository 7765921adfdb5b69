"""Ordered funnel analysis: which steps of a sequence each key reached."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.timeline import Timeline, cumulative_max


def compute_funnel(
    events: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Column],
    order: Sequence[str] = ("ts", "seq"),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key that reached the first of two or more steps, with a boolean column per step.

    An event reaches a step if it meets the step's condition and follows an event that reached the previous
    step. Other events may occur in between. ``order`` and ``sample_from`` are passed to ``Timeline.of``.
    """
    (first_name, reaches_step), *middle_steps, (last_name, last_condition) = (
        steps.items()
    )
    timeline = Timeline.of(events, keys, order, sample_from)
    reached = {first_name: F.max(reaches_step)}
    for name, condition in middle_steps:
        timeline = timeline.preceding(
            **{f"_ready_for_{name}": cumulative_max(reaches_step)}
        )
        reaches_step = condition & F.col(f"_ready_for_{name}")
        reached[name] = F.max(reaches_step)
    # The last step needs no window pass: it is enough to check its latest event.
    sort_key = F.struct(*order)
    reached[last_name] = F.min(F.when(reaches_step, sort_key)) < F.max(
        F.when(last_condition, sort_key)
    )
    step_flags = (
        F.coalesce(flag, F.lit(False)).alias(name) for name, flag in reached.items()
    )
    return timeline.rows.groupBy(*keys).agg(*step_flags).filter(F.col(first_name))
