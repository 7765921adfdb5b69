"""Separate jobs for training the purchase propensity model and scoring users with it."""

from datetime import date

from pyspark.sql import DataFrame

from shoptrail.functions.events import all_not_null
from shoptrail.jobs.run import Run
from shoptrail.models import propensity
from shoptrail.models.holdout import get_last_event_day
from shoptrail.models.propensity import TRAINING_DAYS, PropensityModel
from shoptrail.sources.formats import BEHAVIOR
from shoptrail.sources.readers import Source


def train_propensity(
    run: Run,
    source: Source,
    *,
    day: date | None = None,
    training_days: int = TRAINING_DAYS
) -> None:
    """Train the purchase propensity model on events before ``day`` and save its weights to ``model``.

    ``day`` defaults to the last day in the log. Labels come from the last ``training_days``, while features
    cover each user's full history.
    """
    run.require(streaming=False)
    events = run.read(source, BEHAVIOR, reread=True)
    model = propensity.train(
        propensity.aggregate_daily_activity(events),
        _resolve_epoch_day(day, events),
        training_days,
    )
    run.save("model", model.to_rows(run.spark))


def score_propensity(
    run: Run, source: Source, model: Source, *, day: date | None = None
) -> None:
    """Write each user's purchase probability for ``day`` (default: the log's last day) to ``scores``, using a saved model."""
    run.require(streaming=False)
    events = run.read(source, BEHAVIOR, reread=True)
    trained_model = PropensityModel.from_rows(run.load(model))
    run.save(
        "scores",
        trained_model.score(
            propensity.aggregate_daily_activity(events), _resolve_epoch_day(day, events)
        ),
    )


def _resolve_epoch_day(day: date | None, events: DataFrame) -> int:
    return (
        get_last_event_day(events.filter(all_not_null("user_id")))
        if day is None
        else (day - date(1970, 1, 1)).days
    )
