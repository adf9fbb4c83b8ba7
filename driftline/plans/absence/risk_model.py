"""Predict, at arrival time, the probability that an opening event times out without a follow-up.

An entity's earlier intervals have all ended by then, so using their outcomes causes no data leakage.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import add_millis, epoch_micros, timestamp_literal
from driftline.operators.probability import ProbabilityModel
from driftline.operators.scan import TrailingWindow, running_max, running_sum, scan
from driftline.operators.timeline import Timeline
from driftline.plans.absence.intervals import TIMEOUT_MS, build_waiting_intervals
from driftline.storage.scratch import materialize

FEATURES = ("alert_share", "recent_alert_share", "last_alerted", "n_earlier", "idle_s")

_RECENT_INTERVALS = 5


def add_risk_features(intervals: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns to waiting intervals. They are null for an entity's first interval."""
    alert_flag = F.col("alerted").cast("int")
    history = scan(
        intervals,
        Timeline.of(intervals, ["entity_id"], ["anchor_at"]),
        n_earlier=running_sum(F.lit(1), inclusive=False),
        n_alerts=running_sum(alert_flag, inclusive=False),
        previous_at=running_max(F.col("anchor_at"), inclusive=False),
        outcomes=TrailingWindow(alert_flag, _RECENT_INTERVALS + 1),
    )
    recent_outcomes = F.slice("outcomes", F.lit(1), F.size("outcomes") - 1)
    return history.withColumns(
        {
            # Additive smoothing shrinks the rate towards 0.5 when there is little history.
            "alert_share": (F.col("n_alerts") + 0.5) / (F.col("n_earlier") + 1),
            "recent_alert_share": F.try_divide(
                F.size(F.array_remove(recent_outcomes, 0)), F.size(recent_outcomes)
            ),
            "last_alerted": F.try_element_at(recent_outcomes, F.lit(-1)),
            "idle_s": (F.unix_millis("anchor_at") - F.unix_millis("previous_at"))
            / 1000,
        }
    ).select(*intervals.columns, *FEATURES)


def train_and_score_alert_risk(
    events: DataFrame, split: datetime, model_path: str, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Train on intervals that ended by `split`, save the model, and score those opened at or after it.

    An existing model at `model_path` is reused without retraining. The metrics from its first
    evaluation are saved alongside it.
    """
    examples = materialize(
        add_risk_features(materialize(build_waiting_intervals(events, timeout_ms)))
    )
    split_at = timestamp_literal(epoch_micros(split))

    model = ProbabilityModel(
        events.sparkSession, model_path, FEATURES, label="alerted", depth=5
    )
    if not model.is_fitted:
        model.fit(examples.filter(add_millis("anchor_at", timeout_ms) <= split_at))
    scored = model.score(examples.filter(F.col("anchor_at") >= split_at), into="risk")
    model.report(scored, "risk")
    return scored.select("msg_id", "entity_id", "alerted", "risk")
