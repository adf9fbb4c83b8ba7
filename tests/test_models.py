"""Test model quality on held-out data and check that features do not leak future data."""

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftline.operators.probability import ProbabilityModel
from driftline.plans import expected_sql
from driftline.plans.absence.intervals import build_waiting_intervals
from driftline.plans.absence.risk_model import (
    train_and_score_alert_risk,
    add_risk_features,
)
from driftline.plans.sensors.forecast import train_and_forecast
from driftline.plans.sensors.queries import TRAINING_CUTOFF
from driftline.plans.trading.fill_model import add_bid_features
from driftline.plans.trading.lines import is_position, parse_lines, filter_valid_lines
from driftline.sources.feeds import (
    BID_LINES,
    OBSERVATIONS,
    POSITION_LINES,
    WATCHED_EVENTS,
)
from tests.comparing import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.expectations import QUERIES, get_reference_results
from tests.feeds import at, create_df, read_feed


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_bid_fill_model(spark, medium_dir):
    scored_df = QUERIES["bid_fill_model"](spark, medium_dir)
    holdout_bids = [
        (bid, outcome)
        for bid, outcome, _ in get_reference_results(medium_dir).market.bids
        if bid.arrived_at >= TRAINING_CUTOFF
    ]
    assert_rows_equal(
        scored_df.select("msg_id", "traded"),
        [(bid.msg_id, outcome == "traded") for bid, outcome in holdout_bids],
    )
    scored_df = scored_df.toPandas()
    assert scored_df.fill_probability.between(0, 1).all()
    assert roc_auc(scored_df.traded, scored_df.fill_probability) >= 0.85


def test_absence_risk_model(spark, large_dir, output):
    scored_df = train_and_score_alert_risk(
        WATCHED_EVENTS.recorded(spark, large_dir), TRAINING_CUTOFF, output
    )
    intervals = connect_duckdb(large_dir).sql(
        expected_sql(QUERIES["absence_intervals"])
    )
    holdout_intervals = intervals.filter(f"anchor_at >= '{TRAINING_CUTOFF}'").select(
        "msg_id", "entity_id", "alerted"
    )
    assert_rows_equal(scored_df.drop("risk"), holdout_intervals.fetchall())
    scored_df = scored_df.toPandas()
    assert scored_df.risk.between(0, 1).all()
    assert roc_auc(scored_df.alerted, scored_df.risk) >= 0.60
    assert abs(scored_df.risk.mean() - scored_df.alerted.mean()) <= 0.05
    metrics = json.loads(Path(output, "quality.json").read_text())
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(scored_df.alerted, scored_df.risk), abs=0.01
    )


def test_bid_features_do_not_leak_future_data(spark, awkward_dir):
    def build_features(lines_df):
        return add_bid_features(
            lines_df.where(~is_position()), lines_df.where(is_position())
        )

    lines_df = filter_valid_lines(
        parse_lines(
            POSITION_LINES.recorded(spark, awkward_dir),
            BID_LINES.recorded(spark, awkward_dir),
        )
    )
    is_past = F.col("arrived_at") <= at(420_000)
    assert_rows_equal(
        build_features(lines_df).where(is_past),
        collect_sorted_rows(build_features(lines_df.where(is_past))),
    )


def test_risk_features_do_not_leak_events_from_scored_interval(spark):
    def build_features(*times_ms: int):
        events_df = create_df(
            spark, WATCHED_EVENTS, [(ms, 7, at(ms)) for ms in times_ms]
        )
        return (
            add_risk_features(build_waiting_intervals(events_df))
            .drop("n_events", "alerted")
            .where("msg_id <= 9000")
        )

    assert_rows_equal(
        build_features(0, 500, 3000, 9000),
        collect_sorted_rows(build_features(0, 500, 3000, 9000, 9001, 20_000)),
    )


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.5), ([False], 0.0), ([True] * 3, 1.0)]
)
def test_model_handles_empty_or_single_class_training_data(
    spark, output, labels, chance
):
    model = ProbabilityModel(spark, output, ["x"], label="label")
    model.fit(
        create_df(spark, "x double, label boolean", [(1.0, label) for label in labels])
    )
    edge_case_df = create_df(
        spark, "x double", [(None,), (np.nan,), (-np.inf,), (1.0,)]
    )
    assert_rows_equal(
        model.score(edge_case_df, "chance").select("chance"), [(chance,)] * 4
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_forecast_matches_least_squares_reference(request, any_spark, output, data):
    data_dir = request.getfixturevalue(data)
    history, examples = defaultdict(list), []
    for row in sorted(
        read_feed(OBSERVATIONS, data_dir),
        key=lambda row: (row["arrived_at"], row["msg_id"]),
    ):
        if row["sensor_id"] is not None and row["reading"] in range(1001):
            if len(prior_readings := history[row["sensor_id"]]) >= 10:
                examples.append((row, [1, *prior_readings[-10:]]))
            prior_readings.append(row["reading"])
    training_set = [
        (features, row["reading"])
        for row, features in examples
        if row["arrived_at"] < TRAINING_CUTOFF
    ]
    weights = np.linalg.lstsq(*map(np.array, zip(*training_set)))[0]
    expected = [
        (row["msg_id"], row["sensor_id"], row["reading"], float(weights @ features))
        for row, features in examples
        if row["arrived_at"] >= TRAINING_CUTOFF
    ]
    assert_rows_equal(
        train_and_forecast(
            OBSERVATIONS.recorded(any_spark, data_dir), TRAINING_CUTOFF, output
        ),
        expected,
    )
    assert json.loads(Path(output, "quality.json").read_text())["n_scored"] == len(
        expected
    )


@pytest.mark.parametrize(("split", "predicted"), [(at(0), None), (at(20), 5.0)])
def test_forecast_handles_empty_or_constant_training_data(
    spark, output, split, predicted
):
    readings_df = create_df(spark, OBSERVATIONS, [(i, 7, 5, at(i)) for i in range(30)])
    assert_rows_equal(
        train_and_forecast(readings_df, split, output).select("predicted").distinct(),
        [(predicted,)],
    )
