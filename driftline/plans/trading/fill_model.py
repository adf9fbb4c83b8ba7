"""Predict a bid's fill probability using only information available to the bidder.

Features come from the bid, its symbol's latest position line and the bids since that line.
The hidden ask and the remaining shares are never used; the replay supplies only the labels.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import epoch_micros, timestamp_literal
from driftline.operators.asof import asof_join
from driftline.operators.probability import ProbabilityModel
from driftline.operators.scan import running_max, running_sum, scan
from driftline.operators.timeline import Timeline
from driftline.plans.trading.book import TRADED
from driftline.plans.trading.lines import is_position
from driftline.plans.trading.matching import TRADE_COLUMNS, match_bids
from driftline.sources.feeds import ARRIVAL_ORDER
from driftline.storage.scratch import materialize

FEATURES = (
    "premium",
    "lead_over_rivals",
    "size_share",
    "rival_demand_share",
    "n_rivals",
    "offer_age_s",
    "past_expiry_s",
)


def add_bid_features(bids: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns to valid bids. They are null where the symbol has no prior offer."""
    offers = positions.select(
        "symbol", *ARRIVAL_ORDER, "quantity", "price", "expiration_ms"
    )
    with_offers = asof_join(
        bids,
        offers,
        on=["symbol"],
        left_time=["arrived_at"],
        right_time=["arrived_at"],
        prefer=ARRIVAL_ORDER,
        into="offer",
    )
    with_offers = materialize(with_offers.withColumn("offer_id", F.col("offer.msg_id")))

    price = F.col("price").cast("double")
    quantity = F.col("quantity").cast("double")
    premium = price - F.col("offer.price")
    is_competing_bid = premium.isNotNull() & ~F.isnan(premium)
    with_running_stats = scan(
        with_offers,
        Timeline.of(with_offers, ["symbol", "offer_id"], ARRIVAL_ORDER),
        n_rivals=running_sum(F.when(is_competing_bid, 1), inclusive=False),
        best_rival=running_max(F.when(is_competing_bid, price), inclusive=False),
        rival_demand=running_sum(
            F.when(is_competing_bid & (premium > 0), quantity), inclusive=False
        ),
    )
    arrival_ms = F.unix_millis("arrived_at").cast("double")
    return with_running_stats.withColumns(
        {
            "premium": premium,
            "lead_over_rivals": price - F.greatest("best_rival", "offer.price"),
            "size_share": F.try_divide(quantity, "offer.quantity"),
            "rival_demand_share": F.try_divide("rival_demand", "offer.quantity"),
            "offer_age_s": (arrival_ms - F.unix_millis("offer.arrived_at")) / 1000,
            "past_expiry_s": (arrival_ms - F.col("offer.expiration_ms")) / 1000,
        }
    ).select(*bids.columns, *FEATURES)


def train_and_score_fill_model(
    lines: DataFrame, split_time: datetime, model_path: str
) -> DataFrame:
    """Train on the bids before `split_time`, save the model, and score the remaining bids.

    An existing model at `model_path` is reused without retraining. Its first evaluation metrics are saved alongside it.
    """
    labelled = match_bids(lines).select(
        *TRADE_COLUMNS, (F.col("outcome") == TRADED).alias("traded")
    )
    examples = materialize(
        add_bid_features(materialize(labelled), lines.filter(is_position()))
    )
    is_training = F.col("arrived_at") < timestamp_literal(epoch_micros(split_time))

    model = ProbabilityModel(lines.sparkSession, model_path, FEATURES, label="traded")
    if not model.is_fitted:
        model.fit(examples.filter(is_training))
    scored = model.score(examples.filter(~is_training), into="fill_probability")
    model.report(scored, "fill_probability")
    return scored.select("msg_id", "traded", "fill_probability")
