"""How far users get on the way from viewing a product to paying for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.dates import utc_date
from eventide.operators.users import user_events

PURCHASE_STEPS = ("spxq_ll", "gwc_jr", "ddzf_xd", "ddzf_zf")  # view, cart, order, payment
LIMIT_DAYS = 7


def purchase_funnel(records: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """Users who reach each step, per UTC date of their first view on it.

    A step is reached at the user's earliest event of its kind at or after the step
    before, at most ``limit_days`` after the view. Repeated moments are removed first
    and a user's time is cut into slices of twice the limit, so that a very active
    account is spread over many tasks.
    """
    limit = limit_days * 86_400_000_000
    kind, at = F.col("event_id"), F.unix_micros("event_time")
    # One view per day is enough; of the other steps every moment may count.
    moment = F.when(kind == steps[0], F.unix_date(utc_date(F.col("event_time")))).otherwise(at)
    moments = (
        user_events(records, ["event_subject", "event_time", "event_id"])
        .where(kind.isin(*steps))
        .groupBy("event_subject", "event_id", moment.alias("moment"))
        .agg(F.min(at).alias("at"))
    )
    own = F.floor(F.col("at") / limit)
    slices = moments.withColumn("slice", F.explode(F.when(kind == steps[0], F.array(own)).otherwise(F.array(own, own - 1))))

    # Going back in time, the last moment seen of a kind is the next one that follows.
    back = Window.partitionBy("event_subject", "slice").orderBy(F.desc("at"))
    for k in range(len(steps) - 1, 0, -1):
        reached = F.struct("at", *([f"next_{k + 1}"] if k + 1 < len(steps) else []))
        slices = slices.withColumn(f"next_{k}", F.min(F.when(kind == steps[k], reached)).over(back))

    counts, follows = [F.count(F.lit(1))], None
    for k in range(1, len(steps)):
        follows = F.col("next_1") if follows is None else follows[f"next_{k}"]
        counts.append(F.count_if(follows["at"] <= F.col("at") + limit))
    day = utc_date(F.timestamp_micros("at")).alias("event_date")
    by_day = slices.where(kind == steps[0]).groupBy(day).agg(*[n.alias(f"users_{k}") for k, n in enumerate(counts)])
    rows = [F.struct(F.lit(k + 1).alias("step"), F.lit(s).alias("event_id"), F.col(f"users_{k}").alias("users")) for k, s in enumerate(steps)]
    return by_day.select("event_date", F.inline(F.array(*rows)))
