"""Each observation's station record of the days before, as it was known at that moment.

A delivery is known from its arrival until the next delivery of the same
observation, and it is prior history for the moments in the `DAYS` days after it
was made. So it counts towards one span of time at its station. Spans turn into
steps (+1 at the start, -1 at the end), and the history at a moment is the sum of
the steps up to it. No observation is ever paired with another one.

A station's steps are summed in two levels, first by day and then within the day,
so that a station with a large share of the feed is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.plans.observations import feed
from tablelearn.sources.workspace import materialize

DAYS = 7
DAY_US = 86_400_000_000
COUNTS = ("n", "n_yes", "n_no")


def known_spans(obs: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per distinct delivery: whether it is its observation's latest one, and its span [start, end) in microseconds.

    A delivery without an observation time has no span. `own_n`, `own_n_yes` and
    `own_n_no` say what the observation's own deliveries add to its station's
    history at its time: of them, at most one is known then.
    """
    made, arrived = F.unix_micros("observed_at"), F.unix_micros("ingested_at")
    deliveries = obs.select("obs_id", "station_id", made.alias("made"), arrived.alias("arrived"), W.clean("play").alias("play"))
    own_time = Window.partitionBy("obs_id")
    by_arrival = own_time.orderBy("arrived")
    spans = (
        deliveries.dropDuplicates(["obs_id", "arrived"])
        .withColumn("replaced", F.lead("arrived").over(by_arrival))
        .withColumn("latest", F.col("replaced").isNull())
        .withColumn("start", F.when(F.col("made").isNotNull(), F.greatest("arrived", F.col("made") + 1)))
        .withColumn("end", F.when(F.col("made").isNotNull(), F.least("replaced", F.col("made") + days * DAY_US + 1)))
        .withColumns({"t": F.max(F.when(F.col("latest"), F.col("made"))).over(own_time),
                      "at_station": F.max(F.when(F.col("latest"), F.col("station_id"))).over(own_time)})
    )
    known = F.expr("start <= t AND t < end AND station_id = at_station")
    own = {"n": known, "n_yes": known & (F.col("play") == "yes"), "n_no": known & (F.col("play") == "no")}
    return spans.withColumns({f"own_{c}": F.max(F.when(own[c], 1).otherwise(0)).over(own_time) for c in COUNTS}).select(
        "obs_id", "station_id", "made", "play", "latest", "start", "end", *[f"own_{c}" for c in COUNTS])


def station_history(obs: DataFrame, days: int = DAYS) -> DataFrame:
    """(obs_id, station_id, observed_at, n_prior, n_yes_prior, n_no_prior, share_yes_prior) per current observation with a time.

    An observation's own earlier deliveries aren't part of its history. One
    without a station has none.
    """
    spans = materialize(known_spans(obs, days), "known-spans")
    counted = spans.where("start < end AND station_id IS NOT NULL")
    marks = {"n": F.lit(True), "n_yes": F.col("play") == "yes", "n_no": F.col("play") == "no"}
    as_steps = [F.struct(F.col(at).alias("at"), *[F.when(marks[c], sign).otherwise(0).cast("long").alias(c) for c in COUNTS])
                for at, sign in (("start", 1), ("end", -1))]
    steps = (counted.select("station_id", F.explode(F.array(*as_steps)).alias("s"))
             .select(F.lit(None).cast(spans.schema["obs_id"].dataType).alias("obs_id"), "station_id", F.lit(False).alias("target"), "s.*"))
    # A target's counts are its own, which are no steps but come off its history.
    targets = spans.where("latest AND made IS NOT NULL").select(
        "obs_id", "station_id", F.lit(True).alias("target"), F.col("made").alias("at"), *[F.col(f"own_{c}").cast("long").alias(c) for c in COUNTS])
    placed = steps.unionByName(targets).withColumn("day", F.floor(F.col("at") / DAY_US))
    step = {c: F.when(F.col("target"), 0).otherwise(F.col(c)) for c in COUNTS}

    # Each day with steps or targets opens with one step: what the station's earlier days add up to.
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = placed.groupBy("station_id", "day").agg(*[F.sum(step[c]).alias(c) for c in COUNTS]).select(
        "station_id", "day", (F.col("day") * DAY_US).alias("at"), F.lit(False).alias("target"),
        *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(c) for c in COUNTS])
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.unionByName(openings, allowMissingColumns=True)
        .withColumns({f"{c}_prior": F.sum(step[c]).over(so_far) - F.col(c) for c in COUNTS}).where("target")
        .select("obs_id", "station_id", F.timestamp_micros("at").alias("observed_at"), *[f"{c}_prior" for c in COUNTS])
        .withColumn("share_yes_prior", F.when(F.col("n_yes_prior") + F.col("n_no_prior") > 0,
                                              F.col("n_yes_prior") / (F.col("n_yes_prior") + F.col("n_no_prior"))))
    )


def station_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per current observation, what its station's last seven days held, without later knowledge."""
    return station_history(feed(spark, folder))


STATION_HISTORY_FEATURES_SQL = """
WITH deliveries AS (SELECT DISTINCT obs_id, station_id, observed_at, ingested_at, lower(trim(play)) AS play FROM weather_obs),
spans AS (SELECT *, lead(ingested_at) OVER (PARTITION BY obs_id ORDER BY ingested_at) AS replaced_at FROM deliveries),
targets AS (SELECT obs_id, station_id, observed_at FROM spans WHERE replaced_at IS NULL AND observed_at IS NOT NULL),
counted AS (
  SELECT t.obs_id, t.station_id, t.observed_at, count(p.obs_id) AS n_prior,
         count(CASE WHEN p.play = 'yes' THEN 1 END) AS n_yes_prior, count(CASE WHEN p.play = 'no' THEN 1 END) AS n_no_prior
  FROM targets t LEFT JOIN spans p
    ON p.station_id = t.station_id AND p.obs_id <> t.obs_id
   AND p.ingested_at <= t.observed_at AND (p.replaced_at IS NULL OR p.replaced_at > t.observed_at)
   AND p.observed_at < t.observed_at AND p.observed_at >= t.observed_at - INTERVAL 7 DAY
  GROUP BY ALL
)
SELECT *, CASE WHEN n_yes_prior + n_no_prior > 0 THEN n_yes_prior / (n_yes_prior + n_no_prior) END AS share_yes_prior FROM counted"""
