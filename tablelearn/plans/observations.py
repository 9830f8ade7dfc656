"""Jobs over the weather observation feed that need no model.

The feed (weather_obs) carries exact re-deliveries and corrections. Most jobs
work on the current rows (latest delivery per obs_id) or on the model rows
(current rows whose five category values are valid, in clean form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators import encode
from tablelearn.operators import metrics as M
from tablelearn.operators.weather_rows import current_observations, model_rows, split_rows, with_clean, with_split
from tablelearn.sources.files import OBS_SCHEMA, read_table, write_table
from tablelearn.sources.workspace import materialize, new_folder

FEED = "weather_obs"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED, OBS_SCHEMA)


# ---------------------------------------------------------------- scans

def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table exactly as stored."""
    return feed(spark, folder)


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First `n` rows by (obs_id, ingested_at); planned as a per-partition top-k."""
    return feed(spark, folder).orderBy("obs_id", "ingested_at").limit(n)


def project(spark: SparkSession, folder: str) -> DataFrame:
    """obs_id, station_id and the cleaned play label of every delivered row."""
    return feed(spark, folder).selectExpr("obs_id", "station_id", "lower(trim(play)) AS play_clean")


# ---------------------------------------------------------------- profiles

def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every raw value of each category column, with its clean form and validity."""
    raw = encode.stacked(feed(spark, folder), W.COLUMNS)
    counts = raw.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    valid = None
    for c in W.COLUMNS:
        branch = (F.col("column") == c) & W.clean(F.col("value")).isin(*W.ALLOWED[c])
        valid = branch if valid is None else valid | branch
    return counts.select(
        "column", "value", W.clean(F.col("value")).alias("clean"),
        F.coalesce(valid, F.lit(False)).alias("valid"), "n",
    )


DISTINCT_COLUMNS = ("station_id",) + W.COLUMNS + ("remarks",)


def category_distinct_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass."""
    df = feed(spark, folder)
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in DISTINCT_COLUMNS])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("approx_distinct")) for c in DISTINCT_COLUMNS]
    return agg.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: rows, distinct observations, exact re-deliveries and corrections.

    Copies are first collapsed into (obs_id, ingested_at, station_id, copies)
    by a partially aggregated count, so even one observation re-delivered
    millions of times reaches the next step as one row per task. Per
    observation, ordered by (station_id, ingested_at): the first pair at a
    station counts the observation there, every pair later than the
    observation's first delivery is a correction, and copies beyond the first
    are re-deliveries.
    """
    pairs = feed(spark, folder).groupBy("obs_id", "ingested_at", "station_id").agg(F.count(F.lit(1)).alias("copies"))
    by_obs = Window.partitionBy("obs_id")
    prev_station = F.lag("station_id").over(by_obs.orderBy("station_id", "ingested_at"))
    flagged = pairs.select(
        "station_id", "copies",
        (prev_station.isNull() | (prev_station != F.col("station_id"))).alias("first_at_station"),
        (F.col("ingested_at") > F.min("ingested_at").over(by_obs)).alias("later"),
    )
    one = F.lit(1)
    return flagged.groupBy("station_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.when(F.col("first_at_station"), one)).alias("n_obs"),
        (F.sum("copies") - F.count(one)).alias("n_redelivered"),
        F.count(F.when(F.col("later"), one)).alias("n_corrections"),
    )


def late_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, current rows that arrived more than a day after they were made."""
    cur = current_observations(feed(spark, folder), ("obs_id", "station_id", "observed_at", "ingested_at"))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    one = F.lit(1)
    return cur.groupBy("station_id").agg(
        F.count(one).alias("n_obs"),
        F.count(F.when(F.col("observed_at").isNull(), one)).alias("n_no_time"),
        F.count(F.when(delay_us > 86_400_000_000, one)).alias("n_late"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def vocabulary_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count, share and in-month code of every clean category value."""
    rows = model_rows(feed(spark, folder), need_time=True).withColumn("month", F.trunc(W.utc_date("observed_at"), "MM"))
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in W.COLUMNS]
    counts = (
        rows.select("month", F.explode(F.array(*pairs)).alias("p"))
        .groupBy("month", "p.column", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_col = Window.partitionBy("month", "column")
    return counts.select(
        "month", "column", "value", "n",
        (F.col("n") / F.sum("n").over(per_col)).alias("share"),
        (F.row_number().over(per_col.orderBy(F.col("n").desc(), F.col("value"))) - 1).alias("code"),
    )


# ---------------------------------------------------------------- encoding

def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """(column, value, n, code) of the four feature columns over the model rows."""
    return encode.vocabulary_table(model_rows(feed(spark, folder)), W.FEATURES)


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """(value, n, code) of the play label over the model rows."""
    return encode.vocabulary_table(model_rows(feed(spark, folder)), [W.LABEL]).drop("column")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """obs_id, the four feature codes as one vector, and the play code."""
    rows = materialize(model_rows(feed(spark, folder)).select("obs_id", *W.COLUMNS), "model-rows")
    vocab = encode.learn_vocabularies(rows, W.COLUMNS)
    stages = [
        encode.category_indexer(vocab, W.FEATURES),
        encode.label_indexer(vocab[W.LABEL], W.LABEL),
        encode.assembler([f + "_index" for f in W.FEATURES]),
    ]
    out = rows.select("obs_id", *W.COLUMNS)
    for st in stages:
        out = st.transform(out)
    return out.select("obs_id", encode.to_array("features").alias("features"), F.col("label"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Play codes and a stand-in prediction (sunny -> code 1), decoded back to text."""
    rows = materialize(model_rows(feed(spark, folder)).select("obs_id", "outlook", W.LABEL), "model-rows")
    labels = encode.learn_vocabularies(rows, [W.LABEL])[W.LABEL]
    coded = encode.label_indexer(labels, W.LABEL, "label_code").transform(rows.select("obs_id", "outlook", W.LABEL))
    coded = coded.withColumn("prediction_code", F.when(F.col("outlook") == "sunny", 1.0).otherwise(0.0))
    out = encode.decoder(labels, "label_code", "label_text").transform(coded)
    out = encode.decoder(labels, "prediction_code", "prediction_text").transform(out)
    return out.select("obs_id", "label_code", "prediction_code", "label_text", "prediction_text")


# ---------------------------------------------------------------- splits

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """obs_id, its md5 bucket and its side, for every model row."""
    return with_split(model_rows(feed(spark, folder))).select("obs_id", "bucket", "side")


def random_split_proportions(spark: SparkSession, folder: str, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Sizes of a seeded random 70/30 split of the model rows, counted in one pass."""
    rows = model_rows(feed(spark, folder))
    cut = weights[0] / sum(weights)
    u = F.rand(seed)
    return rows.select(u.alias("u")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("u") < cut, 1)).alias("n_train"),
        F.count(F.when(F.col("u") >= cut, 1)).alias("n_test"),
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and shares on each side of the keyed split."""
    counts = with_split(model_rows(feed(spark, folder))).groupBy("side", W.LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("side", W.LABEL, "n", (F.col("n") / F.sum("n").over(Window.partitionBy("side"))).alias("share"))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on test rows of always predicting the training majority (ties: 'no')."""
    # One row per label; the table of labels is as small as the vocabulary.
    counts = with_split(model_rows(feed(spark, folder))).groupBy(W.LABEL).agg(
        F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "test").alias("n_test"))
    best = F.min_by(F.struct(W.LABEL, "n_test"), F.struct(-F.col("n_train"), F.col(W.LABEL)))
    return counts.agg(best.alias("best"), F.coalesce(F.sum("n_test"), F.lit(0)).alias("n_test"), F.max("n_train").alias("most")).select(
        F.when(F.col("most") > 0, F.col(f"best.{W.LABEL}")).alias("majority"), "n_test",
        F.when(F.col("most") > 0, F.col("best.n_test") / F.nullif("n_test", F.lit(0))).alias("accuracy"))


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean feature values (null included) present in test rows but in no training row."""
    cur = with_split(with_clean(current_observations(feed(spark, folder))))
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in W.FEATURES]
    counts = (
        cur.select("side", F.explode(F.array(*pairs)).alias("p"))
        .groupBy("p.column", "p.value")
        .agg(
            F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
        )
    )
    return counts.where((F.col("n_train") == 0) & (F.col("n_test") > 0)).select("column", "value", "n_test")


# ---------------------------------------------------------------- stand-in metrics

def _test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(model_rows(feed(spark, folder)))[1]


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy over test rows of a fixed rule (sunny+high or rain+windy -> 'no')."""
    t = _test_rows(spark, folder)
    rule = F.when(
        ((F.col("outlook") == "sunny") & (F.col("humidity") == "high"))
        | ((F.col("outlook") == "rain") & (F.col("windy") == "true")),
        F.lit("no"),
    ).otherwise(F.lit("yes"))
    return M.accuracy(t.select(F.col(W.LABEL), rule.alias("prediction")), W.LABEL, "prediction")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss over test rows of a fixed probability-of-'yes' rule."""
    t = _test_rows(spark, folder)
    p_yes = (
        F.when(F.col("outlook") == "overcast", 0.9)
        .when((F.col("outlook") == "sunny") & (F.col("humidity") == "high"), 0.2)
        .when((F.col("outlook") == "rain") & (F.col("windy") == "true"), 0.25)
        .otherwise(0.7)
    )
    p_true = F.when(F.col(W.LABEL) == "yes", p_yes).otherwise(1.0 - p_yes)
    return M.log_loss(t.select(p_true.alias("p")), "p")


# ---------------------------------------------------------------- quarantine and clean write

def rejected_observations(obs: DataFrame) -> DataFrame:
    """Current rows failing a category check, all columns plus the first reason."""
    cur = latest_rows(obs)
    return cur.withColumn("reason", W.first_failure()).where(F.col("reason").isNotNull())


def latest_rows(obs: DataFrame) -> DataFrame:
    return current_observations(obs, obs.columns)


def invalid_feature_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write rejected current rows to a quarantine table; return (obs_id, ingested_at, reason)."""
    out = out or new_folder(spark, "observation-quarantine")
    write_table(rejected_observations(feed(spark, folder)), out)
    return spark.read.parquet(out).select("obs_id", "ingested_at", "reason")


CLEAN_SCHEMA = "obs_id BIGINT, station_id BIGINT, observed_at TIMESTAMP, month DATE, " + ", ".join(f"{c} STRING" for c in W.COLUMNS)


def clean_observations(obs: DataFrame) -> DataFrame:
    """Model rows with a time, clean values and their UTC month; remarks dropped."""
    rows = model_rows(obs, need_time=True)
    return rows.select(
        "obs_id", "station_id", "observed_at",
        F.trunc(W.utc_date("observed_at"), "MM").alias("month"), *W.COLUMNS,
    )


def write_clean_observations(obs: DataFrame, out: str) -> None:
    """Write by month; only the months present in the input are replaced."""
    rows = clean_observations(obs)
    # No repartition by month: that would send a whole month to one task.
    # Each task writes its share of every month; Spark sorts by month locally.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(out))


def observation_clean_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean model rows partitioned by month and read the table back."""
    out = out or new_folder(spark, "observations-clean")
    write_clean_observations(feed(spark, folder), out)
    return read_clean_observations(spark, out)


def read_clean_observations(spark: SparkSession, path: str) -> DataFrame:
    """The table that `write_clean_observations` wrote; its declared schema lets it be empty."""
    t = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return t.select("obs_id", "station_id", "observed_at", "month", *W.COLUMNS)
