"""Which customers will order again soon: a model on mixed numeric and categorical features of their order history."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import encode, prepare
from tablelearn.operators import learners as L
from tablelearn.operators import metrics as M
from tablelearn.sources.files import read_table, write_table
from tablelearn.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)

AS_OF = dt.date(2001, 4, 30)
HORIZON_DAYS = 90
NUMERIC = ("n_orders", "total_spend", "days_since_last")
SEGMENT = "c_mktsegment"


def order_history(orders: DataFrame, as_of: dt.date = AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(c_custkey, n_orders, total_spend, days_since_last, reordered) per customer with an order up to `as_of`.

    Orders without a customer or a date are left out; a missing price adds nothing.
    """
    orders = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").select(
        F.col("o_custkey").alias("c_custkey"), F.col("o_totalprice").cast("double").alias("price"),
        F.date_diff(F.lit(as_of), F.to_date("o_orderdate")).alias("age"))
    past = F.col("age") >= 0
    price = F.when(past & F.col("price").isNotNull() & ~F.isnan("price"), F.col("price")).otherwise(0.0)
    return orders.where(F.col("age") >= -horizon).groupBy("c_custkey").agg(
        F.count(F.when(past, 1)).alias("n_orders"), F.sum(price).alias("total_spend"),
        F.min(F.when(past, F.col("age"))).alias("days_since_last"),
        F.max(F.when(past, 0.0).otherwise(1.0)).alias("reordered")).where("n_orders > 0")


def customer_reorder_app(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, horizon: int = HORIZON_DAYS,
                         out: str | None = None) -> DataFrame:
    """Fit boosted trees on seven tenths of the customers and give every one a probability of ordering again.

    The scored customers are written to `out`, and the accuracy on those not
    fitted on (n, accuracy) to `<out>-accuracy`.
    """
    out = out or new_folder(spark, "customer-reorders")
    segments = read_table(spark, folder, "customer").select("c_custkey", SEGMENT)
    rows = materialize(order_history(read_table(spark, folder, "orders"), as_of, horizon).join(segments, "c_custkey", "left"), "order-history")
    train, test = prepare.split(rows, key="c_custkey")
    # With "keep", a missing segment is a category of its own.
    coder = StringIndexer(inputCol=SEGMENT, outputCol="segment", handleInvalid="keep")
    trees = L.gradient_boosting().setLabelCol("reordered").setFeaturesCol("features")
    model = Pipeline(stages=[coder, encode.assembler([*NUMERIC, "segment"]), trees]).fit(train)
    write_table(model.transform(rows).select("c_custkey", *NUMERIC, "reordered", vector_to_array("probability")[1].alias("p_reorder")), out)
    write_table(M.accuracy(model.transform(test), "reordered"), f"{out}-accuracy")
    log.info("accuracy on customers not fitted on: %s", spark.read.parquet(f"{out}-accuracy").first().asDict())
    return spark.read.parquet(out)
