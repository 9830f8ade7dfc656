"""Score raw weather files with a saved play model, lines with unknown category values included."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators import encode
from tablelearn.plans.play_models import fit_play_tree
from tablelearn.plans.weather_files import KEY, parse_weather, weather_lines
from tablelearn.sources import models as persist
from tablelearn.sources.workspace import new_folder


def score_lines(rows: DataFrame, model: PipelineModel, unseen: str = "keep") -> DataFrame:
    """(file_name, line_no, n_unseen, prediction, p_yes) of parsed lines under a saved play model.

    A value is unseen if it is null or not in the model's vocabulary. `unseen`
    says what becomes of lines with such values: "keep" scores them with all
    unseen values of a column as one further category, "skip" leaves them out,
    and "error" stops the job.
    """
    coder = next(s for s in model.stages if isinstance(s, StringIndexerModel) and s.isSet("inputCols"))
    coder.setHandleInvalid(unseen)
    labels = model.stages[-1].getLabels()
    # A value outside the vocabulary gets the code after the last one.
    is_unseen = [(F.col(c) >= len(known)).cast("int") for c, known in zip(coder.getOutputCols(), coder.labelsArray, strict=True)]
    return model.transform(rows.select(*KEY, *W.FEATURES)).select(
        *KEY, sum(is_unseen[1:], is_unseen[0]).alias("n_unseen"), F.col("outputLabel").alias("prediction"),
        encode.to_array("probability")[labels.index("yes")].alias("p_yes"))


def play_file_scoring_app(spark: SparkSession, folder: str, model_dir: str | None = None, unseen: str = "keep") -> DataFrame:
    """Fit the play tree on the feed, save it to `model_dir`, load it back and score every line of the weather files."""
    model_dir = model_dir or new_folder(spark, "play-file-model")
    persist.save_model(fit_play_tree(spark, folder).model, model_dir)
    return score_lines(parse_weather(weather_lines(spark, folder)), persist.load_model(model_dir), unseen)
