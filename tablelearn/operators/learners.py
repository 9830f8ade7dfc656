"""Classifiers and regressors over table columns, built from stock MLlib stages.

`fit_category_classifier` builds the pipeline every categorical model uses:

    clean features -> code features -> code label -> assemble -> estimator -> decode

The returned `PipelineModel` holds all fitted stages, the encoders included,
so it can be saved and later score raw rows that carry no label.

Compressed training. When every feature is categorical the rows collapse to
at most (product of vocabulary sizes) x (classes) distinct rows. Trees,
gradient boosting without subsampling and naive Bayes depend on the data
only through weighted class or residual sums, so fitting them on the
distinct rows with a `weight` = row count gives exactly the model of the
full table, while the learner's per-level passes touch a handful of rows.
The one grouped count that builds those rows is map-side combined, so the
shuffle carries one row per distinct combination per partition. Bagged
forests sample rows, not groups, and the linear models standardise with a
sample deviation that weights change, so those are always fitted on rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators import encode

CLEAN_SUFFIX = "_clean"
INDEX_SUFFIX = "_index"
WEIGHT = "weight"

SEED = 42


def decision_tree(max_depth: int = 5, max_bins: int = 32, **kw) -> DecisionTreeClassifier:
    """Gini classification tree; defaults are those of the weather app."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
        minInfoGain=0.0, seed=kw.pop("seed", SEED), **kw,
    )


def random_forest(num_trees: int = 10, max_depth: int = 5, max_bins: int = 32, **kw) -> RandomForestClassifier:
    """Bagged Gini trees, sqrt(d) features tried per node."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, seed=kw.pop("seed", SEED), **kw,
    )


def gradient_boosting(max_iter: int = 5, step_size: float = 0.1, max_depth: int = 5, **kw) -> GBTClassifier:
    """Logistic-loss boosted regression trees on a binary label, no subsampling."""
    return GBTClassifier(
        maxIter=max_iter, stepSize=step_size, maxDepth=max_depth, lossType="logistic",
        subsamplingRate=1.0, seed=kw.pop("seed", SEED), **kw,
    )


def naive_bayes(smoothing: float = 1.0, **kw) -> NaiveBayes:
    """Multinomial naive Bayes; category codes are treated as counts."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", **kw)


def logistic_regression(max_iter: int = 15, reg: float = 0.3, l1_ratio: float = 0.7, **kw) -> LogisticRegression:
    """Binary elastic-net logistic regression on standardised features."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, standardization=True,
        fitIntercept=True, threshold=0.5, family="binomial", **kw,
    )


def linear_regression(max_iter: int = 5, reg: float = 0.3, l1_ratio: float = 0.8, **kw) -> LinearRegression:
    """Elastic-net least squares on standardised features."""
    return LinearRegression(
        maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, standardization=True,
        fitIntercept=True, solver="auto", **kw,
    )


# Estimators whose fit is unchanged when identical rows are replaced by one weighted row.
def compressible(estimator) -> bool:
    if isinstance(estimator, (DecisionTreeClassifier, NaiveBayes)):
        return True
    if isinstance(estimator, GBTClassifier):
        return estimator.getSubsamplingRate() == 1.0
    return False


def clean_stage(features) -> SQLTransformer:
    """Adds `<f>_clean` = trimmed, lower-cased feature text, inside the saved model."""
    exprs = ", ".join(f"lower(trim(`{f}`)) AS `{f}{CLEAN_SUFFIX}`" for f in features)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def compress(df: DataFrame, cols, extra_group: list[str] | None = None) -> DataFrame:
    """Distinct value combinations with their row count as a double `weight`."""
    keys = list(extra_group or []) + list(cols)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


@dataclass
class CategoryModel:
    """A fitted categorical classifier and the vocabularies it was built with."""

    model: PipelineModel
    vocab: dict
    features: tuple
    label: str

    @property
    def labels(self) -> list[str]:
        return self.vocab[self.label]

    def score(self, df: DataFrame) -> DataFrame:
        """Adds label (when present), prediction, probability and outputLabel."""
        return self.model.transform(df)

    def p_of(self, value: str) -> Column:
        """Probability the model gives to class `value`."""
        return encode.to_array("probability")[self.labels.index(value)]


def category_stages(vocab: dict, features, label: str, handle_invalid: str = "error") -> list:
    return [
        clean_stage(features),
        encode.category_indexer(vocab, features, suffix=INDEX_SUFFIX, input_suffix=CLEAN_SUFFIX, handle_invalid=handle_invalid),
        encode.label_indexer(vocab[label], input_col=label, output_col="label"),
        encode.assembler([f + INDEX_SUFFIX for f in features]),
    ]


def fit_category_classifier(
    train: DataFrame,
    estimator,
    features,
    label: str,
    vocab_from: DataFrame | None = None,
    vocab: dict | None = None,
    weight: str | None = None,
    handle_invalid: str = "error",
) -> CategoryModel:
    """Fit clean -> encode -> assemble -> estimator -> decode as one PipelineModel.

    `train` holds raw rows, or with `weight` already-compressed rows (see
    `compress`). Vocabularies come from `vocab`, else are learned on
    `vocab_from`, else on `train`; the most frequent value gets code 0,
    ties go to the smaller value. Compressible estimators are fitted on
    compressed rows; the others need raw rows. A feature may have as many
    values as the estimator's maxBins. With `handle_invalid="keep"` the model
    scores rows with unknown feature values, as one further category, which
    counts towards maxBins.
    """
    features = tuple(features)
    if vocab is None:
        src = vocab_from if vocab_from is not None else train
        vocab = encode.learn_vocabularies(src, features + (label,), weight=weight if src is train else None)
    for f in features + (label,):
        if not vocab.get(f):
            raise ValueError(f"no values to learn a vocabulary for {f}")
    prefix = PipelineModel(category_stages(vocab, features, label, handle_invalid))
    if weight is None and compressible(estimator):
        train, weight = compress(train.select(*features, label), features + (label,)), WEIGHT
    if weight is not None:
        if not compressible(estimator):
            raise ValueError(f"{type(estimator).__name__} must be fitted on raw rows")
        rows = train.select(*features, label, weight)
        estimator = estimator.copy({estimator.weightCol: weight})
    else:
        rows = train.select(*features, label)
    fitted = estimator.copy({estimator.labelCol: "label", estimator.featuresCol: "features"}).fit(
        prefix.transform(rows)
    )
    stages = list(prefix.stages) + [fitted, encode.decoder(vocab[label])]
    return CategoryModel(PipelineModel(stages), vocab, features, label)


def fit_numeric(train: DataFrame, estimator, features, label: str):
    """Assemble numeric features and fit; returns a PipelineModel of (assembler, model)."""
    pipe = Pipeline(stages=[encode.assembler(features), estimator.copy(
        {estimator.labelCol: label, estimator.featuresCol: "features"})])
    return pipe.fit(train)


def fit_pipeline(df: DataFrame, stages) -> PipelineModel:
    """Fit stages in order as one PipelineModel."""
    return Pipeline(stages=list(stages)).fit(df)


def score(model, df: DataFrame) -> DataFrame:
    """Apply a fitted model: adds prediction (and rawPrediction, probability for classifiers)."""
    return model.transform(df)
