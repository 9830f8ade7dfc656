"""Category vocabularies, codes, feature vectors and label decoding.

Vocabularies are learned with one grouped count over all the columns at
once (a stacked `groupBy(column, value)`), so a table is scanned once no
matter how many columns are encoded, and only the small vocabulary table
reaches the driver. The learned vocabularies are turned into stock
`StringIndexerModel`s, so encoders stay saveable inside a `PipelineModel`.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stacked(df: DataFrame, cols, value_type: str = "string") -> DataFrame:
    """(column, value) for every row and named column."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value")


def value_counts(df: DataFrame, cols, weight: str | None = None) -> DataFrame:
    """(column, value, n) for every non-null value of the named columns, in one aggregation.

    With `weight`, each row counts its weight.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), w.alias("w")) for c in cols]
    base = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    return base.groupBy("column", "value").agg(F.sum("w").cast("bigint").alias("n"))


def vocabulary_table(df: DataFrame, cols, weight: str | None = None) -> DataFrame:
    """(column, value, n, code): code 0..k-1 by descending n, ties by ascending value.

    Nulls are not part of a vocabulary. With `weight`, each row counts its weight.
    """
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return value_counts(df, cols, weight).withColumn("code", (F.row_number().over(order) - 1).cast("double"))


def learn_vocabularies(df: DataFrame, cols, weight: str | None = None) -> dict[str, list[str]]:
    """Column name -> values in code order (descending count, ties by ascending value).

    Only the counts reach the driver, where a fitted encoder holds every value anyway.
    """
    cols = list(cols)
    rows = value_counts(df, cols, weight).collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column"], -r["n"], r["value"])):
        out[r["column"]].append(r["value"])
    return out


def category_indexer(
    vocab: dict[str, list[str]], cols, suffix: str = "_index", input_suffix: str = "", handle_invalid: str = "error"
) -> StringIndexerModel:
    """One StringIndexerModel coding every column `c` into `c + suffix`."""
    cols = list(cols)
    return StringIndexerModel.from_arrays_of_labels(
        [vocab[c] for c in cols],
        inputCols=[c + input_suffix for c in cols],
        outputCols=[c + suffix for c in cols],
        handleInvalid=handle_invalid,
    )


def label_indexer(labels: list[str], input_col: str, output_col: str = "label") -> StringIndexerModel:
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="error")


def assembler(cols, output_col: str = "features") -> VectorAssembler:
    """Concatenate the columns, in order, into one vector (nominal metadata kept)."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid="error")


def decoder(labels: list[str], input_col: str = "prediction", output_col: str = "outputLabel") -> IndexToString:
    """Map a class code back to its label; a code outside the vocabulary raises."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def code_of(labels: list[str], col: str | Column) -> Column:
    """Code of a value under a vocabulary, as a double (null when absent)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, v in enumerate(labels):
        expr = F.when(c == v, F.lit(float(i))) if expr is None else expr.when(c == v, F.lit(float(i)))
    return expr


def decode_checked(labels: list[str], col: str | Column) -> Column:
    """Label of a code; a code outside the vocabulary raises at run time."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(v) for v in labels])
    ok = (c >= 0) & (c < len(labels)) & (c == F.floor(c))
    return F.when(ok, F.element_at(arr, (c + 1).cast("int"))).otherwise(
        F.raise_error(F.concat(F.lit("class code outside the vocabulary: "), c.cast("string")))
    )


def to_array(col: str) -> Column:
    """A vector column as array<double>, for output tables."""
    return vector_to_array(F.col(col), "float64")


def index_categories(df: DataFrame, cols, suffix: str = "_index"):
    """(df with `<col>_index` codes, the fitted StringIndexerModel), vocabularies learned on `df`."""
    vocab = learn_vocabularies(df, cols)
    model = category_indexer(vocab, cols, suffix=suffix)
    return model.transform(df), model


def index_label(df: DataFrame, col: str, output_col: str = "label"):
    """(df with the label code, the label vocabulary in code order)."""
    labels = learn_vocabularies(df, [col])[col]
    return label_indexer(labels, col, output_col).transform(df), labels


def assemble(df: DataFrame, cols, output_col: str = "features") -> DataFrame:
    return assembler(cols, output_col).transform(df)


def decode(df: DataFrame, labels: list[str], col: str = "prediction", output_col: str = "outputLabel") -> DataFrame:
    return decoder(labels, col, output_col).transform(df)
