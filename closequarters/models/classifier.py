"""Random forest classifier over numeric features, with a deterministic train/test split."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES_PER_PARTITION = 10_000
NUM_TREES = 100
MAX_TREE_DEPTH = 8


def assign_split(key_col: str, label: Column) -> Column:
    """Return 'open' for unlabelled rows, 'test' for keys divisible by 5, and 'train' otherwise."""
    return (
        F.when(label.isNull(), "open")
        .when(F.col(key_col) % 5 == 0, "test")
        .otherwise("train")
    )


def train_classifier(
    examples: DataFrame, key_col: str, feature_cols: list[str]
) -> PipelineModel | None:
    """Train on staged examples to predict the string column ``label``. Return None if there are no examples.

    Bootstrap sampling depends on row order, so the examples are first partitioned and sorted by their unique key.
    This makes the model reproducible regardless of how the input was partitioned.
    """
    count = examples.count()
    if count == 0:
        return None
    partitioned = examples.repartition(
        math.ceil(count / EXAMPLES_PER_PARTITION), key_col
    ).sortWithinPartitions(key_col)
    # The extra index for unseen labels lets the forest train on single-class data.
    indexer = StringIndexer(
        inputCol="label", outputCol="label_no", handleInvalid="keep"
    ).fit(examples)
    forest = RandomForestClassifier(
        labelCol="label_no", numTrees=NUM_TREES, maxDepth=MAX_TREE_DEPTH, seed=1
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        forest,
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(partitioned))


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its probability as ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        return df.selectExpr(
            "*", "string(null) as predicted", "double(null) as confidence"
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(df).select(*df.columns, "predicted", confidence)


def build_feature_columns(expressions: dict[str, str]) -> list[Column]:
    """Build numeric feature columns from named SQL expressions.

    Nulls are imputed with -1, which is outside every feature's range. Rounding removes floating-point
    noise that depends on summation order.
    """
    return [
        F.expr(f"coalesce(round(double({sql}), 5), -1) as {name}")
        for name, sql in expressions.items()
    ]
