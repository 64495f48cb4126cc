"""Grouped k-fold cross-validation: every row is scored by a model that was not trained on its group."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.parallel import run_concurrently
from railweave.storage.workspace import materialize

N_FOLDS = 5


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: DataFrame


def cross_validate(
    df: DataFrame,
    group_cols: Sequence[str],
    fit_and_score: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Hash each group to a fold and union the results of ``fit_and_score(train_df, test_df)`` across folds."""
    df_with_folds = materialize(
        df.withColumn("fold", F.pmod(F.xxhash64(*group_cols), F.lit(N_FOLDS)))
    )

    def score_fold(fold: int) -> DataFrame:
        return fit_and_score(
            df_with_folds.filter(f"fold <> {fold}"),
            df_with_folds.filter(f"fold = {fold}"),
        )

    return union_all(
        run_concurrently(df.sparkSession, score_fold, range(N_FOLDS))
    ).drop("fold")


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions into a ``features`` vector column for Spark ML."""
    return df.withColumn(
        "features",
        array_to_vector(
            F.array(*(F.expr(f"double({feature})") for feature in features))
        ),
    )


def classify(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    fallback: Column,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression with balanced class weights and add its ``score`` to ``test_df``.

    Training rows with a null label are ignored. If either class has no examples, the score is ``fallback``.
    """
    class_counts = train_df.agg(
        F.count_if(label_col).alias("yes"), F.count_if(~F.col(label_col)).alias("no")
    ).first()
    if not (class_counts.yes and class_counts.no):
        return test_df.withColumn("score", fallback)
    total = class_counts.yes + class_counts.no
    examples = with_feature_vector(train_df.dropna(subset=label_col), features).select(
        "features",
        F.col(label_col).cast("double").alias("label"),
        F.when(F.col(label_col), total / class_counts.yes)
        .otherwise(total / class_counts.no)
        .alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=30, tol=1e-4
    ).fit(examples)
    scored = model.transform(with_feature_vector(test_df, features))
    return scored.select(
        *test_df.columns, vector_to_array("probability")[1].alias("score")
    )
