"""Linear and logistic ridge regression on a few numeric features and any-cardinality categoricals.

The model is fitted by backfitting. Numeric coefficients are solved from one small aggregate. Each
categorical feature's effects are aggregated from the residuals into a table and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join
from floorcost.workspace import materialize

NUM_ITERATIONS = 3
SLOPE_PENALTY = 0.1

# Inverse link function: maps the linear predictor to the predicted label and its variance.
Link = Callable[[Column], tuple[Column, Column]]


def linear(total: Column) -> tuple[Column, Column]:
    return total, F.lit(1.0)


def logistic(total: Column) -> tuple[Column, Column]:
    probability = 1 / (1 + F.exp(-total))
    return probability, probability * (1 - probability)


def predict_from_effects(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    link: Link,
    penalty: float,
) -> DataFrame:
    """Train on the rows with a ``label`` and add ``prediction`` to every row.

    ``df`` should be materialized. ``penalty`` shrinks the effects of rare categories toward 0, the
    effect of an unseen category. Null is its own category in categorical columns and is treated as
    0 in numeric columns. Order ``categorical_cols`` by increasing cardinality.
    """
    features = [F.lit(1.0), *(F.coalesce(name, F.lit(0.0)) for name in numeric_cols)]
    coefficients, effects = np.zeros(len(features)), {}
    ridge = np.diag([0.0, *[SLOPE_PENALTY] * len(numeric_cols)])

    def predict(input_df: DataFrame) -> DataFrame:
        joined_df = reduce(
            lambda acc, name: lookup_join(acc, effects[name], name, "left", True),
            effects,
            input_df,
        )
        numeric_term = sum(
            feature * float(coef) for feature, coef in zip(features, coefficients)
        )
        prediction, variance = link(
            numeric_term + sum(F.zeroifnull(f"_{column}") for column in effects)
        )
        return joined_df.withColumns({"prediction": prediction, "_variance": variance})

    train_df = df.dropna(subset="label")
    residual = F.col("label") - F.col("prediction")
    variance = F.col("_variance")
    moments = [
        F.sum(a * b)
        for a in features
        for b in (residual, *(variance * x for x in features))
    ]
    for _ in range(NUM_ITERATIONS):
        sums = np.array(predict(train_df).agg(*moments).fillna(0).first()).reshape(
            len(features), -1
        )
        coefficients += np.linalg.lstsq(
            sums[:, 1:] + ridge, sums[:, 0] - ridge @ coefficients, rcond=None
        )[0]
        for column in categorical_cols:
            current_effect = F.col(f"_{column}") if column in effects else F.lit(0.0)
            effect = F.sum(residual + variance * current_effect) / (
                F.sum(variance) + penalty
            )
            by_category = predict(train_df).groupBy(column)
            effects[column] = materialize(by_category.agg(effect.alias(f"_{column}")))
    return predict(df).select(*df.columns, "prediction")
