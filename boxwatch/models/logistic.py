"""Fit a logistic regression and return the model as a plain column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull

# Partial sums are merged in arbitrary order, so round to keep the results deterministic.
_DECIMALS = 6


def fit_probability_column(
    examples: DataFrame, features: list[Column], label_col: str, reg_param: float = 0.01
) -> Column:
    """Fit on `examples` and return a column with the probability that `label_col` is true. Null features count as 0.

    Falls back to a smoothed base rate if the examples do not contain both classes.
    """
    values = [zeroifnull(feature).cast("double") for feature in features]
    n, n_positive = examples.agg(count("*"), count_if(label_col)).first()
    if n_positive in (0, n):
        return lit((n_positive + 1) / (n + 2))
    training = examples.select(
        array_to_vector(array(values)), col(label_col).cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=reg_param).fit(training)
    terms = [
        value * round(float(weight), _DECIMALS)
        for value, weight in zip(values, model.coefficients.toArray())
    ]
    return F.round(
        1 / (1 + exp(-sum(terms, lit(round(model.intercept, _DECIMALS))))), _DECIMALS
    )
