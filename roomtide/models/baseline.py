"""A logistic regression baseline that is easier to interpret than the tree models."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if

from roomtide.models.features import standardise_features
from roomtide.schema import FEATURES
from roomtide.session import repartition_evenly


def odds_ratios(df: DataFrame, penalty: float = 0.005) -> dict[str, float]:
    """Return the odds of motion at the mean and each feature's odds ratio per standard deviation.

    The fit minimises the mean log loss plus ``penalty`` times the squared coefficients. ``df`` must
    contain trainable, labelled rows. Returns an empty dict unless both classes are present.
    """
    row_count, positives = df.agg(count("*"), count_if(col("label") == 1)).first()
    if not 0 < positives < row_count:
        return {}
    training_df = df.select(
        "label", array_to_vector(array(*standardise_features(df))).alias("features")
    )
    # Spark ML halves its L2 term.
    regression = LogisticRegression(regParam=2 * penalty, tol=1e-14, maxIter=200)
    model = regression.fit(repartition_evenly(training_df, row_count))
    terms = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray())),
    }
    return {term: math.exp(coefficient) for term, coefficient in terms.items()}
