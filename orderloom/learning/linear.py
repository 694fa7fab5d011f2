"""Training, persistence and scoring of linear models whose features are column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, exp, least, lit, log

from orderloom.sources.files import join_path, read_text, write_text

_REGULARISATION = 1e-3
_PRIOR_WEIGHT = 1e-3
# e**50 far exceeds any real amount, and the cap keeps extreme extrapolations finite.
_MAX_LOG_AMOUNT = 50.0


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean expressions into a vector, replacing nulls with 0."""
    return array_to_vector(
        array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])
    )


def _build_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Build weighted examples with a weak prior on labels 0 and 1, so a model can be fitted with little or no data."""
    observed = df.select(feature_vector(features), label.cast("double"), lit(1.0))
    zero_vector = feature_vector([lit(0)] * len(features))
    prior = df.sparkSession.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    return observed.union(prior).toDF("features", "label", "weight")


def _capped_exp(log_amount: Column) -> Column:
    return exp(least(log_amount, lit(_MAX_LOG_AMOUNT)))


def train_classifier(
    df: DataFrame, features: Sequence[Column], label: Column, path: str
) -> None:
    """Fit a logistic regression for a boolean ``label`` and save it to ``path``."""
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_REGULARISATION,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(_build_training_examples(df, features, label)).save(path)


def with_probability(
    df: DataFrame, features: Sequence[Column], path: str, name: str
) -> DataFrame:
    """Add column ``name`` with the positive-class probability from the classifier saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        df.withColumn("features", feature_vector(features))
    )
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(name)
    )


def train_amount_model(
    df: DataFrame, features: Sequence[Column], amount: Column, path: str
) -> None:
    """Fit a linear regression on the log of the positive amounts and save it under ``path``.

    Exponentiating a log-scale prediction underestimates the mean. To correct this bias, the mean ratio of actual to
    fitted amounts is also saved and used to scale predictions (Duan's smearing estimate).
    """
    examples = _build_training_examples(df.where(amount > 0), features, log(amount))
    model = LinearRegression(
        solver="normal", weightCol="weight", regParam=_REGULARISATION
    ).fit(examples)
    ratio = _capped_exp(col("label") - col("prediction"))
    smearing_factor = (
        model.transform(examples)
        .where(col("weight") > _PRIOR_WEIGHT)
        .agg(avg(ratio))
        .first()[0]
    )
    model.save(join_path(path, "regression"))
    write_text(
        df.sparkSession, join_path(path, "smearing"), str(smearing_factor or 1.0)
    )


def with_expected_amount(
    df: DataFrame, features: Sequence[Column], path: str, name: str
) -> DataFrame:
    """Add column ``name`` with the expected amount, given that it is positive, from the model saved at ``path``."""
    model = LinearRegressionModel.load(join_path(path, "regression"))
    smearing_factor = float(read_text(df.sparkSession, join_path(path, "smearing")))
    scored = model.transform(df.withColumn("features", feature_vector(features)))
    return scored.select(
        *df.columns, (_capped_exp(col("prediction")) * smearing_factor).alias(name)
    )
