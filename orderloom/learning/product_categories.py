"""Product category classification from product name tokens."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from orderloom.sources.scratch import materialize

DEFAULT_HASH_WIDTH = 2**14

# Hold out one in N labelled products for model evaluation.
_HOLD_OUT_ONE_IN = 5
# Added to every product's tokens, so a product without a name gets the most frequent category.
_BIAS_TOKEN = "<product>"


def build_product_examples(products: DataFrame) -> DataFrame:
    """Return one row per cleaned product ID with its split (``role``), ``known_category`` and name ``terms``."""
    grouped = products.where(col("prod_id").isNotNull()).groupBy("prod_id")
    deduplicated = grouped.agg(
        F.min("prod_name").alias("name"), F.min("category_name").alias("known_category")
    )
    split = (
        when(col("known_category").isNull(), "unlabelled")
        .when(col("prod_id") % _HOLD_OUT_ONE_IN == 0, "test")
        .otherwise("train")
    )
    # Uppercase before lowercasing to case-fold characters such as the German sharp s.
    tokens = regexp_extract_all(
        lower(upper(coalesce("name", lit("")))), lit(r"[\p{L}\p{M}]{2,}"), 0
    )
    terms = array_union(tokens, array(lit(_BIAS_TOKEN)))
    return materialize(
        deduplicated.select(
            "prod_id", split.alias("role"), "known_category", terms.alias("terms")
        ),
        "names",
    )


def train_categories(
    examples: DataFrame, path: str, num_features: int = DEFAULT_HASH_WIDTH
) -> bool:
    """Fit a classifier on the 'train' split and save it to ``path``. Returns False if the split is empty.

    Terms are hashed into ``num_features`` buckets, so none are dropped. The model has that many weights per
    category; increase it if a large vocabulary causes too many hash collisions.
    """
    train_df = examples.where(col("role") == "train").select(
        "terms", col("known_category").alias("category")
    )
    if train_df.isEmpty():
        return False
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(path)
    return True


def score_categories(examples: DataFrame, path: str | None) -> DataFrame:
    """Return each product's ``predicted_category`` from the saved model, or null if ``path`` is None."""
    predicted = lit(None).cast("string")
    if path is not None:
        model = PipelineModel.load(path)
        examples = model.transform(examples)
        predicted = lit(list(model.stages[0].labelsArray[0]))[
            col("prediction").cast("int")
        ]
    return examples.select(
        "prod_id", "role", "known_category", predicted.alias("predicted_category")
    )
