"""Product category prediction from unit price, quantity, customer age and gender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import strict_cast
from tillbook.learning.classifier import TermClassifier
from tillbook.operators.joins import LookupTable
from tillbook.schema import TRANSACTION

_FEATURES = ("price_per_unit", "quantity", "age", "gender")
# Price bucket width on a natural-log scale: each boundary is about 5% above the previous one.
_PRICE_BAND_WIDTH = 0.05
_QUANTITY_BANDS_PER_DOUBLING = 2
_AGE_BAND_YEARS = 10
_SMOOTHING = 0.1


def train_category_model(sales: DataFrame, vocabulary: DataFrame) -> TermClassifier:
    """Train a classifier on the stored transactions whose category is in the vocabulary."""
    matched = LookupTable(
        vocabulary.select("product_category"), ["product_category"]
    ).join(sales, "left_semi")
    examples = matched.select(
        "product_category", _bucketize_features(*map(F.col, _FEATURES)).alias("_bands")
    )
    return TermClassifier.train(
        examples, _feature_terms(), "product_category", _SMOOTHING
    )


def suggest_categories(raw_sales: DataFrame, model: TermClassifier) -> DataFrame:
    """Add ``suggested_category`` to raw rows. Malformed feature values are treated as missing."""
    features = [
        strict_cast(F.trim(name), TRANSACTION[name].dataType) for name in _FEATURES
    ]
    bucketized = raw_sales.withColumn("_bands", _bucketize_features(*features))
    return model.predict(bucketized, _feature_terms(), "suggested_category").drop(
        "_bands"
    )


def _bucketize_features(
    price: Column, quantity: Column, age: Column, gender: Column
) -> Column:
    """Bucketize the features to bound the number of distinct training examples regardless of sales volume."""
    buckets = (
        F.floor(F.log(price) / _PRICE_BAND_WIDTH),
        F.floor(F.log2(quantity) * _QUANTITY_BANDS_PER_DOUBLING),
        F.floor(age / _AGE_BAND_YEARS),
        F.trim(gender),
    )
    return F.struct(*[bucket.alias(name) for name, bucket in zip(_FEATURES, buckets)])


def _feature_terms() -> Column:
    """Encode each feature as a ``name=value`` term. Nulls yield only the name, making missing its own category."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), F.col(f"_bands.{name}").cast("string"))
            for name in _FEATURES
        ]
    )
