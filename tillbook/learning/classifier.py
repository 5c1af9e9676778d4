"""Bag-of-terms Naive Bayes. The model is stored as a DataFrame, so it scales to any number of terms and labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.workspace import checkpoint, parquet_writer

# Added to every row, so its counts equal the label counts and every label is a candidate for every row.
_BIAS_TERM = "*"


class TermClassifier:
    """Predicts a string label from an array of terms. Predicts null if the training set was empty.

    The model table has one row per observed (``term``, ``label``) pair, with its count in ``examples``. A label's
    score is the sum of ``weight`` over its matching rows, plus its ``unseen`` log probability per in-vocabulary term.
    """

    def __init__(self, table: DataFrame):
        self._table = LookupTable(table, ["term"])

    @classmethod
    def train(
        cls, df: DataFrame, terms: Column, label_col: str, smoothing: float = 1.0
    ) -> "TermClassifier":
        """Train on all rows with a non-null label.

        Duplicate rows are aggregated into one weighted example before term extraction, so ``df``
        should contain only the label and the columns referenced by ``terms``.
        """
        deduped = aggregate(
            df.filter(F.col(label_col).isNotNull()), df.columns, _weight=row_count()
        )
        pairs = deduped.select(
            F.explode(_term_set(terms)).alias("term"),
            F.col(label_col).alias("label"),
            "_weight",
        )
        counts = aggregate(pairs, ["term", "label"], examples=F.sum("_weight"))
        counts = checkpoint(
            counts.withColumn("share", 1 / row_count().over(Window.partitionBy("term")))
        )

        vocabulary_size = counts.agg(F.sum("share")).scalar()
        unseen = F.log(smoothing / (F.col("occurrences") + smoothing * vocabulary_size))
        is_bias = F.col("term") == _BIAS_TERM
        example_count = F.col("examples")
        label_totals = aggregate(counts, ["label"], occurrences=F.sum(example_count))
        bias_rows = (
            counts.filter(is_bias)
            .join(label_totals, "label")
            .select(*counts.columns, unseen.alias("unseen"))
        )
        weight = F.log1p(example_count / smoothing) + F.when(
            is_bias, F.log(example_count)
        ).otherwise(0)
        table = bias_rows.unionByName(counts.filter(~is_bias), allowMissingColumns=True)
        return cls(table.withColumn("weight", weight))

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        parquet_writer(self._table.rows).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermClassifier":
        return cls(spark.read.parquet(path))

    def term_counts(self) -> DataFrame:
        """Return the document frequency of each ``term`` as a count (``examples``) and a fraction (``share``)."""
        counts = aggregate(self._table.rows, ["term"], examples=F.sum("examples"))
        share = F.col("examples") / counts.agg(F.max("examples")).scalar()
        return counts.filter(F.col("term") != _BIAS_TERM).withColumn("share", share)

    def predict(
        self, df: DataFrame, terms: Column, output_col: str, min_confidence: float = 0.0
    ) -> DataFrame:
        """Add the most probable label as ``output_col``, or null if its probability is below ``min_confidence``."""
        return join_labels(
            df, terms, [self.label_bags(df, terms, output_col, min_confidence)]
        )

    def label_bags(
        self, df: DataFrame, terms: Column, output_col: str, min_confidence: float = 0.0
    ) -> LookupTable:
        """Predict a label per distinct bag of terms, for :func:`join_labels`. Ties resolve to the smallest label."""
        bags = df.select(terms.alias("terms")).distinct()
        bag_terms = bags.select(
            F.xxhash64("terms").alias("_bag"),
            F.explode(_term_set(F.col("terms"))).alias("term"),
        )
        sums = {name: F.sum(name) for name in ("weight", "unseen", "share")}
        bag_window = Window.partitionBy("_bag")
        scored = (
            aggregate(self._table.join(bag_terms), ["_bag", "label"], **sums)
            .withColumn(
                "score",
                F.round(
                    F.col("weight") + F.col("unseen") * F.sum("share").over(bag_window),
                    9,
                ),
            )
            .withColumn("odds", F.exp(F.col("score") - F.max("score").over(bag_window)))
        )
        prediction = F.when(
            F.sum("odds") * min_confidence <= 1,
            F.min(F.when(F.col("odds") == 1, F.col("label"))),
        )
        return LookupTable(
            aggregate(scored, ["_bag"], **{output_col: prediction}), ["_bag"]
        )


def join_labels(
    df: DataFrame, terms: Column, label_lookups: list[LookupTable]
) -> DataFrame:
    """Join predicted labels to ``df`` on the hash of ``terms``, replacing existing columns with the same names."""
    keyed = df.withColumn("_bag", F.xxhash64(terms))
    for lookup in label_lookups:
        _, output_col = lookup.rows.columns
        keyed = lookup.join(keyed.drop(output_col), "left")
    return keyed.drop("_bag")


def _term_set(terms: Column) -> Column:
    return F.array_distinct(F.array_append(terms, _BIAS_TERM))
