"""A five-class sentence sentiment model trained on human ratings."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickertone.functions.sentences import NEUTRAL, clamp_class
from tickertone.functions.sql import literal, to_aliased_columns
from tickertone.operators.sentiment import IS_RATED
from tickertone.sources.tables import Table, TableSpec, read_table
from tickertone.workspace import materialize

# Feature hashing bounds the model size for any vocabulary without dropping terms.
NUM_FEATURES = 1 << 18
REG_PARAM = 0.001

# A term is an emoji, or a word with any directly preceding negation: 'not good' is one term.
TERM_PATTERN = r"(?:(?:not|no|never|hardly|[a-z]+n['’]t) ++)?[\p{L}\p{N}]++|\p{So}"

MODEL_TABLE = TableSpec({"intercept": "double", "weights": "map<int, double>"})

# Constant feature added to every example, so that fitting works even if no sentence has a term.
_ANY_SENTENCE = -1

_FEATURES_PER_GROUP = 8


@dataclass(frozen=True)
class SentenceModel:
    """A linear model over hashed terms whose score is rounded to the nearest class.

    Regression exploits the class ordering, which separate classifiers would have to learn.
    """

    intercept: float
    weights: Mapping[int, float]

    @classmethod
    def fit(cls, ratings: DataFrame) -> "SentenceModel":
        """Fit on the rows with a valid ``rating``, collapsing duplicates into one weighted row.

        The only prior is an extra example that rates the empty sentence as neutral.
        """
        neutral_prior = ratings.sparkSession.sql(
            f"SELECT '' AS sentence, {NEUTRAL} AS rating"
        )
        hashes = f"CAST(array_append({_hash_terms('sentence')}, {_ANY_SENTENCE}) AS array<string>)"
        examples = materialize(
            ratings.filter(IS_RATED)
            .select("sentence", "rating")
            .unionByName(neutral_prior)
            .groupBy("sentence", "rating")
            .agg(*to_aliased_columns(weight="count(*)"))
            .select("rating", "weight", *to_aliased_columns(slots=hashes))
        )
        # Index only the hashed features that occur, so the solver gets no all-zero columns.
        vectorizer = CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=NUM_FEATURES + 1
        )
        cv_model = vectorizer.fit(examples)
        regression = LinearRegression(
            labelCol="rating", weightCol="weight", regParam=REG_PARAM
        )
        lr_model = regression.fit(cv_model.transform(examples))
        weights = dict(
            zip(map(int, cv_model.vocabulary), lr_model.coefficients.toArray().tolist())
        )
        return cls(lr_model.intercept + weights.pop(_ANY_SENTENCE), weights)

    def classes(self, sentences: str) -> Column:
        """Predict the class of each sentence in an array, in the JVM and without a shuffle.

        Spark scans a map literal linearly on lookup, so the weights are split into small groups.
        """
        groups = [[] for _ in range(len(self.weights) // _FEATURES_PER_GROUP + 1)]
        for feature_id in sorted(self.weights):
            groups[feature_id % len(groups)].append(feature_id)
        weights = [
            [self.weights[feature_id] for feature_id in group] for group in groups
        ]
        keys, values = (
            f"from_json('{json.dumps(arrays)}', 'array<array<{sql_type}>>')[slot % {len(groups)}]"
            for arrays, sql_type in ((groups, "int"), (weights, "double"))
        )
        weight = f"coalesce(get({values}, int(array_position({keys}, slot)) - 1), 0)"
        score = f"aggregate({_hash_terms('s')}, {self.intercept!r}D, (sum, slot) -> sum + {weight})"
        return expr(f"transform({sentences}, s -> {clamp_class(f'rint({score})')})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing model."""
        weights = pa.array(
            [list(self.weights.items())], pa.map_(pa.int32(), pa.float64())
        )
        df = spark.createDataFrame(
            pa.table({"intercept": [self.intercept], "weights": weights})
        )
        Table(spark, path, MODEL_TABLE).overwrite(df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentenceModel":
        if (row := read_table(spark, path, MODEL_TABLE).first()) is None:
            raise FileNotFoundError(f"There is no sentence model at {path}")
        return cls(*row)


def _hash_terms(sentence: str) -> str:
    terms = f"regexp_extract_all(lower({sentence}), {literal(TERM_PATTERN)}, 0)"
    return f"transform({terms}, term -> pmod(hash(term), {NUM_FEATURES}))"
