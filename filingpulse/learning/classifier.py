"""Naive Bayes text classifier on binary token features, shared by the labelling models.

Training takes a fixed number of passes regardless of the number of examples. Feature hashing bounds
the model size without dropping any tokens. It also performs well with a few hundred examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.plans.report import JobReport, report
from filingpulse.session import cached
from filingpulse.sources.lake import Lake

# Match a word with any preceding negation, so that "no growth" is not tokenized as "growth".
WORD_PATTERN = r"(?:\b(?:no|not|never|without) )?\p{L}+"


@dataclass(frozen=True)
class Classifier:
    """Classifies text as one of ``labels``, defaulting to the first if there is no training data.

    Training examples are deduplicated so that repeated passages do not dominate the model. Set
    ``counts_repeats`` when identical texts are independent observations.
    """

    name: str
    labels: Sequence[str]
    token: str = WORD_PATTERN
    counts_repeats: bool = False
    hash_buckets: int = 1 << 18

    def model_path(self, lake: Lake) -> str:
        """Return the path of the saved model."""
        return lake.path(f"models/{self.name}")

    def train(self, lake: Lake, examples_df: DataFrame) -> None:
        """Fit and save a model that predicts ``known_label`` from ``text``."""
        # Match an empty token at the end of every text so that the feature set is never empty.
        tokenizer = RegexTokenizer(
            inputCol="text",
            outputCol="tokens",
            pattern=rf"{self.token}|\z",
            gaps=False,
            minTokenLength=0,
        )
        hasher = HashingTF(
            inputCol="tokens",
            outputCol="hashed",
            numFeatures=self.hash_buckets,
            binary=True,
        )
        labelled_df = examples_df.selectExpr("text", "known_label AS target")
        with cached(
            labelled_df if self.counts_repeats else labelled_df.distinct()
        ) as train_df:
            # Drop unused hash buckets, which would bias predictions towards rare labels.
            hashed_df = hasher.transform(tokenizer.transform(train_df))
            buckets_df = hashed_df.select(
                F.explode(F.unwrap_udt("hashed")["indices"])
            ).distinct()
            used_buckets = sorted(buckets_df.toArrow()[0].to_pylist())
            stages = [
                StringIndexer(
                    inputCol="target", outputCol="label", stringOrderType="alphabetAsc"
                ),
                tokenizer,
                hasher,
                VectorSlicer(
                    inputCol="hashed", outputCol="features", indices=used_buckets
                ),
                NaiveBayes(probabilityCol="probabilities"),
            ]
            model = Pipeline(stages=stages).fit(train_df)
        model.write().overwrite().save(self.model_path(lake))

    def predict(self, lake: Lake, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``probability`` using the saved model."""
        indexer, *stages = PipelineModel.load(self.model_path(lake)).stages
        label = F.get(
            F.lit(list(indexer.labelsArray[0])), F.col("prediction").cast("int")
        )
        probability = F.array_max(vector_to_array(F.col("probabilities")))
        scored_df = PipelineModel(stages).transform(df)
        return scored_df.select(
            *df.columns,
            label.alias("predicted_label"),
            probability.alias("probability"),
        )

    def train_and_predict(
        self, lake: Lake, df: DataFrame
    ) -> tuple[DataFrame, JobReport]:
        """Train on the rows flagged ``is_example``, then write and return predictions for the rest.

        ``df`` must also have ``text`` and ``known_label``. The known labels of the scored rows are
        used only to report accuracy.
        """
        with cached(df.fillna({"text": ""})) as input_df:
            train_df = input_df.where("is_example")
            test_df = input_df.where("NOT is_example")
            example_count = train_df.count()
            if example_count:
                self.train(lake, train_df)
                predictions_df = self.predict(lake, test_df)
            else:
                predictions_df = test_df.withColumns(
                    {
                        "predicted_label": F.lit(next(iter(self.labels), None)).cast(
                            "string"
                        ),
                        "probability": F.lit(1 / max(len(self.labels), 1)),
                    }
                )
            predictions_df = predictions_df.drop("text", "is_example")
            table = lake.table(f"predictions/{self.name}", predictions_df.schema)
            write_metrics = table.replace_counted(
                predictions_df,
                checked=F.count("known_label"),
                accuracy=F.avg(
                    (F.col("predicted_label") == F.col("known_label")).cast("double")
                ),
            )
        return table.read(), report(
            self.name, {"examples": example_count, **write_metrics}
        )
