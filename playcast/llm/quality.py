"""Document quality classifier that uses all passages of a document and is trained on document-level labels.

Training uses a bounded sample of the labelled documents. Scoring is a map-only operation with no shuffle; the
model has only a few thousand parameters and is serialized with the tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.arrow import column_function
from playcast.llm.attention import ForwardPass, Training, Weights, fit
from playcast.llm.corpus import deduplicate_by_doc_id, text_or_empty, select_texts
from playcast.llm.passage_features import (
    NUM_FEATURES,
    NUM_TEXT_STATS,
    Bags,
    extract_passage_features,
)
from playcast.llm.words import slice_batches
from playcast.sources.folders import materialize, scratch_folder
from playcast.sources.small import create_small_df
from playcast.sources.tables import StoredTable

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and passages used for training. Documents are sampled by id hash."""

    documents: int = 10_000
    passages: int = 100_000


def _featurize_batch(batch: pa.Array, passage_words: int):
    return (
        extract_passage_features(rows["text"], passage_words)
        for rows in slice_batches([pa.record_batch({"text": batch})])
    )


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    passage_words: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text, based only on that text's passages."""

        @column_function("double")
        def score_batch(batch: pa.Array) -> pa.Array:
            # Use double precision so that a text's score does not depend on the other texts in its batch.
            weights = {
                name: value.astype(np.float64) for name, value in self.weights.items()
            }
            scores = [
                ForwardPass(weights, bags).score
                for bags in _featurize_batch(batch, self.passage_words)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]).round(9))

        return score_batch(text)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (name, value.shape, value.ravel(), self.passage_words)
            for name, value in self.weights.items()
        ]
        schema = (
            "name string, shape array<int>, numbers array<float>, passage_words int"
        )
        StoredTable(spark, path).replace(create_small_df(spark, rows, schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        rows = StoredTable(spark, path).read().collect()
        return cls(
            {row.name: np.float32(row.numbers).reshape(row.shape) for row in rows},
            rows[0].passage_words,
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, passage_words: int, limits: SampleLimits
) -> tuple[Bags, np.ndarray]:
    """Featurize the sampled documents on the executors, then collect whole documents up to the passage limit."""

    @column_function("binary")
    def featurize(batch: pa.Array) -> pa.Array:
        doc_features = (
            matrix
            for bags in _featurize_batch(batch, passage_words)
            for matrix in np.split(bags.features, bags.starts[1:])
        )
        return pa.array(
            [matrix.astype(np.float16).tobytes() for matrix in doc_features],
            pa.binary(),
        )

    spark = docs.sparkSession
    sample_key = F.xxhash64("doc_id")
    valid_labels = (
        labels.filter("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(limits.documents)
    )
    with scratch_folder(spark, "quality") as folder:
        sampled_labels = F.broadcast(materialize(sampled_labels, f"{folder}/drawn"))
        sample = deduplicate_by_doc_id(
            select_texts(docs).join(sampled_labels, "doc_id")
        )
        sample = materialize(
            sample.select("doc_id", "label", featurize("text").alias("features")),
            f"{folder}/sample",
        )
        remaining_passages, selected_rows = limits.passages, []
        passage_counts = sample.select(
            sample_key,
            "doc_id",
            F.expr(f"octet_length(features) div {2 * NUM_FEATURES}"),
        )
        for _, doc_id, num_passages in sorted(passage_counts.collect()):
            if num_passages <= remaining_passages:
                remaining_passages -= num_passages
                selected_rows.append((doc_id, num_passages))
        selected_docs = F.broadcast(
            create_small_df(spark, selected_rows, "doc_id long, passages long")
        )
        rows = sample.join(selected_docs, "doc_id").toArrow().sort_by("doc_id")
    features = np.frombuffer(
        b"".join(rows["features"].to_pylist()), np.float16
    ).reshape(-1, NUM_FEATURES)
    return Bags(features.astype(np.float32), rows["passages"].to_numpy()), rows[
        "label"
    ].to_numpy().astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    limits: SampleLimits = SampleLimits(),
    training: Training = Training(),
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Other label values and labels of unknown documents are ignored. If a document has conflicting labels, the
    lower one is used. With no labels, every score is 0.5. The model does not depend on the input row order.
    """
    bags, targets = _sample_training_data(docs, labels, passage_words, limits)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(targets):
        mean = bags.features.mean(axis=0)
        # Leave the hashed word features at their small scale, so it takes many documents to shift their weights.
        scale[:NUM_TEXT_STATS] = np.maximum(
            bags.features[:, :NUM_TEXT_STATS].std(axis=0), 0.05
        )
    np.divide(
        np.subtract(bags.features, mean, out=bags.features), scale, out=bags.features
    )
    weights = fit(bags, targets, training)
    weights["encoder"] /= scale[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return QualityModel(weights, passage_words)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold, else 0).

    A null or empty text is scored as a single empty passage. Duplicate rows and rows with a null id are scored
    like any other, extra columns are ignored, and an empty corpus returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts as 1, preserving all columns."""
    return docs.filter(model.score(text_or_empty()) >= threshold)
