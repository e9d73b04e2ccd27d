"""A quality classifier: random-indexing document vectors, scored by a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.network import Network
from keytrail.llm.random_indexing import (
    NUM_FEATURES,
    document_vectors,
    fit_context_vectors,
)
from keytrail.llm.rows import text_or_empty
from keytrail.llm.words import flatten, make_text_udf
from keytrail.session import materialize

# Maximum number of labelled rows used to train the network. Each row takes 1 KB.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts using only their words. The model is about 4 MB regardless of the training corpus size."""

    contexts: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> "QualityClassifier":
        """Fit word vectors on all ``docs``, and train the network on those that have ``labels`` (doc_id, quality).

        At most ``training_rows`` labelled documents are sampled, by lowest id hash. Labels with a null or with no
        matching document are ignored, and multiple labels for one id are averaged. With no labels, every score is 0.5.
        """
        contexts = fit_context_vectors(docs)
        contexts_bc = docs.sparkSession.sparkContext.broadcast(contexts)

        def vectorize(texts: pa.Array) -> pa.Array:
            return pa.array(
                [row.tobytes() for row in document_vectors(texts, contexts_bc.value)],
                pa.binary(),
            )

        texts = docs.select(
            F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )
        sampled_labels = (
            labels.filter("quality IS NOT NULL")
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.avg(F.col("quality").cast("double")).alias("label"))
            .join(texts, "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(training_rows)
        )
        labelled = texts.join(
            F.broadcast(materialize(sampled_labels, "labels")), "doc_id"
        )
        examples = labelled.select(
            "doc_id",
            "label",
            make_text_udf(vectorize, "binary")("text").alias("vector"),
        )
        hash_ordered = materialize(examples, "examples").orderBy(
            F.xxhash64("doc_id"), "vector"
        )
        sample = hash_ordered.limit(training_rows).toArrow()
        features = (
            flatten(sample["vector"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, NUM_FEATURES)
        )
        return cls(contexts, Network.fit(features, sample["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability of label 1 for the full text. Null text is scored as empty."""
        contexts_bc = docs.sparkSession.sparkContext.broadcast(self.contexts)
        network = self.network

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(document_vectors(texts, contexts_bc.value))
            )

        return docs.withColumn(
            "score", make_text_udf(predict_proba, "double")(text_or_empty("text"))
        )
