"""Document quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillflow.llm.batches import limit_arrow_batch_size
from tillflow.llm.expressions import coalesce_empty
from tillflow.llm.network import Network
from tillflow.llm.training import sample_labelled_documents
from tillflow.llm.word_vectors import (
    compute_context_vectors,
    pool_word_vectors,
    pooled_size,
)


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors (fixed at ``buckets * dimensions`` floats) and their classifier."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 30_000,
        buckets: int = 2**15,
        dimensions: int = 48,
        hidden: int = 64,
    ) -> "QualityModel":
        """Fit word vectors on all ``docs`` and train the network on ``labels.quality``.

        Training uses at most ``max_examples`` labelled documents, one per id. Null labels are
        ignored. If only one class is present, every text gets that label as its score; with no
        labels, every text scores 1.
        """
        limit_arrow_batch_size(docs.sparkSession)
        vectors = docs.sparkSession.sparkContext.broadcast(
            compute_context_vectors(docs, buckets, dimensions)
        )

        @pandas_udf("binary")
        def embed_texts(texts: pd.Series) -> pd.Series:
            return texts.map(
                lambda text: pool_word_vectors(text, vectors.value).tobytes()
            )

        examples = (
            sample_labelled_documents(docs, labels, "quality", max_examples)
            .select("doc_id", "label", embed_texts("text").alias("inputs"))
            .groupBy("doc_id", "label")
            .agg(F.min("inputs").alias("inputs"))
            .toArrow()
            .sort_by("doc_id")
        )
        inputs = np.frombuffer(b"".join(examples["inputs"].to_pylist()), np.float32)
        inputs = inputs.reshape(-1, pooled_size(dimensions))
        return cls(vectors, Network.fit(inputs, examples["label"].to_numpy(), hidden))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``: the probability that the document as a whole is high quality.

        The score depends only on the text, so identical texts score the same. Null and blank texts
        get the score of the zero vector. Rows are scored independently, without a shuffle.
        """
        limit_arrow_batch_size(docs.sparkSession)
        vectors, network = self.vectors, self.network

        @pandas_udf("double")
        def predict_proba(texts: pd.Series) -> pd.Series:
            inputs = np.array(
                [pool_word_vectors(text, vectors.value) for text in texts]
            )
            return pd.Series(
                network.probabilities(inputs.reshape(-1, len(network.center)))
            )

        return docs.withColumn("score", predict_proba(coalesce_empty("text")))
