"""Topics of a document collection by latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import shared_dir


def topic_mixtures(vectors: DataFrame, topics: int = 20, iterations: int = 60, top: int = 10, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Fit ``topics`` topics and return ``(mixtures, terms)``.

    ``vectors`` has doc_id, size, indices and values, sparse term counts.  ``mixtures`` has doc_id, topic and share, one
    row per document and topic; the shares of a document sum to 1.  ``terms`` has topic, rank, term_id and weight, the
    ``top`` terms of each topic.  Documents without terms are left out.  The driver holds one number per topic and term.
    """
    shared_dir(vectors.sparkSession)
    sparse = F.udf(lambda size, indices, values: Vectors.sparse(size, indices, values), VectorUDT())
    data = vectors.where(F.size("indices") > 0).select("doc_id", sparse("size", "indices", "values").alias("features")).checkpoint(eager=True)
    documents = data.count()
    if not documents:
        spark = vectors.sparkSession
        return (spark.createDataFrame([], "doc_id long, topic int, share double"),
                spark.createDataFrame([], "topic int, rank int, term_id int, weight double"))
    # Small collections are seen whole in every step, large ones by samples of some thousand documents.
    sample = min(1.0, max(0.05, 5000 / documents)) if documents < 100_000 else 5000 / documents
    model = LDA(k=topics, maxIter=iterations, seed=seed, subsamplingRate=sample, optimizer="online").fit(data)
    mixture = model.transform(data).select("doc_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    terms = model.describeTopics(top).select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "t"))
    return mixture, terms.select(
        "topic", (F.col("rank") + 1).alias("rank"), F.col("t.termIndices").alias("term_id"), F.col("t.termWeights").alias("weight"))
