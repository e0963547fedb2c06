"""Classifier features: SVD components and two similarity scores, scaled to unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, stddev_pop

from shelfmatch.functions.matrices import to_vectors
from shelfmatch.functions.memory import sliced_udf
from shelfmatch.operators.similarity import pair_vectors
from shelfmatch.operators.svd import FEATURE_ACCURACY, SvdAccuracy, TruncatedSvd
from shelfmatch.operators.tfidf import Vocabulary
from shelfmatch.operators.vector_table import VectorTable
from shelfmatch.sources.settings import read_settings, write_settings
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.workspace import (
    RollingCheckpoint,
    evenly,
    materialize,
    run_and_store,
)

SIMILARITIES = ("cosine", "jaccard")


@dataclass(frozen=True)
class FeatureSettings:
    """Maximum number of SVD components, document frequency limits and SVD accuracy."""

    components: int = 200
    min_df: int = 7
    max_df_share: float = 1.0
    accuracy: SvdAccuracy = FEATURE_ACCURACY


@dataclass(frozen=True)
class FeatureSpace:
    """Vocabulary, SVD components and standard deviations, all fitted on training pairs only."""

    vocabulary: Vocabulary
    svd: TruncatedSvd
    similarity_deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        key_cols: Sequence[str],
        stop_words: StopWords,
        settings: FeatureSettings = FeatureSettings(),
        checkpoint: RollingCheckpoint | None = None,
    ) -> tuple["FeatureSpace", DataFrame]:
        """Return the fitted space and the pairs' materialized sparse vectors for :meth:`project`.

        The vectors become the latest result of ``checkpoint``; the space does not depend on them.
        """
        checkpoint = checkpoint or RollingCheckpoint(materialize)
        pairs = checkpoint.advance(pairs.select, *key_cols, "query", "product_title")
        vocabulary = Vocabulary.fit(
            pairs, stop_words, settings.min_df, settings.max_df_share, numbered=True
        )
        sparse_vectors = pair_vectors(vocabulary, pairs, key_cols)
        vectors = checkpoint.advance(evenly, sparse_vectors, pairs.count(), key_cols[0])
        svd = TruncatedSvd.fit(
            vectors, key_cols, settings.components, settings.accuracy
        )
        stddevs = vectors.agg(*map(stddev_pop, SIMILARITIES)).first()
        return (
            cls(vocabulary, svd, np.array([value or 0.0 for value in stddevs])),
            vectors,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        """Read a feature space written by :meth:`save`."""
        scales = read_settings(spark, f"{path}/scales")
        singular_values, latent_stddevs, similarity_stddevs = (
            np.array(scales[name])
            for name in ("singular_values", "latent", "similarity")
        )
        components_df = spark.read.parquet(f"{path}/directions").drop("side", "term")
        basis = VectorTable(components_df, len(singular_values), usage="usage")
        svd = TruncatedSvd(
            basis, np.eye(len(singular_values)), singular_values, latent_stddevs
        )
        return cls(
            Vocabulary.load(spark, f"{path}/vocabulary"), svd, similarity_stddevs
        )

    def save(self, path: str) -> None:
        """Write the vocabulary, SVD components (by side and term) and scales to a new directory."""
        self.vocabulary.save(f"{path}/vocabulary")
        stack_expr = (
            f"stack(2, 'query', term_no, 'title', term_no + {self.vocabulary.size})"
        )
        term_index_df = self.vocabulary.terms.selectExpr(
            f"{stack_expr} AS (side, index)", "term"
        )
        term_index_df.join(self.svd.directions(), "index").write.parquet(
            f"{path}/directions"
        )
        scales = {
            "singular_values": self.svd.singular_values.tolist(),
            "latent": self.svd.deviations.tolist(),
            "similarity": self.similarity_deviations.tolist(),
        }
        write_settings(term_index_df.sparkSession, f"{path}/scales", scales)

    @property
    def width(self) -> int:
        """The number of features."""
        return self.svd.rank + len(SIMILARITIES)

    def transform(self, pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the key columns and ``features`` for each pair.

        SVD features come first, by descending singular value, followed by the similarities.
        """
        return self.project(pair_vectors(self.vocabulary, pairs, key_cols), key_cols)

    def project(self, vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`transform`, for pairs already encoded as sparse vectors."""
        projector = self.svd.projector()
        stddevs = np.append(self.svd.deviations, self.similarity_deviations)
        divisors = np.where(stddevs > 1e-12, stddevs, 1.0)

        @sliced_udf("array<double>")
        def project_and_scale(
            entries: pa.Array, cosine: pa.Array, jaccard: pa.Array
        ) -> pa.Array:
            return to_vectors(
                np.column_stack([projector(entries), cosine, jaccard]) / divisors
            )

        entries_df = self.svd.basis.supply(vectors, key_cols)
        return entries_df.select(
            *key_cols, project_and_scale("entries", *SIMILARITIES).alias("features")
        )

    def training_points(self, vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Materialize the output of :meth:`project` in single precision for iterative training."""
        float_features = col("features").cast("array<float>")
        points = run_and_store(
            lambda: self.project(vectors, key_cols).withColumn(
                "features", float_features
            )
        )
        if self.svd.basis.is_broadcast:
            return points
        # Coalesce because each partition produces one set of statistics per training pass.
        return points.coalesce(max(vectors.rdd.getNumPartitions(), 1))


def truncate_features(num_components: int) -> Column:
    """Keep the first ``num_components`` SVD features and the similarities.

    This matches a smaller feature space, whose components are a prefix of the larger one's.
    """
    similarities = F.slice("features", -len(SIMILARITIES), len(SIMILARITIES))
    return concat(F.slice("features", 1, num_components), similarities)
