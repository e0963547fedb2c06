"""Train the toxicity model on labelled documents and score a corpus with it."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from shelfmatch.functions.matrices import to_lists
from shelfmatch.llm import batches
from shelfmatch.llm.arrays import mask_ranges
from shelfmatch.llm.documents import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.llm.labels import MissingClass, labelled_sample
from shelfmatch.llm.toxicity import noisy_or
from shelfmatch.llm.toxicity.noisy_or import NoisyOr, hazard_to_probability
from shelfmatch.llm.toxicity.sentences import Sentences, build_char_class_table
from shelfmatch.sources.settings import read_settings, write_settings
from shelfmatch.sources.workspace import materialize

MAX_LABELLED_ROWS = 20_000
MAX_FEATURES = 1_024
THRESHOLD = 0.5

_MIN_TOXIC_TEXTS = 2
# A feature with this log-likelihood gain has an L1 penalty of 1; twice the gain gives 1/16.
_UNIT_EVIDENCE = 4.0
_PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features that indicate toxicity (``cues``) and the sentence-level model using them."""

    cues: pa.Array
    scorer: NoisyOr

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        max_features: int = MAX_FEATURES,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

        At most ``max_rows`` documents are sampled by a hash of the id. The ``max_features``
        features most associated with the toxic class are selected, with ties broken by hash. Null
        ids, other label values and ids with conflicting labels are ignored, and documents are
        deduplicated by id. If either class is missing, no features are selected, a
        :class:`MissingClass` warning is issued and all texts get the same score.
        """
        sample, (num_clean, num_toxic) = labelled_sample(
            docs, labels, "toxic", max_rows, seed
        )
        if not (num_clean and num_toxic):
            message = f"cannot learn toxicity from {num_toxic} toxic and {num_clean} clean texts"
            warnings.warn(message, MissingClass, stacklevel=2)
        char_classes = batches.share(docs.sparkSession, build_char_class_table())
        candidates = (
            _select_toxic_features(sample, num_clean, num_toxic, char_classes)
            .limit(max_features)
            .toArrow()
        )
        features = candidates["cue"].combine_chunks()

        def to_bags(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts, char_classes.value)
            sentence_ids, feature_indices = sentences.matches(features)
            matched_ids, lengths = np.unique(sentence_ids, return_counts=True)
            counts = np.bincount(sentences.text[matched_ids], minlength=len(texts))
            return to_lists(
                to_lists(pa.array(feature_indices, pa.int32()), lengths), counts
            )

        bags = batches.batched_text_udf(to_bags, "array<array<int>>")("text").alias(
            "sentences"
        )
        l1_penalties = (_UNIT_EVIDENCE / candidates["evidence"].to_numpy()) ** 4
        scorer = noisy_or.train(materialize(sample.select("label", bags)), l1_penalties)
        is_active = scorer.weights > 0
        return cls(
            features.filter(is_active),
            scorer._replace(weights=scorer.weights[is_active]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Read a model written by :meth:`save`."""
        settings = read_settings(spark, path)
        scorer = NoisyOr(
            np.array(settings["weights"]), settings["bias"], settings["leak"]
        )
        return cls(pa.array(settings["cues"], pa.int64()), scorer)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, for scoring unlabelled corpora."""
        params = {
            "cues": self.cues.to_pylist(),
            "weights": self.scorer.weights.tolist(),
        }
        write_settings(spark, path, self.scorer._asdict() | params)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``toxicity``, ``is_toxic`` and ``offending_sentences`` columns without a shuffle.

        ``toxicity`` is the probability that any sentence is toxic, and depends only on the text.
        ``offending_sentences`` lists the sentences that reach the threshold, as ``start``,
        exclusive ``end`` (both in code points) and ``score``. If only the combined score reaches
        the threshold, the highest-scoring sentence is listed, including ties. Sentences without
        matching features contribute nothing, so long texts are scored in full and length alone
        does not raise the score. Null and empty texts get the leak probability. Duplicate rows
        are preserved.
        """
        broadcast = batches.share(docs.sparkSession, (self, build_char_class_table()))

        def predict_batch(texts: pa.Array) -> pa.Array:
            model, char_classes = broadcast.value
            return model._judge(
                Sentences.of(texts, char_classes), len(texts), threshold
            )

        nested_df = nest_input_columns(
            docs,
            found=batches.batched_text_udf(predict_batch, _PREDICTION_SCHEMA)(
                text_or_empty()
            ),
        )
        score = col("found.score")
        sentences = col("found.sentences")
        prediction_cols = {"toxicity": score, "is_toxic": score >= threshold}
        return restore_input_columns(
            nested_df, prediction_cols | {"offending_sentences": sentences}
        )

    def _judge(
        self, sentences: Sentences, num_texts: int, threshold: float
    ) -> pa.Array:
        sentence_ids, feature_indices = sentences.matches(self.cues)
        matched_ids, lengths = np.unique(sentence_ids, return_counts=True)
        text_ids = sentences.text[matched_ids]
        hazards = self.scorer.hazards(feature_indices, lengths)
        scores = hazard_to_probability(
            self.scorer.text_hazards(
                hazards, np.bincount(text_ids, minlength=num_texts)
            )
        )

        probs = hazard_to_probability(hazards)
        max_probs = np.zeros(num_texts)
        np.maximum.at(max_probs, text_ids, probs)
        is_offending = (scores >= threshold)[text_ids] & (
            probs >= np.minimum(max_probs, threshold)[text_ids]
        )
        fields = [
            sentences.start[matched_ids[is_offending]],
            sentences.end[matched_ids[is_offending]],
            probs[is_offending],
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        spans_by_text = to_lists(
            spans, np.bincount(text_ids[is_offending], minlength=num_texts)
        )
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], ["score", "sentences"]
        )


def mask_offending_sentences(
    scored_df: DataFrame, mask: str = "[REMOVED]"
) -> DataFrame:
    """Replace the ``offending_sentences`` in each scored ``text`` with ``mask``.

    Texts without offending sentences, including null and empty ones, are unchanged, as are all
    other columns. Long texts are rewritten in full, in a single pass.
    """
    spans = col("offending_sentences").cast(
        "array<struct<start: int, end: int, score: double>>"
    )
    return scored_df.withColumn("text", mask_ranges(col("text"), spans, mask))


def _select_toxic_features(
    sample: DataFrame, num_clean: int, num_toxic: int, char_classes: Broadcast
) -> DataFrame:
    """Return the features overrepresented in toxic texts, by descending ``evidence``.

    ``evidence`` is the log-likelihood gain from fitting a separate occurrence rate per class.
    """

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in record_batches
            for row_slice in batches.text_batch_slices(batch["text"])
        ):
            sentences = Sentences.of(chunk["text"], char_classes.value)
            sentence_ids, features = sentences.cues()
            occurrences = pa.table(
                {"cue": features, "text": sentences.text[sentence_ids]}
            )
            occurrences = occurrences.group_by(
                ["cue", "text"], use_threads=False
            ).aggregate([])
            occurrences = occurrences.append_column(
                "label", chunk["label"].take(occurrences["text"])
            )
            counts = occurrences.group_by("cue", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from counts.rename_columns(["cue", "toxic", "texts"]).to_batches()

    def log_likelihood(hits: Column, total: int) -> Column:
        terms = (when(n > 0, n * log(n / max(total, 1))) for n in (hits, total - hits))
        return sum(term.otherwise(0.0) for term in terms)

    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("texts")
    per_class_ll = log_likelihood(toxic_freq, num_toxic) + log_likelihood(
        doc_freq - toxic_freq, num_clean
    )
    is_toxic_feature = (toxic_freq >= _MIN_TOXIC_TEXTS) & (
        toxic_freq * num_clean > (doc_freq - toxic_freq) * num_toxic
    )
    return (
        sample.select("text", "label")
        .mapInArrow(count_features, "cue long, toxic long, texts long")
        .groupBy("cue")
        .agg(
            (per_class_ll - log_likelihood(doc_freq, num_toxic + num_clean)).alias(
                "evidence"
            ),
            is_toxic_feature.alias("leans"),
        )
        .where("leans AND evidence > 0")
        .orderBy(desc("evidence"), "cue")
    )
