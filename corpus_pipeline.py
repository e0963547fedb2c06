"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Each
stage processes very long texts in full, returns an empty DataFrame for empty input, and handles
ties and duplicate rows as documented by its operator in :mod:`shelfmatch.llm`.

Stages that use Python workers need small Arrow batches. Because their results are lazy, calling
one directly sets the session's batch size if it is unset and does not restore it afterwards.
:func:`run` does restore it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from shelfmatch.llm import bpe, line_dedup, quality, simhash
from shelfmatch.llm.documents import read_table, index_by_write_order
from shelfmatch.llm.mixing import Mix
from shelfmatch.llm.queries import MIX_SETTINGS
from shelfmatch.sources.workspace import RollingCheckpoint, configured, store

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a model trained on the ``sf_dir`` labels.

    Null and empty texts are dropped as too short.
    """
    _configure_arrow_batch_size(spark)
    model = quality.QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows and drop documents left with no words as a result.

    Null and empty texts pass through unchanged.
    """
    return line_dedup.deduplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate group. Texts with no words form one group."""
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. A document sampled twice produces two rows.

    Rows are returned in mix order. Each source's last text is truncated at the source's target,
    and null and empty texts are excluded.
    """
    return Mix.plan(docs, **MIX_SETTINGS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of their decoded bytes.

    ``position`` is the row's index in the stored input, and therefore in the mix. Null and empty
    texts produce no tokens.
    """
    _configure_arrow_batch_size(spark)
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(
        index_by_write_order(docs), vocabulary, keep=["doc_id", "position"]
    )
    # Encode and decode in separate jobs so that each task needs one Python worker instead of two.
    return bpe.decode(store(encoded), vocabulary).select(
        "doc_id",
        "position",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output.

    A stage's tables are deleted once the next output is stored, so only the final one remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    with configured(
        spark, {_BATCH_SETTING: spark.conf.get(_BATCH_SETTING, _BATCH_BYTES)}
    ):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless the session already configures one.

    Python workers retain the memory allocated for their largest batch through all later stages.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
