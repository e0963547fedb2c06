"""Reports that run each operator with its production settings on the tables in a directory.

They read ``documents``, ``labels`` and ``embeddings``, and return counts and digests in place of
the operators' full text output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
)

from shelfmatch.definitions import sql_definitions
from shelfmatch.llm import bpe, licenses, line_dedup, pii, quality, simhash, top_k
from shelfmatch.llm.documents import read_table, text_or_empty
from shelfmatch.llm.integer_vectors import quantize, quantize_to_longs
from shelfmatch.llm.language_model import LanguageModel
from shelfmatch.llm.mixing import Mix
from shelfmatch.llm.phrases import (
    FrequentPhrases,
    rank_collocations,
    score_collocations,
)
from shelfmatch.llm.repeats import remove_repeats
from shelfmatch.llm.toxicity import ToxicityModel
from shelfmatch.llm.whitening import Whitening

BASE_PII_KINDS = ("email", "ip", "card", "phone")

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5

FOLDS = 7
HELD_OUT_FOLD = 2

MIX_SETTINGS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_passes": 2}

PHRASES_PER_LANGUAGE = 2_000
TOXICITY_FOLDS = 5
WHITENED_COMPONENTS = 4


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions in this module, keyed by name."""
    return {
        name: member
        for name, member in globals().items()
        if inspect.isfunction(member)
        and "sf_dir" in inspect.signature(member).parameters
    }


def definitions() -> dict[str, str]:
    """Return the SQL statement of each report that has one, keyed by name."""
    return sql_definitions([__package__])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report bytes removed per document as 100-byte duplicates, and a digest of the remainder."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report lines removed per document as three-line duplicates, and a digest of the remainder."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        size("removed_lines").cast("long").alias("n_spans"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top five neighbours by integer inner product for every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    query_vectors = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return top_k.top_inner_products(vectors, query_vectors, NEIGHBOURS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability, with one fold held out; null ids are in no fold."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(HELD_OUT_FOLD, FOLDS)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    usage = Mix.plan(read_table(spark, sf_dir, "documents"), **MIX_SETTINGS).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the rules and the model."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.evaluate_quality(docs, model).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_probability"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary)
    return bpe.pack_ids(bpe.decode(encoded, vocabulary)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licenses, their strictest category and the matching sentences."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top 2,000 frequent phrases per language by collocation score."""
    frequent = FrequentPhrases.mine(read_table(spark, sf_dir, "documents"))
    ranked = rank_collocations(score_collocations(frequent))
    return ranked.where(col("rank") <= PHRASES_PER_LANGUAGE)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity and offending sentences, with one fold of labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, TOXICITY_FOLDS)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    spans = transform(
        "offending_sentences", lambda span: concat_ws(":", span.start, span.end)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending_sentences"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each embedding's whitened coordinates on the top four components, one per row."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize_to_longs(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    whitening = Whitening.fit(vectors, WHITENED_COMPONENTS)
    variance_ratios = lit(whitening.explained).cast("array<double>")
    rows = whitening.transform(vectors).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return rows.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.centre.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to this fold; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
