"""Jobs for training word vectors, finding nearest neighbors and building document embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from shelfmatch.functions.text import folded_tokens
from shelfmatch.operators import embeddings, words
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.operators.tfidf import SIDES, Vocabulary
from shelfmatch.sources.schemas import WORD_VECTOR_DIM
from shelfmatch.sources.tables import Tables, union_with_source
from shelfmatch.sources.versioned import save_table
from shelfmatch.sources.workspace import (
    materialize,
    resolve_output_dir,
    repartition_by_key,
)

# Minimum document frequency, across queries and titles, for a word to get its own IDF weight.
IDF_MIN_DF = 3


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus words by frequency, with one entry for all out-of-vocabulary words."""
    return words.word_index(_load_corpus(Tables(spark, data_dir)))


def encode_word_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training and test pair as word indexes, using 0 for out-of-vocabulary words."""
    tables = Tables(spark, data_dir)
    index = materialize(words.word_index(_load_corpus(tables)))
    pairs = union_with_source(tables.train_pairs(), tables.test_pairs())
    encoded = words.encode(
        words.tokenize_pairs(pairs, tables.stop_words()), index, ["id", "source"]
    )
    return encoded.select("source", "id", "word_nos")


def context_pair_counts(
    spark: SparkSession, data_dir: str, window: int = 2
) -> DataFrame:
    """Count the center and context word co-occurrences used to train word vectors."""
    counts = words.context_counts(_load_corpus(Tables(spark, data_dir)), window=window)
    return counts.toDF("centre_word", "context_word", "n_occurrences")


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = WORD_VECTOR_DIM,
) -> DataFrame:
    """Train word vectors on the training pairs, save them and return the saved table."""
    vectors = embeddings.learn_word_vectors(
        _load_corpus(Tables(spark, data_dir)), width
    )
    return save_table(
        vectors, f"{resolve_output_dir(spark, output, 'embedding')}/word_vectors"
    )


def nearest_words(
    spark: SparkSession, data_dir: str, probes: int = 100, count: int = 8
) -> DataFrame:
    """Find the nearest neighbors of the most frequent corpus words, to inspect the word vectors."""
    tables = Tables(spark, data_dir)
    frequent_words = (
        words.token_counts(_load_corpus(tables))
        .withColumnRenamed("token", "word")
        .join(tables.word_vectors(), "word", "left_semi")
        .orderBy(desc("n_occurrences"), "word")
        .limit(probes)
    )
    return embeddings.find_nearest_words(
        tables.word_vectors(), frequent_words, WORD_VECTOR_DIM, count
    )


def approx_nearest_words(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Find approximate nearest neighbors for every word in the word-vector table."""
    vectors = Tables(spark, data_dir).word_vectors()
    return embeddings.find_approx_nearest_words(vectors, WORD_VECTOR_DIM, count)


def word_vector_map(
    spark: SparkSession, data_dir: str, perplexity: float = 30.0
) -> DataFrame:
    """Project all word vectors to two dimensions with t-SNE for visualization."""
    vectors = Tables(spark, data_dir).word_vectors()
    return embeddings.project_words_tsne(vectors, WORD_VECTOR_DIM, perplexity)


def idf_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each training pair as the IDF-weighted mean of its query and title word vectors."""
    embedder, texts = _prepare_text_embeddings(Tables(spark, data_dir))
    return texts.select(
        "id",
        expr("size(query.entries) + size(title.entries) AS n_tokens"),
        embedder.mean("query", "title").alias("query_title_vec"),
    )


def document_vector_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of query and title embeddings, to capture semantic matches."""
    embedder, texts = _prepare_text_embeddings(Tables(spark, data_dir))
    return texts.select(
        "id", embedder.cosine("query", "title").alias("query_title_cos")
    )


def _load_corpus(tables: Tables) -> DataFrame:
    return words.tokenize_pairs(tables.train_pairs(), tables.stop_words()).select(
        "id", "tokens"
    )


def _prepare_text_embeddings(
    tables: Tables,
) -> tuple[embeddings.TextEmbedder, DataFrame]:
    pairs = tables.train_pairs()
    stop_words = tables.stop_words()
    vocabulary = Vocabulary.fit(pairs, stop_words, IDF_MIN_DF)
    embedder = embeddings.TextEmbedder(
        tables.word_vectors(), WORD_VECTOR_DIM, vocabulary
    )
    tokens = {side: folded_tokens(column) for side, column in SIDES.items()}
    texts = with_content_words(repartition_by_key(pairs), stop_words, **tokens)
    return embedder, embedder.prepare(texts, ["id"], list(SIDES))
