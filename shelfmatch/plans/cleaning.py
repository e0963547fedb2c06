"""Text cleaning jobs and reports on individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, isnotnull, struct

from shelfmatch.functions import text
from shelfmatch.functions.ratings import LABEL
from shelfmatch.functions.stemming import stem_column
from shelfmatch.operators import words
from shelfmatch.operators.cleaning import (
    RAW_TO_CLEAN,
    CleaningMode,
    TextCleaner,
    in_place_mapping,
    map_texts,
)
from shelfmatch.operators.concurrency import run_concurrently
from shelfmatch.operators.lemmas import build_lemma_table
from shelfmatch.operators.ranking import first_per_group
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.sources import csv_files
from shelfmatch.sources.schemas import CLEAN_COLUMNS, TEXT_COLUMNS
from shelfmatch.sources.tables import Tables, union_with_source
from shelfmatch.sources.workspace import resolve_output_dir

# The rating models use only these two text columns.
MODEL_TEXT_COLUMNS = ("query", "product_title")


def clean_csv(
    spark: SparkSession,
    data_dir: str,
    input_path: str,
    output: str | None = None,
    mode: CleaningMode = CleaningMode.FOR_MODEL,
    multi_line: bool = True,
) -> DataFrame:
    """Clean any CSV of pairs, with or without labels, using the word lists in ``data_dir``.

    If the file already has cleaned columns, they are used as the input. The output defaults to
    ``preprocessed_<name>`` in the input's directory. Large files are read in parallel. Disabling
    ``multi_line`` saves one pass over them, but requires that no text contains a line break.
    """
    parent, separator, name = input_path.rstrip("/").rpartition("/")
    pairs = csv_files.read_pairs(spark, input_path, multi_line=multi_line)
    columns = {
        new if new in pairs.columns else raw: new for raw, new in RAW_TO_CLEAN.items()
    }
    if mode is CleaningMode.FOR_MODEL:
        pairs = pairs.distinct()
    cleaner = TextCleaner.from_tables(Tables(spark, data_dir))
    cleaned = cleaner.clean(pairs, mode, columns)
    return _write_and_reload(
        cleaned, output or f"{parent}{separator}preprocessed_{name}"
    )


def clean_pairs_for_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert training and test pairs to deduplicated, lemmatized and stemmed text."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "cleaning")
    cleaner = TextCleaner.from_tables(tables)
    sources = {"train": tables.train_pairs(), "test": tables.test_pairs()}

    def clean_source(source: str) -> DataFrame:
        return _write_and_reload(
            cleaner.clean(sources[source], CleaningMode.FOR_MODEL),
            f"{output_dir}/{source}",
        )

    cleaned = union_with_source(*run_concurrently(spark, clean_source, sources))
    return cleaned.select("source", "id", LABEL, *CLEAN_COLUMNS)


def clean_pairs_for_augmentation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Lemmatize the training pairs without stemming, so that their words match the thesaurus."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "cleaning")
    cleaner = TextCleaner.from_tables(tables)
    cleaned = cleaner.clean(
        tables.read_spread("train_pairs"), CleaningMode.FOR_AUGMENTATION
    )
    return _write_and_reload(cleaned, f"{output_dir}/for_augmentation").select(
        "id", LABEL, *CLEAN_COLUMNS
    )


def clean_pairs_stem_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training and test pairs, stemming before lemmatizing, to compare the two orders."""
    tables = Tables(spark, data_dir)
    pairs = union_with_source(tables.read_spread("train_pairs"), tables.test_pairs())
    cleaned = TextCleaner.from_tables(tables).clean(pairs, CleaningMode.STEM_FIRST)
    return cleaned.select("source", "id", *CLEAN_COLUMNS)


def strip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the test pairs and strip addresses, URL hosts, tags, Hangul and Han characters."""
    pairs = Tables(spark, data_dir).test_pairs()
    return map_texts(pairs, text.strip_noise, in_place_mapping(TEXT_COLUMNS))


def letters_only_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test titles and descriptions to the letters-only text used for augmentation."""
    pairs = Tables(spark, data_dir).test_pairs().drop("query")
    return map_texts(pairs, text.letters_only, in_place_mapping(TEXT_COLUMNS[1:]))


def dedup_query_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate training pairs by normalised query and title, keeping the smallest ``id``."""
    tables = Tables(spark, data_dir)
    token_cols = {
        f"{column}_words": text.word_tokens(column) for column in MODEL_TEXT_COLUMNS
    }
    return (
        with_content_words(tables.train_pairs(), tables.stop_words(), **token_cols)
        .groupBy(*[array_join(column, " ") for column in token_cols])
        .agg(
            F.min(struct("id", *MODEL_TEXT_COLUMNS, LABEL)).alias("first"),
            count("*").alias("n_ids"),
        )
        .select("first.*", "n_ids")
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each corpus word to its stem and count the words that share each stem."""
    stemmed = _count_corpus_words(Tables(spark, data_dir)).withColumn(
        "stem", stem_column("token")
    )
    # Window partitions stay small because the suffix rules bound the number of forms per stem.
    n_forms = count("*").over(Window.partitionBy("stem"))
    return stemmed.select("token", "stem", "n_occurrences", n_forms.alias("n_forms"))


def lemmatize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each corpus word to its noun lemma, or to itself if it has none."""
    tables = Tables(spark, data_dir)
    lemmas = build_lemma_table(tables.read("thesaurus"), tables.read("irregular_nouns"))
    return (
        _count_corpus_words(tables)
        .join(lemmas, "token", "left")
        .withColumn("is_noun", isnotnull("lemma"))
        .selectExpr(
            "token", "coalesce(lemma, token) AS lemma", "is_noun", "n_occurrences"
        )
    )


def clean_model_texts(
    pairs: DataFrame, cleaner: TextCleaner, *extra_cols: str
) -> DataFrame:
    """Clean the query and title of raw pairs for modelling, keeping ``id`` and ``extra_cols``."""
    texts = pairs.select("id", *extra_cols, *MODEL_TEXT_COLUMNS)
    return cleaner.clean(
        texts, CleaningMode.FOR_MODEL, in_place_mapping(MODEL_TEXT_COLUMNS)
    )


def prepare_modelling_pairs(tables: Tables, cleaner: TextCleaner) -> DataFrame:
    """Clean the rated pairs and deduplicate by query and title, keeping the smallest ``id``."""
    return first_per_group(
        clean_model_texts(tables.rated_pairs(), cleaner, LABEL),
        MODEL_TEXT_COLUMNS,
        ["id"],
    )


def _count_corpus_words(tables: Tables) -> DataFrame:
    return words.token_counts(
        words.tokenize_pairs(tables.train_pairs(), tables.stop_words())
    )


def _write_and_reload(df: DataFrame, output_path: str) -> DataFrame:
    """Write the input and cleaned columns to CSV and read them back."""
    path = csv_files.publish_csv(df, output_path)
    return csv_files.read_files(df.sparkSession, path, df.schema)
