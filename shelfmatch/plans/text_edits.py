"""Jobs that run each text augmentation in isolation to inspect its effect on the training pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, map_values

from shelfmatch.functions import edits
from shelfmatch.functions.draws import DEFAULT_SEED, draw
from shelfmatch.functions.text import letter_words
from shelfmatch.operators import synonyms
from shelfmatch.operators.augmentation import augment
from shelfmatch.operators.profiling import unpivot_text_fields
from shelfmatch.operators.synonyms import SynonymDictionary
from shelfmatch.sources.tables import Tables

_FIELDS = ("product_title", "product_description")


def synonym_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the synonym dictionary from the thesaurus synsets."""
    return synonyms.build_synonym_lists(Tables(spark, data_dir).read("thesaurus"))


def synonym_replacement(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment titles and descriptions by replacing random words with synonyms."""
    texts = _load_texts_with_synonyms(Tables(spark, data_dir), "replace", seed)
    words = col("words")
    replacements = col("chosen")
    n_edits = edits.edit_count(words, rate)
    replacements_expr = edits.choose_replacements(col("entries"), n_edits, col("state"))
    return _select_original_and_edited(
        texts.withColumn("chosen", replacements_expr),
        edits.replace_words(words, replacements),
        map_keys(replacements).alias("replaced"),
        map_values(replacements).alias("replacements"),
    )


def random_insertion(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment titles and descriptions by inserting synonyms of words they contain."""
    texts = _load_texts_with_synonyms(Tables(spark, data_dir), "insert", seed)
    words = col("words")
    n_edits = edits.edit_count(col("words"), rate)
    insertions = edits.choose_insertions(words, col("entries"), n_edits, col("state"))
    edited_words = edits.insert_words(words, col("inserted"), col("state"))
    return _select_original_and_edited(
        texts.withColumn("inserted", insertions), edited_words, col("inserted")
    )


def random_deletion(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment titles and descriptions by deleting random words."""
    texts = _load_texts(Tables(spark, data_dir), "delete", seed)
    return _select_original_and_edited(
        texts, edits.delete_words(col("words"), rate, col("state"))
    )


def random_swap(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment titles and descriptions by swapping random words."""
    texts = _load_texts(Tables(spark, data_dir), "swap", seed)
    words = col("words")
    n_edits = edits.edit_count(col("words"), rate)
    return _select_original_and_edited(
        texts, edits.swap_words(words, n_edits, col("state"))
    )


def augment_queries(
    spark: SparkSession,
    data_dir: str,
    variants: int = 9,
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each original training query and its variants, with one random edit per variant."""
    tables = Tables(spark, data_dir)
    queries = tables.train_pairs().select("id", "query")
    synonym_dict = SynonymDictionary.from_tables(tables)
    augmented = augment(queries, ["query"], synonym_dict, variants, rate, seed)
    return augmented.selectExpr(
        "id", "copy_no", "query_edit AS edit", "query AS query_text"
    )


def _load_texts(tables: Tables, salt: str, seed: int) -> DataFrame:
    return unpivot_text_fields(tables.train_pairs(), _FIELDS, ["id"]).select(
        "id",
        "field",
        letter_words("text").alias("words"),
        draw(seed, salt, "id", "field").alias("state"),
    )


def _load_texts_with_synonyms(tables: Tables, salt: str, seed: int) -> DataFrame:
    synonym_dict = SynonymDictionary.from_tables(tables)
    return synonym_dict.attach(
        _load_texts(tables, salt, seed), {"words": "entries"}, ["id", "field"]
    )


def _select_original_and_edited(
    texts: DataFrame, edited_words: Column, *extra_columns: Column
) -> DataFrame:
    return texts.select(
        "id",
        "field",
        array_join("words", " ").alias("original"),
        array_join(edited_words, " ").alias("edited"),
        *extra_columns,
    )
