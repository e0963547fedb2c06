"""Pipeline that builds the augmented training set from raw judged pairs in four persisted stages."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from shelfmatch.functions.draws import DEFAULT_SEED, draw
from shelfmatch.functions.ratings import LABEL
from shelfmatch.operators.augmentation import (
    DEFAULT_INTENSITIES,
    Intensity,
    augment_ratings,
)
from shelfmatch.operators.cleaning import CleaningMode, TextCleaner, in_place_mapping
from shelfmatch.operators.synonyms import SynonymDictionary
from shelfmatch.sources import csv_files, filesystem
from shelfmatch.sources.schemas import (
    CLEAN_COLUMNS,
    CLEAN_DESCRIPTION,
    CLEAN_QUERY,
    CLEAN_TEXT_SCHEMA,
    CLEAN_TITLE,
)
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import VersionedFolder
from shelfmatch.sources.workspace import resolve_output_dir

_INPUT_TABLES = (
    "train_pairs",
    "rejected_ids",
    "stop_words",
    "thesaurus",
    "irregular_nouns",
)
_PAIR_SCHEMA = f"{LABEL} int, id bigint, {CLEAN_TEXT_SCHEMA}"
_VARIANT_SCHEMA = f"id bigint, copy_no int, {LABEL} int, {CLEAN_TEXT_SCHEMA}"


class TrainingSetBuilder:
    """Builds the stages on demand. Each stage method reads back and returns its persisted output.

    Each stage is versioned by a fingerprint of the input tables and the settings it depends on.
    A completed stage with a matching fingerprint is reused, so an interrupted run can resume.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
        edit_queries: bool = False,
        seed: int = DEFAULT_SEED,
    ):
        self.tables = tables
        self.output = output
        self.intensities = intensities
        self.edited = (
            CLEAN_COLUMNS if edit_queries else (CLEAN_TITLE, CLEAN_DESCRIPTION)
        )
        self.seed = seed
        self._input_label = tables.fingerprint(*_INPUT_TABLES)
        self.label = filesystem.fingerprint(
            self._input_label, sorted(intensities.items()), self.edited, seed
        )

    def cleaned(self) -> DataFrame:
        """Stage 1: clean the rated pairs, excluding rejected IDs. Text is lemmatized, not stemmed."""

        def build() -> DataFrame:
            cleaned = self._cleaner.clean(
                _load_accepted_pairs(self.tables), CleaningMode.FOR_AUGMENTATION
            )
            return cleaned.select(LABEL, "id", *CLEAN_COLUMNS)

        return self._stage("cleaned", self._input_label, build, _PAIR_SCHEMA)

    def by_rating(self) -> DataFrame:
        """Stage 2: write the cleaned pairs as TSV, partitioned by rating."""
        return self._stage(
            "by_rating",
            self._input_label,
            self.cleaned,
            _PAIR_SCHEMA,
            csv_files.TSV_OPTIONS,
            by_rating=True,
        )

    def augmented(self) -> DataFrame:
        """Stage 3: write each original pair and its augmented variants, partitioned by rating."""

        def build() -> DataFrame:
            synonyms = SynonymDictionary.from_tables(self.tables)
            pairs = self.by_rating()
            augmented = augment_ratings(
                pairs, self.edited, synonyms, self.intensities, self.seed
            )
            return augmented.selectExpr(
                "id",
                "copy_no",
                LABEL,
                *CLEAN_COLUMNS,
                f"{CLEAN_TITLE}_edit AS title_edit",
                f"{CLEAN_DESCRIPTION}_edit AS description_edit",
            )

        schema = f"{_VARIANT_SCHEMA}, title_edit string, description_edit string"
        return self._stage("augmented", self.label, build, schema, by_rating=True)

    def training_set(self) -> DataFrame:
        """Stage 4: clean the augmented pairs for training, deduplicate and randomize their order."""

        def build() -> DataFrame:
            deduplicated = _clean_and_deduplicate(
                self.augmented(), self._cleaner, CLEAN_COLUMNS
            )
            shuffle_key = draw(self.seed, "training order", "id", "copy_no")
            return deduplicated.repartition(shuffle_key).sortWithinPartitions(
                shuffle_key
            )

        return self._stage("training_set", self.label, build, _VARIANT_SCHEMA)

    def wordings(self) -> DataFrame:
        """Return the training set's ``id``, ``copy_no``, rating, ``query`` and ``product_title``."""
        training_df = self.training_set().drop(CLEAN_DESCRIPTION)
        return training_df.toDF("id", "copy_no", LABEL, "query", "product_title")

    @cached_property
    def _cleaner(self) -> TextCleaner:
        return TextCleaner.from_tables(self.tables)

    def _stage(
        self,
        name: str,
        fingerprint: str,
        build: Callable[[], DataFrame],
        schema: str,
        options: dict = csv_files.CSV_OPTIONS,
        by_rating: bool = False,
    ) -> DataFrame:
        spark = self.tables.spark
        path = VersionedFolder(spark, f"{self.output}/{name}").ensure(
            fingerprint,
            lambda path: csv_files.write_files(build(), path, options, by_rating),
        )
        return csv_files.read_files(spark, path, schema, options, multi_line=False)


def split_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned training pairs as TSV, partitioned by rating."""
    output_dir = resolve_output_dir(spark, output, "training-set")
    builder = TrainingSetBuilder(Tables(spark, data_dir), output_dir)
    return builder.by_rating().select("id", LABEL, *CLEAN_COLUMNS)


def augment_by_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
    edit_queries: bool = False,
) -> DataFrame:
    """Augment minority-class pairs with random edits to their titles and descriptions."""
    output_dir = resolve_output_dir(spark, output, "training-set")
    builder = TrainingSetBuilder(
        Tables(spark, data_dir), output_dir, intensities, edit_queries
    )
    return builder.augmented()


def build_augmented_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
) -> DataFrame:
    """Run all stages and return the training set as one row per pair, with arrays of its variants."""
    output_dir = resolve_output_dir(spark, output, "training-set")
    training_df = TrainingSetBuilder(
        Tables(spark, data_dir), output_dir, intensities
    ).training_set()
    # The collected list is bounded: each rating's intensity caps the number of variants per pair.
    variants = sort_array(collect_list(struct("copy_no", *CLEAN_COLUMNS))).alias(
        "copies"
    )
    return (
        training_df.groupBy("id", LABEL)
        .agg(variants)
        .selectExpr(
            "id",
            LABEL,
            *[f"copies[0].{column} AS {column}" for column in CLEAN_COLUMNS],
            f"slice(copies.{CLEAN_TITLE}, 2, size(copies)) AS variant_titles",
            f"slice(copies.{CLEAN_DESCRIPTION}, 2, size(copies)) AS variant_descriptions",
        )
    )


def augmented_rating_balance(
    spark: SparkSession,
    data_dir: str,
    intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
) -> DataFrame:
    """Compare the class distribution of query-title training rows before and after augmentation."""
    tables = Tables(spark, data_dir)
    counts = (
        build_augmented_texts(tables, TextCleaner.from_tables(tables), intensities)
        .groupBy(col(LABEL).alias("rating"))
        .agg(expr("count_if(copy_no = 0) AS n_before"), expr("count(*) AS n_after"))
    )
    share_exprs = [
        f"n_{suffix} / sum(n_{suffix}) OVER () AS share_{suffix}"
        for suffix in ("before", "after")
    ]
    return counts.selectExpr("*", *share_exprs)


def build_augmented_texts(
    tables: Tables,
    cleaner: TextCleaner,
    intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
) -> DataFrame:
    """Build the distinct ``id``, ``query`` and ``product_title`` training rows, with ``copy_no``.

    Titles are augmented independently, so this matches the persisted set without its descriptions.
    The rating models never read descriptions, and skipping them avoids processing 90% of the text.
    """
    column_mapping = {"query": CLEAN_QUERY, "product_title": CLEAN_TITLE}
    pairs = cleaner.clean(
        _load_accepted_pairs(tables), CleaningMode.FOR_AUGMENTATION, column_mapping
    )
    pairs = pairs.select("id", LABEL, *column_mapping.values())
    synonyms = SynonymDictionary.from_tables(tables)
    augmented = augment_ratings(pairs, [CLEAN_TITLE], synonyms, intensities)
    deduplicated = _clean_and_deduplicate(
        augmented, cleaner, list(column_mapping.values())
    )
    return deduplicated.toDF("id", "copy_no", LABEL, *column_mapping)


def _load_accepted_pairs(tables: Tables) -> DataFrame:
    rejected_ids = tables.read("rejected_ids").select("id").distinct()
    return tables.rated_pairs().join(rejected_ids, "id", "left_anti")


def _clean_and_deduplicate(
    df: DataFrame, cleaner: TextCleaner, text_columns: Sequence[str]
) -> DataFrame:
    cleaned = cleaner.clean(df, CleaningMode.FOR_MODEL, in_place_mapping(text_columns))
    deduplicated = cleaned.groupBy("id", LABEL, *text_columns).agg(
        F.min("copy_no").alias("copy_no")
    )
    return deduplicated.select("id", "copy_no", LABEL, *text_columns)
