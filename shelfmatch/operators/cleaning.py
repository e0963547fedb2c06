"""Text cleaning pipeline: strip noise and punctuation, remove stop words, lemmatize and stem."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from enum import Enum
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    monotonically_increasing_id,
)

from shelfmatch.functions import text
from shelfmatch.functions.matrices import to_lists
from shelfmatch.functions.memory import release_memory
from shelfmatch.functions.stemming import stem, stem_column
from shelfmatch.operators.lemmas import build_lemma_table
from shelfmatch.operators.lookup import LookupTable, fits_broadcast
from shelfmatch.sources.schemas import CLEAN_COLUMNS, TEXT_COLUMNS
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize

RAW_TO_CLEAN = dict(zip(TEXT_COLUMNS, CLEAN_COLUMNS))

_WORD_CACHE_SIZE = 1 << 16


class CleaningMode(Enum):
    """The normalization steps applied to each word, in order."""

    FOR_MODEL = ("stop", "lemma", "stem", "stop")
    FOR_AUGMENTATION = ("stop", "lemma")
    STEM_FIRST = ("stop", "stem", "lemma", "stop")


def in_place_mapping(columns: Iterable[str]) -> dict[str, str]:
    """Return a source-to-target mapping that overwrites each column in place."""
    return {column: column for column in columns}


def map_texts(
    df: DataFrame,
    transform: Callable[[Column], Column],
    columns: Mapping[str, str] = RAW_TO_CLEAN,
) -> DataFrame:
    """Apply a column function or UDF to text columns; ``columns`` maps source to target."""
    return df.withColumns(
        {target: transform(col(source)) for source, target in columns.items()}
    )


class TextCleaner:
    """Cleans text columns using a stop word list and a lemma table.

    If both are small enough to broadcast, cleaning needs no shuffle: the JVM strips the text, and
    each task caches the normalized forms of frequent words. Larger lists fall back to joins.
    """

    def __init__(self, stop_words: StopWords, lemmas: DataFrame):
        self.stop_words = stop_words
        self.lemmas = materialize(lemmas.where("token != lemma"))
        self._broadcast = None
        if stop_words.rest is None and fits_broadcast(self.lemmas):
            lemma_data = self.lemmas.toArrow().to_pydict()
            sc = lemmas.sparkSession.sparkContext
            self._broadcast = sc.broadcast(
                dict(zip(lemma_data["token"], lemma_data["lemma"]))
            )

    @classmethod
    def from_tables(cls, tables: Tables) -> "TextCleaner":
        """Build a cleaner from the word lists in a data directory."""
        lemmas = build_lemma_table(
            tables.read("thesaurus"), tables.read("irregular_nouns")
        )
        return cls(tables.stop_words(), lemmas)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextCleaner":
        """Load a cleaner written by :meth:`save`."""
        stop_words = StopWords.load(spark, f"{path}/stop_words")
        return cls(stop_words, spark.read.parquet(f"{path}/lemmas"))

    def save(self, path: str) -> None:
        """Write the word lists to a new directory so a saved model cleans text consistently."""
        self.lemmas.write.parquet(f"{path}/lemmas")
        self.stop_words.save(self.lemmas.sparkSession, f"{path}/stop_words")

    def clean(
        self,
        df: DataFrame,
        mode: CleaningMode,
        columns: Mapping[str, str] = RAW_TO_CLEAN,
    ) -> DataFrame:
        """Add cleaned, non-null text columns; ``columns`` maps source to target."""
        stripped_df = map_texts(
            df, lambda raw: text.blank_punctuation(text.strip_noise(raw)), columns
        )
        targets = list(columns.values())
        if self._broadcast is None:
            return self._reduce_by_join(stripped_df, mode, targets)
        # Use one UDF call for all columns so each task needs one Python worker and one word cache.
        normalized_df = stripped_df.withColumn(
            "_reduced", self._reduce_in_task(mode)(array(*targets))
        )
        output_columns = {
            target: get("_reduced", i) for i, target in enumerate(targets)
        }
        return normalized_df.withColumns(output_columns).drop("_reduced")

    def _reduce_in_task(self, mode: CleaningMode) -> Callable[[Column], Column]:
        stop_words = self.stop_words.listed
        lemmas = self._broadcast
        step_names = mode.value

        @arrow_udf("array<string>")
        def normalize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            steps = {
                "stop": lambda word: "" if word in stop_words else word,
                "lemma": lambda word: lemmas.value.get(word, word),
                "stem": stem,
            }

            @lru_cache(maxsize=_WORD_CACHE_SIZE)
            def normalize_word(word: str) -> str:
                for name in step_names:
                    word = word and steps[name](word)
                return word

            for texts in batches:
                lengths = texts.value_lengths().to_numpy()
                yield to_lists(_replace_words(texts.flatten(), normalize_word), lengths)
            normalize_word.cache_clear()
            release_memory()

        return normalize_texts

    def _reduce_by_join(
        self, df: DataFrame, mode: CleaningMode, targets: list[str]
    ) -> DataFrame:
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        tokens = explode(text.split_at_white_space(concat_ws(" ", *targets)))
        vocab_df = indexed_df.select(tokens.alias("word")).groupBy("word").count()
        vocab_df = vocab_df.withColumn("token", col("word"))
        for step in mode.value:
            if step == "stop":
                vocab_df = self.stop_words.filter(vocab_df, "token")
            elif step == "lemma":
                vocab_df = vocab_df.join(self.lemmas, "token", "left")
                vocab_df = vocab_df.withColumn(
                    "token", coalesce("lemma", "token")
                ).drop("lemma")
            else:
                vocab_df = vocab_df.withColumn("token", stem_column("token"))
        lookup = LookupTable.measure(materialize(vocab_df), "word", usage="count")

        cleaned_df = indexed_df.drop(*targets)
        for target in targets:
            words = text.split_at_white_space(target)
            tokens_df = lookup.translate(
                indexed_df, ["_row"], words, col("token"), target
            )
            cleaned_df = cleaned_df.join(
                tokens_df.withColumn(target, array_join(target, " ")), "_row"
            )
        return cleaned_df.select(*df.columns)


def _replace_words(texts: pa.Array, replace_fn: Callable[[str], str]) -> pa.Array:
    """Replace space-separated words, calling ``replace_fn`` once per distinct word.

    Words that map to an empty string are dropped.
    """
    words = pc.split_pattern(texts, " ")
    encoded = words.flatten().dictionary_encode()
    replacements = pa.array(
        map(replace_fn, encoded.dictionary.to_pylist()), pa.string()
    )
    codes = encoded.indices.to_numpy()
    keep_mask = (pc.binary_length(replacements).to_numpy() > 0)[codes]
    lengths = np.bincount(
        words.value_parent_indices().to_numpy()[keep_mask], minlength=len(texts)
    )
    return pc.binary_join(to_lists(replacements.take(codes[keep_mask]), lengths), " ")
