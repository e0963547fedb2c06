"""Text augmentation: generate training rows by applying small random edits to existing ones."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmatch.functions import edits
from shelfmatch.functions.draws import DEFAULT_SEED, draw
from shelfmatch.functions.ratings import LABEL, SOURCES
from shelfmatch.functions.text import letter_runs, letter_words
from shelfmatch.operators.synonyms import SynonymDictionary
from shelfmatch.sources.workspace import repartition_by_key

ORIGINAL = "original"


class Intensity(NamedTuple):
    """The number of variants per text and the fraction of words that each edit affects."""

    variants: int
    rate: float


# The rarer a rating, the more variants its pairs get.
DEFAULT_INTENSITIES = {
    1: Intensity(8, 0.05),
    2: Intensity(4, 0.05),
    3: Intensity(4, 0.05),
    4: Intensity(0, 0.05),
}


def augment(
    df: DataFrame,
    columns: Sequence[str],
    synonyms: SynonymDictionary,
    num_variants: Column | int = 9,
    rate: Column | float = 0.1,
    seed: int = DEFAULT_SEED,
    tokenize: Callable[[str], Column] = letter_words,
) -> DataFrame:
    """Expand each row into its original and ``num_variants`` edited copies. ``id`` must be unique.

    Adds ``copy_no`` (0 for the original). Each text column is split into words by ``tokenize`` and
    edited once per variant; ``<column>_edit`` holds the edit type. A column's edits depend only on
    the seed, the id and its own name and text, not on which other columns are augmented.
    """
    tokenized = (
        repartition_by_key(df)
        .withColumns(
            {"_variants": lit(num_variants), "_rate": lit(rate)}
            | {column: tokenize(column) for column in columns}
        )
        .withColumns(
            {f"_{name}": when(col("_variants") > 0, col(name)) for name in columns}
        )
    )
    tokenized = synonyms.attach(
        tokenized, {f"_{name}": f"_{name}_entries" for name in columns}
    )

    texts = array(
        *[
            struct(
                col(column).alias("words"),
                col(f"_{column}_entries").alias("entries"),
                draw(seed, f"augment {column}", "id").alias("state"),
            )
            for column in columns
        ]
    )
    augmented = tokenized.select(
        *[column for column in df.columns if column not in columns],
        transform(texts, _generate_variants).alias("_copies"),
    ).withColumn("copy_no", expr("explode_outer(sequence(0, size(_copies[0]) - 1))"))

    output_cols = {}
    for index, column in enumerate(columns):
        output_cols[column] = expr(f"_copies[{index}][copy_no].text")
        output_cols[f"{column}_edit"] = expr(f"_copies[{index}][copy_no].edit")
    return augmented.withColumns(output_cols).drop("_copies")


def augment_ratings(
    pairs: DataFrame,
    columns: Sequence[str],
    synonyms: SynonymDictionary,
    intensities: Mapping[int, Intensity] = DEFAULT_INTENSITIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply :func:`augment` with a per-rating intensity; unlisted ratings get no variants.

    The text is already cleaned, so tokens are simply runs of a-z.
    """
    num_variants, rate = lit(0), lit(0.0)
    for rating, (count, fraction) in intensities.items():
        if count < 0 or not 0 <= fraction <= 1:
            raise ValueError(
                f"rating {rating}: need variants >= 0 and a rate from 0 to 1"
            )
        num_variants = when(col(LABEL) == rating, count).otherwise(num_variants)
        rate = when(col(LABEL) == rating, float(fraction)).otherwise(rate)
    return augment(pairs, columns, synonyms, num_variants, rate, seed, letter_runs)


def assign_variant_ids(df: DataFrame) -> DataFrame:
    """Assign each variant a unique ``id``, as training requires, and record its source pair."""
    is_variant = col("copy_no") > 0
    new_id = when(is_variant, xxhash64("id", "copy_no")).otherwise(col("id"))
    rekeyed = df.withColumns({"id": new_id, SOURCES: when(is_variant, array("id"))})
    return rekeyed.drop("copy_no")


def _generate_variants(text: Column) -> Column:
    """Return the original and all variants of one text, as structs of ``edit`` and ``text``."""
    words = text["words"]
    entries = text["entries"]
    rate = col("_rate")
    num_edits = edits.edit_count(words, rate)

    def build_variant(edit_type: Column, copy_no: Column) -> Column:
        rng_state = xxhash64(copy_no, text["state"])
        replacements = edits.choose_replacements(entries, num_edits, rng_state)
        edited = (
            when(edit_type == "replace", edits.replace_words(words, replacements))
            .when(
                edit_type == "insert",
                edits.insert_synonyms(words, entries, num_edits, rng_state),
            )
            .when(edit_type == "delete", edits.delete_words(words, rate, rng_state))
            .otherwise(words)
        )
        return struct(edit_type.alias("edit"), array_join(edited, " ").alias("text"))

    schedule = edits.edit_schedule(col("_variants"), text["state"])
    return transform(concat(array(lit(ORIGINAL)), schedule), build_variant)
