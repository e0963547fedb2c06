"""Stop word removal for token arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    explode,
    isnotnull,
    monotonically_increasing_id,
    when,
)

from shelfmatch.functions.text import remove_stop_words
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.workspace import materialize


def with_content_words(
    rows: DataFrame, stop_words: StopWords, **tokens: Column
) -> DataFrame:
    """Add each named token array with stop words removed, preserving order and duplicates.

    Words in ``stop_words.listed`` are filtered inline. For a large stop word list, the distinct
    tokens are also anti-joined against ``stop_words.rest``.
    """
    rows = rows.withColumns(
        {
            name: remove_stop_words(words, stop_words.listed)
            for name, words in tokens.items()
        }
    )
    if stop_words.rest is None:
        return rows

    numbered = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    counts = (
        numbered.select(explode(concat(*tokens)).alias("word")).groupBy("word").count()
    )
    content_words = LookupTable.measure(
        materialize(stop_words.filter(counts, "word")), "word", "count"
    )
    result = numbered.drop(*tokens)
    for name in tokens:
        word = when(isnotnull("count"), col("word"))
        words = content_words.translate(numbered, ["_row"], col(name), word, name)
        result = result.join(words.withColumn(name, array_compact(name)), "_row")
    return result.select(*rows.columns)
