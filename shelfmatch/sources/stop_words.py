"""Stop word lists of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfmatch.functions.text import is_in_word_list
from shelfmatch.sources.settings import read_settings, write_settings

MAX_LITERALS = 10_000


@dataclass(frozen=True)
class StopWords:
    """Stop words, split into query plan literals (``listed``) and an overflow table (``rest``)."""

    listed: frozenset[str]
    rest: DataFrame | None = None

    @classmethod
    def of(cls, words_df: DataFrame) -> "StopWords":
        """Build from a ``word`` column, inlining the shortest words, which tend to be most frequent."""
        shortest = (
            words_df.select("word")
            .orderBy(length("word"), "word")
            .take(MAX_LITERALS + 1)
        )
        literals = frozenset(row.word for row in shortest)
        if len(shortest) <= MAX_LITERALS:
            return cls(literals)
        return cls(
            literals, cls(literals).filter(words_df.select("word"), "word").distinct()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StopWords":
        """Load stop words written by :meth:`save`."""
        settings = read_settings(spark, f"{path}/listed")
        overflow_df = (
            spark.read.parquet(f"{path}/rest") if settings["has_rest"] else None
        )
        return cls(frozenset(settings["words"]), overflow_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the stop words to a new directory."""
        settings = {"words": sorted(self.listed), "has_rest": self.rest is not None}
        write_settings(spark, f"{path}/listed", settings)
        if self.rest is not None:
            self.rest.write.parquet(f"{path}/rest")

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows whose value in ``column`` is a stop word."""
        df = df.where(~is_in_word_list(col(column), self.listed))
        if self.rest is None:
            return df
        return df.join(self.rest.toDF(column), column, "left_anti").select(*df.columns)
