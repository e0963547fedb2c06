"""TF-IDF over the word n-grams of queries and titles.

Pairs have the columns ``query`` and ``product_title``. Both texts count as documents and share one
vocabulary, which is kept as a distributed table. Weights are computed with one row per pair and
term, so only non-zero entries are processed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    lit,
    log,
    posexplode,
    sort_array,
)

from shelfmatch.functions import text
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import number_rows
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.workspace import materialize, repartition_by_key

SIDES = {"query": "query", "title": "product_title"}
LONGEST_NGRAM = 3


def extract_terms(
    rows: DataFrame,
    text_cols: Sequence[str],
    stop_words: StopWords,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``text_no`` and ``terms`` per text.

    Terms are n-grams of lowercase, accent-stripped tokens, built after stop word removal.
    """
    exploded = rows.select(
        *keep, posexplode(array(*text_cols)).alias("text_no", "text")
    )
    return with_content_words(
        exploded, stop_words, tokens=text.folded_tokens("text")
    ).select(*keep, "text_no", text.ngrams(col("tokens"), LONGEST_NGRAM).alias("terms"))


def document_frequencies(
    pairs: DataFrame, stop_words: StopWords, weight: Column | int = 1
) -> DataFrame:
    """Count the queries and titles containing each ``term`` as ``df``, weighted by ``weight``.

    Queries and titles repeat, so they are deduplicated before tokenization.
    """
    distinct_texts = (
        pairs.withColumn("raw", explode(array(*SIDES.values())))
        .groupBy("raw")
        .agg(F.sum(lit(weight)).alias("weight"))
    )
    return (
        extract_terms(distinct_texts, ["raw"], stop_words, ["weight"])
        .select("weight", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.sum("weight").alias("df"))
    )


def smooth_idf(df: Column, n_documents: Column | int) -> Column:
    """Compute the smoothed IDF, as if one extra document contained every term."""
    return 1 + log((1 + n_documents) / (1 + df))


def document_count(pairs: DataFrame) -> Column:
    """Return the number of queries and titles, including empty ones, as a scalar subquery."""
    return pairs.select(count("*") * len(SIDES)).scalar()


@dataclass(frozen=True)
class Vocabulary:
    """Fitted ``terms`` with the columns ``term``, ``df``, ``idf`` and optionally ``term_no``."""

    terms: DataFrame
    stop_words: StopWords

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        stop_words: StopWords,
        min_df: int = 7,
        max_df_ratio: float = 1.0,
        numbered: bool = False,
    ) -> "Vocabulary":
        """Keep the terms found in at least ``min_df`` and at most ``max_df_ratio`` of documents.

        ``numbered`` adds ``term_no``, a zero-based index in code-point order for sparse vectors.
        """
        doc_freq = col("df")
        n_documents = col("documents")
        terms = (
            document_frequencies(pairs, stop_words)
            .where(doc_freq >= min_df)
            .withColumn("documents", document_count(pairs))
        )
        if max_df_ratio < 1:
            terms = terms.where(doc_freq <= n_documents * max_df_ratio)
        terms = terms.select(
            "term", "df", smooth_idf(doc_freq, n_documents).alias("idf")
        )
        if numbered:
            terms = number_rows(terms, ["term"]).selectExpr(
                "term", "row_no - 1 AS term_no", "df", "idf"
            )
        return cls(materialize(terms), stop_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a vocabulary written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/terms"),
            StopWords.load(spark, f"{path}/stop_words"),
        )

    def save(self, path: str) -> None:
        """Write the terms and stop words to a new directory."""
        self.terms.write.parquet(f"{path}/terms")
        self.stop_words.save(self.terms.sparkSession, f"{path}/stop_words")

    @cached_property
    def lookup(self) -> LookupTable:
        """The vocabulary as a lookup table keyed by ``term``."""
        return LookupTable.measure(self.terms, "term", usage="df")

    @property
    def size(self) -> int:
        """The number of terms."""
        return self.lookup.size

    def raw_weights(
        self,
        rows: DataFrame,
        key: Sequence[str],
        term_col: str = "term",
        sides: dict[str, str] = SIDES,
        size: int = 0,
        kept: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per ``key`` and vocabulary term in its texts, identified by ``term_col``.

        ``<side>_count`` is the term frequency in that text and ``<side>_weight`` is the
        unnormalised ``(1 + ln(count)) * idf``, or null if the text does not contain the term.
        A key's out-of-vocabulary terms collapse into one row with null weights, so no key is lost.
        Pass the row count as ``size`` to bound the number of input rows per task.
        ``kept`` lists additional vocabulary columns to include in the output.
        """
        # Repartition the short texts up front to avoid shuffling their many exploded terms.
        texts = extract_terms(
            repartition_by_key(rows, key[0], size),
            list(sides.values()),
            self.stop_words,
            key,
        )
        occurrences = texts.select(
            *key, "text_no", explode_outer("terms").alias("term")
        )
        lookup = self.lookup
        if lookup.tail is not None:
            # A term that was rare in training may be the most frequent one in these rows.
            lookup = LookupTable.measure(self.terms, "term", usage=occurrences)
        counts = (
            lookup.join(occurrences, "left")
            .groupBy(
                *key,
                expr(f"if(idf IS NULL, NULL, {term_col}) AS {term_col}"),
                "idf",
                *kept,
            )
            .agg(
                *[
                    expr(f"count_if(text_no = {i}) AS {side}_count")
                    for i, side in enumerate(sides)
                ]
            )
        )
        return counts.selectExpr(
            "*",
            *[
                f"(1 + ln(nullif({side}_count, 0))) * idf AS {side}_weight"
                for side in sides
            ],
        )


def plain_tfidf(documents: DataFrame, column: str) -> DataFrame:
    """Return ``id``, ``word``, ``tf``, ``df`` and ``weight`` = tf * max(0, ln(n / (1 + df))).

    Each input row is one document with a unique ``id``.
    """
    counts = materialize(_word_counts(documents, column))
    n_documents = documents.select(count("*")).scalar()
    idf = greatest(log(n_documents / (1 + col("df"))), lit(0))
    doc_freqs = (
        counts.groupBy("word").agg(count("*").alias("df")).withColumn("idf", idf)
    )
    return (
        LookupTable.measure(materialize(doc_freqs), "word", usage="df")
        .join(counts)
        .selectExpr("id", "word", "tf", "df", "tf * idf AS weight")
    )


def _word_counts(documents: DataFrame, column: str) -> DataFrame:
    """Return ``id``, ``word`` and ``tf`` by run-length encoding the sorted words in each row."""
    ends = "filter(transform(words, (w, i) -> if(w <=> get(words, i + 1), 0, i + 1)), n -> n > 0)"
    runs = "transform(ends, (n, i) -> (words[n - 1] AS word, n - nvl(get(ends, i - 1), 0L) AS tf))"
    return (
        documents.select("id", sort_array(text.word_tokens(column)).alias("words"))
        .withColumn("ends", expr(ends))
        .select("id", inline_outer(expr(runs)))
        .where("word IS NOT NULL")
    )
