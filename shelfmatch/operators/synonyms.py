"""Synonym dictionary for text augmentation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize

_LINKS_PER_PASS = 8


def build_synonym_lists(thesaurus: DataFrame) -> DataFrame:
    """Map each lowercase ``word`` to sorted ``synonyms`` normalised to a-z and single spaces."""
    spaced = translate(lower("lemma"), "_-", "  ")
    normalised = trim(regexp_replace(regexp_replace(spaced, "[^a-z ]", ""), " +", " "))
    synsets = thesaurus.groupBy("synset_id").agg(
        collect_set(lower("lemma")).alias("words"),
        collect_set(normalised).alias("members"),
    )
    synonyms = array_except(flatten(collect_list("members")), array("word", lit("")))
    return (
        synsets.select(explode("words").alias("word"), "members")
        .groupBy("word")
        .agg(sort_array(synonyms).alias("synonyms"))
        .where(size("synonyms") > 0)
    )


class SynonymDictionary:
    """Joins each text to the entries for its words, so that edits can be row-level expressions.

    An entry holds the ``word``, its ``synonyms``, whether it is ``replaceable`` and its ``chain``:
    the word, its first synonym, that word's first synonym and so on, ending at a cycle or a null.
    """

    def __init__(
        self, thesaurus: DataFrame, stop_words: StopWords = StopWords(frozenset())
    ):
        lists = materialize(build_synonym_lists(thesaurus))
        entries = with_content_words(
            _with_chains(lists), stop_words, replaceable=array("word")
        )
        self.entries = entries.withColumn("replaceable", size("replaceable") > 0)

    @classmethod
    def from_tables(cls, tables: Tables) -> "SynonymDictionary":
        """Build the dictionary from the input tables. Basic stop words are never replaced."""
        return cls(tables.read("thesaurus"), tables.stop_words("basic"))

    def attach(
        self, df: DataFrame, columns: Mapping[str, str], key: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Add an array of entries for each word array; ``columns`` maps input to output names.

        ``key`` must be unique. Rows already partitioned by it are not shuffled again: the other
        columns are carried on a leading null-word sentinel row instead of being joined back.
        """
        word_exprs = [
            f"transform(array_distinct(coalesce({input_col}, array())), w -> ({i} text_no, w word))"
            for i, input_col in enumerate(columns)
        ]
        sentinel = "array((-1 AS text_no, string(NULL) AS word))"
        exploded = df.selectExpr(
            "*", f"inline(concat({', '.join([sentinel, *word_exprs])}))"
        ).select(
            *key,
            "text_no",
            "word",
            when(isnull("word"), struct(*df.drop(*key).columns)).alias("row"),
        )
        entry = when(isnotnull("synonyms"), struct(*self.entries.columns))
        entry_aggs = [
            collect_list(when(col("text_no") == text_no, entry)).alias(output_col)
            for text_no, output_col in enumerate(columns.values())
        ]
        return (
            LookupTable.measure(self.entries, "word", usage=exploded)
            .join(exploded, "left")
            .where("word IS NULL OR synonyms IS NOT NULL")
            .groupBy(*key)
            .agg(first("row", ignorenulls=True).alias("row"), *entry_aggs)
            .select(*key, "row.*", *columns.values())
        )


def _with_chains(lists: DataFrame) -> DataFrame:
    """Follow first synonyms until every chain terminates, which takes few hops in any thesaurus."""
    links = lists.selectExpr("word AS last", "synonyms[0] AS next")
    chains = lists.selectExpr("*", "array(word) AS chain", "word AS last")
    while True:
        for _ in range(_LINKS_PER_PASS):
            chains = chains.join(links, "last", "left").selectExpr(
                "word",
                "synonyms",
                "if(last IS NULL, chain, array_append(chain, next)) AS chain",
                "if(array_contains(chain, next), NULL, next) AS last",
            )
        chains = materialize(chains)
        if chains.where("last IS NOT NULL").isEmpty():
            return chains.drop("last")
