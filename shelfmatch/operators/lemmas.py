"""Noun lemma lookup table, derived from the thesaurus rather than the corpus.

Applying the lemmatization rules in reverse to each noun generates every token that has a lemma. The
table size is therefore a small multiple of the thesaurus size, regardless of the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, struct

# Maps regular English plural suffixes to their singular replacements.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_lemma_table(thesaurus: DataFrame, irregular_nouns: DataFrame) -> DataFrame:
    """Build the ``token`` to ``lemma`` mapping for all nouns and their plurals.

    The shortest candidate lemma is chosen, with ties broken by preferring the token itself and then
    alphabetically. Regular suffix rules do not apply to tokens listed as irregular.
    """
    nouns = thesaurus.where(col("pos") == "n").select(lower("lemma").alias("lemma"))
    plurals_sql = ", ".join(
        f"CASE WHEN endswith(lemma, '{singular}') "
        f"THEN left(lemma, length(lemma) - {len(singular)}) || '{plural}' END"
        for plural, singular in PLURAL_ENDINGS.items()
    )
    irregular_df = irregular_nouns.selectExpr("inflected AS token", "base AS lemma")
    regular_df = nouns.selectExpr(
        f"explode(array({plurals_sql})) AS token", "lemma"
    ).dropna()
    candidates = (
        nouns.selectExpr("lemma AS token", "lemma")
        .unionByName(irregular_df.join(nouns, "lemma", "left_semi"))
        .unionByName(regular_df.join(irregular_df, "token", "left_anti"))
    )
    sort_key = struct(length("lemma"), col("lemma") != col("token"), "lemma")
    return candidates.groupBy("token").agg(F.min(sort_key)["lemma"].alias("lemma"))
