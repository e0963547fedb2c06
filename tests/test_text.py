"""Tests for text column expressions and the stemmer. URLs and email addresses are fictitious."""

import random

import pytest
from pyspark.sql.functions import col, upper

from shelfmatch.functions import ratings, text
from shelfmatch.functions.stemming import stem, stem_column
from shelfmatch.operators.cleaning import map_texts
from tests import brute_force


def apply_text_function(spark, function, values):
    df = spark.createDataFrame(list(enumerate(values)), "no int, text string")
    return [row[1] for row in sorted(df.select("no", function(col("text"))).collect())]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.strip_noise,
            {
                None: "",
                "a<br>B": "ab",
                "see http://x.example/p?q=1 now": "see /p?q=1 now",
                "me@x.example b": " b",
                "한글 abc 漢字": " abc ",
                "1 < 2": "1 < 2",
                "http://" + "a%2f" * 20_000 + " end": " end",
            },
        ),
        (
            text.letters_only,
            {None: "", "It's-a  test!": "its a test ", "42": "", " é b": "b"},
        ),
        (text.blank_punctuation, {"a_b c’d!": "a b c’d "}),
        (text.word_tokens, {"Größe 10½, x_y": ["größe", "10½", "x_y"], None: []}),
        (text.folded_tokens, {"Café ＡＢ™ łódź": ["cafe", "abTM", "łodz"]}),
        (text.split_at_white_space, {" a　b\n": ["a", "b"], "": []}),
        (
            lambda column: text.ngrams(text.word_tokens(column), 3),
            {"": [], "a": ["a"], "a b c": ["a", "b", "c", "a b", "b c", "a b c"]},
        ),
        (
            lambda column: text.remove_stop_words(
                text.split_at_white_space(column), {"the", "it's", "\\"}
            ),
            {"the cat it's \\ cat": ["cat", "cat"]},
        ),
        (
            lambda column: text.remove_stop_words(text.word_tokens(column), set()),
            {"the": ["the"]},
        ),
    ],
)
def test_text_expression_returns_expected_values(spark, function, cases):
    assert apply_text_function(spark, function, list(cases)) == list(cases.values())


def test_map_texts_applies_function_to_all_text_columns(spark):
    pairs_df = spark.sql(
        "SELECT 'q' AS query, 't' AS product_title, 'd' AS product_description"
    )
    assert map_texts(pairs_df, upper).first()[3:] == ("Q", "T", "D")


def test_most_likely_rating_picks_lower_rating_on_tie(spark):
    df = spark.sql("SELECT 0.1 AS p1, 0.4 AS p2, 0.4 AS p3, 0.1 AS p4")
    assert df.select(ratings.most_likely_rating()).first() == (2,)


# Words from the examples in Porter's paper, with their stems after all steps.
PAPER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    conformabli:conform vileli:vile vietnamization:vietnam hopefulness:hope sensibiliti:sensibl
    triplicate:triplic formative:form electrical:electr revival:reviv replacement:replac
    adoption:adopt probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""


def test_stem_matches_porter_paper_examples():
    expected = dict(example.split(":") for example in PAPER_EXAMPLES.split())
    assert {word: stem(word) for word in expected} == expected


def test_stem_omits_later_porter_extensions():
    words = ["possibly", "analogy", "as", "dying", "cafés", "1990s"]
    assert [stem(word) for word in words] == [
        "possibli",
        "analogi",
        "as",
        "dy",
        "café",
        "1990",
    ]


def test_stem_matches_regex_reference_implementation(sample):
    roots = sorted({row["lemma"].lower() for row in sample.rows("thesaurus")})[::7]
    for root in [*roots, "y", "yy", "toy", "syzyg", "e", ""]:
        for suffix in (
            "",
            "s",
            "ed",
            "ing",
            "ly",
            "ational",
            "eed",
            "e",
            "ll",
            "ion",
            "y",
        ):
            assert stem(root + suffix) == brute_force.porter(root + suffix)


def test_stem_column_matches_python_stemmer(spark, sample):
    rng = random.Random(0)
    suffixes = "s ies sses ed eed ing y e ll ational izer aliti biliti ful ion ement ate bl".split()
    parts = [*"aeiouyyybltszwxé1😀", *suffixes]
    words = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(40_000)]
    words += [row["word"] + rng.choice(suffixes) for row in sample.rows("word_vectors")]
    words_df = spark.createDataFrame(
        zip([*words, None, "ay" * 50_000 + "ing"]), "word string"
    )
    for word, actual in words_df.select("word", stem_column("word")).collect():
        assert actual == (word and stem(word)), word
