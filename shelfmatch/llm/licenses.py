"""Recognising licences by their sentences, with built-in functions only and without a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    element_at,
    exists,
    flatten,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from shelfmatch.llm.arrays import let
from shelfmatch.llm.documents import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.llm.license_catalogue import (
    CATEGORIES,
    DENIAL,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# The most legal sentences that "..." in a rule passes over.
MAX_GAP = 200

# Notices are wrapped over lines, so only a full stop or an empty line ends a sentence.
_SENTENCE_END = r"\.(?<!\b[vV]\.)(?=\s)|\n[\x20\t\r]*+\n"
_LEGAL_WORDING = (
    r"\b(?:(?:this|public|software|source|copyright|patent) license|licens(?:or|ee)s?"
    r"|licen[a-z]+ (?:under|agreement|terms|is granted)|(?:under|by)(?: \S+){1,6} license"
    r"|permission (?:is (?:hereby )?granted|to use)|redistribut[a-z]+|warranty of any kind"
    r"|(?:implied|without any) warrant(?:y|ies))\b"
)

# Patterns and replacements that normalise a sentence in lower case, in order.
_NORMALISATION = (
    ("licenc", "licens"),
    (
        r"""\blicense(?:-identifier)?["']?[\x20\t]*+[:=]([^\n]++)""",
        " licensed under $1 license ",
    ),
    (r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*+(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category`` to every row.

    Each sentence with a keyword is normalised and mapped to the identifiers of the known
    ``sentences`` in it, or to 'unknown' if it is none of them yet speaks of licensing. The
    ``rules`` are then matched along that sequence, each identifier serving one rule at most.
    ``licenses`` lists the distinct results as they appear, and the category is that of the most
    restrictive. A text with legal sentences that fit no rule has no licence and the category
    'unknown'. Any other text, as a null or empty one, has none and a null category. Every row is
    judged on its own and whole, however long.
    """
    rows = nest_input_columns(
        docs, found=_sentence_identifiers(text_or_empty(), sentences, keywords)
    )
    # With one letter for each identifier, a sequence is a string and a rule a regular expression.
    letters = {
        name: chr(0x4E00 + place) for place, name in enumerate([UNKNOWN, *sentences])
    }
    letter = map_from_arrays(lit(list(letters)), lit(list(letters.values())))
    sequence = array_join(transform("found", lambda name: letter[name]), "")
    stated = _match_patterns(
        sequence, [(rule.license, _rule_pattern(rule, letters)) for rule in rules]
    )
    rows = rows.withColumn("licenses", array_distinct(stated))

    severities = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    severity = map_from_arrays(lit(list(severities)), lit(list(severities.values())))
    strictest = array_max(transform("licenses", lambda name: severity[name]))
    unrecognised = when(exists("found", lambda name: name != DENIAL), UNKNOWN)
    return restore_input_columns(
        rows,
        {
            "license_sentences": col("found"),
            "licenses": col("licenses"),
            "license_category": coalesce(
                get(lit(list(CATEGORIES)), strictest), unrecognised
            ),
        },
    )


def normalise(sentence: Column) -> Column:
    """A sentence in lower case without its layout, punctuation and variant spellings."""
    for pattern, replacement in _NORMALISATION:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _sentence_identifiers(
    text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def has_keyword(lowered: Column) -> Column:
        return reduce(lambda a, b: a | b, [lowered.contains(word) for word in keywords])

    def identify(normal: Column) -> Column:
        return let(
            _match_patterns(normal, list(sentences.items()), r"\b(?:{})(?![\w.])"),
            lambda known: when(
                (size(known) == 0) & normal.rlike(_LEGAL_WORDING), array(lit(UNKNOWN))
            ).otherwise(known),
        )

    def scan(lowered: Column) -> Column:
        legal = F.filter(split(lowered, _SENTENCE_END), has_keyword)
        found = flatten(transform(legal, lambda one: let(normalise(one), identify)))
        return when(has_keyword(lowered), found).otherwise(array())

    return let(lower(text), scan)


def _match_patterns(
    text: Column, patterns: Sequence[tuple[str, str]], frame: str = "{}"
) -> Column:
    """The names of the patterns that match from left to right; at one place, the first counts.

    Each match is rewritten as a line with one field for each pattern, of which only the matching
    one's is filled. The text must hold no tab or line feed, and no pattern a capturing group.
    """
    either = frame.format("|".join(f"({pattern})" for _, pattern in patterns))
    fields = "".join(f"\t${number}" for number in range(1, len(patterns) + 1))
    indents = regexp_extract_all(
        regexp_replace(text, either, f"\n{fields}"), lit("\n(\t+)")
    )
    names = lit([name for name, _ in patterns])
    return transform(indents, lambda tabs: element_at(names, length(tabs)))


def _rule_pattern(rule: LicenseRule, letters: Mapping[str, str]) -> str:
    """Each sentence takes its first fitting place for good, so matching never backtracks."""
    gap = f".{{0,{MAX_GAP}}}?"
    return "".join(
        f"(?>{gap * step.startswith('...')}{letters[step.strip('.?')]}){'?+' * step.endswith('?')}"
        for step in rule.sentences
    )
