"""Suffix stripping based on M. F. Porter, "An algorithm for suffix stripping" (1980).

Two implementations share the same rule tables: a column expression for DataFrames of distinct
words, and a Python function that the cleaning pipeline calls on executors, once per distinct word.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    when,
)

# Suffix rules for steps 1a, 2, 3 and 4, in the paper's order. Each rule is "suffix>replacement",
# or just the suffix if it has no replacement.
_STEP_1A = "sses>ss ies>i ss>ss s"
_STEP_2 = """
    ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e
    ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous
    aliti>al iviti>ive biliti>ble
"""
_STEP_3 = "icate>ic ative alize>al iciti>ic ical>ic ful ness"
_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)

_PLURALS, _DOUBLE_SUFFIXES, _DERIVATIONS, _RESIDUES = (
    dict(rule.partition(">")[::2] for rule in table.split())
    for table in (_STEP_1A, _STEP_2, _STEP_3, _STEP_4)
)

# The column expression marks a consonant y as Y, so every letter can be classified without context.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_VC_PATTERN = f"{_VOWEL}++{_CONSONANT}++"
_SHORT_STEM_PATTERN = rf"\A{_CONSONANT}++{_VOWEL}[^aeiouywxY]"


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words shorter than three characters are unchanged."""
    if len(word) < 3:
        return word
    word = _strip_participle(_replace_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_form(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONS, min_measure=1)
    word = _replace_suffix(word, _RESIDUES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_column(word: Column | str) -> Column:
    """Return the equivalent of :func:`stem` as a column expression that runs entirely in the JVM."""
    word = col(word) if isinstance(word, str) else word
    marked = regexp_replace(word, rf"(\A|{_VOWEL})y", "$1Y")
    marked = _let(
        _replace_suffix_column(marked, _PLURALS, min_measure=0),
        _strip_participle_column,
    )
    marked = regexp_replace(marked, rf"(?s)\A({_CONSONANT}*+{_VOWEL}.*)[yY]\z", "$1i")
    marked = _replace_suffix_column(marked, _DOUBLE_SUFFIXES, min_measure=1)
    marked = _replace_suffix_column(marked, _DERIVATIONS, min_measure=1)
    marked = _replace_suffix_column(marked, _RESIDUES, min_measure=2)
    marked = regexp_replace(
        marked,
        rf"(?s)(?={_min_measure_pattern(1)})(?!{_SHORT_STEM_PATTERN}e\z)(.*)e\z",
        "$1",
    )
    marked = regexp_replace(marked, rf"(?s)(?={_min_measure_pattern(2)})(.*l)l\z", "$1")
    return when(length(word) < 3, word).otherwise(translate(marked, "Y", "y"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so chained steps do not duplicate it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _min_measure_pattern(min_measure: int) -> str:
    return rf"\A{_CONSONANT}*+{_VC_PATTERN * min_measure}"


def _replace_suffix_column(
    marked: Column, rules: dict[str, str], min_measure: int
) -> Column:
    """Column version of :func:`_replace_suffix`. The leftmost match is the longest suffix."""
    replacements = map_from_arrays(lit(list(rules)), lit(list(rules.values())))

    def apply_rule(word: Column, suffix: Column) -> Column:
        base = left(word, length(word) - length(suffix))
        applies = base.rlike(_min_measure_pattern(min_measure)) & (
            (suffix != "ion") | base.rlike(r"[st]\z")
        )
        return when(
            (suffix != "") & applies, concat(base, replacements[suffix])
        ).otherwise(word)

    def replace_longest_suffix(word: Column) -> Column:
        longest_suffix = regexp_extract(word, rf"({'|'.join(rules)})\z", 1)
        return _let(longest_suffix, lambda suffix: apply_rule(word, suffix))

    return _let(marked, replace_longest_suffix)


def _strip_participle_column(word: Column) -> Column:
    """Column version of :func:`_strip_participle`."""

    def normalize_ending(base: Column) -> Column:
        has_double_consonant = base.rlike(r"(?:([^aeiouylsz])\1|yY)\z")
        return (
            when(has_double_consonant, left(base, length(base) - 1))
            .when(
                base.rlike(rf"(?:at|bl|iz|{_SHORT_STEM_PATTERN})\z"),
                concat(base, lit("e")),
            )
            .otherwise(base)
        )

    eed_replaced = regexp_replace(
        word, rf"(?s)\A({_CONSONANT}*+{_VC_PATTERN}.*ee)d\z", "$1"
    )
    has_suffix = word.rlike(rf"(?s)\A{_CONSONANT}*+{_VOWEL}.*(?:ed|ing)\z")
    stripped = _let(regexp_replace(word, r"(?:ed|ing)\z", ""), normalize_ending)
    return (
        when(word.endswith("eed"), eed_replaced)
        .when(has_suffix, stripped)
        .otherwise(word)
    )


def _consonant_vowel_form(word: str) -> str:
    """Map vowels to 'v' and all other characters to 'c'; y is a vowel after a consonant."""
    form = ""
    for letter in word:
        form += (
            "v" if letter in "aeiou" or (letter == "y" and form.endswith("c")) else "c"
        )
    return form


def _measure(word: str) -> int:
    return _consonant_vowel_form(word).count("vc")


def _is_short(word: str) -> bool:
    """Check for a one-syllable stem with a CVC ending like 'hop', where a final e is significant."""
    return (
        _measure(word) == 1
        and _consonant_vowel_form(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule for the longest matching suffix if the remaining stem meets ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    if _measure(base) < min_measure or (
        suffix == "ion" and not base.endswith(("s", "t"))
    ):
        return word
    return base + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word.removesuffix("ing" if word.endswith("ing") else "ed")
    if base == word or "v" not in _consonant_vowel_form(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-1:] == base[-2:-1] and _consonant_vowel_form(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base
