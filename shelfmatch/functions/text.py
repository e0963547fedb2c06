"""Column expressions that normalise and tokenize e-commerce text entirely in the JVM.

Null text is treated as empty throughout.
"""

import re
import string
from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
    zip_with,
)

# Noise removed from lowercased text: email addresses, URL schemes and hosts, markup tags, and
# Hangul and Han characters. The leading assertion and possessive quantifiers keep matching linear
# and avoid stack overflows on very long words.
EMAIL = r"(?:\G|(?<![a-z0-9_.+-]))[a-z0-9_.+-]++@[a-z0-9-]++\.[a-z0-9.-]++"
URL_HOST = r"(?:https?|ftp)://(?:[-.\p{L}\p{N}_]++|%[0-9a-f]{2})++"
TAG = r"<[^>]*+>"
HANGUL = r"[ㄱ-ㅣ가-힣]"
HAN = r"[⺀-鿃&&\p{IsHan}]"

WORD_CHARACTER = r"[\p{L}\p{N}_]"
WHITE_SPACE = r"\p{IsWhite_Space}"
APOSTROPHES = "['’]"

# ASCII punctuation and whitespace other than the plain space. Java matches explicitly listed
# characters with a bit set, which is several times faster than named character classes.
SEPARATORS = rf"[{re.escape(string.punctuation)}\t\n\x0B\f\r\x85\xA0[\u1680-\u3000&&{WHITE_SPACE}]]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_case(text: Column | str) -> Column:
    """Convert the text to lowercase."""
    return lower(null_to_empty(text))


def delete_matches(text: Column, *patterns: str) -> Column:
    """Remove all matches of each pattern, applying the patterns in order."""
    for pattern in patterns:
        text = regexp_replace(text, pattern, "")
    return text


def strip_noise(text: Column | str) -> Column:
    """Lowercase the text and remove email addresses, URL hosts, tags, Hangul and Han characters."""
    raw = null_to_empty(text)
    lowered = lower_case(text)
    script_pattern = f"[{HANGUL}{HAN}]"
    # Most values are plain text, so a cheap substring check skips the expensive regexes.
    return (
        when(
            raw.contains("@") | raw.contains("://"),
            delete_matches(lowered, EMAIL, URL_HOST, TAG, script_pattern),
        )
        .when(
            raw.contains("<") | ~_is_ascii(raw),
            delete_matches(lowered, TAG, script_pattern),
        )
        .otherwise(lowered)
    )


def blank_punctuation(text: Column | str) -> Column:
    """Replace each ASCII punctuation mark and each whitespace character with a plain space."""
    return regexp_replace(null_to_empty(text), SEPARATORS, " ")


def letters_only(text: Column | str) -> Column:
    """Remove apostrophes and normalise the rest to a-z and single spaces, with no leading space."""
    return ltrim(
        regexp_replace(delete_matches(lower_case(text), APOSTROPHES), "[^a-z]+", " ")
    )


def strip_accents(text: Column) -> Column:
    """Decompose to NFKD and remove combining marks.

    Spark has no Unicode normalisation function, so this calls its bundled ICU library.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(_is_ascii(text), text).otherwise(delete_matches(decomposed, r"\p{M}"))


def split_at_white_space(text: Column | str) -> Column:
    """Split the text on Unicode whitespace, omitting empty tokens."""
    return _extract_matches(null_to_empty(text), f"[^{WHITE_SPACE}]+")


def word_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercase tokens made of letters, digits and underscores."""
    return _extract_matches(lower_case(text), f"{WORD_CHARACTER}{{{min_length},}}")


def folded_tokens(text: Column | str) -> Column:
    """Tokenize like :func:`word_tokens` after folding accents and compatibility characters."""
    return _extract_matches(strip_accents(lower_case(text)), f"{WORD_CHARACTER}+")


def letter_runs(text: Column | str) -> Column:
    """Extract sequences of a-z from the lowercased text."""
    return _extract_matches(lower_case(text), "[a-z]+")


def letter_words(text: Column | str) -> Column:
    """Extract the words that :func:`letters_only` produces; apostrophes do not split words."""
    return _extract_matches(delete_matches(lower_case(text), APOSTROPHES), "[a-z]+")


def is_in_word_list(word: Column, words: Collection[str]) -> Column:
    """Check whether the word is in a short fixed list, which Spark converts to a hash set."""
    return word.isin(*_literals(frozenset(words))) if words else lit(False)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~is_in_word_list(token, stop_words))


def ngrams(tokens: Column, max_n: int) -> Column:
    """Return all space-joined n-grams of 1 to ``max_n`` tokens, shortest first."""
    ngram_arrays = [tokens]
    for offset in range(1, max_n):
        prefixes = ngram_arrays[-1]
        last_tokens = F.slice(tokens, offset + 1, size(tokens))
        ngram_arrays.append(
            zip_with(
                F.slice(prefixes, 1, size(last_tokens)),
                last_tokens,
                lambda prefix, token: concat(prefix, lit(" "), token),
            )
        )
    return concat(*ngram_arrays)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


@lru_cache(maxsize=8)
def _literals(words: frozenset[str]) -> tuple[Column, ...]:
    """Build a literal column per word. Cached because each literal requires a JVM call."""
    return tuple(lit(word) for word in sorted(words))
