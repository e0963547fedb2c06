"""Finding and masking personal data, with built-in functions only and without a shuffle.

A pattern proposes spans, a validator confirms them, and the words nearby adjust their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfmatch.llm.arrays import prefix_scan, let, mask_ranges, places
from shelfmatch.llm.documents import text_or_empty

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words which suggest that a value nearby belongs to a thing, or to nobody.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "fake",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "version",
)

# The lengths of international bank account numbers, and the countries that use each.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``hint`` is a cheap pattern that every match contains; texts without it are not searched.
    ``score`` is that of a confirmed match before ``context`` words raise it.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda value: lit(True)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    values = transform(split(reverse(digits), ""), lambda digit: digit.cast("int"))
    weighed = transform(
        values, lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)
    )
    return aggregate(weighed, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number of capitals and digits has the right ISO 7064 check digits."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    values = transform(split(rotated, ""), lambda sign: conv(sign, 36, 10).cast("int"))

    def append(rest: Column, value: Column) -> Column:
        return (rest * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), append) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    def is_byte(part: Column) -> Column:
        return coalesce(part.try_cast("int") <= 255, lit(False))

    return forall(split(value, r"\."), is_byte)


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda d: when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _iban_pattern() -> str:
    """An account ends at its country's length, so a code or an amount after it is not taken in."""
    known = [
        rf"(?:{countries.replace(' ', '|')})(?:\x20?[A-Z0-9]){{{length - 2}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    other = r"[A-Z0-9]{4}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z][A-Z][0-9][0-9])\b(?:{'|'.join([*known, other])})\b"


def _is_iban(value: Column) -> Column:
    return let(
        replace(value, lit(" ")), lambda a: (F.length(a) >= 15) & passes_mod_97(a)
    )


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


# Possessive loops and look-behinds keep each search linear and off the stack on very long runs.
# The first four kinds score so high that no word nearby takes them below the threshold.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.85,
        context=("contact", "email", "mail", "mailto", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        score=0.75,
        context=("address", "client", "host", "ip", "server"),
        confirm=_is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        score=0.75,
        context=("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
        confirm=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+",
        score=0.75,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        confirm=_is_phone,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        hint="[A-Z][A-Z][0-9][0-9]",
        score=0.75,
        context=("account", "bank", "iban", "transfer"),
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9][0-9]-",
        score=0.4,
        context=("social security", "ssn", "taxpayer"),
        confirm=_is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        hint="[0-9][.-][0-9]",
        score=0.3,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "access_key",
        r"\bA[KS]IA[A-Z0-9]{16}\b",
        hint="A[KS]IA",
        score=0.65,
        context=("access", "credentials", "key"),
    ),
    Recognizer(
        "secret",
        r"\b[0-9a-f]{32,64}\b",
        hint="[0-9][a-f]|[a-f][0-9]",
        score=0.2,
        context=("apikey", "bearer", "key", "password", "secret", "token"),
        confirm=lambda value: value.rlike("[0-9][a-f]|[a-f][0-9]"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, exclusive ``end`` and ``score`` of each finding.

    Places count code points from 0, and spans come by recognizer, then by start. Each kind takes
    its leftmost matches without overlap, and one that its validator rejects is not tried again in
    part. Spans of different kinds may overlap. Every row is judged on its own, and a null or empty
    text has no spans.
    """
    spans = let(
        text_or_empty(),
        lambda text: concat(*[_find_spans(text, one) for one in recognizers]),
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span.score >= threshold)
    )


def mask_personal_data(found: DataFrame, mask: str = "[PERSONAL]") -> DataFrame:
    """Replace each stretch of ``text`` that its ``spans`` cover by the mask; null stays null."""
    return found.withColumn("text", mask_ranges(col("text"), col("spans"), mask))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """The confirmed matches. The gaps between all matches give their places and their context."""

    def confirmed(values: Column, gaps: Column) -> Column:
        def span(i: Column, ends: Column) -> Column:
            return struct(
                lit(recognizer.kind).alias("kind"),
                (ends[i] - F.length(values[i])).alias("start"),
                ends[i].alias("end"),
                _score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )

        steps = transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        valid = F.filter(
            places(lit(0), size(values)), lambda i: recognizer.confirm(values[i])
        )
        return let(
            prefix_scan(steps, lambda before, step: before + step),
            lambda ends: transform(valid, lambda i: span(i, ends)),
        )

    def located(values: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(size(values) > 0, let(gaps, lambda bound: confirmed(values, bound)))

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    found = when(text.rlike(recognizer.hint), let(matches, located))
    return coalesce(found, array().cast(_SPANS_SCHEMA))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    width = lit(CONTEXT_CHARS)
    nearby = concat_ws(" ", right(before, width), left(after, width))

    def if_near(words: Sequence[str], change: float) -> Column:
        pattern = rf"(?i)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        return when(nearby.rlike(pattern), change).otherwise(0.0)

    raised = least(
        recognizer.score + if_near(recognizer.context, CONTEXT_BONUS), lit(1.0)
    )
    return F.round(
        raised - if_near(NEGATIVE_CONTEXT_WORDS, NEGATIVE_CONTEXT_PENALTY), 2
    )
