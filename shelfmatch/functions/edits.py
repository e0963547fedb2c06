"""Random word edits as array expressions, based on Wei and Zou, "Easy Data Augmentation" (2019).

``words`` is a non-null array of words, and ``state`` seeds all random choices for that text.
``entries`` are the dictionary entries for the text's words, as attached by
:class:`shelfmatch.operators.synonyms.SynonymDictionary`. The arguments are evaluated many times,
so they should be plain columns rather than expensive expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    nullifzero,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfmatch.functions.draws import random_int, choice, random_index, uniform

EDIT_KINDS = ("replace", "insert", "delete")
MAX_INSERTION_ATTEMPTS = 9


def edit_count(words: Column, rate: Column | float) -> Column:
    """Return the number of words to edit: ``rate`` times the word count, with a minimum of one."""
    return greatest(floor(F.size(words) * rate + 1e-9).cast("int"), lit(1))


def edit_schedule(num_variants: Column, state: Column) -> Column:
    """Assign an edit kind to each variant by shuffling and truncating a balanced pool of kinds."""
    per_kind = ceil(num_variants / len(EDIT_KINDS)).cast("int")
    pool = flatten(array_repeat(lit(list(EDIT_KINDS)), per_kind))
    keyed_kinds = transform(
        pool, lambda kind, i: struct(xxhash64(state, i), kind.alias("kind"))
    )
    return F.slice(sort_array(keyed_kinds), 1, num_variants)["kind"]


def choose_replacements(entries: Column, count: Column, state: Column) -> Column:
    """Map ``count`` random replaceable words to one synonym each, with keys in sorted order."""
    candidates = transform(
        F.filter(entries, lambda entry: entry["replaceable"]),
        lambda entry: struct(
            xxhash64(state, entry["word"]),
            struct(
                entry["word"], choice(entry["synonyms"], entry["word"], state)
            ).alias("swap"),
        ),
    )
    return map_from_entries(
        sort_array(F.slice(sort_array(candidates), 1, count)["swap"])
    )


def replace_words(words: Column, replacements: Column) -> Column:
    """Replace every occurrence of the map's keys. Replacement is not recursive."""
    return _let(
        replacements,
        lambda mapping: transform(
            words, lambda word: coalesce(try_element_at(mapping, word), word)
        ),
    )


def choose_insertions(
    words: Column, entries: Column, count: Column, state: Column
) -> Column:
    """Pick the first synonym of a random word ``count`` times, with up to nine attempts per pick.

    Previously picked words can be sampled too, which is why entries include full synonym chains.
    """

    def sample_synonyms(chains: Column) -> Column:
        def append_synonym(acc: Column, step: Column) -> Column:
            def try_sample_synonym(attempt: Column) -> Column:
                index = random_int(
                    F.size(words) + F.size(acc), state, step, attempt
                ).cast("int")
                word = coalesce(get(words, index), get(acc, index - F.size(words)))
                return get(chains, nullifzero(array_position(chains, word)).cast("int"))

            sampled = aggregate(
                _one_based_range(lit(MAX_INSERTION_ATTEMPTS)),
                lit(None).cast("string"),
                lambda synonym, attempt: coalesce(synonym, try_sample_synonym(attempt)),
            )
            return array_compact(array_append(acc, sampled))

        return aggregate(
            _one_based_range(count), array().cast("array<string>"), append_synonym
        )

    insertions = _let(flatten(entries["chain"]), sample_synonyms)
    return when(F.size(entries) > 0, insertions).otherwise(array())


def insert_words(words: Column, insertions: Column, state: Column) -> Column:
    """Insert each new word before a random word, which may itself be an earlier insertion.

    All interleavings that keep the last word last are equally likely, so a single sort on random
    keys is equivalent. The original words get ascending keys to preserve their order.
    """
    word_keys = sort_array(
        transform(_one_based_range(F.size(words) - 1), lambda i: uniform(i, state))
    )
    insertion_keys = transform(insertions, lambda _, i: uniform(-i, state))
    sort_keys = concat(word_keys, array(lit(1.0)), insertion_keys)
    merged = sort_array(arrays_zip(sort_keys, concat(words, insertions).alias("word")))
    return when(F.size(insertions) > 0, merged["word"]).otherwise(words)


def insert_synonyms(
    words: Column, entries: Column, count: Column, state: Column
) -> Column:
    """Pick synonyms with :func:`choose_insertions` and insert them with :func:`insert_words`."""
    synonyms = choose_insertions(words, entries, count, state)
    return _let(synonyms, lambda insertions: insert_words(words, insertions, state))


def delete_words(words: Column, probability: Column | float, state: Column) -> Column:
    """Drop each word with the given probability, keeping one random word if none would remain."""
    return _let(
        F.filter(words, lambda _, i: uniform(state, i) >= probability),
        lambda remaining: when(
            (F.size(remaining) > 0) | (F.size(words) == 0), remaining
        ).otherwise(array(choice(words, state))),
    )


def swap_words(words: Column, count: Column, state: Column) -> Column:
    """Swap the words at two distinct random positions, ``count`` times in succession.

    Only the affected positions are tracked through the swaps, so the text is copied once.
    """
    size = F.size(words)

    def sample_swap(step: Column) -> Column:
        first = random_index(words, state, step)
        return array(
            first, (first + 1 + random_int(size - 1, step, state).cast("int")) % size
        )

    def apply_swap(index: Column, swap: Column) -> Column:
        return (
            when(index == swap[0], swap[1])
            .when(index == swap[1], swap[0])
            .otherwise(index)
        )

    def build_updates(swaps: Column) -> Column:
        return map_from_entries(
            transform(
                array_distinct(flatten(swaps)),
                lambda index: struct(
                    aggregate(swaps, index, apply_swap), get(words, index)
                ),
            )
        )

    def apply_updates(updates: Column) -> Column:
        return transform(
            words, lambda word, i: coalesce(try_element_at(updates, i), word)
        )

    swapped = _let(
        _let(transform(_one_based_range(count), sample_swap), build_updates),
        apply_updates,
    )
    return when(size > 1, swapped).otherwise(words)


def _one_based_range(count: Column) -> Column:
    """Return 1 to ``count``, or an empty array for 0, where ``sequence`` would count down."""
    return F.slice(sequence(lit(0), count), 2, count)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
