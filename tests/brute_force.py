"""Brute-force reference implementations used to verify the Spark jobs."""

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import regex

from tests.support import Sample

_NOISE_PATTERNS = (
    r"[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+",
    r"(https?|ftp)://([-.\p{L}\p{N}_]|%[0-9a-f]{2})+",
    r"<[^>]*>",
    r"[ㄱ-ㅣ가-힣]|(?=\p{Script=Han})[\x00-鿃]",
)
_PUNCTUATION_TO_SPACE = {ord(char): " " for char in string.punctuation}
_LEMMA_SUFFIX_RULES = "s: ses:s ves:f xes:x zes:z ches:ch shes:sh men:man ies:y"

# Porter stemmer conditions, as regular expressions over the stem that precedes a suffix.
_CONSONANTS = "(?:[^aeiou][^aeiouy]*+)"
_VOWELS = "(?:[aeiouy][aeiou]*+)"
_HAS_VOWEL = f"{_CONSONANTS}?+[aeiouy]"
_ONE_SHORT_SYLLABLE = f"{_CONSONANTS}[aeiouy][^aeiouwxy]$"
_SUFFIX_STEPS = (
    (
        1,
        "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e "
        "ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous "
        "aliti:al iviti:ive biliti:ble",
    ),
    (1, "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"),
    (
        2,
        "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: "
        "ive: ize:",
    ),
)


@cache
def _parse_rules(listing: str) -> dict[str, str]:
    return dict(rule.split(":") for rule in listing.split())


def _has_min_measure(measure: int, stem: str) -> bool:
    return bool(
        regex.match(f"{_CONSONANTS}?+(?:{_VOWELS}{_CONSONANTS}){{{measure}}}", stem)
    )


@cache
def porter(word: str) -> str:
    if len(word) < 3:
        return word
    word = regex.sub(r"(?<=ss|i)es$|(?<!s)s$", "", word)
    if word.endswith("eed"):
        word = word[:-1] if _has_min_measure(1, word[:-3]) else word
    elif (match := regex.fullmatch("(.*)(?:ed|ing)", word)) and regex.match(
        _HAS_VOWEL, match[1]
    ):
        word = match[1]
        if regex.search("(at|bl|iz)$", word) or regex.match(_ONE_SHORT_SYLLABLE, word):
            word += "e"
        elif regex.search(r"([^aeiouylsz])\1$", word):
            word = word[:-1]
    if word.endswith("y") and regex.match(_HAS_VOWEL, word[:-1]):
        word = word[:-1] + "i"
    for measure, listing in _SUFFIX_STEPS:
        match = regex.fullmatch(f"(.*?)({'|'.join(_parse_rules(listing))})", word)
        if (
            match
            and _has_min_measure(measure, match[1])
            and (match[2] != "ion" or match[1][-1] in "st")
        ):
            word = match[1] + _parse_rules(listing)[match[2]]
    if word.endswith("e") and _has_min_measure(1, word[:-1]):
        word = word if regex.match(_ONE_SHORT_SYLLABLE, word[:-1]) else word[:-1]
    return word[:-1] if word.endswith("ll") and _has_min_measure(2, word) else word


@cache
def _split_words(text: str | None) -> list[str]:
    text = re.sub(_NOISE_PATTERNS[0], "", (text or "").lower())
    for pattern in _NOISE_PATTERNS[1:]:
        text = regex.sub(pattern, "", text)
    return regex.findall(r"\P{White_Space}+", text.translate(_PUNCTUATION_TO_SPACE))


class Cleaner:
    def __init__(self, sample: Sample):
        self.stop_words = sample.stop_words()
        self.nouns = {
            row["lemma"].lower()
            for row in sample.rows("thesaurus")
            if row["pos"] == "n"
        }
        self.bases = defaultdict(list)
        for row in sample.rows("irregular_nouns"):
            self.bases[row["inflected"]].append(row["base"])
        self.lemma = cache(self._lemma)

    def _lemma(self, token: str) -> str:
        candidates = [
            token.removesuffix(suffix) + replacement
            for suffix, replacement in _parse_rules(_LEMMA_SUFFIX_RULES).items()
            if token.endswith(suffix)
        ]
        nouns = [
            form
            for form in [token, *self.bases.get(token, candidates)]
            if form in self.nouns
        ]
        return min(
            nouns, key=lambda form: (len(form), form != token, form), default=token
        )

    def _words(self, text: str | None) -> list[str]:
        return self._content(_split_words(text))

    def _content(self, words) -> list[str]:
        return [word for word in words if word not in self.stop_words]

    def for_augmentation(self, text: str | None) -> str:
        return " ".join(map(self.lemma, self._words(text)))

    def for_model(self, text: str | None) -> str:
        return " ".join(
            self._content(porter(self.lemma(word)) for word in self._words(text))
        )

    def stem_first(self, text: str | None) -> str:
        return " ".join(
            self._content(self.lemma(porter(word)) for word in self._words(text))
        )


def index_tokens(text: str | None, stop_words: frozenset[str]) -> list[str]:
    normalized = regex.sub(
        r"\p{M}", "", unicodedata.normalize("NFKD", (text or "").lower())
    )
    return [
        word
        for word in regex.findall(r"[\p{L}\p{N}_]+", normalized)
        if word not in stop_words
    ]


class Tfidf:
    def __init__(self, pairs, stop_words: frozenset[str], min_df: int = 7):
        self.stop_words = stop_words
        documents = [
            pair[column] for pair in pairs for column in ("query", "product_title")
        ]
        self.n = len(documents)
        self.df = Counter(term for text in documents for term in set(self.terms(text)))
        self.idf = {
            term: 1 + math.log((1 + self.n) / (1 + doc_freq))
            for term, doc_freq in sorted(self.df.items())
            if doc_freq >= min_df
        }
        self.number = {term: index for index, term in enumerate(self.idf)}

    def terms(self, text: str | None) -> list[str]:
        words = index_tokens(text, self.stop_words)
        return [
            " ".join(words[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(words) - n + 1)
        ]

    def vector(self, text: str | None) -> dict[str, float]:
        counts = Counter(term for term in self.terms(text) if term in self.idf)
        weights = {
            term: (1 + math.log(count)) * self.idf[term]
            for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def sides(self, pair: dict) -> tuple[dict, dict]:
        return self.vector(pair["query"]), self.vector(pair["product_title"])

    def cosine(self, pair: dict) -> float:
        return dot(*self.sides(pair))

    def jaccard(self, pair: dict) -> float:
        query, title = self.sides(pair)
        return len(query.keys() & title) / max(len(query.keys() | title), 1)

    def word_weight(self, pair: dict) -> float:
        title = self.vector(pair["product_title"])
        words = index_tokens(pair["query"], self.stop_words)
        return float(sum(title.get(word, 0) for word in words))

    def matrix(self, pairs) -> np.ndarray:
        matrix = np.zeros((len(pairs), 2, len(self.idf)))
        for row, pair in enumerate(pairs):
            for side, vector in enumerate(self.sides(pair)):
                matrix[row, side, [self.number[term] for term in vector]] = list(
                    vector.values()
                )
        return matrix.reshape(len(pairs), -1)

    def threshold_rule(self, pairs):
        """Return a cosine-to-rating classifier with thresholds midway between per-rating means."""
        means = {
            rating: np.mean(
                [self.cosine(p) for p in pairs if p["median_relevance"] == rating]
            )
            for rating in (1, 2, 3, 4)
        }
        return lambda cosine: max(
            [1, *(r for r in (2, 3, 4) if cosine > (means[r - 1] + means[r]) / 2)]
        )


def dot(left: dict, right: dict) -> float:
    return float(sum(weight * right.get(term, 0.0) for term, weight in left.items()))


def alphabetic_tokens(text: str | None) -> list[str]:
    return regex.findall("[a-z]+", regex.sub("['’]", "", (text or "").lower()))


def synonyms(sample: Sample) -> dict[str, list[str]]:
    synsets = defaultdict(list)
    synonyms_by_word = defaultdict(set)
    for row in sample.rows("thesaurus"):
        synsets[row["synset_id"]].append(row["lemma"].lower())
    for members in synsets.values():
        normalized = {
            " ".join(regex.sub("[^a-z ]", "", regex.sub("[_-]", " ", m)).split())
            for m in members
        }
        for word in members:
            synonyms_by_word[word] |= normalized - {word, ""}
    return {word: sorted(lemmas) for word, lemmas in synonyms_by_word.items() if lemmas}


def kappa(rows: list[dict]) -> float:
    observed = np.zeros((4, 4))
    for row in rows:
        observed[row["median_relevance"] - 1, row["prediction"] - 1] += 1
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    weights = np.subtract.outer(range(4), range(4)) ** 2
    return 1 - (weights * observed).sum() / (weights * expected).sum()


class LabeledPoints:
    """Sample pairs that have a valid relevance label and a complete, finite feature vector."""

    def __init__(self, rows: list[dict], width: int = 64):
        rows = [
            row
            for row in rows
            if row["median_relevance"] in (1, 2, 3, 4)
            and np.isfinite(np.array(row["features"] or [], float)).sum() == width
        ]
        self.ids = np.array([row["id"] for row in rows])
        self.labels = np.array([row["median_relevance"] for row in rows])
        self.matrix = np.array([row["features"] for row in rows])
        self.vector = dict(zip(self.ids.tolist(), self.matrix))
        self.label = dict(zip(self.ids.tolist(), self.labels.tolist()))

    def nearest(
        self, point_id: int, k: int, same_label: bool = True
    ) -> list[tuple[float, int]]:
        mask = self.ids != point_id
        if same_label:
            mask &= self.labels == self.label[point_id]
        distances = np.linalg.norm(self.matrix[mask] - self.vector[point_id], axis=1)
        return sorted(zip(distances.tolist(), self.ids[mask].tolist()))[:k]
