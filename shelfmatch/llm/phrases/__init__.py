"""Collocation extraction using Toivonen's sampling algorithm.

``mining`` finds every frequent phrase with its exact count, ``occurrences`` tokenises texts and
counts phrases within each task, and ``collocations`` scores and ranks the result.
"""

from shelfmatch.llm.phrases.collocations import rank_collocations, score_collocations
from shelfmatch.llm.phrases.mining import FrequentPhrases, Sampling

__all__ = ["FrequentPhrases", "Sampling", "rank_collocations", "score_collocations"]
