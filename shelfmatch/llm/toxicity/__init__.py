"""Detect toxic documents and sentences with a model trained on document-level labels.

``sentences`` splits texts into sentences and extracts their features, ``noisy_or`` learns each
feature's contribution to sentence toxicity from the labels, and ``model`` applies both to a corpus.
"""

from shelfmatch.llm.toxicity.model import ToxicityModel, mask_offending_sentences

__all__ = ["ToxicityModel", "mask_offending_sentences"]
