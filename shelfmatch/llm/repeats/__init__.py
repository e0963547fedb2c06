"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a fixed-length substring starting at any byte offset of a text. Identical windows are
adjacent in a suffix array, and all but the first occurrence are duplicates. A distributed sort of
every suffix would shuffle many times the corpus size, so candidates are narrowed in three steps:

1. ``regions`` filters out windows that are provably unique, and routes the text around the rest to
   shards so that identical windows tend to be co-located.
2. ``shards`` builds each shard's suffix array within a task. Like a combiner, it resolves windows
   whose occurrences are all local and emits one representative of each remaining distinct window.
3. ``difference_cover`` builds a single distributed suffix array over those representatives.

Both the local and distributed arrays use the difference cover modulo 3 (DC3) algorithm. Step 2
finds nearly all duplicates; ``Layout(combine=False)`` skips it and leaves them to step 3.
"""

from shelfmatch.llm.repeats.removal import Layout, remove_repeats

__all__ = ["Layout", "remove_repeats"]
