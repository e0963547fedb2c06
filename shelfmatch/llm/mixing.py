"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its queue's cumulative word count divided by the source's target. Sorting by that time keeps the
sources in their target proportions in every prefix of the mix.

Running sums over sources and queues are range-partitioned, so they scale to any number of sources
of any size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nullif,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmatch.llm.documents import (
    WORD,
    ordering_id,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import number_rows, running_sums
from shelfmatch.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Floating-point error can leave a target this far below its intended integer value.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources.

    ``sizes`` has each document's ``size`` in words, ``source_size`` and ``target``. ``schedule``
    has one row per sampled copy of a document, with its 1-based ``position`` and ``words`` used.
    """

    sizes: DataFrame
    schedule: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_passes: float = 1.0,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``budget_share`` of the total word count across the values of ``source``.

        ``weights`` maps sources to weights (0 if omitted), or is a sequence cycled over the
        sources in code-point order. Null is treated as a separate source and sorts last. Targets
        are capped at ``max_passes`` times the source size; the excess is redistributed by weight.

        Documents are sampled whole, except that each source's last one is truncated at the target,
        so every source ends within one word of its target regardless of text length. Null and
        empty texts are never sampled. Rows are deduplicated on id, source and text. Ties are
        broken by id, and the result is deterministic for the same rows and seed.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(*weight_values, budget_share) < 0
            or max_passes <= 0
        ):
            raise ValueError(
                "weights and budget must not be negative, and passes must be positive"
            )
        sizes = materialize(_compute_document_sizes(docs))
        sources = materialize(
            sizes.groupBy("queue").agg(
                F.sum("size").alias("source_size"), count("*").alias("n")
            )
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = _allocate_budget(
            _assign_weights(sources, weights), budget, max_passes
        )
        sizes = LookupTable.measure(targets, "queue", "n").join(sizes).drop("n")
        return cls(sizes, _build_schedule(sizes, budget, max_passes, seed))

    def usage(self) -> DataFrame:
        """Return each document's sizes, number of ``copies`` in the mix and words ``taken``."""
        copies = self.schedule.groupBy("key").agg(
            count("*").alias("copies"), F.sum("words").alias("taken")
        )
        return (
            self.sizes.join(copies, "key", "left")
            .fillna({"copies": 0, "taken": 0})
            .select(
                "doc_id",
                "queue.source",
                "size",
                "source_size",
                "target",
                "copies",
                "taken",
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the documents in schedule order, with one row per sampled copy.

        A partially sampled text is truncated after its last sampled word, and ``n_chars`` is
        updated if present. Writing the result as is preserves row order: see
        ``index_by_write_order``.
        """
        entry = struct("position", nullif("words", "size").alias("cut_after"))
        entries_by_doc = self.schedule.groupBy("key").agg(
            collect_list(entry).alias("turns")
        )
        mixed = (
            nest_input_columns(docs, key=_key())
            .dropDuplicates(["key"])
            .join(entries_by_doc.hint("shuffle_hash"), "key")
            .select("row", inline("turns"))
            .orderBy("position")
        )
        is_whole = isnull("cut_after")
        prefix_pattern = rf"\A(?:\s*+(?>{WORD})){{%d}}+"
        truncated = regexp_substr(
            col("row.text"), format_string(prefix_pattern, "cut_after")
        )
        outputs = {"text": when(is_whole, col("row.text")).otherwise(truncated)}
        if "n_chars" in docs.columns:
            length = F.length(truncated).cast(docs.schema["n_chars"].dataType)
            outputs["n_chars"] = when(is_whole, col("row.n_chars")).otherwise(length)
        return restore_input_columns(mixed, outputs)


def _key() -> Column:
    digest = xxhash64(text_or_empty(), col("source").cast("string"))
    return struct(ordering_id().alias("id"), digest.alias("digest"))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    return docs.select(
        _key().alias("key"),
        "doc_id",
        struct(col("source").cast("string").alias("source")).alias("queue"),
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
    ).distinct()


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("queue.source")
    if isinstance(weights, Mapping):
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        schema = "queue struct<source: string>, weight double"
        weight_lookup = sources.sparkSession.createDataFrame(weight_rows, schema)
        return sources.join(weight_lookup, "queue", "left").fillna({"weight": 0.0})
    weight_index = ((col("row_no") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return number_rows(sources, [source.asc_nulls_last()]).select(
        *sources.columns, weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a common rate, up to its cap.

    Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a
    given one are capped yields at most the true rate, which is the maximum of these estimates.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_passes)
    cumulative = running_sums(
        sources.where(weight > 0),
        [cap / weight, "queue"],
        {"caps": cap, "weights": weight},
    )
    remaining_budget = budget - (col("caps") - cap)
    remaining_weight = (
        greatest(col("weights_total") - col("weights"), lit(0.0)) + weight
    )
    rate = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return materialize(
        sources.withColumn("target", least(cap, weight * rate)).drop("weight")
    )


def _build_schedule(
    sizes: DataFrame, budget: float, max_passes: float, seed: int
) -> DataFrame:
    size = col("size")
    doc_passes = (
        sizes.where((size > 0) & (col("target") > 0))
        .drop("doc_id")
        .withColumn("pass_no", explode(sequence(lit(1), lit(math.ceil(max_passes)))))
    )
    queue_order = ["pass_no", xxhash64(lit(seed), "pass_no", "key"), "key"]
    start_offset = col("served") - size
    end_offset = least("served", floor(col("target") + _ROUNDING_TOLERANCE))
    finish_times = (
        running_sums(doc_passes, queue_order, {"served": size}, groups=["queue"])
        .where(start_offset < end_offset)
        .withColumns(
            {"words": end_offset - start_offset, "finish": end_offset / col("target")}
        )
        .select("key", "pass_no", "size", "words", "finish")
    )
    return (
        running_sums(
            finish_times,
            ["finish", "key", "pass_no"],
            {"spent": col("words"), "position": 1},
        )
        .where(col("spent") <= budget + _ROUNDING_TOLERANCE)
        .select(*finish_times.columns, "position")
    )
