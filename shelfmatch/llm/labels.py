"""Bounded, deterministic sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from shelfmatch.llm.documents import text_or_empty
from shelfmatch.sources.workspace import materialize

_TRAINING_TASKS = 4


class MissingClass(UserWarning):
    """Training was skipped because a class has no examples. A warnings filter can make this an error."""


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> tuple[DataFrame, tuple[int, int]]:
    """Return up to ``max_rows`` full texts whose ``doc_id`` is labelled 0 or 1, and the class counts.

    The sample has ``text``, ``label`` and ``turn``, a 1-based row number in random order within each
    class. Selection, partitioning and order depend only on the ids and the seed. Null ids, other
    label values and ids with conflicting labels are ignored. If an id has several texts, the
    lexicographically smallest is used.
    """
    label = col(label_col).cast("double")
    sampled_rows = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .take(max_rows)
    )
    ids_by_class = [
        [row.doc_id for row in sampled_rows if row.label == value] for value in (0, 1)
    ]
    assignments = [
        (doc_id, value, row_number, row_number % _TRAINING_TASKS)
        for value, ids in enumerate(ids_by_class)
        for row_number, doc_id in enumerate(ids, start=1)
    ]
    assignments_df = docs.sparkSession.createDataFrame(
        assignments, "doc_id long, label int, turn int, task int"
    )
    sample_df = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(assignments_df), "doc_id")
        .groupBy(*assignments_df.columns)
        .agg(F.min("text").alias("text"))
        .repartitionById(_TRAINING_TASKS, "task")
        .sortWithinPartitions("doc_id")
    )
    return sample_df, (len(ids_by_class[0]), len(ids_by_class[1]))
