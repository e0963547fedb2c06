"""Word embeddings: training, nearest neighbour search and mean pooling into text vectors."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfmatch.functions import matrices, vectors
from shelfmatch.functions.draws import random_int
from shelfmatch.functions.memory import sliced_udf
from shelfmatch.operators import words
from shelfmatch.operators.lookup import LookupTable, broadcast_budget
from shelfmatch.operators.neighbours import nearest_neighbours
from shelfmatch.operators.plane_map import PERPLEXITY, compute_tsne_layout
from shelfmatch.operators.ranking import number_rows, top_per_group
from shelfmatch.operators.svd import FEATURE_ACCURACY, TruncatedSvd
from shelfmatch.operators.tfidf import Vocabulary
from shelfmatch.operators.vector_table import VectorTable
from shelfmatch.sources.workspace import (
    materialize,
    materialize_evenly,
    repartition_by_key,
)

CONTEXTS_PER_ROW = 4_096
PROBES_PER_PASS = 1_000

_HUBS_FROM_CELLS = 1 << 20


def learn_word_vectors(
    corpus: DataFrame,
    width: int = 256,
    window: int = 2,
    row_contexts: int = CONTEXTS_PER_ROW,
) -> DataFrame:
    """Learn a unit ``vector`` for each ``word`` in the corpus's word index, including 'UNK'.

    Word2vec with negative sampling implicitly factorises the word-context pointwise mutual
    information (PMI) matrix (Levy and Goldberg, 2014). Factorising it explicitly needs only counts
    and an SVD. Unlike MLlib's Word2Vec, this is reproducible and never holds the whole vocabulary
    in one process.

    Each context word is a matrix column. A frequent word co-occurs with most of them, so its row is
    split into blocks of about ``row_contexts`` entries, which are projected separately and summed.
    """
    corpus = materialize(corpus)
    index = materialize(words.word_index(corpus))
    counts = words.context_counts(
        words.encode(corpus, index, ["id"]), "word_nos", window
    )
    counts = materialize(counts)
    blocks = _build_ppmi_rows(counts, index, row_contexts)
    # No partitioning co-locates words that share a context, so the basis gets the full budget.
    budget = broadcast_budget(corpus.sparkSession)
    if counts.count() < _HUBS_FROM_CELLS:
        blocks = materialize_evenly(blocks, index.count(), "block")
        svd = TruncatedSvd.fit(blocks, ["block"], width, FEATURE_ACCURACY, budget)
        operands = svd.basis.supply(blocks, ["block"])
    else:
        blocks = materialize(
            blocks.withColumn("row", expr("block.part << 40 | block.word_no"))
        )
        svd, operands = TruncatedSvd.fit_around_hubs(
            blocks, width, FEATURE_ACCURACY, budget
        )
    projector = svd.projector()
    padding = ((0, 0), (0, width - svd.rank))

    @sliced_udf("array<double>")
    def project(operands: pa.Array) -> pa.Array:
        return matrices.to_vectors(np.pad(projector(operands), padding))

    @sliced_udf("array<float>")
    def to_unit_vector(sums: pa.Array, fallback_axes: pa.Array) -> pa.Array:
        points = np.zeros((len(sums), width))
        points[np.asarray(sums.is_valid())] = matrices.to_matrix(
            sums.drop_null(), width
        )
        # A word with no informative contexts has a zero vector, so assign it an arbitrary axis.
        zero_rows = np.flatnonzero(np.linalg.norm(points, axis=1) < 1e-9)
        points[zero_rows, fallback_axes.to_numpy()[zero_rows]] = 1.0
        return matrices.to_vectors(matrices.normalize_rows(points).astype(np.float32))

    def select_unit_vectors(rows: DataFrame, point: Column) -> DataFrame:
        return rows.select(
            "word", to_unit_vector(point, random_int(width, "word")).alias("vector")
        )

    sums = (
        operands.where("word IS NULL")
        .select("block.word_no", array_to_vector(project("entries")).alias("point"))
        .groupBy("word_no")
        .agg(vector_to_array(Summarizer.sum(col("point"))).alias("point"))
    )
    unsplit_df = blocks.where("word IS NOT NULL").select("block.word_no")
    remaining_df = index.join(unsplit_df.hint("merge"), "word_no", "left_anti").join(
        sums, "word_no", "left"
    )
    unsplit_vectors = select_unit_vectors(
        operands.where("word IS NOT NULL"), project("entries")
    )
    return unsplit_vectors.union(select_unit_vectors(remaining_df, col("point")))


def _build_ppmi_rows(
    counts: DataFrame, index: DataFrame, row_contexts: int
) -> DataFrame:
    """Build each word's sparse, L2-normalized positive PMI (PPMI) row, split into blocks.

    A block that holds an entire row also carries its ``word``, which avoids shuffling its vector.
    """
    totals = materialize(
        counts.groupBy("centre").agg(F.sum("n_occurrences").alias("n"))
    )
    for side in ("centre", "context"):
        counts = LookupTable.measure(
            totals.toDF(side, f"n_{side}"), side, f"n_{side}"
        ).join(counts)
    grand_total = totals.select(F.sum("n")).scalar()
    pmi = log(expr("n_occurrences / n_centre / n_context") * grand_total).alias("value")
    ppmi_df = materialize(counts.select("centre", "context", pmi).where("value > 0"))
    l2_norm = expr("sqrt(sum(value * value)) AS length")
    row_stats = materialize(
        ppmi_df.groupBy("centre").agg(F.count("*").alias("n"), l2_norm)
    )
    entry = expr("struct(context AS index, value / length AS weight)")
    part = random_int(ceil(col("n") / row_contexts), "context").alias("part")
    blocks = (
        LookupTable.measure(row_stats, "centre", usage="n")
        .join(ppmi_df)
        .groupBy(struct(col("centre").alias("word_no"), part).alias("block"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    unsplit_df = row_stats.where(col("n") <= row_contexts).selectExpr(
        "centre AS word_no"
    )
    block_key = expr("struct(word_no, 0L AS part) AS block")
    block_words = index.join(unsplit_df.hint("merge"), "word_no").select(
        block_key, "word"
    )
    return blocks.join(block_words.hint("shuffle_hash"), "block", "left")


def find_nearest_words(
    word_vectors: DataFrame, probes: DataFrame, width: int, count: int = 8
) -> DataFrame:
    """Find the exact ``count`` nearest neighbours of each probe ``word`` by cosine similarity.

    Probes are sent in batches to every partition, which returns only its top candidates. A word is
    never its own neighbour. Similarities are compared at 9 decimal places, ties are broken by word,
    and a zero vector has similarity 0 with every other vector.
    """
    vectors_df = word_vectors.select("word", "vector")
    probe_df = materialize(vectors_df.join(probes, "word", "left_semi"))
    num_batches = 1 + probe_df.count() // PROBES_PER_PASS
    batches = [
        probe_df.where(random_int(num_batches, "word") == i) for i in range(num_batches)
    ]
    return reduce(
        DataFrame.union,
        [_find_nearest_for_batch(vectors_df, batch, width, count) for batch in batches],
    )


def _find_nearest_for_batch(
    vectors_df: DataFrame, probes: DataFrame, width: int, count: int
) -> DataFrame:
    probe_table = probes.toArrow()
    probe_words = probe_table["word"].combine_chunks()
    probe_vectors = matrices.normalize_rows(
        matrices.to_matrix(probe_table["vector"], width)
    )

    def find_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("word")
            batch_vectors = matrices.normalize_rows(
                matrices.to_matrix(sorted_batch["vector"], width)
            )
            cosines = probe_vectors @ batch_vectors.T
            top_indices = np.argsort(-cosines.round(9), axis=1, kind="stable")[
                :, : count + 1
            ]
            probe_indices = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            yield pa.record_batch(
                {
                    "probe": probe_words.take(probe_indices),
                    "neighbour": sorted_batch["word"].take(top_indices.ravel()),
                    "cosine": cosines[probe_indices, top_indices.ravel()],
                }
            )

    candidates = vectors_df.mapInArrow(
        find_top_candidates, "probe string, neighbour string, cosine double"
    )
    order = [F.round("cosine", 9).desc(), "neighbour"]
    ranked_df = top_per_group(
        candidates.where("probe != neighbour"), ["probe"], order, count
    )
    return materialize(
        ranked_df.selectExpr("probe", "rank AS neighbour_no", "neighbour", "cosine")
    )


def find_approx_nearest_words(
    word_vectors: DataFrame, width: int, count: int = 8
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours by cosine for each non-zero word vector.

    Candidates come from the buckets of a locality-sensitive hashing join and then from neighbours
    of neighbours, so the number of comparisons per word barely grows with the table.
    """
    points = _normalize_word_vectors(word_vectors)
    # Between unit vectors, the squared distance is 2 - 2 * cosine.
    neighbours_df = nearest_neighbours(points, count, width, exact=False).select(
        "word", posexplode("neighbours").alias("place", "other")
    )
    id_to_word = points.selectExpr("id", "word AS neighbour")
    neighbours_df = neighbours_df.withColumn("id", col("other.id"))
    return (
        LookupTable.measure(id_to_word, "id", usage=neighbours_df)
        .join(neighbours_df)
        .withColumn("cosine", 1 - col("other.distance") ** 2 / 2)
        .selectExpr("word", "place + 1 AS neighbour_no", "neighbour", "cosine")
    )


def project_words_tsne(
    word_vectors: DataFrame, width: int, perplexity: float = PERPLEXITY
) -> DataFrame:
    """Project the normalized non-zero vectors with t-SNE, returning ``word``, ``x`` and ``y``."""
    points = _normalize_word_vectors(word_vectors)
    layout = compute_tsne_layout(
        points.selectExpr("id", "features AS vector"), width, perplexity
    )
    return points.join(layout, "id").select("word", "x", "y")


def _normalize_word_vectors(word_vectors: DataFrame) -> DataFrame:
    """Materialize non-zero vectors as unit ``features``, with the word's sort rank as ``id``."""
    nonzero_df = word_vectors.where("array_max(vector) > 0 OR array_min(vector) < 0")
    indexed_df = repartition_by_key(number_rows(nonzero_df, ["word"], name="id"))
    features = vectors.divide_by_scalar(
        col("vector"), vectors.length(col("vector"))
    ).alias("features")
    return materialize(indexed_df.select("id", "word", features))


class TextEmbedder:
    """Embeds a list of tokens as the mean of their IDF-scaled word vectors.

    Out-of-vocabulary tokens are weighted by the mean IDF. Tokens without a vector fall back to the
    'UNK' vector, or to zero if there is none.
    """

    def __init__(self, word_vectors: DataFrame, width: int, vocabulary: Vocabulary):
        self.width = width
        frequencies = vocabulary.terms.selectExpr("term AS word", "df", "idf")
        indexed_df = materialize(
            word_vectors.join(frequencies, "word", "left").select(
                "word",
                "vector",
                monotonically_increasing_id().alias("index"),
                expr(
                    f"if(word = '{words.UNKNOWN_TOKEN}', 1e18, coalesce(df, 0)) AS usage"
                ),
            )
        )
        self._table = VectorTable(indexed_df.drop("word"), width, usage="usage")
        known_words = (
            frequencies.where(~col("word").contains(" "))
            .join(indexed_df.select("word", "index"), "word", "full")
            .fillna({"df": 0})
        )
        self._known = LookupTable.measure(materialize(known_words), "word", usage="df")
        unk_row = (
            indexed_df.where(col("word") == words.UNKNOWN_TOKEN).select("index").first()
        )
        self._default_index = unk_row[0] if unk_row else -1
        self._default_idf = frequencies.agg(avg("idf")).first()[0] or 1.0

    @property
    def is_broadcast(self) -> bool:
        """Whether the vector table is broadcast.

        If so, prepared texts stay sparse and are cheaper to shuffle than their dense vectors.
        """
        return self._table.is_broadcast

    def prepare(
        self, rows: DataFrame, key: Sequence[str], text_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``key`` and each token column encoded for :meth:`mean` and :meth:`cosine`."""
        texts_df = rows.select(
            *key, posexplode(array(*text_cols)).alias("text_no", "tokens")
        )
        tokens_df = texts_df.select(
            *key, "text_no", explode_outer("tokens").alias("word")
        )
        entry = struct(
            coalesce("index", lit(self._default_index)).alias("index"),
            coalesce("idf", lit(self._default_idf)).alias("weight"),
        )
        bags_of_words = [
            sort_array(
                collect_list(
                    when(expr(f"text_no = {text_no} AND word IS NOT NULL"), entry)
                )
            ).alias(name)
            for text_no, name in enumerate(text_cols)
        ]
        prepared_df = (
            self._known.join(tokens_df, "left").groupBy(*key).agg(*bags_of_words)
        )
        return self._table.supply(prepared_df, key, list(text_cols))

    def mean(self, *text_cols: str) -> Column:
        """Return the mean vector over all tokens in the prepared columns, or zeros if empty."""
        multiply = self._table.multiplier()

        @sliced_udf("array<double>")
        def mean_vector(batch: pa.Array) -> pa.Array:
            operands = batch.flatten()
            num_tokens = sum(
                text.field("entries").value_lengths().to_numpy() for text in operands
            )
            means = sum(map(multiply, operands)) / np.maximum(num_tokens, 1)[:, None]
            return matrices.to_vectors(np.where(np.abs(means) < 1e-9, 0.0, means))

        return mean_vector(struct(*text_cols))

    def cosine(self, first: str, second: str) -> Column:
        """Return the cosine similarity of two prepared texts, or 0 if either vector is zero."""
        multiply = self._table.multiplier()

        @sliced_udf("double")
        def text_cosine(left: pa.Array, right: pa.Array) -> pa.Array:
            unit_vectors = [
                matrices.normalize_rows(multiply(side)) for side in (left, right)
            ]
            cosines = np.einsum("ij,ij->i", *unit_vectors)
            return pa.array(np.where(np.abs(cosines) < 1e-9, 0.0, cosines.round(14)))

        return text_cosine(first, second)
