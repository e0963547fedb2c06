"""Explicit table schemas, which avoid the extra input scan needed for schema inference."""

TEXT_COLUMNS = ("query", "product_title", "product_description")
CLEAN_SUFFIX = "_preprocessed"
CLEAN_COLUMNS = tuple(column + CLEAN_SUFFIX for column in TEXT_COLUMNS)
CLEAN_QUERY, CLEAN_TITLE, CLEAN_DESCRIPTION = CLEAN_COLUMNS
JUDGED_COLUMNS = ("id", *TEXT_COLUMNS, "median_relevance", "relevance_variance")

UNJUDGED_PAIRS_SCHEMA = (
    "id bigint, query string, product_title string, product_description string"
)
JUDGED_PAIRS_SCHEMA = (
    f"{UNJUDGED_PAIRS_SCHEMA}, median_relevance int, relevance_variance double"
)
CLEAN_TEXT_SCHEMA = ", ".join(f"{column} string" for column in CLEAN_COLUMNS)

# All columns that can appear in a CSV of raw, cleaned or augmented pairs.
PAIR_FILE_SCHEMA = f"{JUDGED_PAIRS_SCHEMA}, {CLEAN_TEXT_SCHEMA}, copy_no int, title_edit string, description_edit string"

TABLE_SCHEMAS = {
    "train_pairs": JUDGED_PAIRS_SCHEMA,
    "test_pairs": UNJUDGED_PAIRS_SCHEMA,
    "judgment_feed": f"feed_id bigint, {JUDGED_PAIRS_SCHEMA}, judged_at timestamp, received_at timestamp",
    "csv_records": "record_id bigint, file_name string, record string",
    "scored_pairs": (
        "id bigint, model string, fold int, query string, product_title string, "
        "median_relevance int, prediction int, p1 double, p2 double, p3 double, p4 double, "
        "d1 double, d2 double, d3 double, d4 double, scored_at timestamp"
    ),
    "pair_vectors": "id bigint, median_relevance int, features array<float>",
    "rejected_ids": "id bigint, reason string",
    "stop_words": "word string, list_name string",
    "thesaurus": "synset_id bigint, pos string, lemma string",
    "irregular_nouns": "inflected string, base string",
    "word_vectors": "word string, vector array<float>",
}

PAIR_VECTOR_DIM = 64
WORD_VECTOR_DIM = 256
