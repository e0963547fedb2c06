"""Tests that term frequencies are computed within each document's row."""

from shelfmatch.operators import tfidf


def test_term_frequencies_are_computed_without_aggregation(spark, monkeypatch, capsys):
    materialized_dfs = []
    monkeypatch.setattr(
        tfidf, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    texts = [(1, "b a B c b a"), (2, None), (3, " - "), (4, "c")]
    weights_df = tfidf.plain_tfidf(
        spark.createDataFrame(texts, "id long, text string"), "text"
    )
    counts = sorted(weights_df.select("id", "word", "tf", "df").collect())
    assert counts == [(1, "a", 2, 1), (1, "b", 3, 1), (1, "c", 1, 2), (4, "c", 1, 2)]
    assert dict(weights_df.dtypes)["tf"] == "bigint"
    materialized_dfs[0].explain()
    assert "Aggregate" not in capsys.readouterr().out
