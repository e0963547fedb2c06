"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from shelfmatch.cli import jobs
from shelfmatch.operators.ranking import top_per_group
from shelfmatch.sources import tables


@pytest.fixture
def plan_of(spark, tiny, capsys, monkeypatch):
    """Return a function that explains a job's last step as if inputs were large enough to split."""
    monkeypatch.setattr(tables, "SMALLEST_SPLIT", 0)

    def explain(name: str) -> str:
        jobs()[name](spark, tiny.path).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("strip_patterns", 0, 0),
        ("clean_pairs_stem_first", 0, len(["train", "test"])),
        ("random_insertion", 1, 0),
        ("augment_queries", 1, 0),
        ("soft_vote", 1, 0),
        ("stem_vocabulary", 3, 0),
        ("roc_curves", 0, 0),
    ],
)
def test_shuffle_and_python_udf_node_counts(plan_of, name, shuffles, python_steps):
    plan = plan_of(name)
    assert nodes(plan).count("Exchange") == shuffles
    assert nodes(plan).count("ArrowEvalPython") == python_steps
    assert not {"BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"} & {
        *nodes(plan)
    }


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(99).selectExpr("id", "id % 3 AS key"), ["key"], ["id"], 5
    ).explain()
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", capsys.readouterr().out, re.DOTALL
    )
