"""Repair of role order on small conversations, made up for the tests."""

import random

import pytest

from meterlake.llm.role_repair import repair_conversations

# An extra column whose name the operator uses inside.
TURNS = "conv_id long, turn long, role string, text string, row long"


def repaired(spark, rows):
    report, turns = repair_conversations(spark.createDataFrame([(*r, 0) for r in rows], TURNS))
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: (str(r.conv_id), r.position)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, texts


def test_cheapest_repairs(spark):
    report, texts = repaired(
        spark,
        [
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 3, "assistant", "Hello."),
            (2, 0, "user", "One?"),
            (2, 1, "user", "Two?"),
            (3, 0, "assistant", "Answer."),
            (4, 0, "user", "Same."),
            (4, 0, "user", "Same."),
            (4, 1, "assistant", "Cut off"),
            (4, 2, "user", "Same."),
            (5, None, "user", " \t"),
            (5, None, None, None),
            (None, 0, "user", "No id."),
            (None, 1, "assistant", "None."),
        ],
    )
    assert {i: (r.audit, r.cost) for i, r in report.items()} == {
        1: ("KKK", 0), 2: ("KR", 3), 3: ("IK", 3), 4: ("KDKD", 11), 5: ("DD", 8), None: ("KK", 0),
    }
    assert [report[i].gaps for i in (1, 4, 5)] == [1, 0, 0]
    assert tuple(report[4])[2:6] == (0, 2, 1, 1)
    assert texts == {
        1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "One?"), ("assistant", "Two?")],
        3: [("user", ""), ("assistant", "Answer.")],
        4: [("user", "Same."), ("assistant", "Cut off")],
        None: [("user", "No id."), ("assistant", "None.")],
    }


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert report.collect() == [] and turns.collect() == []


@pytest.fixture()
def scattered(spark):
    """Sorted rows stay on many tasks, however few they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_long_conversation_on_many_tasks(spark, scattered):
    rng = random.Random(5)
    rows = [(7, i // 2, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", f"Word {i}.", f"Part {i}", " "])) for i in range(900)]
    report, texts = repaired(spark, rows)
    # All rows in one piece give the same repair.
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        whole, whole_texts = repaired(spark, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert report == whole and texts == whole_texts and len(texts[7]) > 100
