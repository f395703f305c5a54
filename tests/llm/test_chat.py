"""Round-trip tests for prefix-target expansion. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.llm import chat
from coppice.llm.chat import CHATML, INSTRUCT, ChatTemplate, expand_replies
from coppice.runtime import create_local_df
from tests.llm.helpers import LONG_TEXT, with_conflicting_columns

TEXT_FRAGMENTS = [
    *INSTRUCT.marks,
    *CHATML.marks,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "a",
    "\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(template, turns):
    formatted = template.begin + "".join(
        part for turn in turns for part in template.render(*turn)
    )
    assert list(template.parse(formatted)) == turns
    assert not any(
        delimiter in template.escape(text)
        for _, text in turns
        for delimiter in template.marks
    )


def test_rejects_ambiguous_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate(
            "",
            {"user": ("<u>", "<end>"), "assistant": ("<a>", "<end>")},
            ("<r>", "</r>", "</t>"),
        )


def test_expands_each_reply_with_preceding_turns(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 🙂"),
        ("assistant", "a</s>"),
        ("user", "Why?"),
        ("assistant", "So"),
    ]
    turns = make_turns_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    first_text = (
        r"<s>[SYSTEM_PROMPT]Be brief[/SYSTEM_PROMPT][INST]Hi 🙂[/INST]a<\/s></s>"
    )
    examples = sorted(expand_replies(turns).collect())
    assert [
        (row.text, row.text[row.loss_start : row.loss_end], row.n_turns, row.is_last)
        for row in examples
    ] == [
        (first_text, r"a<\/s>", 3, False),
        (f"{first_text}[INST]Why?[/INST]So</s>", "So", 5, True),
    ]
    last_example = max(expand_replies(turns, CHATML, train_on_closing=True).collect())
    assert (
        last_example.text[last_example.loss_start : last_example.loss_end]
        == "So<|im_end|>"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", LONG_TEXT)] * 2
    rows += [(2, 0, "tool", "x"), (3, 0, "assistant", None), (None, 0, "user", "")]
    turns = with_conflicting_columns(make_turns_df(spark, rows))
    examples = sorted(expand_replies(turns, keep_unanswered=True).collect())
    masks = [
        (row.conv_id, row.n_turns, row.loss_end - row.loss_start) for row in examples
    ]
    assert masks == [
        (1, 4, len(LONG_TEXT)),
        (1, 5, len(LONG_TEXT)),
        (1, 6, 0),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert [list(INSTRUCT.parse(row.text)) for row in examples if row.is_last] == [
        [
            ("", ""),
            ("user", "a"),
            ("user", "b"),
            ("assistant", LONG_TEXT),
            ("assistant", LONG_TEXT),
            ("user", "late"),
        ],
        [("tool", "x")],
        [("assistant", "")],
    ]
    assert sorted(expand_replies(turns).select("conv_id", "is_last").collect()) == [
        (1, False),
        (1, True),
        (3, True),
    ]
    assert expand_replies(make_turns_df(spark, [])).collect() == []


def test_splits_long_conversation_across_partitions(spark, monkeypatch, many_slices):
    turns = make_turns_df(
        spark, [(1, i, ["user", "assistant"][i % 2], f"t{i}") for i in range(100)]
    )
    expected = sorted(expand_replies(turns).collect())
    monkeypatch.setattr(chat, "TURNS_PER_LANE", 10)
    examples = sorted(
        expand_replies(turns).withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(expected) == 50 and [row[:-1] for row in examples] == expected
    assert len({row.task for row in examples}) > 2
