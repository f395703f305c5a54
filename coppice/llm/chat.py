"""Chat formatting by prefix-target expansion: one training example per assistant reply.

Each example is the conversation up to and including one reply, with the loss computed only on that reply. Every reply
is therefore trained on exactly once, with the same context the model would have at inference time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import map_rows
from coppice.llm.frames import column, join_side, text_or_empty

ASSISTANT = "assistant"
EXAMPLE_COLUMNS = "conv_id long, example_no int, n_turns int, text string, loss_start long, loss_end long, is_last boolean"
# Output size is quadratic in the number of turns, so long conversations are salted across tasks. Each salt value
# ("lane") produces at most this many examples.
TURNS_PER_LANE = 128


class ChatTemplate:
    """Turn delimiters, with reversible escaping for text that contains them.

    `turns` maps each known role to its opening and closing delimiters. Any other role is written between the first two
    delimiters of `other`, and the third closes its turn. The first character of a delimiter must not occur inside any
    delimiter. A delimiter in the text is escaped by inserting a backslash after its first character, in addition to
    any backslashes already there. All other text is unchanged.
    """

    def __init__(
        self,
        begin: str,
        turns: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.begin = begin
        self._turns = dict(turns)
        self._other = other
        self.marks = sorted(
            {begin, *other, *(delim for pair in turns.values() for delim in pair)}
            - {""}
        )
        self._role_closed_by = {closing: role for role, (_, closing) in turns.items()}
        first_chars = {delim[0] for delim in self.marks}
        overlaps = any(
            first_chars & set(delim[1:])
            or sum(d.startswith(delim) for d in self.marks) > 1
            for delim in self.marks
        )
        if (
            overlaps
            or any(len(d) < 2 for d in self.marks)
            or len({*self._role_closed_by, *other}) < len(turns) + 3
        ):
            raise ValueError(
                "Marks must be longer than one character, must not overlap, and must close one role each."
            )
        self._mark = re.compile(f"({'|'.join(map(re.escape, self.marks))})")
        self._to_escape = re.compile(
            "|".join(rf"{re.escape(d[0])}(?=\\*{re.escape(d[1:])})" for d in self.marks)
        )
        self._escaped = re.compile(
            "|".join(
                rf"{re.escape(d[0])}\\(?=\\*{re.escape(d[1:])})" for d in self.marks
            )
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return (
            self._escaped.sub(lambda match: match[0][0], text) if "\\" in text else text
        )

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as (opening delimiter, escaped text, closing delimiter)."""
        if role in self._turns:
            opening, closing = self._turns[role]
            return opening, self.escape(text), closing
        return (
            self._other[0] + self.escape(role) + self._other[1],
            self.escape(text),
            self._other[2],
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        parts = self._mark.split(formatted)
        custom_role = ""
        for text, delim in zip(parts[::2], parts[1::2]):
            if delim == self._other[1]:
                custom_role = self.unescape(text)
            elif delim == self._other[2] or delim in self._role_closed_by:
                yield self._role_closed_by.get(delim, custom_role), self.unescape(text)


INSTRUCT = ChatTemplate(
    begin="<s>",
    turns={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        ASSISTANT: ("", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
CHATML = ChatTemplate(
    begin="", turns={}, other=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    train_on_closing: bool = False,
    keep_unanswered: bool = False,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one example per reply, with `conv_id`, a zero-based `example_no`, `n_turns`, `text` and `is_last`.

    The loss mask spans code points [`loss_start`, `loss_end`): the reply, plus its closing delimiter if
    `train_on_closing` is set. With `keep_unanswered`, a conversation that does not end in a reply gets an extra example
    with all its turns and an empty mask, so no turns are dropped.

    Turns are sorted by turn number (nulls last), then role, then text. Duplicate rows are kept as repeated turns.
    A null role or text is treated as empty. Rows with a null conversation ID are dropped, and empty input produces
    no examples. Nothing is truncated: each task builds one example at a time, and a long conversation's examples are
    distributed across tasks.
    """
    valid_turns = turns.select(
        column(id_col).cast("long").alias("conv_id"),
        column(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    ).filter("conv_id IS NOT NULL")
    lane_counts = (
        valid_turns.groupBy("conv_id")
        .agg(F.ceil(F.count("*") / TURNS_PER_LANE).alias("lanes"))
        .filter("lanes > 1")
    )
    salted_df = valid_turns.join(join_side(lane_counts), "conv_id", "left").fillna(
        {"lanes": 1}
    )
    salted_df = salted_df.withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    ).repartition("conv_id", "lane")
    sorted_df = salted_df.sortWithinPartitions(
        "conv_id", "lane", F.asc_nulls_last("turn"), "role", "text"
    )

    def expand_partition(sorted_turns):
        for (conv_id, lane, num_lanes), group in groupby(
            sorted_turns, itemgetter(0, 1, 2)
        ):
            targets = _iter_reply_targets(
                (row[3:] for row in group), template, train_on_closing, keep_unanswered
            )
            for example_no, (rendered, n_turns, *mask_and_is_last) in enumerate(
                targets
            ):
                if example_no % num_lanes == lane:
                    yield conv_id, example_no, n_turns, template.begin + "".join(
                        rendered[:n_turns]
                    ), *mask_and_is_last

    utf8_cols = (F.make_valid_utf8(name) for name in ("role", "text"))
    return map_rows(
        sorted_df.select("conv_id", "lane", "lanes", *utf8_cols),
        expand_partition,
        EXAMPLE_COLUMNS,
    )


def _iter_reply_targets(
    turns: Iterator[tuple[str, str]],
    template: ChatTemplate,
    train_on_closing: bool,
    keep_unanswered: bool,
) -> Iterator[tuple[list[str], int, int, int, bool]]:
    """Yield (turns rendered so far, n_turns, loss_start, loss_end, is_last) for each reply.

    The list of rendered turns is shared between results, so skipping an example from another lane costs nothing.
    """
    rendered = []
    length = len(template.begin)
    pending_target = None
    for role, text in turns:
        opening, escaped, closing = template.render(role, text)
        rendered.append(opening + escaped + closing)
        start = length + len(opening)
        length = length + len(rendered[-1])
        if role == ASSISTANT:
            if pending_target:
                yield rendered, *pending_target, False
            pending_target = (
                len(rendered),
                start,
                length if train_on_closing else start + len(escaped),
            )

    emit_unanswered = keep_unanswered and (
        not pending_target or pending_target[0] < len(rendered)
    )
    if pending_target:
        yield rendered, *pending_target, not emit_unanswered
    if emit_unanswered:
        yield rendered, len(rendered), length, length, True
