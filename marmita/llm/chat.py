"""Render conversations as training text, in segments that say whether the loss is computed on them.

A template declares how each role is marked, which roles are learnt, and the finite-state machine that
turns must follow. Control strings inside a text are escaped, so that no text can pose as another turn and
the original can always be read back. Formatting uses built-in expressions only.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    regexp_replace,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from marmita.functions.columns import ColumnOrName
from marmita.llm.corpus import null_to_empty
from marmita.operators.joins import lookup
from marmita.operators.ordered import with_position
from marmita.workspace import materialize

TURNS_PER_CHUNK = 4096

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MAX_TURN = 2**63 - 1
_TURN_ORDER = ["turn", "role", "text"]


class RoleFormat(NamedTuple):
    """The markers around a role's text, the roles that may speak next, and what the model learns to write."""

    opening: str
    closing: str
    followed_by: Collection[str]
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The state of the machine is the role that spoke last, so after a wrong turn it goes on from that role.

    A conversation starts with one of ``first_roles`` and is complete after one of ``last_roles``. A role
    that is not declared is out of order, and is written by name between the first two of ``other_markers``.
    """

    roles: Mapping[str, RoleFormat]
    first_roles: Collection[str]
    last_roles: Collection[str]
    begin: str = "<s>"
    other_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        named = {*self.first_roles, *self.last_roles}.union(
            *(role.followed_by for role in self.roles.values())
        )
        if not named <= self.roles.keys():
            raise ValueError(
                f"These roles have no format: {sorted(named - self.roles.keys())}"
            )
        openings = [
            self.begin,
            self.other_markers[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for marker in self.markers:
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(f"The marker {marker!r} cannot be escaped")
            if any(_can_overlap(marker, other) for other in self.markers):
                raise ValueError(
                    f"The marker {marker!r} can overlap another, so turns could not be read back"
                )

    @cached_property
    def markers(self) -> list[str]:
        around_roles = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other_markers, *around_roles})

    def escape(self, text: ColumnOrName) -> Column:
        """Put a backslash after each backslash, and after the first character of each marker."""
        starts = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Read the role and the original text of each turn back from one or more whole formatted turns."""
        role_of = {role.opening: name for name, role in self.roles.items()}
        pieces = self._any_marker.split(formatted)
        turns = []
        for at in range(1, len(pieces), 2):
            if pieces[at] in role_of:
                turns.append((role_of[pieces[at]], self.unescape(pieces[at + 1])))
            elif pieces[at] == self.other_markers[0]:
                turns.append(
                    (self.unescape(pieces[at + 1]), self.unescape(pieces[at + 3]))
                )
        return turns

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})")


def _can_overlap(marker: str, other: str) -> bool:
    tails = (marker[start:] for start in range(marker == other, len(marker)))
    return any(tail.startswith(other) or other.startswith(tail) for tail in tails)


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYSTEM]", "[/SYSTEM]", followed_by=["user"]),
        "user": RoleFormat("[INST]", "[/INST]", followed_by=["assistant"]),
        "assistant": RoleFormat(
            "[ANSWER]", "</s>", followed_by=["user", "tool"], learn_text=True
        ),
        "tool": RoleFormat("[TOOL]", "[/TOOL]", followed_by=["assistant", "tool"]),
    },
    first_roles=["system", "user"],
    last_roles=["assistant"],
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns, for each, ``conv_id``, its ``position`` from 0, ``role``, whether it comes ``in_order``, and its
    ``segments`` of ``text`` and ``loss``. A conversation's text is its segments by position. Wrong turns are
    flagged, not dropped. A null text or role is empty; a null turn comes last; rows with one turn number,
    repeated ones too, are ordered by role and text; and rows without a ``conv_id`` are one conversation.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn")
    spoken = turns.select(struct("conv_id").alias("conversation"), turn, role, text)
    return _with_state(_assign_chunks(spoken, turns_per_stretch)).select(
        "conversation.conv_id",
        "position",
        "role",
        _is_valid_transition(template).alias("in_order"),
        _segments(template).alias("segments"),
    )


def validate(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """For each conversation in the result of :func:`format_turns`, whether the machine accepts it.

    Returns ``conv_id``, ``n_turns``, the position of the ``first_error`` or null, and ``valid``, which also
    requires that the conversation is complete.
    """
    first_error = F.min(when(~col("in_order"), col("position")))
    is_complete = max_by(col("role").isin(*template.last_roles), "position")
    return formatted.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        first_error.alias("first_error"),
        (first_error.isNull() & is_complete).alias("valid"),
    )


def _assign_chunks(turns: DataFrame, size: int) -> DataFrame:
    """Add a ``stretch`` that rises along a conversation and has at most ``size`` rows, so that a huge one is split.

    A stretch is a range of turn numbers. Where numbers repeat so often that a range has too many rows, these
    are ranked by a distributed sort and cut by their rank.
    """
    numbers = expr(f"turn DIV {size:d}").alias("numbers")
    ranged = turns.withColumn("range", xxhash64("conversation", numbers))
    crowded = materialize(
        ranged.groupBy("range").count().filter(col("count") > size).select("range"),
        "crowded",
    )

    def cut(rows: DataFrame, part: Column) -> DataFrame:
        return rows.select(
            *turns.columns,
            struct(numbers, part.cast("long").alias("part")).alias("stretch"),
        )

    if crowded.isEmpty():
        return cut(turns, lit(0))
    sparse, dense = (
        lookup(ranged, crowded, "range", how) for how in ("left_anti", "left_semi")
    )
    ranked = with_position(dense, ["conversation", *_TURN_ORDER]).rows
    return cut(sparse, lit(0)).union(cut(ranked, expr(f"position DIV {size:d}")))


def _with_state(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, and as ``state`` the role before it.

    Each stretch is sorted by itself. What it inherits comes from one summary row for each earlier stretch.
    """
    keys = ["conversation", "stretch"]
    stretches = turns.groupBy(*keys).agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    earlier = Window.partitionBy("conversation").orderBy("stretch")
    inherited = stretches.select(
        *keys,
        (F.sum("size").over(earlier) - col("size")).alias("turns_before"),
        lag("last.role").over(earlier).alias("state_before"),
    )
    in_order = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    return turns.join(inherited.filter("turns_before > 0"), keys, "left").withColumns(
        {
            "position": zeroifnull("turns_before") + row_number().over(in_order) - 1,
            "state": coalesce(lag("role").over(in_order), "state_before"),
        }
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    allowed = when(isnull("state"), col("role").isin(*template.first_roles))
    for name, role in template.roles.items():
        allowed = allowed.when(
            col("state") == name, col("role").isin(*role.followed_by)
        )
    return allowed.otherwise(False)


def _segments(template: ChatTemplate) -> Column:
    def by_role(field: str, other: object) -> Column:
        pairs = (
            lit(item)
            for name, role in template.roles.items()
            for item in (name, getattr(role, field))
        )
        return coalesce(try_element_at(create_map(*pairs), "role"), lit(other))

    def segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    before_name, after_name, other_closing = template.other_markers
    other_opening = concat(lit(before_name), template.escape("role"), lit(after_name))
    begin = when(col("position") == 0, template.begin).otherwise("")
    return array(
        segment(concat(begin, by_role("opening", other_opening)), lit(False)),
        segment(template.escape("text"), by_role("learn_text", False)),
        segment(by_role("closing", other_closing), by_role("learn_closing", False)),
    )
