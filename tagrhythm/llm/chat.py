"""Render conversations as training text verified to round-trip to the same turns. Uses only Spark built-ins.

The grammar is ``conversation = BEGIN turn*`` and ``turn = OPEN content CLOSE``, where the two control
strings identify the role and content contains no control string. Each turn is rendered, parsed back and
compared with its source. Progressively stronger escaping is applied until the two match, so ordinary
text is left unchanged and content cannot inject a turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    floor,
    get,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tagrhythm.llm.corpus import valid_utf8_text
from tagrhythm.llm.steps import n_partitions

TURNS_PER_PART = 1024

_ESCAPE = "&"


def _regex_alternation(strings: list[str]) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


def _to_char_entity(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it within a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _default_roles() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    Attributes:
        begin: Marks the start of a conversation.
        roles: The opening and closing delimiters for each role.
        other: Fallback delimiters for any other role: opening, separator after the role name, and closing.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_default_roles)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(not re.match(r"[^\w&#;]", control) for control in self.controls):
            raise ValueError(
                "a control string must start with a sign that escapes don't use"
            )
        if len(set(self._openers)) < len(self._openers):
            raise ValueError("each role needs an opening string of its own")
        if any(
            inner != outer and inner in outer
            for inner in self.controls
            for outer in self.controls
        ):
            raise ValueError("no control string may contain another")

    @property
    def _openers(self) -> list[str]:
        return [delims[0] for delims in (*self.roles.values(), self.other)]

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(delim for delims in self.roles.values() for delim in delims),
            }
        )

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def _escape_controls(self, content: Column) -> Column:
        for control in self.controls:
            content = replace(
                content, lit(control), lit(_to_char_entity(control[0]) + control[1:])
            )
        return content

    def _escape_signs(self, content: Column) -> Column:
        for char in (_ESCAPE, *self._leads):
            content = replace(content, lit(char), lit(_to_char_entity(char)))
        return content

    @property
    def escapes(self) -> list[Callable[[Column], Column]]:
        """Escaping strategies, from weakest to strongest. The last one always round-trips."""
        return [lambda content: content, self._escape_controls, self._escape_signs]

    def unescape(self, content: Column) -> Column:
        for char in (*self._leads, _ESCAPE):
            content = replace(content, lit(_to_char_entity(char)), lit(char))
        return content

    def frame(self, role: Column, escaped_role: Column) -> tuple[Column, Column]:
        """Return the opening and closing strings that wrap a turn's content."""
        opening = concat(lit(self.other[0]), escaped_role, lit(self.other[1]))
        closing = lit(self.other[2])
        for name, delims in self.roles.items():
            opening = when(role == name, delims[0]).otherwise(opening)
            closing = when(role == name, delims[1]).otherwise(closing)
        return opening, closing

    def parse_turn(self, rendered: Column) -> Column:
        """Parse a string into ``role`` and ``text``. Return null unless it is exactly one turn."""
        pattern = _regex_alternation(self.controls)

        def parse_tokens(tokens: Column) -> Column:
            delims = tokens["marks"]
            contents = tokens["contents"]
            role = when(
                delims == lit(list(self.other)), self.unescape(get(contents, 1))
            )
            for name, role_delims in self.roles.items():
                role = role.when(delims == lit(list(role_delims)), name)
            text = self.unescape(try_element_at(contents, lit(-2)))
            is_valid = (
                role.isNotNull()
                & (contents[0] == "")
                & (element_at(contents, -1) == "")
            )
            return when(is_valid, struct(role.alias("role"), text.alias("text")))

        delims = regexp_extract_all(rendered, lit(pattern), 0)
        contents = split(rendered, pattern)
        return _let(
            struct(delims.alias("marks"), contents.alias("contents")), parse_tokens
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into turns, with null for each malformed turn. Return null if its prefix is invalid."""

        def parse_segments(segments: Column) -> Column:
            turns = transform(
                F.slice(segments, 2, size(segments)),
                lambda segment: self.parse_turn(segment),
            )
            return when(segments[0] == self.begin, turns)

        return _let(
            split(formatted, f"(?={_regex_alternation(self._openers)})"), parse_segments
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped content of each span in a loss mask."""

        def extract_spans(raw: Column) -> Column:
            contents = transform(
                spans, lambda span: substring(raw, span["start"] + 1, span["length"])
            )
            return transform(
                contents, lambda content: self.unescape(content.cast("string"))
            )

        return _let(formatted.cast("binary"), extract_spans)


def _render_turn(template: ChatTemplate) -> Column:
    """Render ``role`` and ``text`` with the weakest escaping that round-trips."""
    source, attempts = struct("role", "text"), []
    for level, escape in enumerate(template.escapes):
        opening, closing = template.frame(col("role"), escape(col("role")))
        parts = {"opening": opening, "content": escape(col("text")), "closing": closing}
        rendering = struct(
            *(part.alias(name) for name, part in parts.items()),
            lit(level).alias("level"),
        )
        attempts.append(
            when(template.parse_turn(concat(*parts.values())) == source, rendering)
        )
    return coalesce(
        *attempts, raise_error("a turn does not read back under any escaping")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    A null text or role is treated as empty. Rows are ordered by ``turn`` (nulls last), then by role and text.
    Duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.

    Args:
        turns_per_part: Emit one row per range of this many turn numbers, so that a conversation of any
            length is distributed across tasks. If unset, ``part`` is 0 and a conversation must fit in one row.

    Returns:
        ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` (``start`` and ``length``, in UTF-8 bytes,
        of the content of each ``trained_roles`` turn) and ``n_escaped``, the number of turns that needed escaping.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    text_columns = (valid_utf8_text(name).alias(name) for name in ("role", "text"))
    cleaned = turns.select("conv_id", "turn", *text_columns, part.alias("part"))
    # Render after the shuffle so that only one copy of each text is shuffled.
    rendered = cleaned.repartition("conv_id", "part").select(
        "*", inline(array(_render_turn(template)))
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_text = concat("opening", "content", "closing")
    length = octet_length("content")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    end = len(template.begin.encode()) + F.sum(octet_length(turn_text)).over(
        cumulative_window
    )
    span = struct(
        (end - octet_length("closing") - length).cast("int").alias("start"),
        length.alias("length"),
    )
    with_spans = rendered.select(
        "conv_id",
        "part",
        "role",
        "level",
        turn_text.alias("written"),
        span.alias("span"),
    )
    sorted_turns = sort_array(collect_list(struct("span", "written")))["written"]
    return with_spans.groupBy("conv_id", "part").agg(
        concat(lit(template.begin), array_join(sorted_turns, "")).alias("formatted"),
        sort_array(
            collect_list(when(col("role").isin(*trained_roles), col("span")))
        ).alias("loss_spans"),
        count_if(col("level") > 0).alias("n_escaped"),
    )


def split_longest_conversations(
    turns: DataFrame, max_turns: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split ``turns`` into the longest conversations over ``max_turns`` (best formatted in parts) and the rest.

    The number of conversations split off is capped at the partition count. This bounds the broadcast size,
    and any conversation left out by the cap has less than one partition's share of the rows.
    """
    sizes = (
        turns.groupBy(col("conv_id").alias("id"))
        .count()
        .where(col("count") > max_turns)
    )
    ids = (
        sizes.orderBy(desc("count"), "id")
        .limit(n_partitions(turns))
        .select("id")
        .toArrow()
    )
    longest = broadcast(turns.sparkSession.createDataFrame(ids))
    is_long = turns["conv_id"].eqNullSafe(longest["id"])
    return turns.join(longest, is_long, "left_semi"), turns.join(
        longest, is_long, "left_anti"
    )
