"""Chat formatting: render one training text per conversation, along with its loss spans."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_agg,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    floor,
    inline,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from feedtide.llm.expressions import collection_literal, let, coalesce_empty
from feedtide.llm.rows import with_struct_fields

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# This format ensures control tokens cannot overlap or form at the boundary of a text and a token.
_CONTROL_TOKEN_PATTERN = re.compile(r"[\[<][^\[\]<>\\]+[\]>]")
_RENDER_STATE_TYPE = """struct<
    role: string, length: long, parts: array<string>,
    spans: array<struct<start: long, length: long>>
>"""
# Extracting n spans takes (n + 1) / 2 passes over a text, or sqrt(n) + 1 plus a copy in blocks.
_SMALL_SPAN_COUNT = 8


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format, each in square or angle brackets.

    ``roles`` gives what opens and closes a role's message. Any other role is written out between
    the first two of ``other_role``, and closed by the third. ``separator`` stands between the
    turns that were merged into one message.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    separator: str = "[MORE]"

    def __post_init__(self) -> None:
        for token in self.controls:
            if not _CONTROL_TOKEN_PATTERN.fullmatch(token):
                raise ValueError(
                    f"a control string must look like [NAME] or <name>, not {token}"
                )

    @property
    def controls(self) -> list[str]:
        """Every control string."""
        role_markers = [marker for markers in self.roles.values() for marker in markers]
        return [self.begin, *role_markers, *self.other_role, self.separator]

    def escape(self, text: Column) -> Column:
        """Put a backslash after the bracket of each control string, also of escaped ones."""
        return _guarded_regexp_replace(
            text, self._after_brackets(""), r"$1\\", signs=["[", "<"]
        )

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return _guarded_regexp_replace(
            text, self._after_brackets(r"\\"), "$1", signs=["\\"]
        )

    def opening(self, role: Column) -> Column:
        """Return the opening marker for a message from ``role``."""
        fallback = concat(
            lit(self.other_role[0]), self.escape(role), lit(self.other_role[1])
        )
        return coalesce(self._markers(role)[0], fallback)

    def closing(self, role: Column) -> Column:
        """Return the closing marker for a message from ``role``."""
        return coalesce(self._markers(role)[1], lit(self.other_role[2]))

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted text back into an array of turns with ``role`` and ``text``."""
        role_by_opening = {opening: role for role, (opening, _) in self.roles.items()}
        closings = [
            *(closing for _, closing in self.roles.values()),
            self.other_role[2],
        ]
        other_role_pattern = "{}(.*?){}".format(*map(re.escape, self.other_role[:2]))
        # Closing markers start with a bracket. The possessive loop uses no stack on long bodies.
        body_pattern = rf"(?:[^\[<]+|(?!{_build_alternation(closings)}).)*+"
        message_pattern = lit(
            f"(?s)({_build_alternation(role_by_opening)}|{other_role_pattern})({body_pattern})(?:{_build_alternation(closings)})"
        )

        def parse_message(opening: Column, body: Column) -> Column:
            known_role = try_element_at(
                collection_literal(role_by_opening, "map<string, string>"), opening
            )
            role = coalesce(
                known_role,
                self.unescape(regexp_extract(opening, f"(?s){other_role_pattern}", 1)),
            )
            return transform(
                split(body, re.escape(self.separator)),
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        openings, bodies = (
            regexp_extract_all(formatted, message_pattern, group) for group in (1, 3)
        )
        return flatten(zip_with(openings, bodies, parse_message))

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the substrings that ``spans`` cover in a formatted text.

        ``substr`` scans code points from the start of the string, so long span lists are processed
        in blocks of about sqrt(n) spans, each using only the excerpt that the block covers.
        """
        block_size = ceil(sqrt(size(spans))).cast("int")

        def extract_substrings(
            text: Column, offset: Column | int, text_spans: Column
        ) -> Column:
            return transform(
                text_spans,
                lambda s: self.unescape(
                    text.substr(s["start"] - offset + 1, s["length"])
                ),
            )

        def extract_block(block_spans: Column) -> Column:
            start = array_min(block_spans["start"])
            end = array_max(transform(block_spans, lambda s: s["start"] + s["length"]))
            return let(
                formatted.substr(start + 1, end - start),
                lambda text: extract_substrings(text, start, block_spans),
            )

        block_starts = sequence(lit(1), size(spans), block_size)
        blocks = transform(
            block_starts,
            lambda block_start: let(
                F.slice(spans, block_start, block_size), extract_block
            ),
        )
        # A negative start is relative to the end of the full text, so it cannot use an excerpt.
        use_blocks = (size(spans) > _SMALL_SPAN_COUNT) & (
            array_min(spans["start"]) >= 0
        )
        return when(use_blocks, flatten(blocks)).otherwise(
            extract_substrings(formatted, 0, spans)
        )

    def _markers(self, role: Column) -> Column:
        return try_element_at(
            collection_literal(dict(self.roles), "map<string, array<string>>"), role
        )

    def _after_brackets(self, escape_pattern: str) -> str:
        """Build a regex that matches the bracket first (group 1), so other characters fail fast."""
        alternatives = "|".join(
            rf"(?<={re.escape(token[0])}){escape_pattern}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return rf"([\[<])(?:{alternatives})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = 4096,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, the formatted ``text`` and its ``loss_spans``: the zero-based
    ``start`` and the ``length``, in code points, of each text from ``trained_roles``. Consecutive
    turns with the same role are merged into one message; ``template.turns`` can still recover them.

    Conversations are split at every multiple of ``turns_per_part`` in ``turn`` to distribute very
    long ones across tasks. With ``None``, each becomes a single text (part 0) regardless of length.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_number = col("turn")
    turn = struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number,
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    part = (
        floor(turn_number / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    projected_df = turns.select("conv_id", part.alias("part"), turn.alias("turn"))
    sorted_turns = sort_array(array_agg("turn")).alias("turns")
    grouped_df = projected_df.groupBy("conv_id", "part").agg(sorted_turns)
    return with_struct_fields(
        grouped_df, _render_turns(col("turns"), template, trained_roles)
    ).drop("turns")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of the training input using only the output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, both followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.
    """
    text = col("text")

    def build_digests(turns: Column, loss_text: Column) -> Column:
        lines = transform(
            turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            sha2(concat_ws("", lines), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.length(text).cast("long").alias("formatted_chars"),
        )

    loss_text_expr = concat_ws("", template.texts_under(text, col("loss_spans")))
    digests = let(
        template.turns(text),
        lambda turns: let(
            loss_text_expr, lambda loss_text: build_digests(turns, loss_text)
        ),
    )
    return formatted_df.select("conv_id", inline(array(digests)))


def _render_turns(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Aggregate sorted turns into a formatted text and its loss spans.

    Each append copies the array, so the n turns are aggregated in blocks of about sqrt(n).
    """
    initial_state = collection_literal(
        {"role": None, "length": 0, "parts": [], "spans": []}, _RENDER_STATE_TYPE
    )
    block_size = ceil(sqrt(size(turns))).cast("int")

    def add_turn(state: Column, turn: Column) -> Column:
        prev_role, role = state["role"], turn["role"]
        prefix = when(prev_role.isNull(), template.begin).otherwise(
            template.closing(prev_role)
        )
        message_boundary = concat(prefix, template.opening(role))
        marker = when(prev_role == role, template.separator).otherwise(message_boundary)

        def append_parts(parts: Column) -> Column:
            start = state["length"] + F.length(parts[0])
            length = F.length(parts[1]).cast("long")
            span = struct(start.alias("start"), length.alias("length"))
            spans = F.filter(array(span), lambda _: role.isin(list(trained_roles)))
            return _append_to_state(state, role, start + length, parts, spans)

        return let(array(marker, template.escape(turn["text"])), append_parts)

    def add_block(state: Column, block_start: Column) -> Column:
        return aggregate(
            F.slice(turns, block_start, block_size),
            state.withField("parts", initial_state["parts"]).withField(
                "spans", initial_state["spans"]
            ),
            add_turn,
            lambda block: _append_to_state(
                state, block["role"], block["length"], block["parts"], block["spans"]
            ),
        )

    def finalize(state: Column) -> Column:
        text = concat_ws("", state["parts"], template.closing(state["role"]))
        return struct(text.alias("text"), state["spans"].alias("loss_spans"))

    return aggregate(
        sequence(lit(1), size(turns), block_size), initial_state, add_block, finalize
    )


def _append_to_state(
    state: Column, role: Column, length: Column, parts: Column, spans: Column
) -> Column:
    return struct(
        role.alias("role"),
        length.alias("length"),
        concat(state["parts"], parts).alias("parts"),
        concat(state["spans"], spans).alias("spans"),
    )


def _guarded_regexp_replace(
    text: Column, pattern: str, replacement: str, signs: Sequence[str]
) -> Column:
    """Apply ``regexp_replace`` for a ``pattern`` that requires one of the substrings in ``signs``.

    The regex is skipped for text containing none of them, unless it has invalid UTF-8 to replace.
    """

    def replace_if_needed(value: Column) -> Column:
        may_change = reduce(or_, map(value.contains, signs)) | ~is_valid_utf8(value)
        return when(may_change, regexp_replace(value, pattern, replacement)).otherwise(
            value
        )

    return let(text, replace_if_needed)


def _build_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings)) or "(?!)"
