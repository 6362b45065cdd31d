"""Render conversations as training text that parses back losslessly to the original turns.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

Neither role nor text may contain ``<|``, the prefix of every control token, and a role may not
contain a newline. The parser unescapes ``&lt;|``, ``&#10;`` and ``&amp;`` to ``<|``, a newline and
``&``.

Each turn is rendered, parsed and compared with its source, and its escape level is raised until it
round-trips. Ordinary text, including ampersands, is therefore left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from reelwise.functions.once import bound, evaluate_once
from reelwise.operators.joins import broadcast_if_small, filter_by_keys, skew_join
from reelwise.operators.ordering import number_rows_per_group
from reelwise.workspace import checkpointed

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TURNS_PER_PART = 1024
# Escape levels: none, control sequences only, or ampersands first as well (always round-trips).
VERBATIM, CONTROLS_ESCAPED, ALL_ESCAPED = range(3)

# All quantifiers are possessive to prevent backtracking.
_TURN_PATTERN = (
    r"<\|im_start\|>((?:[^<\n]++|<(?!\|))*+)\n((?:[^<]++|<(?!\|))*+)<\|im_end\|>\n"
)
_AMPERSAND, _CONTROL, _LINE_BREAK = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")
_PART_KEY = ["conv_id", "part", "parts"]
_BLOCK_CHARS = 512


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows into one row per conversation.

    Returns ``conv_id``, the rendered ``text``, ``loss_spans`` (code point offsets of the text of
    ``loss_roles`` turns), ``n_escaped`` (number of escaped turns) and ``round_trips`` (whether the
    full text parses back to its source).

    Conversations longer than ``max_turns`` are split across rows, so no conversation has to fit in
    a single task. ``part`` numbers those rows from 1 to ``parts``.

    A null role or text is treated as empty. A null ``turn`` sorts last, and ties are broken by role
    and text. Duplicate rows are all rendered, and rows with a null id form one conversation. Other
    columns are ignored.
    """
    role = col("role")
    text = col("text")
    level = col("level")
    order_by = [asc_nulls_last("turn"), role, text]
    df = turns.select("conv_id", "turn", role, text).fillna("", ["role", "text"])
    df = _assign_parts(df, order_by, max_turns)
    df = df.withColumn("level", evaluate_once(_min_escape_level(role, text)))

    running_window = Window.partitionBy(*_PART_KEY).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(F.length(_render_turn(role, text, level))).over(running_window) - len(
        TURN_END
    )
    conversations = (
        df.withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            sort_array(collect_list(struct("end", role, text, level))).alias("turns"),
            count_if(level != VERBATIM).alias("n_escaped"),
        )
    )

    def get_text_span(turn: Column) -> Column:
        start = turn.end - F.length(_escape(turn.text, turn.level, _CONTROL))
        return struct(start.alias("start"), turn.end.alias("end"))

    rendered = transform(
        "turns", lambda turn: _render_turn(turn.role, turn.text, turn.level)
    )
    loss_turns = F.filter("turns", lambda turn: turn.role.isin(list(loss_roles)))
    source_turns = transform("turns", lambda turn: _turn_struct(turn.role, turn.text))
    return conversations.withColumn(
        "text", evaluate_once(array_join(rendered, ""))
    ).select(
        *_PART_KEY,
        "text",
        transform(loss_turns, get_text_span).alias("loss_spans"),
        "n_escaped",
        parse_turns(text).eqNullSafe(source_turns).alias("round_trips"),
    )


def parse_turns(rendered: Column) -> Column:
    """Parse a rendered conversation into (``role``, ``text``) turns, or null if it is malformed."""
    roles, texts = (
        regexp_extract_all(rendered, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    turns = zip_with(
        roles, texts, lambda role, text: _turn_struct(unescape(role), unescape(text))
    )
    return when(regexp_replace(rendered, _TURN_PATTERN, "") == "", turns)


def extract_span_texts(rendered: Column, spans: Column) -> Column:
    """Return the unescaped text of each span."""

    # Seeking to a code point scans from the start of the string, so start from the span's block.
    def extract(span: Column, blocks: Column) -> Column:
        first, last = (
            floor(pos / _BLOCK_CHARS).cast("int") for pos in (span.start, span.end)
        )
        block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        start = span.start % _BLOCK_CHARS + 1
        length = span.end - span.start
        return unescape(substring(block_text, start.cast("int"), length.cast("int")))

    blocks_expr = regexp_extract_all(rendered, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return bound(
        blocks_expr, lambda blocks: transform(spans, lambda span: extract(span, blocks))
    )


def unescape(content: Column) -> Column:
    """Reverse the escaping applied to a role or text during rendering."""
    for plain, escaped in (_CONTROL, _LINE_BREAK, _AMPERSAND):
        content = replace(content, lit(escaped), lit(plain))
    return content


def _assign_parts(
    turns: DataFrame, order_by: list[Column], max_turns: int
) -> DataFrame:
    """Add ``part`` and ``parts``. Only conversations over ``max_turns`` need row numbering."""
    # Wrap the id in a struct to get a null-safe join key.
    keyed = turns.withColumn("key", struct("conv_id"))
    long_convs = checkpointed(
        keyed.groupBy("key").count().filter(col("count") > max_turns)
    )
    unsplit = keyed.selectExpr("*", "1L AS part", "1L AS parts")
    if long_convs.isEmpty():
        return unsplit
    numbered = number_rows_per_group(
        filter_by_keys(keyed, long_convs, ["key"]), ["key"], order_by
    )
    part, parts = (ceil(col(name) / max_turns) for name in ("position", "total"))
    split = numbered.select(*keyed.columns, part.alias("part"), parts.alias("parts"))
    return skew_join(
        unsplit, broadcast_if_small(long_convs), ["key"], "left_anti"
    ).unionByName(split)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape(content: Column, level: Column, *controls: tuple[str, str]) -> Column:
    rules = [
        (_AMPERSAND, ALL_ESCAPED),
        *((control, CONTROLS_ESCAPED) for control in controls),
    ]
    for (plain, escaped), min_level in rules:
        replacement = when(level >= min_level, escaped).otherwise(plain)
        content = replace(content, lit(plain), replacement)
    return content


def _render_turn(role: Column, text: Column, level: Column) -> Column:
    role = _escape(role, level, _CONTROL, _LINE_BREAK)
    text = _escape(text, level, _CONTROL)
    return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))


def _min_escape_level(role: Column, text: Column) -> Column:
    """Return the lowest escape level at which a turn round-trips."""

    def round_trips(level: int) -> Column:
        parsed = bound(_render_turn(role, text, lit(level)), parse_turns)
        return parsed.eqNullSafe(array(_turn_struct(role, text)))

    return (
        when(round_trips(VERBATIM), VERBATIM)
        .when(round_trips(CONTROLS_ESCAPED), CONTROLS_ESCAPED)
        .otherwise(ALL_ESCAPED)
    )
