"""Format conversations as training samples with a loss mask and parse them back, using only Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.documents import let, expand_struct
from usage_ledger.workspace import materialize

TURNS_PER_PART = 1024

_BOUNDARY_CHARS = 64
_PAGE_CHARS = 512
_MARKER_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers used to render chat messages.

    A message consists of ``start``, the role, ``after_role``, its turn texts joined by ``between``, and ``end``.

    These markers and the ``reserved`` ones are control strings. Each is enclosed in angle or square brackets and
    contains no other brackets, so concatenating text with a marker can't accidentally create one.
    """

    start: str = "<s>"
    after_role: str = "<|text|>"
    between: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls) or not all(
            map(_MARKER_PATTERN.fullmatch, self.controls)
        ):
            raise ConfigurationError(
                f"control strings must differ and look like <name> or [name]: {self.controls}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in text."""
        return self.start, self.after_role, self.between, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the opening bracket of each control string."""
        opening_pattern = "|".join(
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{opening_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _sortable_turn_struct() -> Column:
    """Build a turn struct that sorts by turn number (nulls last), then by role and text."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return struct(col("turn").isNull().alias("unnumbered"), "turn", role, text).alias(
        "said"
    )


def _count_preceding_copies(partition_key: str, sort_key: str) -> Column:
    running_window = (
        Window.partitionBy(partition_key)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("copies").over(running_window) - col("copies")


def _rank_turns(sortable_turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its count (``copies``) and first zero-based ``rank`` in its conversation.

    Turns are range-partitioned into blocks. Each block is ranked independently, then offset by the total size of
    the preceding blocks.
    """
    turn_counts = sortable_turns.groupBy("conv_id", "said").agg(
        count("*").alias("copies")
    )
    # Spark collects samples of these keys to choose partition boundaries, so they must stay short.
    range_keys = [
        "conv_id",
        "said.unnumbered",
        "said.turn",
        "said.role",
        substring("said.text", 1, _BOUNDARY_CHARS),
    ]
    block = struct("conv_id", spark_partition_id().alias("number")).alias("block")
    blocks = materialize(
        turn_counts.repartitionByRange(*range_keys).select(block, "said", "copies"),
        "turn-blocks",
    )
    block_sizes = blocks.groupBy("block").agg(F.sum("copies").alias("copies"))
    offsets = block_sizes.select(
        "block",
        _count_preceding_copies("block.conv_id", "block.number").alias("offset"),
    )
    rank = col("offset") + _count_preceding_copies("block", "said")
    return blocks.join(offsets, "block").select(
        "block.conv_id", "said", "copies", rank.alias("rank")
    )


def _collect_split_conversations(
    sortable_turns: DataFrame, turns_per_part: int
) -> DataFrame:
    run_start = col("rank")
    run_end = col("rank") + col("copies")
    part_start = col("part") * turns_per_part
    parts = sequence(
        *(
            call_function("div", rank, lit(turns_per_part))
            for rank in (run_start, run_end - 1)
        )
    )
    copies = (
        least(run_end, part_start + turns_per_part) - greatest(run_start, part_start)
    ).cast("int")
    runs = sort_array(collect_list(struct("said", copies.alias("copies"))))
    turns = flatten(
        transform(runs, lambda run: array_repeat(run["said"], run["copies"]))
    )
    exploded_df = _rank_turns(sortable_turns).withColumn("part", explode(parts))
    return (
        exploded_df.groupBy("conv_id", "part")
        .agg(turns.alias("turns"))
        .withColumn("whole", lit(False))
    )


def _collect_whole_conversations(sortable_turns: DataFrame) -> DataFrame:
    grouped_df = sortable_turns.groupBy("conv_id").agg(
        sort_array(collect_list("said")).alias("turns")
    )
    return grouped_df.withColumns({"part": lit(0).cast("long"), "whole": lit(True)})


def _collect_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into one sorted ``turns`` array per sample, with at most ``turns_per_part`` elements."""
    sortable_turns = turns.select("conv_id", _sortable_turn_struct())
    oversized_df = (
        sortable_turns.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > turns_per_part)
    )
    long_ids = materialize(oversized_df.select("long_id"), "long-conversations")
    if long_ids.isEmpty():
        return _collect_whole_conversations(sortable_turns)
    short_df, long_df = (
        sortable_turns.join(long_ids, expr("conv_id <=> long_id"), join_type)
        for join_type in ("anti", "semi")
    )
    return _collect_whole_conversations(short_df).unionByName(
        _collect_split_conversations(long_df, turns_per_part)
    )


def _group_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with ``role`` and ``texts`` fields.

    Spark copies the accumulator at each step of an array aggregation, so it holds only the message start indices.
    """

    def add_turn(starts: Column, index: Column) -> Column:
        is_same_role = get(turns, index - 1)["role"] == turns[index]["role"]
        return when(is_same_role, starts).otherwise(array_append(starts, index))

    def split_into_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            message_turns = F.slice(
                turns, start + 1, coalesce(get(starts, index + 1), size(turns)) - start
            )
            return struct(
                turns[start]["role"].alias("role"), message_turns["text"].alias("texts")
            )

        return transform(starts, build_message)

    return aggregate(
        sequence(lit(0), size(turns) - 1),
        array().cast("array<int>"),
        add_turn,
        split_into_messages,
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_message(state: Column, message: Column) -> Column:
        is_trained_role = message["role"] == template.escape(lit(template.trained_role))

        def add_text(acc: Column, text: Column) -> Column:
            end = acc["position"] + F.length(text)
            updated_spans = array_append(
                acc["spans"], struct(acc["position"].alias("start"), end.alias("end"))
            )
            return make_state(
                end + len(template.between),
                when(is_trained_role, updated_spans).otherwise(acc["spans"]),
            )

        header_length = (
            len(template.start) + F.length(message["role"]) + len(template.after_role)
        )
        return aggregate(
            message["texts"],
            make_state(state["position"] + header_length, state["spans"]),
            add_text,
            lambda acc: make_state(
                acc["position"] - len(template.between) + len(template.end),
                acc["spans"],
            ),
        )

    return aggregate(
        messages, make_state(lit(0), array().cast(_SPANS_TYPE)), add_message
    )["spans"]


def _format_sample(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        texts = array_join(message["texts"], template.between)
        return concat(
            lit(template.start),
            message["role"],
            lit(template.after_role),
            texts,
            lit(template.end),
        )

    return struct(
        array_join(transform(messages, render_message), "").alias("formatted"),
        _loss_spans(messages, template).alias("loss_spans"),
        size(messages).alias("n_messages"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one sample per ``conv_id`` and ``part``.

    Each sample has the ``formatted`` text, ``n_messages`` (after merging consecutive turns with the same role) and
    ``loss_spans`` (code point ranges of the trained role's text). A conversation with up to ``turns_per_part`` rows
    becomes one sample with ``part`` 0 and ``whole`` true, regardless of turn numbering. Longer conversations are
    distributed across tasks in parts of that size, which can be concatenated. Turns aren't merged across parts.

    Null roles and texts are treated as empty. Null turn numbers sort last, and null IDs form one conversation. Rows
    with the same turn number, including duplicates, are all kept and ordered by role and text. Texts are never
    truncated or split. Other columns are ignored, and empty input produces no samples.
    """
    if turns_per_part < 1:
        raise ConfigurationError("a part needs at least one turn")
    grouped_df = _collect_turns(turns, turns_per_part)
    escaped_turns = transform(
        "turns",
        lambda turn: struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    messages = let(escaped_turns, _group_turns_into_messages)
    return expand_struct(
        grouped_df, let(messages, lambda merged: _format_sample(merged, template))
    ).drop("turns")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted sample into the original ``role`` and ``text`` of each turn, undoing merging and escaping."""

    def parse_message(message: Column) -> Column:
        role = substr(
            substring_index(message, template.after_role, 1),
            lit(len(template.start) + 1),
        )
        texts = split(
            substring_index(message, template.after_role, -1),
            _quote_regex(template.between),
        )
        return transform(
            texts,
            lambda text: struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    return flatten(
        transform(
            array_remove(split(formatted, _quote_regex(template.end)), ""),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text covered by a sample's loss spans."""

    def extract_span(span: Column, pages: Column) -> Column:
        page_offset = span["start"] % _PAGE_CHARS
        length = span["end"] - span["start"]
        first_page, extra_pages = (
            (chars / _PAGE_CHARS).cast("int")
            for chars in (span["start"], page_offset + length)
        )
        return substring(
            array_join(F.slice(pages, first_page + 1, extra_pages + 1), ""),
            page_offset + 1,
            length,
        )

    # substring scans from the start of the string, so split the text into pages and read only those each span needs.
    text_pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    texts = let(
        text_pages,
        lambda pages: transform(loss_spans, lambda span: extract_span(span, pages)),
    )
    return template.unescape(array_join(texts, ""))
