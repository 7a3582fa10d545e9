"""Format conversations as training text with a loss mask, using only native Spark expressions.

Formatting is lossless: control tokens inside messages are escaped and merged messages are delimited by a separator.
As a result, ``parse_chat`` recovers the input rows exactly and message content cannot inject another turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.llm.arrays import let, prefix_sums
from vetload.llm.corpus import with_struct_fields
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.workspace import materialize

SEGMENT_ROWS = 1024

# Messages with the same turn number and role are range-partitioned by a text prefix of this length.
_PREFIX_CHARS = 32
# Brackets are allowed only at the ends, so control tokens cannot overlap or form across a concatenation boundary.
_CONTROL_TOKEN_PATTERN = re.compile(r"[<\[][^<>\[\]&]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that define a chat format."""

    begin: str = "<s>"
    # (role, opening token, closing token) for each known role.
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    # Tokens for any other role: before the role name, between the name and the text, and after the text.
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    # Separator between messages merged into one turn.
    joint: str = "[MORE]"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = [
            self.begin,
            self.joint,
            self.other[0],
            *self.openers,
            *set(self.closers),
        ]
        if len(set(tokens)) < len(tokens) or not all(
            map(_CONTROL_TOKEN_PATTERN.fullmatch, tokens)
        ):
            raise ValueError(
                "Control strings must differ, and have <...> or [...] around them and nowhere else"
            )

    @property
    def openers(self) -> list[str]:
        return [*(opener for _, opener, _ in self.roles), self.other[1]]

    @property
    def closers(self) -> list[str]:
        return [*(closer for _, _, closer in self.roles), self.other[2]]

    def escaped(self, text: Column) -> Column:
        """Escape control tokens and ``&#`` by replacing their first character with an entity such as ``&#91;``."""
        for token in dict.fromkeys(
            ["&#", self.begin, self.joint, self.other[0], *self.openers, *self.closers]
        ):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescaped(self, text: Column) -> Column:
        for character in "<[&":
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``conv_id, segment, text, loss_spans, role_before``.

    Consecutive messages with the same role are merged into one turn. ``loss_spans`` holds the ``start`` (inclusive)
    and ``end`` (exclusive) of each ``learned_role`` message within ``text``, as zero-based code point offsets.

    A conversation of up to ``segment_rows`` rows produces one output row. Longer ones are split every ``segment_rows``
    rows to bound what a task collects. Concatenating the texts in ``segment`` order gives exactly the unsplit text.
    A turn can therefore span segments; ``role_before`` is the role of the message preceding the segment, if any.

    A null text or role is treated as empty. Rows are sorted by turn, role and text, and duplicates are kept.
    Null turn numbers sort last. Rows with a null ID form a single conversation. Other columns are ignored.
    """
    short_df, long_df = _segment_by_length(df, segment_rows)
    return _format_segments(short_df.unionByName(long_df), template)


def parse_chat(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    role_before: Column | None = None,
) -> Column:
    """Parse formatted text into an array of the original ``(role, text)`` messages, undoing merging and escaping.

    If the text is a segment that starts mid-turn, the messages of that turn are assigned ``role_before``.
    """

    def parse_turn(turn: Column) -> Column:
        def extract_messages(parts: Column) -> Column:
            custom_role = template.unescaped(
                F.substr(parts[0], F.lit(len(template.other[0]) + 1))
            )
            role = F.coalesce(
                *(
                    F.when(turn.startswith(opener), name)
                    for name, opener, _ in template.roles
                ),
                custom_role,
            )
            role = F.when(turn.startswith(template.joint), role_before).otherwise(role)
            bodies = F.split(parts[1], re.escape(template.joint))
            return F.transform(
                bodies,
                lambda body: F.struct(
                    *named_columns(role=role, text=template.unescaped(body))
                ),
            )

        return let(
            F.split(turn, _alternation_pattern([*template.openers, template.joint]), 2),
            extract_messages,
        )

    start = F.when(text.startswith(template.begin), len(template.begin) + 1).otherwise(
        1
    )
    turns = F.split(F.substr(text, start), _alternation_pattern(template.closers))
    return F.flatten(F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(text, span.start + 1, span.end - span.start),
    )
    return F.array_join(F.transform(span_texts, template.unescaped), "")


def compute_chat_digests(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Format the rows, parse them back, and return one row of counts and SHA-256 digests per conversation.

    ``n_turns`` and ``turns_sha256`` cover the messages, each serialized as role, line feed, text, line feed.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss spans. Partial digests cannot be merged, so the
    segments of long conversations are reassembled before hashing. Only those segments are shuffled a second time.
    """
    short_df, long_df = _segment_by_length(df, segment_rows)

    def round_trip(segments_df: DataFrame) -> DataFrame:
        chats_df = _format_segments(segments_df, template)
        messages = parse_chat(chats_df.text, template, chats_df.role_before)
        lines = F.transform(
            messages,
            lambda message: F.concat_ws("\n", message.role, message.text, F.lit("")),
        )
        contents = F.struct(
            lines,
            extract_loss_text(chats_df.text, chats_df.loss_spans, template),
            F.length("text").cast("long"),
        )
        return with_struct_fields(
            chats_df, contents, ["lines", "learned", "formatted_chars"]
        ).drop("text", "loss_spans")

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "lines", "learned"))
    )
    reassembled = named_columns(
        lines=F.flatten(sorted_segments.lines),
        learned=F.array_join(sorted_segments.learned, ""),
    )
    reassembled = (
        round_trip(long_df)
        .groupBy("conv_id")
        .agg(*reassembled, *named_columns(formatted_chars="sum(formatted_chars)"))
    )
    return reassembled.unionByName(
        round_trip(short_df).drop("segment", "role_before")
    ).select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _segment_by_length(df: DataFrame, segment_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return the segments of short and long conversations as ``conv_id, segment, messages, role_before, role_after``."""
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    df = df.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"), "turn", *string_cols
        ).alias("message"),
    )
    long_ids_df = materialize(
        df.groupBy("conv_id")
        .count()
        .where(F.col("count") > segment_rows)
        .select("conv_id")
    )
    long_ids_df = broadcast_if_few(long_ids_df, long_ids_df.count())
    short_df, long_df = (
        join_group_aggregates(df, long_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )

    messages = F.sort_array(F.collect_list("message")).alias("messages")
    null_role = F.lit(None).cast("string")
    single_segment_cols = named_columns(
        segment=F.lit(0).cast("long"), role_before=null_role, role_after=null_role
    )
    role_aggs = named_columns(
        role_before="max(role_before)", role_after="max(role_after)"
    )
    long_df = (
        _assign_segments(_rank_messages(long_df), segment_rows)
        .groupBy("conv_id", "segment")
        .agg(messages, *role_aggs)
    )
    return short_df.groupBy("conv_id").agg(
        messages, *single_segment_cols
    ), long_df.where(F.size("messages") > 0)


def _rank_messages(df: DataFrame) -> DataFrame:
    """Add ``place``, each message's zero-based index in its conversation, using per-partition sorts and offsets."""
    range_keys = (
        "message.unnumbered",
        "message.turn",
        "message.role",
        F.substring("message.text", 1, _PREFIX_CHARS),
    )
    df = df.repartitionByRange("conv_id", *range_keys).sortWithinPartitions(
        "conv_id", "message"
    )
    df = materialize(
        df.select(
            "*",
            *named_columns(
                slice=F.spark_partition_id(), serial=F.monotonically_increasing_id()
            ),
        )
    )
    partition_stats_df = df.groupBy("conv_id", "slice").agg(
        *named_columns(size="count(*)", last="max(serial)")
    )
    running_count = F.sum("size").over(Window.partitionBy("conv_id").orderBy("slice"))
    offsets_df = materialize(
        partition_stats_df.select(
            "conv_id", "slice", (running_count - 1 - F.col("last")).alias("shift")
        )
    )
    df = join_group_aggregates(
        df, broadcast_if_few(offsets_df, offsets_df.count()), ["conv_id", "slice"]
    )
    return df.selectExpr("conv_id", "message", "serial + shift AS place")


def _assign_segments(ranked_df: DataFrame, segment_rows: int) -> DataFrame:
    """Assign each message to a ``segment``. Messages at a boundary also emit their role to the adjacent segment."""
    own_segment, prev_segment, next_segment = (
        F.expr(f"(place + {offset}) div {segment_rows:d}") for offset in (0, -1, 1)
    )
    exploded_df = ranked_df.withColumn(
        "segment",
        F.explode(F.array_distinct(F.array(own_segment, prev_segment, next_segment))),
    )
    segment = F.col("segment")
    role = F.col("message.role")
    role_cols = named_columns(
        role_before=F.when(segment > own_segment, role),
        role_after=F.when(segment < own_segment, role),
    )
    message = F.when(segment == own_segment, F.col("message")).alias("message")
    return exploded_df.where(segment >= 0).select(
        "conv_id", "segment", message, *role_cols
    )


def _format_segments(segments_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one formatted row per segment."""
    rendered = _render_turns(
        _merge_turns(F.col("messages")),
        F.col("role_before"),
        F.col("role_after"),
        template,
    )
    formatted_df = with_struct_fields(segments_df, rendered, ["text", "loss_spans"])
    return formatted_df.select(
        "conv_id", "segment", "text", "loss_spans", "role_before"
    )


def _alternation_pattern(tokens: list[str]) -> str:
    return "|".join(map(re.escape, tokens))


def _merge_turns(messages: Column) -> Column:
    """Group sorted messages into ``(role, texts)`` turns, merging consecutive messages with the same role."""

    def add_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        extended_turn = F.struct(
            *named_columns(
                role=message.role, texts=F.array_append(last_turn.texts, message.text)
            )
        )
        new_turn = F.struct(
            *named_columns(role=message.role, texts=F.array(message.text))
        )
        merged_turns = F.array_append(
            F.slice(turns, 1, F.size(turns) - 1), extended_turn
        )
        return F.when(last_turn.role == message.role, merged_turns).otherwise(
            F.array_append(turns, new_turn)
        )

    return F.aggregate(
        messages,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_message,
    )


def _render_turns(
    turns: Column, role_before: Column, role_after: Column, template: ChatTemplate
) -> Column:
    """Render turns as a struct of text and loss spans, given the adjacent roles (null at conversation boundaries)."""
    begin = F.when(role_before.isNull(), template.begin).otherwise("")

    def render_turn(turn: Column, turn_index: Column, turn_count: Column) -> Column:
        started_earlier = (turn_index == 0) & turn.role.eqNullSafe(role_before)
        continues_later = (turn_index == turn_count - 1) & turn.role.eqNullSafe(
            role_after
        )
        before_name, after_name, after_text = map(F.lit, template.other)
        custom_opener = F.concat(before_name, template.escaped(turn.role), after_name)
        opening = F.coalesce(
            *(F.when(turn.role == role, opener) for role, opener, _ in template.roles),
            custom_opener,
        )
        closing = F.coalesce(
            *(F.when(turn.role == role, closer) for role, _, closer in template.roles),
            after_text,
        )

        def render_message(text: Column, message_index: Column) -> Column:
            prefix = F.when((message_index == 0) & ~started_earlier, opening).otherwise(
                template.joint
            )
            suffix = F.when(
                (message_index == F.size(turn.texts) - 1) & ~continues_later, closing
            ).otherwise("")
            is_target = turn.role == template.learned_role
            return F.struct(
                *named_columns(
                    before=prefix,
                    body=template.escaped(text),
                    after=suffix,
                    learned=is_target,
                )
            )

        return F.transform(turn.texts, render_message)

    def compute_loss_span(fragment: Column, cumulative_length: Column) -> Column:
        end = F.length(begin) + cumulative_length - F.length(fragment.after)
        return F.when(
            fragment.learned,
            F.struct(*named_columns(start=end - F.length(fragment.body), end=end)),
        )

    def concat_fragments(fragments: Column) -> Column:
        strings = F.transform(
            fragments,
            lambda fragment: F.concat(fragment.before, fragment.body, fragment.after),
        )
        spans = F.zip_with(
            fragments,
            prefix_sums(F.transform(strings, lambda x: F.length(x))),
            compute_loss_span,
        )
        return F.struct(
            F.concat(begin, F.array_join(strings, "")), F.array_compact(spans)
        )

    fragments = let(
        turns,
        lambda all_turns: F.transform(
            all_turns, lambda turn, i: render_turn(turn, i, F.size(all_turns))
        ),
    )
    return let(F.flatten(fragments), concat_fragments)
