"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from sensorlake.llm import templates
from sensorlake.llm.batches import text_or_empty
from sensorlake.llm.prefix_sums import with_exclusive_prefix_sum
from sensorlake.llm.templates import Excerpt, Node, Output
from sensorlake.runtime import broadcast_if_small, materialize

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RENDERED = pa.struct([("text", pa.string()), ("loss_spans", pa.list_(_SPAN))])
_RENDER_BATCH_SIZE = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A template over `messages` (each with `role` and `content`) and the control strings that delimit turns.

    The `escape` filter prevents input text from injecting control strings. `constants` are folded at compile time.
    """

    source: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise templates.TemplateError(
                "A control string needs two characters or more, and no backslash."
            )

    def escaper(self) -> Callable[[Any], str]:
        """Return a function that doubles backslashes and inserts one after each control string's first character."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        pattern = re.compile("|".join([r"\\", *control_patterns]))
        return lambda text: pattern.sub(r"\g<0>\\", templates.as_text(text))

    def tree(self, add_generation_prompt: bool = False) -> Node:
        """Parse the template and return its constant-folded syntax tree."""
        parsed = templates.parse(
            self.source, {**templates.FILTERS, "escape": self.escaper()}
        )
        return templates.fold(
            parsed, {**self.constants, "add_generation_prompt": add_generation_prompt}
        )


def unescape(text: str) -> str:
    """Reverse the `escape` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatTemplate(
    """{{ bos_token }}
    {%- for message in messages -%}
        {%- set content = message.content | escape -%}
        {%- if message.role == 'user' -%}
            {{ '[INST] ' + content + ' [/INST]' }}
        {%- elif message.role == 'assistant' -%}
            {% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
        {%- else -%}
            {{ '[ROLE]' + message.role | escape + '[TEXT] ' + content + ' [/TEXT]' }}
        {%- endif -%}
    {%- endfor %}""",
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)
CHATML = ChatTemplate(
    r"""{% for message in messages -%}
        {{ '<|im_start|>' + message.role | escape + '\n' }}
        {%- set turn = message.content | escape + '<|im_end|>' -%}
        {% if message.role == 'assistant' %}{% generation %}{{ turn }}{% endgeneration %}{% else %}{{ turn }}{% endif %}
        {{- '\n' }}
    {%- endfor %}
    {%- if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif %}""",
    control_strings=("<|im_start|>", "<|im_end|>"),
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\] (.*?) \[/TEXT\]|(.*?)</s>",
    re.DOTALL,
)


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse a conversation or part rendered with `INSTRUCT` back into (role, text) pairs."""
    for match in _INSTRUCT_TURN.finditer(text.removeprefix("<s>")):
        role = {1: "user", 4: "assistant"}.get(match.lastindex, match[2])
        yield unescape(role), unescape(match[match.lastindex])


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    add_generation_prompt: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, part, n_parts, text, loss_spans).

    `loss_spans` are the half-open code point ranges of `text` that the template marks as generated. Conversations are
    split into one part per `turns_per_part` turn numbers, so most have a single part. No part exceeds that many turns,
    even with duplicate turn numbers. Concatenating the parts in order reproduces the full rendering exactly. Splitting
    requires a template that references `messages` only in a single top-level loop; for other templates, pass
    `turns_per_part=0` to disable it.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Extra columns are
    ignored, and empty input produces empty output.
    """
    _build_renderer(template.tree(add_generation_prompt), bool(turns_per_part))

    def render_parts(
        messages: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        render = _build_renderer(
            template.tree(add_generation_prompt), bool(turns_per_part)
        )
        chunks = []
        for start in range(0, len(messages), _RENDER_BATCH_SIZE):
            batch = (
                column[start : start + _RENDER_BATCH_SIZE].to_pylist()
                for column in (messages, offsets, totals)
            )
            chunks.append(
                pa.array(
                    [
                        (out.text, out.generated)
                        for out in map(render, map(Excerpt, *batch))
                    ],
                    _RENDERED,
                )
            )
        return pa.chunked_array(chunks, _RENDERED).combine_chunks()

    turn_bucket = expr(f"turn DIV {int(turns_per_part)}") if turns_per_part else lit(0)
    sort_cols = (isnull("turn").alias("unnumbered"), "turn")
    message = struct(
        *sort_cols,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    )
    part_key = struct(
        "conv_id", turn_bucket.alias("stretch"), lit(0).cast("long").alias("piece")
    )
    keyed_df = turns_df.select(part_key.alias("key"), message.alias("message"))
    keyed_df = (
        _split_oversized_parts(keyed_df, turns_per_part) if turns_per_part else keyed_df
    )
    parts_df = keyed_df.groupBy("key").agg(
        sort_array(collect_list("message")).alias("messages")
    )
    render_udf = arrow_udf(
        render_parts, "text string, loss_spans array<struct<start: long, end: long>>"
    )
    rendered_df = parts_df.join(_compute_part_offsets(keyed_df), "key").withColumn(
        "rendered", render_udf("messages", "offset", "total")
    )
    return rendered_df.select(
        "key.conv_id", "part", "n_parts", "rendered.text", "rendered.loss_spans"
    )


def _split_oversized_parts(keyed_df: DataFrame, max_turns: int) -> DataFrame:
    """Split parts by turn rank when duplicate or null turn numbers make them exceed `max_turns`."""
    oversized_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > max_turns).select("key")
    )
    if not (num_oversized := oversized_df.count()):
        return keyed_df
    oversized_df = broadcast_if_small(oversized_df, num_oversized)
    # Row IDs let even duplicate rows spread across tasks; materializing them keeps them stable on task retries.
    tied_df = keyed_df.join(oversized_df, "key", "left_semi").selectExpr(
        "*", "monotonically_increasing_id() AS id", "1 AS size"
    )
    ranked_df = with_exclusive_prefix_sum(
        materialize(tied_df), ["key"], struct("message", "id")
    )
    part_key = col("key").withField("piece", expr(f"before DIV {int(max_turns)}"))
    return keyed_df.join(oversized_df, "key", "left_anti").union(
        ranked_df.select(part_key, "message")
    )


def _compute_part_offsets(keyed_df: DataFrame) -> DataFrame:
    """Compute each part's index and turn offset within its conversation, using only row counts."""
    conv_window = Window.partitionBy("key.conv_id")
    running_window = conv_window.orderBy(
        col("key.stretch").asc_nulls_last(), "key.piece"
    )
    part_sizes_df = keyed_df.groupBy("key").count()
    return part_sizes_df.select(
        "key",
        (row_number().over(running_window) - 1).alias("part"),
        count("*").over(conv_window).alias("n_parts"),
        (F.sum("count").over(running_window) - col("count")).alias("offset"),
        F.sum("count").over(conv_window).alias("total"),
    )


def _build_renderer(tree: Node, split_into_parts: bool) -> Callable[[Excerpt], Output]:
    """Compile a renderer. When splitting, text before the message loop goes in the first part, text after in the last."""
    statements = tree.children
    loop_indices = [
        i
        for i, node in enumerate(statements)
        if node.kind == "for" and node.children[0].value == "messages"
    ]
    if split_into_parts and (
        not loop_indices or templates.names(tree, "name", "set").count("messages") > 1
    ):
        raise templates.TemplateError(
            "This template needs whole conversations; pass turns_per_part=0."
        )
    start, end = (
        (loop_indices[0], loop_indices[0] + 1)
        if split_into_parts
        else (0, len(statements))
    )
    sections = (statements[:start], statements[start:end], statements[end:])
    render_prefix, render_body, render_suffix = (
        templates.compile_node(Node("block", None, section)) for section in sections
    )

    def render(part: Excerpt) -> Output:
        scope = {"messages": part if split_into_parts else part.items}
        out = Output()
        render_prefix(scope, out if part.offset == 0 else Output())
        render_body(scope, out)
        if part.offset + len(part.items) == part.total:
            render_suffix(scope, out)
        return out

    return render
