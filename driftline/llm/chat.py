"""Format conversations for fine-tuning, with a loss mask over the assistant's responses."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import map_rows
from driftline.llm.columns import broadcast_if_small, null_to_empty
from driftline.llm.template_compiler import Template
from driftline.storage.scratch import materialize

TURNS_PER_PART = 4096

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, overflow int, text string, loss_spans array<struct<start: long, end: long>>"
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class ControlStringEscaper:
    """Escapes control strings with a backslash after their first character, and doubles backslashes.

    Escaped text contains no control strings, so neither a parser nor a tokenizer can mistake
    message content for a turn delimiter.
    """

    def __init__(self, controls: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_backslash = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over `messages` (each with a `role` and `content`) and the control strings it emits.

    Roles and content are escaped before rendering, so templates don't need to handle escaping.
    """

    template: str
    controls: Sequence[str]
    constants: Mapping[str, object] = field(default_factory=dict)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST] {{ message.content }} [/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER] {% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE] {{ message.role }} [/ROLE] {{ message.content }}{{ eos_token }}
            {%- endif -%}
        {%- endfor -%}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ANSWER]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ANSWER\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\] (?P<role>.*?) \[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation's rows (`conv_id`, `turn`, `role`, `text`) in turn order.

    Returns `conv_id`, `part`, the formatted `text`, and `loss_spans`: the end-exclusive code point
    ranges of the template's generation blocks. Each range of `turns_per_part` turn numbers becomes a
    part with its own row, so very long conversations are spread across tasks without losing turns.
    If duplicate turn numbers push a part over that limit, it continues in rows indexed by `overflow`.

    Null roles and texts are treated as empty, and texts are never truncated. Rows with a null ID form
    one conversation, and rows with a null turn number go at the end of part 0. Rows that share a turn
    number, including exact duplicates, are all kept and ordered by role and text. Other columns are
    ignored, and empty input produces empty output.
    """
    template = Template(chat_format.template, chat_format.constants)
    escaper = ControlStringEscaper(chat_format.controls)

    def render_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(rows, itemgetter(0, 1)):
            messages = (
                {"role": escaper.escape(role), "content": escaper.escape(text)}
                for *_, role, text in part_rows
            )
            for overflow, first_message in enumerate(messages):
                rendered = template.render(
                    messages=[first_message, *islice(messages, turns_per_part - 1)]
                )
                yield *key, overflow, rendered.text, rendered.spans

    part = F.expr(f"greatest(turn DIV {turns_per_part:d}, 0) AS part")
    sorted_df = (
        turns_df.select(
            F.col("conv_id").cast("long"),
            part,
            "turn",
            *(null_to_empty(name).alias(name) for name in ("role", "text")),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.col("turn").asc_nulls_last(), "role", "text"
        )
    )
    return map_rows(sorted_df, render_partition, _FORMATTED_SCHEMA)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with `INSTRUCTION_FORMAT` back into (role, text) pairs."""
    for match in _INSTRUCTION_TURN_PATTERN.finditer(formatted_text):
        role = match["role"] if match.lastgroup == "other" else match.lastgroup
        yield ControlStringEscaper.unescape(role), ControlStringEscaper.unescape(
            match[match.lastgroup]
        )


def audit_round_trip(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the turns and compute their audit digests. Only multipart conversations are shuffled again."""
    join_key = F.struct("conv_id").alias("key")
    multipart_keys_df = materialize(
        turns_df.filter(F.col("turn") >= turns_per_part).select(join_key).distinct()
    )
    multipart_keys_df = broadcast_if_small(multipart_keys_df, multipart_keys_df.count())
    keyed_df = turns_df.select("conv_id", "turn", "role", "text", join_key)
    single_part_df, multipart_df = (
        format_conversations(
            keyed_df.join(multipart_keys_df, "key", join_type),
            turns_per_part=turns_per_part,
        )
        for join_type in ("left_anti", "left_semi")
    )
    return compute_audit_digests(single_part_df, in_parts=False).union(
        compute_audit_digests(multipart_df)
    )


def compute_audit_digests(formatted_df: DataFrame, in_parts: bool = True) -> DataFrame:
    """Parse each conversation in `INSTRUCTION_FORMAT` and compute audit digests of the recovered content.

    `turns_sha256` covers the role and text of all `n_turns` turns, each followed by a line feed.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. Partial digests can't
    be merged, so a conversation's parts are streamed through the hash in order.
    If `in_parts` is False, the input must be the direct output of formatting single-part conversations.
    """

    def hash_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, spans in parts:
                turns = [f"{role}\n{content}\n" for role, content in parse_turns(text)]
                loss_text = "".join(
                    ControlStringEscaper.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_digest.update("".join(turns).encode())
                loss_digest.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars

    parts_df = formatted_df.select("conv_id", "part", "overflow", "text", "loss_spans")
    if in_parts:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part", "overflow"
        )
    return map_rows(parts_df, hash_conversations, _AUDIT_SCHEMA)
