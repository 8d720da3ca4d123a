"""Render ``(conv_id, turn, role, text)`` rows as training text with a loss mask, and parse that text back."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.chat_template import compile_template
from hopline.plans.ordered import lead, row_number, scan
from hopline.plans.unions import union

_RENDERED_SCHEMA = "text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIGEST_COLUMNS = {
    "conv_id": "BIGINT",
    "n_turns": "BIGINT",
    "turns_sha256": "STRING",
    "loss_chars": "BIGINT",
    "loss_sha256": "STRING",
    "formatted_chars": "BIGINT",
}


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the ``control_strings`` that messages must not inject into the output.

    A control string in a message is escaped by inserting a backslash after its first character. Text that matches a
    control string once its backslashes are removed is escaped too, so escaping is reversible. All other text is
    left unchanged.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string has at least two characters and no backslash."
            )

    @cached_property
    def _control_starts(self) -> re.Pattern:
        """Regex capturing the first character of a control string and an optional backslash after it.

        The control string may have any number of backslashes between its characters.
        """
        patterns = (
            re.escape(first)
            + "(?="
            + "".join(rf"\\*+{re.escape(character)}" for character in rest)
            + ")"
            for first, *rest in self.control_strings
        )
        return re.compile(rf"({'|'.join(patterns) or '(?!)'})(\\?)")

    def escape(self, text: str) -> str:
        return self._control_starts.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._control_starts.sub(r"\1", text)


INSTRUCT_FORMAT = ChatFormat(
    template="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'user' %}
                {{- '[INST] ' + message.content + ' [/INST]' }}
            {%- elif message.role == 'assistant' -%}
                [ANSWER] {% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role }}[/ROLE] {{ message.content }}{{ eos_token }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER] {% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ANSWER\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT_FORMAT,
    turns_per_part: int = 256,
) -> DataFrame:
    """Render conversations as ``(conv_id, part, is_last, text, loss_spans)`` rows.

    A conversation's full text is the concatenation of its parts, numbered from 0. Most conversations fit in one part;
    longer ones are never collected into a single row. ``loss_spans`` holds the code point ranges that the template
    marks as generated.

    Messages are ordered by ``turn`` (nulls last), then by role and text. Rows are not deduplicated. A null role or
    text is treated as empty, and all rows with a null id form one conversation.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    @F.arrow_udf(_RENDERED_SCHEMA)
    def render_udf(
        messages: pa.Array, parts: pa.Array, is_last_flags: pa.Array
    ) -> pa.Array:
        texts, spans = [], []
        for raw, part, is_last in zip(
            messages, parts.to_pylist(), is_last_flags.to_pylist()
        ):
            escaped = [
                {key: chat_format.escape(message[key]) for key in ("role", "content")}
                for message in raw.as_py()
            ]
            out = render(escaped, part * turns_per_part, is_last)
            texts.append("".join(out.texts))
            spans.append(out.generated)
        columns = {
            "text": pa.array(texts, pa.string()),
            "loss_spans": pa.array(spans, _SPANS_TYPE),
        }
        return pa.record_batch(columns).to_struct_array()

    messages = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS content",
    )
    order_by = [F.asc_nulls_last("turn"), "role", "content"]
    return (
        scan(
            messages,
            ["conv_id"],
            order_by,
            position=row_number(),
            next_role=lead("role"),
        )
        .groupBy("conv_id", F.expr(f"(position - 1) DIV {turns_per_part} AS part"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, role, content))) AS messages"
            ),
            F.expr("bool_or(next_role IS NULL) AS is_last"),
        )
        .withColumn("rendered", render_udf("messages", "part", "is_last"))
        .select("conv_id", "part", "is_last", "rendered.*")
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each message in a string rendered with ``INSTRUCT_FORMAT``."""
    for turn in _INSTRUCT_TURN_PATTERN.finditer(text):
        role = (
            INSTRUCT_FORMAT.unescape(turn["role"])
            if turn.lastgroup == "other"
            else turn.lastgroup
        )
        yield role, INSTRUCT_FORMAT.unescape(turn[turn.lastgroup])


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCT_FORMAT.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return dict(
        zip(
            _DIGEST_COLUMNS,
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of text rendered with ``INSTRUCT_FORMAT``.

    Use these to verify that every turn is preserved and that the loss mask covers only assistant responses. One
    SHA-256 digest covers the turns, with role and text each followed by a newline; the other covers the text in the
    loss spans. Single-part conversations need no shuffle. Hashing is sequential, so the parts of a longer
    conversation are shuffled to one task and streamed in order.
    """
    schema = pa.schema(
        (name, pa.int64() if dtype == "BIGINT" else pa.string())
        for name, dtype in _DIGEST_COLUMNS.items()
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    is_single_part = F.expr("part = 0 AND is_last")
    multi_part = (
        formatted.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_parts = union(formatted.where(is_single_part), multi_part)
    return ordered_parts.mapInArrow(
        digest_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in _DIGEST_COLUMNS.items()),
    )
