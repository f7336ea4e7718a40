"""Format conversations for training: one text per conversation, with the spans used to compute the loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct

from pitwall.llm.batches import iter_byte_slices
from pitwall.llm.frames import ddl_to_arrow_schema
from pitwall.llm.template import compile_template

TURNS_PER_PART = 1024

_ROWS_PER_BATCH = 256
_TEXT_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_PARTS_SCHEMA = (
    f"conv_id long, first_turn long, n_turns long, is_whole boolean, {_TEXT_SCHEMA}"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings that only the template may emit.

    ``turn_pattern`` is a regex that parses each rendered turn into the named groups ``role`` and ``content``.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self):
        if not self.controls or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double all backslashes and insert one after the first character of each control string (case-insensitive)."""
        return self._control_starts.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text into the original role and content of each turn."""
        matches = re.finditer(self.turn_pattern, text, re.DOTALL)
        return [
            (self.unescape(match["role"]), self.unescape(match["content"]))
            for match in matches
        ]

    @cached_property
    def _control_starts(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join(patterns), re.IGNORECASE)


_DELIMITED_CHAT_TEMPLATE = """
{{- bos_token -}}
{%- for message in messages -%}
    {{- role_start ~ message.role ~ role_end -}}
    {%- if message.role == 'assistant' -%}
        {%- generation -%}{{ message.content }}{{ eos_token if learn_to_stop }}{%- endgeneration -%}
        {{- eos_token if not learn_to_stop -}}
    {%- else -%}
        {{- message.content ~ eos_token -}}
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}{{ role_start ~ 'assistant' ~ role_end }}{% endif -%}
"""


def build_delimited_chat_format(
    bos_token: str = "<s>",
    role_start: str = "[INST]",
    role_end: str = "[/INST]",
    eos_token: str = "</s>",
    learn_to_stop: bool = False,
    add_generation_prompt: bool = False,
) -> ChatFormat:
    """Build a chat format that wraps each role in delimiters and ends each turn with ``eos_token``.

    The loss covers assistant messages and, with ``learn_to_stop``, their trailing ``eos_token``.
    """
    tokens = {
        "bos_token": bos_token,
        "role_start": role_start,
        "role_end": role_end,
        "eos_token": eos_token,
    }
    pattern = f"{re.escape(role_start)}(?P<role>.*?){re.escape(role_end)}(?P<content>.*?){re.escape(eos_token)}"
    flags = {
        "learn_to_stop": learn_to_stop,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatFormat(
        _DELIMITED_CHAT_TEMPLATE,
        tuple(filter(None, tokens.values())),
        pattern,
        tokens | flags,
    )


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping control strings in roles and texts.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``text`` and its ``loss_spans`` as code point offsets. A typical
    conversation produces one row with ``is_whole`` set. Long ones are split into parts of at most ``turns_per_part``
    turns and rendered across tasks. Concatenating the parts in ``first_turn`` order gives the full text.

    Null roles and texts are treated as empty. Null turns sort last, and ties are broken by role and text. Duplicate
    rows are all rendered. Rows with a null id form one conversation. Other columns are ignored.
    """
    template = compile_template(chat_format.template, chat_format.constants)

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, offset, total), group in groupby(
            rows, itemgetter("conv_id", "before", "total")
        ):
            messages = (
                {name: chat_format.escape(row[name]) for name in ("role", "content")}
                for row in group
            )
            while part := list(islice(messages, turns_per_part)):
                yield conv_id, offset, len(part), len(part) == total, *template.render(
                    part, offset, total
                )
                offset += len(part)

    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    part_key = struct(
        col("conv_id").cast("long").alias("conv_id"),
        floor(turn / turns_per_part).alias("number"),
    )
    role, content = (coalesce(name, lit("")) for name in ("role", "text"))
    keyed_df = turns.select(part_key, turn, role, content).toDF(
        "stretch", "turn", "role", "content"
    )

    conv_window = Window.partitionBy("stretch.conv_id")
    turn_offset = F.sum("count").over(conv_window.orderBy("stretch.number")) - col(
        "count"
    )
    offsets_df = (
        keyed_df.groupBy("stretch")
        .count()
        .select("stretch", turn_offset, F.sum("count").over(conv_window))
    )
    joined_df = keyed_df.repartition("stretch").join(
        offsets_df.toDF("stretch", "before", "total"), "stretch"
    )
    sorted_df = joined_df.sortWithinPartitions("stretch", "turn", "role", "content")
    sorted_df = sorted_df.select(
        "stretch.conv_id", "before", "total", "role", "content"
    )
    return _map_rows(sorted_df, "content", render_partition, _PARTS_SCHEMA)


def digest_conversations(parts: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Parse formatted conversations and compute checksums and counts to validate each against its source.

    ``turns_sha256`` covers the role and text of all ``n_turns``, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Single-part conversations are hashed before the shuffle.
    Hashing is sequential, so a multipart conversation streams through a single task, one part at a time.
    """

    def compute_digest(conv_parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            text, turns = part["text"], chat_format.read_turns(part["text"])
            loss_text = "".join(
                chat_format.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_single_part(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            payload = (
                (None, None, compute_digest([row]))
                if row["is_whole"]
                else (row["text"], row["loss_spans"], None)
            )
            yield row["conv_id"], row["first_turn"], *payload

    def finalise_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "done")):
            yield conv_id, *(digest.values() if digest else compute_digest(group))

    partial_df = _map_rows(
        parts,
        "text",
        digest_single_part,
        f"conv_id long, first_turn long, {_TEXT_SCHEMA}, done struct<{_DIGEST_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(
        sorted_df, "text", finalise_digests, f"conv_id long, {_DIGEST_SCHEMA}"
    )


def _map_rows(
    df: DataFrame,
    text_col: str,
    transform: Callable[[Iterator], Iterator],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's rows, as dicts, to tuples matching ``schema_ddl``, using small batches to limit memory."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_chunks = (
            batch[part].to_pylist()
            for batch in batches
            for part in iter_byte_slices(batch[text_col])
        )
        results = transform(chain.from_iterable(row_chunks))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=schema
            )

    return df.mapInArrow(transform_batches, schema_ddl)
