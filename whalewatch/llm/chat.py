"""Format conversations for training, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.chat_parts import (
    PART_FIELDS,
    PLACEHOLDERS,
    AttachmentExtractor,
    Escaper,
    PartRenderer,
    make_part,
)
from whalewatch.operators.ordered import with_running_aggregates, nulls_last

SECTION_TURNS = 256

_PART_SEPARATOR = "\n"
# Opening and closing delimiters of a turn, by role.
_ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Turns with any other role are rendered as: [ROLE]<role>[SAYS]<content>[/ROLE].
_FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format, and the roles whose content a model is trained on."""

    start: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def escaper(self) -> Escaper:
        delimiters = [delimiter for pair in self.marks.values() for delimiter in pair]
        return Escaper(
            [
                self.start,
                *delimiters,
                *_FALLBACK_ROLE_DELIMITERS,
                *PLACEHOLDERS.values(),
            ]
        )

    def opening(self, role: Column) -> Column:
        fallback = F.concat(
            F.lit(_FALLBACK_ROLE_DELIMITERS[0]),
            self.escaper.escape(role),
            F.lit(_FALLBACK_ROLE_DELIMITERS[1]),
        )
        role_cases = (
            F.when(role == name, opening) for name, (opening, _) in self.marks.items()
        )
        return F.coalesce(*role_cases, fallback)

    def closing(self, role: Column) -> Column:
        role_cases = (
            F.when(role == name, closing) for name, (_, closing) in self.marks.items()
        )
        return F.coalesce(*role_cases, F.lit(_FALLBACK_ROLE_DELIMITERS[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of `role` and `text` structs."""
        closings = [closing for _, closing in self.marks.values()] + [
            _FALLBACK_ROLE_DELIMITERS[2]
        ]
        without_start = F.regexp_replace(formatted, f"^{re.escape(self.start)}", "")
        raw_turns = F.split(without_start, "|".join(map(re.escape, closings)))
        return F.transform(
            F.filter(raw_turns, lambda x: x != ""), lambda x: self._read_turn(x)
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text covered by each span of the loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self.escaper.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )

    def _read_turn(self, raw_turn: Column) -> Column:
        def make_turn(role: Column, content: Column) -> Column:
            return F.struct(
                role.alias("role"), self.escaper.unescape(content).alias("text")
            )

        def strip_prefix(text: Column, prefix: str) -> Column:
            return F.substr(text, F.lit(len(prefix) + 1))

        role_cases = (
            F.when(
                raw_turn.startswith(opening),
                make_turn(F.lit(role), strip_prefix(raw_turn, opening)),
            )
            for role, (opening, _) in self.marks.items()
        )
        header, content = (
            F.substring_index(raw_turn, _FALLBACK_ROLE_DELIMITERS[1], count)
            for count in (1, -1)
        )
        fallback_role = self.escaper.unescape(
            strip_prefix(header, _FALLBACK_ROLE_DELIMITERS[0])
        )
        return F.coalesce(*role_cases, make_turn(fallback_role, content))


def format_conversations(
    turns_df: DataFrame,
    parts: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    attachment_extractor: AttachmentExtractor = AttachmentExtractor(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, integer `turn`, `role` and content.

    Content is read from the `text` column, or from the array of typed parts in the column named by
    `parts` (see `PART_FIELDS`). Parts are joined with newlines, and each attachment is replaced by
    a placeholder.

    Returns one row per `conv_id`, `section` and `piece`. A section is a range of `section_turns`
    turn numbers. If duplicate or null turn numbers give it more turns than that, it is split in
    order into pieces numbered from 0, so row size stays bounded for any conversation. Each row has:

    - `formatted`: the template's start token followed by the delimited turns;
    - `n_turns`: the number of turns;
    - `loss_spans`: the 0-based `start` and `length`, in code points, of each trained turn's content;
    - `attachments`: `turn`, `type`, `uri` and `tokens` for each placeholder, in order;
    - `attachment_tokens`: the sum of those tokens.

    Turns are ordered by turn number (nulls last), then role and content; duplicate rows are kept.
    Null roles, texts and parts are treated as empty. Rows with a null `conv_id` form one
    conversation.
    """
    content = _normalize_parts(turns_df, parts)
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn_attachments = F.transform(
        F.array_compact(attachment_extractor.visit_all(content)),
        lambda attachment: attachment.withField("turn", F.col("turn")),
    )
    flattened_df = turns_df.select(
        "conv_id",
        section_number("turn", section_turns).alias("section"),
        "turn",
        role.alias("role"),
        F.array_join(
            PartRenderer(template.escaper).visit_all(content), _PART_SEPARATOR
        ).alias("body"),
        turn_attachments.alias("attachments"),
    )
    opening = template.opening(F.col("role"))
    closing = template.closing(F.col("role"))
    rendered_turn = F.concat(opening, "body", closing)
    numbered_df = with_running_aggregates(
        flattened_df.withColumn(
            "chars", F.length(opening) + F.length("body") + F.length(closing)
        ),
        ["conv_id", "section"],
        nulls_last("turn", "role", "body", "attachments"),
        sums={"end": "chars"},
    )
    turn_offset = F.col("end") - F.col("chars")
    span = F.struct(
        (turn_offset + F.length(opening)).alias("start"),
        F.length("body").alias("length"),
    )
    turn_struct = F.struct(
        "row_no",
        rendered_turn.alias("written"),
        F.when(F.col("role").isin(*template.trained_roles), span).alias("loss_span"),
        "attachments",
    )
    piece = F.floor((F.col("row_no") - 1) / section_turns).alias("piece")
    pieces_df = numbered_df.groupBy("conv_id", "section", piece).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        F.min(turn_offset).alias("origin"),
    )
    return _render_turns(pieces_df, template.start)


def section_number(turn_col: str, section_turns: int = SECTION_TURNS) -> Column:
    """Return the section containing a turn number, or null if the turn number is null."""
    return F.floor(F.col(turn_col) / section_turns)


def _render_turns(pieces_df: DataFrame, start_token: str) -> DataFrame:
    """Concatenate each piece's `turns`. `origin` is the piece's code point offset in its section."""

    def rebase_span(span: Column) -> Column:
        return span.withField(
            "start", (span["start"] - F.col("origin") + len(start_token)).cast("int")
        )

    all_attachments = F.flatten("turns.attachments")
    return pieces_df.select(
        "conv_id",
        "section",
        "piece",
        F.concat(F.lit(start_token), F.array_join("turns.written", "")).alias(
            "formatted"
        ),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.transform(F.array_compact("turns.loss_span"), rebase_span).alias(
            "loss_spans"
        ),
        all_attachments.alias("attachments"),
        F.aggregate(
            all_attachments, F.lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"]
        ).alias("attachment_tokens"),
    )


def _normalize_parts(turns_df: DataFrame, parts: str | None) -> Column:
    """Return each turn's content as an array of parts with the full `PART_FIELDS` schema."""
    if parts is None:
        return F.array(make_part(type=F.lit("text"), text=F.col("text")))
    present_fields = PART_FIELDS.keys() & set(
        turns_df.schema[parts].dataType.elementType.names
    )
    normalized = F.transform(
        parts, lambda part: make_part(**{name: part[name] for name in present_fields})
    )
    return F.coalesce(normalized, F.array())
