"""Typed parts of a chat turn, and visitors that convert them to column expressions."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schema of a part. Only `type` is required; attachments add a `uri` and type-specific size fields.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}


def make_part(**fields: Column) -> Column:
    """Build a part struct from the given fields, setting the rest to null."""
    return F.struct(
        *(
            F.lit(fields.get(name)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a part's type.

    A part with a null type is treated as text. A part with an unknown type is treated as a
    document, so that its `uri` is not lost.
    """

    def visit(self, part: Column) -> Column:
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    def visit_all(self, parts: Column) -> Column:
        return F.transform(parts, lambda part: self.visit(part))

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class Escaper:
    """Breaks up control strings by a backslash after their first character.

    Anything that already looks escaped gets one more, so that the change can be undone exactly.
    """

    def __init__(self, control_strings: Iterable[str]) -> None:
        control_strings = sorted(set(control_strings))
        self._heads = "|".join(
            sorted({re.escape(control[0]) for control in control_strings})
        )
        self._tails = "|".join(re.escape(control[1:]) for control in control_strings)
        reserved_chars = {control[0] for control in control_strings} | {"\\"}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in control_strings
        ):
            raise ValueError(
                "a control string's first character may not occur inside any of them"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"({self._heads})(?=\\*+(?:{self._tails}))", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"({self._heads})\\(?=\\*+(?:{self._tails}))", "$1"
        )


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a text part as escaped text, and an attachment as its placeholder."""

    escaper: Escaper

    def text(self, part: Column) -> Column:
        return self.escaper.escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.lit(PLACEHOLDERS["image"])

    def audio(self, part: Column) -> Column:
        return F.lit(PLACEHOLDERS["audio"])

    def document(self, part: Column) -> Column:
        return F.lit(PLACEHOLDERS["document"])


@dataclass(frozen=True)
class AttachmentExtractor(PartVisitor):
    """Extracts an attachment's `type`, `uri` and the number of `tokens` its placeholder expands to.

    Text parts yield null. An image costs one token per square patch. An attachment whose size
    fields are missing or not positive falls back to `unmeasured_tokens`.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    unmeasured_tokens: int = 256

    def text(self, part: Column) -> Column:
        return F.lit(None)

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_if_positive(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._entry("image", part, patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        return self._entry(
            "audio", part, _ceil_if_positive(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._entry(
            "document", part, _ceil_if_positive(part["pages"]) * self.tokens_per_page
        )

    def _entry(self, part_type: str, part: Column, token_count: Column) -> Column:
        return F.struct(
            F.lit(part_type).alias("type"),
            part["uri"].alias("uri"),
            F.coalesce(token_count, F.lit(self.unmeasured_tokens))
            .cast("bigint")
            .alias("tokens"),
        )


def _ceil_if_positive(value: Column) -> Column:
    """Round `value` up if it is positive and below 2**31; otherwise return null."""
    return F.when((value > 0) & (value < 2.0**31), F.ceil(value))
