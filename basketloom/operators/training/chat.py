"""Assembling conversations from their turns, and rendering them as training text."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Text of the standard template. Models fine-tuned on it expect an exact match, including the runs of spaces.
_SYSTEM_PROMPT_SENTENCES = (
    "A chat between a curious user and an artificial intelligence assistant.",
    "The assistant gives helpful, detailed, and polite answers to the user's questions.",
)
_USER_LABEL = "USER: "
_ASSISTANT_LABEL = "ASSISTANT: "
_TEMPLATE_WHITESPACE = " " * 28


@dataclass(frozen=True)
class RoleStyle:
    """The prefix and suffix around a message body, and whether to append the template's end marker."""

    prefix: str
    suffix: str = ""
    ends: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered conversation. Roles match exactly; unknown or null roles use ``other_roles``."""

    preamble: str
    roles: Mapping[str, RoleStyle]
    other_roles: RoleStyle
    image_marker: str = "<image>"
    end_marker: str = "</s>"

    @classmethod
    def with_gap(cls, separator: str) -> "ChatTemplate":
        """Build the standard template with a custom separator.

        ``separator`` is inserted after each system prompt sentence, before user turns and after every message body.
        """
        return cls(
            preamble="".join(
                f"{sentence} {separator}" for sentence in _SYSTEM_PROMPT_SENTENCES
            ),
            roles={"user": RoleStyle(separator + _USER_LABEL, separator + " ")},
            other_roles=RoleStyle(_ASSISTANT_LABEL, separator, ends=True),
        )


STANDARD_TEMPLATE = ChatTemplate.with_gap(_TEMPLATE_WHITESPACE)
COMPACT_TEMPLATE = ChatTemplate.with_gap("")


def build_examples(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Deduplicate ``(id, turn, role, text)`` rows and group them into ordered ``messages`` of one text block each."""
    content = array(struct(lit("text").alias("type"), "text"))
    turn_struct = struct(
        "turn", struct("role", content.alias("content")).alias("message")
    )
    return (
        turns.select(id_col, "turn", "role", "text")
        .groupBy(id_col)
        .agg(sort_array(collect_set(turn_struct))["message"].alias("messages"))
        .select(id_col, size("messages").alias("n_messages"), "messages")
    )


def render_chat(
    examples: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Render each example's ``messages`` into a ``text`` column, skipping nulls and blocks of unknown type."""

    def render_block(block: Column) -> Column:
        return when(block["type"] == "text", block["text"]).when(
            block["type"] == "image", template.image_marker
        )

    def render_message(message: Column) -> Column:
        body = transform(message["content"], render_block)

        def apply_style(style: RoleStyle) -> Column:
            suffix = style.suffix + (template.end_marker if style.ends else "")
            return concat_ws("", lit(style.prefix), body, lit(suffix))

        text = when(message.isNull(), "")
        for role, style in template.roles.items():
            text = text.when(message["role"] == role, apply_style(style))
        return text.otherwise(apply_style(template.other_roles))

    return examples.withColumn(
        "text",
        concat_ws("", lit(template.preamble), transform("messages", render_message)),
    )
