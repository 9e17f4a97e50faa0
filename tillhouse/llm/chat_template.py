r"""A chat template that round-trips losslessly for any message content.

A turn is ``<|turn|>role<|text|>text<|end|>``. Control strings in a role or text are escaped by inserting
a backslash after the first character, even if there are already backslashes there: ``</s>`` becomes
``<\/s>``, which becomes ``<\\/s>``. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# This template's delimiters, plus the special tokens of common tokenizers and templates.
CONTROL_STRINGS = (
    TURN,
    TEXT,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

_BLOCK_CHARS = 1024


def _build_control_prefix_pattern(suffix: str) -> str:
    # The leading character class means ordinary text needs only one check per character.
    first_chars = re.escape("".join(sorted({token[0] for token in CONTROL_STRINGS})))
    tail_patterns = (
        rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
        for token in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?={'|'.join(tail_patterns)}){suffix}"


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return F.regexp_replace(text, _build_control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of :func:`escape`."""
    return F.regexp_replace(text, _build_control_prefix_pattern(r"\\"), "$1")


def format_turn(role: Column, escaped_text: Column) -> Column:
    """Format one turn. The text ends ``len(END)`` characters before the end of the result."""
    return F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escaped_text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(TURN) + 1))
        text = F.split_part(turn, F.lit(TEXT), F.lit(2))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END)), ""), parse_turn
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text of the given spans.

    Locating a code point requires a scan from the start of the string, so the conversation is first split
    into blocks. This keeps the runtime linear in its length, regardless of the number of spans.
    """

    def read_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            F.floor(span[bound] / _BLOCK_CHARS).cast("int")
            for bound in ("start", "end")
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return unescape(
            F.substr(
                block_text,
                span["start"] % _BLOCK_CHARS + 1,
                span["end"] - span["start"],
            )
        )

    # Bind the blocks to a lambda argument so they are computed once instead of once per span.
    wrapped_blocks = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    )
    return F.array_join(
        F.transform(
            wrapped_blocks,
            lambda blocks: F.transform(spans, lambda span: read_span(blocks, span)),
        )[0],
        "",
    )
