"""Chat formatting with a loss mask, for templates that are known only by what they render.

Successive prefixes of a conversation are rendered and compared. What a turn adds is its
span; where two renderings that differ in one letter of the turn's text part is where its
text begins. A template whose output for a longer prefix does not start with the shorter
one rewrites history: spans of earlier turns would be wrong, so such conversations are
marked and get no mask.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.shared import small_batches
from plantlens.workers import ship_by_value

ship_by_value(__name__)

Turn = tuple[str, str]
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash between "<" and "|", so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, with those inside texts escaped."""
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), ' ')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def parse_turns(formatted: str) -> list[Turn]:
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def text_spans(turns: list[Turn], render: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each text's span in it; None if the template rewrites history."""
    before, spans = render([]), []
    for i, (role, _) in enumerate(turns):
        now = render(turns[:i + 1])
        a, b = (render([*turns[:i], (role, letter)]) for letter in "ab")
        start = len(os.path.commonprefix([a, b]))
        if not now.startswith(before) or start < len(before):
            return render(turns), None
        spans.append((start, len(now) - (len(a) - start - 1)))
        before = now
    return before, spans


def format_conversations(turns: DataFrame, render: Callable[[list[Turn]], str] = render_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text): one row per conversation with its loss mask.

    Returns conv_id, formatted, mask (start and end, in characters, of every text of
    ``trained_role``) and rewrites_history. Turns follow their number; equal numbers follow
    role and text, and repeated rows are repeated turns. Null roles and texts are empty.
    """
    key = turns.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.column("turns").to_pylist():
                own = [(turn["role"] or "", turn["text"] or "") for turn in conversation]
                text, spans = text_spans(own, render)
                mask = spans and [{"start": a, "end": b} for (a, b), (role, _) in zip(spans, own) if role == trained_role]
                rows.append((text, mask, spans is None))
            texts, masks, rewrites = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()),
                 pa.array(masks, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(rewrites, pa.bool_())],
                ["conv_id", "formatted", "mask", "rewrites_history"])

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(formatted, f"conv_id {key}, formatted string, mask array<struct<start long, end long>>, "
                                         "rewrites_history boolean")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and describe each from the formatted text alone."""
    formatted = format_conversations(turns)
    key = turns.schema["conv_id"].dataType.simpleString()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "formatted"):
            rows = []
            for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("mask").to_pylist()):
                own = parse_turns(text)
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in mask or ())
                rows.append((len(own), digest("".join(f"{role}\n{said}\n" for role, said in own)), len(loss), digest(loss), len(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *map(pa.array, zip(*rows))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(describe, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
