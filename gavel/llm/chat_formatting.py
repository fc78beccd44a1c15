"""Format conversations as training text with a compiled template, and read them back."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.chat_template import Controls, compile_template

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: What texts may not contain unescaped: this format's own marks and those of
#: other widespread chat formats.
CONTROLS = (TURN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role|escape }}" + BODY
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text|escape }}{% endgeneration %}"
    + "{% else %}{{ m.text|escape }}{% endif %}" + END + "{% endfor %}"
)


def format_conversations(
    conversations: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``spans``, the
    character ranges that a model is trained to produce.

    Rows are taken in order of ``turn``, ties by role and text, null turns
    first. A null role or text is empty. Repeated rows are turns of their own.
    """
    turns = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turns)).alias("turns"))

    @F.pandas_udf("formatted string, spans array<struct<start: int, stop: int>>")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        render = compile_template(template, Controls(controls))
        rows = [render([{"role": r, "text": t} for r, t in zip(*both)]) for both in zip(roles, texts)]
        spans = [[{"start": a, "stop": b} for a, b in spans] for _, spans in rows]
        return pd.DataFrame({"formatted": [text for text, _ in rows], "spans": spans})

    return grouped.select("conv_id", rendered("turns.role", "turns.text").alias("out")).select("conv_id", "out.*")


def read_conversations(formatted: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """The turns and the trained text found in the output of
    ``format_conversations`` with the standard template: ``roles``, ``texts``
    and ``trained``, arrays of unescaped strings."""

    @F.pandas_udf("roles array<string>, texts array<string>, trained array<string>")
    def parsed(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        marks, rows = Controls(controls), []
        for text, *spans in zip(texts, starts, stops):
            found: dict[str, list[str]] = {TURN: [], BODY: [], END: []}
            pieces = marks.strings.split(text)
            for mark, piece in zip(pieces[1::2], pieces[2::2]):
                found[mark].append(marks.unescape(piece))
            rows.append((found[TURN], found[BODY], [marks.unescape(text[a:b]) for a, b in zip(*spans)]))
        return pd.DataFrame(rows, columns=["roles", "texts", "trained"])

    read = parsed("formatted", "spans.start", "spans.stop").alias("read")
    return formatted.select("*", read).select(*formatted.columns, "read.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and give sizes and digests of
    its turns and of the text under the loss mask."""
    read = read_conversations(format_conversations(conversations))
    turns = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
