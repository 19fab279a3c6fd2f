"""Preference pairs for training: one prompt and two masked completions.

The longest run of turns with which the chosen and the rejected conversation both begin
is rendered once, as the prompt; what follows in each is a completion. Only assistant
turns of completions are trained on: ``loss_start`` and ``loss_end`` bound the trained
characters of each rendered turn (equal: none).

The result has a row per turn, in the order of ``turn``, so a conversation of any length
is never gathered in one place. Turns are compared by number; a missing turn ends the
common prefix. Null roles and texts are empty. Of several rows for one turn the smallest
counts. A pair of equal conversations is all prompt; one without a counterpart is all
completion. Rows without a pair, side or turn are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CHOSEN, REJECTED = "chosen", "rejected"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def format_preferences(turns: DataFrame, end: str = "<|end|>\n") -> DataFrame:
    """Turns (pair_id, side, turn, role, text) as rendered rows (pair_id, part, turn, role, text, loss_start, loss_end)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = (
        turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin(CHOSEN, REJECTED))
        .groupBy("pair_id", "side", "turn").agg(F.min(F.struct(role.alias("role"), text.alias("text"))).alias("said"))
        .select("pair_id", "side", "turn", "said.role", "said.text")
    )
    content = F.sha2(F.concat_ws("\x00", F.length("role"), "role", "text"), 256)
    both = turns.select("pair_id", "turn", content.alias("content")).groupBy("pair_id", "turn").agg(
        ((F.count("*") == 2) & (F.min("content") == F.max("content"))).alias("equal")
    )
    parts = both.groupBy("pair_id").agg(F.min(F.when(~F.col("equal"), F.col("turn"))).alias("parting"))
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    rendered = F.concat(header(F.col("role")), "text", F.lit(end))
    trained = ~common & (F.col("role") == "assistant")
    begin = F.when(trained, F.length(header(F.col("role")))).otherwise(0)
    return turns.join(parts, "pair_id").where(~common | (F.col("side") == CHOSEN)).select(
        "pair_id", F.when(common, "prompt").otherwise(F.col("side")).alias("part"), "turn", "role",
        rendered.alias("text"), begin.alias("loss_start"), F.when(trained, F.length(rendered)).otherwise(0).alias("loss_end"),
    )
