"""Format conversations as training windows of a bounded number of tokens.

The tokens of all turns before a turn say which window it opens or joins, so turns
find their windows without being read in sequence.  Each later window repeats the
conversation's system turn and the last turns of the window before, as far as the
history budget goes.  Only assistant texts that are new in a window bear loss: each
is a target exactly once.

Turns are marked ``<|turn|>role``, a line break, the text and ``<|end|>``.  Such marks, and
those of other common templates, are broken up by a backslash and a colon where
they occur within texts; reading undoes that.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.runs import running_total

WINDOW_TOKENS = 4096
HISTORY_TOKENS = 1024
#: Token sums are first taken over so many turns in a row.
TURNS_AT_ONCE = 256

_CONTROL = r"([<\[])(?=\|turn\|>|\|end\|>|\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>)"
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)
_ESCAPED = re.compile(r"\\([\\:n])")
_PLAIN = {"\\": "\\", ":": "", "n": "\n"}


def escape(text: Column) -> Column:
    """Break up control strings; :func:`unescape` gives the text back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\:")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _token_counts(tokenizer_file: str):
    @F.pandas_udf(T.IntegerType())
    def count(text: pd.Series) -> pd.Series:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        return pd.Series([len(x.ids) for x in tokenizer.encode_batch(text.tolist(), add_special_tokens=False)], dtype="int32")

    return count


def chat_windows(conversations: DataFrame, tokenizer_file: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """``conv_id``, ``window`` (ascending), ``text``, ``n_repeated`` turns at its start, and ``loss_spans``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, missing numbers first, and equal ones by
    role and text; repeated rows are turns of their own.  A null role or text counts
    as empty, and rows without ``conv_id`` form one conversation.  A window exceeds
    the budget only where a single turn, with the system turn and its history, does.
    ``loss_spans`` are character positions in ``text``, ends exclusive.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", r"\\n")
    said = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<|turn|>"), role, F.lit("\n"))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), "role", F.length(head).alias("head"), F.length(said).alias("said"), F.concat(head, said, F.lit("<|end|>\n")).alias("text"))
    turns = turns.withColumn("tokens", _token_counts(tokenizer_file)("text")).checkpoint()
    turns = running_total(turns, ["conv_id"], F.floor(F.col("turn") / TURNS_AT_ONCE), ["turn", "role", "text"], F.col("tokens"), "before")

    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    system = turns.where(is_system).select(F.col("conv_id").alias("_conv"), F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens"))
    turns = turns.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")

    stride = (budget - history) // 2
    span = F.floor(F.col("before") / stride)
    too_long = F.coalesce("system_tokens", F.lit(0)) + history + F.col("before") + F.col("tokens") - span * stride > budget
    turns = turns.withColumn("window", span * 2 + F.when(too_long & (F.col("before") % stride > 0), 1).otherwise(0)).checkpoint()

    ends = turns.groupBy(F.col("conv_id").alias("_conv"), F.col("window").alias("_window")).agg(F.max(F.col("before") + F.col("tokens")).alias("window_end"))
    ends = ends.withColumn("next_window", F.lead("_window").over(Window.partitionBy("_conv").orderBy("_window")))
    met = turns.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("window") == F.col("_window")))

    piece = lambda kind, at, text, loss: F.struct(kind.alias("new"), at.alias("at"), text.alias("text"), "head", "said", loss.alias("loss"))
    new = met.select("conv_id", "window", piece(F.lit(1), F.col("before"), F.col("text"), F.coalesce(F.col("role") == "assistant", F.lit(False))).alias("x"))
    again = met.where(F.col("next_window").isNotNull() & (F.col("window_end") - F.col("before") <= history) & ~F.coalesce(is_system, F.lit(False)))
    repeated = again.select("conv_id", F.col("next_window").alias("window"), piece(F.lit(0), F.col("before"), F.col("text"), F.lit(False)).alias("x"))
    first = Window.partitionBy("_conv")
    openings = (
        ends.withColumn("first", F.min("_window").over(first))
        .where("_window > first")
        .join(system.select(F.col("_conv").alias("_of"), "system_text"), F.col("_conv").eqNullSafe(F.col("_of")))
        .select(F.col("_conv").alias("conv_id"), F.col("_window").alias("window"), F.lit(0).alias("head"), F.lit(0).alias("said"), "system_text")
        .select("conv_id", "window", piece(F.lit(0), F.lit(-1).cast("long"), F.col("system_text"), F.lit(False)).alias("x"))
    )
    pieces = F.sort_array(F.collect_list("x"))
    joined = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["text"])).alias("at"),
            F.when(x["loss"], F.array_append(s["spans"], F.struct((s["at"] + x["head"]).alias("start"), (s["at"] + x["head"] + x["said"]).alias("end")))).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return (
        new.unionByName(repeated)
        .unionByName(openings)
        .groupBy("conv_id", "window")
        .agg(F.array_join(F.transform(pieces, lambda x: x["text"]), "").alias("text"), F.count_if(F.col("x.new") == 0).alias("n_repeated"), joined.alias("loss_spans"))
    )
