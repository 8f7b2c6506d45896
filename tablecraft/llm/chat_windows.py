"""Chat formatting: conversations as training windows with a bounded number of tokens.

Prefix sums of turn tokens cut a conversation into spans of ``budget`` tokens, which tasks handle
apart.  Inside a span, turns join a window until the next one would take it past ``budget``; no turn
is cut.  Every window after the first begins with the system turn and with the last turns before it,
up to ``history`` tokens; these count towards the budget and stay out where they don't fit.  The loss
mask covers the text of each assistant turn once, where it is new; repeated turns are masked.

A turn is written as ``### role: text</turn>`` and a line feed.  Control strings inside a text are
escaped with a backslash, and ``turns_of`` reads the exact turns back.

Defined results: a NULL role or text is empty; turns of equal number are ordered by role and text,
repeated rows are repeated turns; rows whose conversation is NULL form one conversation.  A turn
longer than the budget has a window of its own, as long as the turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablecraft.llm.common import WORD, running_totals

OPEN, CLOSE = "### ", "</turn>\n"
#: Control strings and what stands for them inside texts; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("</turn>", "\\l/turn>"), (": ", "\\c "))
#: Tokens that the markers of a turn take besides its words.
TURN_OVERHEAD = 4
#: Turn numbers of a conversation that one task may hold together.
TURNS_PER_BUCKET = 10_000


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for safe, plain in (("\\h", "#"), ("\\l", "<"), ("\\c", ":"), ("\\b", "\\")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def chat_windows(turns: DataFrame, budget: int = 512, history: int = 128) -> DataFrame:
    """Format (conv_id, turn, role, text) rows.

    ``history`` is at most ``budget``.  Returns per window: conv_id, window (the tokens before its
    first new turn, which put windows in order), formatted text, ``n_repeated`` turns at its start, and
    ``loss``, the character spans that count for training.
    """
    rows = turns.select(
        F.struct(F.col("conv_id")).alias("conv"), F.coalesce(F.col("turn"), F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = (rows.withColumn("is_system", F.col("role") == "system")
            .withColumn("tokens", (F.regexp_count("text", F.lit(WORD)) + TURN_OVERHEAD).cast("long"))
            .withColumn("part", F.floor(F.col("turn") / TURNS_PER_BUCKET)))
    order = [F.col("turn"), F.col("role"), F.col("text")]
    placed = running_totals(rows, "conv", "part", order, {"before": "tokens"})
    placed = placed.withColumn("span", F.floor(F.col("before") / budget))
    turn = lambda fresh: F.struct("before", "tokens", "is_system", "role", "text", F.lit(fresh).alias("fresh"))
    spans = placed.groupBy("conv", "span").agg(
        F.min("before").alias("start"), F.min(F.when(F.col("is_system"), turn(False))).alias("system"))
    along = Window.partitionBy("conv").orderBy("span")
    spans = (spans.withColumn("next_span", F.lead("span").over(along))
             .withColumn("next_start", F.lead("start").over(along))
             .withColumn("system", F.min("system").over(along.rowsBetween(Window.unboundedPreceding, -1))))
    own = placed.join(spans.select("conv", "span", "next_span", "next_start"), ["conv", "span"])
    recent = own.where(F.col("next_span").isNotNull() & ~F.col("is_system")
                       & (F.col("next_start") - F.col("before") <= history))
    turns = (own.select("conv", "span", turn(True).alias("t"))
             .unionByName(recent.select("conv", F.col("next_span").alias("span"), turn(False).alias("t")))
             .unionByName(spans.where(F.col("system").isNotNull()).select("conv", "span", F.col("system").alias("t"))))
    near = turns.groupBy("conv", "span").agg(F.sort_array(F.collect_list("t")).alias("near"))
    windows = near.select("conv", F.explode(_fill(F.col("near"), budget, history)).alias("p"))
    return _format(windows.withColumn("window", F.filter("p", lambda t: t["fresh"])[0]["before"]))


def _fill(near: Column, budget: int, history: int) -> Column:
    """The windows of a span, each an array of turns, from its fresh turns and those that they may repeat."""
    tokens = lambda turns: F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t["tokens"])

    def opening(t: Column) -> Column:
        """The turns that a window repeats if ``t`` is its first new one."""
        room = F.lit(budget) - t["tokens"]
        system = F.slice(F.filter(near, lambda x: x["is_system"] & (x["before"] < t["before"])), 1, 1)
        system = F.filter(system, lambda x: x["tokens"] <= room)
        last = F.filter(near, lambda x: ~x["is_system"] & (x["before"] < t["before"]) & (
            t["before"] - x["before"] <= F.least(F.lit(history), room - tokens(system))))
        return F.transform(F.array_sort(F.concat(system, last)), lambda x: x.withField("fresh", F.lit(False)))

    def add(windows: Column, t: Column) -> Column:
        last = F.get(windows, F.size(windows) - 1)
        return F.when(tokens(last) + t["tokens"] <= budget,
                      F.concat(F.slice(windows, 1, F.size(windows) - 1), F.array(F.concat(last, F.array(t))))
                      ).otherwise(F.concat(windows, F.array(F.concat(opening(t), F.array(t)))))

    kind = "struct<before:bigint,tokens:bigint,is_system:boolean,role:string,text:string,fresh:boolean>"
    return F.aggregate(F.filter(near, lambda t: t["fresh"]), F.array().cast(f"array<array<{kind}>>"), add)


def _format(windows: DataFrame) -> DataFrame:
    head = lambda p: F.concat(F.lit(OPEN), escape(p["role"]), F.lit(": "))
    written = windows.withColumn("w", F.transform("p", lambda p: F.struct(
        head(p).alias("head"), escape(p["text"]).alias("body"),
        (p["fresh"] & (p["role"] == "assistant")).alias("counts"))))
    spans = F.aggregate(
        "w", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda a, w: F.struct(
            (a["at"] + F.length(w["head"]) + F.length(w["body"]) + len(CLOSE)).alias("at"),
            F.when(w["counts"], F.concat(a["loss"], F.array(F.struct(
                (a["at"] + F.length(w["head"])).alias("start"), F.length(w["body"]).alias("length")))))
            .otherwise(a["loss"]).alias("loss")),
        lambda a: a["loss"])
    return written.select(
        F.col("conv.conv_id").alias("conv_id"), "window",
        F.array_join(F.transform("w", lambda w: F.concat(w["head"], w["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.size(F.filter("p", lambda p: ~p["fresh"])).alias("n_repeated"), spans.alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The (role, text) turns of a formatted window."""
    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), ": ", 1)).alias("role"),
        unescape(F.substr(x, F.locate(": ", x) + 2)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and digest what they hold, per conversation."""
    windows = chat_windows(turns)
    fresh = F.slice(turns_of(F.col("formatted")), F.col("n_repeated") + 1, F.size(turns_of(F.col("formatted"))))
    read = windows.select(
        "conv_id", "window", F.size(fresh).alias("n"), F.length("formatted").alias("chars"),
        F.array_join(F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"),
        loss_text(F.col("formatted"), F.col("loss")).alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "all", "loss"))).alias("w"), F.count("*").alias("n_windows"))
    text = lambda field: F.array_join(F.transform("w", lambda w: w[field]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(text("all").cast("binary"), 256).alias("turns_sha256"),
        F.length(text("loss")).cast("long").alias("loss_chars"),
        F.sha2(text("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "n_windows")
