"""Format conversations as training windows of bounded size.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside roles and texts are escaped reversibly, so only the template's
own ones mark turns.

Prefix sums of the turns' token estimates cut a conversation into spans of whole
turns.  Each window holds one span, after the conversation's system turn and the
last turns of the span before it, as far as they fit the history budget.  The
loss mask covers every assistant text once: where a turn is repeated, it is
masked out.

All steps are column expressions and window functions.  Edge cases: a NULL role
or text is empty; a turn too long for a window is kept whole in a window of its
own; repeated turns are turns of their own, ordered by role and text; rows
without a conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Bytes of text in a token, and tokens of a turn's frame, for the estimate.
_BYTES_A_TOKEN, _FRAME = 4, 4


def escaped(text: Column) -> Column:
    """Text without any ``<|``: a backslash guards backslashes and the bar after ``<``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: conv_id, window, text, loss_spans and n_repeated.

    ``turns`` has conv_id, turn, role and text.  ``loss_spans`` lists start
    (from 1) and length, in characters of the window's text, of what is to be
    learned; the first ``n_repeated`` turns of a window occur in an earlier one.
    """
    if not 0 <= history < budget:
        raise ValueError("history takes a part of the budget")
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    tokens = F.ceil(F.octet_length("text") / _BYTES_A_TOKEN) + _FRAME
    rows = rows.withColumns({"system": system, "tokens": F.when(system, F.lit(0)).otherwise(tokens), "kept": F.first(F.when(system, tokens).otherwise(F.lit(0))).over(so_far)})
    # half a window for where spans are cut, half for the turn that runs over
    half = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("kept")) / 2))
    long_turn = (F.col("tokens") > half).cast("long")
    rows = rows.withColumns({"begin": F.sum("tokens").over(so_far) - F.col("tokens"), "long_turns": F.sum(long_turn).over(so_far), "long_turn": long_turn, "half": half})
    rows = rows.withColumn("cut", F.struct("long_turns", "long_turn", F.floor(F.col("begin") / F.col("half"))))
    opens = (F.col("place") > 1) & ~F.lag("system", 1, False).over(order) & (F.col("cut") != F.lag("cut").over(order))
    rows = rows.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn("span", F.sum("opens").over(so_far))
    rows = rows.withColumns({
        "last": F.max("span").over(Window.partitionBy("conv_id")),
        "span_end": F.max(F.col("begin") + F.col("tokens")).over(Window.partitionBy("conv_id", "span")),
    })
    again = (F.col("span") < F.col("last")) & (F.col("span_end") - F.col("begin") <= history)
    windows = F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last")).when(again, F.array("span", F.col("span") + 1)).otherwise(F.array("span"))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR))
    placed = rows.select("conv_id", "place", "role", "span", head.alias("head"), escaped(F.col("text")).alias("body"), F.explode(windows).alias("window"))
    placed = placed.select("conv_id", "window", "place", "role", (F.col("window") > F.col("span")).alias("repeated"), F.length("head").alias("skip"), F.length("body").alias("length"), F.concat("head", "body", F.lit(END)).alias("turn"))
    within = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("turn")).over(within) - F.length("turn") + F.col("skip") + 1
    placed = placed.withColumn("start", start.cast("int")).withColumn("learned", (F.col("role") == "assistant") & ~F.col("repeated"))
    # a window's turns are bounded by the budget
    joined = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "learned", "start", "length"))).alias("turns"), F.count_if("repeated").alias("n_repeated"))
    return joined.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        "n_repeated",
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and learned texts of each window, from its text and mask alone.

    Returns conv_id, window, turns (role and text of those that no earlier
    window has), learned (the texts under the loss mask) and n_chars.
    """
    parts = F.split("text", END.replace("|", r"\|"))
    new = F.slice(parts, F.col("n_repeated").cast("int") + 1, F.size(parts) - 1 - F.col("n_repeated").cast("int"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, SEPARATOR, 1)
        text = F.substr(part, F.length(role) + len(SEPARATOR) + 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescaped(text).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("text"), s["start"], s["length"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), learned.alias("learned"), F.length("text").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Check sums of each conversation as read back from its windows."""
    read = read_windows(windows).withColumn("turns_text", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
    read = read.select("conv_id", "window", F.size("turns").alias("n"), "turns_text", F.array_join("learned", "").alias("loss_text"), "n_chars")
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), F.sort_array(F.collect_list(F.struct("window", "turns_text", "loss_text"))).alias("w"))
    turns, loss = (F.array_join(f"w.{field}", "") for field in ("turns_text", "loss_text"))
    return whole.select("conv_id", "n_turns", F.sha2(turns.cast("binary"), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
