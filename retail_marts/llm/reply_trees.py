"""Reply trees: pick the best root-to-leaf paths and format each as one conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.common import stored

# Marks of the chat template. Texts and roles are escaped so that no mark can occur in them.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

MAX_DOUBLINGS = 32


def escape(text: Column) -> Column:
    """Doubles backslashes and splits every `<|`, the start of all marks."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def as_messages(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as a reply tree in which each row answers the row before it.

    Rows follow `turn`; equal turns follow role and text, nulls first, so
    repeated rows stay and have a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The members of the `keep` best root-to-leaf paths of every tree.

    `messages` has tree, node, parent (null at a root) and score; a null score
    counts as 0. Paths rank by mean score, then by the smaller leaf. Returns
    tree, leaf, node, depth (1 at the root). Self-joins double the reach of
    every link, so a path of n messages takes about log2(n) joins. Messages
    whose parent is missing start a tree path of their own.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    jumps = [stored(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
                    .join(known.withColumn("known", F.lit(True)), ["tree", "parent"], "left")
                    .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
                            F.lit(1).cast("long").alias("hops")))]
    leaves = jumps[0].join(jumps[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    while not jumps[-1].where("up IS NOT NULL").isEmpty():
        if len(jumps) > MAX_DOUBLINGS:
            raise ValueError("reply links form a cycle")
        low = jumps[-1]
        high = low.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                          F.col("score").alias("more"), F.col("hops").alias("further"))
        going = low.where("up IS NOT NULL").join(high, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("hops") + F.col("further")).alias("hops"))
        jumps.append(stored(low.where("up IS NULL").unionByName(going)))
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("hops")), "node")
    members = (jumps[-1].join(leaves.select("tree", "node"), ["tree", "node"], "left_semi")
               .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= keep)
               .select("tree", F.col("node").alias("leaf"), "node", F.col("hops").alias("depth")))
    for level in range(len(jumps) - 2, -1, -1):
        members = stored(members)
        above = jumps[level].where("up IS NOT NULL").select("tree", "node", "up")
        members = members.unionByName(members.join(above, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("depth") - (1 << level)).alias("depth")))
    return members


def format_conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One formatted conversation per chosen path.

    Returns tree, leaf, formatted and loss_spans: the places of the assistant
    texts in the UTF-8 bytes of `formatted`, as (start, length). Null roles
    and texts count as empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    parts = best_paths(messages, keep).join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "depth",
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"),
        F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"))
    before = Window.partitionBy("tree", "leaf").orderBy("depth")
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    placed = parts.withColumn("start", F.sum(size).over(before) - F.octet_length("body") - len(END))
    turns = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "learned", F.concat("head", "body", F.lit(END)).alias("part"), "start",
        F.octet_length("body").cast("long").alias("length")))).alias("turns"))
    return turns.select(
        "tree", "leaf", F.array_join(F.col("turns.part"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        sides = F.split(part, r"<\|text\|>")
        return F.struct(unescape(F.substring(sides[0], len(TURN) + 1, 1 << 30)).alias("role"),
                        unescape(sides[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != ""), turn)


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, joined with nothing between."""
    raw = formatted.cast("binary")
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats linear conversations and reports, read back from the output, what each holds."""
    made = format_conversations(as_messages(turns)).select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
