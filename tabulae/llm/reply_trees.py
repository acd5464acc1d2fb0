"""Trees of replies as training conversations: one formatted text for each chosen branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm.staging import staged

# A turn is START, its text and END. A turn of anyone but the assistant has its
# role and text between OPEN and CLOSE instead of before END.
START, END, OPEN, CLOSE = "<s>", "</s>", "[INST]", "[/INST]"
ASSISTANT = "assistant"
# A control string, whatever number of backslashes stands behind its bracket.
_CONTROL = r"(\\*/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """Put one backslash into every control string, so that none is left in a text."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: take one backslash out of every control string that has any."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1$2")


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees: each row replies to the one before.

    Rows of equal turn are ordered by role and text. Rows without a conv_id are left out.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").alias("tree"), place.alias("node"), F.when(place > 1, place - 1).alias("parent"),
        "role", F.coalesce("text", F.lit("")).alias("text"), F.lit(0.0).alias("score"),
    )


def branches(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, node, depth) for every path from a leaf up to its root; depth 0 is the leaf.

    Each self-join doubles the length of the paths known so far, so long
    conversations take few joins. A node whose parent is missing is a root.
    Nodes that reply to each other in a circle have no root and are left out.
    """
    parents = nodes.filter("parent IS NOT NULL").select("tree", F.col("parent").alias("node"))
    leaves = nodes.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    paths = staged(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("depth")), "branches")
    known = nodes.select("tree", F.col("node").alias("above"))
    up = nodes.select("tree", "node", F.col("parent").alias("above")).join(known, ["tree", "above"]).select("tree", "node", "above")
    up = staged(up, "replies")
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest:
        further = paths.join(up, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("depth") + step).alias("depth"))
        paths = staged(paths.unionByName(further), "branches")
        step *= 2
        if step < longest:
            next_up = up.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
            up = staged(up.join(next_up, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), "replies")
    rootless = paths.groupBy("tree", "leaf").agg((F.count("*") > F.count_distinct("node")).alias("circle")).filter("circle")
    return paths.join(rootless, ["tree", "leaf"], "left_anti")


def format_conversations(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best branches of each tree as text: (tree, leaf, score, conversation, loss_mask).

    ``nodes`` has tree, node (unique in its tree), parent, role, text and score.
    Branches rank by mean score, ties by leaf; ``per_tree`` of them stay.
    ``loss_mask`` lists (start, chars) of the assistant's texts in the
    conversation, in characters. Null texts and roles count as empty, null
    scores as 0. An empty table gives an empty one.
    """
    turns = branches(nodes).join(nodes.drop("parent"), ["tree", "node"])
    role, body = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    turns = turns.select("tree", "leaf", "depth", F.coalesce("score", F.lit(0.0)).alias("score"), (role == ASSISTANT).alias("trained"), role.alias("role"), body.alias("body"))
    # Roles are written like parts of a web address, so they hold no line end and no bracket.
    other = F.concat(F.lit(START + OPEN), F.url_encode("role"), F.lit("\n"), "body", F.lit(CLOSE))
    turns = turns.withColumn("turn", F.when(F.col("trained"), F.concat(F.lit(START), "body", F.lit(END))).otherwise(other))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("depth"))
    start = F.sum(F.length("turn")).over(before) - F.length("turn") + len(START)
    span = F.when(F.col("trained"), F.struct(start.alias("start"), F.length("body").alias("chars")))
    texts = (
        turns.withColumn("span", span).groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("place"), "turn"))).alias("turns"), F.sort_array(F.collect_list("span")).alias("loss_mask"))
        .select("tree", "leaf", "score", F.array_join("turns.turn", "").alias("conversation"), "loss_mask")
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return texts.withColumn("rank", rank).filter(F.col("rank") <= per_tree).drop("rank")


def parsed_turns(conversation: Column) -> Column:
    """The (role, text) pairs that a formatted conversation was made of."""

    def turn(part: Column) -> Column:
        inner = F.substr(part, F.lit(len(OPEN) + 1), F.length(part) - len(OPEN + CLOSE))
        role = F.substring_index(inner, "\n", 1)
        other = F.struct(F.url_decode(role).alias("role"), unescaped(F.substr(inner, F.length(role) + 2)).alias("text"))
        own = F.struct(F.lit(ASSISTANT).alias("role"), unescaped(F.substr(part, F.lit(1), F.length(part) - len(END))).alias("text"))
        return F.when(part.startswith(OPEN), other).otherwise(own)

    parts = F.split(conversation, START)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turns and text under the loss mask."""
    made = format_conversations(replies_in_order(turns))
    said = parsed_turns(F.col("conversation"))
    trained = F.transform("loss_mask", lambda s: unescaped(F.substr("conversation", s["start"].cast("int") + 1, s["chars"])))
    read = made.select(F.col("tree").alias("conv_id"), said.alias("turns"), F.array_join(trained, "").alias("loss"), F.length("conversation").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
