"""Chat formatting: pick the best branch of every reply tree and write it as one training text.

Messages form trees through their parent links. Self-joins that double their reach enumerate
each branch from root to leaf: after k rounds a message knows its ancestor 2^k steps up, so a
branch of n messages takes about log2(n) joins, never n. Branches are ranked by their summed
score and each chosen branch becomes one text. Everything is built from DataFrame functions.

Defined results for odd input: a null role or text counts as empty; a parent that is missing
from the tree makes its child a root; repeated message ids keep one row (the largest by score,
role and text); messages that reply to each other in a circle have no root and are left out;
rows with a null tree or message id are left out. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcile.session import cut_lineage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: backslashes are doubled, then `<|` becomes `<\\|`."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own line breaks are written as `<\\n|`."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n|"), F.lit("\n")))


def branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The `keep` best root-to-leaf branches of every tree: tree, branch (leaf id), rank, place, message.

    `messages` has the columns tree, message, parent and score. A branch's score is the sum of
    its messages' scores (null counts as 0); equal branches rank by the smaller leaf id.
    """
    ids = messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("__known"))
    nodes = messages.join(ids, ["tree", "parent"], "left").select(
        "tree",
        "message",
        F.when(F.col("__known"), F.col("parent")).alias("up"),
        F.lit(1).alias("length"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
    )
    jumps = [cut_lineage(nodes)]
    rows = jumps[0].count()
    while 2 ** len(jumps) <= 2 * rows and not jumps[-1].where("up is not null").isEmpty():
        far = jumps[-1].select(
            "tree", F.col("message").alias("up"), F.col("up").alias("__up"), F.col("length").alias("__length"), F.col("total").alias("__total")
        )
        # Messages that have reached their root take no further part in the joins.
        jumps.append(
            cut_lineage(
                jumps[-1]
                .where("up is not null")
                .join(far, ["tree", "up"], "left")
                .select(
                    "tree",
                    "message",
                    F.col("__up").alias("up"),
                    (F.col("length") + F.coalesce("__length", F.lit(0))).alias("length"),
                    (F.col("total") + F.coalesce("__total", F.lit(0.0))).alias("total"),
                )
                .unionByName(jumps[-1].where("up is null"))
            )
        )
    parents = jumps[0].where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    leaves = jumps[-1].where("up is null").join(parents, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
    chosen = cut_lineage(leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep))

    def of_length(condition: str) -> DataFrame:
        return chosen.where(condition).select("tree", F.col("message").alias("branch"), "rank", F.col("length").alias("place"), "message")

    path = of_length("length = 0")
    for k, jump in reversed([*enumerate(jumps[:-1])]):
        # Each message known so far also brings in the one 2^k steps above it. A branch joins in at
        # the longest step that fits in it, so all rounds together make about two rows a message.
        path = path.unionByName(of_length(f"length > {2**k} and length <= {2 ** (k + 1)}"))
        step = F.array(
            F.struct("place", "message"),
            F.when(F.col("up").isNotNull(), F.struct((F.col("place") - 2**k).alias("place"), F.col("up").alias("message"))),
        )
        path = (
            path.join(jump.select("tree", "message", "up"), ["tree", "message"])
            .select("tree", "branch", "rank", F.explode(F.array_compact(step)).alias("__s"))
            .select("tree", "branch", "rank", "__s.place", "__s.message")
        )
    return path.unionByName(of_length("length = 1"))


def format_branches(messages: DataFrame, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Every chosen branch as one text: tree, branch, rank, formatted, loss_spans.

    `messages` has the columns tree, message, parent, role, text and score. `loss_spans` lists
    the (start, length) of each text spoken by `trained_role`, in code points of `formatted`.
    """
    best = F.max(F.struct(F.coalesce("score", F.lit(0.0)).alias("score"), "role", "text", "parent"))
    unique = (
        messages.where("tree is not null and message is not null")
        .groupBy("tree", "message")
        .agg(best.alias("__m"))
        .select("tree", "message", "__m.parent", "__m.score", "__m.role", "__m.text")
    )
    head = F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = (
        branches(unique, keep)
        .join(unique.select("tree", "message", "role", head.alias("head"), body.alias("body")), ["tree", "message"])
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n")))
    )
    so_far = Window.partitionBy("tree", "branch", "rank").orderBy("place")
    start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    return (
        turns.withColumn("span", span)
        .groupBy("tree", "branch", "rank")
        .agg(F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("t"))
        .select(
            "tree",
            "branch",
            "rank",
            F.array_join(F.col("t.piece"), "").alias("formatted"),
            F.array_compact(F.col("t.span")).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with escapes undone."""
    parts = F.split(formatted, TURN_START.replace("|", "\\|"))
    parts = F.slice(parts, F.lit(2), F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(TURN_END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation (conv_id, turn, role, text) and describe what reads back from the text.

    A conversation is a reply chain: each row answers the one before it by turn. Rows of equal
    turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    messages = conversations.select("conv_id", "role", "text", place.alias("message")).select(
        F.col("conv_id").alias("tree"),
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    texts = format_branches(cut_lineage(messages))
    read = texts.select(
        F.col("tree").alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
