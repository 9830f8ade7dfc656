"""The tree of conversation beginnings that a corpus shares, for reusing what was computed for a prefix.

Every distinct sequence of first turns is a node. Instead of grouping each
conversation at each of its turns, conversations are first grouped by whole
blocks of four turns: each block has a digest of everything up to its end. Where
all conversations go on with the same block, its inner turns have the same members,
so nothing more is compared. Only where siblings differ are the turns inside
their blocks grouped one by one, and by then equal blocks are one row.

What a node's subtree adds up to comes from below: blocks pass their sums to the
block 1, 2, 4, ... blocks above them, so a conversation of any length takes few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import WORD, small
from tablelearn.sources.workspace import materialize

BLOCK = 4
DIGEST = 16  # bytes of a turn's or node's digest
ROOT = b""
NOBODY = hashlib.sha256().hexdigest()


def node(above: bytes, turns: bytes) -> bytes:
    """The id of the node that some turns lead to from the one above their block."""
    return hashlib.md5(above + turns, usedforsecurity=False).digest()


def cut_blocks(turns: DataFrame, block: int) -> DataFrame:
    """Each conversation's blocks of turns, out of turns (conv, turn, digest, words).

    `above` is the id of the node before the block, `jumps` has the ids 1, 2, 4, ...
    blocks above that one, and `last` marks the block that a conversation ends in.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, ids, own, words = None, [ROOT], [], []

        def row(last: bool) -> tuple:
            k = len(ids) - 1
            return conv, k, ids[k], [ids[k - (1 << j)] for j in range(k.bit_length())], b"".join(own), list(words), last

        for batch in batches:
            rows = []
            for c, digest, n in zip(batch["conv"].tolist(), batch["digest"], batch["words"].tolist(), strict=True):
                if own and (c != conv or len(own) == block):
                    rows.append(row(c != conv))
                    ids.append(node(ids[-1], b"".join(own)))
                    own, words = [], []
                if c != conv:
                    conv, ids = c, [ROOT]
                own.append(digest)
                words.append(n)
            yield pd.DataFrame(rows, columns=columns)
        if own:
            yield pd.DataFrame([row(True)], columns=columns)

    schema = "conv long, k int, above binary, jumps array<binary>, turns binary, words array<long>, last boolean"
    columns = [c.split()[0] for c in schema.split(", ")]
    return turns.repartition("conv").sortWithinPartitions("conv", "turn", "digest").mapInPandas(cut, schema)


def subtree_sums(blocks: DataFrame) -> DataFrame:
    """(id, leaves, saved, children) of everything below the nodes that blocks begin at: one row per such node."""
    own = materialize(blocks.select("*", F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved")), "block-sums")
    deepest, step = own.agg(F.max("k")).first()[0] or 0, 0
    while 1 << step <= deepest:
        # Every sum covers the next 2**step blocks down; adding those of the blocks that far below doubles this.
        more = own.filter(F.col("k") >= 1 << step).groupBy(F.col("jumps")[step].alias("id")).agg(
            F.sum("all_leaves").alias("more_leaves"), F.sum("all_saved").alias("more_saved"))
        own = materialize(own.join(more, "id", "left").withColumns({
            "all_leaves": F.col("all_leaves") + F.coalesce("more_leaves", F.lit(0)),
            "all_saved": F.col("all_saved") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved"), "block-sums")
        step += 1
    return own.select("id", F.col("all_leaves").alias("below_leaves"), F.col("all_saved").alias("below_saved"), "children")


def joined_digests(members: DataFrame) -> DataFrame:
    """(id, ends_sha256): the SHA-256 of each node's conv values, ascending and comma-joined, out of (id, conv).

    A node's members are dealt over many tasks and written in sorted pieces; what one
    task puts together is only the pieces' text, one after another.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch["id"].ne(batch["id"].shift()).cumsum()
            yield batch.groupby(runs.to_numpy()).agg(id=("id", "first"), first=("conv", "first"), text=("conv", lambda c: ",".join(map(str, c))))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                if i == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = i, hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(done, columns=["id", "ends_sha256"])
        if state:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["id", "ends_sha256"])

    pieces = members.repartitionByRange("id", "conv").sortWithinPartitions("id", "conv").mapInPandas(write, "id binary, first long, text string")
    return pieces.repartition("id").sortWithinPartitions("id", "first").mapInPandas(digest, "id binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    conv_id is the smallest conversation that begins with the node's turns, and
    n_convs how many do; parent_conv_id is the parent's conv_id. n_leaves counts the childless nodes in the
    subtree, the node included. saved_tokens sums, over the subtree, the words of
    a node's last turn for each conversation but one. ends_sha256 digests the
    conversations that end there. The root has depth 0 and no turn.

    Turns follow their number, null first; those that share a number follow an
    order that depends on their content alone. Null roles and texts are empty.
    Conversations are whole numbers, and rows without one belong to none.
    `conversations` (key) may add some that have no turns; they end at the root.
    Without any conversation the result is empty.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(filled(role)).cast("string"), F.lit(":"), filled(role), filled(text))))
    rows = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), digest.alias("digest"),
        F.regexp_count(filled(text), F.lit(WORD)).cast("long").alias("words"))
    blocks = materialize(cut_blocks(rows, block), "conversation-blocks")
    named = blocks.filter("k = 0").select("conv")
    silent = blocks.select("conv").limit(0) if conversations is None else (
        conversations.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv")).distinct().join(named, "conv", "left_anti"))
    silent = materialize(silent, "silent-conversations")

    # Equal blocks of equal conversations, and how many ways each node goes on.
    groups = materialize(blocks.groupBy("above", "turns").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n"), F.count_if("last").alias("ends"),
        *[F.first(c).alias(c) for c in ("k", "jumps", "words")]), "equal-blocks")
    ways = small(materialize(groups.groupBy("above").agg((F.count(F.lit(1)) > 1).alias("parted")).filter("parted"), "parted-blocks"))
    groups = groups.join(ways, "above", "left").withColumn("size", F.expr(f"int(octet_length(turns) div {DIGEST})"))
    prefix = lambda n: F.expr(f"substring(turns, 1, {DIGEST} * {n})")
    inner = groups.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("size")))).select(
        "above", prefix("i").alias("turns"), "i", "k", "jumps", "conv", "n", F.when(F.col("i") == F.col("size"), F.col("ends")).otherwise(0).alias("ends"),
        F.element_at("words", F.col("i")).alias("words"), "parted")
    same = ["k", "i", "jumps", "words"]
    refined = inner.filter("parted").groupBy("above", "turns").agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n"), F.sum("ends").alias("ends"), *[F.first(c).alias(c) for c in same])
    columns = ["above", "turns", "conv", "n", "ends", *same]
    nodes = materialize(inner.filter("parted IS NULL").select(columns).union(refined.select(columns)).withColumns({
        "id": F.unhex(F.md5(F.concat("above", "turns"))),
        "leaf": (F.col("n") == F.col("ends")).cast("long"), "saved": (F.col("n") - 1) * F.col("words")}), "tree-nodes")

    sums = materialize(subtree_sums(nodes.groupBy(F.col("above").alias("id")).agg(
        F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(F.col("i") == 1).alias("children"),
        F.first("k").alias("k"), F.first("jumps").alias("jumps"))), "subtree-sums")
    # Each node adds itself, and what begins at it, to the nodes of its block that lead to it.
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    upward = nodes.join(sums, "id", "left").withColumn("to", F.explode(F.sequence(F.lit(1), F.col("i"))))
    here = lambda c: F.max(F.when(F.col("to") == F.col("i"), c))
    totals = upward.groupBy("above", prefix("to").alias("turns"), "to").agg(
        here(F.col("id")).alias("id"), F.min("conv").alias("conv"), here(F.col("n")).alias("n"), F.first("k").alias("k"),
        (F.count_if(F.col("i") == F.col("to") + 1) + F.coalesce(here(F.col("children")), F.lit(0))).alias("children"),
        F.sum(F.col("leaf") + none("below_leaves")).alias("leaves"), F.sum(F.col("saved") + none("below_saved")).alias("saved"))
    parent = F.when(F.col("to") == 1, F.col("above")).otherwise(F.unhex(F.md5(F.concat("above", prefix("(to - 1)")))))
    totals = totals.select("id", parent.alias("parent"), (F.col("k") * block + F.col("to")).alias("depth"), "conv", "n", "children", "leaves", "saved")
    everyone = named.union(silent).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    root = everyone.withColumn("id", F.lit(ROOT)).join(sums, "id", "left").select(
        "id", F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "conv", "n", none("children").alias("children"),
        F.coalesce("below_leaves", F.lit(1)).alias("leaves"), none("below_saved").alias("saved"))
    tree = materialize(totals.union(root), "conversation-tree")

    last = blocks.filter("last").select(F.unhex(F.md5(F.concat("above", "turns"))).alias("id"), "conv")
    ends = materialize(joined_digests(materialize(last.union(silent.select(F.lit(ROOT).alias("id"), "conv")), "last-turns")), "conversation-ends")
    parents = tree.filter("children > 0").select(F.col("id").alias("parent"), F.col("conv").alias("parent_conv"))
    return tree.join(small(parents), "parent", "left").join(ends, "id", "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
        F.col("n").cast("long").alias("n_convs"), F.col("children").cast("long").alias("n_children"), F.col("leaves").cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
