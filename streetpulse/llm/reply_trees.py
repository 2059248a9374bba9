"""Select the best root-to-leaf paths in reply trees using pointer-jumping self-joins.

A *messages* table has ``conv_id``, an integer ``message_id``, the ``parent_id`` it replies to, ``role``, ``text`` and
``score``. The self-joins shuffle only IDs and scores, a tree of depth d needs O(log d) of them, and no tree or path
has to fit in a single task.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.llm.documents import with_row_ids
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline

_TIEBREAK_CHARACTERS = 64


def link_turns(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages whose parent is the previous turn.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and then by
    text prefix. Rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """
    sort_keys = {
        "turn": F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)),
        "role": F.coalesce("role", F.lit("")),
        "opening": F.substring(F.coalesce("text", F.lit("")), 1, _TIEBREAK_CHARACTERS),
        "version": F.xxhash64("text"),
    }
    thread_key = F.concat_ws("#", F.lit(""), F.col("conv_id").cast("string")).alias(
        "thread"
    )
    sort_cols = (column.alias(name) for name, column in sort_keys.items())
    turns = with_row_ids(
        conversations.select("conv_id", "text", thread_key, *sort_cols), "message_id"
    )
    return (
        Timeline(turns, ["thread"], [*sort_keys, "message_id"])
        .with_previous("message_id")
        .selectExpr(
            "conv_id",
            "message_id",
            "prev_message_id AS parent_id",
            "role",
            "text",
            "0D AS score",
        )
    )


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the messages on the top ``max_branches`` paths of each tree.

    Paths are ranked by highest mean score, then greatest length, then lowest leaf ID. Each row has the path's
    ``conv_id``, ``leaf_id``, ``branch`` (1-based rank) and ``path_score``, and the message's 0-based ``depth``,
    ``message_id``, ``role`` and ``text``. A message whose parent is null or missing is a root. Messages with a null ID,
    and those that cannot reach a root because of a cycle, are excluded. Null and NaN scores are treated as 0. Rows are
    deduplicated by ``message_id``, taking the minimum values. Other columns are dropped.
    """
    messages = messages.filter("message_id IS NOT NULL")
    nodes = materialize(
        messages.groupBy(F.col("message_id").alias("node")).agg(
            F.min("conv_id").alias("conv_id"),
            F.min("parent_id").alias("above"),
            F.min(F.expr("coalesce(nanvl(double(score), 0), 0)")).alias("total"),
        )
    )
    root_paths, jump_tables = _resolve_ancestors(nodes)
    rank_window = Window.partitionBy("top").orderBy(
        F.desc("path_score"), F.desc("length"), "node"
    )
    path_nodes = (
        root_paths.join(
            nodes.selectExpr("above AS node").distinct(), "node", "left_anti"
        )
        .withColumn("path_score", F.col("total") / F.col("length"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= max_branches)
        .selectExpr(
            "struct(conv_id, node AS leaf_id, branch, path_score) AS path",
            "node",
            "length - 1 AS depth",
        )
    )
    # Every distance from the leaf is a unique sum of distinct powers of two, so each ancestor is visited exactly once.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor_sql = f"array(struct(node, depth), struct(above AS node, depth - {2**level} AS depth))"
        path_nodes = (
            path_nodes.join(jump_table, "node", "left")
            .selectExpr("path", f"inline({node_and_ancestor_sql})")
            .filter("depth >= 0")
        )
    contents = messages.groupBy("message_id").agg(
        F.min(F.struct("role", "text")).alias("content")
    )
    return (
        path_nodes.withColumnRenamed("node", "message_id")
        .join(contents, "message_id")
        .select("path.*", "depth", "message_id", "content.*")
    )


def _resolve_ancestors(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each ``node`` that reaches a root, with that root (``top``) and the path's ``length`` and ``total`` score.

    Also return one jump table per level, mapping each node to its ancestor ``2 ** level`` hops up (``above``), if any.
    """
    segments = nodes.selectExpr(
        "node", "conv_id", "above", "total", "node AS top", "1L AS length"
    )
    resolved = [segments.filter("above IS NULL")]
    jump_tables = []
    unresolved = segments.filter("above IS NOT NULL")
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count and unresolved_count != previous_count:
        jump_tables.append(unresolved.select("node", "above"))
        ancestor_segments = functools.reduce(
            DataFrame.union, resolved, unresolved
        ).selectExpr("node AS above", "struct(*) AS upper")
        segments = materialize(
            unresolved.join(ancestor_segments, "above", "left").selectExpr(
                "node",
                "conv_id",
                "upper.above",
                "total + coalesce(upper.total, 0) AS total",
                "coalesce(upper.top, top) AS top",
                "length + coalesce(upper.length, 0) AS length",
            )
        )
        resolved.append(segments.filter("above IS NULL"))
        unresolved = segments.filter("above IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return functools.reduce(DataFrame.union, resolved), jump_tables
