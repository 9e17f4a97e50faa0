"""Build training conversations from reply trees using only DataFrame functions.

Self-joins trace every leaf back to its root by pointer doubling, so a thread of a thousand messages
takes ten joins, which carry only ids and scores. The branches of each tree are ranked by score. The
texts are then co-partitioned with the selected branches in a single shuffle and formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.chat_template import (
    END,
    escape,
    format_turn,
    extract_span_text,
    parse_turns,
)
from tillhouse.llm.tables import null_to_empty, stored
from tillhouse.operators.joins import spread_join
from tillhouse.operators.skew import hot_keys, with_salt_count


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as one conversation each.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The
    result has ``conv_id``, a one-based ``branch``, ``leaf_id``, ``score``, ``formatted`` and ``loss_spans``:
    the zero-based ``start`` and ``end`` code point offsets of each ``loss_role`` text.

    A path's score is the mean of its non-null scores. Unscored paths rank last; ties go to the longer path,
    then the smaller leaf id. A message whose parent is null or unknown is a root. Paths that reach a
    cycle and messages without an id are dropped. Rows with a null ``conv_id`` form their own tree.
    Null roles and texts are treated as empty, and texts are never truncated. Rows with the same ids are
    deduplicated, keeping the maximum by parent, score, role and text. Empty input returns no rows.
    """
    id_type = messages.select("message_id").schema[0].dataType
    nodes = messages.where(F.col("message_id").isNotNull()).select(
        _node_key(F.col("message_id")).alias("node"),
        _node_key(F.col("parent_id").cast(id_type)).alias("parent"),
        *(F.col("score").cast("double"), null_to_empty("role"), null_to_empty("text")),
    )

    def deduplicate_nodes(*columns: str) -> DataFrame:
        return (
            nodes.groupBy("node")
            .agg(F.max(F.struct(*columns)).alias("row"))
            .select("node", "row.*")
        )

    turns = deduplicate_nodes("parent", "score", "role", "text").select(
        "node", "role", "text"
    )
    return _format_branches(
        deduplicate_nodes("parent", "score"), turns, branches, loss_role
    )


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each turn as a reply to the previous one.

    The result has ``conv_id``, ``formatted`` and ``loss_spans`` as in :func:`format_reply_trees`. Null
    turns sort last. Tied and duplicate turns are all kept, ordered by role and text. Null roles and texts
    are treated as empty, texts are never truncated, and empty input returns no rows.
    """
    # Wrap the turn in a struct so that a null turn is still a valid id.
    message_id = F.struct("turn")
    previous_id = F.lag(message_id).over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    )
    node = _node_key(message_id).alias("node")
    turn_numbers = turns.select("conv_id", "turn").distinct()
    edges = turn_numbers.select(
        node,
        _node_key(previous_id).alias("parent"),
        F.lit(None).cast("double").alias("score"),
    )
    formatted = _format_branches(
        edges, turns.select(node, "role", null_to_empty("text")), 1, loss_role
    )
    return formatted.select("conv_id", "formatted", "loss_spans")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Return sizes and SHA-256 digests of the turns and the loss span text, parsed from ``formatted``."""
    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_span_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _node_key(message_id: Column) -> Column:
    """Build a join key for a message that matches even when ``conv_id`` is null."""
    return F.struct(F.col("conv_id").alias("tree"), message_id.alias("id"))


def _format_branches(
    edges: DataFrame, turns: DataFrame, branches: int, loss_role: str
) -> DataFrame:
    """Select and format the top branches of each tree.

    ``edges`` has the ``parent`` and ``score`` of each ``node``, and ``turns`` has its ``role`` and ``text``.
    """
    edges = stored(edges, "replies")
    path_nodes = _build_ancestor_paths(edges)
    paths = path_nodes.groupBy("leaf").agg(
        F.round(F.avg("score"), 9).alias("score"), F.count("*").alias("length")
    )
    sort_keys = F.desc_nulls_last("score"), F.desc("length"), "leaf.id"
    ranked = paths.withColumn(
        "branch",
        F.row_number().over(Window.partitionBy("leaf.tree").orderBy(*sort_keys)),
    )
    selected_nodes = path_nodes.drop("score").join(
        ranked.where(F.col("branch") <= branches), "leaf"
    )
    position = F.struct(
        "branch", F.col("leaf.id").alias("leaf_id"), "score", "distance"
    ).alias("place")
    branch_positions = stored(selected_nodes.select("node", position), "branches")
    large_trees = hot_keys(edges.select("node.tree"), "tree")
    if large_trees is not None:
        turns = _prune_large_trees(turns, branch_positions, large_trees)
    return _format_paths(_placed(turns, branch_positions), loss_role)


def _build_ancestor_paths(edges: DataFrame) -> DataFrame:
    """For each ``leaf`` with a root, return every ``node`` on its path, with its ``score`` and ``distance``."""
    replies = edges.where("parent.id IS NOT NULL").select("node", "parent")
    parent_edges = spread_join(
        replies,
        edges.selectExpr("node AS parent", "score"),
        "parent",
        right_is_unique=True,
    )
    leaves = edges.join(
        replies.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    # A step links a leaf to a node on its path; a jump links any node to its ancestor at ``jump_distance``.
    frontier = stored(
        leaves.selectExpr(
            "node AS origin", "node", "score", "0L AS distance", "'step' AS kind"
        ).union(parent_edges.selectExpr("node", "parent", "score", "1L", "'jump'")),
        "paths",
    )
    steps = frontier.where("kind = 'step'")
    jump_distance = 1
    previous_count = None
    while True:
        jumps = frontier.where("kind = 'jump'")
        jump_count = jumps.count()
        # In a tree, the count drops each time the distance doubles; nodes on a cycle always have an ancestor.
        if jump_count in (0, previous_count):
            break
        frontier = stored(_advance_frontier(frontier, jumps, jump_distance), "paths")
        steps = steps.union(frontier.where("kind = 'step'"))
        jump_distance = 2 * jump_distance
        previous_count = jump_count
    if jump_count:
        steps = steps.join(jumps.select("origin"), "origin", "left_anti")
    return steps.selectExpr("origin AS leaf", "node", "score", "distance")


def _advance_frontier(
    frontier: DataFrame, jumps: DataFrame, jump_distance: int
) -> DataFrame:
    """Advance each frontier row by one jump, dropping rows with no ancestor at that distance.

    A step that advances is also kept as a ``base`` for later, longer jumps. A row that cannot advance
    now never will, so completed paths are excluded from later joins.
    """
    ancestors = jumps.selectExpr(
        "origin AS node", "node AS ancestor", "score AS ancestor_score"
    )
    is_jump = F.col("kind") == "jump"
    advanced = F.struct(
        F.col("ancestor").alias("node"),
        F.col("ancestor_score").alias("score"),
        (F.col("distance") + jump_distance).alias("distance"),
        F.when(is_jump, "jump").otherwise("step").alias("kind"),
    )
    base = F.struct("node", "score", "distance", F.lit("base").alias("kind"))
    next_rows = F.when(is_jump, F.array(advanced)).otherwise(F.array(advanced, base))
    return spread_join(frontier, ancestors, "node", right_is_unique=True).select(
        "origin", F.inline(next_rows)
    )


def _prune_large_trees(
    turns: DataFrame, places: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Prune trees that would overload a task to their selected messages, using a join partitioned by message."""
    sized_turns = with_salt_count(turns, "node.tree", large_trees, "parts")
    selected_turns = sized_turns.where("parts > 1").join(places, "node", "left_semi")
    return sized_turns.where("parts = 1").unionByName(selected_turns).drop("parts")


def _placed(turns: DataFrame, places: DataFrame) -> DataFrame:
    """Return each turn once per selected branch that contains it, partitioned by tree.

    A join would partition by message instead, so formatting would need a second shuffle of the texts.
    """
    combined = turns.unionByName(places, allowMissingColumns=True)
    by_tree = combined.selectExpr(
        "node.tree AS conv_id", "node.id", "role", "text", "place"
    ).repartition("conv_id")
    with_positions = by_tree.withColumn(
        "places", F.collect_list("place").over(Window.partitionBy("conv_id", "id"))
    )
    return with_positions.where("place IS NULL").select(
        "conv_id", "role", "text", F.inline("places")
    )


def _format_paths(turns: DataFrame, loss_role: str) -> DataFrame:
    turns = turns.withColumn("escaped", escape(F.col("text")))
    turns = turns.withColumn(
        "turn", format_turn(null_to_empty("role"), F.col("escaped"))
    )
    turns = turns.withColumn(
        "loss_chars", F.when(null_to_empty("role") == loss_role, F.length("escaped"))
    )
    branch_window = Window.partitionBy("conv_id", "branch").orderBy(
        F.desc("distance"), F.asc_nulls_last("role"), "text"
    )
    running_length = F.sum(F.length("turn")).over(
        branch_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turns = turns.withColumn("end", (running_length - len(END)).cast("int"))
    turn_with_span = F.struct(
        "end", (F.col("end") - F.col("loss_chars")).alias("start"), "turn"
    )
    path_columns = "conv_id", "branch", "leaf_id", "score"
    paths = turns.groupBy(*path_columns).agg(
        F.sort_array(F.collect_list(turn_with_span)).alias("turns")
    )
    spans = F.transform(
        "turns",
        lambda turn: F.struct(turn["start"].alias("start"), turn["end"].alias("end")),
    )
    return paths.select(
        *path_columns,
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter(spans, lambda span: span["start"].isNotNull()).alias("loss_spans"),
    )
