"""Connected components of entities linked through shared attribute values.

Entities (say passengers) are linked when they carry the same value of some attribute (a
ticket, a cabin).  The graph is kept bipartite - entity to attribute value - so a value shared
by a million entities is one node with a million edges, never a million squared pairs.
Labels (the smallest entity id of the component) spread by alternating two grouped minimums,
and each label also jumps to its own label's label, so a long chain of links needs about
log(length) rounds rather than length; rounds repeat until no label changes and each is
checkpointed to the shared folder to cut the lineage.  Labels of a graph of bounded size are
broadcast; in a larger one each side of a join has a shuffle of its own, so that adaptive
execution can split a value with very many edges.  Those joins are sorted ones by name: Spark guesses
the size of labels from compressed files and would broadcast millions of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.joins import BROADCAST_ROWS
from tablewright.session import ensure_checkpoint_dir

ROWS_PER_TASK = 500_000


def connected_components(
    entities: DataFrame, links: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Label each entity with the smallest entity id of its component.

    ``entities``: column ``node`` (unique ids).  ``links``: columns ``node`` and ``value``; rows
    with a NULL value link nothing.  Returns ``node``, ``component``.  Runs until the labels are
    stable.  Graphs of up to ``broadcast_rows`` entities and as many links are broadcast."""
    ensure_checkpoint_dir(entities.sparkSession)
    edges = links.where(F.col("value").isNotNull()).select("node", "value").distinct()
    edges = edges.checkpoint(eager=True)
    labels = entities.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    rows = max(edges.count(), labels.count())
    small = rows <= broadcast_rows
    # What a join looks up: broadcast, or stored so that its shuffle serves this join alone.
    looked_up: Callable[[DataFrame], DataFrame] = F.broadcast if small else lambda df: df.checkpoint().hint("merge")
    tasks = 4 + rows // ROWS_PER_TASK
    edges = edges.coalesce(tasks)
    while True:
        known = F.broadcast(labels) if small else labels.hint("merge")
        per_value = edges.join(known, "node").groupBy("value").agg(F.min("label").alias("value_label"))
        offered = edges.join(looked_up(per_value), "value").groupBy("node").agg(
            F.min("value_label").alias("offered")
        )
        stepped = labels.join(looked_up(offered), "node", "left").select(
            "node",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("offered", "label")).alias("_step"),
        )
        # Pointer jumping: a label is an entity of the same component, so taking that entity's
        # own label is also valid; it halves long chains each round.
        jumps = known.select(F.col("node").alias("_step"), F.col("label").alias("_jump"))
        label = F.least("_step", F.coalesce("_jump", "_step"))
        updated = (
            stepped.join(jumps, "_step", "left")
            .select("node", label.alias("label"), (label < F.col("_old")).alias("_changed"))
            .coalesce(tasks)
            .checkpoint(eager=True)
        )
        labels = updated.drop("_changed")
        if not updated.where("_changed").limit(1).count():
            return labels.withColumnRenamed("label", "component")
