"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.scratch import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link ``a, b``.

    ``component`` is the smallest id that can be reached.  Each step takes the
    smallest label among a vertex's neighbours and then the label of that
    label, so long chains shrink by halves.  Hubs are combined before the
    shuffle, and each step is kept in the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = settle(both.where("a <> b").distinct())
    labels = settle(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component"))
    )
    total = None
    while True:
        near = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy(both["a"].alias("id"))
            .agg(F.min("component").alias("near"))
        )
        nearer = labels.join(near, "id").select("id", F.least("component", "near").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = settle(
            nearer.join(target, "component", "left").select(
                "id", F.least("component", "next").alias("component")
            )
        )
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        # Labels only ever fall, so an equal sum means that none has changed.
        if now == total:
            return labels
        total = now
