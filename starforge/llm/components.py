"""Connected components of a graph given as a table of links, by spreading the least label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """(id, component): each id that occurs in ``links`` (a, b) with the least id it is linked to.

    In each round an id takes the least label among its neighbours' and its own, then the label of
    that label, so long chains shrink by more than half. Every round is written to the checkpoint
    folder. It ends when no label changes. Aggregation comes before each shuffle, so an id with
    very many links costs one row per task.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        nearby = (both.join(labels.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id"))
                  .agg(F.min("component").alias("nearby")))
        lower = labels.join(nearby, "id").select("id", F.col("component").alias("old"), F.least("component", "nearby").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        after = keep(lower.join(jump, "label", "left")
                     .select("id", "old", F.least("label", "further").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.where("old <> component").isEmpty():
            return labels
