"""Connected components of a link table, entirely in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import run_dir


def stored(df: DataFrame, job: str, **options: int) -> DataFrame:
    """``df`` written below the shared folder and read back: later steps
    neither recompute it nor depend on the executor that made it.  ``options``
    go to the Parquet writer."""
    folder = run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id that ``links`` (columns ``a``, ``b``)
    joins to a smaller one; ``root`` is the smallest id of its component.

    Two steps alternate until every link leads straight to a root.  Each turns a node's links
    towards the smallest neighbour it knows: first those of its larger
    neighbours, then those of its smaller ones.  The number of links never
    grows, and a node's minimum is pre-aggregated before the shuffle, so a
    node with very many links needs no large group.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    while True:
        ends = edges.select(F.explode(F.array(
            F.struct("id", F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("root").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )).alias("e"))
        roles = ends.groupBy("e.id").agg((F.sum("e.up") + F.max("e.down")).alias("roles"))
        if (roles.agg(F.max("roles")).first()[0] or 0) <= 1:  # each id has one root, and no root has another
            return edges
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        larger = both.where("root > id").join(least, "id")
        edges = larger.select(F.col("root").alias("id"), F.col("least").alias("root")).where("id <> root").distinct()
        least = edges.groupBy("id").agg(F.min("root").alias("least"))
        turned = edges.join(least, "id").select(
            F.explode(F.array(F.struct("id", "least"), F.struct(F.col("root").alias("id"), "least"))).alias("e")
        )
        edges = stored(
            turned.select("e.id", F.col("e.least").alias("root")).where("id <> root").distinct(), "components"
        )
