"""PageRank over a table of links.

With every page getting the same base score, the score that pages without links give away is the same
for all pages too.  So it only scales the result: the plain sums ``y(p) = 1 + d * sum(y(q) / links(q))``
over the pages q that link to p are iterated, and divided by their total at the end.  A page that
nothing links to stays at 1 and needs no row while iterating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import shared_dir

DAMPING = 0.85
# Steps between two stored states; each step adds a join and a sum to the plan.
STEPS = 5


def link_rank(pages: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11) -> DataFrame:
    """``pages`` (id, ...) with ``links``, the number of pages each links to, and ``score``; scores sum to 1.

    ``links`` has src and dst, both ids of ``pages``, each pair once and none from a page to itself.  Steps are
    repeated until no score changes by more than ``tolerance`` of itself, which they must come to for a damping under 1.
    """
    shared_dir(pages.sparkSession)
    out = links.groupBy("src").agg(F.count("*").alias("links"))
    shares = links.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("links")).alias("share")).checkpoint(eager=True)
    state = shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("extra")).checkpoint(eager=True)
    while True:
        new = state
        for _ in range(STEPS):
            given = F.col("share") * (1 + F.coalesce("extra", F.lit(0.0)))
            new = shares.join(new, shares.src == new.id, "left").groupBy(F.col("dst").alias("id")).agg(F.sum(given).alias("extra"))
        new = new.checkpoint(eager=True)
        change = F.max(F.abs(F.col("extra") - F.col("old")) / (1 + F.col("extra")))
        moved = new.join(state.withColumnRenamed("extra", "old"), "id").agg(change).first()[0]
        state = new
        if moved is None or moved <= tolerance:
            break
    total = pages.count() + (state.agg(F.sum("extra")).first()[0] or 0.0)
    scored = pages.join(state, "id", "left").join(out.withColumnRenamed("src", "id"), "id", "left")
    return scored.select(
        *pages.columns, F.coalesce("links", F.lit(0)).alias("links"), ((1 + F.coalesce("extra", F.lit(0.0))) / total).alias("score"))
