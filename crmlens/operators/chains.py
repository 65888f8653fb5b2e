"""Following cursor chains (page -> next page) with distributed pointer jumping.

Each landed query run is a linked list of pages: the first page's reply names
the url of the next, and so on. Walking a chain page by page is serial; here
every page instead holds a pointer that is replaced by its pointer's pointer
each round, so a chain of n pages resolves in about log2(n) self-joins, all
runs and pages at once, with no run ever gathered into one task. A pointer
ends at the chain's last page (no next url), or at BROKEN when it reaches a
url without a good reply. A cycle never ends and is reported as broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.session import shared_dir

BROKEN = "\u0000broken"
# 2**64 pages is more than any run holds.
_MAX_ROUNDS = 64


def chain_ends(nodes: DataFrame) -> DataFrame:
    """For ``(run_id, url, next_url)`` nodes, the url each chain ends at.

    ``next_url`` null marks a last page. Returns ``(run_id, url, end)`` where
    ``end`` is the last page's url reached from ``url``, or ``BROKEN``.
    The node table (three short strings per page) is checkpointed first, so
    the rounds do not re-read the pages it came from.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select("run_id", "url", "next_url").checkpoint(eager=True)
    longest = nodes.groupBy("run_id").count().agg(F.max("count")).collect()[0][0]
    if longest is None:
        return nodes.select("run_id", "url", F.col("next_url").alias("end")).limit(0)
    known = nodes.select(F.col("run_id").alias("_r"), F.col("url").alias("_u"))
    ptr = (
        nodes.join(known, (F.col("run_id") == F.col("_r")) & (F.col("next_url") == F.col("_u")), "left")
        .select(
            "run_id",
            "url",
            F.when(F.col("next_url").isNull(), F.col("url"))
            .when(F.col("_u").isNull(), F.lit(BROKEN))
            .otherwise(F.col("next_url"))
            .alias("ptr"),
            F.col("next_url").isNull().alias("done"),
        )
    )
    ptr = ptr.withColumn("done", F.col("done") | (F.col("ptr") == F.lit(BROKEN))).checkpoint()
    # A chain of n pages resolves in ceil(log2 n) rounds.
    rounds = min(_MAX_ROUNDS, max(1, (int(longest) - 1).bit_length()) + 1)
    for _ in range(rounds):
        step = ptr.select(
            F.col("run_id").alias("_r"), F.col("url").alias("_u"), F.col("ptr").alias("_p"), F.col("done").alias("_d")
        )
        ptr = ptr.join(step, (F.col("run_id") == F.col("_r")) & (F.col("ptr") == F.col("_u")), "left").select(
            "run_id",
            "url",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.coalesce(F.col("_p"), F.lit(BROKEN))).alias("ptr"),
            (F.col("done") | F.coalesce(F.col("_d"), F.lit(True))).alias("done"),
        )
        # Each round joins the table to itself; cutting lineage keeps the plan from doubling.
        ptr = ptr.checkpoint()
    ptr = ptr.withColumn("ptr", F.when(F.col("done"), F.col("ptr")).otherwise(F.lit(BROKEN)))
    return ptr.select("run_id", "url", F.col("ptr").alias("end"))
