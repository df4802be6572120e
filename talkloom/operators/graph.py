"""The watch-next link graph: components, PageRank, short-range reach, mutual links.

Nodes are the distinct non-NULL talk ids; edges are ``talk_related`` rows
whose two ends are nodes and differ.  All algorithms are iterations of joins
and aggregations over the edge table.  Each round's result is checkpointed
into the shared checkpoint folder, so the plan never grows with the number of
rounds and a lost executor only recomputes one round.  Popular talks that many
talks link to are hot keys; every per-node step is an aggregation with
map-side partial results, and joins on a hot key are split by adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def nodes(talks: DataFrame) -> DataFrame:
    return talks.where(F.col("id").isNotNull()).select("id").distinct()


def edges(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) between two different nodes."""
    n = nodes(talks)
    e = related.where(F.col("related_id").isNotNull() & (F.col("id") != F.col("related_id")))
    e = e.select(F.col("id").alias("src"), F.col("related_id").alias("dst")).distinct()
    e = e.join(n.select(F.col("id").alias("src")), "src", "left_semi")
    return e.join(n.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst")


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"))).distinct()


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edge set as (u, v) with u > v, no loops."""
    return (pairs.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    h = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(h), F.bit_xor(F.xxhash64(h, "u"))).first())


def component_labels(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component) for each node of the pairs (u, v): component is the least id
    reachable ignoring direction.  Alternates the large-star and small-star
    rounds of Kiveris et al. (2014), which converge in O(log^2 n) rounds, each
    one join and one aggregation, instead of one round per unit of graph
    diameter.  Raises RuntimeError if ``max_rounds`` rounds are not enough."""
    ensure_checkpoint_dir(pairs.sparkSession)
    cur = _canonical(pairs).checkpoint()
    before = _fingerprint(cur)
    for _ in range(max_rounds):
        # Large star: every neighbour above u links to the least of u's neighbourhood.
        sym = cur.unionByName(cur.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = sym.join(low, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        large = _canonical(large).checkpoint()
        # Small star: u and its smaller neighbours link to the least of them.
        low2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low2, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low2.select("u", F.col("m").alias("v")))
        cur = _canonical(small).checkpoint()
        now = _fingerprint(cur)
        if now == before:
            label = cur.groupBy("u").agg(F.min("v").alias("component"))
            roots = label.select(F.col("component").alias("id"), "component").distinct()
            return label.withColumnRenamed("u", "id").unionByName(roots)
        before = now
    raise RuntimeError(f"components not settled after {max_rounds} rounds")


def connected_components(talks: DataFrame, related: DataFrame) -> DataFrame:
    """(id, component, size): talks connected by watch-next links in any direction."""
    label = component_labels(_both_ways(edges(talks, related)))
    out = nodes(talks).join(label, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "component").select("id", "component", "size")


def pagerank(talks: DataFrame, related: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 400, rounds_per_check: int = 10) -> DataFrame:
    """(id, rank): the PageRank fixed point, dangling nodes spread evenly.

    With uniform teleport and dangling mass spread uniformly, the PageRank
    vector is ``x / sum(x)`` for the solution of ``x = damping * P'x +
    (1 - damping) / N``, where ``P'`` simply drops the dangling nodes' (empty)
    rows (Langville and Meyer, "Deeper inside PageRank", 2004).  That iteration
    needs no global sum per round, so each round is one join and one
    aggregation on the previous round, ``rounds_per_check`` rounds are chained
    lazily, and only then the vector is checkpointed and the L1 change checked.
    Iteration stops when that change per round falls below ``tol``; RuntimeError is
    raised if ``max_iter`` rounds are not enough.
    """
    spark = talks.sparkSession
    ensure_checkpoint_dir(spark)
    n_df = nodes(talks).checkpoint()
    n = n_df.count()
    if n == 0:
        return n_df.select("id", F.lit(0.0).alias("rank"))
    e = edges(talks, related)
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    w = e.join(deg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w")).checkpoint()
    base = (1.0 - damping) / n
    x = n_df.select("id", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iter:
        prev = x
        for _ in range(rounds_per_check):
            inflow = (x.select(F.col("id").alias("src"), "x").join(w, "src")
                      .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("_w")).alias("_in")))
            x = n_df.join(inflow, "id", "left").select(
                "id", (F.lit(base) + F.coalesce("_in", F.lit(0.0))).alias("x"))
        done += rounds_per_check
        x = x.checkpoint()
        delta = (x.join(prev.withColumnRenamed("x", "_p"), "id")
                 .agg(F.sum(F.abs(F.col("x") - F.col("_p")))).first()[0])
        if delta / rounds_per_check < tol:
            break
    else:
        raise RuntimeError(f"ranks not settled after {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))


def reach_within_three(talks: DataFrame, related: DataFrame) -> DataFrame:
    """(id, reach1, reach2, reach3): distinct other nodes reachable by directed
    paths of at most 1, 2 and 3 edges.  Each hop extends only the newly
    reached frontier, and the reached pairs are checkpointed per hop."""
    spark = talks.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges(talks, related).checkpoint()
    step = e.select(F.col("src").alias("mid"), F.col("dst").alias("t"))
    r1 = e.select(F.col("src").alias("s"), F.col("dst").alias("t"))
    hop2 = r1.select("s", F.col("t").alias("mid")).join(step, "mid").select("s", "t")
    r2 = r1.unionByName(hop2).where(F.col("s") != F.col("t")).distinct().checkpoint()
    f2 = r2.join(r1, ["s", "t"], "left_anti")
    hop3 = f2.select("s", F.col("t").alias("mid")).join(step, "mid").select("s", "t")
    r3 = r2.unionByName(hop3).where(F.col("s") != F.col("t")).distinct()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("s").alias("id")).agg(F.count(F.lit(1)).alias(name))

    out = (nodes(talks).join(count(r1, "reach1"), "id", "left")
           .join(count(r2, "reach2"), "id", "left").join(count(r3, "reach3"), "id", "left"))
    return out.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("reach1", "reach2", "reach3")])


def mutual_pairs(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Unordered pairs linked in both directions, (id_a, id_b) with id_a < id_b."""
    e = edges(talks, related)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = e.join(back, ["src", "dst"], "left_semi").where(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))
