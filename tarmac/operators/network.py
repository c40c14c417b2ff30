"""The route network: airports joined by the directed routes of the route delay result.

The network's size is bounded by the airport dimension (at most airports squared edges per
airline), not by the number of flights, so these operators work on the aggregated routes.
Iterative searches keep every round as a distributed join; each round's output is written
under ``work`` so that lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation, Window, functions as F


_VIA_BITS = 31              # packed candidate: total delay * 2^31 + via number
_BROADCAST_CODES = 1 << 20  # longer code lists are joined without a broadcast hint


def code_numbers(codes: DataFrame) -> DataFrame:
    """Distinct codes (column ``code``) numbered 0.. in byte order.

    The numbering is a window over the distinct codes of a dimension-sized set (airports
    or airlines of the route result), not over flights.
    """
    return codes.distinct().select("code", (F.row_number().over(Window.orderBy("code")) - 1).alias("n"))


def two_leg_best_connection(routes: DataFrame) -> DataFrame:
    """Per airline and (a, c): the via airport b minimising delay(a, b) + delay(b, c).

    a, b and c must be pairwise different; ties go to the smallest b.  Airports and airlines
    are first replaced by their numbers in byte order (dictionary encoding), and each
    candidate is packed as ``total * 2^31 + number(b)``: the minimum is then a fixed-width
    hash aggregation with map-side partial aggregation, and the smallest packed value is the
    smallest total with ties going to the smallest via.

    The first legs are spread evenly over the session's shuffle partitions (not by key), so
    when the second legs are broadcast a hub airport's expansion is shared by all tasks;
    when they are too large to broadcast, both sides are shuffled on the key and adaptive
    execution splits a hub's skewed partition.
    """
    airports = code_numbers(routes.select(F.col("origin").alias("code"))
                            .union(routes.select(F.col("destination").alias("code"))))
    airlines = code_numbers(routes.select(F.col("airline").alias("code")))
    ap, al = (F.broadcast(c) if c.count() <= _BROADCAST_CODES else c for c in (airports, airlines))
    numbered = (routes
                .join(al.select(F.col("code").alias("airline"), F.col("n").alias("l")), "airline")
                .join(ap.select(F.col("code").alias("origin"), F.col("n").alias("o")), "origin")
                .join(ap.select(F.col("code").alias("destination"), F.col("n").alias("d")), "destination")
                .select("l", "o", "d", F.col("delay").cast("bigint").alias("delay"))
                .filter(F.col("o") != F.col("d")))
    parts = int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = numbered.select("l", F.col("o").alias("a"), F.col("d").alias("b"),
                            F.col("delay").alias("d1")).repartition(parts)
    second = numbered.select("l", F.col("o").alias("b"), F.col("d").alias("c"), F.col("delay").alias("d2"))
    legs = first.join(second, ["l", "b"]).filter(F.col("a") != F.col("c"))
    packed = F.shiftleft(F.col("d1") + F.col("d2"), _VIA_BITS) + F.col("b")
    best = legs.groupBy("l", "a", "c").agg(F.min(packed).alias("p"))
    decoded = best.select(
        "l", "a", "c", F.col("p").bitwiseAND(F.lit((1 << _VIA_BITS) - 1)).alias("b"),
        F.shiftright(F.col("p"), _VIA_BITS).alias("total_delay"))
    names = ap.select(F.col("n"), F.col("code"))
    return (decoded
            .join(al.select(F.col("n").alias("l"), F.col("code").alias("airline")), "l")
            .join(names.select(F.col("n").alias("a"), F.col("code").alias("origin")), "a")
            .join(names.select(F.col("n").alias("c"), F.col("code").alias("destination")), "c")
            .join(names.select(F.col("n").alias("b"), F.col("code").alias("via")), "b")
            .select("airline", "origin", "destination", "via", "total_delay"))


def airport_min_legs(routes: DataFrame, work: str) -> DataFrame:
    """Fewest legs from each airport to every other airport reachable from it.

    Breadth-first search over all sources at once: round k joins the pairs first reached in
    round k-1 with the edges and keeps the pairs not reached before.  Each round is one
    written job whose row count is observed while writing; the search stops when a round
    reaches nothing new (at most the network's diameter rounds).
    """
    spark = routes.sparkSession
    (routes.select(F.col("origin").alias("mid"), F.col("destination").alias("dst"))
     .filter(F.col("mid") != F.col("dst")).distinct().write.parquet(f"{work}/edges"))
    edges = spark.read.parquet(f"{work}/edges")
    level_path = f"{work}/levels"
    edges.select(F.col("mid").alias("src"), "dst").write.parquet(f"{level_path}/legs=1")
    k = 1
    while True:
        frontier = spark.read.parquet(f"{level_path}/legs={k}")
        reached = spark.read.parquet(level_path).select("src", "dst")
        nxt = (frontier.select("src", F.col("dst").alias("mid")).join(edges, "mid")
               .select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
               .join(reached, ["src", "dst"], "left_anti"))
        k += 1
        seen = Observation(f"legs-{k}")
        nxt.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{level_path}/legs={k}")
        if seen.get["n"] == 0:
            break
    return (spark.read.parquet(level_path)
            .select(F.col("src").alias("origin"), F.col("dst").alias("destination"),
                    F.col("legs").cast("int").alias("legs")))


def route_network_components(routes: DataFrame, work: str) -> DataFrame:
    """Connected parts of the undirected route network, labelled by their smallest airport.

    Minimum-label propagation with pointer jumping: each round every airport takes the
    smallest label among itself and its neighbours, then the label of its label.  Labels
    only decrease and always name an airport of the same part.  Each round is one written
    job that also counts, as it writes, the airports whose label changed; the rounds stop
    when none did.
    """
    spark = routes.sparkSession
    pairs = routes.select(F.col("origin").alias("u"), F.col("destination").alias("v"))
    pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    nodes = edges.select(F.col("u").alias("node")).distinct()
    path = f"{work}/labels-0"
    nodes.select("node", F.col("node").alias("label")).write.parquet(path)
    for r in itertools.count(1):
        labels = spark.read.parquet(path)
        via_edges = (edges.join(labels.withColumnRenamed("node", "v"), "v")
                     .select(F.col("u").alias("node"), "label", F.lit(None).cast("string").alias("old")))
        own = labels.select("node", "label", F.col("label").alias("old"))
        hooked = (own.unionByName(via_edges).groupBy("node")
                  .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = (hooked.join(parent, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce("jump", "label")).alias("label"), "old"))
        changed = Observation(f"labels-{r}")
        new_path = f"{work}/labels-{r}"
        (jumped.observe(changed, F.count(F.when(F.col("label") != F.col("old"), 1)).alias("n"))
         .select("node", "label").write.parquet(new_path))
        path = new_path
        if changed.get["n"] == 0:
            break
    return (spark.read.parquet(path).select(F.col("node").alias("airport"), F.col("label").alias("component"))
            .orderBy("airport"))
