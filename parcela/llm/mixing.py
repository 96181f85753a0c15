"""Mix sources to target weights where documents may belong to several sources.

Documents with the same sources form a pattern.  The words of all patterns are routed to the sources' targets as a flow
of least cost, in which every further repetition of a pattern costs more than the one before.  The flow is solved on
one row per pattern and source; documents are then taken in an order that only a seed and their id decide.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parcela.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of other signs than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fair_targets(total: int, sizes: Sequence[int], weights: Sequence[float], most: int = 3) -> list[float]:
    """Share ``total`` by weight; a share above ``most`` times its source's size is cut and the rest shared again."""
    limits = [float(most * s) for s in sizes]
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        total = sum(weights[k] for k in sorted(open_))
        share = {k: left * weights[k] / total for k in sorted(open_)}
        full = [k for k, x in share.items() if x > limits[k]]
        if not full:
            for k, x in share.items():
                out[k] = x
            break
        for k in full:
            out[k] = limits[k]
            left -= limits[k]
            open_.remove(k)
    return out


def route(supply: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most: int = 3) -> list[dict[int, int]]:
    """Cheapest flow from patterns to quotas: words that each pattern gives to each of its sources.

    ``members[p]`` are the sources of pattern ``p``, which can give ``supply[p]`` words up to ``most`` times.  Only
    repetitions cost, each more than the last, so the flow is cheapest if no pattern is opened for another repetition
    before all flow without it is found.  Shortest paths may take words back from a source and give it others.
    """
    flow: list[dict[int, int]] = [{} for _ in supply]
    need, takers = list(quotas), {}
    for _ in range(most):
        free = list(supply)
        while True:
            came: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None for p, x in enumerate(free) if x > 0}
            queue, goal = deque(came), None
            while queue and goal is None:
                kind, k = queue.popleft()
                if kind == "p":
                    near = [("s", s) for s in members[k]]
                elif need[k] > 0:
                    goal = (kind, k)
                    break
                else:
                    near = [("p", p) for p in sorted(takers.get(k, ())) if flow[p].get(k)]
                for x in near:
                    if x not in came:
                        came[x] = (kind, k)
                        queue.append(x)
            if goal is None:
                break
            path = [goal]
            while came[path[-1]]:
                path.append(came[path[-1]])
            path.reverse()
            back = [flow[p][s] for (_, s), (_, p) in zip(path[1::2], path[2::2])]
            n = min(free[path[0][1]], need[goal[1]], *back)
            free[path[0][1]] -= n
            need[goal[1]] -= n
            for (_, p), (_, s) in zip(path[::2], path[1::2]):
                flow[p][s] = flow[p].get(s, 0) + n
                takers.setdefault(s, set()).add(p)
            for (_, s), (_, p) in zip(path[1::2], path[2::2]):
                flow[p][s] -= n
    return flow


def mix(docs: DataFrame, sources: Column, weigh: Callable[[list], dict], most: int = 3, seed: int = 42,
        id_col: str = "doc_id", size_col: str = "size") -> tuple[DataFrame, DataFrame]:
    """``docs`` with the columns ``taken`` and ``taken_for``, and a table ``(name, source_size, target)`` of the sources.

    ``sources`` is an array of each document's sources; null is a source too, the last by name.  ``weigh`` gets all
    names in order and returns a weight for each.  The sources share as many words as the documents hold.  ``taken``
    are the words the mix takes of a document, at most ``most`` times its size, and ``taken_for`` divides them among its
    sources in order of name.  The last document taken for a source is taken in part, so that targets are met to the
    word unless sources compete for too few documents.  A null or negative size counts as 0; rows that share an id and
    a size are interchangeable.

    The driver solves the flow on one row per pattern of sources, so their number should stay in the thousands.
    """
    spark = docs.sparkSession
    # null sorts last, as after every name
    names = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("bigint")
    rows = docs.withColumns({"_sources": names, "_size": size, "_order": F.xxhash64(F.lit(seed), F.col(id_col))})
    patterns = rows.groupBy("_sources").agg(F.sum("_size").alias("words"), F.count("*").alias("n")).collect()
    patterns.sort(key=lambda r: [(x is None, x or "") for x in r["_sources"]])
    every = sorted({s for r in patterns for s in r["_sources"]}, key=lambda x: (x is None, x or ""))
    number = {s: k for k, s in enumerate(every)}
    sizes = [sum(r.words for r in patterns if s in r["_sources"]) for s in every]
    weights = weigh(every)
    targets = fair_targets(sum(r.words for r in patterns if r["_sources"]), sizes, [weights[s] for s in every], most)
    flow = route([r.words for r in patterns], [[number[s] for s in r["_sources"]] for r in patterns],
                 [round(t) for t in targets], most)

    plan = []
    for r, out in zip(patterns, flow):
        edges = [0]
        for s in r["_sources"]:
            edges.append(edges[-1] + out.get(number[s], 0))
        plan.append((r["_sources"], r.words, edges, max(1, int(r.n ** 0.5))))
    plan = spark.createDataFrame(plan, T.StructType([
        T.StructField("_sources", T.ArrayType(T.StringType())), T.StructField("_words", T.LongType()),
        T.StructField("_edges", T.ArrayType(T.LongType())), T.StructField("_sections", T.LongType())]))

    # place of each document among the words of its pattern; sections keep a large pattern out of one task
    rows = rows.join(F.broadcast(plan), "_sources").withColumn("_section", F.pmod("_order", "_sections"))
    parts = rows.groupBy("_sources", "_section").agg(F.sum("_size").alias("_own"))
    earlier = F.sum("_own").over(Window.partitionBy("_sources").orderBy("_section")) - F.col("_own")
    parts = cut_lineage(parts.select("_sources", "_section", earlier.alias("_before")))
    own = Window.partitionBy("_sources", "_section").orderBy("_order", id_col, "_size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_at", F.sum("_size").over(own) - F.col("_size")).join(parts, ["_sources", "_section"])
    # the pattern's words are read over and over; a source takes the stretch between two edges
    at = F.col("_before") + F.col("_at")

    def until(edge: Column) -> Column:
        whole, rest = F.floor(edge / F.greatest("_words", F.lit(1))), edge % F.greatest("_words", F.lit(1))
        return (whole * F.col("_size") + F.least(F.greatest(rest - at, F.lit(0)), F.col("_size"))).cast("bigint")

    ends = F.transform("_edges", until)
    shares = F.transform(F.sequence(F.lit(1), F.size("_edges") - 1), lambda k: F.get(ends, k) - F.get(ends, k - 1))
    shares = F.when(F.size("_edges") > 1, shares).otherwise(F.array().cast("array<bigint>"))
    found = rows.select(*[F.col(c) for c in docs.columns], until(F.element_at("_edges", -1)).alias("taken"),
                        shares.alias("taken_for"))
    return found, spark.createDataFrame(list(zip(every, sizes, targets)), "name string, source_size bigint, target double")
