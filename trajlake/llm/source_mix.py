"""Mix documents from overlapping sources to target weights.

Documents are summed up by the set of sources they belong to. A minimum-cost
flow routes the words of these sets to the sources' targets: the first use of a
document is cheapest and each repetition dearer, so all of a set is used once
before any of it is used twice. What a set gives is then dealt to its documents
in a seeded order.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.window import Window

from trajlake.llm.common import broadcast_if_small, read_corpus
from trajlake.session import write_once

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 7
#: Sets of sources that the flow may have to weigh; more would not fit its memory, and raise an error.
MAX_SETS = 200_000
#: Slices of the seeded order whose sizes are summed before single documents are looked at.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the total size by weight; what exceeds a source's limit is shared anew among the others.

    Sources take the weights in turn, ordered by name with null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, out = float(sum(sizes.values())), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > max_repeats * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_sources}
        out |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_sources -= full
    return out


class Network:
    """A flow network; ``fill`` adds as much flow as fits, always along shortest paths."""

    def __init__(self) -> None:
        self.room: dict = defaultdict(lambda: defaultdict(int))

    def widen(self, a, b, by: int) -> None:
        self.room[a][b] += by
        self.room[b][a] += 0

    def depths(self, start) -> dict:
        depth, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b, room in self.room[a].items():
                if room and b not in depth:
                    depth[b] = depth[a] + 1
                    queue.append(b)
        return depth

    def fill(self, start, end) -> None:
        while end in (depth := self.depths(start)):
            ahead = {a: list(self.room[a]) for a in depth}

            def push(a, most: int) -> int:
                if a == end:
                    return most
                while ahead[a]:
                    b = ahead[a][-1]
                    if self.room[a][b] and depth.get(b) == depth[a] + 1 and (sent := push(b, min(most, self.room[a][b]))):
                        self.room[a][b] -= sent
                        self.room[b][a] += sent
                        return sent
                    ahead[a].pop()
                return 0

            while push(start, 1 << 62):
                pass


def route(sets: dict[tuple, int], wanted: dict[str | None, float], max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take of each set of sources, by a minimum-cost flow.

    Only uses have a cost, and it rises with each repetition. Successive
    shortest paths therefore first fill what one use of every set can give,
    then what a second use adds, and so on; each filling keeps the former ones.
    """
    net = Network()
    for source, words in wanted.items():
        net.widen(("source", source), "end", round(words))
    for members, size in sets.items():
        for source in members:
            net.widen(("set", members), ("source", source), max_repeats * size)
    for _ in range(max_repeats):
        for members, size in sets.items():
            net.widen("start", ("set", members), size)
        net.fill("start", "end")
    return {members: net.room[("set", members)]["start"] for members in sets}


def deal(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Copies of each document: an equal number for a whole set, and one more for the first in a seeded order.

    The order is cut into slices by hash. Sizes are summed per slice, which
    shows the slice where the extra copies end; only its documents are ranked.
    What is then still missing goes to the one further document that fits it best.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    placed = sized.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    slices = placed.groupBy("members", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("members").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = write_once(
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .join(plan, F.col("members").eqNullSafe(F.col("planned")))
        .select("members", "slice", "before", "slice_size", "copies", "extra")
    )
    ends = F.col("before") + F.col("slice_size") > F.col("extra")
    whole = placed.join(broadcast_if_small(slices), ["members", "slice"])
    ranked = Window.partitionBy("members", "slice").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        whole.filter(ends & (F.col("before") < F.col("extra")))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(ranked), F.lit(0)))
        .withColumn("more", (F.col("before") + F.col("size") <= F.col("extra")).cast("int"))
    )
    rest = whole.filter(~(ends & (F.col("before") < F.col("extra")))).withColumn("more", (~ends).cast("int"))
    columns = ["row", "doc_id", "order", "size", "members", "copies", "more", "extra"]
    dealt = write_once(rest.select(columns).union(cut.select(columns)))
    gaps = dealt.groupBy(F.col("members").alias("short")).agg((F.max("extra") - F.sum(F.col("size") * F.col("more"))).alias("gap"))
    misses = F.struct(F.abs(F.col("gap") - F.col("size")).alias("miss"), "order", "row")
    unused = dealt.filter("more = 0").join(F.broadcast(gaps), F.col("members").eqNullSafe(F.col("short")))
    best = unused.groupBy("members", "gap").agg(F.min(misses).alias("best")).filter("best.miss < gap").select(F.col("best.row").alias("last"))
    more = F.col("more") + F.col("last").isNotNull().cast("int")
    return dealt.join(F.broadcast(best), F.col("row") == F.col("last"), "left").select(
        "row", "doc_id", "size", "members", (F.col("copies") + more).cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``sources`` gives the array of sources that a row belongs to; null is a
    source of its own. Columns: ``row`` (a number of the row), ``doc_id``,
    ``size`` in words, ``members``, ``copies``, and ``source_size`` and
    ``target``, summed over the row's sources. Whole documents are taken, so a
    source meets its target up to what no single document fills. Null, empty and blank texts
    have size 0 and, with nothing to give, may or may not be taken. Repeated
    rows are dealt out one by one. The same seed deals the same way again, however
    the rows are stored.
    """
    sized = write_once(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"), F.array_sort(F.array_distinct(sources)).alias("members")
        )
    )
    spark = docs.sparkSession
    rows = sized.groupBy("members").agg(F.sum("size").alias("size")).limit(MAX_SETS + 1).collect()
    if len(rows) > MAX_SETS:
        raise ValueError(f"more than {MAX_SETS} different sets of sources")
    sets = {tuple(r.members): r.size for r in rows}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, size in sets.items():
        for source in members:
            sizes[source] += size
    wanted = targets({s: n for s, n in sizes.items()}, weights, max_repeats)
    taken = route(sets, wanted, max_repeats)
    plan = [
        (list(m), taken[m] // n if n else 0, taken[m] % n if n else 0, sum(sizes[s] for s in m), float(sum(wanted[s] for s in m))) for m, n in sets.items()
    ]
    kind = T.StructType.fromDDL("copies long, extra long, source_size long, target double")
    schema = T.StructType([T.StructField("planned", sized.schema["members"].dataType), *kind.fields])
    planned = write_once(spark.createDataFrame(plan, schema))
    dealt = deal(sized, planned.select("planned", "copies", "extra"), seed)
    return dealt.join(F.broadcast(planned.drop("copies", "extra")), F.col("members").eqNullSafe(F.col("planned"))).drop("planned")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words that a mix of their sources takes of each, repetitions counted."""
    docs = read_corpus(spark, folder, "documents")
    taken = F.col("size") * F.col("copies")
    return mix_sources(docs, F.array("source")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each with its number of ``copies`` (replacing a column of that name)."""
    mixed = mix_sources(docs, F.array("source")).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    mixed = write_once(mixed.withColumnRenamed("doc_id", "mixed_doc_id"))
    docs = docs.drop("copies")
    return docs.join(broadcast_if_small(mixed), docs["doc_id"].eqNullSafe(mixed["mixed_doc_id"])).select(*[docs[c] for c in docs.columns], mixed["copies"])
