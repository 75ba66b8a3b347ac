"""Allow or block web pages by their URL.

Rules name hosts and paths; the longest that fits a URL decides. All other URLs
are judged by two character models, one of URLs that rules allow and one of
URLs that they block. Each is a Markov model of variable order: a character's
probability after up to five others is smoothed with that after fewer. The
difference of the two log-likelihoods, per character, decides; its threshold
is calibrated on ruled URLs that the models have not seen.

The models are a table with one row for every distinct run of a character and
the five before it, so they grow with the variety of the URLs and no two
contexts share a count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trajlake.llm.common import SLICE_ROWS, map_texts, read_corpus
from trajlake.session import ship_package, write_once

ALLOW, BLOCK = "allow", "block"
#: Host with path prefix, and the verdict.
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)

ORDER = 5
#: So many of the most frequent runs are sent to every task; URLs are joined to the others.
SHARED_RUNS = 1 << 20
SMOOTHING = 2.0
#: One ruled URL in so many calibrates the threshold and teaches nothing.
CALIBRATION_SHARE = 5
BINS = 2_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) after the first ``://``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path the URL's begins with."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        own, slash, prefix = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class UrlModel(NamedTuple):
    """What each run adds to a URL's log-likelihood ratio: sorted frequent runs, and a table of the others if there are any."""

    runs: np.ndarray
    ratios: np.ndarray
    others: DataFrame | None


def character_runs(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the ``ORDER`` bytes before it, the character in the lowest byte; and where each URL starts."""
    texts = [b"\n" * ORDER + (u or "").encode("utf-8", "surrogatepass") + b"\n" for u in urls]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64)
    inside = np.ones(len(data), dtype=bool)
    begins = np.cumsum(sizes) - sizes
    for k in range(ORDER):
        inside[begins + k] = False
    at = np.flatnonzero(inside)
    runs = np.zeros(len(at), dtype=np.int64)
    for back in range(ORDER, -1, -1):
        runs = runs << 8 | data[at - back]
    return runs, begins - ORDER * np.arange(len(urls))


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of a few URLs at a time: how often in allowed URLs, in blocked ones and in all."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            runs, begins = character_runs(part.column(0).to_pylist())
            blocked = np.repeat(part.column(1).to_numpy(), np.diff(begins, append=len(runs)))
            distinct, at = np.unique(runs, return_inverse=True)
            counts = [np.bincount(at[own], minlength=len(distinct)) for own in (blocked == 0, blocked == 1, slice(None))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (distinct, *counts)], ["run", "allowed", "blocked", "uses"])


def learn_runs(pages: DataFrame) -> UrlModel:
    """The models' ratio for every run in ``pages``, from rows ``url, blocked``; those with a null ``blocked`` teach nothing.

    Each order's table is joined to the next shorter one's. At most 256 rows
    share a context or a shorter run, so no key is hot.
    """
    ship_package(pages.sparkSession)
    labelled = pages.select("url", F.coalesce(F.col("blocked").cast("int"), F.lit(-1)))
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked", "uses")]
    longest = write_once(labelled.mapInArrow(count_runs, "run long, allowed long, blocked long, uses long").groupBy("run").agg(*sums))
    last_bytes = lambda n: F.col("run").bitwiseAND(F.lit((1 << 8 * n) - 1))
    chances = None
    for order in range(ORDER + 1):
        own = longest if order == ORDER else longest.groupBy(last_bytes(order + 1).alias("run")).agg(*sums)
        context = Window.partitionBy(F.shiftright("run", 8))
        own = own.select("*", *[F.sum(c).over(context).alias(f"{c}_seen") for c in ("allowed", "blocked")])
        if chances is None:
            own = own.select("*", F.lit(1 / 256).alias("allowed_shorter"), F.lit(1 / 256).alias("blocked_shorter"))
        else:
            own = own.withColumn("shorter", last_bytes(order)).join(chances, "shorter")
        chance = lambda c: (F.col(c) + SMOOTHING * F.col(f"{c}_shorter")) / (F.col(f"{c}_seen") + SMOOTHING)
        own = own.select("run", "uses", chance("allowed").alias("allowed"), chance("blocked").alias("blocked"))
        chances = own.select(F.col("run").alias("shorter"), F.col("allowed").alias("allowed_shorter"), F.col("blocked").alias("blocked_shorter"))
    table = write_once(own.select("run", F.ln(F.col("blocked") / F.col("allowed")).alias("ratio"), "uses"))
    size = table.agg(F.count("*").alias("runs"), F.sum("uses").alias("uses")).first()
    frequent = F.lit(True) if size.runs <= SHARED_RUNS else F.col("uses") > size.uses / SHARED_RUNS
    shared = table.filter(frequent).select("run", "ratio").toArrow().sort_by("run")
    others = None if size.runs <= SHARED_RUNS else table.filter(~frequent).select("run", "ratio")
    return UrlModel(shared["run"].to_numpy(), shared["ratio"].to_numpy(), others)


def learn_urls(pages: DataFrame) -> tuple[UrlModel, float]:
    """The models and the threshold, from rows ``url, blocked``, where ``blocked`` is null if no rule fits."""
    spare = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    model = learn_runs(pages.select("url", F.when(~spare, F.col("blocked")).alias("blocked")))
    ratios = score_urls(pages.filter(spare & F.col("blocked").isNotNull()).select(F.col("blocked").cast("long").alias("page_id"), "url"), model)
    spread = ratios.groupBy(F.col("page_id").alias("blocked"), F.floor(F.col("ratio") * 100).alias("bin")).count()
    hits = np.zeros((2, 2 * BINS + 1))
    for r in spread.collect():
        hits[r.blocked, int(np.clip(r.bin, -BINS, BINS)) + BINS] += r["count"]
    if not hits.sum(axis=1).all():
        return model, 0.0
    # Where the share of allowed URLs from a bin on plus that of blocked URLs below it is least.
    shares = hits / hits.sum(axis=1, keepdims=True)
    errors = shares[0, ::-1].cumsum()[::-1] + shares[1].cumsum() - shares[1]
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return model, float(best[len(best) // 2] - BINS) / 100


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """``page_id``, ``url`` and ``ratio``, by how much likelier a character of the URL is among blocked URLs than among allowed ones, as a logarithm."""
    # The last entry is above every run, so each search ends at an entry.
    known = np.append(model.runs, np.iinfo(np.int64).max), np.append(model.ratios, 0.0)
    shared = pages.sparkSession.sparkContext.broadcast(known)

    def work(urls: list[str | None]):
        known, ratios = shared.value
        runs, begins = character_runs(urls)
        at = np.searchsorted(known, runs)
        missing = known[at] != runs
        others = [None] * len(urls)
        if missing.any():
            others = [r[m].tolist() or None for r, m in zip(np.split(runs, begins[1:]), np.split(missing, begins[1:]))]
        return [np.add.reduceat(np.where(missing, 0.0, ratios[at]), begins), np.diff(begins, append=len(runs)), others]

    keyed = pages.select(F.struct("page_id", "url").alias("page_id"), "url")
    found = map_texts(keyed, "total double, characters long, others array<long>", work, text="url", key="page_id")
    found = found.select("page_id.page_id", "page_id.url", "total", "characters", "others")
    if model.others is None:
        return found.select("page_id", "url", (F.col("total") / F.col("characters")).alias("ratio"))
    # A URL with a rare run is itself rare, so neither join has a hot key.
    found = write_once(found.withColumn("address", F.coalesce("url", F.lit(""))))
    partial = found.filter("others is not null")
    runs = partial.dropDuplicates(["address"]).select("address", F.explode("others").alias("run"))
    rest = runs.join(model.others, "run").groupBy("address").agg(F.sum("ratio").alias("rest"))
    whole = found.filter("others is null").withColumn("rest", F.lit(0.0)).unionByName(partial.join(rest, "address"))
    return whole.select("page_id", "url", ((F.col("total") + F.col("rest")) / F.col("characters")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page's URL.

    A null URL and one without ``://`` have an empty host and path, fit no rule
    and are judged by the models like any other. Without ruled URLs of both
    kinds the threshold is 0. Repeated rows each get their result; other
    columns are ignored.
    """
    parts = lambda url: (lower_ascii(url_part(url, 1)), url_part(url, 2))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    ruled = pages.select("url", fitting_rule(*parts(F.col("url")), rules).alias("rule"))
    model, threshold = learn_urls(ruled.select("url", (verdicts[F.col("rule")] == BLOCK).alias("blocked")))
    found = score_urls(pages, model)
    host, path = parts(F.col("url"))
    judged = found.select("page_id", host.alias("host"), path.alias("path"), "ratio").withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_model = F.when(F.col("ratio") >= threshold, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_model).alias("verdict"), "ratio")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page."""
    return judge_urls(read_corpus(spark, folder, "pages"))
