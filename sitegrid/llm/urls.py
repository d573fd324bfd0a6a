"""URL filter: host and path rules, and character language models where no rule fits.

Two smoothed Markov models of variable order are counted over the URLs the rules allow and
over those they block. A URL without a rule is judged by how much likelier the accepted
model makes it per character than the rejected one. The limit is calibrated on a fifth of the
ruled hosts, which the models do not see. Counting, smoothing and scoring are joins and
aggregations of character runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import ascii_lower, whole_text
from sitegrid.session import bounded_broadcast, reliable_checkpoint, row_bound


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
ORDER = 4  # characters of context at most
STRENGTH = 2.0  # how much a shorter context weighs against what the longer one has seen


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _ruling(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null without one."""
    ruling = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        ruling = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(ruling)
    return ruling


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """Each character of ``url`` with up to ``ORDER`` before it: ``run`` for every order, and ``at``."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col("url"), F.lit("\x03"))
    places = urls.select(*keep, padded.alias("u"), F.explode(F.sequence(F.lit(ORDER + 1), F.length(padded))).alias("at"))
    return places.select(*keep, "at", F.explode(F.array(*[F.expr(f"substring(u, at - {n}, {n + 1})") for n in range(ORDER + 1)])).alias("run"))


def _model(urls: DataFrame) -> DataFrame:
    """What the models know of each ``run`` of characters.

    ``gain`` is the log-likelihood ratio of its last character after the others; each order's
    estimate leans on the next shorter one, down to a uniform guess. ``slack`` is what the run
    adds, as a context, to the shorter one's estimate of a character never seen after it. Either
    is null where the run was not seen as such. Without URLs of both verdicts there is nothing to
    compare, and the result is empty.
    """
    count = lambda v: F.sum(F.when(F.col("verdict") == v, F.col("times")).otherwise(0)).alias(v)
    alike = urls.groupBy("url", "verdict").agg(F.count("*").alias("times"))
    runs = _runs(alike, "verdict", "times").groupBy("run").agg(count("allow"), count("block"))
    runs = reliable_checkpoint(runs.withColumn("before", F.expr("substring(run, 1, length(run) - 1)")))
    contexts = runs.groupBy("before").agg(F.sum("allow").alias("allow_all"), F.sum("block").alias("block_all"))
    seen = runs.join(contexts, "before").withColumn("n", F.length("run"))
    level, out = None, None
    for n in range(1, ORDER + 2):
        own = seen.where(F.col("n") == n)
        if level is None:
            own = own.withColumns({"allow_low": F.lit(1 / 256), "block_low": F.lit(1 / 256)})
        else:
            shorter = level.select(F.col("run").alias("short"), F.col("allow_p").alias("allow_low"), F.col("block_p").alias("block_low"))
            own = own.withColumn("short", F.expr("substring(run, 2)")).join(shorter, "short").drop("short")
        p = lambda v: (F.col(v) + STRENGTH * F.col(f"{v}_low")) / (F.col(f"{v}_all") + STRENGTH)
        level = reliable_checkpoint(own.select("run", p("allow").alias("allow_p"), p("block").alias("block_p")))
        out = level if out is None else out.union(level)
    gain, none = F.log(F.col("allow_p") / F.col("block_p")), F.lit(None).cast("double")
    slack = F.log((F.col("block_all") + STRENGTH) / (F.col("allow_all") + STRENGTH))
    both = out.select("run", gain.alias("gain"), none.alias("slack")).union(contexts.select("before", none, slack))
    one_sided = not contexts.where("before = '' AND (allow_all = 0 OR block_all = 0)").isEmpty()
    return both.where(F.lit(not one_sided)).groupBy("run").agg(F.max("gain").alias("gain"), F.max("slack").alias("slack"))


def _scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``url`` and ``ratio``: mean log-likelihood ratio of the two models per character.

    A character's share depends on the ``ORDER`` before it only, so each such window is worked
    out once: the gain of the longest run the models know, and the slack of every longer context.
    """
    padded = F.concat(F.lit("\x02" * ORDER), F.col("url"), F.lit("\x03"))
    windows = F.transform(F.sequence(F.lit(1), F.length("url") + 1), lambda at: F.substring(padded, at, F.lit(ORDER + 1)))
    places = urls.select("url").distinct().select("url", F.explode(windows).alias("window"))
    tails = F.array(*[F.struct(F.lit(n).alias("n"), F.expr(f"right(window, {n + 1})").alias("run"), F.expr(f"substring(window, {ORDER + 1 - n}, {n})").alias("before")) for n in range(ORDER + 1)])
    known = bounded_broadcast(model, row_bound(model))
    each = places.select("window").distinct().select("window", F.explode(tails).alias("t")).select("window", "t.*")
    each = each.join(known.where("gain IS NOT NULL").select("run", "gain"), "run", "left")
    each = each.join(known.where("slack IS NOT NULL").select(F.col("run").alias("before"), "slack"), "before", "left")
    longest = F.max(F.when(F.col("gain").isNotNull(), F.struct("n", "gain")))["gain"]
    slack = F.sum(F.when(F.col("gain").isNull(), F.col("slack")))
    shares = reliable_checkpoint(each.groupBy("window").agg((F.coalesce(longest, F.lit(0.0)) + F.coalesce(slack, F.lit(0.0))).alias("share")))
    found = places.join(bounded_broadcast(shares, row_bound(shares)), "window")
    return found.groupBy("url").agg((F.sum("share") / (F.length("url") + 1)).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The ratio below which a URL is rejected: fewest errors, both classes counting alike."""
    bins = scored.groupBy(F.round("ratio", 2).alias("ratio")).agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    rows = sorted(bins.where("ratio IS NOT NULL AND abs(ratio) <= 20").collect())  # a few thousand steps at most
    allow, block = (sum(r[v] for r in rows) for v in ("allow", "block"))
    if not allow or not block:
        return 0.0
    best, limit, lost, caught, below = 1.0, 0.0, 0, 0, rows[0]["ratio"]
    for r in rows:
        between, error = (below + r["ratio"]) / 2, lost / allow + 1 - caught / block
        if (error, abs(between)) < (best, abs(limit)):
            best, limit = error, between
        below = r["ratio"]
        lost, caught = lost + r["allow"], caught + r["block"]
    return limit


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for every URL: one row per row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict``
    (``allow`` or ``block``) and ``ratio``, the models' evidence where they decided. Rules read
    host and path, the models the URL as given, with scheme, parameters and fragment. A URL
    without host and path has no evidence against it and is allowed, and so is every URL without
    a rule where the rules leave one of the two models without URLs. Other columns are not read.
    """
    host, path = split_url(pages["url"])
    parts = pages.select("page_id", whole_text(pages["url"]).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("r", _ruling(F.col("host"), F.col("path"), rules)).select("page_id", "url", "host", "path", "r.rule", "r.verdict")
    known = ruled.where("rule IS NOT NULL").withColumn("held", F.pmod(F.xxhash64("host"), F.lit(5)) == 0)
    model = reliable_checkpoint(_model(known.where("NOT held")))
    held = known.where("held")
    limit = _limit(held.join(_scores(held, model), "url"))
    open_ = ruled.where("rule IS NULL AND (host != '' OR path != '')")
    ratios = _scores(open_, model)
    joined = ruled.join(ratios, (ruled["url"] == ratios["url"]) & ruled["rule"].isNull(), "left").drop(ratios["url"])
    verdict = F.coalesce("verdict", F.when(F.col("ratio") < limit, "block").otherwise("allow"))
    return joined.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "ratio")
