"""URL filtering by explicit rules, and by a model where no rule fits.

Rules name a host and a path prefix; the longest fitting one decides.  All
other URLs are judged by gradient-boosted trees over the look of the URL:
lengths, depth, digits, entropy, parameters, and how its ending fares in the
training URLs.  Everything is DataFrame work on the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import write_named
from quarry.sources.tables import read_table

# (verdict, host, path prefix)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Words that mark a host as unwanted, for labelling training URLs.
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "spam")
# Training URLs of each label.
TRAINING_URLS = 4_000
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "host_digits", "path_digits",
    "host_hyphens", "host_entropy", "longest_label", "parameters", "suffix_share",
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased, else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """A struct (verdict, rule) of the longest rule that fits, or NULL.

    A rule fits its host and all subdomains of it, for paths that start with
    its own.  Of rules with equal length the one listed first decides.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | F.endswith(host, F.lit("." + r[1]))) & F.startswith(path, F.lit(r[2]))
    found = [F.when(fits(r), F.struct(F.lit(r[0]).alias("verdict"), F.lit(r[1] + r[2]).alias("rule"))) for r in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict: string, rule: string>")


def _share(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match ``pattern``, as a share of its length."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]", "")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))


def with_features(urls: DataFrame, suffixes: Column) -> DataFrame:
    """Add the model's ``FEATURES`` to (url, host, path); ``suffixes`` maps last path parts to their share of unwanted URLs."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "host_depth": F.size(F.split(host, r"\.")).cast("double"),
        "path_depth": F.size(F.split(path, "/")).cast("double"),
        "host_digits": _share(host, "0-9"),
        "path_digits": _share(path, "0-9"),
        "host_hyphens": F.length(F.regexp_replace(host, "[^-]", "")).cast("double"),
        "host_entropy": _entropy(host),
        "longest_label": F.array_max(F.transform(F.split(host, r"\."), F.length)).cast("double"),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
        "suffix_share": F.coalesce(F.try_element_at(suffixes, suffix_of(url)), F.lit(0.5)),
    })


def suffix_of(url: Column) -> Column:
    """The file ending, slash, anchor or query that ends a URL, without digits."""
    return F.regexp_extract(url, r"(\.[A-Za-z]{1,5}|/|[?#][A-Za-z_]{0,12})[^/?#.]*\z", 1)


class UrlModel:
    """Boosted trees with the suffix statistics that they were trained with."""

    def __init__(self, trees: GBTClassificationModel, suffixes: dict[str, float]):
        self.trees, self.suffixes = trees, suffixes

    def suffix_map(self) -> Column:
        return _suffix_map(self.suffixes)


def _suffix_map(suffixes: dict[str, float]) -> Column:
    pairs = [F.lit(x) for pair in suffixes.items() for x in pair]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string, double>")


def _vectors(urls: DataFrame, suffixes: Column) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(urls, suffixes))


def train(urls: DataFrame, rows: int = TRAINING_URLS) -> UrlModel | None:
    """Fit the trees on labelled URLs: columns url and label (1: unwanted).

    At most ``rows`` URLs of each label are used, in a fixed pseudo-random
    order; the endings kept are the hundred most frequent among them.  Returns
    None unless both labels occur.
    """
    known = urls.where("url is not null and label is not null")
    parts = [known.where(F.col("label") == v).select("url", "label").orderBy(F.xxhash64("url"), "url").limit(rows) for v in (0, 1)]
    sample = parts[0].union(parts[1]).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "label": F.col("label").cast("double")})
    sample = write_named(sample, "labelled-urls")
    if sample.select("label").distinct().count() < 2:
        return None
    ends = sample.groupBy(suffix_of(F.col("url")).alias("suffix")).agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n"))
    suffixes = {r.suffix: r.share for r in ends.where("n >= 10").orderBy(F.desc("n"), "suffix").limit(100).collect()}
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, subsamplingRate=1.0, seed=7)
    return UrlModel(trees.fit(_vectors(sample, _suffix_map(suffixes)).select("features", "label").coalesce(1)), suffixes)


def with_verdicts(urls: DataFrame, model: UrlModel | None, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and blocked_probability to ``urls``, by column ``url``.

    Where a rule fits, it decides; elsewhere the model does, and without a
    model such URLs are allowed.  NULL URLs and texts without ``://`` have an
    empty host and path; the model judges them like any other.  Columns of the
    same names are replaced.
    """
    judged = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    if model is None:
        judged = judged.withColumn("blocked_probability", F.lit(0.0))
    else:
        keep = [c for c in judged.columns if c != "blocked_probability"]
        inner = judged.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("given"), "url", "host", "path")
        scored = model.trees.transform(_vectors(inner, model.suffix_map()))
        judged = scored.select("given.*", vector_to_array("probability")[1].alias("blocked_probability"))
    found = rule_of(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
    return judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], own)})


def labelled_by_host(urls: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(url, label): 1 where a part of the host name, between dots and hyphens, is an unwanted word."""
    named = F.arrays_overlap(F.split(host_of(F.col("url")), "[.-]"), F.array(*map(F.lit, unwanted)))
    return urls.select("url", F.coalesce(named, F.lit(False)).cast("int").alias("label"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page: page_id, host, path, the rule that fits, and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = with_verdicts(pages, train(labelled_by_host(pages)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_probability")
