"""URL filter: a short rule list, and boosted trees on lexical features for addresses that no rule fits."""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm.tables import set_aside, stored

ALLOW, BLOCK = "allow", "block"
# Host and path prefix, written together, with the verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
# Labelled addresses read to fit the trees (expected number).
TRAINING_URLS = 20_000
FEATURES = ["length", "depth", "digit_ratio", "entropy", "n_params", "suffix_blocked"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, CAPITALS.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it, and whose path begins the address's; else null."""
    def fits(rule: str) -> Column:
        own, slash, rest = rule.partition("/")
        return ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(slash + rest))

    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path)`` with length, depth, digit ratio, character entropy, parameters and address suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / size
    entropy = F.aggregate(F.array_distinct(F.array_remove(chars, "")), F.lit(0.0), lambda total, c: total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9))))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size, "entropy": entropy,
        "n_params": F.size(F.array_remove(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), "")).cast("double"),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1)})


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_training: int = TRAINING_URLS) -> DataFrame:
    """``pages(url, ...)`` with ``host, path, rule, verdict`` in place of ``url``.

    Addresses that a rule fits take its verdict and train the trees; the trees
    judge all others.  Where the rules give fewer than two kinds of verdict
    there is nothing to learn, and addresses without a rule are allowed.  A
    null address has an empty host and path and is judged like any other.
    Other columns are kept, but for those named as a result.
    """
    host, path = split_url(F.col("url"))
    pages, kept = set_aside(pages, ["url"], ["host", "path", "rule", "verdict"])
    split = pages.select("*", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("rule").isin([r for r, v in rules.items() if v == BLOCK]), F.lit(False))
    rows = stored(lexical_features(split).withColumn("label", F.when(F.col("rule").isNotNull(), blocked.cast("double"))), "url_features")

    counts = rows.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
    by_rule = F.when(blocked, BLOCK).otherwise(ALLOW)
    if not 0 < counts.blocked < counts.n:
        return rows.select(*kept, "host", "path", "rule", by_rule.alias("verdict"))
    # How often each suffix is blocked, leaning on the overall share where it is rare.
    # Labelled addresses see the share in the other half of them, so that no label explains itself.
    prior = counts.blocked / counts.n
    half = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2))
    share_in = lambda *halves: ((F.coalesce(F.sum(F.when(half.isin(*halves), F.col("label"))), F.lit(0.0)) + 20 * prior)
                                / (F.count(F.when(half.isin(*halves), F.col("label"))) + 20))
    suffixes = rows.groupBy("suffix").agg(share_in(0, 1).alias("in_all"), share_in(0).alias("in_first"), share_in(1).alias("in_second"))
    seen = F.when(F.col("label").isNull(), F.col("in_all")).when(half == 0, F.col("in_second")).otherwise(F.col("in_first"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(suffixes, "suffix").withColumn("suffix_blocked", seen))
    share = min(1.0, max_training / counts.n)
    training = stored(ready.filter("label is not null").filter(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30))).select("features", "label"), "url_training")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(training)
    learnt = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return model.transform(ready).select(*kept, "host", "path", "rule", F.when(F.col("rule").isNotNull(), by_rule).otherwise(learnt).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of each web page is allowed or blocked, and by which rule."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
