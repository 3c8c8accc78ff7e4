"""URL filtering by host and path rules, and by boosted trees where no rule applies.

The trees see only how a URL is written: lengths, depth, digits, entropy,
parameters, and how common its suffix is and how often such URLs were blocked.
They learn from labelled URLs. What is known of a labelled URL's suffix comes from the
other folds only, so that no label explains itself. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.skew import join_groups
from feedpulse.sinks.storage import materialize

ALLOW, BLOCK = "allow", "block"
FOLDS = 5
FEATURES = ["length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_share", "suffix_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(
        F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", (size - F.length(F.replace(text, c, F.lit("")))) / size)
    )
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.coalesce(p * F.log2(p), F.lit(0.0)))


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """How common each suffix is and how often it was blocked, for each fold from all others.

    ``group`` names a suffix and the fold of the rows that the statistics are for.
    """
    own = urls.groupBy("suffix", "fold").agg(
        F.count("*").alias("rows"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")
    )
    total = own.groupBy("suffix").agg(*(F.sum(c).alias(f"all_{c}") for c in ("rows", "labelled", "blocked")))
    others = {c: F.col(f"all_{c}") - F.when(F.col("fold") >= 0, F.col(c)).otherwise(0) for c in ("rows", "labelled", "blocked")}
    return own.join(total, "suffix").select(
        _group(),
        "rows",
        F.log1p(others["rows"].cast("double")).alias("suffix_share"),
        ((others["blocked"] + 1) / (others["labelled"] + 2)).alias("suffix_blocked"),
    )


def _group() -> Column:
    return F.concat_ws(":", "fold", "suffix").alias("group")


def _with_features(urls: DataFrame, url: str, suffixes: DataFrame) -> DataFrame:
    """Lexical features of ``url``, with its suffix's statistics."""
    text, host, path = F.coalesce(url, F.lit("")), F.col("host"), F.col("path")
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    return join_groups(urls.withColumn("group", _group()), suffixes, "group", "rows").withColumns(
        {
            "length": F.length(text),
            "host_length": F.length(host),
            "path_length": F.length(path),
            "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
            "labels": F.size(F.split(host, r"\.")),
            "digits": digits / F.greatest(F.length(text), F.lit(1)),
            "entropy": _entropy(host),
            "parameters": F.length(text) - F.length(F.replace(text, F.lit("="), F.lit(""))),
        }
    )


def judge(
    pages: DataFrame,
    rules: dict[str, str],
    key: str = "page_id",
    url: str = "url",
    sample_rows: int = 20_000,
    rounds: int = 10,
) -> DataFrame:
    """Judge every URL: ``key, host, path, rule, verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. URLs that a rule decides are the labelled ones: at most
    ``sample_rows`` of them, first in the order of a hash, train the trees that
    judge the rest. Repeated rows are judged, and counted, each on its own. Null URLs and those without ``://`` have an empty host and
    path. If the labelled URLs all agree, so does the verdict on the rest, and
    without any it is ``allow``.
    """
    urls = pages.select(F.col(key).alias("id"), F.col(url).alias("url"))
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    urls = urls.withColumns({"label": blocked.cast("double"), "suffix": F.substring_index("host", ".", -1)})
    fold = F.when(F.col("label").isNotNull(), F.pmod(F.xxhash64("id", "url"), F.lit(FOLDS))).otherwise(-1)
    urls = urls.withColumn("fold", fold)
    totals = {float(r["label"]): r["count"] for r in urls.where("label is not null").groupBy("label").count().collect()}
    columns = [F.col("id").alias(key), "host", "path", "rule"]
    by_rule = F.when(F.col("label") == 1, BLOCK).when(F.col("label") == 0, ALLOW)
    if len(totals) < 2:
        return urls.select(*columns, F.coalesce(by_rule, F.lit(BLOCK if 1.0 in totals else ALLOW)).alias("verdict"))
    suffixes = materialize(_suffix_statistics(urls))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    chosen = urls.where("label is not null").orderBy(F.xxhash64(F.lit("url sample"), "id"), "id").limit(sample_rows)
    sample = assembler.transform(_with_features(chosen, "url", suffixes)).select("label", "features")
    model = GBTClassifier(maxIter=rounds, maxDepth=4, seed=11).fit(sample)
    judged = model.transform(assembler.transform(_with_features(urls, "url", suffixes)))
    by_trees = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select(*columns, F.coalesce(by_rule, by_trees).alias("verdict"))
