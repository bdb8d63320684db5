"""Filtering URLs by allow and block rules, and by gradient-boosted trees where no rule fits.

The trees learn from URLs that rules have judged.  They see lexical features only: length, depth, digits, entropy,
parameters, and how often URLs with the same host suffix are blocked.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.llm.containment import LOWER, UPPER
from subpulse.llm.tables import table

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "labels", "suffix_share", "domain_share"]

#: Parts of the judged URLs; the blocked shares of each part are learned from the others.
FOLDS = 5

#: The rules of the standard URL report: a host with the start of a path, and the verdict on what they fit.
REPORT_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """rule and verdict of the longest of a short list of rules that fits; of equally long ones, the last by name."""
    fitting = []
    for rule, verdict in rules.items():
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length int, rule string, verdict string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """urls (url, host, path, ...) with the lexical features, and the host's last one and two labels."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(c != "", (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size))
    return urls.withColumns({
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "depth": F.regexp_count("path", F.lit("/")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "labels": F.regexp_count("host", F.lit(r"[^.]+")),
        "suffix": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
    })


def judged(
    pages: DataFrame, rules: dict[str, str], url_column: str = "url", sample: int = 20_000, trees: int = 20, seed: int = 11, id_column: str = "page_id"
) -> DataFrame:
    """pages with host, path, rule, verdict and score added; columns of these names are replaced.

    A rule fits its host and all subdomains if the path starts with the rule's, and its verdict holds.  Other URLs are
    judged by trees fitted on at most `sample` rows that rules have judged; score is their probability of a block (1 or 0
    where a rule decides).  How often a host suffix or domain is blocked is counted over all such rows.  If rules have
    judged no URLs, or all alike, the others share that verdict, or are allowed.
    A null URL has an empty host and path and is judged like any other.
    """
    host, path = host_and_path(F.col("row")[url_column])
    rows = pages.select(F.struct("*").alias("row")).select("row", F.col("row")[url_column].alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", (F.col("ruled.verdict") == BLOCK).cast("double"))

    known = lexical_features(rows.where("ruled is not null").select("url", "host", "path", "blocked", F.col("row")[id_column].alias("id")))
    known = known.withColumn("draw", F.xxhash64("url", "id")).withColumn("fold", F.pmod(F.xxhash64("id", "url"), F.lit(FOLDS)))
    overall, rows_known = known.agg(F.avg("blocked"), F.count("*")).first()
    if overall in (None, 0.0, 1.0):
        scored = rows.withColumn("probability", F.lit(overall or 0.0))
    else:
        def features(urls: DataFrame, *fold: str) -> DataFrame:
            """With fold, blocked shares come from the other folds, so that no URL's own label is among its features."""
            for column in ("suffix", "domain"):
                counts = known.groupBy(column, "fold").agg(F.sum("blocked").alias("blocks"), F.count("*").alias("n"))
                everywhere = Window.partitionBy(column)
                blocks, n = F.sum("blocks").over(everywhere) - F.col("blocks"), F.sum("n").over(everywhere) - F.col("n")
                if not fold:
                    counts = counts.groupBy(column).agg(F.sum("blocks").alias("blocks"), F.sum("n").alias("n"))
                    blocks, n = F.col("blocks"), F.col("n")
                share = counts.select(column, *fold, ((blocks + overall * 2) / (n + 2)).alias(f"{column}_share"))
                urls = urls.join(share, [column, *fold], "left").fillna(overall, [f"{column}_share"])
            return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)

        # The id is part of the hash, so that copies of a URL are drawn one by one.  Only rows below a limit that leaves
        # about twice the sample are sorted.  Sorted again after the joins, the sample gives the same trees each time.
        order = ["draw", "url", "id"]
        limit = min(1.0, 2 * sample / rows_known) * 2.0**64 - 2.0**63
        few = known.where(F.col("draw") <= limit) if 2 * sample < rows_known else known
        drawn = features(few.orderBy(*order).limit(sample), "fold").orderBy(*order).limit(sample).persist()
        model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=seed).fit(drawn)
        drawn.unpersist()
        model.setRawPredictionCol("").setProbabilityCol("chances").setPredictionCol("")
        scored = model.transform(features(lexical_features(rows))).withColumn("probability", vector_to_array("chances")[1])
    verdict = F.coalesce("ruled.verdict", F.when(F.col("probability") > 0.5, BLOCK).otherwise(ALLOW))
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("ruled.rule"), "verdict": verdict, "score": F.coalesce("blocked", "probability")}
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in added]
    return scored.select(*kept, *[value.alias(name) for name, value in added.items()])


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every row of the `pages` table."""
    return judged(table(spark, folder, "pages").select("page_id", "url"), REPORT_RULES).drop("url")
