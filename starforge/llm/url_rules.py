"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host and a path prefix; it fits that host and its subdomains. A url is looked up
under its host and each parent domain: every one gives a probe, the reversed host followed by the
path. Written that way, all probes that a rule fits start with the rule's own key, so a rule is an
interval of the sorted keys, and two intervals are nested or disjoint. Rules and probes are sorted
together; a sweep carries the stack of nested rules opened by the last rule passed, and the
innermost rule that still covers the probe is its match. The longest match over a url's probes
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*(/[^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """(key, top, stack): each rule's key with the rules whose intervals contain it, itself last.

    ``stack`` holds structs of key, rule text and verdict. A key has at most one enclosing rule per
    length, so a stack is no longer than the longest rule.
    """
    each = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
            .where(F.col("host").isNotNull() & F.col("verdict").isin("allow", "block"))
            .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
            .select(_key(F.split("host", r"\."), F.col("path")).alias("key"),
                    F.concat("host", "path").alias("rule"), "verdict"))
    prefixes = each.select(F.col("key").alias("inner"),
                           F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    outer = prefixes.select("inner", F.expr("left(inner, n)").alias("key")).join(each, "key")
    return (outer.groupBy(F.col("inner").alias("key"))
            .agg(F.array_sort(F.collect_list(F.struct(F.length("key").alias("n"), "key", "rule", "verdict"))).alias("stack")))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          default: str = "allow", salts: int | None = None) -> DataFrame:
    """(id, host, path, rule, verdict), one row per row of ``pages``.

    ``rules`` has host, path and verdict (allow or block); of equal rules the blocking one holds.
    The longest rule, host and path together, decides; ``rule`` is its text, or null if none fits
    and ``default`` is the verdict. A null url, or one without ``://``, has an empty host and path.
    Repeated pages are judged one by one; other columns are ignored.

    Rows are dealt by last label and a salt, so one popular host is spread over ``salts`` tasks
    (by default the session's shuffle partitions); the rules are repeated for each salt.
    """
    salts = salts or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    probes = (urls.withColumn("row", F.monotonically_increasing_id()).withColumn("labels", labels)
              .select("id", "host", "path", "labels", F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt"), "row")
              .withColumn("from", F.explode(F.sequence(F.lit(1), F.size("labels")))))
    tail = F.slice("labels", F.col("from"), F.size("labels"))
    probes = probes.select("row", "id", "host", "path", "salt", F.element_at("labels", -1).alias("last"),
                           _key(tail, F.col("path")).alias("key"), F.lit(None).alias("stack"))
    stacks = _rule_stacks(rules)
    opened = stacks.select(F.lit(None).cast("long").alias("row"), F.lit(None).alias("id"), F.lit(None).alias("host"),
                           F.lit(None).alias("path"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"),
                           F.regexp_extract("key", r"^([^./]*)", 1).alias("last"), "key", "stack")
    # A rule sorts before a probe with the same key: nulls come first.
    sweep = (Window.partitionBy("last", "salt").orderBy("key", F.col("row").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    open_rules = F.last("stack", ignorenulls=True).over(sweep)
    covering = F.filter("open", lambda r: F.col("key").startswith(r["key"]))
    matched = (opened.unionByName(probes).withColumn("open", open_rules).where(F.col("row").isNotNull())
               .withColumn("match", F.try_element_at(covering, F.lit(-1)))
               .select("last", "salt", "row", "id", "host", "path",
                       F.when(F.col("match").isNotNull(),
                              F.struct(F.length("match.rule").alias("n"), "match.rule", "match.verdict")).alias("match")))
    # A url's probes share last label and salt, so this needs no further shuffle.
    return (matched.groupBy("last", "salt", "row").agg(F.first("id").alias(id_col), F.first("host").alias("host"),
                                                       F.first("path").alias("path"), F.max("match").alias("match"))
            .select(id_col, "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.lit(default)).alias("verdict")))
