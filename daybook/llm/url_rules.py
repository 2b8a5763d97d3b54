"""Judge page addresses by given domain rules and by token combinations mined from labelled addresses.

Addresses that a domain rule decides are the labelled ones. Their tokens, with the verdict as one more
token, are the baskets of Spark's FP-growth; combinations that imply a verdict with enough support and
confidence become rules. Each mined rule is filed under one of its tokens, so an address is compared only
with the rules that its own tokens lead to. All of this runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sources.tables import stage

VERDICT = "verdict:"
#: Labelled addresses that rules are mined from, about, if there are more; chosen by a hash of the address.
FIT_ROWS = 200_000
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.8
DEFAULT = "allow"


class DomainRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path begins like `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for NULL and without `://`."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    whole = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 0)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(F.substring(whole, F.length(host) + 1, F.length(whole)), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[DomainRule]) -> Column:
    """(name, verdict) of the longest rule that fits; NULL if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct words of an address, marked by where they stand; numbers count as one token."""
    def words(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(_lower(text), F.lit(r"([a-z]+|[0-9]+)"), 1)
        return F.transform(found, lambda w: F.concat(F.lit(mark), F.when(w.rlike("^[0-9]"), F.lit("0")).otherwise(w)))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rows (tokens, verdict, confidence, support) of all mined rules.

    labelled has `tokens` and `verdict`. A rule goes if a part of it implies the same verdict as surely. The least support
    bounds how many rules there can be, whatever the number of addresses.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    mined = (model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(VERDICT)))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 20).alias("verdict"), "confidence", "support"))
    best = stage(mined)
    parts = best.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"), F.explode("tokens").alias("token"))
    longer = best.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    implied = (longer.join(parts, "token").where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
                                                  & (F.col("same") == F.col("verdict")) & (F.col("sure") >= F.col("confidence"))))
    return best.join(implied.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: Iterable[DomainRule], page_id: str = "page_id", url: str = "url", fit_rows: int = FIT_ROWS,
               support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) for each row of pages.

    `rule` names the longest fitting domain rule, and its verdict holds. Without one, `rule` is NULL and the
    verdict is that of the most confident mined rule whose tokens all occur, or `allow` if there is none: a
    NULL or empty address, and every undecided one if no address is labelled. Ties go to the
    better supported rule, then to `allow`. Repeated rows are kept. Rules are mined from
    about `fit_rows` labelled addresses at most, and applied to all.
    """
    rules = list(rules)
    host, path = host_and_path(F.col(url))
    named = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = named.withColumn("given", fitting_rule(F.col("host"), F.col("path"), rules))
    words = judged.withColumn("tokens", tokens(F.col("host"), F.col("path")))
    # The domain words of the rules themselves would only repeat the rules.
    known = F.array(*(F.lit(f"host:{w}") for w in sorted({w for r in rules for w in r.host.split(".")})))
    labelled = words.where("given IS NOT NULL").select(F.array_except("tokens", known).alias("tokens"), F.col("given.verdict").alias("verdict"), F.xxhash64("host", "path").alias("draw"))
    share = fit_rows / max(labelled.count(), fit_rows)
    labelled = labelled.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
    mined = stage(mine_rules(labelled, support, confidence))
    # An index from one token to the rules filed under it: one value, as the number of rules is bounded.
    filed = mined.select(F.element_at("tokens", 1).alias("token"), F.struct(
        F.col("confidence"), F.col("support"), (F.col("verdict") == DEFAULT).alias("allows"), F.col("tokens").alias("needs"), F.col("verdict")).alias("mined"))
    filed = filed.groupBy("token").agg(F.collect_list("mined").alias("filed"))
    index = filed.agg(F.map_from_entries(F.collect_list(F.struct("token", "filed")))).scalar()
    led_to = F.flatten(F.transform("tokens", lambda t: F.coalesce(F.col("index")[t], F.array().cast(filed.schema["filed"].dataType))))
    fits = F.filter(led_to, lambda r: F.size(F.array_except(r["needs"], F.col("tokens"))) == 0)
    return words.withColumn("index", index).select(
        "page_id", "host", "path", F.col("given.name").alias("rule"),
        F.coalesce("given.verdict", F.array_max(fits)["verdict"], F.lit(DEFAULT)).alias("verdict"))
