"""URL filtering by rules, and by the words in hosts and paths where no rule fits.

Names run together in hosts are split into words by a unigram Viterbi search. Multinomial naive
Bayes, trained on the URLs that rules decide, then scores the words of host and path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import durable, join_groups
from tidemark.sources.tables import read_table

#: Host, path and verdict. A rule fits its host and all subdomains, under its path; the longest that fits decides.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: Words of up to so many letters are looked up in names directly, longer ones by their first letters.
HEAD_CHARS = 20

NAMES = r"[a-z]+|[0-9]+"

#: Steps in a weight of 1.
SCALE = 1 << 32


def with_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds host and path; both are empty for a null URL or one without `://`."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for at, under, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(under)
        found = F.when(fits, F.struct(F.lit(at + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class Segmenter:
    """Splits names into the words that are most likely together, by how often each occurs.

    The counts need only hold words found in the names; `total` is then the count of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: round(math.log(total / n) * SCALE) for w, n in counts.items()}
        self.lengths = sorted(set(map(len, counts)))
        self.unknown = round((math.log(total) + 2) * SCALE)  # for each letter

    def split(self, name: str) -> tuple[str, ...]:
        best, back = [0], [0]
        stray = (0, 0)  # where an unknown word had best begin
        for end in range(1, len(name) + 1):
            options = [(stray[0] + self.unknown * end, stray[1])]
            for size in self.lengths:
                if size <= end and (cost := self.cost.get(name[end - size:end])) is not None:
                    options.append((best[end - size] + cost, end - size))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
            stray = min(stray, (cost - self.unknown * end, end))
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return tuple(words[::-1])


def names_in(host: Column, path: Column) -> Column:
    """Names in the host without its last label, marked `h:`, then those in the path, marked `p:`; numbers become their length."""
    def found(mark: str, text: Column) -> Column:
        names = F.regexp_extract_all(text, F.lit(NAMES), F.lit(0))
        return F.transform(names, lambda n: F.concat(F.lit(mark), F.when(n.rlike("^[0-9]"), F.concat(F.lit("#"), F.length(n))).otherwise(n)))
    return F.concat(found("h:", F.regexp_extract(host, r"(?s)^(.*)\.", 1)), found("p:", F.lower(path)))


def count_words(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """How often each word occurs in all pages, marks and scripts aside."""
    text = F.regexp_replace(F.lower(F.coalesce(F.col(html_col), F.lit(""))), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"[a-z]+"), F.lit(0))).alias("word"))
    return words.groupBy("word").count()


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds `words` to rows of different names. Each name meets only the counts of words found in it."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    inside = F.expr(f"""flatten(transform(sequence(1, length(name)), i ->
        transform(sequence(1, least({HEAD_CHARS}, length(name) - i + 1)), n -> substring(name, i, n))))""")
    parts = names.select("name", F.explode(F.array_distinct(inside)).alias("word"))
    known = durable(parts.groupBy("word").agg(F.count("*").alias("uses")).join(counts, "word"))
    met = known.agg(F.sum("uses")).first()[0] or 0
    heads = parts.where(F.length("word") == HEAD_CHARS).withColumnRenamed("word", "head")
    longer = counts.where(F.length("word") > HEAD_CHARS).withColumn("head", F.substring("word", 1, HEAD_CHARS))
    long = heads.join(longer, "head").where(F.contains("name", "word")).select("name", "word", "count")
    found = (join_groups(parts, known, "word", "uses", met).select("name", "word", "count").unionByName(long).groupBy("name")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts")))

    @F.udf("array<string>", useArrow=True)
    def split(name, counts):
        return list(Segmenter(dict(counts or {}), total).split(name))
    return names.join(found, "name", "left").select("name", split("name", "counts").alias("words"))


def score_addresses(ruled: DataFrame, counts: DataFrame) -> DataFrame:
    """For addresses without a rule, the sum of their words' weights for blocking; none where no word has a weight.

    Weights are whole multiples of 1 / SCALE, so that their sum is the same in any order.
    """
    named = ruled.select("host", "path", F.col("_found.verdict").alias("verdict"), F.explode(names_in(F.col("host"), F.col("path"))).alias("full"))
    uses = durable(named.groupBy("full").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"),
        F.count_if(F.col("verdict").isNull()).alias("open")).withColumn("name", F.substring("full", 3, 1 << 30)))
    words = split_names(durable(uses.where("name not like '#%'").select("name").distinct()), counts)
    tokens = durable(uses.join(words, "name", "left").select(
        "full", "allow", "block", "open", F.explode(F.coalesce("words", F.array("name"))).alias("word"))
        .withColumn("token", F.concat(F.substring("full", 1, 2), "word")))

    learned = durable(tokens.groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"), F.count("*").alias("uses"))
                      .where("allow + block > 0"))
    allowed, blocked, size, met = learned.agg(F.sum("allow"), F.sum("block"), F.count("*"), F.sum("uses")).first()
    if not size:
        return ruled.select("host", "path", F.lit(0).cast("long").alias("score")).where("false")
    weight = F.log((F.col("block") + 1) / (blocked + size + 1)) - F.log((F.col("allow") + 1) / (allowed + size + 1))
    weights = learned.select("token", "uses", F.round(weight * SCALE).cast("long").alias("weight"))
    scores = durable(join_groups(tokens.where("open > 0").select("full", "open", "token"), weights, "token", "uses", met)
                     .groupBy("full", "open").agg(F.sum("weight").alias("weight")))
    addresses = (ruled.where("_found is null").select("host", "path").distinct()
                 .withColumn("full", F.explode(names_in(F.col("host"), F.col("path")))))
    rows = scores.agg(F.sum("open")).first()[0] or 0
    return join_groups(addresses, scores, "full", "open", rows).groupBy("host", "path").agg(F.sum("weight").alias("score"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds host, path, rule and verdict to every row; input columns of these names are replaced.

    The rule's verdict holds where one fits, and naive Bayes decides the rest. Where rules decide
    no row, or only one way, there is nothing to learn from: the rest is then allowed. A null URL has an empty host and path.
    An address without any known word gets the verdict that rules give more often.
    """
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = pages.select(*keep).withColumn("_url", F.col(url_col))
    ruled = with_address(url, "_url").withColumn("_found", rule_for(F.col("host"), F.col("path"), rules or RULES))
    verdict = F.col("_found.verdict")
    allow, block = ruled.agg(F.count_if(verdict == "allow"), F.count_if(verdict == "block")).first()
    blocked = F.lit(False)
    judged = ruled
    if allow and block:
        scores = score_addresses(ruled.select("host", "path", "_found"), durable(count_words(pages, html_col)))
        judged = ruled.join(scores.withColumnsRenamed({"host": "_host", "path": "_path", "score": "_score"}),
                            F.col("_found").isNull() & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
        blocked = F.coalesce("_score", F.lit(0)) > -round(math.log(block / allow) * SCALE)
    return judged.select(*keep, "host", "path", F.col("_found.rule").alias("rule"),
                         F.coalesce("_found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url", "html")).drop("url", "html")
