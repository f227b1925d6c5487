"""URL filtering by listed addresses: blocked Bloom filter, then an exact hash join.

A listed entry is a host and a path; it covers the host, its subdomains and every
path that starts with its own. A url is looked up under each of its host suffixes
and path beginnings. A small Bloom filter, whose bits for one address lie in one
64-bit word, stops most of them; the hash join with the list removes false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadcast.operators.sizing import collect_bounded

#: 64-bit words of the filter at most (8 MB). A longer list has more false positives, no other result.
MAX_WORDS = 1 << 20

HOST_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""
#: Example names only, for trying the filter out; jobs on real pages pass a list of their own.
UNWANTED_HOSTS = """
SELECT concat(name, '.example.', tld) AS host, '/' AS path
FROM VALUES ('ads-track'), ('adult-x'), ('casino-win'), ('cheap-pills'), ('free-bets'), ('spam-farm') AS names(name)
LATERAL VIEW explode(array('com', 'net', 'org')) AS tld
"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(address: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(n_words)).cast("int")


def _bits(address: Column) -> Column:
    """Four of the 64 bits of an address's word."""
    h = F.xxhash64(address, F.lit("bits"))
    bit = [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                           F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]
    return bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2]).bitwiseOR(bit[3])


def bloom_words(listed: DataFrame, n_words: int) -> DataFrame:
    """The filter over column ``rule`` as one row with an array of ``n_words`` words."""
    set_words = listed.groupBy(_word(F.col("rule"), n_words).alias("id")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))
    every = listed.sparkSession.range(n_words).join(set_words, "id", "left")
    entries = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("bigint")).alias("word"))))
    return every.agg(entries["word"].alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """The id, ``host``, ``path``, matching ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest that matches decides, and of one
    given twice ``block`` wins. Urls that no rule covers have a null ``rule``; they are blocked if
    ``unwanted`` (``host``, ``path``) covers them, else their verdict is ``default``. A null url, or
    one without ``://``, has an empty host and path. Repeated rows are judged each."""
    listed = rules.select("host", "path", "verdict", F.lit(True).alias("is_rule"))
    if unwanted is not None:
        listed = listed.union(unwanted.select("host", "path", F.lit("block"), F.lit(False)))
    listed = (listed.groupBy("host", "path").agg(F.max(F.struct("is_rule", "verdict")).alias("entry"))
              .select("host", "path", "entry.*", F.concat("host", "path").alias("rule")))
    size = listed.agg(F.count(F.lit(1)), F.max(F.size(F.split("host", r"\.")))).first()
    lengths = [r[0] for r in collect_bounded(listed.select(F.length("path")).distinct(), 1000, "lengths of listed paths")]
    urls = pages.select(F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    judged = urls.distinct().withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    if size[0]:
        n_words = min(MAX_WORDS, 1 << max(4, (size[0] // 4).bit_length()))
        labels = F.split("host", r"\.")
        suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(size[1]))),
                               lambda n: F.array_join(F.slice(labels, -n, n), "."))
        starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                          lambda start: start.isNotNull())
        looked_up = judged.select("url", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        looked_up = looked_up.select("url", F.explode("starts").alias("start"), "suffix")
        looked_up = looked_up.select("url", F.concat("suffix", "start").alias("rule"))
        word = F.element_at(bloom_words(listed, n_words).scalar(), _word(F.col("rule"), n_words) + 1)
        possible = looked_up.where(word.bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
        longest = F.struct("is_rule", F.length("rule"), F.length("host"), "rule", "verdict")
        found = possible.join(listed, "rule").groupBy("url").agg(F.max(longest).alias("best"))
    else:
        found = judged.select("url", F.lit(None).cast("struct<is_rule:boolean,rule:string,verdict:string>").alias("best"))
    rows = pages.select(F.col(id_col), F.coalesce(F.col(url_col), F.lit("")).alias("url")).join(found, "url", "left")
    return rows.select(F.col(id_col), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                       F.when(F.col("best.is_rule"), F.col("best.rule")).alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str, unwanted: DataFrame | None = None) -> DataFrame:
    """Judge the url of every crawled page by the host rules, and by ``unwanted`` (``host``, ``path``) where no rule covers it.

    Without a table of unwanted urls, the short list of this module holds; it covers example hosts only."""
    unwanted = spark.sql(UNWANTED_HOSTS) if unwanted is None else unwanted
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), spark.sql(HOST_RULES), unwanted)
