"""Quality rules on documents, with a second look at those of poor hosts.

Each document is measured in place.  The share of a host's documents that fail
a rule is noisy where the host has few, so the shares are drawn towards those of
all hosts: a beta distribution is fitted to them and serves as the prior.  In
hosts whose share stays well above that of all, documents that fail any of the soft rules are
dropped too; elsewhere only the base rules drop one.

All of it is made of built-in column functions.  The measures are written out
once, without the texts, and both the hosts' statistics and the verdicts are
made from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rules that count against a host: name and condition on the measures.
SOFT_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "repeated_words": "n_repeat_words > 0.2 * n_words",
    "word_length": "n_words > 0 and (word_chars < 3 * n_words or word_chars > 12 * n_words)",
}


def removed(text: Column, chars: str) -> Column:
    """How many characters of `text` are one of `chars`, all of them ASCII."""
    return (F.octet_length(text) - F.octet_length(F.translate(text, chars, ""))).cast("long")


def word_runs(words: Column, n: int) -> Column:
    """A hash for each run of n consecutive words."""
    last = F.size(words) - n
    runs = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(runs)


def measure(df: DataFrame, text: str, keep: dict[str, str], run: int = 8) -> DataFrame:
    """Measures of each whole text beside the columns `keep` (old name to new name); null has no words.

    `n_words`: runs of characters other than ASCII white space; `word_chars`:
    their characters; `n_symbols`; `n_lines`: lines with a word;
    `n_dup_lines`: those equal to an earlier one; `n_repeat_words`: words in
    runs of `run` words that the text has twice or more.
    """
    body = F.coalesce(df[f"`{text}`"].cast("string"), F.lit(""))
    kept = [df[f"`{old}`"].alias(new) for old, new in keep.items()]
    plain = df.select(*kept, body.alias("__text"))
    split = plain.select("*", F.filter(F.split("__text", SPACE), lambda w: w != "").alias("__words"), F.filter(F.split("__text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0).alias("__lines"))
    hashed = split.select("*", word_runs(F.col("__words"), run).alias("__runs"))
    # Only texts that have a run twice need the places of their runs, sorted by hash.
    again = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = hashed.select("*", F.when(again, F.array_sort(F.transform("__runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("__sorted"))
    same = lambda i, j: F.get(F.col("__sorted"), i)["hash"] == F.get(F.col("__sorted"), j)["hash"]
    twice = F.filter("__sorted", lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
    starts = placed.select("*", F.array_sort(F.transform(twice, lambda x: x["at"])).alias("__starts"))
    lengths = F.transform("__starts", lambda at, i: F.least(F.lit(run), F.coalesce(F.get(F.col("__starts"), i + 1) - at, F.lit(run))))
    return starts.select(
        *keep.values(),
        F.size("__words").cast("long").alias("n_words"),
        (F.char_length("__text") - removed(F.col("__text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        removed(F.col("__text"), SYMBOLS).alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(lengths, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_rates(measured: DataFrame, host: str, failed: Column) -> DataFrame:
    """`rate` of each host: the share of its rows where `failed` holds, drawn towards the hosts' beta prior; `mean`: the prior's.

    The prior's mean and variance are those of the hosts' own shares, weighted
    by rows, less what chance alone adds to the variance.
    """
    hosts = measured.groupBy(host).agg(F.count("*").alias("n"), F.count_if(failed).alias("k"))
    share = F.col("k") / F.col("n")
    total = hosts.agg(F.sum("n").alias("rows"), F.count("*").alias("hosts"), (F.sum("k") / F.sum("n")).alias("mean"), F.sum(F.col("n") * share * share).alias("squares"))
    variance = F.col("squares") / F.col("rows") - F.col("mean") * F.col("mean")
    chance = F.col("mean") * (1 - F.col("mean")) * F.col("hosts") / F.col("rows")
    spread = F.greatest(variance - chance, F.lit(1e-6))
    # A beta distribution of mean m and variance v weighs as much as m (1 - m) / v - 1 rows.
    prior = total.select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / spread - 1, F.lit(1.0)).alias("weight")).first()
    mean, weight = (prior["mean"] or 0.0, prior["weight"] or 1.0)
    return hosts.select(host, ((F.col("k") + mean * weight) / (F.col("n") + weight)).alias("rate"), F.lit(mean).alias("mean"))


def judge_quality(df: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", least_words: int = 20, most_repeated: int = 30, worst_rate: float = 0.5, worst_excess: float = 1.5) -> DataFrame:
    """The measures of each document, `base_failed` and `kept`, beside its key.

    A document fails the base rules with fewer than `least_words` words or more
    than `most_repeated` percent of its words in repeated runs.  One that
    passes is dropped only if it fails a soft rule and its host's rate of such
    failures is above `worst_rate` or `worst_excess` times that of all hosts.
    Where hosts differ no more than by chance, none is above it.  Rows without a host are one host; null and
    empty texts have no words and fail.  Repeated rows are judged each.
    """
    path = fresh_dir(df.sparkSession, "quality")
    measure(df, text, {key: "__key", host: "__host"}).withColumn("__host", F.coalesce(F.col("__host").cast("string"), F.lit(""))).write.parquet(path)
    measured = df.sparkSession.read.parquet(path)
    soft = F.lit(False)
    for rule in SOFT_RULES.values():
        soft = soft | F.expr(rule)
    rates = host_rates(measured, "__host", soft)
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measured.join(rates, "__host").withColumn("base_failed", base)
    poor = (F.col("rate") > worst_rate) | (F.col("rate") > worst_excess * F.col("mean"))
    kept = ~F.col("base_failed") & ~(soft & poor)
    return judged.select(F.col("__key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), F.col("rate").alias("host_rate"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document, with its source as host."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
