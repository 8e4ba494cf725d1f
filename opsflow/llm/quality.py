"""Judge documents by simple text rules, and hosts by how many of their documents fail.

A host's failure rate is shrunk towards the usual rate with a beta prior estimated from all hosts, so that a few
bad documents don't condemn a small host. Documents of a host that fails are rejected with it.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.text import line_count
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Symbols for every 100 words: prose has hardly any, markup and garbled text one in most words or lines.
MAX_SYMBOL_PERCENT = 10
# A little over a third, so that a text of three lines may repeat one.
MAX_DUP_LINE_PERCENT = 35
REPEAT_WINDOW = 3
MAX_HOST_RATE = 0.8
# Rejected hosts are sent to all tasks up to this number and joined by a shuffle beyond it.
BROADCAST_HOSTS = 100_000
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur twice or more, the first occurrence included."""
    windows = list(zip(*[words[i:] for i in range(REPEAT_WINDOW)], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    uses = Counter(windows)
    covered, n = 0, 0
    for i, window in enumerate(windows):
        if uses[window] > 1:
            n += i + REPEAT_WINDOW - max(i, covered)
            covered = i + REPEAT_WINDOW
    return n


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a whole text; a null text has none."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def measure_texts(text: Column) -> Column:
    """``measure_text`` as a struct column."""
    measure = F.pandas_udf(lambda texts: pd.DataFrame([measure_text(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")]), MEASURES)
    return measure(text)


def fails_rules(measures: Column) -> Column:
    """Too few words, or more than half of them in repeated passages."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"])


def looks_like_junk(measures: Column, n_lines: Column) -> Column:
    """Too many symbols for its words, or too many lines that repeat an earlier one."""
    return (100 * measures["n_symbols"] > MAX_SYMBOL_PERCENT * measures["n_words"]) | (100 * measures["n_dup_lines"] > MAX_DUP_LINE_PERCENT * n_lines)


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, rate) from rows (host, failed); ``rate`` is the expected failure rate given the prior.

    The prior's mean and strength come from the mean and the spread of the rates of all hosts. Where hosts
    differ no more than chance explains, every host gets the mean. Rows without a host are left out.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    hosts = materialize(hosts)
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = prior["mean"] or 0.0
    between = (prior["spread"] or 0.0) - mean * (1 - mean) * (prior["noise"] or 0.0)
    if between <= 0:
        return hosts.withColumn("rate", F.lit(mean))
    strength = max(mean * (1 - mean) / between - 1, 0.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Rows (doc, measures, failed, kept): the document as a struct, its measures and the verdicts.

    ``failed`` documents break the rules on length and repeated passages or look like junk; all of them count
    towards their host's rate. ``kept`` is false for a document that failed and for every document of a host whose rate is above
    ``max_host_rate``. A null or empty text fails; a document without a host is judged by its text alone.
    """
    measured = docs.select(F.struct("*").alias("doc"), F.col(host_col).alias("host"), measure_texts(F.col(text_col)).alias("measures"), line_count(F.col(text_col)).alias("n_lines"))
    measured = measured.withColumn("failed", fails_rules(F.col("measures")) | looks_like_junk(F.col("measures"), F.col("n_lines")))
    bad = materialize(host_rates(measured.select("host", "failed")).where(F.col("rate") > max_host_rate).select(F.col("host").alias("bad_host")))
    if bad.count() <= BROADCAST_HOSTS:
        bad = F.broadcast(bad)
    joined = measured.join(bad, F.col("host") == F.col("bad_host"), "left")
    return joined.select("doc", "measures", "failed", (~F.col("failed") & F.col("bad_host").isNull()).alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass the rules and whose host does, with their own columns."""
    return judge_documents(docs, text_col, host_col).where("kept").select("doc.*")
