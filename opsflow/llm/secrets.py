"""Find secrets in texts: known shapes first, then any stretch of a token that looks random.

Two character models, first-order Markov chains over the characters of tokens, are trained from
labelled samples: one on random strings and one on ordinary identifiers. A stretch whose summed log-likelihood
ratio favours the random model by enough is reported as a secret, however long the token around it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.text import blank_spans, label_spans, let, match_spans, replace_spans

# A named value; letters of the name in either case.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Whole runs of 24 or more; shorter runs, which most words hold, are passed over.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
MIN_ASSIGNED = 6
MIN_ACCESS = 20

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SEPARATOR = "[/_=-]"
LONG_TOKEN = 20
# Below that length, only runs with a digit, a plus or a capital after the first character: the others are plain words.
MIXED = rf"(?=[A-Za-z/_=-]*+[0-9+]|[A-Za-z/_=-][a-z/_=-]*+[A-Z]|[A-Za-z0-9+/_=-]{{{LONG_TOKEN}}})"
SAMPLE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}+"
SCAN_BLOCK = 1000
MIN_RATIO = 0.5
# Summed ratio that a stretch needs: odds of three million to one, as a text has very many places to start at.
MIN_SCORE = 15.0
SAMPLE_TEXTS = 20_000
FALLBACK = 5.0  # transitions' worth of weight for the characters' own frequencies


def known_secrets(text: Column) -> Column:
    """Secrets of known shape, sorted by place: kinds assign, access and hex."""
    assign = F.filter(match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= MIN_ASSIGNED)
    access = F.filter(match_spans(text, ACCESS), lambda s: F.length(s["text"]) >= MIN_ACCESS)
    kinds = {"assign": assign, "access": access, "hex": match_spans(text, HEX)}
    return F.array_sort(F.concat(*[label_spans(s, kind, i) for i, (kind, s) in enumerate(kinds.items())]))


def labelled_tokens(docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Samples (token, is_random) to train on, from about ``sample_texts`` texts chosen by their hash.

    Tokens inside secrets of known shape are labelled random, all other tokens ordinary.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))
    text = F.col(text_col)
    chosen = docs.where(F.xxhash64(text) / F.lit(2.0**64) + 0.5 <= share).select(text.alias("text"))
    parts = chosen.withColumn("secrets", known_secrets(F.col("text")))
    random = F.transform("secrets", lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["text"], ASSIGN, 2)).otherwise(s["text"]))
    ordinary = F.regexp_extract_all(replace_spans(F.col("text"), F.col("secrets")), F.lit(SAMPLE), F.lit(0))
    samples = F.concat(
        F.transform(random, lambda t: F.struct(t.alias("token"), F.lit(True).alias("is_random"))),
        F.transform(ordinary, lambda t: F.struct(t.alias("token"), F.lit(False).alias("is_random"))),
    )
    return parts.select(F.inline(samples))


def _place(char: Column) -> Column:
    return F.instr(F.lit(ALPHABET), char)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given the one before it.

    The table is bounded by the alphabet: entry ``a * (n + 1) + b`` is for character ``b`` after ``a``, where 0
    stands for a character outside the alphabet. Each distinct token counts once. After a character seen
    rarely or never, a model falls back on how common the next one is by itself; without any sample both
    models are alike and no token looks random.
    """
    n = len(ALPHABET) + 1
    pairs = samples.distinct().select(
        "is_random",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))), lambda i: F.col("token").substr(i, F.lit(2)))).alias("pair"),
    )
    places = pairs.groupBy("is_random", "pair").count().select(
        "is_random", _place(F.substring("pair", 1, 1)).alias("a"), _place(F.substring("pair", 2, 1)).alias("b"), "count"
    )
    counts = np.zeros((2, n, n))
    for r in places.groupBy("is_random", "a", "b").agg(F.sum("count").alias("count")).collect():
        counts[int(r["is_random"]), r["a"], r["b"]] += r["count"]
    alone = counts.sum(axis=1, keepdims=True) + 0.5
    alone /= alone.sum(axis=2, keepdims=True)
    chance = (counts + FALLBACK * alone) / (counts.sum(axis=2, keepdims=True) + FALLBACK)
    return [round(float(x), 4) for x in np.log(chance[1] / chance[0]).ravel()]


def _characters(token: Column) -> Column:
    return F.split(token, "")


def _ratios(characters: Column, ratios: Sequence[float]) -> Column:
    """The log-likelihood ratio of each of a token's characters given the one before it; the first has 0."""
    n = len(ALPHABET) + 1
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")

    def look_up(places: Column) -> Column:
        return F.transform(places, lambda place, i: F.when(i == 0, 0.0).otherwise(F.element_at(table, F.element_at(places, i) * n + place + 1)))

    return let(F.transform(characters, _place), look_up)


def _mean(scores: Column) -> Column:
    total = F.aggregate(scores, F.lit(0.0), lambda total, score: total + score)
    return F.when(F.size(scores) > 1, total / (F.size(scores) - 1)).otherwise(0.0)


def randomness(token: Column, ratios: Sequence[float]) -> Column:
    """Mean log-likelihood ratio per character; above 0 the token is more likely random than ordinary."""
    return let(_ratios(_characters(token), ratios), _mean)


def _distinct(stretches: Column) -> Column:
    """Sorted stretches without repeats, which follow each other."""
    return F.filter(stretches, lambda s, i: (i == 0) | (s != F.element_at(stretches, F.greatest(i, F.lit(1)))))


def random_stretches(token: Column, scores: Column, min_score: float = MIN_SCORE) -> Column:
    """Stretches (start, end) of a token whose summed ratio reaches ``min_score``; ``scores`` has its characters' ratios.

    A stretch ends at its highest sum, once the sum has fallen to 0 or by ``min_score``. It is widened to whole
    parts between separators, so that no end of a secret is left. The time taken grows with the token's length.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")
    # For every character and the token's end: how many characters of its part come from there on, and up to there.
    part = F.flatten(
        F.transform(
            F.split(token, SEPARATOR, -1),
            lambda p: F.transform(
                F.sequence(F.length(p), F.lit(0), F.lit(-1)), lambda left: F.struct(left.alias("after"), F.when(left > 0, F.length(p) + 1 - left).otherwise(0).alias("before"))
            ),
        )
    )

    def state(total: Column, begin: Column, peak: Column, peak_at: Column, found: Column) -> Column:
        return F.struct(total.alias("total"), begin.alias("begin"), peak.alias("peak"), peak_at.alias("peak_at"), found.alias("found"))

    def scan(part: Column) -> Column:
        def close(acc: Column) -> Column:
            start = acc["begin"] + 1 - F.element_at(part, acc["begin"] + 1)["before"]
            stretch = F.struct(start.alias("start"), (acc["peak_at"] + F.element_at(part, acc["peak_at"] + 1)["after"]).alias("end"))
            return F.when(acc["peak"] >= min_score, F.array_append(acc["found"], stretch)).otherwise(acc["found"])

        def step(acc: Column, i: Column) -> Column:
            total = acc["total"] + F.element_at(scores, i)
            fallen = (total <= 0) | (acc["peak"] - total >= min_score)
            higher = state(total, acc["begin"], total, i, acc["found"])
            lower = state(total, acc["begin"], acc["peak"], acc["peak_at"], acc["found"])
            return F.when(fallen, state(F.lit(0.0), i, F.lit(0.0), i, close(acc))).when(total > acc["peak"], higher).otherwise(lower)

        # Every step copies what was found before it, so each block starts without.
        def scan_block(acc: Column, block: Column) -> Column:
            steps = F.sequence(block * SCAN_BLOCK + 2, F.least(block * SCAN_BLOCK + SCAN_BLOCK + 1, F.size(scores)))
            run = F.aggregate(steps, state(acc["total"], acc["begin"], acc["peak"], acc["peak_at"], none), step)
            return let(run, lambda r: state(r["total"], r["begin"], r["peak"], r["peak_at"], F.concat(acc["found"], r["found"])))

        start = state(F.lit(0.0), F.lit(1), F.lit(0.0), F.lit(1), none)
        blocks = F.sequence(F.lit(0), F.floor((F.size(scores) - 2) / SCAN_BLOCK).cast("int"))
        return F.aggregate(blocks, start, scan_block, lambda acc: let(close(acc), _distinct))

    # No stretch has more than all gains together, which most words lack.
    gains = F.aggregate(scores, F.lit(0.0), lambda total, score: total + F.greatest(score, F.lit(0.0)))
    return F.when(gains >= min_score, let(part, scan)).otherwise(none)


def find_secrets(text: Column, ratios: Sequence[float], min_ratio: float = MIN_RATIO) -> Column:
    """All secrets of a text, sorted by place: those of known shape, and kind ``random`` in what is left of it.

    Long tokens that look random as a whole are reported whole, of others the stretches that do. A null or empty
    text has none. Spans are (start, order, end, kind, text), in code points.
    """
    # Shorter tokens can't reach the score, even with the highest ratio at every character.
    shortest = 1 + math.ceil(MIN_SCORE / max(*ratios, 1e-3))
    pattern = rf"(?<![A-Za-z0-9+/_=-]){MIXED}[A-Za-z0-9+/_=-]{{{min(shortest, LONG_TOKEN)},}}+"

    def judge(t: Column) -> Column:
        def judge_scores(scores: Column) -> Column:
            parts = let(
                _characters(t["text"]),
                lambda characters: F.transform(
                    random_stretches(t["text"], scores),
                    lambda s: F.struct(
                        (t["start"] + s["start"]).alias("start"),
                        (t["start"] + s["end"]).alias("end"),
                        F.array_join(F.slice(characters, s["start"] + 1, s["end"] - s["start"]), "").alias("text"),
                    ),
                ),
            )
            return F.when((F.length(t["text"]) >= LONG_TOKEN) & (_mean(scores) >= min_ratio), F.array(t)).otherwise(parts)

        return let(_ratios(_characters(t["text"]), ratios), judge_scores)

    def extend(known: Column) -> Column:
        blank = blank_spans(F.coalesce(text, F.lit("")), known)
        random = F.flatten(F.transform(match_spans(blank, pattern), judge))
        return F.array_sort(F.concat(known, label_spans(random, "random", 3)))

    return let(known_secrets(text), extend)


def scan_secrets(docs: DataFrame, text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with a column ``secrets``, the models being trained on the same texts."""
    ratios = train_ratios(labelled_tokens(docs, text_col))
    return docs.withColumn("secrets", find_secrets(F.col(text_col), ratios, min_ratio))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by the secret's kind; all rows and columns stay."""
    ratios = train_ratios(labelled_tokens(docs, text_col))
    found = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), find_secrets(F.col(text_col), ratios).alias("secrets"))
    masked = replace_spans(F.col("text"), F.col("secrets"))
    return found.select(*[(masked if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
