"""Find personal data in texts, and the words around it that would still give it away.

Emails, IP addresses, card and phone numbers are the protected entities. How often a term shares a text with an
entity, against how often it occurs at all, estimates how much of the entity's information the term discloses:
their pointwise mutual information as a share of the entity's own information content. Terms above one
threshold are generalised, terms above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.text import label_spans, let, match_spans, replace_spans
from opsflow.session import materialize

# A match starts where a run of address characters does, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# Whole runs of 14 to 19 digits with single spaces or hyphens between them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}]+"

CONTEXT_CHARS = 80
MIN_CONTEXTS = 3
DOUBT = 0.5  # pieces of evidence's worth of weight against a term
GENERALISE_AT = 0.85
REMOVE_AT = 0.95


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def personal_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers of a whole text, sorted by place; a null text has none."""
    ip = F.filter(match_spans(text, IP), lambda s: s["text"].rlike(IP_PARTS))
    card = F.filter(match_spans(text, CARD), lambda s: passes_luhn(_digits(s["text"])))
    phone = F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s["text"])).between(10, 15))
    kinds = {"email": match_spans(text, EMAIL), "ip": ip, "card": card, "phone": phone}
    return F.array_sort(F.concat(*[label_spans(s, kind, i) for i, (kind, s) in enumerate(kinds.items())]))


def _free_terms(text: Column, spans: Column) -> Column:
    """All terms of a text that don't overlap personal data, as (start, end, term, word); ``word`` is the term's hash."""
    placed = F.transform(match_spans(text, TERM), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lower(t["text"]).alias("term"), F.xxhash64(F.lower(t["text"])).alias("word")))
    return F.filter(placed, lambda t: ~F.exists(spans, lambda p: (p["start"] < t["end"]) & (p["end"] > t["start"])))


def _surroundings(terms: Column, spans: Column) -> Column:
    """For each span, its hash, a hash of its surroundings, and the words within ``CONTEXT_CHARS`` of it."""

    def around(s: Column) -> Column:
        near = F.filter(terms, lambda t: (t["start"] >= s["start"] - CONTEXT_CHARS) & (t["end"] <= s["end"] + CONTEXT_CHARS))
        return let(F.transform(near, lambda t: t["word"]), lambda words: F.struct(F.xxhash64(s["text"]).alias("entity"), F.xxhash64(words).alias("context"), words.alias("near")))

    return F.transform(spans, around)


def _share(chance: Column, information: Column) -> Column:
    """How much of ``information`` is known to whoever expects the entity with probability ``chance``."""
    return F.when(information > 0, F.greatest(1 + F.log(F.least(chance, F.lit(1.0))) / information, F.lit(0.0))).otherwise(0.0)


def disclosing_words(held: DataFrame, docs: DataFrame, n_docs: int, least_share: float) -> DataFrame:
    """(hash, word, share): how much of an entity's information a word in the same text discloses, from 0 to 1.

    ``held`` has the texts with personal data (doc, hash, words, around), and ``docs`` all texts. Words count
    wherever they stand in the text. Copies of one passage are one piece of evidence, and little evidence lowers
    the share. A word seen with an entity only once must stand near it. Where an entity is too rare to tell, the
    word must also go with personal data in general. Shares below ``least_share`` are left out.
    """
    n = float(max(n_docs, 2))
    entities = held.select("doc", "hash", F.inline("around")).groupBy("doc", "hash", "entity").agg(F.min("context").alias("context"), F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    sizes = entities.groupBy(F.col("entity").alias("e")).agg(F.count("*").alias("entity_docs"))
    entities = entities.join(sizes, F.col("entity") == F.col("e")).drop("e")

    counted = docs.select(F.explode(F.array_distinct(F.transform(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)), lambda w: F.xxhash64(w)))).alias("w"))
    counted = counted.groupBy("w").agg(F.count("*").alias("word_docs"))
    words = held.select(F.col("doc").alias("d"), F.explode("words").alias("word"))
    private = words.groupBy(F.col("word").alias("p")).agg(F.count("*").alias("private_docs"))
    stats = private.join(counted, F.col("p") == F.col("w")).drop("p")
    words = words.join(stats, F.col("word") == F.col("w")).drop("w")

    # A word in more texts than this can't reach the least share, even if it stands in all texts of the entity.
    most = F.col("entity_docs") * F.pow(n / F.col("entity_docs"), F.lit(1 - least_share)) + 1
    pairs = entities.join(words, (F.col("doc") == F.col("d")) & (F.col("word_docs") <= most))
    pairs = materialize(pairs.select("hash", "entity", "word", "context", F.array_contains("near", F.col("word")).alias("is_near"), "entity_docs", "word_docs", "private_docs"))

    seen = pairs.groupBy("entity", "word", "context").agg(F.count("*").alias("docs"), F.max("is_near").alias("is_near"), *[F.first(c).alias(c) for c in ("entity_docs", "word_docs", "private_docs")])
    seen = seen.groupBy("entity", "word").agg(F.sum("docs").alias("together"), F.count("*").alias("contexts"), F.max("is_near").alias("is_near"), *[F.first(c).alias(c) for c in ("entity_docs", "word_docs", "private_docs")])
    evidence = F.col("contexts") / (F.col("contexts") + DOUBT)
    alone = _share(evidence * F.col("together") / F.col("word_docs"), F.log(n / F.col("entity_docs")))
    pooled = _share(F.col("private_docs") / F.col("word_docs"), F.log(F.lit(n / max(held.count(), 1))))
    share = F.when((F.col("contexts") >= MIN_CONTEXTS) | (F.col("private_docs") == F.col("word_docs")), alone).otherwise(F.least(alone, pooled))
    shares = seen.where(F.col("is_near") | (F.col("contexts") > 1)).select(F.col("entity").alias("e"), F.col("word").alias("w"), share.alias("share")).where(F.col("share") >= least_share)
    told = pairs.join(shares, (F.col("entity") == F.col("e")) & (F.col("word") == F.col("w")))
    return told.groupBy("hash", "word").agg(F.max("share").alias("share"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> DataFrame:
    """One row per document: id, hash (of its text) and spans (start, order, end, kind, text), sorted by place.

    Kinds are email, ip, card and phone, and ``general`` and ``removed`` for terms that disclose one of them, at
    every place in the text. Places are in code points of the whole text. A null or empty text has no spans;
    repeated rows get equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash"), text.alias("text")).withColumn("base", personal_spans(F.col("text")))
    found = found.withColumn("terms", F.when(F.size("base") > 0, _free_terms(F.col("text"), F.col("base"))))
    found = materialize(found.select("id", "hash", "base", "terms"))
    words = F.array_distinct(F.transform("terms", lambda t: t["word"]))
    held = found.where(F.size("base") > 0).select(F.xxhash64("id", "hash").alias("doc"), "hash", words.alias("words"), _surroundings(F.col("terms"), F.col("base")).alias("around"))
    told = disclosing_words(held, docs.select(text.alias("text")), found.count(), generalise_at)
    told = told.groupBy(F.col("hash").alias("same")).agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))

    def mark(t: Column) -> Column:
        removed = F.col("shares")[t["word"]] >= remove_at
        return F.struct(t["start"].alias("start"), F.when(removed, 5).otherwise(4).alias("order"), t["end"].alias("end"), F.when(removed, "removed").otherwise("general").alias("kind"), t["term"].alias("text"))

    extra = F.transform(F.filter("terms", lambda t: F.map_contains_key("shares", t["word"])), mark)
    joined = found.join(told, F.col("hash") == F.col("same"), "left")
    return joined.select("id", "hash", F.when(F.col("shares").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra))).alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, disclosing terms by ``<general>`` or nothing."""
    spans = find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0).groupBy("hash").agg(F.first("spans").alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("same"))
    joined = rows.join(spans, F.col("same") == F.col("hash"), "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.regexp_replace(replace_spans(F.col("text"), F.col("spans")), "<removed>", ""))
    return joined.select(*[(clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
