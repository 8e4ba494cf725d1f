"""Personal data, secrets and quality measures against plain Python versions. All texts here are made up for the test."""

import random

import plain_rules as plain
from pyspark.sql import functions as F

from opsflow.llm import privacy, quality, secrets
from opsflow.llm.text import match_spans, replace_spans, spans_text

TEXTS = [
    None,
    "",
    " \n\t ",
    "mail a.b@c.de, x@y.z_w@v.u and é@ß.com; +1 (212) 555-1234 or +12 34",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.001.000.255 at end 9.9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111 1111 and 1 2 3",
    "password = hunter2 token:abc secret='longer/value==' API_KEY==xyzxyz AKIA" + "Z9" * 9 + " AKIAshort",
    "deadbeef" * 3 + "xyz" + "0123456789abcdef" * 3 + " ünïcödé " + "ab" * 13,
    "a b c a b c a b c\n\nline one\nline one\nline one \n#*$%&|<>",
]


def _texts():
    rng = random.Random(5)
    parts = ["a", "f", "9", "0", "+", "-", " ", ".", "@", "\n", "é", "token=", "AKIA", "(", ")", "x@y.z", "4111111111111111", "1.2.3.4", "+1 212 555 1234"]
    return TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_personal_data_and_secrets_equal_the_plain_rules(spark):
    texts = _texts()
    rows = _frame(spark, texts).select("doc_id", spans_text(privacy.personal_spans(F.col("text"))).alias("p"), spans_text(secrets.known_secrets(F.col("text"))).alias("s"))
    for r in rows.collect():
        for got, rules in ((r["p"], plain.PERSONAL), (r["s"], plain.SECRET)):
            assert got == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in plain.spans(texts[r["doc_id"]], rules))


def test_quality_measures_equal_the_plain_rules():
    for text in _texts():
        assert quality.measure_text(text) == plain.measures(text)


def test_very_many_matches_keep_their_places(spark):
    text = "é1 " * 2500
    row = spark.createDataFrame([(text,)], "text string").select(match_spans(F.col("text"), "[0-9]").alias("m")).first()
    assert [(m["start"], m["end"]) for m in row["m"]] == [(3 * i + 1, 3 * i + 2) for i in range(2500)]


def test_replaced_spans(spark):
    text = "write to a@b.cd or 1.2.3.4"
    df = spark.createDataFrame([(text,), ("none",), (None,)], "text string")
    got = [r[0] for r in df.select(replace_spans(F.col("text"), privacy.personal_spans(F.col("text")))).collect()]
    assert got == ["write to <email> or <ip>", "none", None]


def _random_token(rng):
    return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32))


def _identifier(rng):
    return "_".join(rng.choices(["customer", "order", "total", "report", "daily", "handler", "request", "session"], k=4))


def test_character_models_tell_held_out_tokens_apart(spark):
    rng = random.Random(3)
    samples = [(_random_token(rng), True) for _ in range(300)] + [(_identifier(rng), False) for _ in range(300)]
    ratios = secrets.train_ratios(spark.createDataFrame(samples, "token string, is_random boolean"))
    held_out = [(_random_token(rng), True) for _ in range(200)] + [(_identifier(rng), False) for _ in range(200)]
    rows = spark.createDataFrame(held_out, "token string, is_random boolean").select("is_random", secrets.randomness(F.col("token"), ratios).alias("r")).collect()
    assert sum((r["r"] >= secrets.MIN_RATIO) == r["is_random"] for r in rows) >= 396


def test_random_keys_are_found_behind_paths_and_known_secrets_and_when_short(spark):
    rng = random.Random(4)
    samples = [(_random_token(rng), True) for _ in range(300)] + [(_identifier(rng), False) for _ in range(300)]
    ratios = secrets.train_ratios(spark.createDataFrame(samples, "token string, is_random boolean"))
    path = "customer/order/total/report/daily/handler/request/session/"
    access, key, short = "AKIA" + "Q7" * 8, _random_token(rng), _random_token(rng)[:16]
    df = _frame(spark, [f"see {path}{key} end", f"see {access}/{key} end", f"see {short} end", f"see {path} end"])
    found = {r["doc_id"]: [s["text"].strip("/") for s in r["s"]] for r in df.select("doc_id", secrets.find_secrets(F.col("text"), ratios).alias("s")).collect()}
    assert found == {0: [key], 1: [access, key], 2: [short], 3: []}


def test_very_long_tokens_and_lists_of_secrets_are_searched_to_their_end(spark):
    """The keys and passwords are made up."""
    rng = random.Random(6)
    samples = [(_random_token(rng), True) for _ in range(300)] + [(_identifier(rng), False) for _ in range(300)]
    ratios = secrets.train_ratios(spark.createDataFrame(samples, "token string, is_random boolean"))
    keys = [_random_token(rng) for _ in range(1500)]
    path = "/".join(f"{_identifier(rng)}/{_identifier(rng)}/{key}" for key in keys) + "/report"
    listed = "é token=abcdefgh " * 2500
    rows = _frame(spark, [path, listed, "A" + path.replace("/", "")]).select("doc_id", "text", secrets.find_secrets(F.col("text"), ratios).alias("s"))
    found = {r["doc_id"]: r for r in rows.select("doc_id", "s", replace_spans(F.col("text"), F.col("s")).alias("masked")).collect()}
    # A stretch may reach into the part after its key.
    assert {s["text"].strip("/").split("/")[0] for s in found[0]["s"]} == set(keys)
    assert all(path[s["start"] : s["end"]] == s["text"] for s in found[0]["s"])
    assert len(found[1]["s"]) == 2500 and found[1]["masked"] == "é <assign> " * 2500
    assert all(key not in found[2]["masked"] for key in keys)


def test_without_samples_nothing_looks_random(spark):
    ratios = secrets.train_ratios(spark.createDataFrame([], "token string, is_random boolean"))
    df = spark.createDataFrame([("Zx9" * 10,)], "text string")
    assert df.select(F.size(secrets.find_secrets(F.col("text"), ratios))).first()[0] == 0


def test_a_name_that_always_stands_by_an_address_is_removed(spark):
    rows = [(i, f"{w} Quillon {v} q@example.org the end {w}") for i, (w, v) in enumerate([("red", "saw"), ("blue", "met"), ("green", "rang"), ("grey", "told")])]
    rows += [(i, f"the end of story {i}") for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kinds = {r["id"]: {s["text"]: s["kind"] for s in r["spans"]} for r in privacy.find_personal_data(docs).collect()}
    assert kinds[0] == {"q@example.org": "email", "quillon": "removed"}
    assert kinds[10] == {}
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(docs).collect()}
    assert clean[0] == "red  saw <email> the end red" and clean[10] == "the end of story 10"


def _marked(spark, texts):
    others = [f"the end of story {i}" for i in range(60)]
    rows = privacy.find_personal_data(_frame(spark, texts + others)).where(F.col("id") < len(texts)).collect()
    return [[(s["text"], s["kind"]) for s in r["spans"] if s["kind"] in ("general", "removed")] for r in sorted(rows, key=lambda r: r["id"])]


def test_a_name_beside_an_address_in_its_only_text_is_generalised(spark):
    assert _marked(spark, ["the story of Quillon q@example.org the end"]) == [[("quillon", "general")]]


def test_a_name_far_from_the_address_is_found_and_marked_at_every_place(spark):
    gap = " the end of story" * 20
    far = [f"{w} Quillon{gap} {w} q@example.org{gap} Quillon" for w in ("1", "2", "3", "4")]
    assert _marked(spark, far) == [[("quillon", "removed")] * 2] * 4


def test_hosts_are_judged_by_shrunken_rates(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("spam", "bad")] * 40 + [("spam", good)] + [("fine", good)] * 40 + [("small", "bad"), ("small", good), (None, good), (None, None)]
    df = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good_documents(df).collect()}
    assert kept == {i for i, (h, t) in enumerate(rows) if t == good and h != "spam"}


def test_texts_full_of_symbols_or_repeated_lines_are_rejected_and_count_against_their_host(spark):
    plain_text = " ".join(f"w{i}" for i in range(60))
    garbled = " ".join(f"w{i}&**" for i in range(60))
    table = "\n".join(f"a{i} | b{i} c{i} d{i}" for i in range(20))
    menu = plain_text + "\nhome\nnews" * 6
    refrain = f"{plain_text}\n \nla la\nla la"
    rows = [("fine", t) for t in (plain_text, garbled, table, menu, refrain)] + [("fine", plain_text)] * 40 + [("junk", garbled)] * 40 + [("junk", plain_text)]
    df = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    judged = {r["doc"]["doc_id"]: r for r in quality.judge_documents(df).collect()}
    assert [judged[i]["failed"] for i in range(5)] == [False, True, True, True, False]
    assert {i for i, r in judged.items() if r["kept"]} == {0, 4, *range(5, 45)}
