"""Personal data in texts, and the words around it that give it away.

Addresses, card and phone numbers are found by pattern and check. Other words can
reveal them as well, a name for instance, wherever in the document they stand. How
strongly a word does so is estimated from the whole corpus: of all documents that use
the word, the share that holds one and the same protected value, beyond what chance
gives for a value that many documents hold. Words above a limit, seen so in more than
one text, are marked wherever they occur in documents with that value. Equal texts
count once, so copies of a document are no evidence.

All of it is column expressions. Spans are (kind, start, end) in code points with
the end exclusive. The patterns cannot backtrack over long runs of characters.

Defined cases: null and empty texts have no spans; rows that repeat an id are each
described; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import stage

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{M}'’-]{2,}+"
MIN_TEXTS = 2
MIN_DISCLOSURE = 0.5
SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """(start, end, value) of all matches, or of those ``wanted``: the lengths of the gaps between them give the places."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(
        values, gaps, lambda v, g: F.struct(F.char_length(g).alias("gap"), F.char_length(v).alias("size"), v.alias("value"))
    )
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        longer = F.concat(done["found"], F.array(span))
        return F.struct(end.alias("at"), (F.when(wanted(m["value"]), longer).otherwise(done["found"]) if wanted else longer).alias("found"))

    found = F.aggregate(F.filter(sizes, lambda m: m["value"].isNotNull()), none, place, lambda done: done["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.char_length(number) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(number) - 1), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
    "card": lambda v: luhn(digits(v)),
    "phone": lambda v: F.char_length(digits(v)).between(9, 15),
}


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: (start, order, kind, end, value) of the personal data found by pattern, sorted."""
    text = F.coalesce("text", F.lit(""))

    def valid(order: int, kind: str) -> Column:
        fields = lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")
        )
        return F.transform(F.filter(matches(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"])), fields)

    found = [valid(order, kind) for order, kind in enumerate(KINDS)]
    return docs.withColumn("base", F.array_sort(F.concat(*found)))


def words_used(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def revealing_words(docs: DataFrame, based: DataFrame) -> DataFrame:
    """(doc_id, version, words): the words of each document that give away personal data in it."""
    holders = based.where(F.size("base") > 0)
    held = holders.select("doc_id", "version", F.explode(F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))).alias("value"))
    # A value in a single text has no word seen with it in more than one.
    shared = held.groupBy("value").agg(F.count("*").alias("holders"), F.count_distinct("version").alias("texts"))
    values = held.join(shared.where(F.col("texts") >= MIN_TEXTS).select("value"), "value", "left_semi")
    values = values.groupBy("doc_id", "version").agg(F.collect_set("value").alias("values"))
    both = holders.select("doc_id", "version", "text").join(values, ["doc_id", "version"])
    both = both.select("doc_id", "version", "values", F.explode(words_used(F.col("text"))).alias("word"))
    both = both.select("doc_id", "version", "word", F.explode("values").alias("value"))

    pairs = both.groupBy("value", "word").agg(F.count("*").alias("together"), F.count_distinct("version").alias("texts"))
    usage = docs.select(F.explode(words_used(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    known = pairs.where(F.col("texts") >= MIN_TEXTS).join(usage, "word").join(shared.select("value", "holders"), "value")
    by_chance = F.col("documents") * F.col("holders") / F.lit(based.count())
    beyond = F.col("together") - by_chance
    telling = known.where((beyond >= 1) & (beyond >= MIN_DISCLOSURE * (F.col("documents") - by_chance))).select("value", "word")
    return both.join(telling, ["value", "word"]).groupBy("doc_id", "version").agg(F.collect_set("word").alias("words"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, version, base, spans) for each document; ``version`` tells texts of a repeated id apart."""
    text = F.when(F.size("base") > 0, F.col("text")).alias("text")
    based = stage(with_base_spans(docs).select("doc_id", F.xxhash64("text").alias("version"), "base", text), "personal-data")
    found = based.join(revealing_words(docs, based), ["doc_id", "version"], "left")
    places = matches(F.col("text"), WORD, lambda word: F.array_contains("words", F.lower(word)))
    term = lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), F.lit("term").alias("kind"), s["end"].alias("end"), F.lit(None).cast("string").alias("value")
    )
    free = F.filter(F.transform(places, term), lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = F.when(F.col("words").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", free)))
    return found.select("doc_id", "version", "base", spans.alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised to its kind and revealing words removed."""
    found = find_personal_data(docs).where(F.size("spans") > 0).select("doc_id", "version", "spans").distinct()
    joined = docs.withColumn("version", F.xxhash64("text")).join(found, ["doc_id", "version"], "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def put(done: Column, s: Column) -> Column:
        between = F.substr("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when((s["kind"] == "term") | (s["start"] < done["at"]), F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.concat(done["text"], between, mark).alias("text"), F.greatest(s["end"], done["at"]).alias("at"))

    clean = F.aggregate("spans", start, put, lambda done: F.concat(done["text"], F.substr("text", done["at"] + 1, F.char_length("text"))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(docs)
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
