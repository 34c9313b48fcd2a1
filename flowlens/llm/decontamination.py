"""Benchmark questions in a corpus, also with other numbers, names or units.

Numbers, first names and units become typed placeholders, in texts and benchmark items
alike. Windows of five such words are hash-joined. A document that holds enough of an item's
windows contains the item, if the placeholders of one occurrence are filled consistently: what
stands for one value of the item must be the same throughout it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import NO_ID, original_id, small_side, stored, table, with_id

#: Words of a text: numbers with their decimals, and runs of letters and digits. Possessive runs need no stack on long texts.
WORD = r"\d++(?:[.,:/]\d++(?![\p{L}\p{N}]))*+(?![\p{L}\p{N}])|[\p{L}\p{N}]++"
NAMES = (
    "Adam", "Alex", "Alice", "Amy", "Anna", "Ben", "Bob", "Carlos", "Carol", "Charlie", "Clara", "Daniel", "David", "Diana",
    "Dave", "Emily", "Emma", "Eric", "Eva", "Frank", "George", "Hannah", "Helen", "Henry", "Jack", "James", "Jane", "Jim", "John",
    "Julia", "Karen", "Kate", "Laura", "Leo", "Linda", "Lisa", "Lucy", "Maria", "Mark", "Mary", "Max", "Mia", "Mike", "Nina",
    "Nora", "Olivia", "Oscar", "Paul", "Peter", "Rachel", "Robert", "Sam", "Sarah", "Simon", "Sofia", "Steve", "Susan", "Tom",
    "Tina", "Victor", "William")
UNITS = (
    "km", "m", "cm", "mm", "mile", "miles", "meter", "meters", "metre", "metres", "foot", "feet", "inch", "inches", "kg", "g", "mg",
    "gram", "grams", "pound", "pounds", "liter", "liters", "litre", "litres", "ml", "gallon", "gallons", "second", "seconds", "minute",
    "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro",
    "euros", "cent", "cents", "percent")
NUMBER, NAME, UNIT = "0#", "0@", "0%"
#: Columns that tell documents apart.
DOCUMENT = ["id", "part"]


def words(text: Column) -> Column:
    """The words of a text, as they stand there."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def template(lower: Column) -> Column:
    """Lower-case words with placeholders for numbers, names and units."""
    return F.transform(lower, lambda w: F.when((w >= "0") & (w < ":"), NUMBER).when(w.isin(*(n.lower() for n in NAMES)), NAME).when(
        w.isin(*UNITS), UNIT).otherwise(w))


def _open(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _read(rows: DataFrame) -> DataFrame:
    """Adds the words in lower case, their template, and one in which all other words with capitals are names too."""
    return rows.withColumn("lower", F.transform("found", F.lower)).withColumn("listed", template(F.col("lower"))).withColumn(
        "capitals", F.zip_with("found", "listed", lambda w, t: F.when((w != t) & ~_open(t), NAME).otherwise(t)))


def _windows(found: Column, size: int) -> Column:
    """Hashes of all windows of `size` words; none for a shorter text."""
    return F.when(F.size(found) >= size, F.transform(
        F.sequence(F.lit(1), F.size(found) - size + 1), lambda i: F.xxhash64(F.slice(found, i, size)))).otherwise(F.array().cast("array<long>"))


def _consistent(pairs: DataFrame, docs: DataFrame, windows: DataFrame, window: int, similarity: float) -> DataFrame:
    """Pairs with an occurrence whose placeholders are filled consistently, with the number of values that changed.

    Each placeholder is read where a matching window covers it, so words added or left out
    in between do no harm. Windows belong to one occurrence if they place the item's start
    within the same stretch of the text, shorter than the item; stretches overlap by half. All
    windows of a document are judged together as well, for copies with long insertions.
    """
    texts = _read(docs.join(pairs.select(*DOCUMENT).distinct(), DOCUMENT, "left_semi").select(*DOCUMENT, words(F.col("text")).alias("found")))
    part = lambda name, i: F.slice(name, i, window)
    places = texts.where(F.size("found") >= window).select(*DOCUMENT, F.explode(F.transform(
        F.sequence(F.lit(1), F.size("found") - window + 1), lambda i: F.struct(
            (i - 1).alias("at"), part("lower", i).alias("found"),
            F.array_distinct(F.array(F.xxhash64(part("listed", i)), F.xxhash64(part("capitals", i)))).alias("hashes")))).alias("w"))
    matches = places.select(*DOCUMENT, "w.at", "w.found", F.explode("w.hashes").alias("hash")).join(small_side(windows), "hash").join(
        pairs.select(*DOCUMENT, "item", "item_id", "size"), [*DOCUMENT, "item"]).withColumn("start", F.col("at") - F.col("place"))
    stretch = F.floor(F.col("start") / F.greatest(F.lit(1), F.floor(0.4 * F.col("n_words"))))
    occurrence = [*DOCUMENT, "item", "item_id", "size", "stretch"]
    matches = matches.withColumn("stretch", F.explode(F.array(F.lit(None).cast("long"), stretch, stretch - 1))).withColumn(
        "support", F.sum(F.col("plain").cast("int")).over(Window.partitionBy(*occurrence, "start")))
    slots = F.filter(F.arrays_zip("kinds", "asked", "found"), lambda s: _open(s["kinds"]))
    best = matches.where("support > 0").groupBy(*occurrence, "place").agg(F.max_by(
        F.struct("hash", "plain", slots.alias("slots")), F.struct("support", -F.col("at"))).alias("w"))
    judged = best.groupBy(*occurrence).agg(F.count_distinct(F.when(F.col("w.plain"), F.col("w.hash"))).alias("held"),
                                           F.array_distinct(F.flatten(F.collect_list("w.slots"))).alias("slots"))
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["kinds"], s["asked"])))
    return judged.where((F.col("held") >= similarity * F.col("size")) & (F.size("slots") == F.size(values))).select(
        *DOCUMENT, "item_id", (F.col("held") / F.col("size")).alias("similarity"),
        F.size(F.filter("slots", lambda s: s["asked"] != s["found"])).alias("n_changed"))


def _whole(windowed: DataFrame, items: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that hold all words of an item that has no usable windows, in order."""
    short = items.where(F.size("lower") > 0).join(windowed.select("item_id", "lower"), ["item_id", "lower"], "left_anti").select(
        "item_id", F.size("lower").alias("n"), F.xxhash64("lower").alias("hash")).distinct()
    sizes = [r.n for r in short.select("n").distinct().collect()]
    if not sizes:
        return docs.sparkSession.createDataFrame([], "id long, part long, item_id long, similarity double, n_changed int")
    lower = docs.select(*DOCUMENT, F.transform(words(F.col("text")), F.lower).alias("lower"))
    found = lower.select(*DOCUMENT, F.explode(F.array_distinct(F.concat(*(_windows(F.col("lower"), n) for n in sizes)))).alias("hash"))
    return found.join(small_side(short), "hash").select(*DOCUMENT, "item_id", F.lit(1.0).alias("similarity"), F.lit(0).alias("n_changed"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item: (doc_id, item_id, similarity, n_changed).

    `similarity` is the share of the item's windows that the document holds, `n_changed` the
    number of values that differ from the item's. Names and units count in any case, and words
    with capitals may stand for names that are not listed. Items shorter than a window, or without
    three plain words in any, are found as they stand, word by word; an item of one common word
    is thus found in many documents. Null or empty texts contain nothing. Rows that repeat an id
    count as one document, but rows with a null id are searched each by itself. Other columns are
    ignored.
    """
    docs = with_id(docs).withColumn("part", F.when(F.col("id") == NO_ID, F.xxhash64("text")).otherwise(F.lit(0)))
    asked = _read(benchmark.where("item_id is not null").select("item_id", words(F.coalesce("text", F.lit(""))).alias("found")).distinct())
    items = stored(asked.select("item_id", "lower", F.explode(F.array_distinct(F.array("listed", "capitals"))).alias("pattern")).withColumn(
        "item", F.xxhash64("item_id", "lower", "pattern")), "items")
    part = lambda name: F.slice(name, F.col("place") + 1, window)
    windows = stored(items.select("item", "lower", "pattern", F.posexplode(_windows(F.col("pattern"), window)).alias("place", "hash")).select(
        "item", "place", "hash", F.size("lower").alias("n_words"), part("lower").alias("asked"), part("pattern").alias("kinds"),
        (F.size(F.filter(part("pattern"), lambda w: ~_open(w))) >= 3).alias("plain")), "windows")
    wanted = windows.where("plain").select("hash", "item").distinct()
    sizes = wanted.groupBy("item").agg(F.count("*").alias("size")).join(
        items.select("item", "item_id", F.exists("pattern", _open).alias("open")), "item")

    found = _read(docs.select(*DOCUMENT, words(F.col("text")).alias("found"))).select(
        *DOCUMENT, F.explode(F.array_union(*(_windows(F.col(x), window) for x in ("listed", "capitals")))).alias("hash"))
    held = found.join(small_side(wanted), "hash").groupBy(*DOCUMENT, "item").agg(F.count_distinct("hash").alias("held"))
    pairs = stored(held.join(sizes, "item").where(F.col("held") >= similarity * F.col("size")), "pairs")

    result = pairs.where("not open").select(*DOCUMENT, "item_id", (F.col("held") / F.col("size")).alias("similarity"), F.lit(0).alias("n_changed"))
    unsure = pairs.where("open").join(result, [*DOCUMENT, "item_id"], "left_anti")
    if not unsure.isEmpty():
        result = result.union(_consistent(unsure, docs, windows, window, similarity))
    result = result.union(_whole(items.join(wanted, "item", "left_semi"), items, docs))
    return result.groupBy(*DOCUMENT, "item_id").agg(F.max("similarity").alias("similarity"), F.min("n_changed").alias("n_changed")).select(
        original_id(F.col("id")).alias("doc_id"), "item_id", "similarity", "n_changed")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that contain an item of the benchmark table."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
