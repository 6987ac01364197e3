"""Benchmark decontamination that also finds questions with other numbers or names.

Texts become templates: numbers, units and names give way to typed placeholders,
case and punctuation go.  Windows of template words of the benchmark are hashed and
joined with those of the corpus.  An item leaks into a document that has most of
its windows and fills its placeholders consistently: equal values stay equal and
different values stay different.  It also leaks where a long part of it stands word
for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
LEAST_WORDS = 5
COVERAGE = 0.6
#: So many words in a row, copied word for word, are a leak whatever the item's length.
PART = 30
BROADCAST_WINDOWS = 1_000_000

#: Signs that tag a word as number, unit or name.
_NUMBER, _UNIT, _NAME = "①", "②", "③"
_UNITS = "mm|cm|m|km|g|kg|t|ml|l|s|min|h|inches|feet|miles|pounds|ounces|metres|meters|litres|liters|grams|hours|minutes|seconds|days|dollars|euros"


def tagged_words(text: F.Column) -> F.Column:
    """Lower-cased words without punctuation; a tag leads each number, unit and name, and its value follows.

    A name is a capitalised word inside a sentence.  The word that opens a sentence may
    be one or not, so it always counts as a name.  A unit is one of a list after a number.
    """
    text = F.coalesce(text, F.lit(""))
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", f"{_NAME}$0")
    text = F.regexp_replace(text, rf"((?:^|[.!?:\n])[^\p{{L}}\p{{N}}{_NAME}]*+)(\p{{L}})", f"$1{_NAME}$2")
    text = F.regexp_replace(text, r"\p{Nd}+(?:[.,]\p{Nd}+)*", f" {_NUMBER}$0 ")
    text = F.regexp_replace(text, rf"({_NUMBER}\S+\s+)({_UNITS})\b", f"$1{_UNIT}$2")
    text = F.regexp_replace(text, r"(?<=\p{Nd})[.,](?=\p{Nd})", "_")
    return F.split(F.trim(F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{_NUMBER}{_UNIT}{_NAME}]+", " "))), " ")


def template(words: F.Column) -> F.Column:
    """The words with every tagged value reduced to its tag."""
    joined = F.regexp_replace(F.concat_ws(" ", words), f"([{_NUMBER}{_UNIT}{_NAME}])[^ ]+", "$1")
    return F.split(joined, " ")


def template_windows(words: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key``, ``place`` and ``window`` hash of each run of template words of the given lengths; takes ``key`` and ``words``."""
    words = words.select(key, template(F.col("words")).alias("words"))
    runs = []
    for n in lengths:
        hashes = F.expr(f"CASE WHEN size(words) >= {n} THEN transform(sequence(1, size(words) - {n - 1}), i -> xxhash64(slice(words, i, {n}))) END")
        runs.append(words.select(key, F.posexplode(hashes).alias("place", "window")))
    return reduce(DataFrame.unionByName, runs)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` for each benchmark item that a document contains.

    ``coverage`` is the share of the item's windows found in the document; it may be small
    where ``PART`` or more words in a row are the item's own.  An item
    shorter than a window is looked for as a whole; one below ``LEAST_WORDS`` words is
    too common to tell and never leaks.  Null texts and null ids leak nothing; rows
    that share an id are judged together.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", tagged_words(F.col("text")).alias("item_words"), "text")
    sizes = items.where(F.size("item_words").between(LEAST_WORDS, window - 1)).select(F.size("item_words")).distinct()
    lengths = [window, *sorted(row[0] for row in sizes.collect())]  # at most one for each length below a window
    # Inside a longer sentence, the item's first word is no opener.
    inside = F.expr(f"concat(array(ltrim('{_NAME}', item_words[0])), slice(item_words, 2, size(item_words)))")
    own = items.withColumn("least", F.least(F.size("item_words"), F.lit(window))).withColumn("words", F.explode(F.array("item_words", inside)))
    parts = [template_windows(own.where(F.col("least") == n), "item_id", [n]) for n in lengths]
    wanted = reduce(DataFrame.unionByName, parts).withColumnRenamed("place", "item_place").distinct().checkpoint()
    totals = wanted.groupBy("item_id").agg(F.countDistinct("item_place").alias("total"))

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    near = F.broadcast(wanted) if wanted.count() <= BROADCAST_WINDOWS else wanted
    found = (template_windows(texts.select("doc_id", tagged_words(F.col("text")).alias("words")), "doc_id", lengths).join(near, "window").groupBy("doc_id", "item_id")
             .agg(F.countDistinct("item_place").alias("hits"), F.mode(F.col("place") - F.col("item_place"), True).alias("shift")))
    enough = (found.join(totals, "item_id").withColumn("coverage", F.col("hits") / F.col("total"))
              .where((F.col("coverage") >= coverage) | (F.col("hits") > PART - window)).checkpoint())

    # Stored, as the optimiser would otherwise read the text again for every word that is compared.
    pairs = (enough.join(items.select("item_id", "item_words"), "item_id").join(texts, "doc_id")
             .withColumn("words", tagged_words(F.col("text"))).drop("text").checkpoint())
    slots = F.expr(f"""filter(transform(item_words, (w, i) -> struct(w AS a, get(words, int(i + shift)) AS b)),
                       p -> p.a rlike '^[{_NUMBER}{_UNIT}{_NAME}]' AND left(p.a, 1) = left(p.b, 1))""")
    consistent = F.expr("size(array_distinct(slots)) = size(array_distinct(slots.a)) AND size(array_distinct(slots)) = size(array_distinct(slots.b))")
    longest = F.expr("""aggregate(transform(item_words, (w, i) -> w = get(words, int(i + shift))), struct(0 AS run, 0 AS best),
                        (s, same) -> IF(same, struct(s.run + 1 AS run, greatest(s.best, s.run + 1) AS best), struct(0 AS run, s.best AS best)), s -> s.best)""")
    leaked = (F.col("coverage") >= coverage) & consistent | (longest >= PART)
    return (pairs.withColumn("slots", slots).where(leaked).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` has no leaked benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
