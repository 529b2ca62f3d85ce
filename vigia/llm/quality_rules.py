"""Keep documents whose characters and common words are distributed like those of a language.

Each document's histogram of character classes and of common words is compared
with those of every language, which come from the documents themselves, by
the Jensen-Shannon distance. The nearest language counts. Simple rules on
length and repetition go first. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.expressions import let, window_hashes
from vigia.llm.words import word_array
from vigia.session import run_dir

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for on was with "
    "le la les des et un une du dans que est pour "
    "der die das und den von zu mit ein ist nicht auf "
    "el los las del se por con su para como es al"
).split()

#: Character classes that are counted one by one; a-z and all other characters make two more.
CLASSES = {"accented": r"\p{Ll}", "capitals": r"\p{Lu}", "digits": r"\p{Nd}", "marks": r".,;:!?'\"()\-"}
SYMBOLS = "#*$%&|<>"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_words(words: Column, width: int = 8) -> Column:
    """Number of words within runs of ``width`` words that occur twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i + 1)) | same(x, F.try_element_at(p, F.nullif(i, F.lit(0))))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        gaps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - at, F.lit(width))).cast("long")))
        return _total(gaps)

    return let(window_hashes(words, width), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def text_figures(docs: DataFrame) -> DataFrame:
    """Counts of every document, for the rules and histograms; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    length = lambda value: F.length(value).cast("long")
    only = lambda value, chars: length(F.regexp_replace(value, f"[^{chars}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(F.translate(line, "\t\x0b\x0c\r", ""))) > 0)
    common = lambda hits: F.array(*((F.size(hits) - F.size(F.array_remove(hits, w))).cast("long") for w in COMMON_WORDS))
    of_words = let(
        word_array(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            let(F.filter(words, lambda w: w.isin(COMMON_WORDS)), common).alias("common"),
        ),
    )
    # most characters are a-z and blanks: what is left without them is short to search
    of_rest = let(
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""),
        lambda rest: F.struct(
            length(rest).alias("rest_chars"), only(rest, SYMBOLS).alias("n_symbols"),
            F.array(*(only(rest, c) for c in CLASSES.values())).alias("classes"),
        ),
    )
    figures = docs.select(
        "doc_id", "lang", of_words.alias("of_words"), of_rest.alias("of_rest"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    plain = (F.col("word_chars") - F.col("rest_chars")).alias("plain")
    figures = figures.select("doc_id", "lang", "of_words.*", "of_rest.*", "n_dup_lines")
    return figures.withColumn("classes", F.concat(F.array(plain), "classes")).drop("rest_chars")


def _with_rest(counts: Column, whole: Column) -> Column:
    """Shares of ``whole``, and at the end what the counts leave of it."""
    shares = F.transform(counts, lambda c: c / F.greatest(whole, F.lit(1)))
    return let(shares, lambda s: F.concat(s, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 if equal, 1 if nothing is common."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    sums = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(sums / 2, F.lit(0.0)))


def language_references(figures: DataFrame, least_words: int) -> DataFrame:
    """Mean histograms of each language over its texts of ``least_words`` words or more: lang, characters, common.

    Texts count alike, however long they are, and texts with equal histograms
    count once. So neither one long text nor many copies of one become the
    measure of a language.
    """
    characters, common = _with_rest(F.col("classes"), F.col("word_chars")), _with_rest(F.col("common"), F.col("n_words"))
    judged = figures.where(F.col("lang").isNotNull() & (F.col("n_words") >= max(1, least_words)))
    distinct = judged.select("lang", characters.alias("characters"), common.alias("common")).distinct()
    # rounded, as the last digits of a mean depend on the order of the rows
    mean = lambda name, n: F.array(*(F.round(F.avg(F.get(name, i)), 9) for i in range(n))).alias(name)
    return distinct.groupBy("lang").agg(mean("characters", len(CLASSES) + 2), mean("common", len(COMMON_WORDS) + 1))


def judge_quality(docs: DataFrame, most_distance: float = 0.21, least_words: int = 50) -> DataFrame:
    """Apply the rules to every document.

    Reads doc_id, text and lang. A document fails the base rules with fewer
    than 20 words or with over 30 % of its words in repeated runs. It is kept
    if its mean distance to the nearest language is at most
    ``most_distance``; texts under ``least_words`` words are too short for
    that and only face the base rules, as do all texts if no longer one has a
    language. Documents without a language take part like any other, but add
    to no reference. Counts are stored once below the session's shared
    folder, so the texts are read once. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'quality_rules')}/figures"
    text_figures(docs).write.parquet(path)
    figures = spark.read.parquet(path)
    languages = language_references(figures, least_words).agg(F.collect_list(F.struct("characters", "common"))).scalar()
    figures = figures.withColumn("languages", languages)  # one short array, the same for all rows
    characters, common = _with_rest(F.col("classes"), F.col("word_chars")), _with_rest(F.col("common"), F.col("n_words"))
    distances = let(
        F.struct(characters.alias("characters"), common.alias("common")),
        lambda own: F.transform(
            F.col("languages"),
            lambda other: (jensen_shannon(own["characters"], other["characters"]) + jensen_shannon(own["common"], other["common"])) / 2,
        ),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = figures.withColumn("distance", F.array_min(distances)).withColumn("base_failed", failed)
    fits = (F.col("n_words") < least_words) | F.coalesce(F.col("distance") <= most_distance, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & fits).alias("kept"), "distance",
    )
