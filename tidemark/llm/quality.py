"""Quality rules whose limits come from the data.

Every document gets a few counts (words, symbols, repeated lines, repeated
phrases, capitals). Per language and source, quantile sketches of the derived
rates give the limits of what is usual there, and a document far outside is
rejected. The sketches merge: each task builds one per group, so a source with
a third of all rows costs one small sketch per task, and the sketches of a
language are the merged sketches of its sources. Everything runs in Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import WORD, stage, words
from tidemark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Rates with an upper limit, and how far above the usual range a value is still accepted at
#: least, so that a group in which everyone has the same value does not reject the next one.
SLACK = {"symbol_rate": 0.1, "dup_line_rate": 0.1, "repeat_rate": 0.1, "capital_rate": 0.1, "word_length": 1.0}
#: Interquartile ranges above the third quartile that count as usual.
REACH = 4.0
#: Evenly spaced quantiles by which a source counts in its language's common limit.
STEPS = 50
#: A group's quartiles are averaged with its language's, which count as so many documents.
PRIOR_ROWS = 100
SKETCH_K = 400

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def phrase_hashes(word_list: Column) -> Column:
    """A hash of each three-word window, by its first word's position.

    The last two entries stand for windows cut short by the end of the text; they equal no other.
    """
    return F.transform(word_list, lambda w, i: F.xxhash64(w, F.get(word_list, i + 1), F.get(word_list, i + 2)))


def repeated_phrase_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    The windows' hashes are sorted with their positions; equal neighbours are
    repeats. Overlapping repeats count each word once.
    """
    def starts(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, k: (w["h"] == F.get(windows, k + 1)["h"])
                            | (w["h"] == F.get(windows, k - 1)["h"]))
        return F.sort_array(F.transform(repeated, lambda w: w["i"]))

    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # transform() over a one-element array names the sorted windows, so that they are sorted once.
    places = F.get(F.transform(F.array(windows), starts), F.lit(0))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of each text, and ``n_lines`` and ``n_capitals``, as long columns.

    A null text counts as an empty one: all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    split = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    hashed = split.withColumn("_phrases", phrase_hashes(F.col("_words")))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_phrase_words(F.col("_phrases")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return hashed.select(*docs.columns, *[count.cast("long").alias(name) for name, count in counts.items()])


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _rates() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {"symbol_rate": F.col("n_symbols") / n,
            "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_rate": F.col("n_repeat_words") / n,
            "capital_rate": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
            "word_length": F.col("word_chars") / n}


def usual_limits(counted: DataFrame) -> DataFrame:
    """(lang, source, <rate>_limit): the largest usual value of each rate, per group.

    Only documents that pass the fixed base rules count. A null language or source is a
    group of its own. No limit exceeds that of the whole language with all sources counted
    equally, so a large source that is junk in good part does not make its junk usual.
    """
    rates = _rates()
    sketches = (counted.filter(~base_failed()).groupBy("lang", "source")
                .agg(*[F.kll_sketch_agg_double(rate.cast("double"), F.lit(SKETCH_K)).alias(name)
                       for name, rate in rates.items()]))
    sketches = stage(sketches, "quality-sketches")
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(name, F.lit(SKETCH_K)).alias(f"all_{name}") for name in rates])
    # Every source gives the same number of values, whatever its size.
    places = [(i + 0.5) / STEPS for i in range(STEPS)]
    evenly = sketches.select("lang", F.explode(F.arrays_zip(*[
        F.kll_sketch_get_quantile_double(name, F.array(*map(F.lit, places))).alias(name) for name in rates])).alias("v"))
    equal = evenly.groupBy(F.col("lang").alias("_equal_lang")).agg(
        *[F.kll_sketch_agg_double(F.col("v")[name], F.lit(SKETCH_K)).alias(f"equal_{name}") for name in rates])
    both = (sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))
            .join(equal, F.col("lang").eqNullSafe(F.col("_equal_lang"))).drop("_lang", "_equal_lang"))

    def limit(name: str) -> Column:
        n = F.kll_sketch_get_n_double(name)

        def quartile(q: float) -> Column:
            own, whole = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (name, f"all_{name}"))
            return (n * own + PRIOR_ROWS * whole) / (n + PRIOR_ROWS)

        def above(low: Column, high: Column) -> Column:
            return high + F.greatest(REACH * (high - low), F.lit(SLACK[name]))

        equal = [F.kll_sketch_get_quantile_double(f"equal_{name}", F.lit(q)) for q in (0.25, 0.75)]
        return F.least(above(quartile(0.25), quartile(0.75)), above(*equal))

    # Stored, so that Spark knows the table's size: small, it is broadcast and no text is shuffled to meet its limits.
    return stage(both.select("lang", "source", *[limit(name).alias(f"{name}_limit") for name in rates]), "quality-limits")


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``, false where a rate exceeds its group's limit."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = reduce(lambda a, b: a & b, [F.coalesce(rate <= F.col(f"{name}_limit"), F.lit(True))
                                        for name, rate in _rates().items()])
    return (joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & usual})
            .drop("_lang", "_source", *[f"{name}_limit" for name in _rates()]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed, kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    counted = stage(with_counts(docs).drop("text"), "quality-counts")
    return judged(counted, usual_limits(counted)).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The rows are stored once beside their counts, since the limits and the verdict both need the
    counts and counting costs far more than reading. An empty table stays empty; repeated rows are
    judged alike.
    """
    row = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    counted = stage(with_counts(row).drop("text"), "quality-counts")
    return judged(counted, usual_limits(counted)).filter("kept").select("row.*")
