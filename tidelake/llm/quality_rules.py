"""Quality rules whose limits come from the corpus itself.

What is usual differs between languages and sources, so there are no fixed
cutoffs.  Each language and source has a quantile sketch of every measure.
Sketches merge into those of a whole language.  The fewer documents a source
has, the more its limits lean towards those of its language.  A document is rejected if one of its measures lies far above the
usual range of its group; the limits are joined back to the documents.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.staging import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: The measures that have limits, each with the least width that its usual range
#: is taken to have.  Without it, a group in which nearly all documents have the
#: same value would reject every other value.
RANGES = {"symbol_share": 0.05, "repeat_share": 0.1, "dup_line_share": 0.1, "loud_share": 0.05, "word_length": 1.0}
#: A limit is the upper quartile and so many widths of the range between the quartiles.
WIDTHS = 4.0
#: From so many documents a group's limits are all its own; with a part of them, that part is its own.
ENOUGH = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at")))

        def repeated(s: Column) -> Column:
            return F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"].eqNullSafe(x["hash"]))
                            | (F.get(s, i + 1)["hash"].eqNullSafe(x["hash"])))

        # Windows in text order; each adds the words that the one before did not have.
        places = F.sort_array(F.transform(_once(F.sort_array(windows), repeated), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            (done["total"] + F.least(F.lit(3), at - done["last"])).alias("total"), at.alias("last")),
            lambda done: done["total"])

    return _once(words, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(count(w)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS``, ``base_failed`` and the measures in ``RANGES`` to each document.

    A null text counts as empty.  Columns with these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(t, characters, ""))

    words = F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counted = docs.withColumns({
        "__counts": _once(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated"))),
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(t) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "loud_share": (F.length(t) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ!")) / F.greatest(F.length(t), F.lit(1)),
        "dup_line_share": _once(lines, lambda x: 1 - F.size(F.array_distinct(x)) / F.greatest(F.size(x), F.lit(1))),
    }).withColumns({"n_words": F.col("__counts.n").cast("long"),
                    "n_repeat_words": F.col("__counts.repeated").cast("long")}).drop("__counts")
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    })


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The upper limit of each measure per ``lang`` and ``source``, from quantile sketches.

    Documents that fail the base rules do not shape what counts as usual.
    """
    usable = measured.where(~F.col("base_failed"))
    sketches = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in RANGES))
    sketches = written(sketches, "sketches")
    by_language = sketches.groupBy(F.col("lang").alias("__lang")).agg(
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in RANGES))

    own = F.least(F.col("n") / ENOUGH, F.lit(1.0))

    def limit(measure: str) -> Column:
        def of(sketch: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + WIDTHS * F.greatest(high - low, F.lit(RANGES[measure]))

        return (own * of(measure) + (1 - own) * of(f"all_{measure}")).alias(f"most_{measure}")

    return sketches.join(by_language, F.col("lang").eqNullSafe(F.col("__lang"))).select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), *(limit(m) for m in RANGES))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``kept``: whether a measured document passes the base rules and its group's limits.

    ``measured`` is read several times, so it should be a table.  Null
    languages and sources are groups of their own.  A group in which every
    document fails the base rules has no limits and keeps nothing.
    """
    # Written first, so that the planner knows its size and can spare the documents a shuffle.
    limits = written(adaptive_limits(measured), "limits")
    within = F.lit(True)
    for m in RANGES:
        within = within & (F.col(m) <= F.col(f"most_{m}"))
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    return measured.join(limits, same, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).select(*measured.columns, "kept")


def quality_table(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document."""
    columns = ["doc_id", *COUNTS, "base_failed"]
    measured = measure(docs.select("doc_id", "lang", "source", "text")).select(*columns, "lang", "source", *RANGES)
    return judge(written(measured, "measured")).select(*columns, "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    rows = docs.select(F.struct(*docs.columns).alias("__row"), "lang", "source", "text")
    return judge(written(measure(rows).drop("text"), "measured")).where("kept").select("__row.*")
