"""Quality rules whose cutoffs are proven on labelled texts.

Only built-in functions are used. Each rule rejects texts where a measure is too high.
For every group of texts (such as a language) and every cutoff, labelled good texts show
how many would be rejected by mistake. An exact binomial test must rule out that this
share exceeds the rule's part of the limit, with the error level divided by the number of tests. Of the
cutoffs that pass, the one that rejects most bad texts, less the good ones, is taken.
Groups with too few labels get no cutoff and lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.expressions import with_value
from logtally.session import shared_root

#: Largest share of a group's good texts that all rules together may reject, and the chance that any group breaks this.
LIMIT = 0.05
ERROR = 0.05
#: A rejected good text weighs as much as this many bad ones.
GOOD_WEIGHT = 5
#: Groups whose cutoffs are sent to all executors, at most.
SENT_GROUPS = 10_000
#: Cutoffs are tried in steps of one in so many.
STEPS = 50
_SPACE = r"[\x20\x09-\x0D]"


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that occur twice or more, each counted once."""
    def in_runs(n: Column) -> Column:
        run = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("at"))
        runs = F.transform(F.sequence(F.lit(0), n - 3), run)

        def places(sorted_runs: Column) -> Column:
            def twice(own: Column, i: Column) -> Column:
                same = lambda j: F.coalesce(F.get(sorted_runs, j)["run"] == own["run"], F.lit(False))
                return same(i - 1) | same(i + 1)

            return F.transform(F.filter(sorted_runs, twice), lambda own: own["at"])

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        add = lambda sums, i: F.struct(i.alias("last"), (sums["n"] + F.least(F.lit(3), i - sums["last"])).alias("n"))
        return F.aggregate(F.sort_array(with_value(F.sort_array(runs), places)), start, add, lambda sums: sums["n"])

    return F.when(F.size(words) > 3, with_value(F.size(words), in_runs)).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """Counts of a text's words, characters, symbols and repeats. A null text has none."""
    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, f"{_SPACE}+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = with_value(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = with_value(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    both = with_value(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda s: F.struct(
            s["w"]["n_words"].alias("n_words"),
            count(f"{_SPACE}+").alias("word_chars"),
            count(r"[^#*$%&|<>]+").alias("n_symbols"),
            count(r"[^A-Z]+").alias("n_capitals"),
            s["l"]["n_lines"].alias("n_lines"),
            s["l"]["n_dup_lines"].alias("n_dup_lines"),
            s["w"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )
    nothing = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")))
    return F.when(text.isNull(), nothing).otherwise(both)


def fails_base(s: Column) -> Column:
    """Under 50 words, or over half of them in repeated runs of three."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _steps(s: Column) -> list[Column]:
    """The step that each rule's measure reaches, a share from 0 to 1."""
    measures = {
        "symbols": s["n_symbols"] / s["word_chars"],
        "capitals": s["n_capitals"] / s["word_chars"],
        "repeated_words": s["n_repeat_words"] / s["n_words"],
        "repeated_lines": s["n_dup_lines"] / s["n_lines"],
        "long_words": (s["word_chars"] / s["n_words"] - 4) / 50,
    }
    return [F.greatest(F.lit(0), F.least(F.lit(STEPS), F.ceil(m * STEPS).cast("int"))) for m in measures.values()]


def _surely_below(rejected: Column, good: Column, limit: float, tests: Column, error: float) -> Column:
    """Whether so few rejections would be rarer than ``error / tests`` at a true share of ``limit``."""
    odds = F.lit(limit / (1 - limit))
    first = good * F.log(F.lit(1 - limit))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((good - i + 1) / i * odds)
        top = F.greatest(s["sum"], term)
        return F.struct(term.alias("term"), (top + F.log(F.exp(s["sum"] - top) + F.exp(term - top))).alias("sum"))

    more = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    chance = F.aggregate(more, start, add, lambda s: s["sum"])
    return F.when(rejected < good * limit, chance <= F.log(F.lit(error) / tests)).otherwise(F.lit(False))


def learn_cutoffs(measured: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Proven cutoffs per group: ``(stratum, cutoffs)``, an array in the order of the rules.

    ``measured`` has ``stratum``, ``statistics`` and ``label`` (1 for good) of labelled
    texts; rows without a label are ignored. A cutoff is the first step that is
    rejected, and null where none is proven. All labelled texts count.
    """
    tried = measured.where(F.col("label").isin(0, 1) & ~fails_base(F.col("statistics")))
    steps = F.posexplode(F.array(*_steps(F.col("statistics")))).alias("rule", "step")
    shared_root(measured.sparkSession)
    counts = tried.select("stratum", "label", steps).groupBy("stratum", "rule", "step").agg(
        F.sum("label").cast("long").alias("good"), F.sum(1 - F.col("label")).cast("long").alias("bad")
    ).checkpoint()
    rules = len(_steps(F.col("statistics")))
    tests = F.lit(max(1, counts.select("stratum").distinct().count()) * rules * STEPS)
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step"))
    sums = counts.select("stratum", "rule", "step", F.sum("good").over(above).alias("rejected"), F.sum("bad").over(above).alias("caught"), F.sum("good").over(group).alias("good"))
    gain = F.col("caught") - GOOD_WEIGHT * F.col("rejected")
    proven = sums.where((F.col("step") > 0) & (gain > 0)).where(_surely_below(F.col("rejected"), F.col("good"), limit / rules, tests, error))
    best = proven.groupBy("stratum", "rule").agg(F.max_by("step", F.struct(gain, "step")).alias("step"))
    chosen = best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("steps"))
    return chosen.select("stratum", F.array(*(F.col("steps")[i] for i in range(rules))).alias("cutoffs"))


def verdict(statistics: Column, cutoffs: Column) -> Column:
    """Whether a text passes the base rules and every cutoff of its group."""
    passes = ~fails_base(statistics)
    for i, step in enumerate(_steps(statistics)):
        passes = passes & F.coalesce(step < F.get(cutoffs, F.lit(i)), F.lit(True))
    return passes


def measure(docs: DataFrame, text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The documents with their group, ``stratum`` (null counts as ""), and ``statistics``."""
    return docs.withColumns({"stratum": F.coalesce(F.col(stratum_col).cast("string"), F.lit("")), "statistics": text_statistics(F.col(text_col))})


def keep_good(docs: DataFrame, cutoffs: DataFrame, text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The documents that pass, unchanged. Null, empty and short texts fail the base rules."""
    found = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    if found.count() <= SENT_GROUPS:  # else Spark splits the hot groups of a shuffled join
        found = F.broadcast(found)
    joined = docs.join(found, F.coalesce(F.col(stratum_col).cast("string"), F.lit("")) == F.col("_stratum"), "left")
    kept = with_value(text_statistics(F.col(text_col)), lambda s: verdict(s, F.col("_cutoffs")))
    return joined.where(kept).drop("_stratum", "_cutoffs")
