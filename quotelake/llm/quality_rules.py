"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Everything is computed by Spark's own functions, with no user functions and no shuffle.
Words are maximal runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. A null or empty text has no words and fails.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.folder import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Very common short words of English, German, French and Spanish; running prose has many.
STOP_WORDS = "the of and to in that der die und den mit das le la les des et est el los que en del".split()


@dataclass(frozen=True)
class Rule:
    """Keep a text whose ``metric`` lies in [least, most]; None leaves a side open."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: Ratios are per word, or per line for line metrics.
RULES = (
    Rule("length", "n_words", least=10),
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.3),
    Rule("exclamations", "exclamations_per_word", most=0.5),
    Rule("stop_words", "stop_words_per_word", least=0.02),
    Rule("repeated_lines", "dup_lines_per_line", most=0.5),
    Rule("repeated_words", "repeat_words_per_word", most=0.2),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that rules are written in: n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, n_stop_words and n_exclamations (all long)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    stop = F.array(*map(F.lit, STOP_WORDS))
    n = F.size("_words")
    # Each step is a column of its own, so that Spark computes it once per row.
    steps = docs.withColumns({"_words": _words(text), "_lines": lines})
    steps = steps.withColumn("_windows", F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))))
    # Most texts repeat no window; only the others pay for sorting (hash, position) pairs.
    steps = steps.withColumn("_pairs", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    steps = steps.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_pairs", lambda x, k: x["h"].eqNullSafe(F.get("_pairs", k - 1)["h"])
        | x["h"].eqNullSafe(F.get("_pairs", k + 1)["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return steps.withColumns({name: c.cast("long") for name, c in {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.size(F.filter(
            "_words", lambda w: (F.octet_length(w) <= 4) & F.array_contains(stop, w))),
        "n_exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
    }.items()}).drop("_words", "_lines", "_windows", "_pairs", "_starts")


def verdict(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured row breaks, as one array expression."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    metrics = {
        "n_words": F.col("n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        # One is granted, so that short texts aren't judged by chance.
        "stop_words_per_word": F.coalesce(
            F.try_divide(F.col("n_stop_words") + 1, F.col("n_words")), F.lit(0.0)),
        "dup_lines_per_line": per("n_dup_lines", "n_lines"),
        "repeat_words_per_word": per("n_repeat_words", "n_words"),
    }
    broken = []
    for rule in rules:
        value = metrics[rule.metric]
        bad = F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        broken.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with its measures and ``broken_rules``, the rules it breaks.
    Repeated rows are judged each on its own; columns named like a measure are replaced."""
    return text_measures(docs).withColumn("broken_rules", verdict(rules))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: ``base_failed`` marks texts that are too short or repeat
    themselves, ``kept`` those that pass every rule."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules")
