"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range it must lie in. ``judge`` turns the whole
table into plain column expressions over one pass of the documents: no user functions, no
shuffle. A threshold is changed by changing the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import bind, whole_text, words


@dataclass(frozen=True)
class Rule:
    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "mean_word_chars", least=2.5, most=12.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and a to in is it for on with that was as by at from or an be this are what not he you "
    "der die das und den von zu mit auf ist nicht ein eine für sich im dem des auch als "
    "le la les de des et un une que est en du dans pour au avec pas sur il qui "
    "el los las y por con para se del al no su lo más como"
).split()

NOT_SYMBOLS = r"[^#*$%&|<>]+"


def _repeat_words(w: Column) -> Column:
    """Words inside a three-word window that the text holds twice or more."""

    def covered(at: Column) -> Column:
        # Start positions in order; a window adds the words up to the next window, three at most.
        gap = lambda k: F.when(k < F.size(at), F.least(F.lit(3), F.get(at, k) - F.get(at, k - 1))).otherwise(3)
        return F.aggregate(F.sequence(F.lit(1), F.size(at)), F.lit(0).cast("long"), lambda total, k: total + gap(k))

    def starts(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: same(k, k + 1) | ((k > 0) & same(k, F.greatest(k - 1, F.lit(0)))))
        return F.sort_array(F.transform(twice, lambda k: F.get(ordered, k)["i"]))

    def windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        some = bind(ordered, lambda o: bind(starts(o), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(some)

    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(bind(hashes, windows))


def _lines(text: Column) -> Column:
    """The ``n_lines`` lines that hold a word and the ``distinct`` ones among them."""
    with_word = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(with_word, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))


def _counts(text: Column) -> Column:
    return bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts and ratios of each text that rules can name, with the document's id."""
    text = whole_text(docs[text_col])
    found = docs.select(docs[id_col].alias("doc_id"), _counts(text).alias("c"), _lines(text).alias("l"), F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"))
    share = lambda part, of: F.try_divide(part, of)
    return found.select(
        "doc_id",
        "c.n_words",
        "c.word_chars",
        "n_symbols",
        (F.col("l.n_lines") - F.col("l.distinct")).alias("n_dup_lines"),
        "c.n_repeat_words",
        share(F.col("c.word_chars"), F.col("c.n_words")).alias("mean_word_chars"),
        share(F.col("n_symbols"), F.col("c.n_words")).alias("symbols_per_word"),
        share(F.col("c.n_stop_words"), F.col("c.n_words")).alias("stop_word_ratio"),
        share(F.col("l.n_lines") - F.col("l.distinct"), F.col("l.n_lines")).alias("dup_line_ratio"),
    )


def _broken(rule: Rule) -> Column:
    value, tests = F.col(rule.measure), []
    if rule.least is not None:
        tests.append(value < rule.least)
    if rule.most is not None:
        tests.append(value > rule.most)
    found = tests[0] if len(tests) == 1 else tests[0] | tests[1]
    return F.when(found, F.lit(rule.name))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_pct: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, verdict and broken rules of every document, one row each.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_pct`` percent of their words in repeated windows; null and empty texts have
    no words and fail. A ratio without a base is null and breaks no rule. Rows with repeated
    or null ids are judged like any other; further columns of ``docs`` are not read.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    broken = F.array_compact(F.array(*[_broken(r) for r in rules])) if rules else F.array().cast("array<string>")
    judged = measure(docs, id_col, text_col).withColumns({"base_failed": base, "broken_rules": broken})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
