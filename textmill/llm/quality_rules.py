"""Quality rules combined by weak supervision, in DataFrame functions only.

Each rule looks at one measure of a text and votes good, votes bad or abstains.  No rule is
trusted by itself: expectation-maximisation over the votes of all documents estimates how often each
rule is right about good and about bad documents, and a document's votes then give the
probability that it is good.  Only the counts of distinct vote patterns, at most three to the
number of rules, take part in the iterations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved

WINDOW = 5
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Where the iterations start: most documents are good, a rule seldom votes against a good one, and a
# bad one breaks only some of the rules.
START_SHARE, START_RIGHT = 0.8, (0.98, 0.4)
# The iterations end when no estimate moves by more than this.
TOLERANCE = 1e-5


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``hashes`` has one per first word."""
    def twice(x: Column, i: Column, of: Column) -> Column:
        return F.coalesce(x["h"] == F.get(of, i + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(of, i - 1)["h"], F.lit(False))

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    # Bound once as the only element of an array, so that the sort runs once and not per element.
    found = F.flatten(F.transform(F.array(F.sort_array(placed)), lambda s: F.filter(s, lambda x, i: twice(x, i, s))))
    places = F.sort_array(F.transform(found, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (p + WINDOW).alias("end"), (s["words"] + p + WINDOW - F.greatest(s["end"], p)).alias("words")), lambda s: s["words"])


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and, as longs: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words in five-word windows found twice or
    more), n_lines, n_capitals and n_distinct_words."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text")).withColumn(
        "words", F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != ""))
    hashes = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACE, "") != "")
    hashed = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"), _count(F.col("text"), CAPITALS).alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"), lines.alias("lines"), hashes.alias("hashes"))
    repeated = F.when(F.size(F.array_distinct("hashes")) == F.size("hashes"), F.lit(0).cast("long")).otherwise(
        _words_in_repeated_windows(F.col("hashes")))
    return hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"), "n_capitals", "n_distinct_words")


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad`` on, else 0 (abstains)."""
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules by name, as votes over the columns of ``text_measures``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    length = chars / words
    return {
        "symbols": _vote(F.col("n_symbols") / chars, 0.01, 0.05),
        "symbols_per_word": _vote(F.col("n_symbols") / words, 0.05, 0.3),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.05, 0.15),
        "capitals": F.when(F.col("n_capitals") / chars >= 0.4, -1).otherwise(0),
        "repeated_lines": F.when((F.col("n_lines") > 3) & (F.col("n_dup_lines") / F.col("n_lines") >= 0.25), -1).otherwise(0),
        "word_length": F.when((length < 2) | (length > 15), -1).otherwise(0),
        "variety": F.when(F.col("n_words") < 50, 0).when(F.col("n_distinct_words") / words < 0.1, -1)
        .when(F.col("n_distinct_words") / F.sqrt(words) > 4, 1).otherwise(0),
    }


def _posterior(names: list[str], share: float, right: dict[str, tuple[float, float]]) -> Column:
    """Probability of good, given the share of good documents and, by rule, how often it is right
    about good and about bad ones when it votes."""
    terms = [F.lit(math.log(share / (1 - share)))]
    for name in names:
        good, bad = right[name]
        terms.append(F.when(F.col(name) == 1, math.log(good / (1 - bad))).when(F.col(name) == -1, math.log((1 - good) / bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms)))


def estimated(votes: DataFrame, names: list[str]) -> Column:
    """Fit the rules' accuracies to the rows of ``votes`` and return the posterior of good as a column."""
    patterns = saved(votes.groupBy(*names).agg(F.count("*").alias("rows")), "votes").coalesce(1)
    share, right = START_SHARE, {name: START_RIGHT for name in names}
    while True:
        good = F.col("rows") * F.col("p")
        bad = F.col("rows") - good
        sums = [F.sum(good).alias("good"), F.sum("rows").alias("rows")]
        for name in names:
            for kind, part, vote in (("good", good, 1), ("bad", bad, -1)):
                sums.append(F.sum(F.when(F.col(name) == vote, part).otherwise(0.0)).alias(f"{name}_{kind}_right"))
                sums.append(F.sum(F.when(F.col(name) != 0, part).otherwise(0.0)).alias(f"{name}_{kind}_votes"))
        total = patterns.withColumn("p", _posterior(names, share, right)).agg(*sums).first()
        if not total["rows"]:
            return _posterior(names, share, right)
        # Ten made-up votes at the starting accuracy keep the estimates off 0 and 1.
        new_share = (total["good"] + 10 * START_SHARE) / (total["rows"] + 10)
        new = {name: tuple((total[f"{name}_{k}_right"] + 10 * start) / (total[f"{name}_{k}_votes"] + 10)
                           for k, start in zip(("good", "bad"), START_RIGHT)) for name in names}
        moved = max([abs(new_share - share), *(abs(a - b) for name in names for a, b in zip(new[name], right[name]))])
        share, right = new_share, new
        if moved < TOLERANCE:
            return _posterior(names, share, right)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text, ...), base_failed, the rules' votes,
    probability (that the text is good) and kept.

    base_failed marks texts of fewer than ten words, or with over 20 % of their words in repeated
    windows; they are never kept.  Others are kept when good is at least as likely as bad.  A null
    text counts as empty.  Repeated rows are judged one by one; other columns are ignored.
    """
    measures = saved(text_measures(docs), "measures")
    votes = measures.select("*", *(vote.alias(name) for name, vote in rules().items()))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Texts that fail anyway would make repetition the only fault that the estimates know.
    probability = estimated(votes.where(~failed), list(rules()))
    judged = votes.withColumn("base_failed", failed).withColumn("probability", probability)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
