"""Quality rules for texts: measures as Spark expressions and a learned decision list.

The list is learned by sequential covering.  A rule is a conjunction of
thresholds on the measures.  It grows by the threshold that gains most on two
thirds of the labelled documents, and is then pruned to the prefix that does
best on the other third.  Documents that it covers are set aside, and the next
rule is learned from the rest, until none is precise enough.  The outcome is an ordered conditional
expression that reads like hand-written rules.

Measures, counts and the final verdict are DataFrame expressions throughout;
the driver sees only a few counts for each candidate threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.native_words import spaced_words
from roadstar.llm.tables import read_table, store

SYMBOLS = "#*$%&|<>"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 5

SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words AS double)",
}
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
MAX_CONDITIONS = 3
MIN_PRECISION, MIN_COVERED = 0.9, 5


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words() -> Column:
    """Words inside windows that occur twice or more, from the window hashes ``windows``."""
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, x, j: F.coalesce(F.get(a, j)["h"] == x["h"], F.lit(False))
    # The sorted list is bound to a name by mapping a list that holds only it.
    twice = F.get(F.transform(F.array(ordered), lambda a: F.sort_array(F.transform(F.filter(a, lambda x, j: same(a, x, j - 1) | same(a, x, j + 1)), lambda x: x["i"]))), F.lit(0))
    covered = F.aggregate(twice, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, i: F.struct((i + REPEAT_WINDOW).alias("end"), (a["n"] + i + REPEAT_WINDOW - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])
    return F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(covered)


def measure(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...) of every whole text.

    Words stand between white space; a null text has none.  A line counts as
    repeated if it has a word and equals an earlier line.
    """
    df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda s: F.length(F.translate(s, SPACE_CHARACTERS, "")) > 0)
    df = df.select("doc_id", "text", F.transform(spaced_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"))
    window = lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, REPEAT_WINDOW)])
    windows = F.slice(F.transform("words", window), 1, F.greatest(F.lit(0), F.size("words") - REPEAT_WINDOW + 1))
    df = df.select("*", windows.alias("windows"))
    numbers = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate("text", SPACE_CHARACTERS, "")),
        "n_symbols": _without("text", SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(),
        "n_lines": F.size("lines"),
        "n_capitals": _without("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_exclamations": _without("text", "!"),
    }
    return df.select("doc_id", *[c.cast("long").alias(name) for name, c in numbers.items()])


def _counts(df: DataFrame, conditions: list[str]) -> list[tuple[int, int]]:
    """Bad and good documents for which each condition holds."""
    counted = [F.count_if(F.expr(f"({c}) AND {kind}")) for c in conditions for kind in ("bad", "NOT bad")]
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counted)]).first()
    return list(zip(row[::2], row[1::2]))


def _gain(now: tuple[int, int], before: tuple[int, int]) -> float:
    """Information that a narrower rule gains about the bad documents it keeps."""
    share = lambda c: math.log2((c[0] + 1) / (c[0] + c[1] + 2))
    return now[0] * (share(now) - share(before))


def _grow(df: DataFrame) -> list[str]:
    rule: list[str] = []
    before = _counts(df, ["true"])[0]
    while before[0] and before[1] and len(rule) < MAX_CONDITIONS:
        inside = df.where(" AND ".join(rule) or "true")
        cuts = inside.where("bad").agg(*[F.percentile_approx(name, QUANTILES, 1000).alias(name) for name in SHARES]).first()
        tests = sorted({f"{name} {sign} {value!r}" for name in SHARES for value in cuts[name] for sign in (">=", "<=")})
        now, best = max(((c, t) for c, t in zip(_counts(inside, tests), tests)), key=lambda x: (_gain(x[0], before), x[1]))
        if _gain(now, before) <= 0:
            break
        rule.append(best)
        before = now
    return rule


def learn_rules(measures: DataFrame, labels: DataFrame) -> list[str]:
    """Ordered SQL conditions, each of which marks documents to drop.

    ``labels`` has doc_id and quality (0 is bad); rows with a null are
    ignored.  Without bad documents there are no rules.
    """
    judged = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    shares = measures.select("doc_id", *[F.expr(e).cast("double").alias(name) for name, e in SHARES.items()])
    rows = store(shares.join(judged, "doc_id").withColumn("check", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-measures")
    rules: list[str] = []
    # Every rule takes away bad documents of the checking third, so this ends.
    while True:
        left = rows.where(" AND ".join(f"NOT ({r})" for r in rules) or "true")
        grown = _grow(left.where("NOT check"))
        if not grown:
            break
        prefixes = [" AND ".join(grown[:n]) for n in range(1, len(grown) + 1)]
        counts = _counts(left.where("check"), prefixes)
        precision = [(bad + 1) / (bad + good + 2) if bad >= MIN_COVERED else 0.0 for bad, good in counts]
        best = max(range(len(prefixes)), key=lambda i: (round(precision[i], 2), counts[i][0]))
        if precision[best] < MIN_PRECISION:
            break
        rules.append(prefixes[best])
    return rules


def judge(measures: DataFrame, rules: list[str]) -> DataFrame:
    """Add ``rule``, the number of the first rule that holds, or null if none does."""
    first = F.lit(None).cast("int")
    named = measures.select("*", *[F.expr(e).cast("double").alias(name) for name, e in SHARES.items()])
    for i, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(F.expr(rule), i).otherwise(first)
    return named.withColumn("rule", first).drop(*SHARES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every text of ``documents``, with rules learned from ``labels``."""
    measures = store(measure(read_table(spark, folder, "documents")), "measures")
    judged = judge(measures, learn_rules(measures, read_table(spark, folder, "labels")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")
