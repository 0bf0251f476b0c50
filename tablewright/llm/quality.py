"""A ledger of quality rules: each rule judged once per document, policies applied later.

The ledger keeps every measurement and one bit per failed rule. A policy is a
named, versioned choice of rules; applying it, changing it, or asking what one
rule alone removes reads those bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when the text holds it twice.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``failed`` builds the condition that a bad text meets."""

    name: str
    failed: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules, any one of which rejects a document."""

    name: str
    version: int
    rules: tuple[str, ...]


#: In the order of their bits. New rules go to the end, so that old ledgers stay readable.
RULES = (
    Rule("too_short", lambda: F.col("n_words") < 20),
    Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("stutter", lambda: 10 * F.col("n_stutters") > 3 * F.col("n_words")),
    Rule("capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
)
BASE = Policy("base", 1, ("too_short", "repeated_passages"))
CLEAN_PROSE = Policy("clean prose", 1, tuple(r.name for r in RULES))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters", "n_capitals")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each text and ``failed_rules``, a bit per rule of RULES.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_capitals`` those of A-Z,
    ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_stutters`` words equal to the one before, and ``n_repeat_words`` words in
    windows of 8 words that the text holds more than once.

    A null text is measured as an empty one, which is too short. All rows and other
    columns stay; columns with the names of the added ones are replaced.
    """
    out = docs.drop(*MEASURES, "failed_rules")
    kept = out.columns
    out = out.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    trimmed = F.btrim("_text", F.lit(SPACE))
    out = out.withColumns({
        "_hashes": F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: F.xxhash64(w))),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
        "word_chars": F.length(F.translate("_text", SPACE, "")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"),
        "n_capitals": (F.length("_text") - F.length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"),
    })
    # Hashes of 2, 4 and 8 words, each from two neighbours of half its width.
    out = out.withColumn("n_words", F.size("_hashes").cast("long"))
    for name, source, step in (("_two", "_hashes", 1), ("_four", "_two", 2), ("_eight", "_four", 4)):
        out = out.withColumn(name, _neighbours(source, step, lambda a, b: F.xxhash64(a, b)))
    out = out.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stutters": F.size(F.filter(_neighbours("_hashes", 1, lambda a, b: a == b), lambda same: same)).cast("long"),
        "_placed": F.when(F.size(F.array_distinct("_eight")) < F.size("_eight"),
                          F.sort_array(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    })
    out = out.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(
        _neighbours("_placed", 1, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")))))))
    covered = F.aggregate(_neighbours("_starts", 1, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(WINDOW).cast("long"), lambda n, x: n + x)
    out = out.withColumn("n_repeat_words", F.coalesce(F.when(F.size("_starts") > 0, covered), F.lit(0).cast("long")))
    bits = [F.when(rule.failed(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # Through a generator, a filter on the ledger stays one: merged into the steps above, it would repeat them many times over.
    judged = F.explode(F.array(F.struct(*MEASURES, failed.alias("failed_rules")))).alias("_judged")
    return out.select(*kept, judged).select(*kept, "_judged.*")


def _neighbours(column: str, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of an array with the one ``step`` places on."""
    count = F.greatest(F.size(column) - step, F.lit(0))
    return F.zip_with(F.slice(column, 1, count), F.slice(column, step + 1, count), combine)


def mask(policy: Policy) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablate(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy, the documents that fail it, and those that fail no other of its rules.

    Returns ``(rule, n_failed, n_failed_alone)``. The ledger is counted by its bits
    first, so what is shuffled is one row for each combination of rules and task.
    """
    chosen = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    counts = rows.groupBy(chosen.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r.name in policy.rules))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return counts.withColumn("r", F.explode(rules)).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"))
