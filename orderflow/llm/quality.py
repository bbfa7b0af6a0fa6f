"""Quality rules for documents, applied as a cascade that rejects early and cheaply.

Every rule is a condition under which a text is rejected. A document needs
only one of them, so the order decides the cost, not the verdict: on a sample,
each rule's cost and the share of texts that it rejects are measured, and the
rules that reject most per unit of cost are asked first. Later rules are then
evaluated only for the texts that are left.

Everything is built from Spark's own functions. Words are runs of characters
other than the six ASCII white-space characters; a null text has none.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.columns import keep_columns

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words that count as repeated when they occur together again
SAMPLE_ROWS = 400


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column) -> Column:
    """The text's words in order."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def n_symbols(text: Column) -> Column:
    """Characters of mark-up and code."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("bigint")


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def window_hashes(hashes: Column) -> Column:
    """A hash for every run of ``WINDOW`` words, from the words' hashes."""
    last = F.size(hashes) - F.lit(WINDOW)
    return F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))


def covered_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more, from the windows' hashes.

    Sorting the windows by hash brings equal ones together; their places, in
    order, then cover up to ``WINDOW`` words each. Only texts that have equal
    windows are sorted.
    """

    def covered(placed: Column) -> Column:
        again = F.transform(placed, lambda x, i: F.when(
            (x["w"] == F.get(placed, i - 1)["w"]) | (x["w"] == F.get(placed, i + 1)["w"]), x["i"]))
        return F.aggregate(
            F.array_sort(F.filter(again, lambda i: i.isNotNull())),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda a, i: F.struct(
                (a["n"] + i + WINDOW - F.greatest(i, a["upto"])).alias("n"), (i + WINDOW).alias("upto")),
            lambda a: a["n"],
        )

    def placed(w: Column) -> Column:
        return F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(given(placed(w), covered))

    return given(windows, count).cast("bigint")


def n_stutters(words_: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(words_, lambda w, i: w == F.get(words_, i - 1))).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which ``rejects``, given the measures by name, holds."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] >= 3) & (12 * m["n_dup_lines"] > m["n_words"])),
    Rule("stutters", lambda m: 3 * m["n_stutters"] > m["n_words"]),
)


def from_words(text: Column, use: Callable[[dict[str, Column]], Column]) -> Column:
    """``use`` of the text's measures by name. Words are split and hashed once, and nothing else before it is asked for."""

    def measured(x: Column) -> Column:
        return use({
            "n_words": F.size(x["words"]).cast("bigint"),
            "word_chars": F.char_length(F.array_join(x["words"], "")).cast("bigint"),
            "n_symbols": n_symbols(text),
            "n_dup_lines": n_duplicate_lines(text),
            "n_repeat_words": covered_words(window_hashes(x["hashes"])),
            "n_stutters": n_stutters(x["hashes"]),
        })

    return given(words(text), lambda w: given(
        F.struct(w.alias("words"), F.transform(w, lambda x: F.xxhash64(x)).alias("hashes")), measured))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """Rules by the share of a sample's texts that they reject per second, highest first.

    Each rule runs twice over the sample, and the second run counts: the first
    one compiles. What reading and splitting takes alone is subtracted.
    """
    sample = docs.select("text").limit(SAMPLE_ROWS)

    def run(rule: Rule) -> tuple[float, int]:
        condition = from_words(F.col("text"), lambda m: rule.rejects(m) & (m["n_words"] >= 0))
        query = sample.agg(F.count_if(condition))
        query.first()
        began = time.perf_counter()
        rejected = query.first()[0]
        return time.perf_counter() - began, rejected

    alone, _ = run(Rule("nothing", lambda m: F.lit(False)))
    found = [(rule, *run(rule)) for rule in rules]
    return [rule for rule, *_ in sorted(found, key=lambda x: -x[2] / max(x[1] - alone, 0.001))]


def passes(rules: Iterable[Rule], known: dict[str, Column]) -> Column:
    """Whether no rule rejects; a rule is only evaluated when all before it were passed."""
    verdict = None
    for rule in rules:
        failed = F.coalesce(rule.rejects(known), F.lit(False))
        verdict = F.when(failed, False) if verdict is None else verdict.when(failed, False)
    return verdict.otherwise(True) if verdict is not None else F.lit(True)


@keep_columns
def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns."""
    rules = order_rules(docs)
    return docs.filter(from_words(F.col("text"), lambda m: passes(rules, m)))


def report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` (a rule of ``BASE_RULES`` rejects) and ``kept`` (none does)."""
    everything = from_words(F.col("text"), lambda m: F.struct(*[c.alias(name) for name, c in m.items()]))
    measured = docs.select("doc_id", everything.alias("m")).select("doc_id", "m.*")
    names = measured.columns[1:]
    known = {name: F.col(name) for name in names}
    return measured.select(
        "doc_id", *names, (~passes(BASE_RULES, known)).alias("base_failed"),
        passes(order_rules(docs), known).alias("kept"),
    )
