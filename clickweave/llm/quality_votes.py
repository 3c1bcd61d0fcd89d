"""Document quality by weak supervision: rules vote, and their accuracy is learned.

Each rule looks at one property of a text and votes good, bad or abstains. No
labels are used: expectation-maximisation estimates how often every rule votes
each way on good and on bad documents, and a document is judged by its
posterior probability of being good instead of having to pass every rule.

The estimate uses all documents. Their votes are first counted per vote
pattern, of which there are at most 3^rules, so what reaches the driver has a
fixed bound and does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import SPACE_RUN, documents, written

WINDOW = 8          # words in a window that counts as repeated
MIN_WORDS = 20      # shorter texts fail outright
MAX_REPEAT_PCT = 30  # so do texts with more of their words in repeated windows
SYMBOLS = "#*$%&|<>"

# How often a rule is expected to vote bad on good and on bad documents, before
# any are seen. A bad document mostly has one fault, which few rules see. The
# expectation weighs PRIOR_SHARE as much as the documents that a rule voted on.
# On good documents the first figure is also the most that is believed: where
# one rule alone sees a fault, votes can't tell it from frequent false alarms.
EXPECTED_BAD_VOTES = {1: 0.01, 0: 0.3}
PRIOR_SHARE = 0.2
BAD_DOCUMENTS = 0.1  # their share before any votes


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad``, good up to ``good`` and abstains in between."""

    name: str
    share: Callable[[Column], Column]  # of the struct of text measures
    good: float
    bad: float
    min_words: int = MIN_WORDS  # abstains on texts with fewer words


RULES = (
    Rule("symbols", lambda m: m["n_symbols"] / m["n_words"], 0.02, 0.10),
    # In a short text, one repeated sentence says little.
    Rule("repeats", lambda m: m["n_repeat_words"] / m["n_words"], 0.05, 0.20, 100),
    Rule("duplicate_lines", lambda m: m["n_dup_lines"] / m["n_text_lines"], 0.10, 0.50, 100),
    Rule("capitals", lambda m: m["n_capitals"] / m["word_chars"], 0.15, 0.40),
    Rule("few_distinct_words", lambda m: 1 - m["n_distinct_words"] / m["n_words"], 0.70, 0.85, 100),
    Rule("word_length", lambda m: F.abs(m["word_chars"] / m["n_words"] - 6.5), 3.5, 8.5),
)


def _count_of(characters: str) -> Column:
    return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("bigint")


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places later."""
    later = F.slice(hashes, F.lit(step + 1), F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (the document's own columns) and ``measures`` (counts of its text).

    Null and empty texts have no words. All counts come from built-in array
    functions, so a text is never split into rows.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    df = df.select("row", F.coalesce("row.text", F.lit("")).alias("text"))
    df = df.select(
        "*",
        F.transform(F.array_remove(F.split("text", SPACE_RUN), ""), lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split("text", "\n"),
                 lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"),
    )
    # Hashes of 2, 4 and then 8 consecutive words, each made from the ones before.
    n_windows = F.size("words") - (WINDOW - 1)
    df = df.withColumn("hashes", F.when(n_windows > 0, _joined(F.col("words"), 1)))
    df = df.withColumn("hashes", _joined(F.col("hashes"), 2))
    df = df.withColumn("hashes", F.slice(_joined(F.col("hashes"), 4), F.lit(1), n_windows))
    # Equal windows stand side by side once sorted; most texts have none and skip this.
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    df = df.withColumn("ordered", F.when(repeated, F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("starts", F.array_sort(F.array_compact(F.transform(
        "ordered",
        lambda x, i: F.when(F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)), x["i"])))))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")),
                   lambda a, b: F.least(b - a, F.lit(WINDOW))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    measures = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE_RUN, "")).cast("bigint").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_text_lines"),
        _count_of("A-Z").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"),
    )
    # A filter moves below plain columns and repeats their expressions, which
    # multiply here with every step. It stays above a generated column.
    return df.select("row", F.explode(F.array(measures)).alias("measures"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PCT * m["n_words"])


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The votes of all rules as one string of ``+``, ``-`` and ``0``."""
    m = F.col("measures")
    return F.concat(*[
        F.when(m["n_words"] < rule.min_words, "0").when(rule.share(m) > rule.bad, "-")
        .when(rule.share(m) <= rule.good, "+").otherwise("0") for rule in rules])


def posteriors(counts: dict[str, int], max_steps: int = 500, tolerance: float = 1e-9) -> dict[str, float]:
    """Probability of being good per vote pattern, by expectation-maximisation.

    Starts from calling a document bad when any rule votes so, and stops when
    the log-likelihood no longer rises. An abstention says nothing about a
    document. The expected votes keep "good" and "bad" from turning into some
    other division of the documents. Without patterns the result is empty.
    """
    total = sum(counts.values())
    good = {p: 0.05 if "-" in p else 0.95 for p in counts}
    prior = {1: 1 - BAD_DOCUMENTS, 0: BAD_DOCUMENTS}
    last = -math.inf
    for _ in range(max_steps):
        table = {}
        for j in range(len(next(iter(counts), ""))):
            for y, expected in EXPECTED_BAD_VOTES.items():
                voted = {vote: sum(n * (good[p] if y else 1 - good[p]) for p, n in counts.items() if p[j] == vote)
                         for vote in "+-"}
                seen = voted["-"] / max(sum(voted.values()), 1e-9)
                bad = (seen + PRIOR_SHARE * expected) / (1 + PRIOR_SHARE)
                bad = min(bad, expected) if y else bad
                table[j, "-", y], table[j, "+", y], table[j, "0", y] = bad, 1 - bad, 1.0
        likelihood = 0.0
        for p, n in counts.items():
            score = {y: math.log(prior[y]) + sum(math.log(table[j, v, y]) for j, v in enumerate(p))
                     for y in (0, 1)}
            top = max(score.values())
            both = top + math.log(sum(math.exp(s - top) for s in score.values()))
            good[p] = math.exp(score[1] - both)
            likelihood += n * both
        if likelihood - last < tolerance * max(1, total):
            break
        last = likelihood
    return good


def learn(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> dict[str, float]:
    """Posterior quality per vote pattern, from every document that passes the base test."""
    patterns = measured.where(~base_failed()).groupBy(votes(rules).alias("votes")).count()
    return posteriors({r["votes"]: r["count"] for r in patterns.collect()})


def judge(measured: DataFrame, model: dict[str, float], threshold: float = 0.5,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with base_failed, quality (the posterior) and kept."""
    known = F.create_map(*[F.lit(x) for pair in sorted(model.items()) for x in pair] or
                         [F.lit(""), F.lit(0.0)])
    return measured.select(
        "row", "measures", base_failed().alias("base_failed"),
        F.when(~base_failed(), F.try_element_at(known, votes(rules))).alias("quality"),
    ).withColumn("kept", F.coalesce(F.col("quality") >= threshold, F.lit(False)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns unchanged."""
    model = learn(measure(docs.select("text")))
    return judge(measure(docs), model).where("kept").select("row.*")


def quality_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text measures and the verdict of the rules."""
    measured = written(measure(documents(spark, data_dir).select("doc_id", "text"))
                       .select(F.struct("row.doc_id").alias("row"), "measures"), "text-measures")
    return judge(measured, learn(measured)).select(
        "row.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
        "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept", "quality")
