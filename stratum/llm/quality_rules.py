"""Quality rules as weak supervision: rules vote, and their votes are weighed.

Each rule looks at one measure of a text and votes "good", "bad" or abstains.
No rule decides alone. Expectation-maximisation over the votes of the whole
corpus estimates how often each rule votes "bad" on good and on bad texts, and
from that the probability that a text is good. No labels are needed.

Everything runs as built-in column functions. The fit works on one row for each
combination of votes that occurs, at most three to the power of the number of
rules, whatever the size of the corpus.

A null text has no words. Texts without words get no votes but the rule on
length. Ids are not used, so null and repeated ids and repeated rows are judged
like any other row. An empty table gives an empty result. Added columns replace
input columns of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import run_folder, stored

SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
            "n_capitals", "n_calls", "n_signs", "n_bare_words"]
GOOD, BAD, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class Rule:
    """Votes "good" up to ``good``, "bad" from ``bad`` on, and abstains in between.

    The value compared is ``part`` divided by ``whole``; without a whole the
    rule abstains.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        share = F.col(self.part) / F.nullif(F.col(self.whole), F.lit(0))
        return (F.when(share <= self.good, GOOD).when(share >= self.bad, BAD).otherwise(ABSTAIN)).cast("tinyint")


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("bare_words", "n_bare_words", "n_words", 0.05, 0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.2, 0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("few_different_words", "n_words", "n_distinct_words", 4.0, 6.0),
    Rule("capitals", "n_capitals", "word_chars", 0.1, 0.3),
    Rule("calls", "n_calls", "n_words", 0.02, 0.1),
    Rule("signs", "n_signs", "word_chars", 0.07, 0.12),
)


def _without(text: str, characters: str) -> Column:
    return F.translate(F.col(text), characters, "")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of column ``text``, all counts.

    ``n_repeat_words`` counts the words within three-word windows that the text
    holds twice or more. ``n_dup_lines`` counts lines equal to an earlier one;
    lines without a word don't count. ``n_calls`` are exclamation marks,
    ``n_signs`` all characters of words that are neither letters nor digits, and
    ``n_bare_words`` words of nothing else.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Steps of their own, so that each array is built once a document.
    split = (docs.drop(*MEASURES).withColumn("__text", text)
             .withColumn("__words", F.filter(F.split("__text", "[ \t-\r]+"), lambda w: w != ""))
             .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != ""))
             .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w))))
    last = F.size("__hashes") - 3

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(F.col("__hashes"), i + k) for k in range(3))).alias("hash"), i.alias("at"))

    sorted_windows = F.sort_array(F.transform(F.sequence(F.lit(0), last), window))
    windows = split.withColumn("__windows", F.when(last > 0, sorted_windows).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))
    rest = F.greatest(F.size("__windows") - 1, F.lit(0))
    # Neighbours in hash order with equal hashes are the same three words.
    twice = F.zip_with(F.slice("__windows", F.lit(1), rest), F.slice("__windows", F.lit(2), rest), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(*(w["at"] + k for w in (a, b) for k in range(3)))))
    covered = F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull())))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.char_length(_without("__text", SEPARATORS)),
        "n_symbols": F.char_length("__text") - F.char_length(_without("__text", SYMBOLS)),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.size(covered),
        "n_lines": F.size("__lines"),
        "n_distinct_words": F.size(F.array_distinct("__hashes")),
        "n_capitals": F.char_length("__text") - F.char_length(_without("__text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        "n_calls": F.char_length("__text") - F.char_length(_without("__text", "!")),
        "n_signs": F.char_length(_without("__text", SEPARATORS)) - F.char_length(F.regexp_replace("__text", r"[^\p{L}\p{M}\p{N}]+", "")),
        "n_bare_words": F.size(F.filter("__words", lambda w: ~F.rlike(w, F.lit(r"[\p{L}\p{N}]")))),
    }
    return (windows.withColumns({name: count.cast("long") for name, count in counts.items()})
            .drop("__text", "__words", "__lines", "__hashes", "__windows"))


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule votes "bad" on good and on bad ones."""

    good_share: float
    bad_if_good: tuple[float, ...]
    bad_if_bad: tuple[float, ...]

    def _weights(self) -> list[tuple[float, float]]:
        """What a "bad" and a "good" vote of each rule multiply the odds of a good text by."""
        return [(good / bad, (1 - good) / (1 - bad)) for good, bad in zip(self.bad_if_good, self.bad_if_bad)]

    def probability(self, votes: tuple[int, ...]) -> float:
        """Posterior probability that a text with these votes is good."""
        odds = self.good_share / (1 - self.good_share)
        for vote, (bad, good) in zip(votes, self._weights()):
            odds *= bad if vote == BAD else good if vote == GOOD else 1.0
        return odds / (1 + odds)

    def probability_column(self, votes: list[str]) -> Column:
        """The same for vote columns."""
        factors = [F.when(F.col(vote) == BAD, bad).when(F.col(vote) == GOOD, good).otherwise(1.0)
                   for vote, (bad, good) in zip(votes, self._weights())]
        odds = reduce(Column.__mul__, factors, F.lit(self.good_share / (1 - self.good_share)))
        return odds / (1 + odds)


# The first guess: the share of good texts, then how often a rule votes "bad" on
# good and on bad ones. It counts in every step as much as this share of the
# corpus, which keeps the classes from changing places.
START = (0.85, 0.02, 0.4)
START_WEIGHT = 0.2
STEPS = 50


def fit(patterns: dict[tuple[int, ...], int], steps: int = STEPS) -> VoteModel:
    """Estimate the model by expectation-maximisation from how often each combination of votes occurs."""
    rules = range(len(next(iter(patterns), ())))
    share, on_good, on_bad = START
    model = VoteModel(share, (on_good,) * len(rules), (on_bad,) * len(rules))
    total = sum(patterns.values())
    own = START_WEIGHT * total

    def rate(mass: dict[tuple[int, ...], float], rule: int, start: float) -> float:
        bad = sum(m for votes, m in mass.items() if votes[rule] == BAD)
        cast = sum(m for votes, m in mass.items() if votes[rule] != ABSTAIN)
        return (bad + own * start) / (cast + own)

    for _ in range(steps if total else 0):
        good = {votes: n * model.probability(votes) for votes, n in patterns.items()}
        bad = {votes: n - good[votes] for votes, n in patterns.items()}
        model = VoteModel((sum(good.values()) + own * share) / (total + own),
                          tuple(rate(good, rule, on_good) for rule in rules),
                          tuple(rate(bad, rule, on_bad) for rule in rules))
    return model


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` but the text, with the measures, the votes and ``good_probability``."""
    votes = [f"vote_{rule.name}" for rule in rules]
    measured = with_measures(docs).drop("text").withColumns(dict(zip(votes, (rule.vote() for rule in rules))))
    voted = stored(measured.drop("good_probability"), run_folder(docs.sparkSession, "rules"), "votes")
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*votes).agg(F.count("*")).collect()}
    return voted.withColumn("good_probability", fit(patterns).probability_column(votes))
