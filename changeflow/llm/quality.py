"""Quality rules, run as a cascade that short-circuits at the first rule to reject a document.

Rule order affects the cost, but not which documents are kept. Each rule is therefore profiled on a
sample first, and those with the most rejections per unit cost run earliest. See Babu et al.,
"Adaptive ordering of pipelined stream filters" (2004).
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.llm.corpus import (
    WORD_PATTERN,
    with_struct_fields,
    text_or_empty,
    split_words,
)

_PHRASE_WORDS = 5

# Common English terms of abuse.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless"
).split()


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return bind_once(
        values, lambda items: F.size(items) - F.size(F.array_distinct(items))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any 5-gram that occurs more than once in the text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.phrase.isin(
                F.get(sorted_entries, i - 1).phrase, F.get(sorted_entries, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(_PHRASE_WORDS)
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("phrase"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (_PHRASE_WORDS - 1))
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _PHRASE_WORDS))
    )
    return F.when(
        F.size(words) > _PHRASE_WORDS, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _count_insults(text: Column) -> Column:
    return F.size(
        F.filter(F.split(F.lower(text), r"\P{L}+"), lambda word: word.isin(INSULTS))
    )


# Quality signals available to rules, each a function of a document's text and words.
SIGNALS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    "n_digits": lambda text, words: F.length(F.regexp_replace(text, "[^0-9]+", "")),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_doubled_words": lambda text, words: F.size(
        F.filter(words, lambda word, i: word == F.get(words, i - 1))
    ),
    "n_insults": lambda text, words: _count_insults(text),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate.

    `rejects` receives the `SIGNALS`, `text` and `words` by name. A null result counts as a pass.
    """

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def _exceeds_percent(
    numerator: str, percent: float, denominator: str
) -> Callable[[Mapping[str, Column]], Column]:
    return lambda signals: 100 * signals[numerator] > percent * signals[denominator]


TOO_SHORT = Rule("too_short", lambda signals: signals["n_words"] < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", _exceeds_percent("n_repeat_words", 20, "n_words")
)

DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    Rule("stuttering", _exceeds_percent("n_doubled_words", 30, "n_words")),
    Rule("symbols", _exceeds_percent("n_symbols", 20, "n_words")),
    Rule("shouting", _exceeds_percent("n_capitals", 50, "word_chars")),
    Rule("numbers", _exceeds_percent("n_digits", 50, "word_chars")),
    Rule("short_words", _exceeds_percent("n_words", 50, "word_chars")),
    Rule("long_words", _exceeds_percent("word_chars", 2000, "n_words")),
    Rule("abusive", _exceeds_percent("n_insults", 0.5, "n_words")),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: mean runtime per rule, and document count per set of rejecting rules."""

    nanoseconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]


def _with_signals(build_expr: Callable[[dict[str, Column]], Column]) -> Column:
    """Call `build_expr` with the signals, splitting the text into words only once.

    A signal is evaluated only where the resulting expression reads it.
    """

    def build_from_words(words: Column) -> Column:
        text = text_or_empty()
        signals = {
            name: signal(text, words).cast("long") for name, signal in SIGNALS.items()
        }
        return build_expr(signals | {"text": text, "words": words})

    return bind_once(split_words(text_or_empty()), build_from_words)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> RuleProfile:
    """Run and time every rule on a random sample of about `sample_rows` documents."""

    def time_rule(rule: Rule, signals: Mapping[str, Column]) -> Column:
        start_ns, end_ns = (
            F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")) for _ in "12"
        )
        return F.struct(
            F.lit(rule.name).alias("rule"),
            start_ns.cast("long").alias("began"),
            rule.rejects(signals).alias("rejected"),
            end_ns.cast("long").alias("ended"),
        )

    trials = F.col("trials")
    durations = (F.sum(trials[i].ended - trials[i].began) for i in range(len(rules)))
    outcomes = (
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .select(
            _with_signals(lambda s: F.array(*(time_rule(r, s) for r in rules))).alias(
                "trials"
            )
        )
        .withColumn("rejected_by", F.filter(trials, lambda trial: trial.rejected).rule)
        .groupBy("rejected_by")
        .agg(F.count("*").alias("n_docs"), F.array(*durations).alias("times"))
        .collect()
    )
    n_docs = max(sum(row.n_docs for row in outcomes), 1)
    return RuleProfile(
        {
            r.name: sum(row.times[i] for row in outcomes) / n_docs
            for i, r in enumerate(rules)
        },
        {frozenset(row.rejected_by): row.n_docs for row in outcomes},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by how many of the remaining documents they reject per unit cost.

    Rules that reject no additional sample documents come last, cheapest first. No rule is dropped.
    """
    cost = {rule.name: max(profile.nanoseconds[rule.name], 1.0) for rule in rules}
    pending, remaining_counts, ordered = list(rules), dict(profile.rejections), []
    while pending:
        gain = Counter()
        for names, n_docs in remaining_counts.items():
            gain.update(dict.fromkeys(names, n_docs))
        best = max(
            pending,
            key=lambda rule: (gain[rule.name] / cost[rule.name], -cost[rule.name]),
        )
        remaining_counts = {
            names: n_docs
            for names, n_docs in remaining_counts.items()
            if best.name not in names
        }
        pending.remove(best)
        ordered.append(best)
    return ordered


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add `rejected_by`, the first rule that rejects each document, and a `kept` flag.

    The signals named in `report` are added as columns for every document and reused by the rules.
    """

    def evaluate_rules(signals: dict[str, Column]) -> Column:
        def build_result(report_values: Column) -> Column:
            reported = {name: report_values[i] for i, name in enumerate(report)}
            checks = (
                F.when(rule.rejects(signals | reported), rule.name) for rule in rules
            )
            rejected_by = F.coalesce(*checks, F.lit(None).cast("string")).alias(
                "rejected_by"
            )
            return F.struct(
                *(value.alias(name) for name, value in reported.items()), rejected_by
            )

        return bind_once(F.array(*(signals[name] for name in report)), build_result)

    return with_struct_fields(docs, _with_signals(evaluate_rules)).withColumn(
        "kept", F.isnull("rejected_by")
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Order the rules by profiling a sample, then run `apply_cascade` without a shuffle.

    `kept` never depends on the sample, but `rejected_by` does if several rules reject a document.
    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    Null or empty text has no words and counts as too short. Existing columns with the output names
    are overwritten, and empty input returns no rows.
    """
    ordered_rules = (
        order_rules(rules, profile_rules(docs, rules, sample_rows)) if rules else []
    )
    return apply_cascade(docs, ordered_rules, report)
