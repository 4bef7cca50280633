"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

Each rule's cost and rejection rate are estimated on a sample. The rules are then chained in one CASE expression,
ordered by rejections per unit cost, and evaluation stops at the first rule that rejects a document.
Rule order affects only performance, never which documents are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from penstock.llm.texts import WORD_PATTERN, text_or_empty, word_count
from penstock.llm.training import bounded_sample
from penstock.session import cached

_REPEAT_WINDOW = 8
_TIMING_RUNS = 2
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` builds the rejection condition from the output of ``text_metrics``."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)

STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's sampled cost (``seconds``) and rejection rate (``rejects``) among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    rejects: float


def text_metrics(text: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. A metric is evaluated only when an expression needs it.

    ``word_chars`` counts the code points in words. Lines without a word are ignored, and ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts the words in any 8-word window that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": word_count(text),
        "word_chars": length(regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": _evaluate_once(lines, _count_duplicates),
        "n_repeat_words": _evaluate_once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), _count_repeated_words
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> list[RuleEstimate]:
    """Order ``rules`` by rejections per unit cost, estimated on at most ``sample_size`` untruncated documents.

    Rejections are counted only among documents that pass the earlier rules, so if two rules reject the same
    documents, the more expensive one is demoted. Metrics in ``report`` are computed anyway and add no cost.
    Rules that reject nothing (all of them, on an empty table) come last, cheapest first.
    """
    sample_df = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
    metrics_df, metrics = _with_metrics(sample_df, report)
    conditions = [_reject_condition(rule, metrics) for rule in rules]
    with cached(metrics_df):
        outcomes = metrics_df.groupBy(array(*conditions)).count().collect()
        overhead = _benchmark_condition(metrics_df, octet_length("text") < 0)
        costs = [
            max(_benchmark_condition(metrics_df, condition) - overhead, _MIN_SECONDS)
            for condition in conditions
        ]
    return order_rules(
        rules, costs, Counter({tuple(outcome): count for outcome, count in outcomes})
    )


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter[tuple[bool, ...]]
) -> list[RuleEstimate]:
    """Order rules greedily. ``outcomes`` maps each tuple of per-rule rejection flags to its count in the sample."""
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(count for outcome, count in outcomes.items() if outcome[i])
            for i in remaining
        }
        _, _, best = min((-rejections[i] / costs[i], costs[i], i) for i in remaining)
        cascade.append(
            RuleEstimate(
                rules[best], costs[best], rejections[best] / max(outcomes.total(), 1)
            )
        )
        remaining.remove(best)
        outcomes = Counter(
            {outcome: count for outcome, count in outcomes.items() if not outcome[best]}
        )
    return cascade


def apply_cascade(
    docs: DataFrame, cascade: Sequence[RuleEstimate], report: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics in ``report``, the first ``failed_rule`` and a ``kept`` flag.

    Null text is treated as empty, so all its metrics are 0. Texts are never truncated. A null rule condition does
    not reject. Duplicate rows are evaluated independently, ids are passed through, and other columns are ignored.
    """
    metrics_df, metrics = _with_metrics(docs, report)
    failed_rule = when(lit(False), "")
    for estimate in cascade:
        failed_rule = failed_rule.when(
            _reject_condition(estimate.rule, metrics), estimate.rule.name
        )
    evaluated_df = metrics_df.select(
        "doc_id", *report, failed_rule.alias("failed_rule")
    )
    return evaluated_df.withColumn("kept", col("failed_rule").isNull())


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with the ``report`` metrics as columns, and all metric expressions, reusing those columns."""
    metric_exprs = text_metrics(text_or_empty())
    metrics_df = docs.select(
        "doc_id", "text", *(metric_exprs[name].alias(name) for name in report)
    )
    return metrics_df, metric_exprs | {name: col(name) for name in report}


def _reject_condition(rule: Rule, metrics: Mapping[str, Column]) -> Column:
    return coalesce(rule.rejects(metrics), lit(False))


def _benchmark_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the fastest of several timings in seconds, since the first run includes compilation."""
    timings = []
    for _ in range(_TIMING_RUNS):
        start_time = time.perf_counter()
        sample_df.select(condition).write.format("noop").mode("append").save()
        timings.append(time.perf_counter() - start_time)
    return min(timings)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. Inside a lambda, Spark would recompute it per reference and element."""
    return transform(array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
    )
    return when(
        size(words) > _REPEAT_WINDOW,
        _evaluate_once(windows, _count_words_covered_by_repeats),
    ).otherwise(0)


def _count_words_covered_by_repeats(windows: Column) -> Column:
    """Count the words in duplicate windows, found by sorting. Most texts have no duplicates and skip the sort."""
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    starts = sort_array(
        _evaluate_once(sort_array(indexed), _filter_adjacent_duplicates)["start"]
    )
    return when(
        _count_duplicates(windows) > 0, _evaluate_once(starts, _count_covered_words)
    ).otherwise(0)


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
        )

    return F.filter(ordered, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, without double-counting overlaps."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)
