"""Quality rules: a decision list learned by sequential covering.

Statistics of each text (words, symbols, repeated lines and passages, ...) become
shares per word or character.  From labelled documents the learner grows one rule after
another: a conjunction of thresholds that covers low-quality documents, extended while it
still covers good ones, then pruned on rows held back from growing.  A rule is taken only if
almost all that it covers there is of low quality.  The list becomes one Spark expression.

Besides, two fixed limits reject a text: fewer than MIN_WORDS words, or more than
MAX_REPEATED percent of its words in five-word passages that occur twice or more.

Odd input: a null or empty text has no words and is rejected by the first limit; shares of
nothing are 0; without labelled rows of both kinds no rule is learned.  All columns are
kept, and repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.word_arrays import WHITE_SPACE, find_lines, find_words, hash_spans, hash_windows, mix, text_blocks

MIN_WORDS, MAX_REPEATED = 10, 20
PASSAGE = 5
#: Labelled rows that the learner sees at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Share of low quality among what a rule covers, on rows held back from growing it.
PRECISION = 0.97
MAX_RULES, MAX_CONDITIONS = 12, 4

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_echoes", "n_upper", "n_digits", "n_marks"]
#: What the rules may test: a count for each unit of another.
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}


def count_text(texts: pa.Array) -> pa.Array:
    """The COUNTS of each text."""
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for first, data, offsets in text_blocks(texts):
        rows = np.arange(len(offsets) - 1)

        def per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

        starts, ends, bounds = find_words(data, offsets, WHITE_SPACE)
        words, owner = hash_spans(data, starts, ends), np.repeat(rows, np.diff(bounds))
        passages = hash_windows(words, PASSAGE)
        whole = np.flatnonzero(owner[:len(passages)] == owner[PASSAGE - 1:]) if len(passages) else np.zeros(0, np.int64)
        keys = mix(passages[whole] + owner[whole].astype(np.uint64))
        order = np.argsort(keys)
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
        twice = whole[order[(same[1:] | same[:-1])[:len(order)]]]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + PASSAGE, -1)

        line_starts, line_ends, lines = find_lines(data, offsets)
        line_owner = np.repeat(rows, np.diff(lines))
        full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        keys = mix(hash_spans(data, line_starts[full], line_ends[full]) + line_owner[full].astype(np.uint64))
        once = line_owner[full][np.unique(keys, return_index=True)[1]]
        echoes = np.zeros(len(words), bool)
        echoes[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        out[:, first:first + len(rows)] = [
            np.diff(bounds), per_row(~WHITE_SPACE[data] & (data & 0xC0 != 0x80), offsets), per_row(_SYMBOLS[data], offsets),
            np.bincount(line_owner[full], minlength=len(rows)) - np.bincount(once, minlength=len(rows)),
            per_row(np.cumsum(change)[:-1] > 0, bounds), np.diff(lines), per_row(echoes, bounds),
            per_row(_UPPER[data], offsets), per_row(_DIGITS[data], offsets), per_row(_MARKS[data], offsets)]
    return pa.StructArray.from_arrays([pa.array(x) for x in out], names=COUNTS)


def text_counts(text: Column | str) -> Column:
    """Struct column of the COUNTS of a text."""
    return F.arrow_udf(count_text, ", ".join(f"{c} long" for c in COUNTS))(text)


def share(counts: Column, name: str) -> Column:
    """One of the SHARES, from a struct of counts; 0 where there is nothing to divide by."""
    above, below = SHARES[name]
    return F.coalesce(F.try_divide(counts[above], counts[below]), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] > self.limit if self.above else values[self.name] <= self.limit

    def column(self, counts: Column) -> Column:
        value = share(counts, self.name)
        return value > self.limit if self.above else value <= self.limit


def _covered(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(values) for c in rule)])


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold that gains most information about the bad rows that it keeps."""
    best, most = None, 1e-9
    start = np.log2(max(bad.mean(), 1e-12))
    for name, column in values.items():
        limits = np.unique(np.quantile(column, np.linspace(0.01, 0.99, 99)))
        order = np.argsort(column, kind="stable")
        below = np.searchsorted(column[order], limits, "right")
        low = np.concatenate([[0], np.cumsum(bad[order])])[below]
        for above, p, n in ((False, low, below), (True, bad.sum() - low, len(bad) - below)):
            gain = p * (np.log2(np.maximum(p, 1e-12) / np.maximum(n, 1)) - start)
            if gain.max() > most:
                most, best = gain.max(), Condition(name, above, float(limits[gain.argmax()]))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[list[Condition]]:
    """Ordered conjunctions that cover the bad rows; two thirds of the rows grow them, the rest prune them."""
    fold = np.random.default_rng(0).random(len(bad)) < 2 / 3
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    while len(rules) < MAX_RULES and (bad & left & fold).any() and (~bad & left & fold).any():
        inside, rule = left & fold, []
        while len(rule) < MAX_CONDITIONS and (~bad & inside).any():
            new = _best_condition({k: v[inside] for k, v in values.items()}, bad[inside])
            if new is None:
                break
            rule.append(new)
            inside &= new.holds(values)
        checked = left & ~fold
        scores = []
        for size in range(1, len(rule) + 1):
            hit = checked & _covered(rule[:size], values, len(bad))
            scores.append(((bad & hit).sum() + 1) / (hit.sum() + 2) if hit.any() else 0)
        if not scores:
            break
        rule = rule[:int(np.argmax(scores)) + 1]
        hit = checked & _covered(rule, values, len(bad))
        if hit.sum() < 10 or (bad & hit).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_rows: int = MAX_LABELLED) -> list[list[Condition]]:
    """Learn the rules from at most ``max_rows`` labelled documents; label 0 marks low quality."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    counts = texts.join(F.broadcast(chosen), "_id").select("_label", text_counts("_text").alias("c"))
    rows = counts.select((F.col("_label") == 0).alias("bad"), *(share(F.col("c"), k).alias(k) for k in SHARES)).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)  # the order of arrival must not matter
    return learn_rules({k: rows[k].to_numpy(float) for k in SHARES}, rows["bad"].to_numpy(bool))


def fails_limits(counts: Column) -> Column:
    """Whether the fixed limits reject a text."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def first_rule(rules: list[list[Condition]], counts: Column) -> Column:
    """Number of the first rule that rejects a text; null if none does."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.column(counts)
        found = F.when(matches, i).otherwise(found)
    return found


def judge(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text", out_col: str = "judged") -> DataFrame:
    """The documents with a struct column: the counts, base_failed, rule and kept."""
    counted = docs.withColumn(out_col, text_counts(docs[text_col]))
    counts = F.col(out_col)
    failed, rule = fails_limits(counts), first_rule(rules, counts)
    return counted.withColumn(out_col, F.struct(*(counts[c].alias(c) for c in COUNTS), failed.alias("base_failed"),
                                                rule.alias("rule"), (~failed & rule.isNull()).alias("kept")))
