"""Quality rules learned from labelled documents, applied as SQL conditions.

Text statistics are built-in SQL expressions.  From labelled documents a
decision list is learned by sequential covering: a rule grows by the threshold
condition that gains most on two thirds of the rows, is pruned on the rest,
and the rows it covers leave before the next rule grows.  The list becomes an
ordered CASE expression, so judging a corpus is one pass without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the runs that are looked for twice; a power of two.
WINDOW = 8
#: Labelled documents that a decision list is learned from at most.
LABELLED = 6000
THRESHOLDS = 24
PRECISION = 0.9

FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "word_length": "word_chars / n_words",
}


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(_replaced(text, characters, ""))).cast("long")


def _replaced(text: Column, characters: str, by: str) -> Column:
    """One plain search for each character: several times faster than
    ``translate`` or a pattern, as most texts hold few of them."""
    return reduce(lambda rest, one: F.replace(rest, F.lit(one), F.lit(by)), characters, text)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _joined(hashes: Column, step: int) -> Column:
    """The hash of each element together with the one ``step`` further on."""
    return _bind(hashes, lambda h: F.transform(h, lambda one, i: F.xxhash64(one, F.get(h, i + step))))


def _repeated_words(words: Column) -> Column:
    """Words in any run of WINDOW words that occurs twice or more in the text.

    Hashes of runs double their length from one word to WINDOW.  A text whose
    runs of half that length all differ, as most do, is done there."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = _bind(placed, lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))))
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
            lambda done, i: F.struct((done.total + F.least(F.lit(WINDOW), i - done.last)).alias("total"),
                                     i.alias("last")),
            lambda done: done.total)

    def counted(half: Column) -> Column:
        whole = F.slice(_joined(half, WINDOW // 2), 1, F.size(half) - WINDOW + 1)
        return F.when(F.size(F.array_distinct(half)) == F.size(half), 0).otherwise(covered(whole))

    half = reduce(_joined, [2**i for i in range(int(math.log2(WINDOW)) - 1)],
                  F.transform(words, lambda word: F.xxhash64(word)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bind(half, counted)).cast("long")


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with one more column ``statistics``, a struct of counts.

    Words are separated by ASCII white space; a null text has none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(_replaced(text, SPACE[1:], " "), " ", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    return documents.withColumn("statistics", F.struct(
        counted.alias("of_words"), _count(text, SYMBOLS).alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _count(text, "!").alias("n_exclamations")))


def _flat(statistics: DataFrame, *kept: str) -> DataFrame:
    return statistics.select(*kept, "statistics.of_words.*", "statistics.n_symbols", "statistics.n_dup_lines",
                             "statistics.n_exclamations")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.feature] > self.threshold if self.above else row[self.feature] <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def learn_rules(rows: list[dict[str, float]], bad: list[bool]) -> list[Rule]:
    """A decision list for the bad rows, by sequential covering.

    Which rows a condition covers is kept as the bits of an integer, so
    coverage is counted by a bit operation."""
    n = len(rows)
    everyone = (1 << n) - 1
    positive = sum(1 << i for i, b in enumerate(bad) if b)
    pruning = sum(1 << i for i in range(0, n, 3))
    covers: dict[Condition, int] = {}
    for feature in FEATURES:
        values = sorted({row[feature] for row in rows})
        # Halfway between neighbouring values, so that both sides have room.
        cuts = {(values[k] + values[k + 1]) / 2 for i in range(THRESHOLDS)
                for k in [i * (len(values) - 1) // THRESHOLDS] if k + 1 < len(values)}
        for cut in sorted(cuts):
            mask = sum(1 << i for i, row in enumerate(rows) if row[feature] > cut)
            covers[Condition(feature, True, cut)] = mask
            covers[Condition(feature, False, cut)] = everyone & ~mask

    def counts(mask: int) -> tuple[int, int]:
        return (mask & positive).bit_count(), mask.bit_count()

    def precision(mask: int) -> float:
        right, total = counts(mask)
        return (right + 1) / (total + 2)

    rules: list[Rule] = []
    left = everyone
    while left & positive & ~pruning:
        rule: list[Condition] = []
        mask = left & ~pruning
        while True:
            right, total = counts(mask)
            if right == total:
                break
            before = math.log2(right / total)
            gain, best = max(
                ((r * (math.log2(r / t) - before), c) for c, m in covers.items()
                 for r, t in [counts(mask & m)] if r), key=lambda found: found[0], default=(0.0, None))
            if best is None or gain <= 1e-9:
                break
            rule.append(best)
            mask &= covers[best]

        def held_out(conditions: list[Condition]) -> int:
            mask = left & pruning
            for condition in conditions:
                mask &= covers[condition]
            return mask

        while len(rule) > 1 and precision(held_out(rule[:-1])) >= precision(held_out(rule)):
            rule.pop()
        taken = left
        for condition in rule:
            taken &= covers[condition]
        if not rule or precision(held_out(rule)) < PRECISION:
            break
        rules.append(tuple(rule))
        left &= ~taken
    return rules


def rules_from(documents: DataFrame, labels: DataFrame, most: int = LABELLED) -> list[Rule]:
    """Learns from at most ``most`` of the labelled documents, chosen by a hash
    of their id; ``labels`` needs ``doc_id`` and ``quality`` (0 is bad)."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))
    known = _flat(with_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "quality")
    ratios = known.where("n_words > 0").select(
        (F.col("quality") == 0).alias("bad"), *[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
    rows = sorted((r.asDict() for r in ratios.collect()), key=lambda r: tuple(r.values()))
    # Sorted rows come from one kind of text in stretches; taking every third
    # for pruning gives both parts some of each.
    return learn_rules(rows, [r["bad"] for r in rows])


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression."""
    case = F.when(F.col("n_words") == 0, True)
    for rule in rules:
        case = case.when(F.expr(" AND ".join(f"({c.sql()})" for c in rule)), True)
    return case.otherwise(False)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``documents`` (``doc_id``, ``text``) as ``doc_id``, its
    counts, ``base_failed`` and ``kept``.

    A text fails outright with under 20 words, or if over 30 % of its words lie
    in repeated runs; else the learned list decides.  A null or empty text has
    no words and fails.  Repeated rows are judged alike, other columns ignored.
    """
    return _judged(documents.select("doc_id", "text"), rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _judged(documents: DataFrame, rules: list[Rule], *columns: str) -> DataFrame:
    counted = _flat(with_statistics(documents), *columns)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), (~failed & ~rejected(rules)).alias("kept"))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, unchanged."""
    whole = documents.select(F.struct("*").alias("document"), "text")
    return _judged(whole, rules, "document").where("kept").select("document.*")
