"""Personal data in texts, by weak supervision and SQL expressions alone.

Sure spans come from strict patterns.  Further candidates, such as long digit
groups, are judged by labelers that know formats, name lists or nearby words;
each votes for a kind, for *none*, or abstains.  Expectation-maximisation over
the counted vote patterns estimates how far each labeler can be trusted, and
its posteriors train a naive-Bayes classifier of the candidates' features.
The classifier is applied as a SQL expression.  Only counts of patterns, of
which there are at most some thousands, reach the program.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
CLASSES = ("none", *KINDS)
# A match can only begin where a run of its first characters begins or where
# the last match ended; saying so keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = (r"[0-9](?:[\x20.()-]{0,2}[0-9]){7,}+"
             r"|(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++")
#: Names of common top-level domains, and first digits of card issuers.
DOMAINS = r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk)$"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
NEARBY = {
    "email": r"(?i)(mail|contact|write to)",
    "ip": r"(?i)(\bip\b|host|server|address)",
    "card": r"(?i)(card|visa|account|iban|credit)",
    "phone": r"(?i)(phone|tel\b|call|fax|mobile|cell)",
}
NEIGHBOURS = 24
#: Place of the feature that tells whether the check digit is right.
CHECKED = 4
RUN = 512
ROUNDS = 25


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _running(steps: Column, before: str, own: str) -> Column:
    """``ends``, and in ``starts`` for each step the sum of all earlier ones and
    of its own ``before``."""
    return F.aggregate(
        steps, F.struct(F.lit(0).alias("ends"), F.array().cast("array<int>").alias("starts")),
        lambda done, one: F.struct((done.ends + one[before] + one[own]).alias("ends"),
                                   F.array_append(done.starts, done.ends + one[before]).alias("starts")))


def _starts(lengths: Column) -> Column:
    """Where each match starts.  Appending copies an array, so long ones are
    added up in runs of bounded length first."""
    runs = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(RUN)),
                       lambda i: _running(F.slice(lengths, i, F.lit(RUN)), "before", "own"))

    def shifted(runs: Column) -> Column:
        ends = F.transform(runs, lambda run: F.struct(F.lit(0).alias("before"), run.ends.alias("own")))
        return F.flatten(F.zip_with(runs, _running(ends, "before", "own").starts,
                                    lambda run, start: F.transform(run.starts, lambda at: at + start)))
    return _bind(runs, shifted)


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place in code points and the
    characters around it.

    SQL has no function for the places, but the texts between the matches and
    the matches themselves add up to them."""
    def place(found: Column) -> Column:
        lengths = F.transform(F.arrays_zip(found.gaps, found.matches), lambda one: F.struct(
            F.length(one.gaps).alias("before"), F.coalesce(F.length(one.matches), F.lit(0)).alias("own")))
        starts = _bind(lengths, _starts)
        return F.filter(
            F.transform(F.arrays_zip(starts.alias("start"), found.matches.alias("match"), found.gaps.alias("before"),
                                     F.slice(found.gaps, 2, F.size(found.gaps)).alias("after")),
                        lambda x: F.struct(x.start.alias("start"), (x.start + F.length(x.match)).alias("end"),
                                           x.match.alias("match"), F.right(x.before, F.lit(NEIGHBOURS)).alias("before"),
                                           F.left(x.after, F.lit(1)).alias("after"))),
            lambda x: x.match.isNotNull())

    return _bind(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
                          F.split(text, pattern, -1).alias("gaps")), place)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def total(backward: Column) -> Column:
        values = F.transform(F.split(backward, ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2))
        return F.aggregate(values, F.lit(0), lambda s, v: s + v - F.when(v > 9, 9).otherwise(0))
    return _bind(F.reverse(digits), total) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(
            (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (part.try_cast("bigint") <= 255), F.lit(False))
            | (F.ltrim(part, F.lit("0")) == ""))
    if kind == "card":
        return _bind(_digits(match), lambda d: F.length(d).between(16, 19) & luhn(d))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def sure_spans(text: Column, kind: str) -> Column:
    found = F.filter(located(text, PATTERNS[kind]), lambda x: _valid(kind, x.match))
    spans = F.transform(found, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind"), x.start.alias("start"),
                                                  x.end.alias("end")))
    holds = F.contains(text, F.lit("@")) if kind == "email" else F.rlike(text, F.lit("[0-9]"))
    return F.when(holds, spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>"))


def votes(c: Column) -> list[Column]:
    """What each labeler says of a candidate: a class, or null."""
    digits, spelled = _digits(c.match), F.rlike(c.match, F.lit(r"[(\[]at[)\]]"))
    n = F.length(digits)
    nearby = None
    for kind, words in NEARBY.items():
        said = F.rlike(c.before, F.lit(words))
        nearby = F.when(said, kind) if nearby is None else nearby.when(said, kind)
    return [
        F.when(spelled, "email").when(F.rlike(c.match, F.lit(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")), "ip")
        .when(n.between(16, 19), "card").when(n.between(8, 15) & F.rlike(c.match, F.lit("[^0-9]")), "phone"),
        F.when(spelled & F.rlike(c.match, F.lit(DOMAINS)), "email").when(
            n.between(15, 19) & F.rlike(digits, F.lit(ISSUERS)), "card"),
        nearby,
        F.when(~spelled & n.between(15, 19), F.when(luhn(digits), "card").otherwise("none")),
        F.when(~spelled & (F.rlike(c.before, F.lit(r"[\p{L}_=\"'#/]$")) | F.rlike(c.after, F.lit(r"[\p{L}_\"'/]"))), "none"),
        F.when(~spelled & ((n > 19) | (n < 10)), "none"),
    ]


def features(c: Column) -> list[Column]:
    """What the classifier sees of a candidate, each as a short string."""
    n = F.length(_digits(c.match))

    def kind_of(character: Column) -> Column:
        """Letters, white space and characters beyond ASCII as one sign each."""
        for pattern, sign in ((r"\p{L}", "a"), (r"\s", " "), (r"[^\x20-\x7E]", "?")):
            character = F.regexp_replace(character, pattern, sign)
        return character

    return [
        F.least(n, F.lit(24)).cast("string"),
        F.left(F.regexp_replace(c.match, "[A-Za-z0-9]+", ""), F.lit(4)),
        kind_of(F.right(c.before, F.lit(1))),
        kind_of(c.after),
        F.when(n.between(15, 19), luhn(_digits(c.match)).cast("string")).otherwise(""),
    ]


def candidates(text: Column) -> Column:
    holds = F.rlike(text, F.lit(r"[0-9]|[(\[]at[)\]]"))
    described = F.transform(located(text, CANDIDATE), lambda c: F.struct(
        c.start.alias("start"), c.end.alias("end"), F.array(*votes(c)).alias("votes"),
        F.array(*features(c)).alias("features")))
    return F.when(holds, described)


def estimate(patterns: Sequence[tuple[tuple[str | None, ...], int]]) -> list[dict[str, float]]:
    """Posterior of the classes for each counted vote pattern, by
    expectation-maximisation; starts from the majority vote.

    Abstaining counts as a vote of its own: a labeler that can only say *none*
    tells most by when it speaks."""
    posteriors = []
    for said, _ in patterns:
        scores = {k: 0.1 + sum(v == k for v in said) for k in CLASSES}
        posteriors.append({k: s / sum(scores.values()) for k, s in scores.items()})
    for _ in range(ROUNDS):
        prior, heard = defaultdict(lambda: 1.0), defaultdict(lambda: 0.1)
        for (said, n), p in zip(patterns, posteriors):
            for k in CLASSES:
                prior[k] += n * p[k]
                for labeler, vote in enumerate(said):
                    heard[labeler, k, vote] += n * p[k]
        sums = {(i, k): sum(heard[i, k, v] + (v == k) for v in (None, *CLASSES))
                for i in range(len(patterns[0][0]) if patterns else 0) for k in CLASSES}
        for row, (said, _) in enumerate(patterns):
            logs = {k: math.log(prior[k]) + sum(math.log((heard[i, k, v] + (v == k)) / sums[i, k])
                                                for i, v in enumerate(said)) for k in CLASSES}
            top = max(logs.values())
            total = sum(math.exp(x - top) for x in logs.values())
            posteriors[row] = {k: math.exp(x - top) / total for k, x in logs.items()}
    return posteriors


Classifier = dict[str, tuple[float, list[dict[str, float]]]]


def train(documents: DataFrame) -> Classifier:
    """Log priors and log likelihoods of the features by class, learned from
    the candidates of all ``documents (text)``."""
    found = documents.select(F.explode(candidates(F.coalesce("text", F.lit("")))).alias("c"))
    counted = found.groupBy("c.votes", "c.features").count().collect()
    by_votes: dict[tuple, int] = defaultdict(int)
    for row in counted:
        by_votes[tuple(row.votes)] += row["count"]
    patterns = sorted(by_votes.items(), key=str)
    posterior = dict(zip((said for said, _ in patterns), estimate(patterns)))
    weights = {k: [defaultdict(float) for _ in counted[0].features] if counted else [] for k in CLASSES}
    totals = dict.fromkeys(CLASSES, 1.0)
    for row in counted:
        for k, p in posterior[tuple(row.votes)].items():
            totals[k] += p * row["count"]
            for known, value in zip(weights[k], row.features):
                known[value] += p * row["count"]
    return {k: (math.log(totals[k]), [
        {value: math.log((known[value] + 0.1) / (totals[k] + 10)) for value in sorted(known)} for known in weights[k]])
        for k in CLASSES}


def classify(c: Column, classifier: Classifier) -> Column:
    """The number of the most likely kind of a candidate, -1 for none."""
    scores = []
    for prior, known in classifier.values():
        score = F.lit(prior)
        for i, logs in enumerate(known):
            if not logs:
                continue
            table = F.create_map(*[F.lit(x) for pair in logs.items() for x in pair])
            score = score + F.coalesce(F.element_at(table, c.features[i]), F.lit(min(logs.values())))
        scores.append(score)
    kind = _bind(F.array(*scores), lambda s: (F.array_position(s, F.array_max(s)) - 2).cast("int"))
    # No number with a wrong check digit is a card, however much it looks like one.
    return F.when((kind == KINDS.index("card")) & (c.features[CHECKED] != "true"), -1).otherwise(kind)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``sure`` and ``spans`` for every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``.  Both results are arrays of
    ``(kind, start, end)`` in code points, ``end`` exclusive, by kind as in
    KINDS, then start: ``sure`` has what the strict patterns find, ``spans``
    also the candidates that the classifier takes for personal data and that
    no sure span overlaps.  A null or empty text has none.  Repeated rows get
    equal results; other columns are not looked at.
    """
    classifier = train(documents.select("text"))
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.concat(*[sure_spans(text, kind) for kind in KINDS]).alias("sure"),
                             candidates(text).alias("more"))
    added = F.filter(
        F.transform("more", lambda c: F.struct(classify(c, classifier).alias("kind"), c.start.alias("start"),
                                               c.end.alias("end"))),
        lambda c: (c.kind >= 0) & ~F.exists("sure", lambda s: (s.start < c.end) & (c.start < s.end)))
    return found.select("doc_id", "sure", F.sort_array(F.concat("sure", F.coalesce(
        added, F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans"))
