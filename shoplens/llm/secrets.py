"""Finds passwords, keys and tokens in texts.

Sure spans come from strict patterns.  A linear-chain conditional random field
adds what the patterns miss: it tags every token of a text as the beginning of
a secret, inside one, or outside, and Viterbi decoding picks the best tags of
the whole text.  It sees a token's shape, the words beside it and what kind of
file the text looks like.  It is trained on runs of tokens whose tags come from
the strict patterns, so it learns how secrets look and where they stand.  Half
of the runs hold a secret or something with digits, half are ordinary text.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``inner`` is an assignment that begins inside another match, as in ``secret=token: ...``.
KINDS = ("assign", "access", "hex", "learned", "inner")
INNER = KINDS.index("inner")
#: The name and sign before an assigned value.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?=[A-Za-z0-9+/_.=-])""",
                    re.ASCII | re.IGNORECASE)
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12

TOKEN = re.compile(r"([A-Za-z0-9+/_.-]+|\w+)")
#: What training looks for: eight characters or more, a digit among them.
SUSPECT = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]{8})[A-Za-z+/_.-]*+[0-9][A-Za-z0-9+/_.-]*+")
#: Characters around suspects that training sees with them.
AROUND = 40
OUTSIDE, BEGIN, INSIDE = range(3)
ALWAYS_OUTSIDE = np.array([0, -1e9, -1e9])
#: Runs used for training, and the longest such run in tokens.
SAMPLE_RUNS = 4000
SAMPLE_TOKENS = 40
STEPS = 50
#: Characters of short texts that are tagged together.
TOGETHER = 2_000_000

Span = tuple[int, int, int]


def assignments(text: str) -> Iterator[tuple[int, int, int, int]]:
    """All assignments of long values, wherever they begin.

    Those that begin inside another match are ``inner``, and are left out if
    their value is only the end of one that was looked at already."""
    end = taken = 0
    for m in ASSIGN.finditer(text):
        known, inner = m.end() < end, m.start() < taken
        if not known:
            end = VALUE.match(text, m.end()).end()
        if not inner:
            taken = end
        if end - m.end() >= SHORTEST_VALUE and not (known and inner):
            yield m.start(), INNER if inner else 0, end, m.end()


def strict_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, start of the value)`` of all strict matches."""
    found = list(assignments(text))
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(found)


def sure_spans(text: str) -> list[tuple[int, int, int, int]]:
    """The strict matches that begin inside no other match of their kind."""
    return [s for s in strict_spans(text) if s[1] != INNER]


def runs(text: str, sure: list[tuple[int, int, int, int]] = ()) -> Iterator[list[re.Match]]:
    """The tokens around all suspects and the strict matches ``sure``; runs that touch are one."""
    start = end = None
    spots = [m.span() for m in SUSPECT.finditer(text)] + [(s[0], s[2]) for s in sure]
    for first, last in sorted(spots):
        if end is not None and first - AROUND <= end:
            end = max(end, last + AROUND)
            continue
        if end is not None:
            yield list(TOKEN.finditer(text, start, min(end, first)))
        start, end = max(0, first - AROUND, end or 0), last + AROUND
    if end is not None:
        yield list(TOKEN.finditer(text, start, end))


def ordinary_run(text: str) -> list[re.Match]:
    """Half as many tokens as a run may have, from a place that the text's hash picks."""
    start = zlib.crc32(text.encode()) % max(1, len(text) - 8 * SAMPLE_TOKENS)
    return list(islice(TOKEN.finditer(text, start and text.find(" ", start) + 1), SAMPLE_TOKENS // 2))


def file_features(text: str) -> str:
    """Whether the text looks like settings, code or prose."""
    lines = text.count("\n") + 1
    return f"file {2 * text.count('=') > lines} {2 * text.count(';') > lines} {text.count('{') > 2}"


def shapes(tokens: list[str]) -> list[tuple[str, int]]:
    """Each token's turns of letters, digits and signs, and its size in steps of four."""
    lines = "\n".join(tokens)
    for turn, short in (("[0-9]+", "0"), ("[a-z]+", "a"), ("[A-Z]+", "A"), ("[^A-Za-z0-9\n]+", "-")):
        lines = re.sub(turn, short, lines)
    return [(turns, min(len(token) // 4, 10)) for turns, token in zip(lines.split("\n"), tokens)]


def shape_features(turns: str, size: int) -> list[str]:
    kinds = "".join(sorted(set(turns)))
    return [f"kinds {kinds}", f"size {size}", f"both {kinds} {size}", f"turns {min(len(turns), 12)} {kinds}"]


def word_of(token: str) -> str:
    return token.lower()[:16]


def gap_feature(gap: str) -> str:
    return f"gap {gap.strip()[:3]}"


def features(text: str, tokens: list[re.Match], file: str) -> list[list[str]]:
    """What the model sees of each token of a run."""
    words = ["", "", *(word_of(m[0]) for m in tokens), ""]
    return [[*shape_features(*shape), gap_feature(text[tokens[i - 1].end():m.start()] if i else ""),
             f"before {words[i + 1]}", f"earlier {words[i]}", f"after {words[i + 3]}", file]
            for i, (m, shape) in enumerate(zip(tokens, shapes([m[0] for m in tokens])))]


def tags(tokens: list[re.Match], sure: list[tuple[int, int, int, int]]) -> list[int]:
    """The tags that the strict matches give the tokens of a run."""
    out, owner = [], None
    for m in tokens:
        inside = next((s for s in sure if s[3] < m.end() and m.start() < s[2]), None)
        out.append(OUTSIDE if inside is None else INSIDE if inside == owner else BEGIN)
        owner = inside
    return out


def best_path(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best tags of a sequence, by Viterbi; ties go to *outside*.

    The sequence is cut into lanes of equal length that are walked side by side,
    once for each tag that may stand before a lane; then the lanes are joined."""
    width = int(len(scores) ** 0.5) + 1
    lanes = -(-len(scores) // width)
    spare = lanes * width - len(scores)
    # Tokens before the sequence are outside.
    scores = np.concatenate([np.tile(ALWAYS_OUTSIDE, (spare, 1)), scores])
    scores = np.ascontiguousarray(scores.reshape(lanes, width, 3).transpose(1, 2, 0))
    # Axes: the tag before the lane, the newest tag, the lane.
    best = steps[:, :, None] + scores[0]
    back = np.zeros((width, 3, 3, lanes), dtype=np.int8)
    for i in range(1, width):
        out, begin, inside = (best[:, k, None] + steps[k][:, None] for k in range(3))
        top = np.maximum(np.maximum(out, begin), inside)
        back[i] = (out < top) * (1 + (begin < top))
        best = top + scores[i]
    total, came = best[OUTSIDE, :, 0], []
    for lane in range(1, lanes):
        paths = total[:, None] + best[:, :, lane]
        came.append(paths.argmax(axis=0))
        total = paths.max(axis=0)
    ends = [int(total.argmax())]
    for before in reversed(came):
        ends.append(int(before[ends[-1]]))
    tag = np.array(ends[::-1])
    before, lane = np.concatenate([[OUTSIDE], tag[:-1]]), np.arange(lanes)
    path = np.empty((lanes, width), dtype=np.int8)
    for i in range(width - 1, -1, -1):
        path[:, i] = tag
        tag = back[i, before, tag, lane]
    return path.ravel()[spare:]


@dataclass
class TagModel:
    """Weights of the features and of neighbouring tags."""

    numbers: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def score(self, seen: list[list[str]]) -> np.ndarray:
        """The summed weights of each list of features; unknown ones weigh nothing."""
        ids = np.array([[self.numbers.get(f, 0) for f in one] for one in seen])
        return self.weights[ids].sum(axis=1)

    def decode(self, seen: list[list[str]]) -> list[int]:
        """The best tags of a run."""
        return best_path(self.score(seen), self.steps).tolist()

    def secrets(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """``(number of the text, start, end)`` of the secrets in whole texts.

        All texts are tagged as one sequence, with empty tokens between them
        that are always outside.  A token scores as by :func:`features`."""
        parts, counts = [""], []
        for text in texts:
            lead, *rest = TOKEN.split(text)
            parts += ["", lead, "", "", *rest]
            counts.append(len(rest) // 2 + 2)
        parts.append("")
        gaps, tokens = (pa.array(parts[i::2], pa.string()).dictionary_encode() for i in (0, 1))
        gap, token = gaps.indices.to_numpy(), tokens.indices.to_numpy()
        gaps, tokens = gaps.dictionary.to_pylist(), tokens.dictionary.to_pylist()
        words = [word_of(t) for t in tokens]
        shape = shapes(tokens)
        places = {one: i for i, one in enumerate(dict.fromkeys(shape))}
        scores = self.score([shape_features(*one) for one in places])[np.array([places[one] for one in shape])[token]]
        scores += self.score([[gap_feature(g)] for g in gaps])[gap]
        scores[:-1] += np.repeat(self.score([[file_features(t)] for t in texts]), counts, axis=0)
        scores[1:] += self.score([[f"before {w}"] for w in words])[token[:-1]]
        scores[2:] += self.score([[f"earlier {w}"] for w in words])[token[:-2]]
        scores[:-1] += self.score([[f"after {w}"] for w in words])[token[1:]]
        size = np.array([len(t) for t in tokens])[token]
        scores[size == 0] = ALWAYS_OUTSIDE
        tag = best_path(scores, self.steps)
        first, others = np.flatnonzero(tag == BEGIN), np.flatnonzero(tag != INSIDE)
        last = others[np.searchsorted(others, first, "right")] - 1
        end = np.cumsum(np.array([len(g) for g in gaps])[gap] + size)
        # The token before a text's first ends where its leading gap does.
        at = np.searchsorted(np.cumsum(counts), first, "right")
        begins = np.cumsum([0, *map(len, texts)])[at]
        yield from zip(at.tolist(), (end[first] - size[first] - begins).tolist(), (end[last] - begins).tolist())


def fit(sequences: list[tuple[list[list[str]], list[int]]]) -> TagModel:
    """Maximum-likelihood weights with a small penalty, by Adam on all runs.

    Features seen fewer than three times share one weight of zero."""
    counts = Counter(f for seen, _ in sequences for token in seen for f in token)
    numbers = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 2), 1)}
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4
    parameters = np.zeros((len(numbers) + 4, 3))
    if not numbers:
        return TagModel(numbers, parameters[:-3], barred)
    longest, width = max(len(t) for _, t in sequences), len(sequences[0][0][0])
    ids = np.zeros((longest, len(sequences), width), dtype=np.int64)
    tag = np.zeros((longest, len(sequences)), dtype=np.int64)
    real = np.zeros((longest, len(sequences)), dtype=bool)
    for s, (seen, own) in enumerate(sequences):
        ids[:len(own), s] = [[numbers.get(f, 0) for f in token] for token in seen]
        tag[:len(own), s], real[:len(own), s] = own, True
    # Padding after a run is outside and has no features.
    truth = np.eye(3)[tag]
    before = np.concatenate([np.eye(3)[np.zeros((1, len(sequences)), dtype=np.int64)], truth[:-1]])
    true_steps = np.einsum("lsa,lsb->ab", before * real[..., None], truth)

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, moves = parameters[:-3], parameters[-3:] + barred
        scores = weights[ids].sum(axis=2)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = moves[OUTSIDE] + scores[0]
        for i in range(1, longest):
            going = total(ahead[i - 1][:, :, None] + moves, 1) + scores[i]
            ahead[i] = np.where(real[i][:, None], going, ahead[i - 1])
        for i in range(longest - 1, 0, -1):
            going = total(moves + (scores[i] + behind[i])[:, None, :], 2)
            behind[i - 1] = np.where(real[i][:, None], going, 0)
        norm = total(ahead[-1], 1)
        chance = np.exp(ahead + behind - norm[:, None]) * real[..., None]
        expected = np.zeros((3, 3))
        expected[OUTSIDE] += chance[0].sum(axis=0)
        for i in range(1, longest):
            joint = ahead[i - 1][:, :, None] + moves + (scores[i] + behind[i])[:, None, :] - norm[:, None, None]
            expected += (np.exp(joint) * real[i][:, None, None]).sum(axis=0)
        error = truth * real[..., None] - chance
        gradient = np.zeros_like(parameters)
        for k in range(3):
            gradient[:-3, k] = np.bincount(ids.ravel(), np.repeat(error[..., k].ravel(), width), len(numbers) + 1)
        gradient[-3:] = true_steps - expected
        gradient -= 0.1 * parameters
        gradient[0] = 0
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        parameters = parameters + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return TagModel(numbers, parameters[:-3], parameters[-3:] + barred)


def train(documents: DataFrame, most: int = SAMPLE_RUNS) -> TagModel:
    """A model from at most ``most`` different runs, drawn by hash from all
    ``documents (text)``; runs of over SAMPLE_TOKENS tokens are not drawn."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = set()
            for value in batch.column("text"):
                text = value.as_py() or ""
                sure, file = sure_spans(text), file_features(text)
                for ordinary, tokens in [(True, ordinary_run(text)), *((False, run) for run in runs(text, sure))]:
                    if 0 < len(tokens) <= SAMPLE_TOKENS:
                        start, end = tokens[0].start(), tokens[-1].end()
                        near = [s for s in sure if s[0] < end and start < s[2]]
                        out.add((ordinary, json.dumps([text[start:end], file, tags(tokens, near)])))
            ordinary, run = zip(*sorted(out)) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ordinary, pa.bool_()), pa.array(run, pa.string())],
                                             ["ordinary", "run"])

    place = F.row_number().over(Window.partitionBy("ordinary").orderBy(F.xxhash64("run"), "run"))
    drawn = (documents.select(F.col("text").cast("string")).mapInArrow(sample, "ordinary boolean, run string").distinct()
             .withColumn("place", place).where(F.col("place") <= F.lit(most // 2)).orderBy("ordinary", "place").collect())
    found = [json.loads(row.run) for row in drawn]
    return fit([(features(text, list(TOKEN.finditer(text)), file), own) for text, file, own in found])


def together(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of about TOGETHER characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def not_covered(text: str, learned: list[Span], sure: list[Span]) -> Iterator[Span]:
    """The ``learned`` spans with a letter or digit outside all strict matches.

    A strict match may be only a part of a secret, such as the hex digits in it."""
    at = reach = 0
    for span in learned:
        start, rest = max(reach, span[0]), ""
        while at < len(sure) and sure[at][0] < span[2]:
            rest += text[start:sure[at][0]]
            reach = max(reach, sure[at][2])
            start = max(start, reach)
            at += 1
        if any(map(str.isalnum, rest + text[start:span[2]])):
            yield span


def secrets_in(texts: list[str], model: TagModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """The sure spans of each text, and all its spans, as ``(start, kind, end)``."""
    for group in together(texts):
        added = [[] for _ in group]
        for i, start, end in model.secrets(group):
            added[i].append((start, 3, end))
        for text, learned in zip(group, added):
            strict = [s[:3] for s in strict_spans(text)]
            yield [s for s in strict if s[1] != INNER], sorted([*strict, *not_covered(text, learned, strict)])


def find_secrets(documents: DataFrame, model: TagModel) -> DataFrame:
    """``doc_id``, ``sure`` and ``spans`` for every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``.  Both results are arrays of
    ``(start, kind, end)`` in code points by start, then kind as numbered in
    KINDS, ``end`` exclusive.  ``spans`` holds the sure ones, the ``inner``
    assignments and the model's secrets that reach beyond both.  A null or empty text has none;
    repeated rows get equal results; other columns are not looked at.
    """
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(secrets_in([text or "" for text in batch.column("text").to_pylist()], model))
            lists = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row[i]] for row in found],
                              pa.list_(span)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "sure", "spans"])

    spans = "array<struct<start:int,kind:int,end:int>>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, sure {spans}, spans {spans}")


def masked(text: str, spans: list[Span], mask: str) -> str:
    """``text`` with every stretch that the spans cover replaced by ``mask``."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(documents: DataFrame, model: TagModel, mask: str = "[secret]") -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced; all rows and other
    columns stay as they are, and a null text stays null."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            clean = [text and masked(text, spans, mask)
                     for text, (_, spans) in zip(texts, secrets_in([text or "" for text in texts], model))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(clean, pa.string()))

    return documents.mapInArrow(replace, documents.schema)
