"""Personal data in whole texts: fixed formats, and look-alikes that boosted trees accept.

Spans that match a kind's format and pass its check (number ranges, digit counts, the
Luhn checksum) are always found. Around them, generous generators propose spans of any
kind that looks possible, overlapping ones included. A number may stand next to other
digits, such as a date, so every stretch of digit groups is proposed too, and those that
are a usual card or phone number are found as well. Gradient-boosted trees judge each other
proposal by its format and its surroundings only. They learn which proposals the checks
confirm, so a proposal that fails a check but has a form and place that nearly always
hold personal data, such as a card number with a mistyped digit, scores high. Each
kind's threshold is calibrated on proposals that the trees have not seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.frames import with_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index in KINDS, start, end

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])\+?\(?[0-9](?:[ ()./-]{0,3}[0-9])+")
_AROUND = re.compile(r"[^\s@]*")
_GROUP = re.compile("[0-9]+")
_DATE = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])")
#: First digits of card numbers, and the groups that cards print them in.
_ISSUER = re.compile("2[2-7]|3[04-9]|[4-6]")
_CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn checksum."""
    doubled = sum(divmod(2 * int(d), 10)[0] + 2 * int(d) % 10 for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def checked_spans(text: str) -> list[Span]:
    """Spans that match a format and pass its check, by kind and start."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def proposals(text: str) -> list[Span]:
    """Generous guesses: any run around an @, and any run or stretch of digit groups for each kind it could be.

    A stretch has at most 20 digits, which bounds how many begin at one group.
    """
    found: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = max(last, text.rfind(" ", last, at) + 1, text.rfind("\n", last, at) + 1)
        last = _AROUND.match(text, at + 1).end()
        found.append((0, start, last))
        at = text.find("@", last)
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            n = len(_digits(m[0]))
            found += [(kind, *m.span()) for kind, fits in ((1, m[0].count(".") >= 3), (2, 12 <= n <= 20), (3, 7 <= n <= 16)) if fits]
            found += _stretches(text, *m.span())
    return found


def _stretches(text: str, start: int, end: int) -> Iterator[Span]:
    """Proposals for whole digit groups inside a run, the run itself left out."""
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    for i, (first, _) in enumerate(groups):
        begin, n = start if i == 0 else first - (text[first - 1] == "("), 0
        for j in range(i, len(groups)):
            a, b = groups[j]
            n += b - a
            if n > 20:
                break
            if n >= 7 and (i or b < end):
                if j == i + 3 and text.count(".", first, b) == 3:
                    yield 1, begin, b
                if n >= 12:
                    yield 2, begin, b
                if n <= 16:
                    yield 3, begin, b


def usual_number(text: str, span: Span) -> bool:
    """Whether a stretch is a valid card number in usual groups, or an international phone number without a date in it."""
    kind, start, end = span
    if kind == 2 and _ISSUER.match(text, start):
        groups = re.split("[ -]", text[start:end])
        digits = "".join(groups)
        return (len(groups) == 1 or tuple(map(len, groups)) in _CARD_GROUPS) and digits.isdecimal() and 13 <= len(digits) <= 19 and luhn(digits)
    if kind == 3 and text[start] == "+" and _PHONE.fullmatch(text, start, end) and 9 <= len(_digits(text[start:end])) <= 15:
        date = _DATE.search(text, start)
        return not date or end <= date.start()
    return False


def _side(char: str) -> int:
    return 0 if not char else 1 if char.isspace() else 2 if char.isalpha() else 3 if char.isdigit() else 4


def features(text: str, span: Span) -> list[int]:
    """Format and context of a proposal; no check's outcome."""
    kind, start, end = span
    own = text[start:end]
    groups = re.findall("[0-9]+", own) or [""]
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    return [kind, end - start, sum(map(len, groups)), len(groups), max(map(len, groups)), len(groups[0]), len(groups[-1]),
            own.count(" "), own.count("."), own.count("-"), own.count("("), own.count("@"), int(own[0] == "+"), _side(own[-1]),
            _side(before[-1:]), _side(after[:1]), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
            len(before) - len(before.rstrip(":=\"' "))]


class Trees(NamedTuple):
    """Boosted trees of equal depth: per tree and inner node a feature and a limit, per leaf a value."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), int)
            while node.max(initial=-1) < len(feature) and len(rows):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, truth: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3) -> Trees:
    """Gradient boosting for a yes-or-no target; splits fall between small integer values."""
    inner = 2 ** depth - 1
    rows = np.clip(rows, 0, 63)
    mean = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), 63), np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    total = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = truth - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for at in range(inner):
            own = node == at
            if own.any():
                best = 1e-6
                whole = slope[own].sum() ** 2 / (bend[own].sum() + 1)
                for f in range(rows.shape[1]):
                    left, weight = (np.cumsum(np.bincount(rows[own, f], v[own], 64)) for v in (slope, bend))
                    gain = left ** 2 / (weight + 1) + (left[-1] - left) ** 2 / (weight[-1] - weight + 1) - whole
                    if gain.max() > best:
                        best = gain.max()
                        model.feature[tree, at], model.limit[tree, at] = f, int(gain.argmax())
            node[own] = 2 * at + 1 + (rows[own, model.feature[tree, at]] > model.limit[tree, at])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += model.value[tree][leaf]
    return model


class PiiModel(NamedTuple):
    trees: Trees
    thresholds: np.ndarray


def fit_pii(rows: np.ndarray, truth: np.ndarray, precision: float = 0.98) -> PiiModel:
    """Trees, and per kind the lowest threshold that reaches `precision` on every fourth proposal, kept apart.

    A kind without 20 confirmed proposals among those gets no threshold and adds nothing.
    """
    apart = np.arange(len(rows)) % 4 == 0
    trees = boost(rows[~apart], truth[~apart])
    chance, thresholds = trees.chance(np.clip(rows[apart], 0, 63)), np.full(len(KINDS), 2.0)
    for kind in range(len(KINDS)):
        own = rows[apart, 0] == kind
        order = np.argsort(-chance[own], kind="stable")
        score, right = chance[own][order], np.cumsum(truth[apart][own][order])
        last_of_score = np.append(score[1:] != score[:-1], True)[:len(score)]
        good = np.flatnonzero(last_of_score & (right >= precision * np.arange(1, len(score) + 1)) & (right >= 20))
        if len(good):
            thresholds[kind] = score[good[-1]]
    return PiiModel(trees, thresholds)


def find_spans(text: str, model: PiiModel | None) -> tuple[list[Span], list[Span]]:
    """(checked spans, all spans).

    Usual numbers next to other digits are added unless they lie inside a longer one. Of
    the other proposals, which overlap no span, the likelier of two goes first.
    """
    base = checked_spans(text)
    guesses = proposals(text)
    if not guesses:
        return base, base
    used = bytearray(len(text))

    def free(span: Span) -> bool:
        return used.find(1, span[1], span[2]) < 0

    def use(span: Span) -> None:
        used[span[1]:span[2]] = b"\1" * (span[2] - span[1])

    for span in base:
        use(span)
    guesses = [g for g in guesses if free(g)]
    added: list[Span] = []
    for span in sorted((g for g in guesses if usual_number(text, g)), key=lambda s: (s[1], -s[2])):
        if not added or span[2] > added[-1][2]:
            added.append(span)
    for span in added:
        use(span)
    guesses = [g for g in guesses if free(g)] if model else []
    if guesses:
        chance = model.trees.chance(np.clip([features(text, g) for g in guesses], 0, 63))
        for i in np.argsort(-chance, kind="stable"):
            if chance[i] >= model.thresholds[guesses[i][0]] and free(guesses[i]):
                added.append(guesses[i])
                use(guesses[i])
    return base, sorted(base + added)


def train_pii(docs: DataFrame, id_column: str = "doc_id", text: str = "text", max_docs: int = 20_000) -> PiiModel | None:
    """A model from the proposals in at most `max_docs` documents with a digit or an @, chosen by a hash of their id.

    None if those hold no proposals: then only checked spans and usual numbers are found.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    chosen = rows.select("id").filter("id is not null").orderBy(F.xxhash64("id"), "id").limit(max_docs).distinct()

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                if guesses := proposals(text):
                    base = set(checked_spans(text))
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array([key.as_py()] * len(guesses), batch.schema.types[0]),
                        "row": pa.array([features(text, g) for g in guesses], pa.list_(pa.int32())),
                        "truth": pa.array([int(g in base or usual_number(text, g)) for g in guesses], pa.int32())})

    schema = T.StructType([rows.schema["id"], T.StructField("row", T.ArrayType(T.IntegerType())), T.StructField("truth", T.IntegerType())])
    found = rows.join(F.broadcast(chosen), "id", "left_semi").select("id", "text").mapInArrow(propose, schema).toArrow()
    if not len(found):
        return None
    found = found.sort_by([("id", "ascending")])
    rows = np.stack(found["row"].to_numpy())
    order = np.lexsort([*rows.T, found["id"].to_numpy()]) if pa.types.is_integer(found["id"].type) else np.arange(len(rows))
    return fit_pii(rows[order], found["truth"].to_numpy()[order])


def _told(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def with_pii(docs: DataFrame, model: PiiModel | None, text: str = "text") -> DataFrame:
    """Adds n_email, n_ip, n_card, n_phone and base_sha256 of the checked spans, and `spans`, all spans.

    Spans read kind:start:end in code points, end exclusive, sorted by kind and start
    and joined by commas; base_sha256 is the hash of that text for the checked ones.
    Null texts have no spans.
    """

    def compute(batch: pa.RecordBatch) -> list:
        counts: list[list[int]] = [[] for _ in KINDS]
        hashes, told = [], []
        for value in batch.column(text):
            base, spans = find_spans(value.as_py() or "", model)
            for kind, own in enumerate(counts):
                own.append(sum(s[0] == kind for s in base))
            hashes.append(hashlib.sha256(_told(base).encode()).hexdigest())
            told.append(_told(spans))
        return [*counts, hashes, told]

    return with_columns(docs, [*(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
                               T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())], compute)


def redact(value: str, spans: list[Span]) -> str:
    """A text with its spans replaced by their kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [value[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + value[at:]


def redact_pii(docs: DataFrame, model: PiiModel | None, text: str = "text") -> DataFrame:
    """The rows of `docs` with personal data in `text` replaced; null texts stay null, other columns as they are."""

    def compute(batch: pa.RecordBatch) -> list:
        values = (v.as_py() for v in batch.column(text))
        return [[v and redact(v, find_spans(v, model)[1]) for v in values]]

    return with_columns(docs, [T.StructField(text, T.StringType())], compute).select(docs.columns)
