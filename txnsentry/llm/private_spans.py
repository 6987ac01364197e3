"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The field scores whole candidate spans (their shape, length, check digits and the
word before) and a dynamic programme over spans of at most ``MOST_TOKENS`` tokens
picks boundaries and kinds together.  It learns from sentences that ``examples``
makes up, and adds spans such as access tokens, passwords and unusual phone numbers.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.words import slices

Span = tuple[int, str, int]

PATTERNS = ("email", "ip", "card", "phone")
KINDS = (*PATTERNS, "secret")
MOST_TOKENS = 5
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Neighbouring tokens with a digit, @ or =, where private data can be, and the word before them.
_REGION = re.compile(r"(?<!\S)(?:([^\s0-9@=]{1,40})[ \t]+)?([^\s0-9@=]*+[0-9@=]\S*+(?:[ \t]+[^\s0-9@=]*+[0-9@=]\S*+)*+)")
_TOKEN = re.compile(r"\S+")
_EDGES = "\"'`()[]{}<>,;:.!?|*#$%&"


def checks_out(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of all pattern matches, by start and then in the order of ``PATTERNS``."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, 0, end))
        else:
            end = max(end, at)
        at = text.find("@", max(at + 1, end))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and checks_out(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(start, PATTERNS[kind], end) for start, kind, end in sorted(spans)]


def span_features(before: str, tokens: list[str]) -> list[str]:
    """What a whole candidate span looks like."""
    text = " ".join(tokens)
    core = text.strip(_EDGES)
    value = core.rpartition("=")[2].strip(_EDGES + " ")
    digits = [c for c in value if "0" <= c <= "9"]
    letters = sum(c.isalpha() for c in value)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", core))[:14]
    mixed = letters >= 2 and len(digits) >= 4 and len(value) >= 12 and value.isalnum()
    found = ["bias", f"shape {shape}", f"tokens {len(tokens)}", f"digits {min(len(digits), 20)}", f"letters {min(letters, 3)}"]
    found += [f"before {before.strip(_EDGES).lower()}", f"mixed {mixed} assigned {'=' in core}"]
    if value.count(".") == 3 and not letters:
        found.append(f"octets {all(len(p) < 4 and int(p) < 256 for p in value.split('.') if p.isdecimal())}")
    if 12 <= len(digits) <= 19 and not letters:
        found.append(f"check digit {checks_out(''.join(digits))}")
    return found


class SpanField:
    """Weights of the span features by kind; tokens outside any span weigh nothing."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def ending(self, before: str, tokens: list[str], end: int) -> Iterator[tuple[int, int, str, list[str], float]]:
        """Start, end, kind, features and score of every possible span that ends at ``end``."""
        for start in range(max(0, end - MOST_TOKENS), end):
            own = span_features(tokens[start - 1] if start else before, tokens[start:end])
            for kind in KINDS:
                yield start, end, kind, own, sum(self.weights.get((kind, f), 0.0) for f in own)

    def learn(self, before: str, tokens: list[str], truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the likelihood of the true spans among all ways to cut the tokens."""
        n = len(tokens)
        spans = [span for end in range(1, n + 1) for span in self.ending(before, tokens, end)]
        ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
        for at in range(1, n + 1):
            ahead[at] = ahead[at - 1] + sum(ahead[s] * math.exp(w) for s, e, _, _, w in spans if e == at)
        for at in range(n - 1, -1, -1):
            behind[at] = behind[at + 1] + sum(behind[e] * math.exp(w) for s, e, _, _, w in spans if s == at)
        for start, end, kind, own, weight in spans:
            step = rate * (((start, end, kind) in truth) - ahead[start] * math.exp(weight) * behind[end] / ahead[n])
            if abs(step) > 1e-4:
                for f in own:
                    self.weights[kind, f] = max(-6.0, min(6.0, self.weights[kind, f] + step))

    def best(self, before: str, tokens: list[str]) -> list[tuple[int, int, str]]:
        """The spans of the likeliest cut."""
        reached: list[tuple[float, tuple]] = [(0.0, ())]
        for at in range(1, len(tokens) + 1):
            ways = [(reached[start][0] + w, (reached[start][1], (start, at, kind))) for start, _, kind, _, w in self.ending(before, tokens, at) if w > 0]
            reached.append(max([reached[-1], *ways], key=lambda way: way[0]))
        found, rest = [], reached[-1][1]
        while rest:
            rest, span = rest
            found.append(span)
        return found[::-1]


def examples(n: int = 1500, seed: int = 11) -> Iterator[tuple[str, list[str], set[tuple[int, int, str]]]]:
    """Made-up training rows: the word before, tokens, and the true spans among them."""
    pick = random.Random(seed)
    number = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    secret = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(pick.choice((16, 18, 24, 32, 40)))) + pick.choice("abcdef") + number(2)
    word = lambda: "".join(pick.choice("aeiounrstl") for _ in range(pick.randint(2, 9)))

    def card(valid: bool) -> str:
        stem = number(15)
        last = next(d for d in "0123456789" if checks_out(stem + d))
        return stem + (last if valid else str((int(last) + pick.randint(1, 9)) % 10))

    key = lambda: pick.choice(("token", "password", "secret", "api_key", "key", "passwd"))
    kinds = (
        lambda: (key(), ["=", f'"{secret()}"'], "secret"),
        lambda: (word(), [f"{key()}={secret()}"], "secret"),
        lambda: (pick.choice(("phone", "tel", "call", "mobile")), [f"({number(3)})", f"{number(3)}-{number(4)}"], "phone"),
        lambda: (pick.choice(("phone", "tel", "call", "mobile")), [f"{number(3)}-{number(3)}-{number(4)}"], "phone"),
        lambda: (word(), [f"+{number(1)}", f"({number(3)})", f"{number(3)}-{number(4)}"], "phone"),
        lambda: (word(), [f"{word()}.{number(2)}@{word()}.example.com"], "email"),
        lambda: (word(), [".".join(str(pick.randint(1, 255)) for _ in range(4))], "ip"),
        lambda: (word(), [".".join(str(pick.randint(1, 255)) for _ in range(3)) + f".{pick.randint(256, 999)}"], ""),
        lambda: (word(), [card(True)], "card"),
        lambda: (word(), [card(False)], ""),
        lambda: (word(), [number(pick.randint(1, 20))], ""),
        lambda: (pick.choice(("version", "license", word())), [f"{number(1)}.{number(1)}"], ""),
        lambda: (word(), [f"{number(4)}-{number(2)}-{number(2)}"], ""),
        lambda: (word(), [f"{word()}={number(pick.randint(1, 4))}"], ""),
        lambda: (word(), ["=", number(pick.randint(1, 5))], ""),
        lambda: (word(), [f"{word()}{number(pick.randint(1, 3))}", number(2)], ""),
        lambda: (pick.choice(("call", "phone", word())), [number(pick.randint(1, 2)) for _ in range(pick.randint(1, 5))], ""),
        lambda: (pick.choice(("iban", word())), [f"{word()[:2].upper()}{number(2)}", *(number(4) for _ in range(4)), number(2)], ""),
    )
    for _ in range(n):
        before, tokens, kind = pick.choice(kinds)()
        truth = {(0, len(tokens), kind)} if kind else set()
        if pick.random() < 0.3:
            _, more, other = pick.choice(kinds[5:11])()
            truth |= {(len(tokens), len(tokens) + len(more), other)} if other else set()
            tokens = tokens + more
        end = pick.choice(("", "", ".", ",", "###"))
        yield before, [*tokens[:-1], tokens[-1] + end], truth


def train_field(passes: int = 3) -> SpanField:
    """Fit the field on the made-up examples."""
    field = SpanField()
    for turn in range(passes):
        for before, tokens, truth in examples():
            field.learn(before, tokens, truth, 0.3 / (1 + turn))
    return field


def _free_runs(text: str, region: re.Match, taken: Callable[[int, int], bool]) -> Iterator[tuple[str, list[re.Match]]]:
    """The region's tokens without those in pattern matches, as unbroken runs, each with the word before it."""
    before, run = region[1] or "", []
    for token in _TOKEN.finditer(text, *region.span(2)):
        if not taken(*token.span()):
            run.append(token)
            continue
        if run:
            yield before, run
        before, run = token[0], []
    if run:
        yield before, run


def private_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these together with the field's spans that don't overlap them."""
    base = pattern_spans(text)
    starts, ends = [s[0] for s in base], list(accumulate((s[2] for s in base), max))

    def taken(low: int, high: int) -> bool:
        before = bisect_left(starts, high)
        return before > 0 and ends[before - 1] > low

    added = []
    for region in _REGION.finditer(text):
        for before, run in _free_runs(text, region, taken):
            for start, end, kind in field.best(before, [t[0] for t in run]):
                low, high = run[start].start(), run[end - 1].end()
                low = text.rfind("=", low, high) + 1 or low
                while high > low and text[high - 1] in _EDGES:
                    high -= 1
                while low < high and text[low] in _EDGES + " " and not (text[low] == "(" and ")" in text[low:high]):
                    low += 1
                if low < high:
                    added.append((low, kind, high))
    return base, sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[1]))) if added else base


_SPANS = "array<struct<start:int,kind:string,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def find_private(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``base`` and ``spans`` of each whole text: pattern matches, and all spans found.

    Positions count code points, ends are exclusive.  Null texts count as empty and
    have empty lists; repeated rows are searched one by one; other columns are ignored.
    """
    field = train_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pairs = [private_spans(t or "", field) for t in part.column("text").to_pylist()]
            lists = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in p[i]] for p in pairs], _ARROW_SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column(0), *lists], [key, "base", "spans"])

    return docs.select(key, "text").mapInArrow(find, f"`{key}` {docs.schema[key].dataType.simpleString()}, base {_SPANS}, spans {_SPANS}")


def mask_private(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each private span of ``text`` replaced by its kind, as in ``<email>``."""
    field, at = train_field(), docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        parts, end = [], 0
        for start, kind, stop in private_spans(text or "", field)[1]:
            if start >= end:
                parts += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if parts else text

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.set_column(at, "text", pa.array(map(mask, part.column(at).to_pylist()), pa.string()))

    return docs.mapInArrow(masked, docs.schema)


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: matches of each pattern, a hash of them, and all spans as text."""
    found = find_private(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
