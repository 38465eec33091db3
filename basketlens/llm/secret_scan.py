"""Find credentials in texts: by their known forms, and by tests of randomness.

A run of characters that keys are written in is taken for ordinary text until it proves
too random for that.  Its alphabet is inferred from its characters.  The run's probability
as a random key in that alphabet is held against its probability as ordinary text, which
follows from how often characters follow each other there, or as a sequence or a repeated
pattern.  Ordinary text reaches a ratio of r with a chance of 1/r at most, so the inverse
ratio serves as a p-value, and short strings need more evidence a character than long ones.
What is too uneven for a random key in its alphabet, by a battery of three tests, keeps no
such evidence.  A bound on the rate of false discoveries is held over all strings of a document.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.wordhash import pieces

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
#: With "=" only as padding at the end, so that a value is tested without the name before it.
_KEYLIKE = re.compile(r"[A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: In the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "random")

LEAST_LENGTH = 20
#: Encodings from the narrowest alphabet to the widest.
_ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase, string.ascii_uppercase + "234567",
              string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.ascii_letters + string.digits,
              string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_", string.ascii_letters + string.digits + "+/-_"]
#: How rare a character is after another in ordinary text.  First, in bits, the kind of the second
#: after that of the first: lower case, upper case, digit, other.  Counted over names, paths and
#: addresses of 20 characters and more in source code and its documentation.
_KINDS = [[0.2, 4.9, 8.3, 3.3], [2.0, 0.6, 8.2, 3.8], [3.2, 4.1, 0.6, 2.6], [0.3, 2.9, 5.9, 6.3]]
#: Then, in half bits as base-36 digits, each letter after each letter and, last, at the start of a
#: word.  Counted over source code, sample prose and program messages in nineteen languages.
_PAIRS = [
    "cbaacfcd9fc795dbi7759cffde", "6feg4iii8bj4gg7gkacg7iik8j", "7jeg7ij35fabgf6gkbd8bjkkgd", "6dgc3egc6hhcgb6fjba9agehfe",
    "8da8acceafc8a5dbf578edfbed", "7eff7afd5hgaif4ek6b89ghkgh", "6dff4hb97ifad98ej88a8fekdg", "5egg3jhc7gfcfc7hkbc8ageldi",
    "ad9a7abgeeb9a47dhb77gchfic", "2ife4iijajddge8fkh8f8djkjj", "7hef2hff8icbgd8fkc9bafbkek", "6fgb49fh6ff7ff8fkhab9gij7i",
    "5ahg2iii6jhebd88khcgbijkgi", "7da66d7c8fecfb7did86beficg", "dcb9f9cgbfc994cai5997bbiie", "4iff66ge9jh9ig6bk7ca9ijkbj",
    "9iigfijkcle9geehfeed1jilik", "6dcc3hbc7hccb97fi998aeekdf", "8f8g5gf77gabed9afd94agfkde", "6feh6gi45jgegd7ek8ba9gfjae",
    "9abc5dceafb886bah787feg8hd", "4ihi3jij4jiggd8ileehfjjkdi", "5ige7ig35kgghb8gkabhfkfkah", "7e7f6dig7kjb9i87cae5echebe",
    "7abd7fca9fc9b975ka76dgajgf", "6cdd4iee7gedca9dhecc4dflbd", "7a987acb8ebaa989e976bbbffe",
]
_KEY_BYTES = np.zeros(256, bool)
_KEY_BYTES[[ord(c) for c in string.ascii_letters + string.digits + "+/_=-"]] = True


def _pair_bits() -> np.ndarray:
    """Bits of each character after each other one in ordinary text, by their codes."""
    kind = lambda c: 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
    bits = np.zeros((128, 128))
    characters = string.ascii_letters + string.digits + "+/-_"
    for before in characters:
        for c in characters:
            one, other = kind(before), kind(c)
            if other > 1:
                own = math.log2(10 if other == 2 else 4)
            else:
                starts = one > 1 or (one, other) == (0, 1)
                own = int(_PAIRS[-1 if starts else ord(before.lower()) - ord("a")][ord(c.lower()) - ord("a")], 36) / 2
            bits[ord(before), ord(c)] = _KINDS[one][other] + own
    return bits


_PAIR_BITS = _pair_bits()
#: Bits of a step that a sequence or a repeated pattern goes on with, and of one that it doesn't.
_GOES_ON, _BREAKS = 1.8, 10


#: The battery turns down a random key with this chance at most.
_TURNED_DOWN = 0.0005


def evenness(text: str, alphabet: str) -> float:
    """The p-value of ``text`` as characters drawn evenly and one by one from ``alphabet``.

    Three tests share it: chi-squared on the characters' counts, runs in the upper and lower half of
    the alphabet, and correlation of each character's place with the next one's.
    """
    places = np.array([alphabet.index(c) for c in text])
    n, k = len(places), len(alphabet)
    counts = np.bincount(places, minlength=k)
    upper = places >= k / 2
    above, below = int(upper.sum()), int((~upper).sum())
    if not above or not below:
        return min(1.0, 3 * 2.0 ** (1 - n))
    squares = float(((counts - n / k) ** 2).sum()) * k / n
    part = 2 / (9 * (k - 1))  # the cube root of chi-squared is close to normal
    uneven = ((squares / (k - 1)) ** (1 / 3) - 1 + part) / math.sqrt(part)
    usual = 2 * above * below / n
    runs = (int(np.count_nonzero(upper[1:] != upper[:-1])) - usual) / math.sqrt(max(usual * (usual - 1) / (n - 1), 0.01))
    apart = places - places.mean()
    serial = (float((apart[1:] * apart[:-1]).sum() / (apart ** 2).sum()) + 1 / n) * math.sqrt(n)
    beyond = lambda z: math.erfc(z / math.sqrt(2))
    return min(1.0, 3 * min(beyond(uneven) / 2, beyond(abs(runs)), beyond(abs(serial))))


def ordinary_chance(text: str) -> float:
    """How likely, at most, ordinary text looks as much like a random key as ``text``."""
    text = text.rstrip("=")
    used = set(text)
    alphabet = next((a for a in _ALPHABETS if used <= set(a)), None)
    if alphabet is None or len(text) < 2:
        return 1.0
    codes = np.frombuffer(text.encode("ascii"), np.uint8).astype(int)
    before, after = codes[:-1], codes[1:]
    steps = len(before)
    in_order = int(np.count_nonzero(np.abs(after - before) < 2))
    new = len(np.unique(before * 128 + after))
    ordinary = min(float(_PAIR_BITS[before, after].sum()),
                   *(_GOES_ON * n + _BREAKS * (steps - n) for n in (in_order, steps - new)))
    random = steps * math.log2(len(alphabet)) + math.log2(len(_ALPHABETS))
    chance = 2.0 ** min(0.0, max(-1000.0, random - ordinary))
    return chance if chance == 1 or evenness(text, alphabet) > _TURNED_DOWN else 1.0


def discoveries(chances: list[float], rate: float) -> list[bool]:
    """Which of the p-values stand when at most ``rate`` of those that stand may be false."""
    order = sorted(range(len(chances)), key=chances.__getitem__)
    last = max((i + 1 for i, at in enumerate(order) if chances[at] <= rate * (i + 1) / len(order)), default=0)
    good = set(order[:last])
    return [at in good for at in range(len(chances))]


def secrets(text: str, rate: float = 0.001, long_runs: bool = True) -> list[tuple[int, int, str]]:
    """The spans of a text as (start, end, kind), in order; ends are exclusive."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if long_runs:
        runs = [m for m in _KEYLIKE.finditer(text) if m.end() - m.start() >= LEAST_LENGTH]
        found += [(run.start() + m.start(), run.start() + m.end(), "hex") for run in runs for m in _HEX.finditer(run[0]) if m.end() - m.start() >= 32]
        free = [run for run in runs if not any(start < run.end() and run.start() < end for start, end, _ in found)]
        good = discoveries([ordinary_chance(run[0]) for run in free], rate)
        found += [(run.start(), run.end(), "random") for run, keep in zip(free, good) if keep]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _has_long_run(column: pa.Array) -> np.ndarray:
    """Which texts have LEAST_LENGTH key-like characters in a row; may name a text too many."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(len(column), bool)
    other = np.flatnonzero(~_KEY_BYTES[np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]]) + bounds[0]
    other = np.concatenate([[bounds[0] - 1], other, [bounds[-1]]])
    at = np.flatnonzero(np.diff(other) > LEAST_LENGTH)
    flags = np.zeros(len(column) + 1, np.int64)
    # a run may reach over several texts
    np.add.at(flags, np.searchsorted(bounds[1:], other[at] + 1, side="right").clip(max=len(column)), 1)
    np.add.at(flags, (np.searchsorted(bounds[:-1], other[at + 1], side="left")).clip(max=len(column)), -1)
    return np.cumsum(flags)[:-1] > 0


def secret_spans(docs: DataFrame, rate: float = 0.001) -> DataFrame:
    """The credentials of every text: ``doc_id`` and ``spans``, an array of start, end and kind.

    Takes ``doc_id`` (long) and ``text``; every row gets a row.  Starts and ends count code
    points.  Kinds: "assign" (a value given to a password, secret, token or API key),
    "access" (access key ids), "hex" (32 hexadecimal digits and more) and "random" (other
    strings that pass the tests, at a false discovery rate of ``rate`` per document; they
    don't overlap the others).  Null and empty texts have no spans.
    """

    def scan(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                column = piece.column("text")
                found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in secrets(text or "", rate, bool(flag))]
                         for text, flag in zip(column.to_pylist(), _has_long_run(column))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(found, spans)], ["doc_id", "spans"])

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<start:long, end:long, kind:string>>")
