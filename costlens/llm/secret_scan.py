"""Secrets in texts: known patterns, and literals assigned to sensitive names.

Three patterns find what secrets look like. The second search finds them by what
they are for: source code and configuration are read as assignments (`name =
"literal"`, `"name": "literal"`, `NAME=literal`, `<name>literal</name>`), constants
are followed from name to name and through concatenations, and each literal is
scored by the most sensitive name that it reaches.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What secrets look like, by kind, with the least length of the group that must be long enough.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Shorter runs, which any text is full of, would only be dropped again.
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# The kind of secrets found by the names that they are assigned to.
LITERAL = "literal"
KINDS = [*PATTERNS, LITERAL]

# How surely a name with these words names a secret.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "pwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "pass": 0.8,
    "pin": 0.5,
}
# `key` is sensitive only after one of these words.
KEY_OWNERS = {"access", "account", "api", "auth", "encryption", "master", "private", "secret", "signing"}
# Names that end so describe a secret instead of holding it.
ABOUT = {
    "age", "count", "env", "expires", "expiry", "field", "file", "hint", "id", "label", "length", "limit",
    "max", "min", "name", "path", "policy", "prompt", "size", "type", "uri", "url", "version",
}
# Literals that stand for a secret still to be filled in.
PLACEHOLDER = re.compile(
    r"change.?me|example|placeholder|redacted|replace|sample|your[-_ ]|x{4,}|\*{3,}|\.{3,}|^<.*>$|^(?:none|null|true|false|undefined)$",
    re.IGNORECASE,
)
LEAST_CHARS = 6
# Literals that score less are not reported.
LEAST_SCORE = 0.5

# Every name, with the operator that assigns to it if one follows: past a closing
# quote or bracket, and past a type annotation.
TARGET = re.compile(
    r"""(?P<name>[^\W\d][\w$]*+(?:[.-][\w$]++)*+)
    (?:["'`]?+[ \t]*+\]?+[ \t]*+
    (?::[ \t]*+[\w.<>\[\]]++[ \t]*+(?==(?!=)))?+
    (?P<sign>:=|=>|:(?![:/])|=(?![=~])|>(?=[^<>\s]))[ \t]*+)?+""",
    re.VERBOSE,
)
# One term of an assigned expression: a quoted literal, or a name or unquoted value.
TERM = re.compile(
    r"""[a-zA-Z]{0,2}(?:\"{3}(?P<long>.*?)\"{3}|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'
    |`(?P<back>[^`]*+)`)|(?P<bare>\$?\{?[^\s"'`,;\#<>(){}\[\]=]++\}?=*+)(?P<call>\()?""",
    re.VERBOSE | re.DOTALL,
)
JOINER = re.compile(r"[ \t]*+(?:\+|\.\.?|&|\\\n)?+[ \t]*+(?=[\"'`\w$])")
REFERENCE = re.compile(r"\$?\{?([^\W\d][\w$]*(?:[.-][\w$]+)*)\}?")
NAME_CHARS = string.ascii_letters + string.digits + "_$.-"
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass
class Assignment:
    """A name with the literals and the earlier assignments that its value is made of."""

    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    uses: list[str | int] = field(default_factory=list)


def sensitivity(name: str) -> float:
    """How surely `name` names a secret, from 0 to 1."""
    words = [word.lower() for word in NAME_WORDS.findall(name)]
    if not words or words[-1] in ABOUT or "public" in words:
        return 0.0
    owned = any(b in ("key", "keys") and a in KEY_OWNERS for a, b in zip(words, words[1:], strict=False))
    return max([SENSITIVE.get(word, 0.0) for word in words] + [0.9 * owned])


def plausibility(literal: str, quoted: bool) -> float:
    """How much `literal` looks like the value of a secret, from 0 to 1."""
    if len(literal) < LEAST_CHARS or len(set(literal)) < 4 or PLACEHOLDER.search(literal):
        return 0.0
    kinds = sum(any(test(c) for c in literal) for test in (str.isdigit, str.isupper, str.islower))
    if kinds > 1 and any(map(str.isdigit, literal)):
        return 0.8 if " " in literal else 1.0
    # Words only: a weak password in quotes, most likely a plain word without them.
    return 0.6 if quoted else 0.2


def read_assignments(text: str) -> list[Assignment]:
    """All assignments in `text` in their order, each linked to those that its value names."""
    found: list[Assignment] = []
    latest: dict[str, int] = {}
    first: dict[str, int] = {}
    read = 0  # where the last unquoted value ends, or the name that it ends with
    for match in TARGET.finditer(text):
        sign = match["sign"]
        if sign is None or match.start() < read or sign == ">" and text[match.start() - 1 : match.start()] != "<":
            continue
        new, at = Assignment(match["name"]), match.end()
        while (term := TERM.match(text, at)) is not None:
            kind = term.lastgroup
            if kind == "call":  # the value is computed, not a constant
                new = Assignment(match["name"])
                break
            start, end = term.span(kind)
            if kind == "bare":
                read = start + len(text[start:end].rstrip("=").rstrip(NAME_CHARS))
            named = REFERENCE.fullmatch(text, start, end) if kind == "bare" or text[start:end][:1] == "$" else None
            if named and (named[1] in latest or text[start] == "$"):
                new.uses.append(latest.get(named[1], named[1]))
            else:
                new.literals.append((start, end, kind != "bare"))
                if named:  # an unquoted word is a name only if it is assigned to later
                    new.uses.append(named[1])
            more = JOINER.match(text, term.end())
            if more is None or kind == "bare" and more.end() - term.end() < 2 or sign == ">":
                break
            at = more.end()
        latest[new.name] = len(found)
        first.setdefault(new.name, len(found))
        found.append(new)
    for each in found:
        each.uses = [first.get(use, -1) if isinstance(use, str) else use for use in each.uses]
    return found


def assigned_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of literals that reach a sensitive name."""
    found = read_assignments(text)
    best: dict[tuple[int, int], tuple[float, str]] = {}
    reached = set()
    # From the most sensitive name down, so that each assignment is followed once.
    own = {name: sensitivity(name) for name in {each.name for each in found}}
    for root in sorted((i for i, each in enumerate(found) if own[each.name]), key=lambda i: (-own[found[i].name], i)):
        level, name, ahead = own[found[root].name], found[root].name, [root]
        while ahead:
            at = ahead.pop()
            if at < 0 or at in reached:
                continue
            reached.add(at)
            ahead += found[at].uses
            for start, end, quoted in found[at].literals:
                score = level * plausibility(text[start:end], quoted)
                if score >= LEAST_SCORE:
                    best[start, end] = max(best.get((start, end), (0.0, "")), (score, name))
    return [(start, end, name, score) for (start, end), (score, name) in best.items()]


def find_secrets(text: str | None) -> list[dict]:
    """Every secret in `text`: kind, start and end in characters, name and score.

    Kinds are found leftmost first and without overlaps, each by itself. A
    literal that a pattern's match holds already is not reported again.
    """
    text = text or ""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                name = match[1] if kind == "assign" else None
                found.append({"kind": kind, "start": match.start(), "end": match.end(), "name": name, "score": 1.0})
    found.sort(key=lambda x: x["start"])
    reach, at, literals = 0, 0, []
    for start, end, name, score in sorted(assigned_secrets(text)):
        while at < len(found) and found[at]["start"] <= start:
            reach = max(reach, found[at]["end"])
            at += 1
        if end > reach:
            literals.append({"kind": LITERAL, "start": start, "end": end, "name": name, "score": score})
    return sorted(found + literals, key=lambda x: (x["start"], KINDS.index(x["kind"])))


SECRETS = "array<struct<kind: string, start: long, end: long, name: string, score: double>>"


def scan_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its key and `secrets`, the secrets in its text by their start.

    Each has its kind (`assign`, `access`, `hex` or `literal`), start and end (in
    characters, end exclusive), the name it is assigned to, if any, and a
    score from 0 to 1. A null or empty text has none. Repeated rows and null
    keys are kept as they come, other columns are not read, and an empty table
    gives an empty result.
    """
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([find_secrets(value.as_py()) for value in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["key", "secrets"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scanned = rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, secrets {SECRETS}")
    return scanned.withColumnRenamed("key", key)
