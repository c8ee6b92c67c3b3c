"""Finds credentials in texts through an index of trigrams.

From each rule's regular expression comes a Boolean query of three-letter sequences that every match
must hold. A block of texts is indexed once, the postings of a query's trigrams are intersected, and
only the texts that are left are searched with the expression. A rule without such trigrams is
searched for in all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelens.llm.pieces import change_texts, map_texts
from estatelens.llm.words import LOWER_ASCII


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``measured`` has at least ``least`` characters."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 0


#: Assigned passwords and keys, cloud access keys, long hexadecimal strings; then common token formats.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        measured=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Strings an expression may begin or end with before the query takes a coarser view of it.
MOST_STRINGS = 64

#: All must hold; each holds when all trigrams of one of its alternatives occur.
Query = list[set[frozenset[str]]]


def _strings(nodes) -> set[str] | None:
    """The lower-case strings that a piece of an expression can match, if they are few."""
    found = {""}
    for op, value in nodes:
        if op is ops.LITERAL:
            own = {chr(value).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif op is ops.SUBPATTERN:
            own = _strings(value[3])
        elif op is ops.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            own = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and value[1] == 1:
            own = _strings(value[2])
            own = None if own is None else own | {""} if value[0] == 0 else own
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams that any match of ``pattern`` holds, in lower case; empty if none are mandatory."""
    query: Query = []

    def close(strings: set[str]) -> None:
        if strings and min(map(len, strings)) >= 3:
            query.append({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})

    def walk(nodes) -> None:
        run = {""}
        for node in nodes:
            own = _strings([node])
            if own is not None and len(run) * len(own) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, own)}
                continue
            close(run)
            run = own or {""}
            op, value = node
            if own is None and op is ops.SUBPATTERN:
                walk(value[3])
            elif own is None and op is ops.MAX_REPEAT and value[0] > 0:
                walk(value[2])
        close(run)

    walk(parser.parse(pattern))
    return query


class SecretFinder:
    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({t for _, _, query in self._rules for any_of in query for all_of in any_of for t in all_of})
        self._row = {trigram: k for k, trigram in enumerate(wanted)}
        # The row of each three-byte code in the index, or -1. Trigrams of a rule are ASCII.
        self._slots = np.full(1 << 24, -1, np.int16)
        for trigram, k in self._row.items():
            self._slots[int.from_bytes(trigram.encode(), "big")] = k

    def candidates(self, texts: list[str]) -> list[np.ndarray]:
        """For each rule, the numbers of the texts that may hold a match."""
        encoded = [t.encode() for t in texts]
        data = LOWER_ASCII[np.frombuffer(b"".join(encoded), np.uint8)].astype(np.int32)
        slots = self._slots[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        places = np.flatnonzero(slots >= 0)
        owners = np.searchsorted(np.cumsum([len(e) for e in encoded]), places, side="right")
        postings = np.zeros((len(self._row), len(texts)), bool)
        postings[slots[places], owners] = True
        found = []
        for _, _, query in self._rules:
            left = np.ones(len(texts), bool)
            for any_of in query:
                left &= np.any([postings[[self._row[t] for t in all_of]].all(axis=0) for all_of in any_of], axis=0)
            found.append(np.flatnonzero(left))
        return found

    def find(self, texts: list[str]) -> list[list[dict]]:
        """The spans of each text by start, then in the order of the rules."""
        spans: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, ((rule, pattern, _), rows) in enumerate(zip(self._rules, self.candidates(texts), strict=True)):
            for row in rows.tolist():
                for match in pattern.finditer(texts[row]):
                    if len(match[rule.measured]) >= rule.least:
                        spans[row].append((match.start(), order, rule.kind, match.end()))
        return [[{"kind": k, "start": a, "end": b} for a, _, k, b in sorted(row)] for row in spans]

    def redact(self, texts: list[str], mark: str) -> tuple[list[bool], list[str]]:
        changed = []
        for text, spans in zip(texts, self.find(texts), strict=True):
            parts, done = [], 0
            for span in spans:
                if span["end"] > done:
                    parts += [text[done : span["start"]], mark] if span["start"] >= done else []
                    done = span["end"]
            changed.append("".join(parts) + text[done:] if spans else text)
        return [True] * len(texts), changed


@cache
def _finder(rules: tuple[Rule, ...]) -> SecretFinder:
    return SecretFinder(rules)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``spans``: kind, start and end (exclusive, in code points) of each secret.

    Matches of one rule do not overlap; those of different rules may. A null or empty text has no
    spans. Every input row gives one row, repeated and null ids included; other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = "array<struct<kind:string,start:long,end:long>>"
    found = map_texts(docs, id_col, text_col, pa.list_(span), kind, lambda: _finder(rules).find)
    return found.withColumnRenamed("value", "spans")


def redact_secrets(
    docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; overlapping spans become one mark."""
    return change_texts(docs, text_col, lambda: lambda texts: _finder(rules).redact(texts, mark))
