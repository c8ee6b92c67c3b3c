"""Finds the tables that a query text reads."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""/\*.*?(?:\*/|\Z) | --[^\n]*            # comments
      | (?P<text>'(?:[^']|'')*(?:'|\Z))        # literals
      | (?P<quoted>"(?:[^"]|"")*" | `[^`]*`)   # quoted names
      | (?P<word>[^\W\d][\w$@]*)
      | (?P<other>\d[\w.]* | [^\s])""",
    re.VERBOSE | re.DOTALL,
)
#: Words that end the list of tables after FROM.
_ENDS_FROM = {
    "where", "group", "having", "order", "limit", "offset", "fetch", "union", "intersect", "except", "window", "select",
}
#: Words that may stand between FROM or JOIN and a table.
_BEFORE_TABLE = {"lateral", "only"}


@dataclass
class _Level:
    """What is known between one pair of brackets."""

    selects: bool = False
    in_from: bool = False
    wants_table: bool = False
    with_step: str = ""
    recursive: bool = False
    defines: str = ""
    defined: set[str] = field(default_factory=set)


def _tokens(sql: str) -> list[tuple[str, str]]:
    """Kind and lower-case value of each token; names joined by dots are one token, parts apart by a NUL."""
    found: list[tuple[str, str]] = []
    for match in _TOKEN.finditer(sql):
        kind = match.lastgroup
        if kind is None:
            continue
        value = match[kind].lower()
        if kind == "quoted":
            value = value[1:-1].replace('""', '"')
        if kind in ("word", "quoted") and len(found) > 1 and found[-1] == ("other", ".") and found[-2][0] in ("word", "quoted"):
            value = f"{found[-2][1]}\0{value}"
            del found[-2:]
            kind = "quoted"
        found.append((kind, value))
    return found


def tables_read(sql: str) -> list[tuple[str | None, str]]:
    """Database (None where the text names none) and name of each table after FROM or JOIN, in lower case.

    Lists and nested queries count, in any statement. Left out are names that WITH has defined there,
    table functions, targets of writes, and FROM where no SELECT came before it, as in ``extract(year FROM x)``.
    """
    tokens, levels, found = _tokens(sql), [_Level()], {}
    for place, (kind, value) in enumerate(tokens):
        level = levels[-1]
        before = tokens[place - 1] if place else ("", "")
        after = tokens[place + 1] if place + 1 < len(tokens) else ("", "")
        if level.with_step == "defined" and value != ",":
            level.with_step = ""
        if (kind, value) == ("other", "("):
            levels.append(_Level(wants_table=level.wants_table))
            level.wants_table = False
        elif (kind, value) == ("other", ")"):
            if len(levels) > 1:
                levels.pop()
            level = levels[-1]
            if level.with_step == "query":
                level.defined.add(level.defines)
                level.with_step = "defined"
        elif (kind, value) == ("other", ";"):
            levels = [_Level()]
        elif (kind, value) == ("other", ","):
            level.wants_table = level.in_from
            if level.with_step == "defined":
                level.with_step = "name"
        elif kind == "word" and value == "with" and after[0] in ("word", "quoted") and not level.in_from:
            level.with_step = "name"
        elif level.with_step == "name" and kind in ("word", "quoted"):
            if value == "recursive" and after[1] != "as":
                level.recursive = True
                continue
            level.defines, level.with_step = value, "columns"
            if level.recursive:  # the definition itself may use the name
                level.defined.add(value)
        elif level.with_step == "columns" and value == "as":
            level.with_step = "query"
        elif kind == "word" and value == "from" and level.selects:
            compares = before[1] == "distinct" and place > 1 and tokens[place - 2][1] in ("is", "not")
            if not compares:
                level.in_from = level.wants_table = True
        elif kind == "word" and value == "join":
            level.in_from = level.wants_table = True
        elif kind == "word" and value in _ENDS_FROM:
            level.in_from = level.wants_table = False
            level.selects = level.selects or value == "select"
        elif level.wants_table and kind in ("word", "quoted") and not (kind == "word" and value in _BEFORE_TABLE):
            level.wants_table, level.in_from = False, True
            *database, name = value.split("\0")
            if after == ("other", "(") or (not database and any(name in above.defined for above in levels)):
                continue
            found[database[-1] if database else None, name] = None
    return list(found)
