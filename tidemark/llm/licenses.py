"""Find licence notices and licence tags in documents, and evaluate licence expressions.

One Aho-Corasick automaton finds notice phrases and ``SPDX-License-Identifier`` tags in the
words of a text. The expression after a tag is read by a shunting-yard parser.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.session import ship_package

#: Phrases that name a licence outright, and their labels.
NAMED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases of licence texts and notices that point to a licence without naming it as above.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "european union public licence": "eupl",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Licence ids (lower case) that allow use with no more than a notice.
PERMISSIVE = frozenset({"0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0", "isc", "mit", "unlicense", "zlib"})
#: Letters A-Z become lower case; every ASCII byte that is no digit and no letter becomes a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_EXPRESSION = regex.compile(r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)")
_TOKEN = regex.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
#: Operators by how tightly they bind.
_BINDS = {"or": 1, "and": 2, "with": 3}

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, expressions array<string>, permitted boolean, score double"


def postfix(expression: str) -> list[str]:
    """The licence expression in postfix order; ids in lower case. Reading stops where it stops making sense.

    ``MIT OR (Apache-2.0 AND BSD-3-Clause)`` gives ``mit apache-2.0 bsd-3-clause and or``.
    """
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in map(str.lower, _TOKEN.findall(expression)):
        if operand_next and token == "(":
            held.append(token)
        elif operand_next and token not in _BINDS and token != ")":
            out.append(token)
            operand_next = False
        elif not operand_next and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        elif not operand_next and token in _BINDS:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[token]:
                out.append(held.pop())
            held.append(token)
            operand_next = True
        else:
            break
    if operand_next and held and held[-1] in _BINDS:  # an operator without its right side
        held.pop()
    return out + [x for x in reversed(held) if x != "("]


def permits(expression: str, allowed: Collection[str]) -> bool:
    """Whether the text may be used when only the ``allowed`` licences (lower case) are accepted.

    ``or`` needs one side, ``and`` needs both; an exception (``with``) only widens its licence.
    An empty expression permits nothing.
    """
    stack: list[bool] = []
    for token in postfix(expression):
        if token in _BINDS and len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            stack.append(token in allowed)
    return bool(stack) and stack[-1]


def licences(expression: str) -> list[str]:
    """Licence ids of an expression, without operators and exceptions."""
    stack: list[list[str]] = []
    for token in postfix(expression):
        if token in _BINDS and len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left + right)
        else:
            stack.append([token])
    return stack[-1] if stack else []


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*NOTICES.items(), *NAMED.items(), (TAG, None)]:
        found.add_word(f" {phrase} ", (phrase in NAMED, len(phrase), label))
    found.make_automaton()
    return found


def _scan(batches: Iterator[pa.RecordBatch], allowed: Collection[str]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            words = text.encode().translate(_WORDS).split()
            line = f" {b' '.join(words).decode()} "
            places, named, noticed, expressions = [], set(), set(), []
            for end, (base, length, label) in automaton.iter(line):
                if base:
                    places.append(end - length - 1)
                    named.add(label)
                elif label:
                    noticed.add(label)
                elif not expressions:
                    expressions = [e.strip() for e in _EXPRESSION.findall(text)]
            tagged = {x for e in expressions for x in licences(e)}
            first, last = (line.count(" ", 0, f(places)) if places else None for f in (min, max))
            permitted = all(permits(e, allowed) for e in expressions) if expressions else None
            evidence = 2 * len(tagged) + len(places) + len(noticed)
            rows.append((doc_id, len(words), len(places), first, last, ",".join(sorted(named)), ",".join(sorted(named | noticed | tagged)), expressions, permitted, 1 - 0.5**evidence))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)] if rows else [pa.array([], t) for t in _TYPES], names=_NAMES)


_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
_TYPES = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}[part.split()[1]] for part in SCHEMA.split(", ")]


def scan_licenses(docs: DataFrame, allowed: Collection[str] = PERMISSIVE) -> DataFrame:
    """Licence findings of every whole text of ``docs`` (``doc_id``, ``text``), one row per row.

    ``n_words`` counts runs of digits, letters and non-ASCII characters. ``n_base``, ``first_word``
    and ``last_word`` describe the places of the phrases in ``NAMED``; ``base_labels`` has their
    labels and ``labels`` also those of notices and tags (both sorted, comma-joined, empty without
    any). ``expressions`` are the tagged expressions as written, and ``permitted`` tells whether each of them
    allows use when only the ``allowed`` licences (lower case) are accepted; null without tags. ``score`` rises from 0 with the
    evidence: each named place or notice halves the doubt and each tagged licence quarters it. A null or empty text has no words and no findings.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, allowed=frozenset(allowed)), SCHEMA)
