"""Finding credentials in source code, configuration and prose.

Two layers look at every text:

* plain patterns for well-known shapes: ``password=...`` assignments, access
  key ids and long hexadecimal strings;
* an assignment-aware lexer. It reads ``name = literal``, ``name: type = literal``,
  ``"name": "literal"``, ``table["name"] = literal``, ``<name>literal</name>`` and
  ``name = other_name`` pairs, follows constants through names, wherever these are
  set (``k = "..."; client_secret = k``), and scores each literal by the most telling
  name that it reaches.

Spans are (kind, start, end) in code points with an exclusive end.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.texts import map_texts
from linkrank.sources.tables import read_table

#: Kinds in their order within a text position; the lexer adds the last.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8

_PAIR = re.compile(
    r"""(?<![A-Za-z0-9_])(?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,99})["']?[\x20\t]*"""
    r"""(?:\][\x20\t]*)?(?::[\x20\t]*[A-Za-z_][A-Za-z0-9_.<>\[\]]{0,99}[\x20\t]*(?==[^=]))?"""
    r"""(?::=|=>|=(?!=)|:(?![:/]))[\x20\t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'"""
    r"""|(?P<bare>[^\s"'`,;(){}\[\]<>]+))""")
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,99})>(?P<element>[^<>\n]+)</(?P=name)>")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How telling a word in a variable's name is.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3,
    "credential": 3, "credentials": 3, "apikey": 3, "token": 2, "pass": 2,
    "auth": 1, "access": 1, "api": 1, "private": 1, "signing": 1, "key": 1,
}
#: Web addresses without a password, and paths of files.
_PLACE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://(?!.*:.*@)|(~|\.{0,2})(/[A-Za-z0-9_.-]+){2,}/?\Z")
#: Name and literal together need this score.
MIN_SCORE = 4
_PLACEHOLDER = re.compile(r"(?i)(x+|\*+|\.+|<.*>|\$\{?.*|%\(?.*|change_?me|"
                          r"example|none|null|true|false|undefined|your[_-].*)\Z")


def name_score(name: str) -> int:
    """Sum of the weights of the words in a camelCase or snake_case name."""
    return sum(SENSITIVE.get(part.lower(), 0)
               for part in _NAME_PARTS.findall(name))


def literal_score(value: str) -> int:
    """How much a literal looks like a random or chosen credential (0 to 3)."""
    if len(value) < MIN_VALUE or " " in value or _PLACEHOLDER.match(value) or _PLACE.match(value):
        return 0
    classes = (any(c.isdigit() for c in value) + any(c.islower() for c in value)
               + any(c.isupper() for c in value)
               + any(not c.isalnum() for c in value))
    varied = len(set(value)) >= min(12, len(value) // 2 + 1)
    return min(3, classes - 1 + varied) if classes > 1 else 0


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or by constants."""
    literals: dict[tuple[int, int], list] = {}
    holds: dict[str, tuple[int, int]] = {}
    later = []
    for pair in chain(_PAIR.finditer(text), _ELEMENT.finditer(text)):
        name, kind = pair["name"], pair.lastgroup
        value = pair[kind]
        span = holds.get(value) if kind == "bare" else None
        if span is None:
            span = pair.span(kind)
            literals[span] = [value, 0]
            if kind == "bare":
                later.append((value, span))
        holds[name] = span
        literals[span][1] = max(literals[span][1], name_score(name))
    for value, span in reversed(later):  # names that are only set after their use
        if (known := holds.get(value, span)) != span:
            literals[known][1] = max(literals[known][1], literals[span][1])
            literals[span][1] = 0
    return [span for span, (value, named) in literals.items()
            if named > 1 and (shape := literal_score(value))
            and named + shape >= MIN_SCORE]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the plain patterns, in order."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def text_secrets(text: str) -> tuple[list, list]:
    """Spans of the plain patterns, and those together with the lexer's.

    A literal that a pattern span already overlaps is not reported twice.
    """
    base = pattern_spans(text)
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE):
        return base, base
    more = [(start, 3, end) for start, end in sensitive_literals(text)
            if all(end <= s or e <= start for s, _, e in base)]
    return base, sorted(base + more)


def joined(spans: list, kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def _columns(texts: list[str]) -> list:
    found = [text_secrets(text) for text in texts]
    counts = [[sum(kind == k for _, kind, _ in base) for base, _ in found]
              for k in range(3)]
    digests = [hashlib.sha256(joined(base, KINDS).encode()).hexdigest()
               for base, _ in found]
    return [*counts, digests, [joined(spans, KINDS) for _, spans in found]]


def find_secrets(docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets of every document: counts per pattern, a digest and all spans.

    One row per row of ``docs``, repeated rows and null ids included. An empty
    or null text has no spans. ``base_sha256`` covers the pattern spans alone,
    ``spans`` also lists the literals that the lexer found.
    """
    return map_texts(docs, _columns,
                     "n_assign long, n_access long, n_hex long, "
                     "base_sha256 string, spans string", id_col, text_col)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents of the corpus."""
    return find_secrets(read_table(spark, sf_dir, "documents"))
