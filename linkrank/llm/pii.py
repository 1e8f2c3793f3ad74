"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find the well-formed cases. Beyond them, loose generators
propose overlapping spans (phone numbers without a country code, identity
numbers, addresses spelled "name at host dot org"), and boosted trees decide
from the span's format and the words around it which of them to redact. The
trees are trained on made-up examples built from the templates below, and the
threshold is the lowest that keeps the wanted precision on held-out ones.

Spans are (kind, start, end) in code points with an exclusive end.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import trees
from linkrank.llm.secrets import joined
from linkrank.llm.texts import map_texts
from linkrank.sources.tables import read_table

#: Kinds in their order within a text position; the last two come from the trees.
KINDS = ("email", "ip", "card", "phone", "number", "spelled_email")

#: Takes every run of letters that may begin an address once, with or without the rest.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<!\w)\(?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,15}(?!\w)")
_SPELLED = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?=([A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
    r"\x20?(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,12}\b))", re.IGNORECASE)
#: Every spelled address holds one of these.
_AT_WORDS = ("@", " at ", "(at)", "[at]")

#: Words before a number that speak for and against personal data.
PERSONAL_WORDS = ("phone", "tel", "call", "mobile", "fax", "cell", "contact", "ssn",
                  "social security", "passport", "licence", "license", "text me")
OTHER_WORDS = ("order", "invoice", "version", "isbn", "page", "item", "part", "sku",
               "date", "lot", "build", "ref", "total", "serial", "model", "on ")
#: Words before a spelled address that speak for one.
MAIL_WORDS = ("mail", "write to", "reach", "address")
CONTEXT = 24
#: Characters beside a span that the trees tell apart, similar ones together.
SIDES = " \n\t\"'()[]<>|;,:=.-/+#$%&?"


def luhn(digits: str) -> bool:
    """True when a card number's check digit fits."""
    total = 0
    for at, digit in enumerate(map(int, reversed(digits))):
        total += digit if at % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the strict patterns, in order."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
                     for part in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19
              and luhn(d)]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Loose, possibly overlapping proposals as (start, kind number, end)."""
    spans = [(m.start(), 4, m.end()) for m in _NUMBER.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _AT_WORDS):
        spans += [(m.start(), 5, m.end(1)) for m in _SPELLED.finditer(text)]
    return spans


def features(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format of a proposed span, the characters beside it and hints from the words before."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    groups = [len(g) for g in re.findall(r"[0-9]+", value)] or [0]
    digits = _digits(value)
    return [kind, len(digits), len(groups), groups[0], groups[-1], max(groups),
            value.count("-"), value.count("."), value.count("/"), value.count(" "),
            "(" in value, bool(re.match(r"\(?(19|20)[0-9]{2}\b", value)),
            len(digits) > 12 and luhn(digits),
            any(word in before for word in PERSONAL_WORDS),
            any(word in before for word in OTHER_WORDS),
            "at" in value.lower(), "dot" in value.lower(), "@" in value, ". " in value,
            any(word in before for word in MAIL_WORDS),
            SIDES.find(text[start - 1]) if start else 0,
            SIDES.find(text[end]) if end < len(text) else 0]


#: Made-up training examples: "#" is a random digit, "@" a random letter, "~" a
#: number sign and "^" an at sign.
POSITIVE = ("call (###) ###-####", "phone ###-###-####", "tel. ### ### ####",
            "(###) ###-####", "###-###-####", "ssn ###-##-####", "mobile 0### ######",
            "contact: ###.###.####", "passport #########", "0## #### ####",
            "mail @@@@ at @@@@@ dot com", "@@@.@@ (at) @@@@ (dot) org",
            "@@@@@[at]@@@@@[dot]net",
            "tel:###-###-####", "phone:##########", "ssn:###-##-####", "fax=###-###-####",
            "mobile:(###) ###-####", "@@@@,###-###-####,@@@", "@@,(###) ###-####,##",
            "@@@@:###-###-####", "###-###-####: @@@@", "###-###-####,@@@@", "@@@,###-##-####,@@",
            "tel.###-###-####", "phone/###-###-####", "cell~###-###-####",
            "@@@@ ^ @@@@@.org", "@@@@@ ^@@@@.com", "@@@.@@ ^ @@@@ dot net",
            "mail @@@@ at @@@@@.com", "write to @@@@@ at @@@@.org", "@@@@(at)@@@@@.net")
NEGATIVE = ("order ########", "invoice ###-###-####", "on 20##-##-##", "20##-##-##",
            "isbn 978-#-##-######-#", "version #.##.###.####", "part ####-####",
            "total ### ### ###", "##/##/20##", "serial ##########", "##########",
            "19## - 20##", "############", "look at @@@@.@@ dot @@@@", "#######",
            "page ### ### ###", "ref ### ### ####", "#### #### #### ####",
            "order:########", "invoice:###-###-####", "@@:##########", "@@@,########,@@",
            "@@,20##-##-##,@@@", "date:20##-##-##", "20##-##-##: @@@@", "##########: @@@",
            "@@@,##########,@@", "$#######", "$##########", "~########", "#.##########",
            "0.########", "-##.#######,##.#######", "@@@@.com/########", "@@@/##########/@@",
            "?@@=##########", "@@@-########", "+#######", "20##-##-## ##:##:##", "#,#######",
            "@@@@ at @@@@. @@@@@", "@@@@@@ at @@@. @@", "@@ at @@@@@@.com", "@@@@ at @@@@.org",
            "@@@@@ at @@@@@ . @@@", "mail @@@@ at @@@@. @@@@@", "@@@ ^ @@@@. @@@@")


def train(per_template: int = 120, precision: float = 0.95,
          seed: int = 7) -> tuple[trees.Trees, float]:
    """Trees over :func:`features`, and the threshold for a given precision."""
    chance, x, y = random.Random(seed), [], []
    for label, templates in ((1, POSITIVE), (0, NEGATIVE)):
        for template in templates * per_template:
            text = chance.choice(["", "the ", "and so ", "it was "]) + "".join(
                chance.choice("0123456789") if c == "#"
                else chance.choice("abcdefghilmnorstu") if c == "@"
                else {"~": "#", "^": "@"}.get(c, c)
                for c in template)
            found = [features(text, span) for span in candidates(text)]
            x += found
            y += [label] * len(found)
    x, y = np.array(x, float), np.array(y)
    held = np.array([chance.random() < 0.25 for _ in y])
    model = trees.fit(x[~held], y[~held], rounds=40)
    scores = model.score(x[held])
    for threshold in np.linspace(0.3, 0.99, 70):
        chosen = y[held][scores >= threshold]
        if len(chosen) and chosen.mean() >= precision:
            return model, float(threshold)
    return model, 1.0


def text_pii(texts: list[str], model: trees.Trees,
             threshold: float) -> list[tuple[list, list]]:
    """For each text: spans of the strict patterns, and those with the trees'.

    A proposal is taken in order of its score unless it overlaps a span that
    was taken before it.
    """
    base = [pattern_spans(text) for text in texts]
    taken = [list(spans) for spans in base]
    proposed, covered = [], {}
    for at, text in enumerate(texts):
        if spans := candidates(text):
            covered[at] = bytearray(len(text))
            for start, _, end in base[at]:
                covered[at][start:end] = b"\1" * (end - start)
            proposed += [(at, span) for span in spans if not any(covered[at][span[0]:span[2]])]
    if proposed:
        scores = model.score(np.array([features(texts[at], span)
                                       for at, span in proposed], float))
        for score, at, span in sorted(((-s, *p) for s, p in zip(scores, proposed)
                                       if s >= threshold)):
            if not any(covered[at][span[0]:span[2]]):
                covered[at][span[0]:span[2]] = b"\1" * (span[2] - span[0])
                taken[at].append(span)
    return [(strict, sorted(spans)) for strict, spans in zip(base, taken)]


def _columns(texts: list[str], model: trees.Trees, threshold: float) -> list:
    found = text_pii(texts, model, threshold)
    counts = [[sum(kind == k for _, kind, _ in base) for base, _ in found]
              for k in range(4)]
    digests = [hashlib.sha256(joined(base, KINDS).encode()).hexdigest()
               for base, _ in found]
    return [*counts, digests, [joined(spans, KINDS) for _, spans in found]]


def find_pii(docs: DataFrame, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Personal data of every document: counts, a digest and all spans.

    One row per row of ``docs``, repeated rows and null ids included. An empty
    or null text has no spans. Counts and ``base_sha256`` cover the strict
    patterns, ``spans`` also lists what the trees chose.
    """
    model, threshold = train()
    return map_texts(docs, partial(_columns, model=model, threshold=threshold),
                     "n_email long, n_ip long, n_card long, n_phone long, "
                     "base_sha256 string, spans string", id_col, text_col)


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents of the corpus."""
    return find_pii(read_table(spark, sf_dir, "documents"))
