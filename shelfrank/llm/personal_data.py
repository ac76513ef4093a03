"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds the anchors of every text in one pass: at
signs, plus signs, digits, URL schemes and identifier cues such as ``iban``.
From each anchor a small deterministic parser expands to the boundaries of the
address, number or account and validates it.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits that
pass Luhn) and ``phone`` (international, 9 to 15 digits) are found leftmost and
without overlap within a kind.  ``account`` (an IBAN that passes its check, or a
number right after a cue) and ``login`` (a URL that carries user information)
are added where they don't overlap one of those.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import map_batches, read_table, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("iban", "ssn", "account", "acct", "passport", "social security")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|id))?\.? ?[:#=]? ?((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,19}))(?![A-Za-z0-9])")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    anchors.add_word("@", ("at", 1))
    anchors.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, ("cue", len(form)))
    anchors.make_automaton()
    return anchors


_anchors: list[ahocorasick.Automaton] = []


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _passes_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _small_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all personal data, by start, then kind; code points, end exclusive."""
    if not _anchors:
        _anchors.append(_automaton())
    found: list[tuple[int, str, int]] = []
    more: list[tuple[int, str, int]] = []
    email_free = ip_free = number_free = 0
    for last, (anchor, width) in _anchors[0].iter(text):
        if anchor == "digit":
            if last >= ip_free:
                if m := IP.match(text, last):
                    if all(map(_small_part, m[0].split("."))):
                        found.append((last, "ip", m.end()))
                    ip_free = m.end()
                else:
                    ip_free = DIGITS.match(text, last).end()
            if last >= number_free:
                m = NUMBER.match(text, last)
                number_free = m.end() if m else last + 1
                if m and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
                    found.append((last, "card", m.end()))
        elif anchor == "at":
            start = last
            while start > email_free and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                found.append((start, "email", m.end()))
                email_free = m.end()
        elif anchor == "plus":
            if (m := PHONE.match(text, last)) and 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((last, "phone", m.end()))
        elif anchor == "scheme":
            if m := LOGIN.match(text, last + 1):
                more.append((last + 1 - width, "login", m.end()))
        elif (begin := last + 1 - width) == 0 or not text[begin - 1].isalnum():
            if (m := ACCOUNT.match(text, last + 1)) and (m[1][0].isdigit() or _passes_iban(m[1])):
                more.append((m.start(1), "account", m.end(1)))
    for span in more:
        if all(span[2] <= s or e <= span[0] for s, _, e in found):
            found.append(span)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


SPANS_TYPE = "spans array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of every document, ``spans`` empty where nothing is found.

    A null text counts as empty; repeated ids and null ids keep one row each;
    other columns are ignored.
    """

    def scan(batch) -> dict:
        texts = batch.column("text").to_pylist()
        return {
            id_col: batch.column("id"),
            "spans": [[{"kind": k, "start": s, "end": e, "value": t[s:e]} for s, k, e in find_spans(t)] for t in texts],
        }

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(texts_of(docs, id_col, text_col), f"`{id_col}` {id_type}, {SPANS_TYPE}", scan)


def span_digest(spans: str, kinds: tuple[str, ...] | None = None):
    """The spans as ``kind:start:end``, comma-joined; only those of ``kinds`` if given."""
    column = F.col(spans)
    if kinds:
        column = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_digest("spans", BASE_KINDS), 256).alias("base_sha256"),
        span_digest("spans").alias("spans"),
    )
