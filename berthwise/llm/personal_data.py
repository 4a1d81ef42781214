"""Find and mask personal data by expanding short anchors.

An Aho-Corasick automaton finds every anchor of a text in one pass: at-signs,
plus signs, URI schemes, digits and words that announce an account number.  A
deterministic parser per kind then walks left and right from the anchor to the
boundaries of the value and validates it, so text without anchors is never
parsed.

Kinds found:

``email``    local part, at-sign, host with at least one dot
``ip``       four dotted numbers up to 255
``card``     16 to 19 digits that pass the Luhn check, single blanks or hyphens between
``phone``    plus sign, then 8 to 15 digits with blanks, dots, hyphens or brackets between
``account``  an IBAN with valid check digits after a cue such as "iban" or "account"
``uri``      a URI that identifies a person: mailto, tel or sip, or one with user information

Spans are code point offsets, end exclusive.  Within a kind they do not
overlap and the leftmost wins; a candidate that fails its validation is
dropped whole.  A null text is treated as empty; repeated rows each get their
own result.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm.arrow_tasks import map_batches

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("account", "uri")

_SCHEMES = ("mailto:", "tel:", "sip:", "sips:", "http://", "https://", "ftp://", "ssh://")
_ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\W{0,3}(?:no|nr|number)?[\s:.#]{0,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})", re.IGNORECASE)
_URI_REST = re.compile(r"[^\s<>\"']+")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for scheme in _SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in _ACCOUNT_CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def _fold(text: str) -> str:
    """``text`` in lower case with every offset unchanged."""
    folded = text.lower()
    return folded if len(folded) == len(text) else text.translate(_LOWER)


_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def valid_iban(value: str) -> bool:
    compact = value.replace(" ", "").upper()
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _email(text: str, at: int, free_from: int) -> tuple[int, int] | None:
    start = at
    while start > free_from and text[start - 1] in _LOCAL_CHARS:
        start -= 1
    host = _HOST.match(text, at + 1) if start < at else None
    return (start, host.end()) if host else None


def _account(text: str, cue_end: int) -> tuple[int, int] | None:
    found = _IBAN.match(text, cue_end)
    if not found:
        return None
    value, start = found[1], found.start(1)
    while len(value) >= 15:  # the number ends where its check digits hold
        if valid_iban(value):
            return start, start + len(value)
        value = value[:-1].rstrip()
    return None


def _uri(text: str, start: int, scheme_end: int) -> tuple[int, int] | None:
    if text[scheme_end - 2 : scheme_end] == "//":
        slash = text.find("/", scheme_end)
        if text.find("@", scheme_end, slash if slash >= 0 else len(text)) < 0:
            return None
    rest = _URI_REST.match(text, scheme_end)
    if not rest:
        return None
    value = rest[0].rstrip(".,;:!?)")
    if text[scheme_end - 2 : scheme_end] == "//" and "@" not in value.split("/", 1)[0]:
        return None
    return (start, scheme_end + len(value)) if value else None


def find_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Spans of every kind in ``text``, in rising order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in (*KINDS, *ADDED_KINDS)}
    if not text:
        return spans
    free = dict.fromkeys(spans, 0)  # where the next value of a kind may start
    folded = _fold(text)

    for last, (anchor, length) in _anchors().iter(folded):
        start = last - length + 1
        if anchor == "digit":
            if start >= free["ip"]:
                if dotted := _DOTTED.match(text, start):
                    free["ip"] = dotted.end()
                    if all(_at_most_255(part) for part in dotted[0].split(".")):
                        spans["ip"].append(dotted.span())
                else:
                    # no later digit of this run can start a match either
                    free["ip"] = _end_of_digits(text, start)
            if start >= free["card"]:
                run = _DIGIT_RUN.match(text, start)
                free["card"] = run.end() if run else start + 1
                if run:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        spans["card"].append(run.span())
        elif anchor == "at":
            if start >= free["email"] and (span := _email(text, start, free["email"])):
                spans["email"].append(span)
                free["email"] = span[1]
        elif anchor == "plus":
            if start >= free["phone"] and (number := _PHONE.match(text, start)):
                free["phone"] = number.end()
                if 8 <= sum(map(str.isdigit, number[0])) <= 15:
                    spans["phone"].append(number.span())
        elif anchor == "cue":
            if start >= free["account"] and (span := _account(text, last + 1)):
                spans["account"].append(span)
                free["account"] = span[1]
        elif start >= free["uri"] and not text[start - 1 : start].isalnum() and (span := _uri(text, start, last + 1)):
            spans["uri"].append(span)
            free["uri"] = span[1]
    return spans


def _end_of_digits(text: str, start: int) -> int:
    end = start + 1
    while end < len(text) and "0" <= text[end] <= "9":
        end += 1
    return end


def mask(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets.

    Where spans of different kinds overlap, the union is replaced by the kind
    of the span that starts first.
    """
    found = sorted((a, -b, kind) for kind, spans in find_spans(text).items() for a, b in spans)
    parts, done = [], 0
    for start, end, kind in found:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]]) if found else text


def _join(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans[kind])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and spans of personal data for each row of (doc_id, text)."""

    def find(batch: pa.RecordBatch) -> dict[str, list]:
        found = [find_spans(text) for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            **{f"n_{kind}": [len(spans[kind]) for spans in found] for kind in KINDS},
            "base_sha256": [hashlib.sha256(_join(spans, KINDS).encode()).hexdigest() for spans in found],
            "spans": [_join(spans, (*KINDS, *ADDED_KINDS)) for spans in found],
        }

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(
        documents.select("doc_id", "text"), find, f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked.

    ``n_chars``, where present, is the length of the masked text.
    """
    columns = documents.columns

    def replace(batch: pa.RecordBatch) -> dict[str, list]:
        kept = {name: batch[name] for name in columns}
        return kept | {"text": [mask(text) for text in batch["text"].to_pylist()]}

    masked = map_batches(documents, replace, documents.schema)
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in columns else masked
