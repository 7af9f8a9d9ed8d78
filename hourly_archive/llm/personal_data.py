"""Finding and masking personal data in texts.

Regular expressions propose spans, validators (the Luhn and mod-97 checksums,
digit counts and number ranges) confirm them, and words nearby adjust a score.
A confirmed e-mail address, IP address, payment card or international phone
number stands on its own; the other kinds look like ordinary numbers too and
count only where their score reaches THRESHOLD.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.text_arrays import in_parts

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
ACCOUNTS = {country: re.compile(rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}\b") for country, n in ACCOUNT_LENGTHS.items()}
ACCOUNT_START = re.compile(rf"\b(?:{'|'.join(ACCOUNTS)})[0-9]{{2}}")
SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_octet(number: str) -> bool:
    """Whether a number, with any zeros in front, is at most 255."""
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def luhn(number: str) -> bool:
    """The checksum of payment cards."""
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers.  The country says how long a number is, so capitals
    or numbers that follow it don't matter."""
    done = 0
    for start in (match.start() for match in ACCOUNT_START.finditer(text)):
        number = ACCOUNTS[text[start : start + 2]].match(text, start)
        if start >= done and number and mod97(number[0]):
            done = number.end()
            yield start, done


def social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    name: str
    spans: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: re.Pattern | None = None


def matching(pattern: str, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Finds the spans of a pattern whose text is confirmed."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text) if confirmed(match[0]))


def near(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


#: In the order in which spans are listed, after e-mail addresses.  The look-behind
#: of the first pattern changes no match; it keeps long runs of digits cheap.
KINDS = (
    Kind("ip", matching(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", lambda s: all(map(is_octet, s.split(".")))), 0.6, near("ip|host|server|address|login")),
    Kind("card", matching(r"[0-9](?:[ -]?[0-9])+", lambda s: 16 <= len(d := digits(s)) <= 19 and luhn(d)), 0.7, near("card|visa|mastercard|credit|debit|payment|karte|carte|tarjeta")),
    Kind("phone", matching(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15), 0.6, near("phone|call|tel|mobile|fax|telefon|téléphone|teléfono")),
    Kind("iban", accounts, 0.7, near("iban|bank|account|konto|compte|cuenta")),
    Kind("ssn", matching(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", social_security), 0.3, near("ssn|social security|taxpayer")),
    Kind("short_card", matching(r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])", lambda s: luhn(digits(s))), 0.3, near("card|amex|credit|payment")),
)
ALONE = ("email", "ip", "card", "phone")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of a local part, an @ and a domain with a dot.  The local part is read
    backwards from the @, which takes time in proportion to the text."""
    before = 0
    for match in DOMAIN.finditer(text):
        start = at = match.start()
        while start > before and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            before = match.end()
            yield start, before


def personal_data(text: str) -> list[Span]:
    """All spans by kind, then by start; positions are in code points."""
    found = [Span("email", start, end, 0.9) for start, end in emails(text)] if "@" in text else []
    for kind in KINDS:
        for start, end in kind.spans(text):
            around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            score = kind.score + CONTEXT_WEIGHT * bool(kind.context.search(around))
            if score >= THRESHOLD:
                found.append(Span(kind.name, start, end, score))
    return found


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the one
    that starts first, or else the longest, names the whole."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of each row's text; a null text
    has none."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            spans = [[s._asdict() for s in personal_data(text or "")] for text in batch.column("text").to_pylist()]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows with personal data in `text` replaced by its kind, such as
    [EMAIL].  Other columns and null texts stay as they are."""
    at = docs.columns.index("text")

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [t and masked(t, personal_data(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(changed, docs.schema)
