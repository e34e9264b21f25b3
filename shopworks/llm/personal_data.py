"""Personal data in texts, plain and in disguise.

Email addresses, IP addresses, card and phone numbers are found as written.  Then look-alike characters,
spelled digits and disguised "at" and "dot" are rewritten while keeping track of where each character
came from; what is found only in the rewritten text is reported at its place in the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, so no later start in the run is tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
#: Characters whose compatibility form is one ASCII character: full-width, mathematical, circled and so on.
LOOKALIKES = {
    chr(i): form for i in range(0x100, 0x20000) if len(form := unicodedata.normalize("NFKC", chr(i))) == 1 and "!" <= form <= "~"
}
LOOKALIKES |= {chr(i): str(unicodedata.decimal(chr(i))) for i in range(0x100, 0x20000) if chr(i).isdecimal()}
#: Cyrillic, Greek and Armenian letters that look like Latin ones.
LOOKALIKES |= dict(zip("аеорсухіјѕһԁԛԝӏАВЕКМНОРСТУХІЈЅԚԜ", "aeopcyxijshdqwlABEKMHOPCTYXIJSQW"))
LOOKALIKES |= dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧհոսօ", "aiknopuABEZHIKMNOPTYXhnuo"))
#: Invisible characters that may stand within a word.
HIDDEN = "[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]"
TO_LATIN = str.maketrans(LOOKALIKES)

#: Words that follow "dot" in sentences and end no domain.
NO_ENDING = "an|and|are|but|for|from|he|if|of|on|or|that|the|then|this|was|we|when|where|which|with"
#: Words that "at" joins to the name of a site rather than to a mailbox.
NO_MAILBOX = frozenset("available are directory found here hosted is it live located look me more online out page read see shop site sold us visit website".split())

_DIGIT = "|".join(DIGIT_WORDS)
# White space is taken from the beginning of a run, whatever its length, so no run is read twice.
_OPEN, _CLOSE = r"(?<!\s)\s*+[\[({<]\s*+", r"\s*+[\])}>]\s*+"
_DOT = rf"(?:{_OPEN}dot{_CLOSE}(?=[a-z0-9])|(?<=[a-z0-9])\s++dot\s++(?!(?:{NO_ENDING})\b)(?=[a-z0-9]))"
_SITE = r"(?:[a-z0-9-]{1,63}\.){1,5}(?-i:[a-z]{2,24}|[A-Z]{2,24})\b"
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<!\s)\s++at\s++(?=(?:[a-z0-9-]{{1,63}}\.){{0,3}}[a-z0-9-]{{1,63}}{_DOT}(?:[a-z0-9-]{{1,63}}(?:{_DOT}|\.)){{0,3}}[a-z]{{2,63}}\b))"
    rf"|(?P<site>(?<![ \t])[ \t]++at[ \t]++(?={_SITE}))|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s++(?=[0-9]|(?:{_DIGIT})\b))|(?P<digit>\b(?:{_DIGIT})\b)|(?P<hidden>{HIDDEN}+)",
    re.IGNORECASE,
)
#: Signs of a disguise in lower-cased text: a bare "dot", "at" before a domain, a bracketed word, or two digits in a row
#: of which the first is spelled.
BARE = re.compile(r"dot\s")
AT_SITE = re.compile(r"at[ \t]+[a-z0-9-]{1,63}\.[a-z0-9]")
BRACKETED = re.compile(r"[\[({<]\s*+(?:at|@|dot)\s*+[\])}>]")
INVISIBLE = re.compile(HIDDEN)
SPELLED = re.compile(rf"(?:{_DIGIT})[^a-z0-9]{{1,3}}(?:{_DIGIT}|[0-9])")


def _is_byte(digits: str) -> bool:
    """Whether a run of digits, with any number of leading zeros, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _passes_luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers as written: (kind, start, end) by kind and start."""
    found = [("email", *x) for x in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_byte(x) for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its segments: (start there, start and end here, rewritten)."""
    try:
        plain = text
        text.encode("latin-1")  # has none of the look-alikes
    except UnicodeEncodeError:
        plain = text.translate(TO_LATIN)  # one character for one
    lower = plain.lower()
    disguised = BARE.search(lower) or AT_SITE.search(lower) or BRACKETED.search(lower) or SPELLED.search(lower) or INVISIBLE.search(lower)
    parts, segments, done, length = [], [], 0, 0
    for m in DISGUISE.finditer(plain) if disguised else ():
        if m.lastgroup == "site" and lower[max(m.start() - 20, 0) : m.start()].split(" ")[-1] in NO_MAILBOX:
            continue
        new = DIGIT_WORDS[m[0].lower()] if m.lastgroup == "digit" else {"dot": ".", "plus": "+", "hidden": ""}.get(m.lastgroup, "@")
        segments += [(length, done, m.start(), False), (length + m.start() - done, m.start(), m.end(), True)]
        parts += [plain[done : m.start()], new]
        length += m.start() - done + len(new)
        done = m.end()
    return "".join([*parts, plain[done:]]), [*segments, (length, done, len(text), False)]


def find_disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that only the undisguised text shows whole, at their place in ``text``."""
    plain, segments = undisguise(text)
    if plain == text:
        return []
    starts, found = [x[0] for x in segments], []

    def source(at: int, last: bool) -> int:
        there, start, end, rewritten = segments[bisect_right(starts, at) - 1]
        return (end if last else start) if rewritten else start + at - there + last

    for kind, start, end in find_identifiers(plain):
        here = source(start, False), source(end - 1, True)
        if text[slice(*here)] != plain[start:end] and not any(k == kind and s <= here[0] and here[1] <= e for k, s, e in known):
            found.append((kind, *here))
    return found


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Returns ``doc_id``, the number of plain identifiers of each kind, ``base_sha256`` (digest of the plain
    spans) and ``spans`` (plain and disguised ones as ``kind:start:end``, in characters, end exclusive).
    NULL texts count as empty and have no spans; repeated rows and NULL ids stay as they are; texts of any
    length are read to their end; an empty table gives an empty result.
    """
    import pyarrow as pa

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = find_identifiers(text)
                count = [sum(x[0] == k for x in base) for k in KINDS]
                rows.append((*count, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + find_disguised(text, base))))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < len(KINDS) else pa.string()) for i in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return mark_personal_data(read_table(spark, root, "documents"))
