"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers, also
where they are disguised.

Plain identifiers are found in the text as it stands. Disguised ones are found in a normalised copy
of it: a chain of rewriting rules turns look-alike letters, invisible characters, spelled digits and
"at"/"dot" into plain characters and records which source characters each output came from, so a
find in the copy maps back to exact positions in the source. Plain finds always stay; a disguised
one is added where it meets none of the same kind.

Positions are code points, the end exclusive. Null and empty texts have no finds. Texts of any length
are read whole, in time proportional to their length; repeated rows give equal results.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin at the start of a run of digits, which saves trying each digit in turn.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Each @ with the longest run of address characters before it and a dotted domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > done and LOCAL.match(text, start - 1):
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def find_plain(text: str) -> dict[str, list[Span]]:
    """The undisguised identifiers of each kind, leftmost first and without overlaps. A candidate
    that fails its check (address parts, checksum, number of digits) is dropped, not shortened."""
    found = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    for m in IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found["phone"].append(m.span())
    return found


# Cyrillic and Greek letters that look like Latin ones, each above its look-alike. Full-width and
# other styled forms need no table: Unicode names their plain form.
LOOKALIKES = str.maketrans(
    "асеорхуіјѕһԁԛԝАВЕКМНОРСТХУІЈЅοανρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aceopxyijshdqwABEKMHOPCTXYIJSoavpikABEZHIKMNOPTYX")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|[0-9])"
INVISIBLE = "­​‌‍⁠﻿"
DASHES = "‐‑‒–—−"


def _plain_character(m: re.Match) -> str:
    c = m[0]
    if c in INVISIBLE:
        return ""
    if c in DASHES:
        return "-"
    c = unicodedata.normalize("NFKC", c).translate(LOOKALIKES)
    return c if len(c) == 1 and c.isascii() else m[0]


def _digit_run(m: re.Match) -> str:
    """Spelled digits in a row become a number; the plus sign may be spelled too."""
    parts = re.findall(rf"plus|{_DIGIT}", m[0].lower())
    return "".join("+" if p == "plus" else DIGIT_WORDS.get(p, p) for p in parts)


#: Words that an ordinary "at" follows even behind a word such as "ask", as in "contact us at example.com".
BEFORE_AT = frozenset(
    "a again all and anyone are available back be been book buy check contact customers details download email find found "
    "free go had has have her here him hosted is it join live located look looked looking looks mail me more now off online "
    "or order out page people questions read register see shop sign site so sold someone start store that them there these "
    "this tickets today up us visit was website were work worked working works you".split())
#: What comes right before a name that is to be written to.
ASKED = re.compile(r"\b(?:ask|contact|e-?mail|mail|message|reach|write(?: to)?|address(?: is)?)[ :]{1,3}$", re.IGNORECASE)
#: Names that are hardly a word: jane.doe, jane_doe, jane42.
NAME_LIKE = re.compile(r"[A-Za-z]+[._+][A-Za-z]{2,}[A-Za-z0-9._+-]*|[A-Za-z]{3,}[0-9]+")


def _bare_at(m: re.Match) -> str:
    """An @ before a spelled-out domain. Before a plain one, as in "details at example.com", only if the
    word in front looks like an address's name or the text asks to write to it."""
    if not m["plain"]:
        return "@"
    start = m.start()
    while start and LOCAL.match(m.string, start - 1):
        start -= 1
    name = m.string[start:m.start()]
    asked = name.lower() not in BEFORE_AT and ASKED.search(m.string[max(start - 16, 0):start])
    return "@" if asked or NAME_LIKE.fullmatch(name) else m[0]


_WORD_DOT = r"\s{1,3}(?:dot|punkt|punto|point)\s{1,3}"
_BOXED_DOT = r"\s{0,3}[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s{0,3}"
_SPELLED_DOT = f"(?:{_WORD_DOT}|{_BOXED_DOT})"
#: The transducers, applied in this order: a pattern and what each of its matches turns into.
RULES = (
    (re.compile(r"[^\x00-\x7fÀ-ɏ]"), _plain_character),
    (re.compile(rf"(?:\bplus[ -]?)?\b{_DIGIT}(?:[ .-]{{0,2}}\b{_DIGIT}\b){{3,}}", re.IGNORECASE), _digit_run),
    (re.compile(r"\s{0,3}[(\[{<]\s?(?:at|@)\s?[)\]}>]\s{0,3}", re.IGNORECASE), lambda m: "@"),
    # A bare "at" is an ordinary word unless a spelled-out or real domain follows it. The last part of a real
    # one is in one case, unlike a sentence that begins right after a full stop.
    (re.compile(rf"(?<=[A-Za-z0-9])\s{{1,3}}at\s{{1,3}}(?=[A-Za-z0-9-]+(?:(?:{_SPELLED_DOT}|\.)[A-Za-z0-9-]+)*?"
                rf"(?:{_SPELLED_DOT}[A-Za-z0-9-]+|(?P<plain>\.(?-i:[a-z]{{2,}}|[A-Z]{{2,}})\b)))", re.IGNORECASE), _bare_at),
    (re.compile(_BOXED_DOT, re.IGNORECASE), lambda m: "."),
    (re.compile(rf"(?<=[A-Za-z0-9]){_WORD_DOT}(?=[A-Za-z0-9])", re.IGNORECASE), lambda m: "."),
)


class Normalised:
    """A text after the rules, and the way back from its positions to the source's."""

    def __init__(self, source: str):
        self.text, self.layers = source, []
        for pattern, write in RULES:
            self._apply(pattern, write)

    def _apply(self, pattern: re.Pattern, write) -> None:
        out, size, end = [], 0, 0
        edits: list[tuple[int, int, int, int]] = []  # output start and end, source start and end
        for m in pattern.finditer(self.text):
            new = write(m)
            if new != m[0]:
                out += self.text[end:m.start()], new
                size += m.start() - end
                edits.append((size, size + len(new), *m.span()))
                size, end = size + len(new), m.end()
        if edits:
            self.text = "".join([*out, self.text[end:]])
            self.layers.append(([e[0] for e in edits], edits))

    def source_span(self, start: int, end: int) -> Span:
        """The source characters behind text[start:end]; a character written by a rule stands for
        all the characters that the rule read."""
        for starts, edits in reversed(self.layers):
            first, last = self._edit(starts, edits, start), self._edit(starts, edits, end - 1)
            start = first[2] if first[0] <= start < first[1] else start - first[1] + first[3]
            end = last[3] if last[0] <= end - 1 < last[1] else end - last[1] + last[3]
        return start, end

    @staticmethod
    def _edit(starts, edits, at) -> tuple[int, int, int, int]:
        i = bisect_right(starts, at) - 1
        while i > 0 and edits[i][0] == edits[i][1] == at and edits[i - 1][1] > at:
            i -= 1
        return edits[i] if i >= 0 else (0, 0, 0, 0)


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only the normalised text shows, as source positions."""
    copy = Normalised(text)
    if not copy.layers:
        return {}
    added = {}
    for kind, spans in find_plain(copy.text).items():
        taken = sorted(plain[kind])
        starts = [s for s, _ in taken]
        for start, end in (copy.source_span(*span) for span in spans):
            i = bisect_right(starts, end - 1) - 1
            if i < 0 or taken[i][1] <= start:
                added.setdefault(kind, []).append((start, end))
    return added


def _joined(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(found.get(kind, ())))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, the number of plain finds of each kind (`n_email`, `n_ip`,
    `n_card`, `n_phone`), `plain_spans`, all `spans` with the disguised ones, both as
    `kind:start:end` joined by commas, and `n_disguised`."""
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain = find_plain(text)
                more = find_disguised(text, plain)
                both = {k: plain[k] + more.get(k, []) for k in KINDS}
                rows.append((*(len(plain[k]) for k in KINDS), _joined(plain), _joined(both), sum(map(len, more.values()))))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "plain_spans", "spans", "n_disguised"])
            out.insert(0, "id", batch["id"])
            yield out

    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        search, f"id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, plain_spans string, "
                "spans string, n_disguised bigint")
    return found.withColumnRenamed("id", id_col)
