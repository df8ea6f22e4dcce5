"""Replace personal data by pseudonyms of the same format.

Each value that passes its check (a card number's check digit, a date of the
calendar, ...) is numbered within its format, the number is permuted by a keyed
Feistel network, and the result is written in the same format. Equal values get
equal pseudonyms, so they stay linked across documents; the key undoes it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from trama.llm.arrow_text import text_slices

ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below size.

    The network permutes a power of four; results beyond size go round again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            mixed = hashlib.blake2b(right.to_bytes((half + 7) // 8, "big"), key=key, person=kind.encode()[:14] + bytes([k]),
                                    digest_size=min(64, (half + 7) // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn check digit that follows these digits."""
    doubled = (int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def fill(form: str, digits: str) -> str:
    """Put digits in place of those of a written form."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), form)


def card(form: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", form)
    if not 13 <= len(digits) <= 19 or digits[-1] != check_digit(digits[:-1]):
        return None
    # The first digit (the kind of issuer) stays.
    n = len(digits) - 2
    body = digits[0] + str(permute(int(digits[1:-1]), 10**n, key, f"card{n}")).zfill(n)
    return fill(form, body + check_digit(body))


#: Country codes of one and two digits; all others have three.
SHORT_CODES = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def phone(form: str, key: bytes) -> str:
    """Numbers with a country code keep it; those without one are North American."""
    digits = re.sub(r"[^0-9]", "", form)
    if form[0] == "+" and (digits[0] != "1" or len(digits) != 11):
        return foreign_phone(form, key)
    head, digits = digits[:-10], digits[-10:]
    if digits[0] < "2" or digits[3] < "2":
        # No area code or exchange begins so. Such numbers change among themselves.
        while True:
            digits = str(permute(int(digits), 10**10, key, "phone-other")).zfill(10)
            if digits[0] < "2" or digits[3] < "2":
                return fill(form, head + digits)
    number = ((int(digits[0]) - 2) * 8 + int(digits[3]) - 2) * 10**8 + int(digits[1:3] + digits[4:])
    first, rest = divmod(permute(number, 64 * 10**8, key, "phone"), 10**8)
    rest = str(rest).zfill(8)
    return fill(form, f"{head}{first // 8 + 2}{rest[:2]}{first % 8 + 2}{rest[2:]}")


def foreign_phone(form: str, key: bytes) -> str:
    # A zero in brackets is dialled within the country only and isn't part of the number.
    before, zero, after = form.partition("(0)")
    digits = re.sub(r"[^0-9]", "", before + after)
    short = SHORT_CODES.match(digits)
    code = short[0] if short else digits[:3]
    n = len(digits) - len(code)
    digits = code + str(permute(int(digits[len(code):]), 10**n, key, f"phone{code}-{n}")).zfill(n)
    cut = len(re.sub(r"[^0-9]", "", before))
    return fill(before, digits[:cut]) + zero + fill(after, digits[cut:])


def network_address(form: str, key: bytes) -> str | None:
    parts = [int(p) for p in form.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address").to_bytes(4, "big")))


def date(form: str, key: bytes) -> str | None:
    """Dates of 1900 to 2099, as year-month-day, day-month-year or, where only that fits, month-day-year."""
    a, b, c = (int(p) for p in re.split(r"[-./]", form))
    first = dt.date(1900, 1, 1).toordinal()
    days = dt.date(2100, 1, 1).toordinal() - first
    year_first = len(re.match(r"[0-9]+", form)[0]) == 4

    def read(year: int, month: int, day: int) -> int | None:
        try:
            n = dt.date(year, month, day).toordinal() - first
        except ValueError:
            return None
        return n if 0 <= n < days else None

    day_first = not year_first and read(c, b, a) is not None
    number = read(a, b, c) if year_first else read(c, b, a) if day_first else read(c, a, b)
    if number is None:
        return None
    while True:
        number = permute(number, days, key, "date")
        new = dt.date.fromordinal(first + number)
        if year_first or day_first or new.day > 12:  # else it would read as another date
            break
    order = "%Y%m%d" if year_first else "%d%m%Y" if day_first else "%m%d%Y"
    return fill(re.sub(r"[0-9]+", lambda m: "0" * max(2, len(m[0])), form), new.strftime(order))


def mail(form: str, key: bytes) -> str:
    """The letters and digits before the @ change among their kind."""
    name, _, host = form.partition("@")
    kinds = [("0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
             if c.isalnum() else c for c in name]
    size = value = 0
    for c, kind in zip(name, kinds, strict=True):
        size, value = (size or 1) * len(kind), value * len(kind) + kind.index(c)
    value, out = permute(value, size, key, f"mail{len(name)}") if size > 1 else value, []
    for kind in reversed(kinds):
        value, at = divmod(value, len(kind))
        out.append(kind[at])
    return "".join(reversed(out)) + "@" + host


ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4})(?![0-9]|[./-][0-9])"
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mail),
    "card": (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])", card),
    # North American, or 8 to 15 digits after a plus sign, up to a date or network address that follows
    "phone": (r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
              rf"|(?<![0-9+])\+[1-9](?:(?! (?:{ADDRESS}|{DATE}))[ .()/-]{{0,3}}[0-9]){{7,14}}(?![0-9])", phone),
    "address": (ADDRESS, network_address),
    "date": (DATE, date),
}
HINT = re.compile(r"[0-9]|@")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """docs with pseudonyms in text, and n_mail, n_card, n_phone, n_address and n_date: how many were put in.

    Values that fail their check stay, as does all else. A null text stays
    null. docs holds doc_id and text; other columns of these names are replaced.
    """
    docs = docs.drop(*(f"n_{kind}" for kind in KINDS))
    names = docs.columns
    secret = hashlib.sha256(key.encode()).digest()
    patterns = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renamed = {kind: lru_cache(100_000)(lambda form, f=f: f(form, secret)) for kind, (_, f) in KINDS.items()}

        def change(text: str | None) -> tuple[str | None, list[int]]:
            counts = [0] * len(KINDS)
            if text and HINT.search(text):
                # All are found in the text as it was, so no pseudonym is taken for a value.
                found = {}
                for k, (kind, pattern) in enumerate(patterns.items()):
                    if kind != "mail" or "@" in text:
                        for m in pattern.finditer(text):
                            new = renamed[kind](m[0])
                            if new is not None and all(m.end() <= a or b <= m.start() for a, (b, *_) in found.items()):
                                found[m.start()] = m.end(), new
                                counts[k] += 1
                at, out = 0, []
                for start, (end, new) in sorted(found.items()):
                    out += text[at:start], new
                    at = end
                text = "".join(out) + text[at:]
            return text, counts

        for batch in batches:
            for part in text_slices(batch):
                changed = [change(t) for t in part.rows["text"].to_pylist()]
                columns = [pa.array([t for t, _ in changed], pa.string()) if c == "text" else part.rows[c] for c in names]
                counts = [pa.array([n[k] for _, n in changed], pa.int64()) for k in range(len(KINDS))]
                yield pa.record_batch(columns + counts, [*names, *(f"n_{kind}" for kind in KINDS)])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"n_{kind} long" for kind in KINDS]
    return docs.mapInArrow(run, ", ".join(fields))
