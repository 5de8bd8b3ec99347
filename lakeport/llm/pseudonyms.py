"""Replace personal data in texts by pseudonyms of the same format.

Card and account numbers, phone numbers, dates, network and mail addresses and
keys are found by pattern and then validated, by check digit or by calendar.
Each is permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date.  The same value always
gets the same pseudonym, so mentions stay linked across documents, and without
the key none can be turned back.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeport.llm.text_arrays import buffers, map_text, per_text

KEY_SETTING = "lakeport.pseudonym.key"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Kinds in the order in which they are looked for, with their patterns; a number doesn't begin or end inside a longer one,
#: and a name doesn't begin inside one, so that a long run of letters is read once.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:(?:token|password|passwd|secret|api[_-]?key)\s*[=:]\s*[\"']?)(?P<secret_value>[A-Za-z0-9_+/-]{12,})",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![./-]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\d)",
}
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


def permute(x: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network over two halves, walked until it is back in range."""
    a = isqrt(size - 1) + 1 if size > 1 else 1
    b = -(-size // a)
    while True:
        left, right = divmod(x, b)
        for i in range(ROUNDS):
            digest = hashlib.blake2b(f"{tweak}:{size}:{i}:{left if i % 2 else right}".encode(), key=key, digest_size=64).digest()
            if i % 2:
                right = (right + int.from_bytes(digest)) % b
            else:
                left = (left + int.from_bytes(digest)) % a
        x = left * b + right
        if x < size:
            return x


def permute_text(value: str, key: bytes, tweak: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """`value` with its digits and ASCII letters permuted together, each staying a digit or a letter of its case.

    If `valid` holds for the value it also does for the result, and the values
    for which it holds are permuted among themselves.
    """
    radix = [10 if "0" <= c <= "9" else 26 if c.isascii() and c.isalpha() else 1 for c in value]
    size = 1
    for r in radix:
        size *= r
    while True:
        x = 0
        for c, r in zip(value, radix, strict=True):
            x = x * r + (int(c) if r == 10 else ord(c.lower()) - 97 if r == 26 else 0)
        x, out = permute(x, size, key, tweak), []
        for c, r in zip(reversed(value), reversed(radix), strict=True):
            x, digit = divmod(x, r)
            out.append(str(digit) if r == 10 else chr(digit + (65 if c.isupper() else 97)) if r == 26 else c)
        value = "".join(reversed(out))
        if valid(value):
            return value


def check_digit(digits: str) -> int:
    """The Luhn digit that follows `digits`."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def refill(form: str, digits: str) -> str:
    """`form` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if digits[0] not in "23456" or int(digits[-1]) != check_digit(digits[:-1]):
        return None
    body = digits[0] + permute_text(digits[1:-1], key, "card" + digits[0])
    return refill(value, body + str(check_digit(body)))


def day(value: str, key: bytes) -> str | None:
    year_first = value[4] == "-"
    parts = [int(x) for x in re.split(r"\D", value)]
    year, rest = (parts[0], parts[1:]) if year_first else (parts[2], parts[:2])
    # Day and month are told apart only where one is above 12; a valid date in either order counts.
    month_first = year_first or rest[1] > 12
    month, of_month = rest if month_first else rest[::-1]
    try:
        at = date(year, month, of_month).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at <= LAST_DAY - FIRST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(at, LAST_DAY - FIRST_DAY + 1, key, "date"))
    return refill(value, new.strftime("%Y%m%d" if year_first else "%m%d%Y" if month_first else "%d%m%Y"))


def iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    number = lambda x: int("".join(str(int(c, 36)) for c in x))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_text(plain[4:], key, "iban" + plain[:2])
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in value)


def ip(value: str, key: bytes) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
    return ".".join(str(x) for x in new.to_bytes(4))


def ssn(value: str, key: bytes) -> str | None:
    real = lambda x: x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000"
    return permute_text(value, key, "ssn", real) if real(value) else None


def phone(value: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
    return country + permute_text(value[len(country) :], key, "phone" + country)


def email(value: str, key: bytes) -> str | None:
    name, _, top = value.rpartition(".")
    return f"{permute_text(name.lower(), key, 'email')}.{top}"


def secret(value: str, key: bytes) -> str | None:
    if re.fullmatch("[0-9a-f]+", value):
        return f"{permute(int(value, 16), 16 ** len(value), key, 'hex'):0{len(value)}x}"
    return permute_text(value, key, "secret")


PSEUDONYM = {"email": email, "secret": secret, "iban": iban, "ip": ip, "date": day, "ssn": ssn, "card": card, "phone": phone}


@lru_cache(100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The value's pseudonym, or None if it isn't a valid value of this kind."""
    return PSEUDONYM[kind](value, key)


def readings(kind: str, value: str) -> list[str]:
    """`value` with and without the numbers or words that follow it, the likeliest first.

    Only a card or account number can run into what follows.  Most cards have 16
    digits, some 15.  Without what follows, a card's groups have three digits or
    more, so that columns of small numbers aren't cards.
    """
    starts = [value[: m.start()] for m in re.finditer("[ -]", value)][::-1] if kind in ("card", "iban") else []
    if kind != "card":
        return [value, *starts]
    digits = lambda x: len(re.sub(r"\D", "", x))
    cards = [x for x in starts if digits(x) >= 13 and min(map(len, re.split("[ -]", x))) >= 3]
    return sorted([value, *cards], key=lambda x: digits(x) != (15 if value[:2] in ("34", "37") else 16))


def replace_all(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with all personal data replaced, and the kinds found, in order."""
    out, kinds, done, at = [], [], 0, 0
    while m := FIND.search(text, at):
        kind = m.lastgroup if m.lastgroup != "secret_value" else "secret"
        group = "secret_value" if kind == "secret" else kind
        start = m.start(group)
        value = next((x for x in readings(kind, m[group]) if pseudonym(kind, x, key)), None)
        if value is None:
            # Not valid as this kind, but its place may hold one of a later kind.
            later = [(k, n[0]) for k in list(PATTERNS)[list(PATTERNS).index(kind) + 1 :] if (n := re.compile(PATTERNS[k]).match(text, start))]
            kind, value = next(((k, x) for k, y in later for x in readings(k, y) if pseudonym(k, x, key)), (kind, None))
        if value is None:
            at = m.start() + 1
            continue
        new = pseudonym(kind, value, key)
        out += [text[done:start], new]
        done = at = start + len(value)
        kinds.append(kind)
    return "".join([*out, text[done:]]), kinds


def session_key(spark: SparkSession) -> bytes:
    """The secret in the session's `lakeport.pseudonym.key`; where none is set, one that lasts for this call."""
    text = spark.conf.get(KEY_SETTING, None)
    return hashlib.blake2b(text.encode(), digest_size=32).digest() if text else secrets.token_bytes(32)


def replace_personal_data(df: DataFrame, key: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`text` with pseudonyms and `pii`, the kinds found in order, beside the columns `keep` (by default all).

    Whole texts are read.  Null stays null and empty stays empty, with no
    kinds.  Equal values get equal pseudonyms in all rows, repeated ones
    included, as long as `key` (up to 64 bytes) is the same.  A column of df
    named `pii` is replaced.
    """
    byte = np.arange(256)
    digit, mark = (byte >= 0x30) & (byte <= 0x39), np.isin(byte, list(b"@=:"))

    def compute(column: pa.Array) -> list:
        data, at = buffers(column)
        # Only texts with a mail address's or a key's mark, or with enough digits, can hold any.
        maybe = np.flatnonzero((per_text(mark[data], at) > 0) | (per_text(digit[data], at) >= 4))
        texts, kinds = {}, {}
        for i in maybe.tolist():
            new, found = replace_all(column[i].as_py(), key)
            if found:
                texts[i], kinds[i] = new, found
        if not texts:
            return [column, [[]] * len(column)]
        changed = np.zeros(len(column), bool)
        changed[list(texts)] = True
        new = pa.array([texts[i] for i in sorted(texts)], column.type)
        return [pa.compute.replace_with_mask(column, pa.array(changed), new), [kinds.get(i, []) for i in range(len(column))]]

    fields = [T.StructField(text, T.StringType()), T.StructField("pii", T.ArrayType(T.StringType()))]
    names = df.columns if keep is None else keep
    out = map_text(df, text, compute, fields, names)
    return out.select(*[f"`{c}`" for c in names if c.lower() != "pii"], "pii")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with personal data replaced, and what was found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(documents, session_key(spark), keep=["doc_id", "text"])
