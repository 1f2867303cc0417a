"""Format-preserving pseudonyms for personal data in texts.

Values that pass their format's own test are replaced by others of the same format:
cards keep a valid check digit, dates stay dates, addresses stay addresses. A keyed
Feistel network permutes all values of a format, so equal values get equal pseudonyms in all
documents, different values stay different, and the key undoes the change.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73049  # to 2099-12-31
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = (DIGITS, LOWER, LOWER.upper())
HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")

# Characters of an account number (IBAN) by country.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def account_pattern() -> str:
    """Numbers of their country's length; those of other countries end where the text allows."""
    known = "|".join(ACCOUNT_SIZES.values()).replace(" ", "|")
    sized = [f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[a-z0-9]{{4}}){{{size // 4 - 1}}}"
             + (f" ?[a-z0-9]{{{size % 4}}}" if size % 4 else "")
             for size, countries in ACCOUNT_SIZES.items()]
    other = f"(?!{known})[a-z]{{2}}[0-9]{{2}}(?: ?[a-z0-9]{{4}}){{2,7}}(?: ?[a-z0-9]{{1,3}})?"
    return f"(?=[a-z]{{2}}[0-9]{{2}})(?:{'|'.join([*sized, other])})"


SECRET_LABEL = r"(?:api[_-]?key|secret|token|passw(?:or)?d|pwd)"
LIKELY = re.compile(rf"[0-9@]|{SECRET_LABEL}", re.I)
PERSONAL = re.compile(
    r"(?<![\w.+%-])(?P<email>[\w.+%-]++@[a-z0-9-]+(?:\.[a-z0-9-]+)+)"
    rf"|(?<![a-z])(?P<label>{SECRET_LABEL}\w*[\"']?\s*[=:]\s*[\"']?)"
    r"(?P<secret>[a-z0-9_/+-]{12,})"
    r"|(?<![\w.])(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![\w]|\.[0-9])"
    r"|(?<![\w/.-])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?P<dot>[/.])[0-9]{2}(?P=dot)[0-9]{4})"
    r"(?![\w/-]|\.[0-9])"
    rf"|(?<!\w)(?P<iban>{account_pattern()})(?!\w)"
    r"|(?<![\w+.-])(?P<card>[0-9]{13,19}|[0-9]{4}(?P<gap>[ -])(?:[0-9]{4}(?P=gap)){2}[0-9]{1,7})(?!\w|-[0-9])"
    r"|(?<![\w+.-])(?P<security>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w|-[0-9])"
    r"|(?<![\w+.-])(?P<phone>\+[0-9]{1,3}(?: ?\([0-9]{2,5}\))?(?:[ .-]?[0-9]{2,5}){2,4}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
    r"|[0-9]{3}(?P<dash>[ .-])[0-9]{3}(?P=dash)[0-9]{4})(?!\w|-[0-9])", re.I)


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text",
                 count_col: str = "n_replaced") -> DataFrame:
    """The input with pseudonyms in its texts and the number of replaced values.

    Replaced are e-mail names, labelled secrets, IPv4 addresses, dates from 1900 to 2099,
    account numbers (IBAN), payment cards, social security numbers and telephone
    numbers. Other texts, nulls and all other columns stay as they are; rows are neither
    dropped nor joined. A column named like ``count_col`` is replaced.
    """
    texts = docs.withColumn(text_col, F.col(text_col).cast("string")).drop(count_col)
    schema = texts.withColumn(count_col, F.lit(0).cast("long")).schema
    return texts.mapInArrow(replace_partition(key, texts.columns.index(text_col), count_col), schema)


def replace_partition(key: bytes, column: int, count_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(column):
                text, n = pseudonyms.replace(value.as_py())
                texts.append(text)
                counts.append(n)
            columns, names = batch.columns, batch.schema.names
            columns[column] = pa.array(texts, batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                             [*names, count_col])

    return run


class Permutation:
    """A keyed one-to-one map of ``range(size)`` for any size."""

    def __init__(self, key: bytes):
        self.key = key

    def mix(self, tweak: str, turn: int, value: int, bits: int) -> int:
        size = (bits + 7) // 8
        data = b"%s|%d|%d|" % (tweak.encode(), bits, turn) + value.to_bytes(size, "big")
        seed = hashlib.blake2b(data, key=self.key[:64]).digest()
        return int.from_bytes(hashlib.shake_128(seed).digest(size), "big") & ((1 << bits) - 1)

    def apply(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """Feistel rounds over the next even number of bits, repeated until inside the range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in (reversed(range(ROUNDS)) if back else range(ROUNDS)):
                if back:
                    left, right = right ^ self.mix(tweak, turn, left, half), left
                else:
                    left, right = right, left ^ self.mix(tweak, turn, right, half)
            value = left << half | right
            if value < size:
                return value


class Pseudonyms:
    """Replaces values by format; ``back`` restores them with the same key."""

    def __init__(self, key: bytes, back: bool = False):
        self.permutation, self.back = Permutation(key), back

    def replace(self, text: str | None) -> tuple[str | None, int]:
        if not text or not LIKELY.search(text):
            return text, 0
        count = 0

        def one(match: re.Match) -> str:
            nonlocal count
            kind = match.lastgroup
            new = getattr(self, kind)(match[kind])
            count += new is not None
            return match[0] if new is None else (match["label"] or "") + new

        return PERSONAL.sub(one, text), count

    def permuted(self, value: int, size: int, tweak: str) -> int:
        return self.permutation.apply(value, size, tweak, self.back)

    def characters(self, text: str, tweak: str, alphabets: tuple = ALPHABETS) -> str:
        """Permute letters and digits among their own kind; other characters stay."""
        kinds = [next((a for a in alphabets if c in a), "") for c in text]
        value, size = 0, 1
        for c, kind in zip(text, kinds):
            if kind:
                value, size = value * len(kind) + kind.index(c), size * len(kind)
        if size == 1:
            return text
        shape = "".join(kind[-1] if kind else c for c, kind in zip(text, kinds))
        value, out = self.permuted(value, size, tweak + shape), []
        for c, kind in zip(reversed(text), reversed(kinds)):
            if kind:
                value, place = divmod(value, len(kind))
                c = kind[place]
            out.append(c)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, _, host = text.partition("@")
        return f"{self.characters(name, 'email')}@{host}"

    def secret(self, text: str) -> str:
        for alphabet in HEXADECIMAL:
            if set(text) <= set(alphabet):
                return self.characters(text, "secret", (alphabet,))
        return self.characters(text, "secret")

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        pattern = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
        parts = [int(x) for x in re.split(r"\D", text)]
        try:
            day = date(*(parts if text[4] == "-" else reversed(parts)))
        except ValueError:
            return None
        place = (day - FIRST_DAY).days
        if not 0 <= place < DAYS:
            return None
        return (FIRST_DAY + timedelta(self.permuted(place, DAYS, "date"))).strftime(pattern)

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "").upper()
        number = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4]))
        if number % 97 != 1:
            return None
        body = self.characters(plain[4:], "iban" + plain[:2])
        check = 98 - int("".join(str(int(c, 36)) for c in body + plain[:2]) + "00") % 97
        return refilled(text, f"{plain[:2]}{check:02d}{body}")

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn(digits):
            return None
        body = self.characters(digits[:-1], "card")
        return refilled(text, body + str(-luhn(body + "0") % 10))

    def security(self, text: str) -> str:
        return self.characters(text, "security")

    def phone(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 9 <= len(digits) <= 15:
            return None
        country = re.match(r"\+?(\d*)", text)[1][:3] if text[0] == "+" else ""
        kept = country if len(country) < 3 else country[:1]
        return refilled(text, kept + self.characters(digits[len(kept):], "phone"))


def luhn(digits: str) -> int:
    """Check sum of a card number, 0 if valid."""
    total = sum(int(c) for c in digits[::-2])
    return (total + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])) % 10


def refilled(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)
