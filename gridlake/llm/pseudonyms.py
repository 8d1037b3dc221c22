"""Format-preserving pseudonyms for personal data in texts.

Only values that pass the checks of their format are replaced, so years, decimals, timestamps
and book numbers stay. All patterns take time in proportion to the text. Values are replaced by others of the same format: a
keyed Feistel network permutes all values of a format among themselves. Equal values
therefore get equal pseudonyms in every document, different values never share one, and
whoever has the key can restore the text. Nothing is looked up or shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days
# Characters that may replace each other.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"]
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}


class Permutation:
    """Keyed permutations of pairs of numbers, and of the formats built from them."""

    def __init__(self, key: bytes, undo: bool = False):
        self.key, self.undo = hashlib.blake2b(key).digest(), undo

    def pair(self, left: int, right: int, sizes: tuple[int, int], name: str) -> tuple[int, int]:
        """Permute all pairs with 0 <= left < sizes[0] and 0 <= right < sizes[1]."""
        halves = [left, right]
        for step in reversed(range(ROUNDS)) if self.undo else range(ROUNDS):
            own, other = step % 2, 1 - step % 2
            # Hexadecimal, since Python limits the length of decimal numbers in text.
            message = f"{name}:{sizes[0]:x}:{sizes[1]:x}:{step}:{halves[other]:x}".encode()
            shift = int.from_bytes(hashlib.shake_256(self.key + message).digest(sizes[own].bit_length() // 8 + 16), "big")
            halves[own] = (halves[own] + (-shift if self.undo else shift)) % sizes[own]
        return halves[0], halves[1]

    def number(self, value: int, size: int, name: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Permute the valid numbers below ``size``: numbers in between are walked past."""
        width = 1 << -(-(size - 1).bit_length() // 2)
        while True:
            left, right = self.pair(*divmod(value, width), (-(-size // width), width), name)
            value = left * width + right
            if value < size and valid(value):
                return value

    def characters(self, text: str, name: str) -> str:
        """Replace letters and digits by others of their kind; the rest stays in place."""
        places = [k for k, c in enumerate(text) if c in ALPHABET_OF]
        split = (len(places) + 1) // 2
        values, sizes = [0, 0], [1, 1]
        for n, k in enumerate(places):
            alphabet, half = ALPHABET_OF[text[k]], n >= split
            values[half] = values[half] * len(alphabet) + alphabet.index(text[k])
            sizes[half] *= len(alphabet)
        values = list(self.pair(*values, tuple(sizes), name + re.sub(r"\w", "", text)))
        result = list(text)
        for n in reversed(range(len(places))):
            alphabet = ALPHABET_OF[text[places[n]]]
            values[n >= split], index = divmod(values[n >= split], len(alphabet))
            result[places[n]] = alphabet[index]
        return "".join(result)


def check_digit(payload: str) -> int:
    """The digit that completes a payload so that its weighted digit sum divides by ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in payload[::-2])
    return -(doubled + sum(map(int, payload[-2::-2]))) % 10


def card_number(text: str, permute: Permutation) -> str | None:
    """Payment card numbers: 14 to 19 digits that start with a bank's digit (2 to 6) and end with the right check digit."""
    if not (14 <= len(text) <= 19 and text[0] in "23456" and check_digit(text[:-1]) == int(text[-1])):
        return None
    payload = text[0] + permute.characters(text[1:-1], "card" + text[0])
    return payload + str(check_digit(payload))


def bank_account(text: str, permute: Permutation) -> str | None:
    """International bank account numbers whose check digits are right."""
    check = lambda country, rest: 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97
    if int(text[2:4]) != check(text[:2], text[4:]):
        return None
    rest = permute.characters(text[4:], "bank" + text[:2])
    return f"{text[:2]}{check(text[:2], rest):02d}{rest}"


def in_groups(replace: Callable[[str, Permutation], str | None]) -> Callable[[str, Permutation], str | None]:
    """The same replacement for values written in groups, whose separators stay in place."""
    def replaced(text: str, permute: Permutation) -> str | None:
        new = replace(re.sub("[ -]", "", text), permute)
        if new is None:
            return None
        characters = iter(new)
        return "".join(c if c in " -" else next(characters) for c in text)
    return replaced


def social_number(text: str, permute: Permutation) -> str | None:
    """Nine digits in three groups, of which none is all zeros and the first is in use."""
    valid = lambda n: n // 10**6 not in (0, 666) and n < 900 * 10**6 and n // 10**4 % 100 > 0 and n % 10**4 > 0
    value = int(text.replace("-", ""))
    if not valid(value):
        return None
    digits = f"{permute.number(value, 10**9, 'social', valid):09d}"
    return f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"


def address(text: str, permute: Permutation) -> str | None:
    """Internet addresses of four numbers up to 255."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(str(n) != p for n, p in zip(parts, text.split("."))):
        return None
    value = permute.number(int.from_bytes(bytes(parts), "big"), 2**32, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def calendar_date(text: str, permute: Permutation) -> str | None:
    """Days of two centuries, written with the year first or last.

    With the year last, the day comes first. Only if the number in the middle can't be a month,
    the month does; such days are permuted among themselves, so that they stay recognisable."""
    first, mark, middle, _, last = re.split(r"([-./])", text)
    year, month, day = (first, middle, last) if len(first) == 4 else (last, middle, first)
    month_first = len(first) == 2 and int(middle) > 12
    if month_first:
        month, day = day, month
    try:
        offset = (date(int(year), int(month), int(day)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= offset < DAYS:
        return None
    if month_first:
        late = lambda n: (FIRST_DAY + timedelta(n)).day > 12
        return (FIRST_DAY + timedelta(permute.number(offset, DAYS, "date", late))).strftime(f"%m{mark}%d{mark}%Y")
    new = FIRST_DAY + timedelta(permute.number(offset, DAYS, "date"))
    return new.strftime(f"%Y{mark}%m{mark}%d" if len(first) == 4 else f"%d{mark}%m{mark}%Y")


def hexadecimal_key(text: str, permute: Permutation) -> str:
    """Access keys and digests of 32 to 512 hexadecimal digits. Longer runs are data, not keys."""
    new = f"{permute.number(int(text, 16), 16 ** len(text), 'key'):0{len(text)}x}"
    return new.upper() if text.isupper() else new


def mail_address(text: str, permute: Permutation) -> str:
    """Everything but the last two parts of the domain."""
    name, domain = text.rsplit("@", 1)
    labels = domain.split(".")
    kept = ".".join(labels[-2:])
    return permute.characters(text[:len(text) - len(kept)], "mail" + kept) + kept


def phone_number(text: str, permute: Permutation) -> str | None:
    """Numbers of 8 to 15 digits; a country code or a leading zero stays."""
    start = re.match(r"\+\d{1,3}(?=\D)|0|", text)[0]
    if not 8 <= sum(c.isdecimal() for c in text) <= 15:
        return None
    return start + permute.characters(text[len(start):], "phone" + start)


# How a value of each kind is found, and what replaces it. The first kind that fits wins.
KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "mail": (r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", mail_address),
    "date": (r"(?<![\d.-])(?:\d{4}([-./])\d\d\1\d\d|\d\d([-./])\d\d\2\d{4})(?![\d-]|\.\d)", calendar_date),
    "address": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)", address),
    "bank": (r"\b[A-Z]{2}\d\d[A-Z0-9]{11,30}\b", bank_account),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", social_number),
    "key": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,512}|[0-9A-F]{32,512})(?![0-9A-Za-z])", hexadecimal_key),
    "card": (r"(?<!\d)(?<!\d[.,])[2-6]\d{13,18}(?!\d|[.,]\d)", card_number),
    # With a country code, with an area code in brackets, in groups of 3, 3 and 4 digits, or in groups after a zero.
    "phone": (r"(?<![\d+])(?<!\d[.,-])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{1,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}|"
              r"\d{3}([ .-])\d{3}\1\d{4}|0\d{1,4}([ -])\d{3,4}\2\d{3,4})(?![\d-]|\.\d)", phone_number),
}
KIND_PATTERNS = {kind: re.compile(pattern, re.ASCII if kind != "mail" else 0) for kind, (pattern, _) in KINDS.items()}
# Kinds that are also written in groups, with single spaces or hyphens in between. What follows a
# value can look like one more group, so the longest run of whole groups that is valid counts.
GROUPED: dict[str, tuple[re.Pattern, Callable[[str, Permutation], str | None]]] = {
    "bank": (re.compile(r"(?<![^\W_])(?=([A-Z]{2}\d\d(?:[ -][A-Z0-9]{4}){2,7}(?:[ -][A-Z0-9]{1,4})?)(?![^\W_]))", re.ASCII),
             in_groups(bank_account)),
    "card": (re.compile(r"(?<!\d)(?=((?:\d{4}[ -]){3}\d{4}(?:[ -]\d{1,3})?|\d{6}[ -]\d{10,11})(?!\d))", re.ASCII),
             in_groups(card_number)),
}
# Characters of the shortest and the longest value in groups.
SHORTEST_GROUPED, LONGEST_GROUPED = 17, 48
# What all kinds have in common; a text without it needs no closer look.
HINT = re.compile(r"[0-9@]")


def grouped_value(kind: str, text: str, at: int, permute: Permutation) -> tuple[int, int, str] | None:
    """Start, end and replacement of the first valid value in groups from ``at`` on."""
    pattern, replace = GROUPED[kind]
    for match in pattern.finditer(text, at):
        value = match[1]
        while len(value) >= SHORTEST_GROUPED:
            new = replace(value, permute)
            if new is not None:
                return match.start(), match.start() + len(value), new
            value = value[:max(value.rfind(" "), value.rfind("-"), 0)]
    return None


def replacements(kind: str, text: str, permute: Permutation) -> Iterator[tuple[int, int, str]]:
    """Start, end and replacement of each value of a kind, with those in groups first."""
    taken, at = [], 0
    while kind in GROUPED and (found := grouped_value(kind, text, at, permute)):
        start, end, new = found
        # A pseudonym that would be read with its neighbours is passed over, so that it can be restored.
        near = max(at, start - LONGEST_GROUPED)
        first = max(near - 1, 0)
        offset = start - first
        while True:
            trial = text[first:start] + new + text[end:end + LONGEST_GROUPED]
            again = grouped_value(kind, trial, near - first, permute)
            if again and again[:2] == (offset, offset + end - start):
                break
            new = GROUPED[kind][1](new, permute)
        taken.append((start, end, new))
        at = end
    at = 0
    for start, end, new in [*taken, (len(text), len(text), "")]:
        for match in KIND_PATTERNS[kind].finditer(text, at, start):
            other = KINDS[kind][1](match[0], permute)
            if other is not None:
                yield match.start(), match.end(), other
        if new:
            yield start, end, new
        at = end


def pseudonymize_text(text: str, permute: Permutation) -> tuple[str, dict[str, int]]:
    """The text with all recognised values replaced, and how many of each kind there were.

    Replaced values are set aside while later kinds are searched, so none is replaced twice."""
    counts: dict[str, int] = {}
    if not HINT.search(text):
        return text, counts
    parts = [(text, False)]
    for kind in KINDS:
        result = []
        for part, done in parts:
            if done or not HINT.search(part):
                result.append((part, done))
                continue
            at = 0
            for start, end, new in replacements(kind, part, permute):
                result += [(part[at:start], False), (new, True)]
                at = end
                counts[kind] = counts.get(kind, 0) + 1
            result.append((part[at:], False))
        parts = result
    return "".join(part for part, _ in parts), counts


def pseudonymize(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Replace personal data in ``text``; other columns pass through.

    Adds ``n_pseudonyms``, the number of replaced values. Null and empty texts stay as they
    are, repeated rows get equal texts. With ``undo``, the same key restores the texts."""
    columns = [c for c in docs.columns if c != "n_pseudonyms"]
    source = docs.select(*columns).withColumn("text", F.col("text").cast("string"))
    place = columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key, undo)
        for batch in batches:
            texts, numbers = [], []
            for value in batch.column(place):
                text, counts = pseudonymize_text(value.as_py() or "", permute)
                texts.append(text if value.is_valid else None)
                numbers.append(sum(counts.values()))
            arrays = list(batch.columns)
            arrays[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(numbers, pa.int32())], [*columns, "n_pseudonyms"])

    return source.mapInArrow(replace, source.withColumn("n_pseudonyms", F.lit(0)).schema)


def run_key() -> bytes:
    """The key in PSEUDONYM_KEY. Without one, a new key links values within this run only."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or os.urandom(32)


def pseudonymized_documents(spark, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymize(spark.read.parquet(f"{data_dir}/documents.parquet"), run_key())
