"""Surrogates for personal data: keyed, type-consistent stand-ins for what is found in texts.

Found are mail addresses, phone numbers, IPv4 addresses, payment cards, bank
accounts (IBAN), social security numbers, credentials assigned to a name such as ``token = "..."``, and
people introduced by a title. A stand-in keeps the format of the original:
separators, letter case, script, number of digits, check digits and, for given
names, the gender that most of the titles before it show in all documents.

A stand-in is drawn by the secret key from the original, so an entity keeps one
stand-in in all documents. Over all distinct entities together, two that would
share a stand-in, or one that would become another real entity, draw again.
Where a format has too few free values left, its last entities take each
other's values. Documents without personal data pass unchanged; only the others
are shuffled. Null texts stay null; repeated rows get equal texts.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import free_name, map_batches
from vellum.session import cut_lineage

DRAWS = 12
# Titles that introduce a person, by the gender they show.
TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"], "n": ["Dr", "Prof"]}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
# Consonants, vowels and the endings of male and female given names, by script.
SCRIPTS = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {"m": "os", "f": "ia"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {"m": "ор", "f": "ия"}),
    "GREEK": ("βγδζκλμνπρστφ", "αειου", {"m": "ος", "f": "ια"}),
}
_GAP = r"[ \u00a0\u202f./()-]{0,2}"
# Phone numbers by their number of digits: grouped as in 555-010-1234, international, with a leading 0 (in pairs or not), Spanish, and without gaps.
PHONES = [
    r"(?!\d{4}[ .-]?\d{4}[ .-]?\d{4}(?!\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])",
    rf"\+(?:1(?:{_GAP}\d){{10}}|3[34](?:{_GAP}0\))?(?:{_GAP}\d){{9}}|[2-9](?:{_GAP}\d){{8,14}})(?![\w-])",
    r"0[1-9](?P<pairs>[ \u00a0\u202f./-])\d\d(?:(?P=pairs)\d\d){3}(?![\w-]|[:,]\d)",
    r"0(?=\d{1,4}(?P<gap>[ \u00a0\u202f./-])\d)(?:(?P=gap)?\d){8,11}(?![\w-]|[:,]\d)",
    r"[6-9]\d(?:\d(?P<by>[ \u00a0\u202f.-])\d\d|(?P<to>[ \u00a0\u202f.-])\d{3})(?:[ \u00a0\u202f.-]\d\d){2}(?![\w-]|[.,:]\d)",
    # The greatest 32-bit numbers look like North American ones.
    r"(?<![.,-])(?!2147483647|4294967295)(?:00[1-9]\d{7,13}|0[1-9]\d{7,9}|1?[2-9]\d\d[2-9]\d{6})(?![\w-]|[.,]\d)",
]
# Country codes of one and two digits; all others have three.
COUNTRY = r"\+(?:\d{1,3}(?=[^\d])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PATTERNS = {
    "mail": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?i:\b(?:api[_-]?key|access[_-]?key|token|secret|password|passwd)\b\s*[:=]\s*[\"']?)(?P<value>[A-Za-z0-9+/_=-]{8,})",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:" + "|".join(PHONES) + ")",
    "person": r"\b(?P<title>" + "|".join(GENDER) + r")\b\.? (?P<names>[^\W\d_a-zß-ÿ][^\W\d_]+(?: [^\W\d_a-zß-ÿ][^\W\d_]+)?)",
}
_OTHER_DIGIT = re.compile(r"[^\D0-9]")
_FIND = {kind: re.compile(p) for kind, p in PATTERNS.items()}
# What every text with an entity holds; the texts without it are never looked at again.
SUSPECT = r"[\p{Nd}@]|(?i:key|token|secret|passw)|\b(?:" + "|".join(GENDER) + r")\b"
FOUND = "array<struct<kind:string,value:string>>"


def entities(text: str) -> list[tuple[str, str]]:
    """Distinct (kind, value) found in a text, in order of their first place; earlier kinds of ``PATTERNS`` win overlaps."""
    spans, found, taken = [], [], bytearray(len(text))
    plain = _with_plain_digits(text)
    for kind, pattern in _FIND.items():
        free = _without(spans, plain) if kind == "phone" else plain  # a number next to it is not part of it
        for m in pattern.finditer(free):
            a, b = m.span("names" if kind == "person" else "value" if kind == "secret" else 0)
            if taken.find(1, a, b) >= 0 or kind == "iban" and not _iban_is_valid(m[0]):
                continue
            card = kind != "card" or _is_card(m[0])
            if not card and (m[0][0] == "0" or plain[a - 1 : a] == "+"):
                continue  # it may be a phone number
            spans.append((a, b))
            taken[a:b] = b"\1" * (b - a)
            if kind == "person":
                *given, family = m["names"].split(" ")
                found += [(a, "name-" + GENDER[m["title"]], g) for g in given] + [(a, "name", family)]
            elif card:
                found.append((a, kind, text[a:b]))
    return list(dict.fromkeys((kind, value) for _, kind, value in sorted(found)))


def _with_plain_digits(text: str) -> str:
    return _OTHER_DIGIT.sub(lambda m: str(int(m[0])), text)


def _digits_like(digit: str, text: str) -> str:
    """The text with its digits 0-9 in the script of ``digit``."""
    zero = ord(digit) - int(digit)
    return "".join(chr(zero + int(c)) if c.isdecimal() else c for c in text)


def _without(spans: list[tuple[int, int]], text: str) -> str:
    """The text with null characters in place of the spans."""
    parts, at = [], 0
    for a, b in sorted(spans):
        parts += [text[at:a], "\0" * (b - a)]
        at = b
    return "".join([*parts, text[at:]])


def _iban_number(value: str) -> int:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4]))


def _iban_is_valid(value: str) -> bool:
    return _iban_number(value) % 97 == 1


def _luhn(digits: list[int]) -> int:
    return sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits, len(digits) % 2)) % 10


def _is_card(number: str) -> bool:
    """Whether a number has a valid check digit and begins as those of card issuers do."""
    digits = [int(c) for c in number if c.isdecimal()]
    return _luhn(digits) == 0 and (3 <= digits[0] <= 6 or digits[0] == 2 and 2 <= digits[1] <= 7)


class _Draws:
    """An endless keyed stream of numbers for one entity and attempt."""

    def __init__(self, secret: bytes, *about: object):
        self.secret, self.about, self.block, self.rest = secret, "\0".join(map(str, about)).encode(), 0, []

    def below(self, n: int) -> int:
        if not self.rest:
            digest = hmac.digest(self.secret, self.about + b"\0%d" % self.block, hashlib.sha256)
            self.rest, self.block = [int.from_bytes(digest[k : k + 4]) for k in range(0, 32, 4)], self.block + 1
        return self.rest.pop() % n

    def like(self, c: str) -> str:
        """A character of the same sort: digit, hexadecimal-safe letter, or letter of the same script and case."""
        if c.isdecimal():
            return chr(ord(c) - int(c) + self.below(10))
        if not c.isalpha():
            return c
        if c in "abcdefABCDEF":
            return chr(ord("a" if c.islower() else "A") + self.below(6))
        sounds = SCRIPTS.get(unicodedata.name(c, "").split(" ")[0])
        if sounds:
            new = (sounds[0] + sounds[1])[self.below(len(sounds[0] + sounds[1]))]
            return new.upper() if c.isupper() else new
        near = [x for k in range(ord(c) & ~31, (ord(c) & ~31) + 32) if (x := chr(k)).isalpha() and unicodedata.category(x) == unicodedata.category(c)]
        return near[self.below(len(near))]


def surrogate(secret: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The stand-in of an entity; another ``attempt`` draws another one."""
    draw = _Draws(secret, kind.split("-")[0], value, attempt)
    if kind == "mail":
        name, _, host = value.rpartition("@")
        first, dot, last = host.rpartition(".")
        return "".join(map(draw.like, name)) + "@" + "".join(map(draw.like, first)) + dot + last
    if kind == "ip":
        return _digits_like(value[0], ".".join(str(1 + draw.below(254)) for _ in range(4)))
    if kind == "ssn":
        return _digits_like(value[0], f"{1 + draw.below(665):03d}-{1 + draw.below(99):02d}-{1 + draw.below(9999):04d}")
    if kind == "card":
        places = [k for k, c in enumerate(value) if c.isdecimal()]
        digits = [int(value[k]) for k in places[:2]] + [draw.below(10) for _ in places[2:]]
        while _luhn(digits):
            digits[-1] = (digits[-1] + 1) % 10
        new = dict(zip(places, _digits_like(value[0], "".join(map(str, digits)))))
        return "".join(new.get(k, c) for k, c in enumerate(value))
    if kind == "iban":
        body = value[:2] + "00" + "".join(map(draw.like, value[4:]))
        return body[:2] + f"{98 - _iban_number(body) % 97:02d}" + body[4:]
    if kind == "phone":
        code = re.match(COUNTRY + "|00?(?=[1-9])", _with_plain_digits(value))
        start = code.end() if code else 0
        return value[:start] + "".join(map(draw.like, value[start:]))
    if kind.startswith("name"):
        return _name(draw, kind.partition("-")[2], value, attempt)
    return "".join(map(draw.like, value))


def _name(draw: _Draws, gender: str, value: str, attempt: int) -> str:
    sounds = SCRIPTS.get(unicodedata.name(value[0], "").split(" ")[0])
    if not sounds:
        return "".join(map(draw.like, value))
    consonants, vowels, endings = sounds
    pairs = 2 + min(attempt // 4, 6)
    new = "".join(consonants[draw.below(len(consonants))] + vowels[draw.below(len(vowels))] for _ in range(pairs))
    new += consonants[draw.below(len(consonants))] + endings.get(gender, "")
    return new.upper() if value.isupper() else new.capitalize()


def assign(found: DataFrame, secret: bytes) -> DataFrame:
    """(kind, value, stand_in) for the distinct rows (kind, value): stand-ins differ from each other and from every value."""

    def draw(attempt: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = [surrogate(secret, k, v, attempt) for k, v in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "stand_in"])

        return run

    fields = "kind string, value string, stand_in string"
    real = found.select(F.col("value").alias("stand_in")).distinct()
    done, open_ = [], found.select("kind", "value")
    for attempt in range(DRAWS):
        drawn = open_.mapInArrow(draw(attempt), fields)
        free = drawn.groupBy("stand_in").agg(F.min(F.struct("value", "kind")).alias("first")).join(real, "stand_in", "left_anti")
        for earlier in done:
            free = free.join(earlier, "stand_in", "left_anti")
        done.append(cut_lineage(free.select("first.kind", "first.value", "stand_in")))
        open_ = cut_lineage(open_.join(done[-1], ["kind", "value"], "left_anti"))
        if open_.isEmpty():
            break
    else:
        done.append(_exchanged(open_, secret))
    return reduce(DataFrame.union, done)


def _exchanged(left: DataFrame, secret: bytes) -> DataFrame:
    """Each value with the next one of its form, in an order that only the key tells; a format nearly full has no others."""
    form = F.regexp_replace(F.regexp_replace("value", r"\p{Nd}", "9"), r"\p{L}", "a")
    order = F.sha2(F.concat(F.lit(secret.hex()), "value"), 256)
    ahead = Window.partitionBy("kind", form).orderBy(order)
    first = F.first("value").over(ahead.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return left.select("kind", "value", F.coalesce(F.lead("value").over(ahead), first).alias("stand_in"))


def replace_entities(text: str, new: dict[str, str]) -> str:
    """The text with each value's stand-in wherever the value stands as a word of its own, in one pass; longer values win."""
    search = ahocorasick.Automaton()
    for value, stand_in in new.items():
        search.add_word(value, (len(value), stand_in))
    search.make_automaton()
    in_word = lambda c: c.isalnum() or c == "_"
    spans = []
    for last, (size, stand_in) in search.iter(text):
        a, b = last + 1 - size, last + 1
        if not (text[a].isalnum() and a and in_word(text[a - 1]) or text[last].isalnum() and b < len(text) and in_word(text[b])):
            spans.append((a, -b, stand_in))
    out, at = [], 0
    for a, b, stand_in in sorted(spans):
        if a >= at:
            out += [text[at:a], stand_in]
            at = -b
    return "".join([*out, text[at:]])


def with_one_gender(mentions: DataFrame) -> DataFrame:
    """Distinct (kind, value) of (kind, value) rows; a name is a woman's or a man's by most of the titles before it."""
    kind, shown = F.split_part("kind", F.lit("-"), F.lit(1)), F.split_part("kind", F.lit("-"), F.lit(2))
    more = F.count_if(shown == "f") - F.count_if(shown == "m")
    gender = F.when(more > 0, "-f").when(more < 0, "-m").when(F.count_if(shown == "f") > 0, "-f").otherwise("")
    return mentions.groupBy(kind.alias("base"), "value").agg(gender.alias("gender")).select(F.concat("base", "gender").alias("kind"), "value")


def replace_personal_data(documents: DataFrame, secret: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """All rows of ``documents`` with stand-ins in their texts; ``count`` names an extra column of entities replaced per row."""
    columns = documents.columns
    suspect = F.coalesce(F.col(text).rlike(SUSPECT), F.lit(False))
    row, of_row, found, new, n = (free_name(documents, name) for name in ("row_number", "of_row_number", "entities", "stand_ins", "n_entities"))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for batch in batches:
            hits = [[{"kind": k, "value": v} for k, v in entities(t)] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(hits, kind)], [*columns, found])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns]
    looked = documents.where(suspect).select(F.col(text).alias("scanned"), *(F.col(f"`{c}`") for c in columns))
    marked = map_batches(looked, detect, ", ".join([*fields, f"`{found}` {FOUND}"]))
    marked = cut_lineage(marked.withColumn(row, F.monotonically_increasing_id()))
    mentions = marked.select(F.col(row).alias(of_row), F.inline(found))
    base = F.split_part("kind", F.lit("-"), F.lit(1)).alias("kind")
    stand_ins = assign(cut_lineage(with_one_gender(mentions)), secret).select(base, "value", "stand_in")
    named = mentions.select(of_row, base, "value").distinct().join(stand_ins, ["kind", "value"])
    per_row = named.groupBy(of_row).agg(F.collect_list(F.struct("value", "stand_in")).alias(new))

    @F.pandas_udf("string")
    def rewrite(texts, new):
        done = [replace_entities(t, {n["value"]: n["stand_in"] for n in some}) if some is not None and len(some) else t for t, some in zip(texts, new)]
        return texts.__class__(done)

    has = F.size(found) > 0
    others = [F.col(f"`{c}`") for c in columns if c != text]
    changed = marked.where(has).join(per_row, F.col(row) == F.col(of_row))
    parts = [
        changed.select(*others, rewrite(F.col(text), F.col(new)).alias(text), F.size(found).alias(n)),
        marked.where(~has).select(*others, F.col(text), F.lit(0).alias(n)),
        documents.where(~suspect).select(*others, F.col(text), F.lit(0).alias(n)),
    ]
    chosen = [f"`{c}`" for c in columns] + ([f"`{n}` as `{count}`"] if count else [])
    return parts[0].union(parts[1]).union(parts[2]).selectExpr(*chosen)
