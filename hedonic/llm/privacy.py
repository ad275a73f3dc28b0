"""Replacement of personal data by consistent surrogates.

A surrogate has the form of what it replaces: digits stay digits, vowels stay
vowels, letters keep their case and script, card numbers keep their network
digit and the state of their check digit, given names keep their gender. It
comes from a keyed permutation of all values of that form, so one value gets
the same surrogate wherever it stands, two values never share one, and none
stays as it was. No table of the values is needed for that.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrow import slices

# The setting that holds the secret key of surrogates.
KEY_CONF = "spark.hedonic.surrogateKey"

# Letters that may take each other's place: by script, vowels apart from consonants.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "ñçşžšč",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
CLASS_OF = {c: (alphabet, i) for alphabet in CLASSES for i, c in enumerate(alphabet)}

# Common given names, by gender.
WOMEN = ("Alice Barbara Carmen Caroline Catherine Charlotte Christine Claudia Elena Elisabeth Emily Emma Frances "
         "Hannah Helen Ingrid Isabel Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Martha Michelle "
         "Monika Nancy Nicole Olivia Patricia Sabine Sandra Sarah Sophie Susan Ursula Victoria").split()
MEN = ("Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Francisco "
       "George Hans Heinrich Henry James Javier Jean John Joseph Juan Kevin Klaus Louis Manuel Matthew Michael "
       "Miguel Nicolas Patrick Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang").split()
TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr)\b\.?"

CAPITALISED = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][^\W\d_A-ZÀ-ÖØ-ÞА-ЯΑ-Ω]+"
NAME = re.compile(rf"\b(?:{TITLES}[ ]{CAPITALISED}|(?:{'|'.join(WOMEN + MEN)})(?=[ ]{CAPITALISED}))(?:[ -]{CAPITALISED})?")
SECRET = re.compile(r"""(?i)(?:token|secret|passwor[dt]|passwd|pwd|api[ _-]?key|access[ _-]?key)["']?\s*[:=]\s*["']?([^\s"',;]{6,})""")
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
# Of the ways to read a phone number with a country code, the first two leave alone
# an address that follows it and don't end inside a dotted number.
NUMBERED = re.compile(rf"""
    (?P<email>[\w.%+-]*[\w%+-]@[\w-]+(?:\.[\w-]+)+)
  | (?P<ip>(?<![\w.]){ADDRESS})
  | (?P<phone>(?<![\w])\+(?:1[ .-]?\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\d|[.-]\d)
          | \d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:(?:\.?|[ -](?!{ADDRESS}))\d{{2,4}}){{2,4}}(?!\d|\.\d)
          | \d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?\d{{2,4}}){{2,4}}(?!\d))
      | (?<![\w])\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?!\d))
  | (?P<social>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
  | (?P<card>(?<!\w)\d(?:[ -]?\d){{12,18}}(?!\w))
""", re.VERBOSE)


class Surrogates:
    """Keyed surrogates of personal data."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode()).digest()
        self.word = lru_cache(maxsize=100_000)(self.word)

    def step(self, value: int, size: int, kind: str) -> int:
        """Another number below ``size``: the next one in a keyed order of all.

        Following a cycle through all numbers changes every one of them and
        gives no two the same result.
        """
        if size < 2:
            return value
        half = (size.bit_length() + 1) // 2
        mask = (1 << half) - 1

        def scramble(x: int, rounds: range, back: bool) -> int:
            while True:
                a, b = x >> half, x & mask
                for r in rounds:
                    told = f"{kind},{size},{r},{a if back else b}".encode()
                    drawn = int.from_bytes(blake2b(told, key=self.key, digest_size=half // 8 + 1).digest()) & mask
                    a, b = (b ^ drawn, a) if back else (b, a ^ drawn)
                x = a << half | b
                if x < size:
                    return x

        return scramble((scramble(value, range(4), False) + 1) % size, range(3, -1, -1), True)

    def form(self, text: str, kind: str) -> str:
        """Replace letters and digits within their classes; the rest stays."""
        places = [(i, *CLASS_OF[c]) for i, c in enumerate(text.lower()[:len(text)]) if c in CLASS_OF]
        value, size = 0, 1
        for _, alphabet, at in places:
            value, size = value * len(alphabet) + at, size * len(alphabet)
        value, out = self.step(value, size, kind), list(text)
        for i, alphabet, _ in reversed(places):
            value, at = divmod(value, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
        return "".join(out)

    def secret(self, text: str) -> str:
        """Hexadecimal secrets stay hexadecimal."""
        if not re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            return self.form(text, "secret")
        new = f"{self.step(int(text, 16), 16 ** len(text), 'hex'):0{len(text)}x}"
        return new.upper() if text.isupper() else new

    def digits(self, text: str, change: Callable[[str], str]) -> str:
        """Replace the digits of a text by others, in the same places."""
        new = iter(change(re.sub(r"\D", "", text)))
        return re.sub(r"\d", lambda _: next(new), text)

    def email(self, text: str) -> str:
        """Surrogates keep reserved example domains and put others under one."""
        name, _, domain = text.rpartition("@")
        kept = re.search(r"(?:^|\.)example(?:\.\w+)?$|$", domain)
        if kept[0]:
            return self.form(f"{name}@{domain[:kept.start()]}", "email") + kept[0]
        host, _, top = domain.rpartition(".")
        return f"{self.form(f'{name}@{host}', 'email' + top.lower())}.{top}.example"

    def ip(self, text: str) -> str:
        value = int.from_bytes(bytes(map(int, text.split("."))))
        return ".".join(map(str, self.step(value, 1 << 32, "ip").to_bytes(4)))

    def phone(self, text: str) -> str:
        """The country code stays, as does the exchange kept for fiction."""
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]

        def change(number: str) -> str:
            if len(number) == 10 and number[3:6] == "555":
                new = self.form(number[:3] + number[6:], "phone")
                return new[:3] + "555" + new[3:]
            new = self.form(number, "phone" if code in ("", "+1") else code)
            # Surrogates with that exchange belong to the numbers above.
            while len(new) == 10 and new[3:6] == "555":
                new = self.form(new, "phone" if code in ("", "+1") else code)
            return new

        return code + self.digits(text[len(code):], change)

    def card(self, text: str) -> str:
        """The first digit stays, and a valid check digit stays valid."""

        def check(number: str) -> int:
            twice = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(number))]
            return -sum(x // 10 + x % 10 for x in twice) % 10

        def change(number: str) -> str:
            new = number[0] + self.form(number[1:-1], f"card{number[0]}")
            return new + str((int(number[-1]) - check(number[:-1]) + check(new)) % 10)

        return self.digits(text, change)

    def social(self, text: str) -> str:
        return self.form(text, "social")

    def word(self, name: str) -> str:
        """A given name becomes another of its gender, any other name a new word."""
        for names in (WOMEN, MEN):
            if name in names:
                return names[self.step(names.index(name), len(names), names[0])]
        new = self.form(name, "name")
        while new in WOMEN or new in MEN:
            new = self.form(new, "name")
        return new

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates for all personal data, and how many."""
        count = 0

        def changed(new: str) -> str:
            nonlocal count
            count += 1
            return new

        if re.search(r"[=:]", text):
            text = SECRET.sub(lambda m: changed(m[0][:m.start(1) - m.start()] + self.secret(m[1])
                                                + m[0][m.end(1) - m.start():]), text)
        if re.search(r"[0-9@]", text):
            text = NUMBERED.sub(lambda m: changed(getattr(self, m.lastgroup)(m[0])), text)
        named = {w for m in NAME.finditer(text) for w in re.findall(CAPITALISED, re.sub(rf"^{TITLES} ", "", m[0]))}
        if named:
            # Later mentions of a person by one name follow the first.
            mention = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(named, key=len, reverse=True))})(?!\w)")
            text = mention.sub(lambda m: changed(self.word(m[0])), text)
        return text, count


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of the session's setting, or a random one for this run."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(16)


def with_surrogates(text: Column, key: str) -> Column:
    """A text column without personal data, as a struct of the new text and the
    number of replacements. A null text stays null and has none."""

    @F.arrow_udf("text string, replaced int")
    def rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Surrogates(key)
        for batch in texts:
            new, counts = [], []
            for part in slices(batch):
                for t in part.to_pylist():
                    found = own.replace(t) if t else (t, 0)
                    new.append(found[0])
                    counts.append(found[1])
            yield pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(counts, pa.int32())],
                                             names=["text", "replaced"])

    return rows(text)


def replace_private(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in the ``text`` column; the rest stays."""
    return documents.withColumn(text, with_surrogates(F.col(f"`{text}`"), key).getField("text"))


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and how many each has.

    Surrogates are the same from run to run where the session sets a key.
    """
    key = surrogate_key(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (documents.select("doc_id", with_surrogates(F.col("text"), key).alias("new"))
            .select("doc_id", "new.text", "new.replaced"))
