"""Personal data and secrets replaced by keyed surrogates, all in Spark expressions.

A surrogate is a keyed permutation of the entity's own letters and digits: halves of
the text shift each other's characters in turn, each within its own alphabet.  So an
entity gets the same surrogate everywhere, two entities never share one, and case,
script, separators and length stay.  Titles and the gendered ends of names stay too.

Names are recognised by a title.  The same text's other mentions of such a name, whole or
in part, are replaced alike.  Names that have no title anywhere in a text stay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import configure

#: Characters that replace one another.  Other letters and digits: see _neighbours.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "āăąæēėęěīįıøōőœūůűų", "ĀĂĄÆĒĖĘĚĪĮØŌŐŒŪŮŰŲ",
             "çćčďđðğģķļľłñńņňŕřśşšșßţťțþýźżž", "ÇĆČĎĐÐĞĢĶĻĽŁÑŃŅŇŔŘŚŞŠȘŢŤȚÞÝŹŻŽ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
             "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
HEX = ["0123456789", "abcdef", "ABCDEF"]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_GROUP = "[0-9A-Fa-f]{1,4}"
_TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|Signor|Signora|"
           "Господин|Госпожа|Κύριος|Κυρία")
#: A capitalised word, or one in a script without capitals; the 's of a genitive is not part of it.
_NAME = r"(?:\p{Lu}(?=[\p{L}'’-])[\p{L}\p{M}]*+(?:['’-]\p{L}[\p{L}\p{M}]++)*+|\p{Lo}[\p{Lo}\p{M}]*+)"
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+[1-9](?:[ ./()-]{0,2}\d){7,14}",  # any country, grouped in any way
    # a leading 0 and an area code, but no date
    r"(?!\d\d?[ ./-]\d\d?[ ./-]\d{4}(?!\d))\(?0[1-9](?:[ ./()-]{0,2}\d){7,10}",
    r"[2-9]\d{2}[2-9]\d{6}",  # North America, ungrouped
    r"[6-9]\d{2}(?:(?:[ -]?\d{3}){2}|(?:[ -]?\d{2}){3})",  # Spain
]
#: Kinds of entities, in the order in which they are tried, as Java expressions.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,24}(?![\w-])",
    "secret": r"""(?<!\w)(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?[^\s"',;]{6,}+""",
    "access_key": r"(?<!\w)(?:AKIA|ASIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9-]{12,}+(?!\w)",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "ipv6": rf"(?<![\w:.])(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![\w:])",
    "social_security": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?!\w|[.-]\d)",
    "phone": rf"(?<![\w.+]|\d[,/-])(?:{'|'.join(_PHONES)})(?!\w|[.,]\d)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "name": rf"(?<![\p{{L}}])(?:{_TITLES})\.? {_NAME}(?: {_NAME}){{0,2}}",
}
_ANY = "|".join(PATTERNS.values())
#: A text without any of these has no entity, which is much quicker to tell.
_SIGNS, _WORDS = "[0-9@=:]", [*_TITLES.split("|"), "AKIA", "ASIA", "ghp_", "sk-", "xox"]
#: What of an entity stays in front: key names, titles, prefixes, first digits, and country
#: codes or the 0 in their place, so that both forms of a phone number stay alike.
_FRONT = {"secret": r"""^(\w+[_-]?\w*\s*[=:]\s*["']?)""", "access_key": r"^(AKIA|ASIA|ghp_|sk-|xox[bp]-)",
          "phone": rf"^({_COUNTRY}[ .-]?(?:\(0\))?|\(?0)", "card": r"^(\d)", "name": rf"^((?:{_TITLES})\.? )"}

#: What stays at the end; a card number gets a new last digit with the old check sum.
_BACK = {"email": r"(\.[A-Za-z]+)$", "card": r"(\d)$"}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _letters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _shift(characters: Column, by: Column, step: Column, hexadecimal: Column) -> Column:
    """Each character moved on (back for a negative ``step``) in its alphabet by a hash of
    ``by`` and its place.  A ``step`` of 0 moves by the place alone, but never by nothing."""
    def moved(c: Column, i: Column) -> Column:
        def pick(letters: Column) -> Column:
            size = F.length(letters)
            turn = F.when(step == 0, F.pmod(i, F.greatest(size - 1, F.lit(1))) + 1).otherwise(F.pmod(F.xxhash64(by, i), size) * step)
            return F.substring(letters, F.pmod(F.instr(letters, c) - 1 + turn, size).cast("int") + 1, F.lit(1))

        return _let(F.coalesce(_alphabet(c, HEX, hexadecimal), _alphabet(c, ALPHABETS, ~hexadecimal), _neighbours(c)), pick)

    return F.transform(characters, moved)


def _alphabet(c: Column, alphabets: list[str], use: Column) -> Column:
    return F.when(use, F.get(F.filter(F.array(*map(F.lit, alphabets)), lambda letters: F.contains(letters, c)), F.lit(0)))


def _neighbours(c: Column) -> Column:
    """The alphabet of a letter or digit that ALPHABETS doesn't hold: those of its kind among
    the 64 characters around it in Unicode."""
    kind = F.when(c.rlike(r"\p{Lu}"), r"\p{Lu}").when(c.rlike(r"\p{Ll}"), r"\p{Ll}").when(c.rlike(r"\p{Nd}"), r"\p{Nd}").otherwise(r"[\p{Lo}\p{Lm}\p{Lt}]")
    start = F.floor(F.ascii(c) / 64) * 64
    around = F.transform(F.array(*map(F.lit, range(64))), lambda n: F.decode(F.unhex(F.lpad(F.hex(start + n), 8, "0")), "UTF-32"))
    return F.array_join(F.filter(around, lambda x: F.regexp_like(x, kind) & ~F.contains(F.lit("".join(ALPHABETS)), x)), "")


def _permuted(text: Column, key: str, hexadecimal: Column) -> Column:
    """``text`` with its letters and digits permuted, and everything else in place."""
    keep = r"[^\p{L}\p{Nd}]"

    def halves(characters: Column) -> Column:
        half = F.floor((F.size(characters) + 1) / 2).cast("int")
        return F.struct(F.slice(characters, F.lit(1), half).alias("a"), F.slice(characters, half + 1, F.size(characters) - half).alias("b"))

    # Two keyed steps forward, one that moves every character, and the two steps back: as
    # the middle one leaves nothing in place, no text is its own surrogate.
    steps = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(step).alias("by")) for n, step in ((0, 1), (1, 1), (2, 0), (1, -1), (0, -1))])
    secret = lambda n, other: F.sha2(F.concat_ws("\n", F.lit(key), n.cast("string"), F.array_join(other, "")).cast("binary"), 256)
    core = F.aggregate(
        steps, _let(_letters(F.regexp_replace(text, keep, "")), halves),
        lambda s, x: F.struct(s["b"].alias("a"), _let(secret(x["n"], s["b"]), lambda by: _shift(s["a"], by, x["by"], hexadecimal)).alias("b")),
        lambda s: F.concat(s["b"], s["a"]))
    return F.aggregate(
        _letters(text), F.struct(F.lit("").alias("out"), core.alias("rest")),
        lambda s, c: F.when(c.rlike(keep), F.struct(F.concat(s["out"], c).alias("out"), s["rest"].alias("rest")))
        .otherwise(F.struct(F.concat(s["out"], s["rest"][0]).alias("out"), F.slice(s["rest"], F.lit(2), F.size(s["rest"])).alias("rest"))),
        lambda s: s["out"])


def _luhn(text: Column) -> Column:
    """The Luhn sum of the digits in ``text`` modulo 10; 0 for valid card numbers."""
    digits = F.reverse(_letters(F.regexp_replace(text, r"\D", "")))
    values = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10


def _octets(text: Column, key: str) -> Column:
    """An address with both halves shifted by each other."""
    start = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))

    def step(s: Column, n: Column) -> Column:
        moved = lambda k: F.pmod(s[k] + F.pmod(F.xxhash64(F.lit(key), n, s[2], s[3], F.lit(k)), F.lit(256)), F.lit(256)).cast("int")
        return F.array(s[2], s[3], moved(0), moved(1))

    return F.array_join(F.aggregate(F.array(*map(F.lit, range(4))), start, step), ".")


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity: a text that one of PATTERNS matches whole, or a name
    without its title."""
    kinds = F.array(*map(F.lit, PATTERNS))
    own = F.get(F.filter(F.zip_with(kinds, F.array(*map(F.lit, PATTERNS.values())), lambda kind, pattern: F.when(
        F.regexp_like(entity, F.concat(F.lit("^(?:"), pattern, F.lit(")$"))), kind)), lambda kind: kind.isNotNull()), F.lit(0))
    return _let(F.coalesce(own, F.lit("name")), lambda kind: _replaced(kind, entity, key))


def _replaced(kind: Column, entity: Column, key: str) -> Column:
    """Front and back stay; what is between is permuted, names and addresses part by part."""
    pick = lambda table: reduce(lambda rest, item: F.when(kind == item[0], item[1]).otherwise(rest), table.items(), F.lit("^()"))
    kept = F.struct(*[F.call_function("regexp_extract", entity, pick(table), F.lit(1)).alias(name)
                      for name, table in (("front", _FRONT), ("back", _BACK))])
    # the last letter of every capitalised name stays, which tells the gender in many languages
    ends = lambda part: F.when((kind == "name") & part.rlike(r"^\p{Lu}"), 1).otherwise(0)
    between = F.when(kind == "name", " ").when(kind == "email", "@").otherwise("\n")

    def new_middle(middle: Column) -> Column:
        hexadecimal = (kind == "ipv6") | (kind == "secret") & middle.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
        return F.call_function("array_join", F.transform(F.split(middle, between), lambda part: F.concat(
            _permuted(F.substring(part, F.lit(1), F.length(part) - ends(part)), key, hexadecimal), F.right(part, ends(part)))), between)

    def joined(x: Column) -> Column:
        middle = F.substring(entity, F.length(x["front"]) + 1, F.length(entity) - F.length(x["front"]) - F.length(x["back"]))
        return _let(F.concat(x["front"], _let(middle, new_middle)), lambda new: F.concat(new, F.when(
            kind == "card", F.pmod(_luhn(entity) - _luhn(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")).otherwise(x["back"])))

    return F.when(kind == "ip", _octets(entity, key)).otherwise(_let(kept, joined))


def _with_mentions(found: Column) -> Column:
    """The expression of all entities in a text where ``found`` are those of PATTERNS: names
    are also found without their titles, whole or in part."""
    title = rf"^(?:{_TITLES})\.? (?=\p{{Lu}})"
    names = F.transform(F.filter(found, lambda x: x.rlike(title)), lambda x: F.split(F.regexp_replace(x, title, ""), " "))
    parts = F.array_sort(F.array_distinct(F.filter(F.flatten(names), lambda x: F.length(x) > 1)))

    def expression(parts: Column) -> Column:
        one = F.concat(F.lit("(?:"), F.array_join(parts, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
        return F.when(F.size(parts) > 0, F.concat(F.lit(_ANY + r"|(?<![\p{L}\p{N}_])"), one, F.lit("(?: "), one, F.lit("){0,2}"))).otherwise(F.lit(_ANY))

    return _let(parts, expression)


def with_surrogates(docs: DataFrame, key: str, text: str = "text", entities: str = "entities") -> DataFrame:
    """``docs`` with all entities in ``text`` replaced, and ``entities``: an array of
    (entity digest, surrogate) in the order of the text.

    Null texts stay null.  Everything between entities stays as it is.  Repeated rows
    give equal results; other columns stay, but one called ``entities`` is replaced.
    """
    configure(docs.sparkSession)
    found, every, new = (f"_{name}{'_' * len(''.join(docs.columns))}" for name in ("found", "any", "new"))  # longer than any given name
    possible = reduce(lambda a, b: a | b, (F.contains(F.col(text), F.lit(x)) for x in _WORDS), F.col(text).rlike(_SIGNS))
    nothing = F.array().cast("array<string>")
    rows = docs.withColumn(found, F.when(possible, F.regexp_extract_all(F.col(text), F.lit(_ANY), F.lit(0))).otherwise(nothing))
    rows = rows.withColumn(every, F.when(F.size(found) > 0, _with_mentions(F.col(found))).otherwise(F.lit(_ANY)))
    rows = rows.withColumn(found, F.when(F.col(every) != _ANY, F.regexp_extract_all(F.col(text), F.col(every), F.lit(0))).otherwise(F.col(found)))
    rows = rows.withColumn(new, F.when(F.size(found) > 0, F.transform(found, lambda x: surrogate(x, key))).otherwise(nothing))
    gaps = F.split(F.col(text), F.col(every), -1)
    whole = F.array_join(F.flatten(F.zip_with(gaps, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    pairs = F.zip_with(found, new, lambda a, b: F.struct(F.sha2(F.regexp_replace(a, r"^[^\p{L}\p{N}]+", "").cast("binary"), 256).alias("entity"), b.alias("surrogate")))
    return (rows.withColumn(text, F.when(F.size(new) > 0, whole).otherwise(F.col(text)))
            .withColumn(entities, pairs).drop(found, every, new))


def collisions(replaced: DataFrame, entities: str = "entities") -> DataFrame:
    """Surrogates that stand for more than one entity of ``replaced``; none should."""
    pairs = replaced.select(F.explode(entities).alias("x")).select("x.*").distinct()
    return pairs.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n_entities")).where("n_entities > 1")
