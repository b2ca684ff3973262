"""Personal data: patterns propose, checksums confirm, context adjusts.

Everything is built from DataFrame functions.  A pattern's matches and the
text between them come from one extraction and one split, and their lengths
give the positions.  Card numbers must pass the Luhn check and account numbers
(IBAN) leave remainder 1 modulo 97.  Words near a span raise its score.

The patterns are written so that they need no backtracking: a run of
characters is taken whole, and is tried only from its start or from the end of
the match before it.  That finds the same matches as trying every position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a cheap test, and context words."""

    name: str
    pattern: str
    needs: str
    context: str
    score: float


#: Length of an IBAN and the countries that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: An account number as long as its country's are, so that text after it is not taken for a part of it.
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}+" for length, countries in IBAN_LENGTHS.items())

#: In the order in which spans are listed.  ``needs`` is text without which nothing can match.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"mail|contact|write|reply", 0.9),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\bip\b|host|server|address|login", 0.6),
    # Shorter runs of digits are never card numbers, and would only cost time.
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "", r"card|visa|credit|debit|payment|expires|cvv", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", r"phone|tel|call|mobile|cell|fax|whatsapp", 0.7),
    Kind("iban", rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Z0-9])", "", r"iban|account|bank|transfer|konto|compte", 0.8),
)
#: Characters on either side of a span that are searched for context words.
NEARBY = 48
#: Matches whose positions are added up together.
BLOCK = 64


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn check: from the right, every second digit doubled, the sum divisible by 10."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """IBAN check: first four characters moved to the end, letters as 10 to 35, remainder 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod97_valid(match)
    return F.lit(True)


def _running_sums(sizes: Column) -> Column:
    """Running sums of an array, with a starting 0.

    Extending an array copies it, so sums are built for blocks first and then
    for their totals; the time grows nearly in proportion to the length.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    starts = F.sequence(F.lit(0), F.size(sizes), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: sums(F.slice(sizes, at + 1, BLOCK)))
    before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    # Zipped, so that neither is computed again for every element.
    both = F.arrays_zip(blocks.alias("sums"), before.alias("before"))
    moved = F.transform(both, lambda b: F.transform(F.slice(b["sums"], 1, BLOCK), lambda n: n + b["before"]))
    return F.flatten(F.filter(moved, lambda b: b.isNotNull()))


def _spans(matches: Column, gaps: Column, kind: Kind) -> Column:
    """Confirmed matches as (kind, start, end, score), positions in code points."""
    places = F.arrays_zip(
        matches.alias("match"),
        _running_sums(F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))).alias("before"))

    def describe(place: Column, i: Column) -> Column:
        match = place["match"]
        start = place["before"] + F.length(F.get(gaps, i))
        # The text around a match, its neighbours included.
        left = F.right(F.concat(F.coalesce(F.get(matches, i - 1), F.lit("")), F.get(gaps, i)), F.lit(NEARBY))
        right = F.left(F.concat(F.get(gaps, i + 1), F.coalesce(F.get(matches, i + 1), F.lit(""))), F.lit(NEARBY))
        near = F.lower(F.concat(left, F.lit(" "), right)).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, 1 - kind.score).otherwise(0.0) * 0.75
        return F.when(match.isNotNull() & _confirmed(kind.name, match), F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), F.round(score, 3).alias("score")))

    return F.filter(F.transform(places, describe), lambda s: s.isNotNull())


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal") -> DataFrame:
    """Replace ``text`` by ``output``: spans of personal data in each whole text.

    A span has kind, start, exclusive end (code points) and a score from 0 to
    1; spans are listed by kind, then start.  Null and empty texts have none.
    Other columns and repeated rows stay; a column named like the output is
    replaced.
    """
    kept = [c for c in docs.columns if c not in (text, output)]
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    found = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = found.select("*", *[
        F.when(F.contains("_text", F.lit(k.needs)) if k.needs else F.lit(True), F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)))
        .alias(f"_m_{k.name}") for k in KINDS])
    found = found.select("*", *[F.when(F.size(f"_m_{k.name}") > 0, F.split("_text", k.pattern)).alias(f"_g_{k.name}") for k in KINDS])
    spans = [F.when(F.size(f"_m_{k.name}") > 0, _spans(F.col(f"_m_{k.name}"), F.col(f"_g_{k.name}"), k)).otherwise(none)
             for k in KINDS]
    return found.select(*kept, F.concat(*spans).alias(output))
