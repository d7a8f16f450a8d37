"""Finds personal data in texts, with its place, and rates how sure each find is.

Patterns propose spans, checksums confirm them, and words close by raise the score.
Offsets are code points, the end exclusive. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import free_name, table, text_or_empty

#: Length of an account number without spaces: the countries that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of each country's own length, so that none runs on into the words after it."""
    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return r"(?:\x20?[A-Z0-9]{4}){%d}" % fours + (r"\x20?[A-Z0-9]{%d}" % left if left else "")

    kinds = (f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, codes in IBAN_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})\b"


#: kind: (cheap test that every matching text passes, pattern, words close by that confirm it).
#: Possessive quantifiers and the look-behinds keep each search linear in the text.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "mail|contact|write|kontakt|correo|courriel"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server|login"),
    "card": (r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?+[0-9])++", "card|visa|master|amex|credit|debit|karte|tarjeta|carte"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax|anruf|llama|appel"),
    "iban": ("[A-Z]{2}[0-9]{2}", _iban_pattern(),
             "iban|bank|account|konto|cuenta|compte"),
}
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"
BASE_KINDS = ("email", "ip", "card", "phone")
UP_TO_255 = "^0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"
#: Scores before and after a confirming word is found close by.
PLAIN_SCORE, CHECKED_SCORE, CONTEXT_BONUS = 0.5, 0.8, 0.2
#: Characters before and after a span that are searched for confirming words.
BEFORE, AFTER = 40, 20
SUM_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def value(ch: Column, i: Column) -> Column:
        d = ch.cast("int")
        twice = d * 2
        return F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def passes_mod97(code: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, letters counting from A = 10."""
    compact = F.regexp_replace(code, " ", "")
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, ch: Column) -> Column:
        letter = F.ascii(ch) >= 65
        return F.when(letter, (rest * 100 + F.ascii(ch) - 55) % 97).otherwise((rest * 10 + F.ascii(ch) - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_like(p, F.lit(UP_TO_255)))
    if kind == "card":
        return F.when(n.between(13, 19), passes_luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return passes_mod97(match)
    return F.lit(True)


def running_sums(sizes: Column) -> Column:
    """The sum of an array's numbers up to each one, itself included.

    Sums are taken within blocks and over blocks, as each step of one long run would copy all before it.
    """
    def upto(values: Column, start: Column) -> Column:
        sums = F.aggregate(values, F.array(start), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))
        return F.slice(sums, 2, F.size(values))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, v: a + v)

    def in_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SUM_BLOCK))
        blocks = F.transform(starts, lambda at: F.slice(values, at, SUM_BLOCK))
        ends = upto(F.transform(blocks, total), F.lit(0))
        return F.flatten(F.zip_with(blocks, ends, lambda block, end: upto(block, end - total(block))))

    # As the only element of an outer array, `sizes` is computed once and not for each block.
    return F.flatten(F.transform(F.array(sizes), in_blocks))


def _spans(kind: str, hits: Column, gaps: Column) -> Column:
    """The valid matches as structs; `gaps` are the texts between them, one more than `hits`."""
    base = CHECKED_SCORE if kind in ("card", "iban") else PLAIN_SCORE
    before, after = F.slice(gaps, 1, F.size(hits)), F.slice(gaps, 2, F.size(hits))
    ends = running_sums(F.zip_with(before, hits, lambda gap, match: F.length(gap) + F.length(match)))

    def span(m: Column) -> Column:
        near = F.lower(F.concat(F.right(m["before"], F.lit(BEFORE)), F.lit(" "), F.left(m["after"], F.lit(AFTER))))
        score = F.lit(base) + F.when(F.regexp_like(near, F.lit(KINDS[kind][2])), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), (m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"),
                        m["match"].alias("text"), score.alias("score"))

    matches = F.arrays_zip(before.alias("before"), hits.alias("match"), after.alias("after"), ends.alias("end"))
    return F.transform(F.filter(matches, lambda m: _valid(kind, m["match"])), span)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """`docs` with `out_col`: an array of (kind, start, end, text, score), by kind and start.

    Kinds are email, ip, card, phone and iban. A match that fails its check is dropped and not
    tried again shorter. Null and empty texts give an empty array. Texts may be of any length; time
    grows in proportion. Repeated rows each keep theirs. All columns of `docs` stay; one of the same
    name as `out_col` is replaced. An empty table gives an empty result.
    """
    body = free_name(docs, "body")
    df = docs.withColumn(body, text_or_empty(text_col))
    names = {}
    for kind, (hint, pattern, _) in KINDS.items():
        hits, gaps = names[kind] = free_name(df, f"{kind}_hits"), free_name(df, f"{kind}_gaps")
        df = df.withColumn(hits, F.when(F.regexp_like(F.col(body), F.lit(hint)),
                                        F.regexp_extract_all(F.col(body), F.lit(pattern), F.lit(0))))
        df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(F.col(body), pattern)))
    found = [F.when(F.size(hits) > 0, _spans(kind, F.col(hits), F.col(gaps))).otherwise(F.array().cast(SPANS_TYPE))
             for kind, (hits, gaps) in names.items()]
    return df.withColumn(out_col, F.concat(*found)).drop(body, *(n for pair in names.values() for n in pair))


def _count(kind: str) -> Column:
    return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, base, "documents").select("doc_id", "text"))
    base_spans = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_count, BASE_KINDS), F.sha2(span_list(base_spans), 256).alias("base_sha256"),
                        span_list(F.col("personal_data")).alias("spans"), _count("iban"),
                        F.transform("personal_data", lambda s: s["score"]).alias("scores"))
