"""Personal data in texts, found with DataFrame functions only.

Regular expressions propose spans, checksums and ranges confirm them (Luhn for payment cards,
modulo 97 for bank accounts), and words shortly before a span raise its score.  E-mail and IP
addresses, cards and international phone numbers are reported whatever their score; bank
accounts and local phone numbers only from MIN_SCORE on.

The patterns give the leftmost matches that don't overlap, but never go back over a run of
characters, so that very long runs take time in proportion to their length.  Bank accounts are
tried at every place where one may start, and end where their country's length has it.

Odd input: a null or empty text has no spans; texts are searched whole; repeated rows are
searched alike.  Positions count code points, and the end is exclusive.  All columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.columns import free_name

MIN_SCORE = 0.5
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # cheap pattern without which a text has no match
    context: str
    score: float  # of a confirmed span without context
    always: bool = True
    ahead: int = 0  # if set, a match is only so many characters long and looks ahead at the span, its first group


#: Characters of a bank account number by country, without spaces.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}"
                 for n, codes in IBAN_LENGTHS.items())


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         "mail|contact|write", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", r"[0-9](?:[\x20-]?[0-9]){15}", "card|visa|credit|payment", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "phone|tel|call|mobile|fax", 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}", r"[A-Z]{2}[0-9]{2}",
         "iban|account|bank|konto", 0.8, always=False, ahead=2),
    Kind("local_phone", r"(?<![0-9A-Za-z+)-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])",
         r"[0-9]{3}-[0-9]{4}", "phone|tel|call|mobile|fax", 0.2, always=False),
]
BASE = [k.name for k in KINDS if k.always]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod97(iban: Column) -> Column:
    """Remainder of a bank account number, its first four characters moved to the end and letters as 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (total * 10 + code - 48) % 97).otherwise((total * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add)


def confirmed(kind: str, text: Column) -> Column:
    """Whether what a pattern proposes passes the kind's checks."""
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            F.split(text, r"\."), lambda p: F.coalesce(F.right(p, F.lit(9)).cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return _mod97(text) == 1 if kind == "iban" else F.lit(True)


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _found(text: Column, kind: Kind, min_score: float) -> Column:
    """Spans of one kind: what lies between the matches gives their places, and only confirmed ones are kept."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(SPANS).alias("spans"))

    def step(now: Column, part: Column) -> Column:
        begin, value = now["at"] + F.length(part["gap"]), part["value"]
        before = F.right(F.concat(now["before"], part["gap"]), F.lit(CONTEXT_CHARS))
        taken = F.left(value, F.lit(kind.ahead)) if kind.ahead else value
        near = before.rlike(rf"(?i)\b(?:{kind.context})")
        score = F.when(near, F.lit(kind.score + (1 - kind.score) / 2)).otherwise(F.lit(kind.score))
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"), score.alias("score"))
        good = confirmed(kind.name, value) if kind.always else confirmed(kind.name, value) & (score >= min_score)
        return F.when(value.isNull(), now).otherwise(F.struct(
            (begin + F.length(taken)).alias("at"), F.right(F.concat(before, taken), F.lit(CONTEXT_CHARS)).alias("before"),
            F.when(good, F.array_append(now["spans"], span)).otherwise(now["spans"]).alias("spans")))

    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead > 0))).alias("value"))
    found = F.when(text.rlike(kind.hint), F.aggregate(parts, start, step, lambda now: now["spans"]))
    return F.coalesce(found, F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "spans",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """The documents with an array of spans (kind, start, end, score), by kind and then by place."""
    return docs.withColumn(out_col, F.concat(*(_found(docs[text_col], kind, min_score) for kind in KINDS)))


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; of spans that overlap, the first."""
    spans = free_name(docs, "spans")
    found = find_personal_data(docs, text_col, spans, min_score)
    text = F.col(text_col)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(now: Column, s: Column) -> Column:
        gap = F.substring(text, now["at"] + 1, s["start"] - now["at"])
        return F.when(s["start"] < now["at"], now).otherwise(F.struct(
            s["end"].alias("at"), F.concat(now["out"], gap, F.lit("<"), s["kind"], F.lit(">")).alias("out")))

    masked = F.aggregate(ordered, start, step, lambda now: F.concat(now["out"], F.substr(text, now["at"] + 1)))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)
