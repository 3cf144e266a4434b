"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything runs as SQL expressions inside the scan's stage: no shuffle, no
Python.  A pattern splits the text into matches and the pieces between them, so
positions are running totals of lengths and the words before a match are at the
end of the pieces and matches in front of it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table

#: Characters before a match in which context words count.
CONTEXT_CHARS = 60
CONTEXT_BONUS = 0.4
THRESHOLD = 0.5
#: Matches that can end within those characters: every match has two characters at least.
_NEAR_MATCHES = CONTEXT_CHARS // 2
_BLOCK = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, although ``use`` refers to it often."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _totals_before(values: Column) -> Column:
    """Sum of all earlier elements at each element, in two levels so that long arrays stay cheap."""
    def within(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")),
                             lambda b: _total(F.slice(v, b * _BLOCK + 1, _BLOCK)))
        starts = _bound(blocks, lambda s: F.transform(s, lambda _, b: _total(F.slice(s, F.lit(1), b))))
        return _bound(starts, lambda s: F.transform(
            v, lambda _, i: F.get(s, F.floor(i / _BLOCK).cast("int"))
            + _total(F.slice(v, i - i % _BLOCK + 1, i % _BLOCK))))
    return _bound(values, within)


def _octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten; blanks and hyphens are skipped."""
    def total(digits: Column) -> Column:
        def add(acc: Column, k: Column) -> Column:
            digit = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
            return acc + digit - F.when(digit > 9, 9).otherwise(0)
        return F.length(digits).between(16, 19) & (
            F.aggregate(F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))), F.lit(0), add) % 10 == 0)
    return _bound(F.regexp_replace(match, "[^0-9]", ""), total)


def mod97(match: Column) -> Column:
    """An account number of 15 to 34 characters whose rearranged value leaves 1 modulo 97."""
    def check(text: Column) -> Column:
        moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4))

        def add(acc: Column, char: Column) -> Column:
            code = F.ascii(char)
            return F.when(code < 65, acc * 10 + code - 48).otherwise(acc * 100 + code - 55) % 97
        return F.length(text).between(15, 34) & (F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1)
    return _bound(F.replace(match, F.lit(" "), F.lit("")), check)


def _phone_digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)


class Kind(NamedTuple):
    name: str
    hint: str  # a text without a match of this cheap pattern has no span of the kind
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str  # words before a match that raise its score


#: ``\\G`` (where the last match ended) and the look-behinds only let a match begin where a run of its
#: characters begins.  A later start in the same run cannot match either, so results are those of the
#: plain pattern, without rescanning long runs from each of their characters.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, r"e-?mail|contact|write|schreib|correo|courriel"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _octets, 0.6, r"\bip\b|address|host|server|adresse"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++",
         luhn, 0.7, r"card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         _phone_digits, 0.6, r"phone|call|tel|fax|mobil|cell"),
    Kind("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, 0.8, r"iban|account|konto|cuenta|compte"),
    Kind("secret", r"[A-Za-z0-9_-]{32}", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,}+(?![A-Za-z0-9_-])",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.2, r"token|secret|passw|api.?key|bearer"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _end(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _contexts(parts: Column) -> Column:
    """The last characters before each match, earlier matches included."""
    ends = F.transform(parts["matches"], lambda m, i: _end(F.concat(F.get(parts["pieces"], i), m)))

    def before(ends: Column) -> Column:
        def one(piece: Column, i: Column) -> Column:
            count = F.least(i, F.lit(_NEAR_MATCHES))
            earlier = F.array_join(F.slice(ends, i - count + 1, count), "")
            return _end(F.when(F.length(piece) >= CONTEXT_CHARS, piece).otherwise(F.concat(earlier, piece)))
        return F.transform(parts["pieces"], one)
    return _bound(ends, before)


def _score(kind: Kind, context: Column) -> Column:
    near = F.lower(context).rlike(kind.context)
    return F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0))


def _accepted(kind: Kind, match: Column, context: Column) -> Column:
    return match.isNotNull() & kind.confirmed(match) & (_score(kind, context) >= THRESHOLD)


def _split(text: Column, kind: Kind) -> Column:
    return F.struct(F.split(text, kind.pattern, -1).alias("pieces"),
                    F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"))


def kind_spans(text: Column, kind: Kind) -> Column:
    """Accepted spans of one kind, in text order: kind, start, end (code points, end exclusive), score."""
    def locate(parts: Column) -> Column:
        steps = F.transform(parts["matches"], lambda m, i: (F.length(F.get(parts["pieces"], i)) + F.length(m))
                            .cast("long"))

        def spans(before: Column, contexts: Column) -> Column:
            def one(m: Column, i: Column) -> Column:
                start = F.get(before, i) + F.length(F.get(parts["pieces"], i))
                return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                                (start + F.length(m)).alias("end"), _score(kind, F.get(contexts, i)).alias("score"),
                                kind.confirmed(m).alias("ok"))
            return F.filter(F.transform(parts["matches"], one), lambda s: s["ok"] & (s["score"] >= THRESHOLD))
        return _bound(_contexts(parts), lambda contexts: _bound(_totals_before(steps), lambda b: spans(b, contexts)))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double,ok:boolean>>")
    return F.when(text.rlike(kind.hint), _bound(_split(text, kind), locate)).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All accepted spans of a text, by kind in the order of ``KINDS``, then by start.  Null: none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*[kind_spans(text, k) for k in KINDS])


def masked(text: Column, kind: Kind) -> Column:
    """The text with each accepted match of one kind replaced by the kind's name in brackets."""
    def rebuild(parts: Column) -> Column:
        label = F.lit(f"[{kind.name.upper()}]")
        return _bound(_contexts(parts), lambda contexts: F.array_join(F.transform(
            parts["pieces"], lambda piece, i: F.concat(
                piece, F.coalesce(F.when(_accepted(kind, F.get(parts["matches"], i), F.get(contexts, i)), label)
                                  .otherwise(F.get(parts["matches"], i)), F.lit("")))), ""))
    return F.when(text.rlike(kind.hint), _bound(_split(text, kind), rebuild)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked, kind after kind; null texts stay null."""
    for kind in KINDS:
        docs = docs.withColumn(text, masked(F.col(text), kind))
    return docs


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, the array of personal-data spans, for every input row.

    Null and empty texts have no spans; repeated rows are reported each; other
    columns are ignored.
    """
    return docs.select("doc_id", personal_spans(F.col(text)).alias("found"))


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, span list and digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_count(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
