"""Personal data in texts: by fixed patterns, and by the contexts these induce.

E-mail addresses, IP addresses, card and phone numbers that strict patterns
find are the seeds. The two words before a seed form a lexical pattern.
Patterns and identifiers make a graph: a pattern is trusted for a kind of data
if most of the distinct identifiers behind it are of that kind, and an
identifier that no strict pattern covers (a phone number without its country code,
say) is trusted if a trusted pattern stands before it. Scores are passed back and
forth a few times, so that identifiers found early support further patterns.

Everything is a DataFrame or SQL expression. The strict patterns are written so
that no text makes them backtrack for long: look-behinds keep a failed run of
characters from being tried again from its middle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.arrays import bound, running
from urbanlens.llm.joins import join_spread
from urbanlens.llm.rows import free_name, row_key
from urbanlens.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# six digits or more with separators, or an address with its signs written out
LOOSE = (r"(?<![\w.+@-])\(?[0-9](?:[ ().:/-]{0,2}[0-9]){5,24}(?!\w)"
         r"|(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,64}+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64}+){1,8}+")
ROUNDS = 3
CONFIDENCE = 0.8
CONTEXT = 80
PIECE = 4096

_SPAN = "struct<start: int, end: int, value: string, before: string>"


def _found(text: Column, pattern: str, needed: str) -> Column:
    """Every match of a pattern with its place (characters) and the text shortly before it."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"),
                             F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))

    pairs = F.filter(F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))),
                     lambda pair: pair["hit"].isNotNull())
    return F.when(text.rlike(needed), running(pairs, F.lit(0), place, _SPAN)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _meets(spans: Column, other: Column) -> Column:
    """Whether a span overlaps one of ``spans``, which are in order and apart: found by halving."""
    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        before = F.coalesce(F.get(spans, middle)["end"] <= other["start"], F.lit(False))
        return F.struct(F.when(before, F.least(middle + 1, state["high"])).otherwise(state["low"]).alias("low"),
                        F.when(before, state["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))
    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda state: state["low"])
    return F.coalesce(F.get(spans, first)["start"] < other["end"], F.lit(False))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has the right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """The valid matches of one kind's pattern in a text, in order."""
    needed = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}[kind]
    return F.filter(_found(text, PATTERNS[kind], needed), lambda span: _valid(kind, span["value"]))


def _lexical(before: Column) -> Column:
    """The last two words before an identifier, without case and digits; null if there are fewer."""
    words = F.regexp_extract(F.regexp_replace(F.lower(before), "[0-9]", "#"), r"(\S+\s+\S+)\s*$", 1)
    return F.nullif(F.regexp_replace(words, r"\s+", " "), F.lit(""))


def induced(mentions: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Identifiers that trusted contexts reveal: (value, kind).

    ``mentions`` holds (value, kind, pattern), kind being null where no strict
    pattern decided. A pattern's confidence in a kind is the summed score of its
    identifiers of that kind over their number plus one, so it takes four alike
    seeds at least to reach 0.8.
    """
    edges = checkpointed(mentions.where("pattern is not null").distinct())
    sizes = edges.groupBy("pattern").agg((F.count_distinct("value") + 1).alias("size"))
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("kind is null").select("pattern", "value")
    scores, found = seeds, None
    for _ in range(rounds):
        trusted = (edges.select("pattern", "value").distinct().join(scores, "value").groupBy("pattern", "kind")
                   .agg(F.sum("score").alias("support")).join(sizes, "pattern")
                   .select("pattern", "kind", (F.col("support") / F.col("size")).alias("score")).where(F.col("score") >= confidence))
        found = checkpointed(unknown.join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
                             .select("value", "best.kind", "best.score"))
        scores = seeds.unionByName(found.join(seeds, "value", "left_anti"))
    return found.select("value", "kind")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every row of ``docs``.

    Returns the id, ``row`` (the row's key, see ``row_key``), ``strict`` and
    ``spans``: arrays of (kind, start, end), places in characters, end exclusive,
    ordered by kind (e-mail, ip, card, phone) and start. ``strict`` has what the
    fixed patterns find; ``spans`` has that and what contexts reveal. Null and
    empty texts have empty arrays. Rows that repeat id and text have equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                          *[strict_spans(text, kind).alias(kind) for kind in KINDS],
                          _found(text, LOOSE, r"[0-9](?:[^0-9A-Za-z]{0,2}[0-9]){5}|[\[(]at[\])]").alias("loose"))
    apart = F.filter("loose", lambda x: ~reduce(or_, [_meets(F.col(kind), x) for kind in KINDS]))
    found = checkpointed(columns.withColumn("loose", apart))

    def mentions(column: str, kind: Column) -> DataFrame:
        return (found.where(F.size(column) > 0).select("row", F.explode(column).alias("s"))
                .select("row", kind.alias("kind"), F.lower("s.value").alias("value"), _lexical(F.col("s.before")).alias("pattern"),
                        "s.start", "s.end"))

    loose = mentions("loose", F.lit(None).cast("string"))
    known = loose
    for kind in KINDS:
        known = known.unionByName(mentions(kind, F.lit(kind)))
    revealed = (join_spread(loose.drop("kind"), induced(known.select("value", "kind", "pattern")), ["value"], ["row", "start"])
                .where("kind is not null")
                .select("row", F.struct(_order("kind").alias("rank"), "start", "end", "kind").alias("span")).distinct()
                .groupBy("row").agg(F.collect_list("span").alias("more")))
    strict = F.concat(*map(_ranked, KINDS))
    return (found.select("id", "row", strict.alias("strict")).join(revealed, "row", "left")
            .select(F.col("id").alias(id_col), "row", _plain(F.col("strict")).alias("strict"),
                    _plain(F.sort_array(F.concat("strict", F.coalesce("more", F.array().cast(
                        "array<struct<rank: int, start: int, end: int, kind: string>>"))))).alias("spans")))


def _ranked(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"),
                                                s["end"].alias("end"), F.lit(kind).alias("kind")))


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _order(kind: str) -> Column:
    return (F.array_position(F.array(*map(F.lit, KINDS)), F.col(kind)) - 1).cast("int")


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    All rows and columns stay; null texts stay null. Where spans overlap, the one that starts first is named.
    """
    key, found = free_name(docs, "_row"), free_name(docs, "_spans")
    spans = (personal_data(docs, id_col, text_col).where(F.size("spans") > 0).dropDuplicates(["row"])
             .select(F.col("row").alias(key), F.array_sort(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias(found)))
    text = F.col(text_col)

    def clean(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
            return F.substring(near, start - first * PIECE + 1, end - start)

        def cut(at: Column, span: Column) -> tuple[Column, Column]:
            mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(between(at, span["start"]), mark)).otherwise("")

        rest = between(F.array_max(F.transform(found, lambda s: s["end"])), F.char_length(text))
        return F.concat(F.array_join(running(F.col(found), F.lit(0), cut, "string"), ""), rest)

    # counting characters from the start of a long text for every span would take too long
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return (docs.withColumn(key, row_key(id_col, text_col)).join(spans, key, "left")
            .withColumn(text_col, F.when(F.col(found).isNull(), text).otherwise(bound(pieces, clean))).select(*docs.columns))
