"""Finds personal data in texts: fixed formats first, then what boosted trees find alike.

Strict patterns with checks (number ranges, check digits) give the base spans,
which always stay.  Looser patterns propose further spans, overlapping ones
included.  Gradient-boosted trees learn from the base spans what the format and
surroundings of personal data look like, without the signs that define the
strict patterns.  Their counterexamples are proposals that can't be of their
kind; one that merely lacks those signs may be personal data and is none.  A
threshold for each kind, calibrated on texts that the trees haven't seen,
decides which proposals join.  All of it runs as Spark SQL expressions and
Spark's own trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters starts or the last match ended, so long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++ ?(?:@|[(\[{]at[)\]}]) ?[\p{L}0-9-]++"
             r"(?:(?:\.| ?[(\[{]dot[)\]}] ?)[\p{L}0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?: ?[(\[]?\.[)\]]? ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]{0,2}[0-9]{1,5}+(?:[ ().\/-]{1,3}[0-9]{2,5}+){2,5}+(?![0-9])",
}
# A text without these can't hold the kind.
TRIGGERS = {"email": r"@|[(\[{]at[)\]}]", "ip": r"[0-9] ?[(\[]?\.", "card": r"[0-9][ ./-]?[0-9]",
            "phone": r"[0-9][ ().\/-]+[0-9]|\+[0-9]"}
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
HINTS = {
    "email": r"(?i)mail|contact|kontakt|correo|courriel",
    "ip": r"(?i)\bip\b|host|server|address|adresse|dirección",
    "card": r"(?i)card|visa|karte|carte|tarjeta",
    "phone": r"(?i)phone|\btel|call|fax|mobil|teléfono",
}
DATE = r"^(?:(?:19|20)[0-9]{2}[ ./-]+[0-9]{1,2}[ ./-]+[0-9]{1,2}|[0-9]{1,2}[ ./-]+[0-9]{1,2}[ ./-]+(?:19|20)[0-9]{2})(?![0-9])"
AROUND = 30  # characters before a span that count as its surroundings


@dataclass(frozen=True)
class Settings:
    """How much the trees learn from and how sure they must be."""

    fit_spans: int = 20_000
    precision: float = 0.95
    trees: int = 10
    depth: int = 3
    bins: int = 50


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the last digit is the check digit of the others."""
    def value(digit: Column, place: Column) -> Column:
        double = digit.cast("int") * (place % 2 + 1)
        return F.when(double > 9, double - 9).otherwise(double)

    single = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    return F.aggregate(F.transform(single, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return _luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _possible(kind: str, match: Column) -> Column:
    """False if a loose match can't be of its kind, however it is written."""
    if kind == "email":
        return match.rlike(r"\p{L}{2}$")
    if kind == "ip":
        return _valid(kind, F.regexp_replace(match, "[^0-9.]", ""))
    if kind == "phone":
        return _valid(kind, match) & ~match.rlike(DATE)
    return _valid(kind, match)


def _matches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``matches`` instead of ``text``: every strict and loose match and what surrounds it.

    ``gap`` is the number of characters between a match and the one before it.
    """
    patterns = [(number, strict, TRIGGERS[kind], (STRICT if strict else LOOSE)[kind])
                for number, kind in enumerate(KINDS) for strict in (True, False)]
    text = F.col("text")
    found = {f"_found{i}": F.when(text.rlike(trigger), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
             for i, (_, _, trigger, pattern) in enumerate(patterns)}
    gaps = {f"_gaps{i}": F.when(F.size(f"_found{i}") > 0, F.split(text, pattern, -1))
            for i, (*_, pattern) in enumerate(patterns)}

    def described(i: int, number: int, strict: bool) -> Column:
        def describe(match: Column, place: Column) -> Column:
            gap = F.get(f"_gaps{i}", place)
            return F.struct(
                F.lit(number).alias("kind"), F.lit(strict).alias("strict"), place.alias("place"),
                F.length(gap).alias("gap"), match.alias("match"), F.substring(gap, -AROUND, AROUND).alias("before"),
                F.substring(F.get(f"_gaps{i}", place + 1), 1, 1).alias("next"))

        return F.transform(f"_found{i}", describe)

    rows = [F.coalesce(described(i, number, strict), F.array()) for i, (number, strict, *_) in enumerate(patterns)]
    return docs.withColumns(found).withColumns(gaps).select(
        *[c for c in docs.columns if c != "text"], F.concat(*rows).alias("matches"))


def _spans(found: DataFrame) -> DataFrame:
    """Base spans (``strict``) and proposals with their places, one row each.

    ``near_base`` and ``near_same`` tell whether a proposal touches a base span,
    and one of its own kind.  All of it takes a few sorts, however many
    matches a text has.
    """
    rows = found.select("row", F.explode("matches").alias("_m")).select("row", "_m.*").repartition("row")
    size = F.length("match")
    ends = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "kind", "strict").orderBy("place"))
    valid = F.coalesce(*[F.when(F.col("kind") == i, _valid(k, F.col("match"))) for i, k in enumerate(KINDS)])
    placed = rows.withColumn("end", ends.cast("int")).withColumn("start", F.col("end") - size).where(~F.col("strict") | valid)

    # Of the base spans that start before a proposal's end, the one that ends last tells whether any touches it.
    order = [F.when(F.col("strict"), F.col("start")).otherwise(F.col("end")), F.col("strict")]

    def touches(*group: str) -> Column:
        before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.coalesce(F.max(F.when(F.col("strict"), F.col("end"))).over(before) > F.col("start"), F.lit(False))

    return placed.select("row", "kind", "strict", "start", "end", "match", "before", "next",
                         touches("row").alias("near_base"), touches("row", "kind").alias("near_same"))


def _features() -> dict[str, Column]:
    match, before = F.col("match"), F.col("before")
    groups = F.filter(F.split(match, "[^0-9]+"), lambda x: x != "")
    sizes = F.transform(groups, F.length)
    hint = F.coalesce(*[F.when(F.col("kind") == i, before.rlike(HINTS[k]).cast("int")) for i, k in enumerate(KINDS)])
    return {
        **{f"is_{kind}": (F.col("kind") == i).cast("int") for i, kind in enumerate(KINDS)},
        "digits": F.length(_digits(match)),
        "letters": F.length(F.regexp_replace(match, r"\P{L}", "")),
        "groups": F.size(groups),
        "largest_group": F.coalesce(F.array_max(sizes), F.lit(0)),
        "smallest_group": F.coalesce(F.array_min(sizes), F.lit(0)),
        "different_digits": F.size(F.array_distinct(F.split(_digits(match), ""))),
        "hinted": hint,
        "after_space": before.rlike(r"(^|\s)$").cast("int"),
        "before_sign": F.col("next").rlike(r"[\p{L}0-9_]").cast("int"),
    }


def _examples(spans: DataFrame) -> DataFrame:
    """``spans`` with the trees' features and, where it is known, whether the span is personal data."""
    possible = F.coalesce(*[F.when(F.col("kind") == i, _possible(k, F.col("match"))) for i, k in enumerate(KINDS)])
    # Neither example nor counterexample: possible data in a place where no base span is.
    label = F.when(F.col("near_same"), 1.0).when(F.col("near_base") | ~possible, 0.0)
    return spans.select("row", "kind", "strict", "start", "end", label.alias("label"),
                        (F.pmod(F.xxhash64("match"), F.lit(5)) == 0).alias("unseen"),
                        *[c.cast("double").alias(name) for name, c in _features().items()])


def _added(spans: DataFrame, settings: Settings) -> DataFrame | None:
    """Proposals beside the base spans that the trees are sure of; None if there is nothing to learn or to add."""
    counts = {r["label"]: r["n"] for r in spans.where("not unseen and label is not null").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2 or spans.where("label is null").isEmpty():
        return None
    share = min(1.0, settings.fit_spans / sum(counts.values()))
    drawn = F.pmod(F.xxhash64("row", "start", "end", "kind"), F.lit(1 << 20)) < int(share * (1 << 20))
    vectors = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(spans)
    trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=1).fit(
        vectors.where(~F.col("unseen") & F.col("label").isNotNull() & drawn))
    scored = trees.transform(vectors).withColumn("p", vector_to_array("probability")[1])

    # For each kind the lowest score, from even odds up, above which unseen examples outnumber counterexamples far enough.
    level = F.floor(F.col("p") * settings.bins).cast("int")
    bins = {(r["kind"], r["level"]): r for r in scored.where("unseen and label is not null").groupBy(
        "kind", level.alias("level")).agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect()}
    least = []
    for kind in range(len(KINDS)):
        good = n = 0
        limit = settings.bins + 1
        for at in range(settings.bins, settings.bins // 2 - 1, -1):
            if (kind, at) in bins:
                good, n = good + bins[kind, at]["good"], n + bins[kind, at]["n"]
            if n and good >= settings.precision * n:
                limit = at
        least.append(F.lit(limit))
    sure = F.col("label").isNull() & (level >= F.element_at(F.array(*least), F.col("kind") + 1))
    # Sorted by start, a span that begins after all earlier ones have ended opens a new run of touching spans.
    line = Window.partitionBy("row").orderBy("start", "end", "kind")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    runs = scored.where(sure).withColumn("_opens", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_opens").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = F.max(F.struct("p", "kind", "start", "end")).alias("_best")
    return runs.groupBy("row", "_run").agg(best).select("row", "_best.kind", "_best.start", "_best.end")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       settings: Settings = Settings()) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of base spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base`` and ``spans``: the base spans, and
    those with what the trees added, as ``kind:start:end``, comma-joined, in the
    order of KINDS and then of their start.  Places count characters from 0; the
    end is exclusive.  An added span never touches a base span; of a run of added
    ones that touch each other the most probable stays.

    NULL and empty texts have no spans.  Ids may be NULL or repeat: every row
    gives one row.  Without examples of both outcomes only base spans are returned.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), text.alias("text"))
    found = stored(_matches(read), "personal-data-matches")
    spans = stored(_examples(_spans(found)), "personal-data-spans")
    added = _added(spans.where(~F.col("strict")), settings)
    kept = spans.where("strict").select("row", "kind", "start", "end", "strict")
    if added is not None:
        kept = kept.unionByName(added.withColumn("strict", F.lit(False)))
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "strict"))).alias("all"))
    whole = found.select("row", "doc_id").join(lists, "row", "left").withColumn("all", F.coalesce("all", F.array()))
    base = F.filter("all", lambda x: x["strict"])
    counts = [F.size(F.filter(base, lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return whole.select("doc_id", *counts, _joined(base).alias("base"), _joined(F.col("all")).alias("spans"))
